"""Phrases whose words keep together, mined from a whole corpus.

Most word sequences are rare, and counting them all would shuffle many times
the texts. So Misra-Gries summaries first find every phrase that can reach the
threshold. A phrase belongs to the hash partition that the top bits of its hash
name, and each partition merges the summaries of all chunks of text. Its
capacity exceeds its mass divided by the threshold, so a frequent phrase never
drops out. Then a second pass counts the survivors exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import checked_broadcast
from tessera.session import checkpoint_root

LONGEST = 5  # words of a phrase
MARKS = b".,;:!?\n\v\f\r"  # a phrase never goes across one
SEPARATE = bytes.maketrans(MARKS + b"\t", b"." * len(MARKS) + b" ")
CHUNK = 1_000_000  # words counted together
KEPT = 2_000_000  # different phrases that a task adds up before it passes them on
FILTER_BITS = 26  # the filter of survivors takes 2**FILTER_BITS bits; raise it, to 32 at most, for corpora of many terabytes
# Phrase lengths whose survivors are found together. Longer phrases are only
# counted where their parts survived.
STEPS = ((1, 1), (2, 2), (3, LONGEST))
SUMMARY = ["part", "mass", "keys", "counts"]
COUNTED = ["lang", "phrase", "size", "f"]


class Numbers(dict):
    """Word -> its number from 1 on, given when it is first met. 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b".": 0})
        self.words = [b"."]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


class Chunk:
    """Words of some texts, and every phrase in them."""

    def __init__(self, texts: list[tuple[str, bytes]]):
        numbers, parts = Numbers(), []
        self.langs = sorted({lang for lang, _ in texts})
        for _, text in texts:
            words = text.lower().translate(SEPARATE).replace(b".", b" . ").split()
            parts.append(np.fromiter(map(numbers.__getitem__, words + [b"."]), np.int64, len(words) + 1))
        self.words = numbers.words
        self.numbers = np.concatenate(parts)
        place = {lang: i for i, lang in enumerate(self.langs)}
        self.lang = np.repeat([place[lang] for lang, _ in texts], list(map(len, parts)))
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)
        self.seeds = np.array([xxhash.xxh64_intdigest(lang, 1) for lang in self.langs], np.uint64)

    def phrases(self, survivors: np.ndarray | None, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: the places where phrases start, and
        their hashes. Up to the length ``known`` only ``survivors`` are given,
        and any phrase only if its parts are."""
        start = np.flatnonzero(self.numbers)
        key = self.seeds[self.lang[start]]
        for n in range(1, longest + 1):
            if n > 1:
                whole = given[start + 1]  # so is the rest, without the first word
                start, key = start[whole], key[whole]
            key = mix(key, self.hashes[self.numbers[start + n - 1]])
            if n <= known:
                kept = is_set(survivors, key)
                start, key = start[kept], key[kept]
            given = np.zeros(len(self.numbers) + 1, bool)
            given[start] = True
            yield n, start, key


def mix(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase followed by a word."""
    key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


def is_set(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash, by its top bits."""
    at = key >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


def totals(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of all ``pieces`` together, with each key once and in order."""
    keys, counts = (np.concatenate(column) for column in zip(*pieces))
    order = np.argsort(keys, kind="stable")  # fast, as each piece is in order
    keys, counts = keys[order], counts[order]
    if len(keys):
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
    return keys, counts


class Summary:
    """A Misra-Gries summary of weighted keys, to which others can be added.

    ``mass`` is the total weight of all that will be added. No more than
    ``mass / threshold`` counters stay, and all counts together fall short by
    less than ``threshold``.
    """

    def __init__(self, threshold: int, mass: int = 0):
        self.threshold, self.mass, self.short = threshold, mass, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > max(len(self.keys), CHUNK):
            self.merge()

    def merge(self) -> None:
        keys, counts = totals([(self.keys, self.counts), *self.waiting])
        self.waiting = []
        capacity = self.mass // self.threshold
        if len(keys) > capacity:
            taken = int(np.partition(counts, len(keys) - capacity - 1)[len(keys) - capacity - 1])
            self.short += taken
            counts -= taken
        self.keys, self.counts = keys[counts > 0], counts[counts > 0]

    def survivors(self) -> np.ndarray:
        """All keys whose weight can be the threshold or more."""
        self.merge()
        return self.keys[self.counts + self.short >= self.threshold]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The rows (``lang``, ``text``) in chunks of about ``CHUNK`` words, with whole texts."""
    texts, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_py() or b""
            texts.append((lang, data))
            size += len(data)
            if size > 6 * CHUNK:
                yield Chunk(texts)
                texts, size = [], 0
    if texts:
        yield Chunk(texts)


def summarize(texts: DataFrame, part_bits: int, step: tuple[int, int], shared: Broadcast) -> DataFrame:
    """Summaries of the phrases with a length of ``step``, by the ``part_bits``
    top bits of their hashes: ``part``, ``mass``, ``keys`` and ``counts``.

    A task adds up its chunks while their phrases are few enough to keep, so a
    phrase that many chunks hold is passed on once.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        kept = none
        for chunk in chunks(batches):
            kept = totals([kept, of_chunk(chunk)])
            if len(kept[0]) > KEPT:
                yield from by_part(*kept)
                kept = none
        if len(kept[0]):
            yield from by_part(*kept)

    def of_chunk(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        # Half of the hash is more than the filter holds. If phrases share it, they survive together.
        found = [(key >> np.uint64(32)).astype(np.uint32) for n, _, key in chunk.phrases(shared.value, step[0] - 1, step[1]) if n >= step[0]]
        return np.unique(np.concatenate(found), return_counts=True)

    def by_part(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = keys.astype(np.int64) >> (32 - part_bits)
        used, starts = np.unique(part, return_index=True)
        mass = np.add.reduceat(counts, starts)
        pieces = [[x.tobytes() for x in np.split(a, starts[1:])] for a in (keys, counts)]
        none = [None] * len(used)
        # A partition's masses come before its summaries, as they set its capacity.
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(mass), pa.array(none, pa.binary()), pa.array(none, pa.binary())], SUMMARY)
        for k in range(len(used)):
            yield pa.RecordBatch.from_arrays([pa.array(used[k : k + 1]), pa.array([0]), *[pa.array(p[k : k + 1], pa.binary()) for p in pieces]], SUMMARY)

    return texts.mapInArrow(of_task, "part long, mass long, keys binary, counts binary")


def find_survivors(texts: DataFrame, threshold: int, parts: int, step: tuple[int, int], shared: Broadcast) -> np.ndarray:
    """The filter ``shared``, and in it all phrases with a length of ``step``
    that can occur ``threshold`` times. ``parts`` is a power of two."""
    part_bits = parts.bit_length() - 1

    def segment(part: int, summary: Summary) -> pa.RecordBatch:
        """The part's share of the filter."""
        size = 1 << (FILTER_BITS - part_bits)
        bits = np.zeros(size, bool)
        bits[(summary.survivors().astype(np.int64) >> (32 - FILTER_BITS)) - part * size] = True
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None
        for batch in batches:
            for own, mass, keys, counts in zip(*[c.to_pylist() for c in batch.columns]):
                if own != part:
                    if summary:
                        yield segment(part, summary)
                    part, summary = own, Summary(threshold)
                summary.mass += mass
                if keys is not None:
                    summary.add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.int64))
        if summary:
            yield segment(part, summary)

    summaries = summarize(texts, part_bits, step, shared)
    ordered = summaries.repartition(parts, "part").sortWithinPartitions("part", F.col("keys").isNotNull())
    bits = shared.value.copy()
    for row in ordered.mapInArrow(merge, "part long, bits binary").collect():  # the filter's size at most
        own = np.frombuffer(row["bits"], np.uint8)
        bits[row["part"] * len(own) : (row["part"] + 1) * len(own)] |= own
    return bits


def add_up(tables: list[pa.Table]) -> pa.Table:
    """One table of counts, with each phrase once."""
    return pa.concat_tables(tables).group_by(COUNTED[:3]).aggregate([("f", "sum")]).select([*COUNTED[:3], "f_sum"]).rename_columns(COUNTED)


def count_places(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """Counts of phrases that the filter holds, to be added up over the tasks:
    ``lang``, ``phrase``, ``size`` (words) and ``f``; with size 0, the number
    of all words. A place in a text counts for the longest phrase that starts
    there.

    Frequent phrases occur in nearly every task, and both grow in number with
    the texts. So there is one task for each core, however many partitions the
    texts have, and each phrase is passed on once for a core.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counts of all chunks, added up while they are few enough to keep."""
        tables = []  # the first one is added up, the others wait
        for chunk in chunks(batches):
            tables.append(pa.Table.from_batches(count_chunk(chunk)))
            if sum(map(len, tables[1:])) > CHUNK // 2:
                tables = [add_up(tables)]
                if len(tables[0]) > 2 * CHUNK:
                    yield from tables.pop().to_batches()
        if tables:
            yield from add_up(tables).to_batches()

    def count_chunk(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        totals = np.bincount(chunk.lang[chunk.numbers > 0], minlength=len(chunk.langs))
        yield batch_of(chunk.langs, [""] * len(totals), 0, totals)
        name = chunk.lang  # of the phrase one word shorter, by where it starts
        found = [(n, start) for n, start, _ in chunk.phrases(shared.value, LONGEST, LONGEST)]
        longest = np.zeros(len(chunk.numbers), np.int8)  # words of the longest phrase at each place
        for n, start in found:
            longest[start] = n
        for n, start in found:
            pairs = name[start] * len(chunk.words) + chunk.numbers[start + n - 1]
            _, first, names = np.unique(pairs, return_index=True, return_inverse=True)
            name = np.zeros(len(chunk.numbers), np.int64)
            name[start] = names
            counts = np.bincount(names[longest[start] == n], minlength=len(first))
            at, counts = start[first[counts > 0]], counts[counts > 0]
            words = [map(chunk.words.__getitem__, chunk.numbers[at + k].tolist()) for k in range(n)]
            phrases = [b" ".join(w).decode() for w in zip(*words)]
            yield batch_of([chunk.langs[i] for i in chunk.lang[at].tolist()], phrases, n, counts)

    def batch_of(langs: list[str], phrases: list[str], size: int, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array([size] * len(phrases), pa.int32()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, COUNTED)

    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(cores).mapInArrow(count, "lang string, phrase string, size int, f long")


def count_survivors(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """Exact counts of all phrases that the filter holds: ``lang``, ``phrase``,
    ``size`` (words) and ``f``; with size 0, the number of all words.

    The first words of a phrase that was counted at a place are phrases there
    too. They get their counts from the totals, so no task has to pass them on.
    """
    totals = count_places(texts, shared).groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
    sizes = F.explode(F.sequence(F.least("size", F.lit(1)), "size")).alias("words")
    starts = totals.select("lang", "phrase", "f", sizes).select("lang", words("words").alias("phrase"), F.col("words").alias("size"), "f")
    return starts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))


def frequent_phrases(documents: DataFrame, threshold: int = 100) -> DataFrame:
    """Every phrase of up to ``LONGEST`` words that occurs ``threshold`` times or
    more in a language, with its exact count: ``lang`` (``und`` if null),
    ``phrase``, ``size`` and ``f``. Size 0 gives the number of all words.

    ASCII letters count in lower case. The result is stored in the checkpoint
    folder. Null and empty texts hold no phrase. Repeated rows count each time.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 << max(6, (size >> 28).bit_length())  # a summary has at most some millions of counters
    shared = spark.sparkContext.broadcast(np.zeros(1 << (FILTER_BITS - 3), np.uint8))
    for step in STEPS:
        shared = spark.sparkContext.broadcast(find_survivors(texts, threshold, parts, step, shared))
    return count_survivors(texts, shared).filter((F.col("f") >= threshold) | (F.col("size") == 0)).checkpoint(eager=True)


def words(count: str) -> Column:
    """The first words of a phrase, or the last ones if ``count`` is negative."""
    return F.expr(f"substring_index(phrase, ' ', {count})")


def maximal(found: DataFrame) -> DataFrame:
    """Phrases of two words or more that aren't part of a longer one that occurs as often.

    If any longer phrase does, so does one with a single word more.
    """
    longer = found.filter("size > 2")
    parts = F.array(words("size - 1"), words("1 - size"))
    shorter = longer.select("lang", F.explode(parts).alias("phrase"), F.lit(None).cast("int").alias("size"), F.lit(None).cast("long").alias("f"), F.col("f").alias("around"))
    both = found.filter("size > 1").withColumn("around", F.lit(0).cast("long")).unionByName(shorter)
    whole = both.groupBy("lang", "phrase").agg(F.max("size").alias("size"), F.max("f").alias("f"), F.max("around").alias("around"))
    return whole.filter("around < f").select("lang", "phrase", "size", "f")


def mine_phrases(documents: DataFrame, threshold: int = 100, keep: int = 2000) -> DataFrame:
    """Each language's ``keep`` phrases of two to five words that hold together best.

    Cut into two parts, a phrase scores how many times more often it occurs
    than if its parts met by chance, in thousandths; its weakest cut counts.
    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l``
    and ``r`` (those of its parts), ``n`` (words in the language) and
    ``score``. Equal scores are ordered by count and then by phrase.

    Phrases inside a longer one that occurs as often are left out. Rows without
    a language form the language ``und``. Without a frequent phrase, no row is
    returned. Only ``text`` and ``lang`` are read.
    """
    found = frequent_phrases(documents, threshold)

    def part(name: str, count: str) -> DataFrame:
        return found.filter(F.col("size").between(1, LONGEST - 1)).select("lang", F.col("phrase").alias(name), F.col("f").alias(count))

    cuts = maximal(found).select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    counted = (
        cuts.select("lang", "phrase", F.col("f").alias("a"), "k", words("k").alias("left"), words("k - size").alias("right"))
        .join(checked_broadcast(part("left", "l")), ["lang", "left"])
        .join(checked_broadcast(part("right", "r")), ["lang", "right"])
        .join(checked_broadcast(found.filter("size = 0").select("lang", F.col("f").alias("n"))), "lang")
    )
    weakest = F.min(F.struct(together("a", "l", "r", "n").alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = counted.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def together(a: str, l: str, r: str, n: str) -> Column:
    """``floor(1000 * a * n / (l * r))``, exact for counts up to 10**17."""
    wide = {c: f"CAST({c} AS DECIMAL(17, 0))" for c in (a, l, r, n)}
    return F.expr(f"CAST((1000 * {wide[a]} * {wide[n]}) DIV ({wide[l]} * {wide[r]}) AS LONG)")
