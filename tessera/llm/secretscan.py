"""Secrets in texts, found through a trigram index.

Each rule's pattern yields the trigrams that a match must contain. The index
lists, for each of these trigrams, the documents that have it. Intersecting
the lists gives the few documents in which a rule can match at all. A filter of
fixed size takes them back to the texts, so these are never shuffled, and only
texts that it holds are searched with the patterns. A rule that needs no
trigram searches every text.
"""

from __future__ import annotations

from typing import NamedTuple

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.llm.columns import document, let
from tessera.llm.trigrams import trigram_query
from tessera.session import checkpoint_root


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the group whose length counts
    least: int = 0  # its fewest characters; shorter matches are dropped


# The patterns of the last five are the published shapes of these credentials.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("key", "-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[baprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE = ("assign", "access", "hex")
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"
BLOCK = 50_000
FILTER_BITS = 26  # the filter of candidates takes 2**FILTER_BITS bits; raise it for corpora of many terabytes
PIECE_BITS = 15  # a piece of it has 2**PIECE_BITS bits, as bitmap_construct_agg makes them


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where a rule matches ``text``, leftmost first and without overlap, in code points.

    The text between the matches and the matches take turns, so their lengths
    add up to the positions.
    """
    pattern = F.lit(rule.pattern)

    def located(gaps: Column, matches: Column, groups: Column) -> Column:
        steps = F.arrays_zip(F.transform(gaps, lambda x: F.length(x)).alias("gap"), F.transform(matches, lambda x: F.length(x)).alias("size"), F.transform(groups, lambda x: F.length(x)).alias("own"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

        def step(a: Column, x: Column) -> Column:
            at, end = a["at"] + x["gap"], a["at"] + x["gap"] + x["size"]
            span = F.struct(at.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            return F.struct(
                F.coalesce(end, at).alias("at"), F.when(x["own"] >= rule.least, F.array_append(a["found"], span)).otherwise(a["found"]).alias("found")
            )

        return F.aggregate(steps, start, step, lambda a: a["found"])

    every = located(
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    )
    return F.when(text.rlike(rule.pattern), every).otherwise(F.array().cast(SPANS))


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents (``key``) that hold the trigrams of at least one rule.

    ``documents`` has ``key``, a hash of the row, and ``text``. Postings are
    cut into blocks of about ``BLOCK`` documents, so a common trigram doesn't
    gather in one list; a document's postings are all in one block.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    grams = sorted(set().union(*[own for query in queries.values() for own in query]))
    if not grams:
        return documents.select("key").limit(0)
    seen = Observation()
    present = let(F.lower("text"), lambda t: F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(t, g)))
    postings = (
        documents.select("key", present.alias("grams"))
        .observe(seen, F.count(F.lit(1)).alias("rows"))
        .select("key", F.explode("grams").alias("gram"))
        .checkpoint(eager=True)
    )
    blocks = -(-seen.get["rows"] // BLOCK) or 1
    lists = [F.coalesce(F.collect_set(F.when(F.col("gram") == g, F.col("key"))), F.array().cast("array<long>")).alias(f"g{i}") for i, g in enumerate(grams)]
    index = postings.groupBy(F.pmod("key", F.lit(blocks)).alias("block")).agg(*lists)
    column = {g: F.col(f"g{i}") for i, g in enumerate(grams)}

    hits = [reduce(F.array_intersect, [column[g] for g in sorted(own)]) for query in queries.values() for own in query]
    return index.select(F.explode(reduce(F.array_union, hits)).alias("key"))


def piece_and_bit(key: Column) -> tuple[Column, Column]:
    """Where the filter marks a key: the number of the piece and of the bit in it."""
    piece = F.pmod(F.shiftright(key, PIECE_BITS), F.lit(1 << (FILTER_BITS - PIECE_BITS)))
    return piece, F.pmod(key, F.lit(1 << PIECE_BITS)).cast("int")


def key_filter(keys: DataFrame) -> DataFrame:
    """A filter that holds every ``key``, and few others: its pieces (``piece``,
    ``bits``). However many keys there are, it takes ``2**FILTER_BITS`` bits at most."""
    piece, bit = piece_and_bit(F.col("key"))
    return keys.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(bit).alias("bits"))


def is_set(bits: Column, bit: Column) -> Column:
    """Whether a piece of the filter has a bit set. Null if there is no such piece."""
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, bit % 8) == 1


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, whole: bool = False) -> DataFrame:
    """``document`` (a struct of ``doc_id``, or of the ``whole`` row), ``text``
    and the secrets of every whole text as ``spans``: an array of (start, rank, end, kind), by start and then in the order of the
    rules, which ``rank`` numbers.

    A null text has no spans and stays null. Repeated rows are searched alike.
    Only ``doc_id`` and ``text`` are used.
    """
    checkpoint_root(documents.sparkSession)
    text = F.col("text").cast("string")
    keyed = documents.select(document(documents, whole), text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    piece, bit = piece_and_bit(F.col("key"))
    held = key_filter(candidates(keyed.select("key", "text"), rules))
    marked = keyed.join(F.broadcast(held), piece == F.col("piece"), "left").select("document", "text", is_set(F.col("bits"), bit).alias("may_match"))
    text, none = F.coalesce("text", F.lit("")), F.array().cast(SPANS)
    own = [
        rule_spans(text, rule, rank)
        if trigram_query(rule.pattern) is None
        else F.when(F.col("may_match"), rule_spans(text, rule, rank)).otherwise(none)
        for rank, rule in enumerate(rules)
    ]
    return marked.select("document", "text", F.sort_array(F.concat(*own)).alias("spans"))


def mask(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that ``spans`` cover replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        gap = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] >= a["at"], F.concat(a["parts"], F.array(gap, F.lit(mark)))).otherwise(a["parts"]).alias("parts"),
        )

    rest = F.aggregate(spans, start, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
