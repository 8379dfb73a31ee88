"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its relative frequency in each language. Any
other word falls back to the longest character n-grams of it that were seen,
from ``LONGEST`` characters down to one. A text's scores are the sums over its
words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 4
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


def train(labelled: DataFrame, max_documents: int = 20_000, max_words: int = 50_000) -> dict:
    """Word and n-gram log frequencies per language, from ``text`` and ``lang``.

    The model is fitted on about ``max_documents`` rows, or on all if there are
    fewer: an equal share for each language, chosen by a hash of their text. It
    keeps the ``max_words`` most frequent words of each language, so its size
    has a bound. Rows with a null text or language are ignored, and a language
    without a word isn't learned; with none left, the model knows no language.
    """
    usable = labelled.select("text", "lang").filter(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    shares = {a: int(1_000_000 * min(1.0, max_documents / len(sizes) / n)) for a, n in sizes.items()}
    share = F.coalesce(*[F.when(F.col("lang") == a, F.lit(n)) for a, n in shares.items()], F.lit(0))
    words = (
        usable.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found: dict[str, dict[str, int]] = defaultdict(dict)
    for r in words.withColumn("place", place).filter(F.col("place") <= max_words).collect():
        found[r["lang"]][r["word"]] = r["count"]
    languages = sorted(found)
    levels = []
    for n in [0, *range(LONGEST, 0, -1)]:  # 0: whole words
        counts: dict[str, dict[str, int]] = defaultdict(Counter)
        for language, own in found.items():
            for word, count in own.items():
                for gram in grams(word, n) if n else [word]:
                    counts[gram][language] += count
        totals = {a: sum(c[a] for c in counts.values()) for a in languages}
        levels.append(
            {g: [math.log((c[a] + 0.1) / (totals[a] + 0.1 * len(counts))) for a in languages] for g, c in counts.items()}
        )
    return {"languages": languages, "levels": levels}


def grams(word: str, n: int) -> list[str]:
    """The character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class WordScores(dict):
    """Word -> its log frequency in each language, worked out once."""

    def __init__(self, model: dict, limit: int = 400_000):
        super().__init__()
        self.known, self.levels = model["levels"][0], model["levels"][1:]
        self.unseen, self.limit = [0.0] * len(model["languages"]), limit

    def __missing__(self, word: str) -> list[float]:
        if len(self) >= self.limit:
            self.clear()
        scores = self.known.get(word)
        for k, level in enumerate(self.levels):
            if scores is not None:
                break
            seen = [level[g] for g in grams(word, LONGEST - k) if g in level]
            if seen:
                scores = [sum(s) / len(seen) for s in zip(*seen)]
        self[word] = scores = scores or self.unseen
        return scores


def identify(documents: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    The score is the best language's share of the likelihood per word. Null
    texts, texts without a letter, and all texts under an empty model are
    ``und`` with score 0. Ties go to the first language in alphabetical order.
    Only ``doc_id`` and ``text`` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # stays in the worker between tasks
        if "words" not in state:
            state["words"] = WordScores(state["model"])
        scores, languages = state["words"], state["model"]["languages"]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lower = (text.as_py() or "").lower()
                words = LETTERS.findall(lower)
                if not languages or not any(map(str.isalpha, lower)):  # some numerals match as words
                    rows.append((doc, UNDETERMINED, 0.0))
                    continue
                mean = np.array(list(map(scores.__getitem__, words))).mean(0)
                share = np.exp(mean - mean.max())
                rows.append((doc, languages[int(mean.argmax())], float(1 / share.sum())))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scored, "doc_id long, lang_pred string, score double"
    )
