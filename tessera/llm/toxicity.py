"""Toxicity scores from a factorisation machine over hashed terms.

A text is the set of its hashed terms: its words and the first four and five
letters of longer words, which inflected forms share. The machine adds a
weight for each term and an interaction for each pair of terms, the dot
product of their factor vectors, so two terms can be harmful together though
neither is alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.columns import document
from tessera.session import checkpoint_root

BUCKETS = 1 << 18
WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> tuple[int, ...]:
    """The hashed terms of a lower-case word."""
    stems = {word, "4" + word[:4], "5" + word[:5]} if len(word) > 4 else {word}
    return tuple(sorted(crc32(s.encode("utf-8", "replace")) % BUCKETS for s in stems))


class WordTerms(dict):
    """Word -> those of its terms that ``kept`` holds (all without it), worked out once."""

    def __init__(self, kept: dict[int, int] | None = None, limit: int = 400_000):
        super().__init__()
        self.kept, self.limit = kept, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        found = terms(word)
        if self.kept is not None:
            found = tuple(self.kept[t] for t in found if t in self.kept)
        self[word] = found
        return found

    def of(self, text: str | None) -> set[int]:
        return set().union(*map(self.__getitem__, set(WORD.findall((text or "").lower()))))


def _term_counts(sample: DataFrame) -> np.ndarray:
    """Texts with each hashed term, by label (2 x BUCKETS)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = WordTerms(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label, list(words.of(text.as_py()))] += 1
        seen = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["term", "clean", "toxic"])

    counted = sample.mapInArrow(count, "term long, clean long, toxic long").groupBy("term").sum("clean", "toxic").toArrow()
    out = np.zeros((2, BUCKETS), np.int64)
    out[:, counted.column(0).to_numpy()] = counted.column(1).to_numpy(), counted.column(2).to_numpy()
    return out


def _select(counts: np.ndarray, size: np.ndarray, n_terms: int) -> np.ndarray:
    """The terms whose share of toxic texts is the surest to differ from the rest's."""
    both = counts.sum(0)
    share = both / size.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / size[0] + 1 / size[1]))
    sure = np.where(both >= 3, np.abs(counts[1] / size[1] - counts[0] / size[0]) / spread, 0)
    best = np.argsort(-sure, kind="stable")[:n_terms]
    return best[sure[best] > 4]


def fit(x: np.ndarray, y: np.ndarray, factors: int = 4, steps: int = 200, penalty: float = 1e-3) -> dict:
    """A factorisation machine for 0/1 rows ``x`` and labels ``y``, by Adam on
    the mean log loss with squared weights as penalty."""
    rng = np.random.default_rng(0)
    n_terms = x.shape[1]
    weights = [np.zeros(1, np.float32), np.zeros(n_terms, np.float32), rng.normal(0, 0.05, (n_terms, factors)).astype(np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    balance, y = balance.astype(np.float32), y.astype(np.float32)
    for step in range(1, steps + 1):
        bias, linear, vectors = weights
        sums = x @ vectors
        logit = bias + x @ linear + 0.5 * (sums**2 - x @ vectors**2).sum(1)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * balance
        pulled = x.T @ error
        slopes = [error.sum(keepdims=True), pulled + penalty * linear, x.T @ (error[:, None] * sums) - pulled[:, None] * vectors + penalty * vectors]
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return {"bias": float(weights[0][0]), "linear": weights[1], "vectors": weights[2]}


def sample_labelled(documents: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_documents`` labelled documents, or
    of all if there are fewer, chosen by a hash of their id.

    The choice joins ids alone. Only the chosen ids, whose number has a bound,
    are broadcast to the texts, so no other text is shuffled or stored. An id
    that occurs more than once counts once, with its first text in text order,
    and is toxic if any label says so. Labels other than 0 and 1 are ignored.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = known.join(documents.select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, max_documents / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic").checkpoint(eager=True)


def train(labelled: DataFrame, n_terms: int = 512) -> dict:
    """Fit on ``text`` and ``toxic`` (0 or 1) of all rows, which are held on the
    driver as their terms: give it a bounded sample (``sample_labelled``).

    Rows with a null text or label are ignored. Unless both labels occur, the
    model scores every text alike. At most ``n_terms`` terms enter the
    machine, so its size has a bound.
    """
    sample = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("text").isNotNull() & F.col("toxic").isin(0, 1)
    )
    by_label = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    size = np.array([by_label.get(0, 0), by_label.get(1, 0)])
    if not size.all():
        return {"terms": {}, "bias": -6.0 if not size[1] else 6.0, "linear": np.zeros(0), "vectors": np.zeros((0, 1))}
    kept = {int(t): i for i, t in enumerate(_select(_term_counts(sample), size, n_terms))}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTerms(kept)
        for batch in batches:
            found = [sorted(words.of(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["terms", "toxic"])

    table = sample.mapInArrow(rows, "terms array<int>, toxic int").toArrow()
    x = np.zeros((len(table), len(kept)), np.float32)
    for i, own in enumerate(table.column(0).to_pylist()):
        x[i, own] = 1
    return {"terms": kept, **fit(x, table.column(1).to_numpy())}


def score(documents: DataFrame, model: dict, whole: bool = False) -> DataFrame:
    """The toxicity of every whole text: ``document`` (a struct of ``doc_id``, or
    of the ``whole`` row) and ``score`` (0 to 1, higher: likelier toxic).

    Null and empty texts have no terms and get the score of the bias alone.
    Repeated rows get equal scores. Only ``doc_id`` and ``text`` are used.
    """
    rows = documents.select(document(documents, whole), F.col("text").cast("string").alias("text"))
    result = rows.select("document").schema.add("score", "double")
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})
    schema = to_arrow_schema(result)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # stays in the worker between tasks
        fitted = state["model"]
        words = state.setdefault("words", None) or WordTerms(fitted["terms"])
        state["words"] = words
        linear, vectors = fitted["linear"], fitted["vectors"]
        for batch in batches:
            logits = np.full(batch.num_rows, fitted["bias"])
            for i, text in enumerate(batch.column(1)):
                if own := sorted(words.of(text.as_py())):
                    v = vectors[own]
                    logits[i] += linear[own].sum() + 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(schema[0].type), pa.array(scores)], schema=schema)

    return rows.mapInArrow(scored, result)
