"""Text quality by compression.

Two Zstandard dictionaries are built, one from good and one from bad texts. A
text compresses better with the dictionary of its own kind, so the difference
of the two sizes, per byte of the text, tells them apart. A logistic curve,
fitted on labelled texts that aren't in the dictionaries, turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.columns import document

PIECE = 1000  # bytes compressed at once, so that a long text's own repeats don't hide what the dictionaries know
LEVEL = 3


class Compressors:
    """The size of a text under each of the two dictionaries."""

    def __init__(self, dictionaries: list[tuple[bytes, bool]]):
        self.own = []
        for data, trained in dictionaries:
            kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
            built = zstandard.ZstdCompressionDict(data, dict_type=kind)
            built.precompute_compress(level=LEVEL)
            self.own.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=built, write_content_size=False, write_dict_id=False))

    def lean(self, data: bytes) -> float:
        """How much smaller a text gets with the second dictionary, per byte (empty: 0)."""
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        first, second = (sum(len(c.compress(p)) for p in pieces) for c in self.own)
        return (first - second) / max(len(data), 1)


def build_dictionary(pieces: list[bytes], size: int) -> tuple[bytes, bool]:
    """A dictionary from sample pieces, and whether it was trained. Too little
    text to train on is a dictionary as it stands."""
    total = sum(map(len, pieces))
    if len(pieces) < 20 or total < 20_000:
        return b"".join(pieces), False
    return zstandard.train_dictionary(min(size, total // 4), pieces).as_bytes(), True


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Offset and slope of the logistic curve for 0/1 labels ``y`` at ``x``, by
    Newton's method with a slight pull towards zero."""
    scale = x.std() or 1.0
    rows, w = np.stack([np.ones(len(x)), x / scale], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        bent = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        w += np.linalg.solve(bent, rows.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1] / scale)


def train(labelled: DataFrame, dictionary_bytes: int = 112_640, max_pieces: int = 10_000) -> dict:
    """Fit on ``text`` and ``label`` (0 or 1) of all rows: give it a bounded sample.

    Half of the texts, chosen by their hash, go into the dictionaries, with at
    most ``max_pieces`` pieces of each label, chosen likewise. The curve is
    fitted on the other half. Rows with a null text or label are ignored.
    Unless each half holds both labels, every text gets the share of label 1,
    or 0.5 without any labels.
    """
    data = F.col("text").cast("string").cast("binary")
    rows = labelled.select(data.alias("data"), F.col("label").cast("int").alias("label"), (F.pmod(F.xxhash64(data), F.lit(2)) == 0).alias("known"))
    rows = rows.filter(F.col("data").isNotNull() & F.col("label").isin(0, 1))
    sizes = {(r["known"], r["label"]): r["count"] for r in rows.groupBy("known", "label").count().collect()}
    if len(sizes) < 4:
        good, total = sum(n for (_, label), n in sizes.items() if label), sum(sizes.values())
        share = (good + 1) / (total + 2)
        return {"dictionaries": None, "offset": float(np.log(share / (1 - share))), "slope": 0.0}
    starts = F.sequence(F.lit(1), F.octet_length("data") + 1, F.lit(PIECE))
    pieces = rows.filter("known").select("label", F.explode(F.transform(starts, lambda i: F.substring("data", i, F.lit(PIECE)))).alias("piece"))
    dictionaries = []
    for label in (0, 1):
        chosen = pieces.filter((F.col("label") == label) & (F.octet_length("piece") > 0)).orderBy(F.xxhash64("piece"), "piece").limit(max_pieces)
        dictionaries.append(build_dictionary([bytes(r["piece"]) for r in chosen.select("piece").collect()], dictionary_bytes))

    def leans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in batches:
            found = [compressors.lean(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["lean", "label"])

    rest = rows.filter(~F.col("known")).select("data", "label").mapInArrow(leans, "lean double, label int").toArrow()
    offset, slope = fit_curve(rest.column(0).to_numpy(), rest.column(1).to_numpy())
    return {"dictionaries": dictionaries, "offset": offset, "slope": slope}


def score(documents: DataFrame, model: dict, whole: bool = False) -> DataFrame:
    """The quality of every whole text: ``document`` (a struct of ``doc_id``, or
    of the ``whole`` row) and ``score`` (0 to 1, higher: likelier label 1).

    Null and empty texts lean to neither side and get the curve's value there.
    Repeated rows get equal scores. Only ``doc_id`` and ``text`` are used.
    """
    rows = documents.select(document(documents, whole), F.col("text").cast("string").cast("binary").alias("text"))
    result = rows.select("document").schema.add("score", "double")
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})
    schema = to_arrow_schema(result)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # stays in the worker between tasks
        fitted = state["model"]
        if fitted["dictionaries"] and "compressors" not in state:
            state["compressors"] = Compressors(fitted["dictionaries"])
        lean = state["compressors"].lean if fitted["dictionaries"] else lambda data: 0.0
        for batch in batches:
            x = np.array([lean(text.as_py() or b"") for text in batch.column(1)], float)
            scores = 1 / (1 + np.exp(-np.clip(fitted["offset"] + fitted["slope"] * x, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(schema[0].type), pa.array(scores)], schema=schema)

    return rows.mapInArrow(scored, result)
