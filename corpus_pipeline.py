"""Prepare a document corpus for training: clean, filter, deduplicate, mask and pack.

Each stage takes the documents that the one before it left and works on all of
them. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import packing, quality, queries, secretscan, simhash, toxicity
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.assess(docs, whole=True).filter("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model learned from the labelled ones."""
    model = queries.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, whole=True).filter(F.col("score") < queries.TOXIC_FROM).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    found = secretscan.find_secrets(docs, whole=True)
    masked = secretscan.mask(F.col("text"), F.col("spans"))
    kept = {c: F.col("document")[c] for c in docs.columns} | {"text": masked}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.when(F.size("spans") > 0, F.length(masked)).otherwise(F.col("document.n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.select(*[kept[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; each result is stored in
    the checkpoint folder and read again as the next one's input."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
