"""The corpus operators applied to the tables of a folder.

Each query takes ``(spark, root)`` and covers the whole of
``<root>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bytebpe, compression, language, packing, phrases, pii, quality, secretscan, simhash, sketches, tokenfile, toxicity
from tessera.session import scratch_path
from tessera.sources.tables import read_table

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def span_columns(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts per kind, the digest of the spans of ``kinds``, and all spans, written ``kind:start:end``."""

    def text(own: Column) -> Column:
        return F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return [*map(count, kinds), F.sha2(text(base), 256).alias("base_sha256"), text(spans).alias("spans")]


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality.assess(read_table(spark, root, "documents")).select("document.*", "*").drop("document", "text")


def train_toxicity(documents: DataFrame, labels: DataFrame) -> dict:
    """A toxicity model from the labelled documents outside the held-out fold."""
    return toxicity.train(toxicity.sample_labelled(documents.filter(fold(4) != 2), labels))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a model learned outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    model = train_toxicity(documents, read_table(spark, root, "labels"))
    return toxicity.score(documents, model).select("document.doc_id", "score").select(
        "doc_id", (F.coalesce(fold(4), F.lit(0)) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document."""
    found = pii.find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *span_columns(F.col("spans"), pii.BASE))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as a token file and read each document's ids back from it."""
    path = scratch_path(spark, "tokens")
    tokenfile.write_token_file(read_table(spark, root, "documents"), path, end_id=2)
    return tokenfile.read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document."""
    found = secretscan.find_secrets(read_table(spark, root, "documents"))
    return found.select("document.doc_id", *span_columns(F.col("spans"), secretscan.BASE))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, by a model learned outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    model = language.train(documents.filter(fold(5) != 0))
    return language.identify(documents, model).select(
        "doc_id", (F.coalesce(fold(5), F.lit(1)) == 0).alias("held_out"), "lang_pred", "score"
    )


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded with the multilingual byte-level vocabulary."""
    return bytebpe.encode_documents(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited version and the next document."""
    return sketches.compare_versions(read_table(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked."""
    return simhash.group_near_copies(read_table(spark, root, "documents"))


def train_quality(documents: DataFrame, labels: DataFrame) -> dict:
    """A compression model from up to 20,000 labelled documents outside the held-out fold."""
    known = labels.select("doc_id", F.col("quality").alias("toxic"))  # the sampler reads this column as the label
    sample = toxicity.sample_labelled(documents.filter(fold(4) != 2), known)
    return compression.train(sample.withColumnRenamed("toxic", "label"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, by a model learned outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    model = train_quality(documents, read_table(spark, root, "labels"))
    return compression.score(documents, model).select("document.doc_id", "score").select(
        "doc_id", (F.coalesce(fold(4), F.lit(0)) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))
