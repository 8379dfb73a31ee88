"""Version fingerprints against a comparison of whole paragraphs."""

import re

from pyspark.sql import functions as F

from tessera.llm import sketches


def share(a, b):
    cut = lambda t: set(re.findall(rf"[^\n]{{1,{sketches.PARAGRAPH}}}", t))
    a, b = cut(a), cut(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_peeling_counts_the_difference_or_fails(spark):
    df = spark.range(1, 90, 4).select(
        F.transform(F.sequence(F.lit(1), "id"), lambda i: F.xxhash64(i)).alias("a"), F.array(F.xxhash64(F.lit(1).cast("long"))).alias("b"), "id"
    )
    cells = sketches.CELLS
    found = df.select("id", sketches.difference(sketches.table(F.col("a"), cells), sketches.table(F.col("b"), cells), cells).alias("d"))
    got = {r["id"]: r["d"] for r in found.collect()}
    small = [i for i in got if i < cells // 3]
    assert all(got[i] == i - 1 for i in small) and got[89] is None
    assert all(d in (None, i - 1) for i, d in got.items())


def test_next_document_across_ranges_and_repeated_ids(spark):
    # A third of the rows have no id and another third share one.
    rows = [(i % 3 and (i if i % 3 == 1 else 70), f"text {i}") for i in range(300)]
    given = spark.createDataFrame([(i or None, t) for i, t in rows], "doc_id long, text string").repartition(4)
    hashed = given.select("doc_id", "text", F.xxhash64("text").alias("h")).collect()
    order = [r["text"] for r in sorted(hashed, key=lambda r: (r["doc_id"] is None, -(r["doc_id"] or 0), r["h"]))]
    for least in (1, 2, 20, 200):
        found = sketches.with_next(given, least=least).collect()
        assert len(found) == 300
        assert {r["text"]: r["next_text"] for r in found} == dict(zip(order, order[1:] + order[:1]))
    spread = sketches.with_next(given, per_range=10, least=1)
    assert spread.count() == 300
