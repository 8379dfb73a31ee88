"""Personal data and secrets against plain regular expressions over whole texts."""

import random
import re

from pyspark.sql import functions as F

from tessera.llm import pii, secretscan
from tessera.llm.trigrams import trigram_query


def personal(text):
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [(*m.span(), "ip")] * all(int(x) <= 255 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        out += [(*m.span(), "card")] * (14 <= len(digits) <= 19 and pii.luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [(*m.span(), "phone")] * (10 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(out, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_cues_add_urls_and_accounts():
    # The account numbers are published examples.
    text = "see https://a.test/x?y. Account no: 1234 5678, IBAN DE89 3704 0044 0532 0130 00, IBAN DE88370400440532013000"
    assert [(k, text[a:b]) for a, b, k in pii.find(text, pii.anchors())] == [
        ("url", "https://a.test/x?y"),
        ("account", "1234 5678"),
        ("account", "DE89 3704 0044 0532 0130 00"),
    ]


def secrets(text):
    out = []
    for rank, rule in enumerate(secretscan.RULES):
        out += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
    return sorted(out)


def test_texts_stay_where_they_are(spark):
    # The credentials are made up for the test.
    rows = [(i, f"AKIA{'ABCDEFGH12345678' * (i % 3)} text") for i in range(200)] + [(None, None), (7, None)]
    placed = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("part", F.spark_partition_id()).checkpoint()
    found = secretscan.find_secrets(placed, whole=True).select("document.*", "spans", F.spark_partition_id().alias("now")).collect()
    assert len(found) == len(rows) and all(row["part"] == row["now"] for row in found)
    assert sum(len(row["spans"]) for row in found) == sum(i % 3 > 0 for i in range(200))


def test_filter_holds_its_keys_and_few_others(spark):
    keys = spark.range(-3000, 3000).select("id", F.xxhash64("id").alias("key"))
    edges = spark.createDataFrame([(0, k) for k in (0, -1, 2**63 - 1, -(2**63), 2**15, 7)], "id long, key long")
    pieces = secretscan.key_filter(keys.filter("id < 0").union(edges).select("key"))
    piece, bit = secretscan.piece_and_bit(F.col("key"))
    held = F.coalesce(secretscan.is_set(F.col("bits"), bit), F.lit(False)).alias("held")
    rows = keys.union(edges).join(pieces, piece == F.col("piece"), "left").select("id", "key", held).collect()
    wanted = {row["key"] for row in edges.collect()}
    assert all(row["held"] for row in rows if row["id"] < 0 or row["key"] in wanted)
    assert sum(row["held"] for row in rows) < 3000 + len(wanted) + 10


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("[0-9a-f]{16,}") is None
    assert trigram_query("ab?c+") is None
    words = trigram_query("(?:secret|api_?key)=.+")
    assert frozenset({"sec", "ecr", "cre", "ret", "et="}) in words and frozenset({"api", "pik", "ike", "key", "ey="}) in words


def test_odd_numbers_and_letters_end_no_search():
    # Made-up values: a long run of zeros, letters that fold to ASCII ones, and a cue repeated without end.
    automaton = pii.anchors()
    zeros = "0" * 5000 + "1.1.1.1 and 1." + "7" * 5000 + ".1.1"
    assert pii.find(zeros, automaton) == [(0, 5007, "ip")]
    for letter in "\u0130\u212a":
        assert [s for s in pii.find(f"IBAN TR330006100519786457841326{letter}", automaton) if s[2] == "account"] == [(5, 31, "account")]
    assert pii.find("-ssn1" * 200_000, automaton) == []
    assert [s[2] for s in pii.find("-ssn1" * 20 + " ssn 123-45-6789", automaton)] == ["account"]
