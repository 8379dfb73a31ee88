"""SimHash fingerprints and groups against brute force."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash
from tessera.llm.components import connect


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, linked):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


@pytest.mark.parametrize("crowded", [2048, 20])  # with 20, the dense group is linked through middles
def test_no_link_is_lost(spark, crowded):
    r = random.Random(5)
    centre = r.getrandbits(64)
    values = {r.getrandbits(64) for _ in range(300)} | {0, 15, 255}
    values |= {centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))) for _ in range(200)}
    values |= {v ^ sum(1 << b for b in r.sample(range(64), k)) for v in list(values)[:150] for k in (4, 5)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed.values()], "f long")
    for count in (len(values), 1 << 30):  # few segments for many fingerprints, more for few
        found = connect(simhash.close_pairs(df, count, 4, crowded)).collect()
        want = roots(list(signed.values()), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
        linked = {v: root for v, root in want.items() if list(want.values()).count(root) > 1}
        assert {r["node"]: r["root"] for r in found} == linked


def test_long_chains_connect(spark):
    chain = list(range(200))
    random.Random(0).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connect(links).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}
    assert connect(links.filter(F.lit(False))).count() == 0
