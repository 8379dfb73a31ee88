import random
import re
from collections import Counter, defaultdict

import numpy as np

from tessera.llm import phrases


def plain(rows, threshold, keep):
    """Every phrase counted, cut and ordered one by one."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        often = {p: n for p, n in own.items() if n >= threshold}
        inside = {p[i : i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= own[p[i : i + n]]}
        scored = []
        for p in set(often) - inside:
            if len(p) > 1:
                score, k = min((1000 * own[p] * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:keep], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up(seed):
    r = random.Random(seed)
    words = ["a", "bé", "C", "c", "dd", "e e", "\x1cf", "日", "'s"]
    return "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]) for _ in range(r.randrange(400)))


def test_phrases_equal_a_plain_count(spark):
    rows = [(lang, made_up(i)) for i, lang in enumerate(["x", "x", "y", None, "und", "x", "x"] * 6)]
    rows += [("x", "New York city hall, new york City Hall. " * 40), ("x", None), ("y", ""), ("y", ". ,"), rows[0], (None, "one two " * 5000)]
    table = spark.createDataFrame([(i, *row, 0, 0) for i, row in enumerate(rows)], "doc_id int, lang string, text string, f int, size int").repartition(5)
    for threshold, keep in ((30, 2000), (4, 25)):
        assert sorted(map(tuple, phrases.mine_phrases(table, threshold, keep).collect())) == plain(rows, threshold, keep)


def test_counts_add_up_over_chunks_of_one_task(spark):
    long = "w" * 3000
    rows = [("x", f"{long} {long}b, {long} end " * 700) for _ in range(3)]
    table = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, phrases.mine_phrases(table, 2000).collect())) == plain(rows, 2000, 2000)


def test_each_task_passes_a_summary_of_all_its_chunks(spark):
    long = "w" * 3000
    texts = spark.createDataFrame([("x", f"{long} {long}b end. ".encode() * 1100)] * 4, "lang string, text binary").coalesce(1)
    none = spark.sparkContext.broadcast(np.zeros(1 << (phrases.FILTER_BITS - 3), np.uint8))
    rows = phrases.summarize(texts, 6, (1, 1), none).collect()
    counts = [np.frombuffer(row["counts"], np.int64).tolist() for row in rows if row["counts"]]
    assert sorted(sum(counts, [])) == [4400] * 3
    assert sum(row["mass"] for row in rows) == 3 * 4400


def test_totals_have_each_key_once():
    none, some = (np.zeros(0, np.uint32), np.zeros(0, np.int64)), (np.array([0, 5, 2**32 - 1], np.uint32), np.array([1, 2, 3]))
    for pieces, want in (([none, none], []), ([none, some], [(0, 1), (5, 2), (2**32 - 1, 3)]), ([some, some], [(0, 2), (5, 4), (2**32 - 1, 6)])):
        assert list(zip(*map(np.ndarray.tolist, phrases.totals(pieces)))) == want


def test_each_core_passes_a_phrase_on_once(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = [("x", b"one two three. four")] * (40 * cores)
    texts = spark.createDataFrame(rows, "lang string, text binary").repartition(8 * cores)
    every = spark.sparkContext.broadcast(np.full(1 << (phrases.FILTER_BITS - 3), 255, np.uint8))
    counts = [tuple(row) for row in phrases.count_places(texts, every).collect()]
    places = {("x", "", 0): 4, ("x", "one two three", 3): 1, ("x", "two three", 2): 1, ("x", "three", 1): 1, ("x", "four", 1): 1}
    total = Counter()
    for *phrase, f in counts:
        total[tuple(phrase)] += f
    assert total == {phrase: n * len(rows) for phrase, n in places.items()}
    assert len(counts) <= cores * len(places)


def test_summaries_keep_every_frequent_key():
    r = np.random.default_rng(0)
    stream = (r.zipf(1.2, 200_000) % 50_000).astype(np.uint64)
    threshold = 150
    summary = phrases.Summary(threshold, len(stream))
    for part in np.split(stream, 100):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.keys) <= len(stream) // threshold
    keys, counts = np.unique(stream, return_counts=True)
    survivors = set(summary.survivors().tolist())
    assert summary.short < threshold
    assert set(keys[counts >= threshold].tolist()) <= survivors
    assert len(survivors) < len(keys) / 10


def test_scores_are_exact(spark):
    a, l, r, n = 10**13 + 7, 10**13 + 9, 3 * 10**13, 5 * 10**15 + 1
    row = spark.createDataFrame([(a, l, r, n)], "a long, l long, r long, n long").select(phrases.together("a", "l", "r", "n")).first()
    assert row[0] == 1000 * a * n // (l * r)
