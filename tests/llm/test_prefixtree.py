import hashlib
import random
from collections import defaultdict

from tessera.llm import prefixtree


def plain(sequences):
    """Every node of ``{conv_id: [(role, text)]}`` from its own members."""
    members = defaultdict(list)
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, own in members.items():
        below = [p for p in members if p[: len(node)] == node]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)
        ends = ",".join(map(str, sorted(c for c in own if len(sequences[c]) == len(node))))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children(node), sum(not children(p) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def tree(spark, sequences, extra=()):
    rows = [(c, i, *turn, 0) for c, turns in sequences.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows + list(extra), "conv_id long, turn int, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    return sorted(map(tuple, prefixtree.build_tree(turns, everyone).collect()), key=str)


def test_tree_equals_a_plain_count(spark):
    r = random.Random(3)  # made-up turns, of few kinds so that openings repeat
    said = [("user", "hé"), ("user", "how"), ("bot", "how"), ("bot", ""), ("us", "erhow")]
    sequences = {c: [r.choice(said[: 1 + i % 5]) for i in range(r.choice([0, 1, 2, 3, 5, 8, 13]))] for c in range(-3, 60)}
    sequences |= {100 + c: [("user", "same"), ("bot", "same")] for c in range(50)}
    sequences |= {70_000: [("user", "same"), ("bot", "same")], 9: [("user", str(i // 3)) for i in range(33)]}
    assert tree(spark, sequences) == plain(sequences)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 1, "user", None), (2, None, "", ""), (None, 0, "user", "lost"), (2, None, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = sorted(map(tuple, prefixtree.build_tree(turns).collect()), key=str)
    assert found == plain({1: [("", ""), ("user", ""), ("user", "b")], 2: [("", ""), ("", "")]})


def test_few_conversations(spark):
    assert tree(spark, {5: []}) == plain({5: []})
    assert prefixtree.build_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
