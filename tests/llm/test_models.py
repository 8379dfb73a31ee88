"""Held-out accuracy of the toxicity and language models on made-up texts."""

import math
import random
import re

import numpy as np

from tessera.llm import language, toxicity


def test_language_equals_a_plain_lookup(spark):
    rows = [("el gato la casa", "es"), ("der hund das haus", "de"), ("the cat the house", "en")] * 3
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    known, *levels = model["levels"]

    def of(word):
        if word in known:
            return known[word]
        for n, level in zip(range(language.LONGEST, 0, -1), levels):
            marked = f"<{word}>"
            seen = [level[marked[i : i + n]] for i in range(len(marked) - n + 1) if marked[i : i + n] in level]
            if seen:
                return [sum(s) / len(seen) for s in zip(*seen)]
        return [0.0] * 3

    texts = ["The house, the houses", "gata casas", "hunde Häuser x", "zzz"]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for row in found:
        words = re.findall("[a-zä]+", texts[row["doc_id"]].lower())
        mean = [sum(s) / len(words) for s in zip(*map(of, words))]
        assert row["lang_pred"] == model["languages"][mean.index(max(mean))]
        assert abs(row["score"] - 1 / sum(math.exp(m - max(mean)) for m in mean)) < 1e-9


def test_texts_of_numerals_have_no_language(spark):
    model = language.train(spark.createDataFrame([("the cat", "en"), ("el gato", "es")], "text string, lang string"))
    rows = language.identify(spark.createDataFrame([(1, "½ ² ①"), (2, "Ⅷ 12"), (3, "² the")], "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows} == {1: "und", 2: "und", 3: "en"}
