"""Quality measures against a plain computation, and the line rules."""

import re

from tessera.llm import quality


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    covered = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 20 or 100 * len(covered) > 30 * len(words),
    }


def test_lines_made_up_of_matches_fail(spark):
    bad = [
        "« Previous | Home | Next »", "Home » Books » Poetry", "Home › Books › Poetry", "This site uses cookies.",
        "Copyright 2020 Example Ltd. All rights reserved.", "well well well well well, here.",
    ]
    df = spark.createDataFrame([(1, "\n".join(bad))], "doc_id long, text string")
    assert quality.assess(df).first()["text"] == ""


def test_notices_in_four_languages_fail(spark):
    notices = ["All Rights Reserved", "Alle Rechte vorbehalten.", "TODOS LOS DERECHOS RESERVADOS", "Tous droits réservés", "Politique de Confidentialité"]
    rows = quality.assess(spark.createDataFrame([(1, "\n".join(notices))], "doc_id long, text string")).collect()
    assert rows[0]["text"] == ""
