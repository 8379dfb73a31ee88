"""Quality rules that clean line by line before they judge a document.

Every line is tested on its own. Lines that fail are removed, and a document
that loses too much of its text that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import BLANK, WORD, document, let

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
# Phrases of notices in English, German, Spanish and French.
BOILERPLATE = (
    r"(?iu)all rights reserved|\bcookies?\b|privacy policy|terms of (?:use|service)|lorem ipsum|enable javascript"
    r"|\blicensed under\b|\breleased under\b|creative commons|\bcopyright\b"
    r"|alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen"
    r"|todos los derechos reservados|política de privacidad|condiciones de uso"
    r"|tous droits réservés|politique de confidentialité|conditions d['’]utilisation"
)
# Possessive, so that Java's regex engine repeats in a loop and not by recursion.
SAME_WORD = r"(?<!\S)(\S+)(?:\s+\1(?!\S)){3,}+"
# Marks that end sentences in any script, and the scripts that have none or seldom use them.
SENTENCE = r"[.!?…‽。．｡！？؟۔؞।॥።፧፨։՜՞။៕។།༎᠃᠉᙮꓿꘎꘏꛳꛷꯫𑁇𑁈]|\p{IsThai}|\p{IsLao}|\p{IsKhmer}|\p{IsMyanmar}|\p{IsTibetan}|\p{IsJavanese}|\p{IsBalinese}"
ENTRY = r"^\s*(?:[-*+•·‣–—]|\(?\p{Alnum}{1,3}[).:])\s"
BLANK_LINES = r"(?<=\n)(?=[\x20\t\r]*\n)"
BAR = r" [|»›] "
STRETCH = 40  # longest entry of a menu


def repeated_words(words: Column) -> Column:
    """How many of ``words`` stand in a window of 8 words that occurs twice or more.

    Windows are compared by 64-bit hashes. Texts with no repeated window, most
    of them, need no sort.
    """
    hashes = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))),
    )

    def covered(windows: Column) -> Column:
        found = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            found,
            lambda s: F.filter(
                s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
            ),
        )
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])),
            start,
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    counted = let(hashes, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def letters(text: Column) -> Column:
    """How many characters aren't blank."""
    return F.length(F.regexp_replace(text, BLANK, ""))


def fills(line: Column, pattern: str) -> Column:
    """Whether over a tenth of a line's characters match ``pattern``."""
    return line.rlike(pattern) & (10 * letters(F.regexp_replace(line, pattern, "")) < 9 * letters(line))


def is_menu(line: Column) -> Column:
    """Whether a line has two bars or more and over half of its text in short
    stretches between them. Guillemets around a quotation aren't bars."""
    unquoted = F.regexp_replace(F.regexp_replace(line, "‹([^‹›|]*)›", "$1"), "«([^«»|]*)»", "$1")
    text = lambda stretches: F.length(F.array_join(stretches, ""))
    return line.rlike(f"{BAR}.*{BAR}") & let(
        F.split(unquoted, BAR),
        lambda all_: (F.size(all_) > 2) & (2 * text(F.filter(all_, lambda s: F.length(s) <= STRETCH)) > text(all_)),
    )


def line_passes(line: Column, in_sentences: Column) -> Column:
    """Whether a line reads as text. It fails if over a tenth of its characters
    are symbols, stand in runs of one word said four times or more, or belong to
    boilerplate phrases, if it is a menu, if it shouts (four or more words
    without a lower-case letter), or if it has ten or more words, isn't an entry
    of a list and its paragraph isn't ``in_sentences``. So one small match
    doesn't fail a long line. Blank lines pass."""
    n_words = F.regexp_count(line, F.lit(WORD))
    return ~(
        (10 * F.regexp_count(line, F.lit(SYMBOLS)) > letters(line))
        | is_menu(line)
        | fills(line, SAME_WORD)
        | ((n_words >= 4) & line.rlike(r"\p{Lu}") & ~line.rlike(r"\p{Ll}"))
        | (~in_sentences & (n_words >= 10) & ~line.rlike(ENTRY))
        | fills(line, BOILERPLATE)
    )


def clean(text: Column) -> Column:
    """A text without the lines that fail. Sentence marks count for the whole
    paragraph, as wrapped prose has long sentences over several lines."""

    def passing(paragraph: Column) -> Column:
        kept = lambda marked: F.array_join(F.filter(F.split(paragraph, "\n"), lambda line: line_passes(line, marked)), "\n")
        return let(paragraph.rlike(SENTENCE), kept)

    return F.array_join(F.transform(F.split(text, BLANK_LINES), passing), "")


def assess(documents: DataFrame, max_lost: float = 0.6, min_words: int = 20, whole: bool = False) -> DataFrame:
    """Clean and judge every whole text.

    Returns ``document`` (a struct of ``doc_id``, or of the ``whole`` row), ``text`` (the lines that pass), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under ``min_words`` words, or over 30% of them repeated),
    ``lost`` (the share of characters in removed lines) and ``kept`` (not
    failed, and at most ``max_lost`` lost). A null or empty text has no words
    and isn't kept. Repeated rows are judged alike. Only ``doc_id`` and
    ``text`` are used, and each row on its own, without a shuffle.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measures = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )
    duplicates = let(worded, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
    failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    lost = 1 - F.length("cleaned") / F.greatest(F.col("n_chars"), F.lit(1))
    return (
        documents.select(
            document(documents, whole),
            measures.alias("m"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            duplicates.alias("n_dup_lines"),
            clean(text).alias("cleaned"),
            F.length(text).alias("n_chars"),
        )
        .select("*", failed.alias("base_failed"), lost.alias("lost"))
        .select(
            "document", F.col("cleaned").alias("text"), "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
            "base_failed", "lost", (~F.col("base_failed") & (F.col("lost") <= max_lost)).alias("kept"),
        )
    )
