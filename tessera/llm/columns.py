"""Column helpers shared by the native operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the word rule has it: a word is a run of anything else.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body,
    or a lambda in it, uses it."""
    return F.transform(F.array(value), body)[0]


def document(documents: DataFrame, whole: bool) -> Column:
    """What an operator returns of each row, as the struct ``document``: the
    ``whole`` row, or just its ``doc_id``. In a struct, no name can clash."""
    return F.struct(*[F.col(f"`{c}`") for c in (documents.columns if whole else ["doc_id"])]).alias("document")
