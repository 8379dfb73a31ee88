"""Personal data in texts, found from anchors.

An Aho-Corasick automaton passes over each text once and stops at anchors: an
at-sign, a plus sign, digits, URL schemes, and words that announce an account.
At an anchor, a parser for that kind expands to the boundaries of the value
and validates it. A value that fails is dropped, and the search for its kind
goes on behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE = KINDS[:4]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"(?:https?|ftp)://[^\s<>\"']+", re.IGNORECASE)
ACCOUNT = re.compile(r"(?:[ ]?(?:no|nr|number|id)\b\.?)?[ ]?[:#=]?[ ]?([A-Z]{0,2}[0-9][0-9A-Z]*(?:[ -][0-9A-Z]*[0-9][0-9A-Z]*)*)", re.IGNORECASE | re.ASCII)
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban(value: str) -> bool:
    """Whether an international account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, each with the parser's name."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    automaton.add_word("+", ("phone", 1))
    for digit in sorted(DIGITS):
        automaton.add_word(digit, ("number", 1))
    for scheme in ("http://", "https://", "ftp://", "HTTP://", "HTTPS://", "FTP://"):
        automaton.add_word(scheme, ("url", len(scheme)))
    for cue in CUES:
        for written in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(written, ("account", len(written)))
    automaton.make_automaton()
    return automaton


def find(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """All spans of a text as (start, end, kind), by start and then kind."""
    spans, after = [], dict.fromkeys(KINDS, 0)  # after: where the last match of a kind ended

    def number(at: int) -> None:
        """A dotted address or a card number whose first digit is at ``at``."""
        if at >= after["ip"] and (match := ADDRESS.match(text, at)):
            after["ip"] = match.end()
            parts = [part.lstrip("0") or "0" for part in match.groups()]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                spans.append((at, match.end(), "ip"))
        if at >= after["card"] and (match := CARD.match(text, at)):
            after["card"] = match.end()
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((at, match.end(), "card"))

    last = -2
    for end, (kind, size) in automaton.iter(text):
        at = end - size + 1
        if kind == "number":
            if at != last + 1 or at == after["card"]:  # the first digit of its run
                number(at)
            last = at
        elif kind == "email":
            start = at
            while start > after["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                after["email"] = match.end()
                spans.append((start, match.end(), "email"))
        elif at < after[kind]:
            continue
        elif kind == "phone":
            if match := PHONE.match(text, at):
                after["phone"] = match.end()
                if 10 <= sum(c in DIGITS for c in match[0]) <= 15:
                    spans.append((at, match.end(), "phone"))
        elif kind == "url":
            if match := URL.match(text, at):
                stop = at + len(match[0].rstrip(".,;:!?)"))
                after["url"] = match.end()
                spans.append((at, stop, "url"))
        elif not text[at - 1 : at].isalnum() and (match := ACCOUNT.match(text, end + 1)):
            after["account"] = match.end()
            value = re.sub("[ -]", "", match[1]).upper()
            if 6 <= len(value) <= 34 and (iban(value) if value[:2].isalpha() and len(value) >= 15 else sum(c in DIGITS for c in value) >= 6):
                spans.append((*match.span(1), "account"))
    spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return spans


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The personal data of every whole text: ``doc_id`` and ``spans``, an array
    of (kind, start, end) in code points, by start and then in the order of
    ``KINDS``. Null and empty texts have none; repeated rows give equal
    results. Only ``doc_id`` and ``text`` are read."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for a, b, k in find(text.as_py() or "", automaton)] for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, schema[1].type)], schema=schema)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        found, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
