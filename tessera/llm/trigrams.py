"""Boolean trigram queries: what a text must contain for a pattern to match it."""

from __future__ import annotations

import re
from itertools import product

# A query is a list of alternatives, each a set of trigrams that must all
# occur. None: the pattern has no trigram that it needs.
Query = list[frozenset[str]] | None
MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of ``pattern`` needs.

    The pattern's literals are followed as long as the strings they can spell
    are few. Each stretch of them gives a query, and the stretch with the
    longest trigram sets is taken.
    """
    stretches: list[set[str]] = []

    def spelled(items) -> set[str] | None:
        """The strings that a whole sub-pattern can spell, if they are few."""
        strings = {""}
        for name, value in items:
            own = _strings(name, value)
            if own is None or len(strings) * len(own) > MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, own)}
        return strings

    def _strings(name, value) -> set[str] | None:
        kind = str(name)
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "SUBPATTERN":
            return spelled(value[-1])
        if kind == "BRANCH":
            found = [spelled(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind == "MAX_REPEAT" and value[:2] == (0, 1):
            own = spelled(value[2])
            return None if own is None else own | {""}
        if kind == "MAX_REPEAT" and value[0] == value[1] <= 8:
            return spelled(list(value[2]) * value[0])
        return None

    strings = {""}
    for name, value in re._parser.parse(pattern):
        own = _strings(name, value)
        if own is None:
            stretches.append(strings)
            strings = {""}
        elif len(strings) * len(own) > MOST_STRINGS:
            stretches.append(strings)
            strings = own
        else:
            strings = {a + b for a, b in product(strings, own)}
    stretches.append(strings)
    needed = [s for s in stretches if min(map(len, s)) >= 3]
    if not needed:
        return None
    best = max(needed, key=lambda s: min(map(len, s)))
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)
