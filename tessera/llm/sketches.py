"""Fingerprints of documents as invertible Bloom lookup tables.

A text is cut into paragraphs, and each one's digest is folded into three
cells of a small table. Subtracting the tables of two versions cancels what
they share. Cells left with one digest give it away, and taking it out of its
other cells frees more, until the digests that differ are known. If a table is
too small for the difference, a larger one is tried.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import let

PARAGRAPH = 240  # longest paragraph; longer lines are cut
CELLS = 36  # of a fingerprint
RETRY = 4  # how much larger the second table is


def digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs: its lines, cut every
    ``PARAGRAPH`` characters from their start, without blank ones."""
    paragraphs = F.regexp_extract_all(text, F.lit(rf"([^\n]{{1,{PARAGRAPH}}})"))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _places(digest: Column, cells: int) -> list[Column]:
    """A digest's cell in each third of the table."""
    third = cells // 3
    return [F.pmod(F.shiftright(digest, 20 * k), F.lit(third)).cast("int") + third * k for k in range(3)]


def table(own: Column, cells: int) -> Column:
    """The table of an array of digests: per cell, the digests that fall there
    and their check values, each combined by exclusive or."""
    placed = F.transform(own, lambda d: F.struct(d.alias("d"), F.xxhash64(d).alias("c"), F.array(*_places(d, cells)).alias("at")))

    def cell(all_placed: Column, i: Column) -> Column:
        mine = F.filter(all_placed, lambda x: F.array_contains(x["at"], i))
        start = F.struct(F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("c"))
        return F.aggregate(mine, start, lambda a, x: F.struct(a["d"].bitwiseXOR(x["d"]).alias("d"), a["c"].bitwiseXOR(x["c"]).alias("c")))

    return let(placed, lambda p: F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), lambda i: cell(p, i)))


def difference(a: Column, b: Column, cells: int) -> Column:
    """How many digests two tables differ by, or null if peeling gets stuck."""
    left = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: F.struct(
        x["a"]["d"].bitwiseXOR(x["b"]["d"]).alias("d"), x["a"]["c"].bitwiseXOR(x["b"]["c"]).alias("c")
    ))

    def peel(state: Column, _: Column) -> Column:
        def without(pure: Column, places: Column) -> Column:
            taken = lambda x: F.struct(x["d"].bitwiseXOR(pure["d"]).alias("d"), x["c"].bitwiseXOR(pure["c"]).alias("c"))
            return F.transform(state["cells"], lambda x, i: F.when(F.array_contains(places, i), taken(x)).otherwise(x))

        def remove(pure: Column) -> Column:
            rest = let(F.array(*_places(pure["d"], cells)), lambda places: without(pure, places))
            return F.when(pure.isNull(), F.struct(state["cells"].alias("cells"), state["n"].alias("n"), F.lit(True).alias("over"))).otherwise(
                F.struct(rest.alias("cells"), (state["n"] + 1).alias("n"), F.lit(False).alias("over"))
            )

        pure = F.get(F.filter(state["cells"], lambda x: (x["c"] != 0) & (x["c"] == F.xxhash64(x["d"]))), F.lit(0))
        return F.when(state["over"], state).otherwise(let(pure, remove))

    start = F.struct(left.alias("cells"), F.lit(0).alias("n"), F.lit(False).alias("over"))
    empty = lambda s: ~F.exists(s["cells"], lambda x: (x["d"] != 0) | (x["c"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(cells)), start, peel, lambda s: F.when(empty(s), s["n"]))


def likeness(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """The share of paragraphs that two texts have in common (0 to 1; 1 if both
    have none), from the number of digests that differ.

    ``a`` and ``b`` are their digests. If neither their fingerprints nor tables
    ``RETRY`` times as large can be peeled, the digests themselves are compared.
    """
    small = difference(table_a, table_b, CELLS)
    large = difference(table(a, CELLS * RETRY), table(b, CELLS * RETRY), CELLS * RETRY)
    exact = F.size(a) + F.size(b) - 2 * F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b)
    # More digests than cells can't be told apart, so such tables aren't tried.
    apart = F.abs(F.size(a) - F.size(b))
    differ = F.coalesce(F.when(apart <= CELLS, small), F.when(apart <= CELLS * RETRY, large), exact)
    return let(differ, lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))


def written(cells: Column) -> Column:
    """A table as text: 32 hexadecimal digits for each cell."""
    return F.array_join(F.transform(cells, lambda x: F.concat(F.lpad(F.hex(x["d"]), 16, "0"), F.lpad(F.hex(x["c"]), 16, "0"))), "")


def _below(limits: list[int], value: Column) -> Column:
    """How many of the ascending ``limits`` are less than the value, by halving."""
    known = F.split(F.lit(",".join(map(str, limits))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(limits).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(known, n + step - 1) < value, n + step).otherwise(n))


def with_next(documents: DataFrame, per_range: int = 100_000, least: int = 200) -> DataFrame:
    """Each document with the one that follows it by descending ``doc_id``, the
    first following the last: ``doc_id``, ``text``, ``own`` (its digests),
    ``next_text`` and ``next_own``.

    Rows are put in order within ranges of ``doc_id``, of about ``per_range``
    rows each, or ``least`` ranges if that makes more. The first row of each
    range also stands at the end of the range before it, so no task holds more
    than a range. Null ids come last, equal ids in the order of their texts'
    hashes, and a single row follows itself. An id that fills several ranges is
    cut by these hashes, so only copies of a whole row can't be parted.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ranges = max(documents.count() // per_range, least)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = documents.select(F.percentile_approx(place, shares, 10 * ranges)).first()[0] or [0]
    filled = {v: n for v, n in Counter(bounds).items() if n > 1}  # ids that fill several ranges, and how many
    part, within = F.lit(max(filled.values(), default=0)), F.lit(0).cast("long")
    if filled:
        parts = F.map_from_arrays(*[F.split(F.lit(",".join(map(str, c))), ",").cast("array<long>") for c in (filled, filled.values())])[place]
        share = F.floor((F.xxhash64(text) / F.lit(2.0**64) + 0.5) * parts)
        part, within = F.coalesce(F.least(share, parts - 1), part), F.when(parts.isNotNull(), F.xxhash64(text)).otherwise(within)
    of_range = (part - _below(sorted(set(bounds)), place) * (max(filled.values(), default=0) + 1)).cast("long")

    # One row for each range: its first row, and the range before it, which that row also ends.
    first = F.max(F.struct(place.alias("place"), F.bitwise_not(within).alias("within"))).alias("first")
    tops = documents.groupBy(of_range.alias("range")).agg(first)
    chain = Window.orderBy("range")
    last = F.max("range").over(chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = tops.select(F.col("range").alias("own_range"), "first", F.coalesce(F.lag("range").over(chain), last).alias("also"))

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("hash"), of_range.alias("own_range"),
        F.struct(place.alias("place"), F.bitwise_not(within).alias("within")).alias("first"),
    ).join(F.broadcast(ends), ["own_range", "first"], "left")
    seats = F.array(F.struct(F.col("own_range").alias("range"), F.lit(False).alias("guest")), F.struct(F.col("also").alias("range"), F.lit(True).alias("guest")))
    window = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "hash")
    return (
        rows.select("doc_id", "text", "hash", digests(F.col("text")).alias("own"), F.explode(F.filter(seats, lambda s: s["range"].isNotNull())).alias("seat"))
        .select("doc_id", "text", "hash", "own", "seat.range", "seat.guest")
        .select("*", F.lead("text").over(window).alias("next_text"), F.lead("own").over(window).alias("next_own"))
        .filter(~F.col("guest"))
        .select("doc_id", "text", "own", "next_text", "next_own")
    )


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and its edited version, whose last third is
    the start of the next document's text (``with_next``).

    Returns ``doc_id``, ``n_chars``, ``edited`` (text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: how like the
    text's fingerprint is to the edited text's and the next text's. Equal
    texts have equal fingerprints. Null texts count as empty, and an empty
    text's fingerprint is all zeros. Only ``doc_id`` and ``text`` are read.
    """
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    return (
        with_next(documents)
        .select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own", digests(edited).alias("edited_own"))
        .select("*", *[table(F.col(c), CELLS).alias(f"{c}_table") for c in ("own", "edited_own", "next_own")])
        .select(
            "doc_id", "n_chars", "edited",
            written(F.col("own_table")).alias("fingerprint"),
            written(F.col("edited_own_table")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited_own"), F.col("own_table"), F.col("edited_own_table")).alias("near_edited"),
            likeness(F.col("own"), F.col("next_own"), F.col("own_table"), F.col("next_own_table")).alias("near_next"),
        )
    )
