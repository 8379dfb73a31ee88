"""Join helpers: broadcasting a small side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# Bounds for a side to be broadcast to every task: rows, and bytes as
# measured by the rows' JSON text (close to their size in memory for the
# narrow lookups broadcast here).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def measured(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> tuple[DataFrame, bool]:
    """``small``, stored in the session's checkpoint folder, and whether it holds
    at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Its rows and bytes are observed while it is written, in the same pass. (A
    retried task can only make the observed size larger, which errs towards
    the shuffle join.)
    """
    checkpoint_root(small.sparkSession)
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in small.columns])))
    seen = Observation()
    stored = small.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).checkpoint(eager=True)
    return stored, seen.get["rows"] <= max_rows and (seen.get["bytes"] or 0) <= max_bytes


def checked_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``small``, marked for broadcast when it is within both bounds
    (:func:`measured`).

    Above either bound it is returned unmarked and the planner picks a shuffle
    join, with adaptive skew splitting. Broadcasting a lookup keyed on few
    values (such as category and price) keeps the large side from being
    shuffled onto a handful of hot keys.
    """
    stored, fits = measured(small, max_rows, max_bytes)
    return F.broadcast(stored) if fits else stored
