"""Latest row per key: the upsert rule of the keyed tables.

A later delivery replaces an earlier one.  "Later" is the ordering
``landed_at, source_file, line_no`` -- never arrival order -- so building a
table from all rows at once, or file by file in any order, gives the same
result, and replaying a file changes nothing.

``max_by`` over a struct key is a single hash aggregation with map-side
partial aggregation: each key's candidates are reduced before the shuffle,
so a user delivered many times costs one row per task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_ORDER = ["landed_at", "source_file", "line_no"]


def latest_per_key(df: DataFrame, keys: list[str], payload: list[str],
                   order: list[str] | None = None) -> DataFrame:
    """One row per key holding the payload columns of the greatest ``order`` row."""
    order = order or DELIVERY_ORDER
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in payload])
