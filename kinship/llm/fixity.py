"""Fixity audit of archive files: find damaged records by comparing hash trees.

Every record of an archive file is hashed.  Records whose offsets fall in one
range share a leaf node, FAN_OUT neighbouring nodes share a parent, and a
node's hash covers its children in order of offset.  Two replicas agree below
a node if its hashes agree, so the audit compares the top nodes and then looks
only below those that differ, down to single records.

Offsets, not positions in a list, decide where a record belongs.  A missing
record therefore changes its own branch and no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.session import checkpoint_root

RANGE_BYTES = 1 << 16
FAN_OUT = 32
LEVELS = 4  # nodes of the top level cover RANGE_BYTES * FAN_OUT ** 3 bytes (2 GiB); larger files have several


def _parent(node: Column) -> Column:
    return F.floor(node / FAN_OUT).cast("long")


def record_index(records: DataFrame) -> DataFrame:
    """(file, offset, length, digest) from records of (file, offset, data); null data counts as empty."""
    data = F.coalesce(F.col("data").cast("binary"), F.lit(b""))
    return records.select("file", "offset", F.length(data).cast("long").alias("length"), F.sha2(data, 256).alias("digest"))


def tree_levels(index: DataFrame) -> list[DataFrame]:
    """(file, node, digest) per level, from offset ranges up to the top nodes.

    A node's digest covers offsets, lengths and digests of what lies below it.
    """
    def combined(rows: DataFrame, *what: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(*what)))
        text = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", *(p[w].cast("string") for w in what))), "\n")
        return rows.groupBy("file", "node").agg(F.sha2(text, 256).alias("digest"))

    ranges = index.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES).cast("long"))
    levels = [combined(ranges, "offset", "length", "digest")]
    for _ in range(LEVELS - 1):
        children = levels[-1].select("file", _parent(F.col("node")).alias("node"), F.col("node").alias("child"), "digest")
        levels.append(combined(children, "child", "digest"))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    joined = left.withColumnRenamed("digest", "left_digest").join(
        right.withColumnRenamed("digest", "right_digest"), keys, "full_outer")
    return joined.where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``archive``.

    Both have columns (file, offset, data); (file, offset) names a record.
    Returns file, offset, status (changed, missing or added in the replica),
    length, digest and replica_length, replica_digest.  Equal replicas, and
    two empty ones, give no rows.
    """
    checkpoint_root(archive.sparkSession)
    sides = [record_index(records).checkpoint() for records in (archive, replica)]
    trees = [tree_levels(side) for side in sides]
    suspect = None
    for left, right in zip(*(reversed(tree) for tree in trees)):
        if suspect is not None:
            below = suspect.select("file", F.col("node").alias("parent"))
            left, right = (side.withColumn("parent", _parent(F.col("node"))).join(below, ["file", "parent"], "left_semi")
                           .drop("parent") for side in (left, right))
        suspect = _differing(left, right, ["file", "node"]).select("file", "node").checkpoint()
    left, right = (side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES).cast("long"))
                   .join(suspect, ["file", "node"], "left_semi").drop("node") for side in sides)
    found = _differing(left, right.withColumnRenamed("length", "replica_length"), ["file", "offset"])
    status = (F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "added")
              .otherwise("changed"))
    return found.select("file", "offset", status.alias("status"), "length", F.col("left_digest").alias("digest"),
                        "replica_length", F.col("right_digest").alias("replica_digest"))
