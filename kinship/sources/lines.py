"""Readers for raw friend-list, profile and score lines.

Every raw table has the same origin columns: ``line_id`` (unique),
``source_file``, ``line_no`` (1-based within the file), ``landed_at`` (when
the file landed) and ``line`` (the text as stored).  They come either from a
Parquet table that already holds the lines or from landed text files
(``text_lines``).  The parsers only add columns computed from ``line`` with
built-in expressions, so they stay inside whole-stage codegen and never
shuffle.

Line formats:

* friend lists: ``user_id<TAB>f1,f2,...`` -- the list is trimmed as a whole,
  tokens and the id are not.
* profiles: comma-separated fields without quoting; the jobs use positions
  0 (id), 1 (first name, used as a grouping key), 3 (street address),
  5 (state), 6 (zip) and 10 (birth date).
* scores: ``key<TAB>average`` written by an earlier run.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinship.functions.text import java_split, java_trim, number_or_null, split_tokens

ORIGIN_COLUMNS = ["line_id", "source_file", "line_no", "landed_at"]
FRIEND_LINE_COLUMNS = ["line_id", "user_id", "friends", "n_fields"]
# Field positions in a profile line (0-based).
PROFILE_POSITIONS = {"user_id": 0, "field_1": 1, "address": 3, "state": 5, "zip": 6, "birth_raw": 10}
PROFILE_COLUMNS = ["line_id", "user_id", "field_1", "address", "state", "zip", "birth_raw", "n_fields"]


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def text_lines(spark: SparkSession, path: str, landed_at: str | None = None) -> DataFrame:
    """Read landed text files into the raw line layout.

    Only LF ends a line, so a trailing CR and all other text stay as they landed.
    ``line_no`` is the exact 1-based line number inside each file, computed
    without pulling a file into one task: rows are numbered within each input
    split, each split's offset is the running count of the splits before it
    in the same file (a tiny aggregate), and the two are added.  ``line_id``
    is unique but not dense.  ``landed_at`` is the given timestamp, else the
    file's modification time.
    """
    raw = (
        spark.read.format("text").option("lineSep", "\n").load(path)
        .select(
            F.col("value").alias("line"),
            F.input_file_name().alias("source_file"),
            F.input_file_block_start().alias("_block"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
        )
    )
    # Position within the split: ids are consecutive inside one partition.
    blocks = raw.groupBy("source_file", "_block", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first_id"))
    per_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    out = raw.join(blocks.select("source_file", "_block", "_part", "_offset", "_first_id"),
                   ["source_file", "_block", "_part"])
    landed = F.lit(landed_at).cast("timestamp") if landed_at else F.col("_mtime")
    return out.select(
        "line_id",
        "source_file",
        (F.col("_offset") + F.col("line_id") - F.col("_first_id") + 1).cast("int").alias("line_no"),
        landed.alias("landed_at"),
        "line",
    )


def import_landed_text(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The lines of several landed text folders, given as {name: path}, with the folder's name in front."""
    parts = [text_lines(spark, path).select(F.lit(name).alias("folder"), *ORIGIN_COLUMNS, "line")
             for name, path in folders.items()]
    return reduce(DataFrame.unionByName, parts)


def save_landed_text(spark: SparkSession, folders: dict[str, str], base: str) -> None:
    """Write text folders, given as {table: path}, as the raw tables ``<base>/<table>.parquet`` that all jobs read."""
    for table, path in folders.items():
        text_lines(spark, path).write.mode("errorifexists").parquet(os.path.join(base, f"{table}.parquet"))


def parse_friend_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse ``user_id<TAB>list`` lines.

    ``n_fields`` counts TAB-separated fields after dropping trailing empty
    ones (an empty line counts 1).  ``user_id`` is the first field as is.
    ``friends`` is the second field trimmed, split on commas, trailing empty
    tokens dropped; an absent, blank or commas-only field gives [].
    ``keep`` names extra input columns to carry along.
    """
    fields = java_split("line", "\t")
    parsed = lines.select(
        *(keep or []),
        F.col("line_id"),
        fields.alias("_fields"),
    )
    return parsed.select(
        *(keep or []),
        "line_id",
        F.get("_fields", 0).alias("user_id"),
        F.coalesce(split_tokens(java_trim(F.get("_fields", 1)), ","),
                   F.array().cast("array<string>")).alias("friends"),
        F.size("_fields").cast("int").alias("n_fields"),
    )


def read_friend_lists(lines: DataFrame) -> DataFrame:
    """One parsed row per raw friend-list line: line_id, user_id, friends, n_fields."""
    return parse_friend_lines(lines)


def _profile_fields(fields: Column, positions: dict[str, int]) -> list[Column]:
    return [F.get(fields, pos).alias(name) for name, pos in positions.items()]


def parse_profile_lines(lines: DataFrame, keep: list[str] | None = None,
                        positions: dict[str, int] | None = None) -> DataFrame:
    """Split profile lines on commas and pick fields by position, untrimmed.

    ``positions`` maps output column names to 0-based field positions
    (default ``PROFILE_POSITIONS``).  Missing positions are null; an empty
    line gives user_id '' and nulls.  A comma inside an address shifts later
    fields; values are kept as they land.  ``n_fields`` counts fields after
    dropping trailing empty ones.
    """
    parsed = lines.select(*(keep or []), "line_id", java_split("line", ",").alias("_fields"))
    return parsed.select(
        *(keep or []),
        "line_id",
        *_profile_fields(F.col("_fields"), positions or PROFILE_POSITIONS),
        F.size("_fields").cast("int").alias("n_fields"),
    )


def read_profiles(lines: DataFrame) -> DataFrame:
    """One parsed row per raw profile line (see ``parse_profile_lines``)."""
    return parse_profile_lines(lines).select(*PROFILE_COLUMNS)


def parse_score_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse ``key<TAB>average`` lines: trimmed key, score as double or null."""
    fields = java_split(java_trim("line"), "\t")
    parsed = lines.select(*(keep or []), "line_id", fields.alias("_fields"))
    return parsed.select(
        *(keep or []),
        "line_id",
        F.coalesce(java_trim(F.get("_fields", 0)), F.lit("")).alias("key"),
        number_or_null(java_trim(F.get("_fields", 1))).alias("score"),
    )


def read_scores(lines: DataFrame) -> DataFrame:
    """One typed row per score line: line_id, key, score."""
    return parse_score_lines(lines)
