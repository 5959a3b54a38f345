"""Erasing users from all stored tables, for example on their own request.

A text names a user when it equals their id once characters up to U+0020 are
trimmed from its ends.  Rows that belong to an erased user, or to a request or
event about them, are removed.  Friend lists of others lose the elements that
name them and keep all other text byte for byte.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.text import java_trim
from kinship.sources.lines import load_table

ROW_IDS = {"friend_lists": "line_id", "profile_lines": "line_id", "score_lines": "line_id",
           "pair_requests": "request_id", "friend_events": "event_id"}


def _names(text: Column, ids: Sequence[str]) -> Column:
    return F.coalesce(java_trim(text).isin(list(ids)), F.lit(False))


def _removed(table: str, ids: Sequence[str]) -> Column:
    """Whether a row belongs to, or is about, an erased user."""
    if table == "pair_requests":
        return _names(F.col("user_a"), ids) | _names(F.col("user_b"), ids)
    if table == "friend_events":
        return _names(F.col("user_id"), ids) | _names(F.col("friend_id"), ids)
    return _names(F.substring_index("line", "," if table == "profile_lines" else "\t", 1), ids)


def _without_mentions(ids: Sequence[str]) -> Column:
    """A friend-list line whose second field no longer lists the erased users."""
    fields = F.split("line", "\t", -1)
    friends = F.split(F.get(fields, 1), ",", -1)
    kept = F.filter(friends, lambda friend: ~_names(friend, ids))
    rest = F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0)))
    rewritten = F.array_join(F.concat(F.slice(fields, 1, 1), F.array(F.array_join(kept, ",")), rest), "\t")
    return F.when(F.size(kept) < F.size(friends), rewritten).otherwise(F.col("line"))


def cleaned(table: str, rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The rows of a table that stay, without mentions of the erased users; columns are unchanged."""
    rows = rows.where(~_removed(table, ids))
    return rows.withColumn("line", _without_mentions(ids)) if table == "friend_lists" else rows


def changes(table: str, rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """source_table, row_id, change, line for every row that is removed or rewritten."""
    removed = _removed(table, ids)
    line = F.when(~removed, _without_mentions(ids)) if table == "friend_lists" else F.lit(None).cast("string")
    touched = removed | (line != F.col("line")) if table == "friend_lists" else removed
    found = rows.where(touched).select(
        F.lit(table).alias("source_table"), F.col(ROW_IDS[table]).alias("row_id"),
        F.when(removed, "removed").otherwise("rewritten").alias("change"), line.alias("line"))
    return found.dropDuplicates(["row_id"]) if table == "friend_events" else found  # events can come twice


def erase_users(spark: SparkSession, base: str, ids: Sequence[str] = ("3", "25")) -> DataFrame:
    """What erasing the given users changes in the tables of ``base``; changes nothing itself."""
    return reduce(DataFrame.unionByName, (changes(t, load_table(spark, base, t), ids) for t in ROW_IDS))


def save_without_users(spark: SparkSession, base: str, out: str, ids: Sequence[str]) -> None:
    """Write cleaned copies of all tables below the folder ``out``; the tables of ``base`` stay as they are."""
    for table in ROW_IDS:
        cleaned(table, load_table(spark, base, table), ids).write.mode("errorifexists").parquet(
            os.path.join(out, f"{table}.parquet"))
