"""What held when: friendships and profiles over time, and tests against the past."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinship.operators import hubs
from kinship.operators import snapshots as S
from kinship.operators.latest import latest_per_key
from kinship.plans import common
from kinship.session import checkpoint_root
from kinship.sources.lines import parse_profile_lines
from kinship.streaming import changelog

PROFILE_FIELDS = ["field_1", "address", "state", "zip", "birth_raw"]
PROFILE_STORE_SCHEMA = ("user_id string, landed_at timestamp, source_file string, line_no int, "
                        + ", ".join(f"{name} string" for name in PROFILE_FIELDS))


def audit_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """taken_at, user_id, friend_id, side for every change that the feed lost or invented since the snapshot before."""
    return S.feed_errors(common.friend_snapshots(spark, base), common.friend_events(spark, base))


def friendship_history(spark: SparkSession, base: str) -> DataFrame:
    """user_id, friend_id, valid_from, valid_to: who was friends with whom at any moment."""
    return S.friendship_periods(common.friend_snapshots(spark, base), common.friend_events(spark, base))


def save_friendship_history(spark: SparkSession, base: str, path: str) -> None:
    """Write the history as Parquet into a new folder, one row per pair and period."""
    friendship_history(spark, base).write.mode("errorifexists").parquet(path)


def last_profile_lines(lines: DataFrame) -> DataFrame:
    """The last profile line of every user and landing time; a later line of the same delivery corrects an earlier one."""
    parsed = parse_profile_lines(lines.where("line != ''"), keep=["landed_at", "source_file", "line_no"])
    return latest_per_key(parsed, ["user_id", "landed_at"], ["source_file", "line_no", *PROFILE_FIELDS], ["source_file", "line_no"])


def profile_versions(last_lines: DataFrame) -> DataFrame:
    """user_id, valid_from, valid_to and the profile fields: a version lasts until a line changes one of its fields."""
    in_time, fields = Window.partitionBy("user_id").orderBy("landed_at"), F.struct(*PROFILE_FIELDS)
    return (last_lines.withColumn("before", F.lag(fields).over(in_time)).where(~fields.eqNullSafe(F.col("before")))
            .select("user_id", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
                    *PROFILE_FIELDS))


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each user's profile with the time it was valid; the current one has no end."""
    return profile_versions(last_profile_lines(common.profile_lines(spark, base)))


def save_profile_history(spark: SparkSession, base: str, path: str) -> None:
    """Write the versions as Parquet into a new folder, one row per (user_id, valid_from)."""
    profile_history(spark, base).write.mode("errorifexists").parquet(path)


def add_profile_lines(store: str, batch: int, lines: DataFrame) -> None:
    """Merge newly landed profile lines into a store, in any order; adding lines again changes nothing."""
    changelog.write_batch(last_profile_lines(lines), os.path.join(store, "profiles"), batch)


def stored_profile_history(spark: SparkSession, store: str) -> DataFrame:
    """The profile versions by all lines added to the store: a changed profile has closed the one before."""
    return profile_versions(changelog.current(
        spark, os.path.join(store, "profiles"), PROFILE_STORE_SCHEMA, ["user_id", "landed_at"],
        ["source_file", "line_no", *PROFILE_FIELDS], ["source_file", "line_no"]))


def recommendation_backtest(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """taken_at, rank, n_offered, n_taken, hit_rate: how many past recommendations users then followed.

    Recommends from every snapshot that has a later one, and counts which
    candidates the user added in between.  All snapshots are recommended from
    at once: each id carries its snapshot's number, which makes them separate
    parts of one graph.
    """
    snapshots = common.friend_snapshots(spark, base)
    moments = S.snapshot_moments(snapshots)

    def numbered(column: str):
        return F.concat_ws(":", "step", column).alias(column)

    checkpoint_root(spark)
    friends = (S.snapshot_pairs(snapshots).where(F.col("step") < F.size(moments) - 1)
               .groupBy(numbered("user_id")).agg(F.collect_set(numbered("friend_id")).alias("nbrs"))
               .checkpoint())  # recommending reads the lists many times
    edges = friends.select("user_id", F.explode("nbrs").alias("friend_id"))
    offered = hubs.recommendations_exact(friends, edges, n).select("user_id", F.col("candidate").alias("friend_id"), "rank")
    added = (S.feed_changes(common.friend_events(spark, base), snapshots).where("added and step > 0")
             .withColumn("step", F.col("step") - 1)
             .select(numbered("user_id"), numbered("friend_id"), F.lit(1).alias("taken")).distinct())
    return (offered.join(added, ["user_id", "friend_id"], "left")
            .groupBy(F.substring_index("user_id", ":", 1).cast("int").alias("step"), "rank")
            .agg(F.count(F.lit(1)).alias("n_offered"), F.count("taken").alias("n_taken"))
            .select(F.get(moments, F.col("step")).alias("taken_at"), "rank", "n_offered", "n_taken",
                    (F.col("n_taken") / F.col("n_offered")).alias("hit_rate")))
