"""Dated snapshots of all friendships, held against the change feed.

A snapshot row lists one user's friends at ``taken_at``; all rows of one
moment form a snapshot.  The moments are few (one per snapshot), so they
travel as one sorted array that Spark computes while the job runs.  With it,
each row finds its own place between the snapshots: a *step* of k means after
snapshot k - 1 and up to snapshot k, counted from 0.  Everything else is
grouping by pair, so no user's or moment's rows meet in one task.

Pairs are directed.  Null ids and pairs of a user with themselves are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.events import valid_pair_events


def snapshot_moments(snapshots: DataFrame) -> Column:
    """The moments of all snapshots in order, as an array."""
    return snapshots.agg(F.sort_array(F.collect_set("taken_at"))).scalar()


def snapshot_pairs(snapshots: DataFrame) -> DataFrame:
    """taken_at, step, user_id, friend_id for all listed friends; repeated user rows repeat their pairs."""
    return (snapshots.select("taken_at", (F.array_position(snapshot_moments(snapshots), F.col("taken_at")) - 1).cast("int").alias("step"),
                             "user_id", F.explode(F.array_distinct("friends")).alias("friend_id"))
            .where("friend_id != user_id"))


def feed_changes(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """step, user_id, friend_id, event_time, event_id, added for every valid event."""
    placed = F.sort_array(F.array_append(snapshot_moments(snapshots), F.col("event_time")))  # the first equal moment counts
    return valid_pair_events(events).where("friend_id != user_id").select(
        (F.array_position(placed, F.col("event_time")) - 1).cast("int").alias("step"), "user_id", "friend_id",
        "event_time", "event_id", (F.col("action") == "add").alias("added"))


def feed_errors(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """taken_at, user_id, friend_id, side where a snapshot differs from the one before it plus the feed's changes."""
    moments = snapshot_moments(snapshots)
    held = snapshot_pairs(snapshots).select(
        "user_id", "friend_id", F.inline(F.array(F.struct("step", F.lit(True).alias("now")),
                                                 F.struct((F.col("step") + 1).alias("step"), F.lit(False).alias("now")))))
    changes = feed_changes(events, snapshots).select(
        "user_id", "friend_id", "step", F.struct("event_time", "event_id", "added").alias("change"))
    pairs = (held.unionByName(changes, allowMissingColumns=True).where(F.col("step").between(1, F.size(moments) - 1))
             .groupBy("step", "user_id", "friend_id")
             .agg(F.coalesce(F.bool_or("now"), F.lit(False)).alias("found"),
                  F.coalesce(F.max("change")["added"], F.bool_or(~F.col("now")), F.lit(False)).alias("expected")))
    return pairs.where("found != expected").select(
        F.get(moments, F.col("step")).alias("taken_at"), "user_id", "friend_id",
        F.when(F.col("found"), "snapshot_only").otherwise("expected_only").alias("side"))


def friendship_periods(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """user_id, friend_id, valid_from, valid_to for every unbroken period of a friendship.

    Each pair gets a point wherever its state may change.  A missing pair has
    no row in a snapshot, so its end is a point that the snapshot or change
    before it hands on; it yields if the pair is there after all.
    """
    moments = snapshot_moments(snapshots)

    def point(moment: Column, weight: int, exists: Column) -> Column:
        event = F.col("event_id") if weight == 0 else F.lit(None)
        return F.struct(moment.alias("moment"), F.struct(
            F.lit(weight).alias("weight"), event.cast("long").alias("event_id"), exists.alias("exists")).alias("state"))

    missing = F.lit(False)
    held = snapshot_pairs(snapshots).select("user_id", "friend_id", F.inline(F.array(
        point(F.col("taken_at"), 2, F.lit(True)), point(F.get(moments, F.col("step") + 1), 1, missing))))
    changed = (feed_changes(events, snapshots).where((F.col("step") > 0) | (F.size(moments) == 0))
               .select("user_id", "friend_id", F.inline(F.array(
                   point(F.col("event_time"), 0, F.col("added")), point(F.get(moments, F.col("step")), 1, missing)))))
    in_time = Window.partitionBy("user_id", "friend_id").orderBy("moment")
    return (held.unionByName(changed).where("moment is not null")
            .groupBy("user_id", "friend_id", "moment").agg(F.max("state")["exists"].alias("exists"))
            .withColumn("before", F.lag("exists", 1, False).over(in_time)).where("exists != before")
            .withColumn("valid_to", F.lead("moment").over(in_time)).where("exists")
            .select("user_id", "friend_id", F.col("moment").alias("valid_from"), "valid_to"))
