"""Friendships that hold now: delivered friend lists, brought up to date with the change feed.

A user's current list is right as of the moment its file landed.  Later
changes come from the feed.  Both sources are reduced to one row per user or
pair before they meet, and both reductions are maxima, so it doesn't matter in
which order, how often or in how many batches lines and events arrive.

``add_deliveries`` keeps these reduced rows in a store: two change logs, one
keyed by user and one by pair.  ``stored_friendships`` reads the friendships
from it without going back to the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.operators import events as E
from kinship.operators.latest import DELIVERY_ORDER, latest_per_key
from kinship.operators.skew import lookup_join
from kinship.plans import common
from kinship.sources.lines import parse_friend_lines
from kinship.streaming import changelog

LIST_SCHEMA = "user_id string, friends array<string>, landed_at timestamp, source_file string, line_no int"
PAIR_SCHEMA = "user_id string, friend_id string, exists boolean, last_time timestamp, last_id bigint"


def dated_lists(friend_lines: DataFrame) -> DataFrame:
    """The current list of every user, with the place and time of its delivery."""
    parsed = parse_friend_lines(friend_lines, keep=DELIVERY_ORDER).where("n_fields = 2")
    return latest_per_key(parsed, ["user_id"], ["friends", *DELIVERY_ORDER])


def pair_changes(events: DataFrame) -> DataFrame:
    """What the latest event of every pair says, self pairs left out."""
    return E.pair_state_all(events).where("user_id != friend_id").select(
        "user_id", "friend_id", "exists", "last_time", "last_id")


def bring_up_to_date(lists: DataFrame, changes: DataFrame) -> DataFrame:
    """user_id, friend_id, source, since from one dated list per user and one change per pair.

    Only a pair's latest change can matter: if that is older than the list, so are all others.
    """
    landed = lists.select("user_id", "landed_at")
    newer = (lookup_join(changes, landed, "user_id", "left", spread="friend_id")
             .where("landed_at is null or last_time > landed_at").select("user_id", "friend_id", "exists", "last_time"))
    listed = (lists.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id"))
              .where("user_id != friend_id"))
    return (listed.join(newer, ["user_id", "friend_id"], "full")
            .where(F.coalesce("exists", F.lit(True)))
            .select("user_id", "friend_id", F.when(F.col("exists").isNull(), "list").otherwise("feed").alias("source"),
                    F.col("last_time").alias("since")))


def friendships_up_to_date(spark: SparkSession, base: str) -> DataFrame:
    """One row per friendship that holds now; source tells whether the list or the feed decided."""
    return bring_up_to_date(dated_lists(common.friend_lines(spark, base)), pair_changes(common.friend_events(spark, base)))


def add_deliveries(store: str, batch: int, friend_lines: DataFrame | None = None, events: DataFrame | None = None) -> None:
    """Merge friend-list lines and change events into the store.

    A newer list or event replaces an older one of its user or pair.  Adding
    the same rows again, as the same or another batch, changes nothing.
    """
    if friend_lines is not None:
        changelog.write_batch(dated_lists(friend_lines), os.path.join(store, "lists"), batch)
    if events is not None:
        changelog.write_batch(pair_changes(events), os.path.join(store, "pairs"), batch)


def stored_friendships(spark: SparkSession, store: str) -> DataFrame:
    """The friendships that hold by all deliveries added to the store."""
    lists = changelog.current(spark, os.path.join(store, "lists"), LIST_SCHEMA, ["user_id"],
                              ["friends", *DELIVERY_ORDER], DELIVERY_ORDER)
    changes = changelog.current(spark, os.path.join(store, "pairs"), PAIR_SCHEMA, ["user_id", "friend_id"],
                                ["exists", "last_time", "last_id"], ["last_time", "last_id"])
    return bring_up_to_date(lists, changes)


def save_friendships(spark: SparkSession, base: str, path: str) -> None:
    """Write the friendships that hold now as Parquet into a new folder, one row per (user_id, friend_id)."""
    friendships_up_to_date(spark, base).write.mode("errorifexists").parquet(path)
