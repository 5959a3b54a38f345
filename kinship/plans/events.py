"""Batch jobs over the friendship change feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinship.operators import events as E
from kinship.operators.topk import top_k_per_group
from kinship.plans import common
from kinship.sources.sinks import write_lines
from kinship.streaming import changelog

EVENT_STORE_SCHEMA = "event_id bigint, user_id string, friend_id string, action string, event_time timestamp"


def friendship_state_from_events(spark: SparkSession, base: str) -> DataFrame:
    """user_id, friend_id, since, n_events for every friendship the feed leaves in place."""
    return E.friendship_state(common.friend_events(spark, base))


def follower_counts(spark: SparkSession, base: str) -> DataFrame:
    """friend_id, n_followers from the whole feed (batch form of the running count)."""
    return E.follower_counts(friendship_state_from_events(spark, base))


def late_event_report(spark: SparkSession, base: str, max_delay_seconds: int = 3600) -> DataFrame:
    """event_id, user_id, friend_id, delay_seconds for events received late.

    The delay filter runs before de-duplication, so only late rows are
    shuffled by event id.
    """
    ev = common.friend_events(spark, base)
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    late = ev.where(delay_us > F.lit(int(max_delay_seconds * 1_000_000)).cast("long")).select(
        "event_id", "user_id", "friend_id",
        F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"))
    return late.dropDuplicates(["event_id"])


def save_late_events(spark: SparkSession, base: str, path: str, max_delay_seconds: int = 3600) -> None:
    """Write the late events as Parquet into a new folder, for those who follow them up."""
    late_event_report(spark, base, max_delay_seconds).write.mode("errorifexists").parquet(path)


def add_events(store: str, batch: int, events: DataFrame) -> None:
    """Merge change events into a store, in any order; adding events again changes nothing."""
    valid = E.unique_events(E.valid_pair_events(events)).select("event_id", "user_id", "friend_id", "action", "event_time")
    changelog.write_batch(valid, os.path.join(store, "events"), batch)


def stored_friendship_state(spark: SparkSession, store: str) -> DataFrame:
    """The friendships that hold by all events added to the store: a later event replaces its pair's state.

    The store keeps the events, because the number of a pair's events must not count redelivered ones twice.
    """
    return E.friendship_state(changelog.read_log(spark, os.path.join(store, "events"), EVENT_STORE_SCHEMA))


def save_friendship_state(spark: SparkSession, base: str, path: str) -> None:
    """Write the friendships that hold as Parquet into a new folder, one row per (user_id, friend_id)."""
    friendship_state_from_events(spark, base).write.mode("errorifexists").parquet(path)


def daily_active_users_by_client(spark: SparkSession, base: str) -> DataFrame:
    """day, client, n_users, n_events: distinct users and events per UTC day and client.

    Copies share every column, so grouping by (day, client, user, event)
    removes them; the next aggregation counts events per user and the last
    counts users -- each step reduces rows before its shuffle.
    """
    ev = common.friend_events(spark, base).select(
        E.utc_day("event_time").alias("day"),
        F.coalesce("client", F.lit("unknown")).alias("client"),
        "user_id", "event_id")
    per_user = ev.groupBy("day", "client", "user_id").agg(
        F.count_distinct("event_id").alias("n"))
    return per_user.groupBy("day", "client").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").cast("long").alias("n_events"))


def weekly_retention(spark: SparkSession, base: str) -> DataFrame:
    """cohort_week, weeks_after, n_users, n_active, share: who comes back how many weeks after their first.

    Weeks start on Monday, in UTC.  Every cohort has a row for each week up to
    the last one with an event, also for weeks in which nobody was active.
    """
    week = F.floor((F.unix_date(E.utc_day("event_time")) - 4) / 7)  # day 4 after 1970-01-01 is a Monday
    users = (common.friend_events(spark, base).groupBy("user_id")
             .agg(F.min(week).alias("cohort"), F.collect_set(week).alias("weeks")))  # a set holds a number a week
    active = (users.select("cohort", F.explode("weeks").alias("week"))
              .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("n")))
    cohorts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("active"),
                                           F.max("week").alias("last"))
    last = F.max("last").over(Window.partitionBy(F.lit(0)))  # a row for each week in all
    grid = cohorts.withColumn("end", last).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("end") - F.col("cohort"))).alias("k"))
    n_users, n_active = F.get("counts", 0), F.get("counts", 1)
    counts = F.array(*(F.coalesce(F.try_element_at("active", F.col("cohort") + k), F.lit(0)) for k in (F.lit(0), F.col("k"))))
    return grid.withColumn("counts", counts).select(
        F.date_from_unix_date((F.col("cohort") * 7 + 4).cast("int")).alias("cohort_week"),
        F.col("k").cast("int").alias("weeks_after"), n_users.alias("n_users"), n_active.alias("n_active"),
        (n_active / n_users).alias("share"))


def approx_daily_active_users(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """day, n_users_est: HyperLogLog estimate of distinct acting users per UTC day.

    Sketches with 2^16 buckets have a relative standard error near 0.4%;
    small days stay in the sketch's exact list mode.
    """
    ev = common.friend_events(spark, base)
    sk = ev.groupBy(E.utc_day("event_time").alias("day")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    return sk.select("day", F.hll_sketch_estimate("sk").cast("long").alias("n_users_est"))


def hourly_friendship_changes(spark: SparkSession, base: str) -> DataFrame:
    """window_start, action, n_events, n_users per UTC hour of event time (whole feed)."""
    return hourly_changes(common.friend_events(spark, base))


def hourly_changes(events: DataFrame) -> DataFrame:
    """Hourly distinct events and users per valid action."""
    v = (events.withColumn("action", E.normalised_action("action"))
         .where(F.col("action").isNotNull())
         .select(E.hour_start("event_time").alias("window_start"), "action", "user_id", "event_id"))
    per_user = v.groupBy("window_start", "action", "user_id").agg(
        F.count_distinct("event_id").alias("n"))
    return per_user.groupBy("window_start", "action").agg(
        F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_users"))


def hot_accounts_hourly_top(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """window_start, rank, friend_id, n_adders: the k most-added accounts per hour."""
    v = E.valid_pair_events(common.friend_events(spark, base)).where(F.col("action") == "add")
    adders = (v.select(E.hour_start("event_time").alias("window_start"), "friend_id", "user_id")
              .groupBy("window_start", "friend_id")
              .agg(F.count_distinct("user_id").alias("n_adders")))
    ranked = top_k_per_group(adders, ["window_start"], [F.desc("n_adders"), F.asc("friend_id")], k)
    return ranked.select("window_start", "rank", "friend_id", "n_adders")


def friend_lists_from_events(spark: SparkSession, base: str) -> DataFrame:
    """user_id, friends (sorted, distinct), line: adjacency lines from the feed's state."""
    state = friendship_state_from_events(spark, base)
    per_user = state.groupBy("user_id").agg(
        F.sort_array(F.collect_set("friend_id")).alias("friends"))
    return per_user.select("user_id", "friends", F.concat(
        "user_id", F.lit("\t"), F.array_join("friends", ",")).alias("line"))


def save_friend_lists_from_events(spark: SparkSession, base: str, out: str) -> None:
    """Write the adjacency lines derived from the feed into a new folder."""
    write_lines(friend_lists_from_events(spark, base), "line", out)


def events_vs_lists_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """user_id, friend_id, side: friendships found only in the lists or only in the feed."""
    lists_edges = common.edges(spark, base).select(
        "user_id", "friend_id", F.lit(True).alias("in_lists"))
    event_edges = (friendship_state_from_events(spark, base)
                   .where(F.col("user_id") != F.col("friend_id"))
                   .select("user_id", "friend_id", F.lit(True).alias("in_events")))
    both = lists_edges.join(event_edges, ["user_id", "friend_id"], "full_outer")
    side = (F.when(F.col("in_lists").isNull(), "events_only")
            .when(F.col("in_events").isNull(), "lists_only"))
    return both.select("user_id", "friend_id", side.alias("side")).where(F.col("side").isNotNull())


__all__ = [
    "friendship_state_from_events",
    "follower_counts",
    "late_event_report",
    "daily_active_users_by_client",
    "approx_daily_active_users",
    "hourly_friendship_changes",
    "hot_accounts_hourly_top",
    "friend_lists_from_events",
    "events_vs_lists_reconciliation",
]


# Exact results as DuckDB statements.
_STATE = r"""
WITH v AS (
  SELECT DISTINCT event_id, user_id, friend_id,
         lower(regexp_replace(action, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS action, event_time
  FROM friend_events),
vv AS (SELECT * FROM v WHERE action IN ('add', 'remove') AND friend_id IS NOT NULL),
st AS (SELECT user_id, friend_id, arg_max(action, (event_time, event_id)) AS last_action,
              max(event_time) AS since_, count(DISTINCT event_id) AS n_events
       FROM vv GROUP BY user_id, friend_id),
state AS (SELECT user_id, friend_id, since_ AS since, n_events FROM st WHERE last_action = 'add')
"""

FRIENDSHIP_STATE_FROM_EVENTS_SQL = _STATE + "SELECT user_id, friend_id, since, n_events FROM state"

FOLLOWER_COUNTS_SQL = _STATE + """
SELECT friend_id, count(DISTINCT user_id) AS n_followers FROM state GROUP BY friend_id"""

FRIEND_LISTS_FROM_EVENTS_SQL = _STATE + """
, g AS (SELECT user_id, list_sort(list(DISTINCT friend_id)) AS friends FROM state GROUP BY user_id)
SELECT user_id, friends, user_id || chr(9) || array_to_string(friends, ',') AS line FROM g"""

LATE_EVENT_REPORT_SQL = """
SELECT DISTINCT event_id, user_id, friend_id,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM friend_events WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000"""

DAILY_ACTIVE_USERS_BY_CLIENT_SQL = """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(client, 'unknown') AS client,
       count(DISTINCT user_id) AS n_users, count(DISTINCT event_id) AS n_events
FROM friend_events GROUP BY 1, 2"""

HOURLY_FRIENDSHIP_CHANGES_SQL = r"""
WITH v AS (
  SELECT DISTINCT event_id, user_id,
         lower(regexp_replace(action, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS action,
         date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start
  FROM friend_events)
SELECT window_start, action, count(DISTINCT event_id) AS n_events, count(DISTINCT user_id) AS n_users
FROM v WHERE action IN ('add', 'remove') GROUP BY 1, 2"""

HOT_ACCOUNTS_HOURLY_TOP_SQL = r"""
WITH v AS (
  SELECT DISTINCT event_id, user_id, friend_id,
         lower(regexp_replace(action, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS action,
         date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start
  FROM friend_events),
c AS (SELECT window_start, friend_id, count(DISTINCT user_id) AS n_adders FROM v
      WHERE action = 'add' AND friend_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_adders DESC, friend_id) AS INTEGER) AS rank FROM c)
SELECT window_start, rank, friend_id, n_adders FROM r WHERE rank <= 3"""

DEDUP_FRIEND_EVENTS_SQL = """
SELECT DISTINCT event_id, user_id, friend_id, action, event_time, received_at, client FROM friend_events"""

EVENTS_VS_LISTS_RECONCILIATION_SQL = common.with_ctes(
    common.FRIEND_LISTS_SQL,
    _STATE.replace("WITH v AS", "v AS", 1),
    body="""
, s AS (SELECT user_id, friend_id FROM state WHERE user_id <> friend_id)
SELECT user_id, friend_id, 'lists_only' AS side FROM (SELECT user_id, friend_id FROM e EXCEPT SELECT * FROM s)
UNION ALL
SELECT user_id, friend_id, 'events_only' AS side FROM (SELECT * FROM s EXCEPT SELECT user_id, friend_id FROM e)""")
