"""Streaming jobs.

Every job reads a landing folder as a stream, filtered to a file-name
pattern (``table_stream``), and runs with ``trigger(availableNow=True)`` by
default: it processes everything that has landed since the last run, in
micro-batches of at most ``max_files`` files, then stops.  Called again
with the same ``state_dir`` it resumes from its checkpoint.  A scheduler
can equally run it with a processing-time trigger.

Each job returns the DataFrame of its current result, read from what the
stream wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.operators import events as E
from kinship.operators.latest import DELIVERY_ORDER, latest_per_key
from kinship.plans.reports import users_with_friends_from
from kinship.session import work_dir
from kinship.sources.lines import parse_friend_lines, parse_profile_lines
from kinship.streaming import changelog

LINE_SCHEMA = "line_id bigint, source_file string, line_no int, landed_at timestamp, line string"
EVENT_SCHEMA = ("event_id bigint, user_id string, friend_id string, action string, "
                "event_time timestamp, received_at timestamp, client string")
LIST_LOG_SCHEMA = ("user_id string, friends array<string>, line_id bigint, "
                   "landed_at timestamp, source_file string, line_no int")
PROFILE_LOG_SCHEMA = ("user_id string, field_1 string, address string, state string, zip string, "
                      "birth_raw string, line_id bigint, landed_at timestamp, source_file string, "
                      "line_no int")
PAIR_LOG_SCHEMA = ("user_id string, friend_id string, exists boolean, since timestamp, "
                   "last_time timestamp, last_id bigint")
HOUR_LOG_SCHEMA = "window_start timestamp, action string, user_id string, event_id bigint"
MAX_FILES = 1_000  # new files of one micro-batch; results are the same for any number
QUARANTINE_SCHEMA = ("line_id bigint, user_id string, n_fields int, line string, "
                     "source_file string, line_no int")


def table_stream(spark: SparkSession, table_path: str, schema: str,
                 max_files: int = MAX_FILES) -> DataFrame:
    """Stream the Parquet files of a landing folder, including nested folders
    such as ``batch=07/part-00000``; ``table_path`` may name a folder or a
    file pattern inside one (``<folder>/<name>.parquet``)."""
    folder, pattern = table_path, None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not (files.exists(path) and files.getFileStatus(path).isDirectory()):
        folder, pattern = path.getParent().toString(), path.getName()
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .option("recursiveFileLookup", "true"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    root = state_dir or work_dir(spark, name)
    return os.path.join(root, "checkpoint"), os.path.join(root, "table")


def _run(writer, checkpoint: str, once: bool = True) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


def dedup_events(spark: SparkSession, source: str, state_dir: str | None = None,
                 max_files: int = MAX_FILES) -> DataFrame:
    """Append every event once; copies (same event_id) are dropped however
    late they arrive.  Files may land in any order, so no event is ever too
    late: the ids already seen all stay in the streaming state store."""
    checkpoint, table = _dirs(spark, "dedup_events", state_dir)
    ev = table_stream(spark, source, EVENT_SCHEMA, max_files)
    unique = ev.dropDuplicates(["event_id"])
    _run(unique.writeStream.format("parquet").option("path", table).outputMode("append"),
         checkpoint)
    return spark.read.schema(EVENT_SCHEMA).parquet(table)


def users_with_friends_incremental(spark: SparkSession, source: str,
                                   state_dir: str | None = None,
                                   max_files: int = MAX_FILES) -> DataFrame:
    """Append each user id the first time a line with a friend list names it.
    The set of ids already seen lives in the streaming state store."""
    checkpoint, table = _dirs(spark, "users_with_friends", state_dir)
    lines = table_stream(spark, source, LINE_SCHEMA, max_files)
    firsts = users_with_friends_from(lines).dropDuplicates(["user_id"])
    _run(firsts.writeStream.format("parquet").option("path", table).outputMode("append"),
         checkpoint)
    return spark.read.schema("user_id string, marker int").parquet(table)


def load_friend_lists(spark: SparkSession, source: str, state_dir: str | None = None,
                      max_files: int = MAX_FILES) -> DataFrame:
    """Upsert current friend lists from landing files; quarantine malformed lines."""
    checkpoint, table = _dirs(spark, "friend_lists", state_dir)
    quarantine = table + "_quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_friend_lines(batch, keep=[*DELIVERY_ORDER, "line"])
        bad = parsed.where(F.col("n_fields") != 2).select(
            "line_id", "user_id", "n_fields", "line", "source_file", "line_no")
        changelog.write_batch(bad, quarantine, batch_id)
        good = parsed.where(F.col("n_fields") == 2)
        latest = latest_per_key(good, ["user_id"], ["friends", "line_id", *DELIVERY_ORDER])
        changelog.write_batch(latest, table, batch_id)

    lines = table_stream(spark, source, LINE_SCHEMA, max_files)
    _run(lines.writeStream.foreachBatch(apply), checkpoint)
    cur = changelog.current(spark, table, LIST_LOG_SCHEMA, ["user_id"], ["friends", "line_id"],
                            DELIVERY_ORDER)
    return cur.select("user_id", "friends", F.size("friends").cast("int").alias("n_friends"),
                      "line_id")


def load_profiles(spark: SparkSession, source: str, state_dir: str | None = None,
                  max_files: int = MAX_FILES) -> DataFrame:
    """Upsert current profiles from landing files; empty lines are skipped."""
    checkpoint, table = _dirs(spark, "profiles", state_dir)
    payload = ["field_1", "address", "state", "zip", "birth_raw", "line_id"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_profile_lines(batch.where(F.col("line") != ""), keep=DELIVERY_ORDER)
        latest = latest_per_key(parsed, ["user_id"], [*payload, *DELIVERY_ORDER])
        changelog.write_batch(latest, table, batch_id)

    lines = table_stream(spark, source, LINE_SCHEMA, max_files)
    _run(lines.writeStream.foreachBatch(apply), checkpoint)
    return changelog.current(spark, table, PROFILE_LOG_SCHEMA, ["user_id"], payload,
                             DELIVERY_ORDER)


FOLLOWER_BUCKETS = 64


def pair_states(spark: SparkSession, source: str, state_dir: str | None = None,
                max_files: int = MAX_FILES) -> DataFrame:
    """Keep the latest valid event per directed pair; returns existing friendships.

    Each micro-batch reduces its events to one latest row per pair (map-side
    partial aggregation, so a popular friend id does not pile up in one
    task) and writes them to a pair log partitioned by a hash bucket of the
    friend id and by batch (a replayed batch replaces its own partitions).
    The current state is the latest row per pair by (event_time, event_id),
    so a late event older than the pair's latest changes nothing.

    The same batch then recounts followers for the buckets it touched --
    reading only those bucket partitions of the log -- and overwrites them
    in a counts table next to the log (``<table>_counts``).  Friend ids the
    batch touched get a row even when their count drops to 0, so the
    overwrite replaces stale counts.
    """
    checkpoint, table = _dirs(spark, "pair_states", state_dir)
    counts_path = table + "_counts"
    bucket = F.pmod(F.xxhash64("friend_id"), F.lit(FOLLOWER_BUCKETS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = (E.pair_state_all(batch)
             .select("user_id", "friend_id", "exists", "since", "last_time", "last_id")
             .withColumn("bucket", bucket).withColumn("batch", F.lit(batch_id)))
        (s.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch").parquet(table))
        buckets = [r["bucket"] for r in s.select("bucket").distinct().collect()]
        if not buckets:
            return
        log = (spark.read.schema(PAIR_LOG_SCHEMA + ", bucket int, batch bigint").parquet(table)
               .where(F.col("bucket").isin(buckets)))
        cur = latest_per_key(log, ["user_id", "friend_id"], ["exists", "bucket"],
                             ["last_time", "last_id"])
        live = cur.where("exists").groupBy("bucket", "friend_id").agg(
            F.count(F.lit(1)).alias("n_followers"))
        touched = s.select("bucket", "friend_id").distinct()
        out = (touched.join(live, ["bucket", "friend_id"], "full_outer")
               .select("friend_id", F.coalesce("n_followers", F.lit(0)).cast("long")
                       .alias("n_followers"), "bucket"))
        (out.repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(counts_path))

    ev = table_stream(spark, source, EVENT_SCHEMA, max_files)
    _run(ev.writeStream.foreachBatch(apply), checkpoint)
    try:
        log = spark.read.schema(PAIR_LOG_SCHEMA + ", bucket int, batch bigint").parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        log = spark.createDataFrame([], PAIR_LOG_SCHEMA)
    cur = latest_per_key(log, ["user_id", "friend_id"], ["exists", "since"],
                         ["last_time", "last_id"])
    return cur.where("exists")


def follower_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """friend_id, n_followers as the pair-state job last wrote them."""
    path = os.path.join(state_dir, "table_counts")
    schema = "friend_id string, n_followers bigint, bucket int"
    try:
        counts = spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        counts = spark.createDataFrame([], schema)
    return counts.where(F.col("n_followers") > 0).select("friend_id", "n_followers")


def _hour_counts(facts: DataFrame) -> DataFrame:
    per_user = facts.groupBy("day", "window_start", "action", "user_id").agg(
        F.count_distinct("event_id").alias("n"))
    return per_user.groupBy("day", "window_start", "action").agg(
        F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_users"))


def hourly_changes_incremental(spark: SparkSession, source: str,
                               state_dir: str | None = None,
                               max_files: int = MAX_FILES) -> DataFrame:
    """Hourly add/remove counts that accept late events into their own hour.

    Each micro-batch writes its valid (hour, action, user, event) rows into
    a fact table partitioned by UTC day and batch (a replayed batch replaces
    its own partitions).  It then recounts only the days it touched -- the
    read is pruned to those day partitions -- and overwrites those days in
    the counts table, so a late event re-opens its hour and a redelivered
    copy counts once.  The days of one batch are few (events are at most
    days late), so the list of touched days is small.
    """
    checkpoint, table = _dirs(spark, "hourly_changes", state_dir)
    facts_path, counts_path = table + "_facts", table

    def apply(batch: DataFrame, batch_id: int) -> None:
        v = (batch.withColumn("action", E.normalised_action("action"))
             .where(F.col("action").isNotNull())
             .select(E.utc_day("event_time").alias("day"),
                     E.hour_start("event_time").alias("window_start"), "action",
                     "user_id", "event_id")
             .dropDuplicates(["event_id"])
             .withColumn("batch", F.lit(batch_id)))
        # One writer per day keeps the file count per partition small.
        (v.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(facts_path))
        days = [r["day"] for r in v.select("day").distinct().collect()]
        if not days:
            return
        facts = (spark.read.schema(HOUR_LOG_SCHEMA + ", day date, batch bigint").parquet(facts_path)
                 .where(F.col("day").isin(days)))
        (_hour_counts(facts).repartition("day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(counts_path))

    ev = table_stream(spark, source, EVENT_SCHEMA, max_files)
    _run(ev.writeStream.foreachBatch(apply), checkpoint)
    schema = "window_start timestamp, action string, n_events bigint, n_users bigint, day date"
    try:
        counts = spark.read.schema(schema).parquet(counts_path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        counts = spark.createDataFrame([], schema)
    return counts.select("window_start", "action", "n_events", "n_users")


# Jobs over a folder of raw tables (one Parquet file per table).  With a
# ``state_dir`` a later call goes on where the last one stopped; without one,
# each call starts anew.

def _table(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def dedup_friend_events(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Every event of the change feed exactly once, read as a stream."""
    return dedup_events(spark, _table(base, "friend_events"), state_dir)


def follower_counts_stream(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """friend_id, n_followers kept up to date from the change feed read as a stream."""
    state_dir = state_dir or work_dir(spark, "follower_counts")
    pair_states(spark, _table(base, "friend_events"), state_dir)
    return follower_counts_table(spark, state_dir)


def hourly_friendship_changes(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """window_start, action, n_events, n_users per hour, from the feed read as a stream."""
    return hourly_changes_incremental(spark, _table(base, "friend_events"), state_dir)


def users_with_friends_stream(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """user_id, marker for users with a friend list, from landing files read as a stream."""
    return users_with_friends_incremental(spark, _table(base, "friend_lists"), state_dir)


def incremental_friend_list_load(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Current friend lists maintained from landing files read as a stream."""
    return load_friend_lists(spark, _table(base, "friend_lists"), state_dir)


def incremental_profile_load(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Current profiles maintained from landing files read as a stream."""
    return load_profiles(spark, _table(base, "profile_lines"), state_dir)
