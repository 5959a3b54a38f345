"""Physical plans: no Python evaluation, no cartesian products, top-k as a
bounded sort, and only the needed columns read from Parquet."""

import os

import pytest
from pyspark.sql import functions as F

from kinship.plans import ages, events, graph, lines, pairs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [ages.top_users_by_friend_age, ages.average_friend_age, graph.mutual_friend_counts,
        graph.friend_recommendations, graph.triangle_counts, graph.two_hop_reach,
        pairs.mutual_friends_for_requests, events.friendship_state_from_events,
        events.daily_active_users_by_client, lines.current_friend_lists, pairs.mutual_friends_report]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_top_k_is_bounded_sort(spark, data_dir):
    df = ages.top_first_names_by_age(spark, os.path.join(data_dir, "sf0.001"))
    df._jdf.queryExecution().executedPlan()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scans_read_only_needed_columns(spark, data_dir):
    df = events.late_event_report(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "client" not in text.split("ReadSchema")[1].split("\n")[0]


def test_lookup_join_spreads_hot_keys(spark):
    from kinship.operators.skew import lookup_join

    # Made-up rows: key "1" holds half of the big side.
    big = spark.createDataFrame([("1", i) for i in range(500)] + [(str(i), i) for i in range(2, 502)]
                                + [(None, -1), ("1", None)], "k string, user_id int")
    look = spark.createDataFrame([(str(i), f"p{i}") for i in range(0, 400)], "k string, p string")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        want = sorted(map(tuple, big.join(look, "k", how).collect()), key=repr)
        got = sorted(map(tuple, lookup_join(big, look, "k", how).collect()), key=repr)
        assert got == want, how
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = (lookup_join(big, look, "k").where("k = '1'").groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) >= 8 and max(r["count"] for r in tasks) < 250


def test_hot_key_joins_run_no_job_beforehand(spark, data_dir):
    spark.sparkContext.setJobGroup("plan only", "")
    ages.average_friend_age(spark, os.path.join(data_dir, "sf0.001")).schema
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("plan only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 2  # reading the schemas of the two tables


def test_two_user_report_reads_the_lists_once(spark, data_dir):
    text = plan_text(pairs.mutual_friends_report(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("FileScan") == 1
