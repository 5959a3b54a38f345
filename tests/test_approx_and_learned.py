"""Approximate jobs stay within their error bounds; learned ages beat the mean."""

import math
import os

import pytest
from pyspark.sql import functions as F

from kinship.operators import lists as L
from kinship.plans import ages, common, events


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_friend_age_median(spark, base):
    contrib = ages._contributions(spark, base).groupBy("user_id").agg(
        F.sort_array(F.collect_list("age")).alias("ages"))
    exact = {r["user_id"]: r["ages"] for r in contrib.collect()}
    for r in ages.approx_friend_age_median(spark, base).collect():
        vals = exact[r["user_id"]]
        n = len(vals)
        assert r["n_counted"] == n
        target, tol = math.ceil(n / 2), math.ceil(0.01 * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r["median_est"]]
        assert positions and min(abs(p - target) for p in positions) <= tol


def test_daily_active_users(spark, base):
    ev = common.friend_events(spark, base)
    exact = {r["day"]: r["n"] for r in ev.groupBy(
        F.to_date("event_time").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r["day"]: r["n_users_est"] for r in events.approx_daily_active_users(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.02 * n)


def test_age_imputation_beats_mean(spark, base):
    pred = ages.age_imputation(spark, base).select("user_id", "labelled", "predicted_age")
    labels = (common.profile_ages(spark, base).where(F.col("valid") & F.col("age").between(0, 120))
              .select("user_id", F.col("age").cast("double").alias("y")))
    links = L.undirected_links(common.edges(spark, base))
    support = (links.join(labels.withColumnRenamed("user_id", "friend_id"), "friend_id")
               .groupBy("user_id").count().where(F.col("count") >= 3).select("user_id"))
    rows = pred.join(labels, "user_id").join(support, "user_id").collect()
    assert rows and all(r["labelled"] for r in rows)
    mean = sum(r["y"] for r in labels.collect()) / labels.count()
    mae = sum(abs(r["predicted_age"] - r["y"]) for r in rows) / len(rows)
    base_mae = sum(abs(mean - r["y"]) for r in rows) / len(rows)
    assert mae <= 0.8 * base_mae, (mae, base_mae)
