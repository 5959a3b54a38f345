"""Streaming jobs: files landing over time, late files, copies and restarts."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from kinship.plans import events
from kinship.streaming import jobs
from tests.conftest import EVENT_SCHEMA, LINE_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def collect_lists(df):
    return {r["user_id"]: (r["friends"], r["line_id"]) for r in df.collect()}


def test_friend_list_load_upserts_and_resumes(spark, tmp_path):
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    land(spark, landing, "f1", [
        (0, "w1", 1, T0, "1\t2,3"), (1, "w1", 2, T0, "2\t1"), (2, "w1", 3, T0, "3\t"),
        (3, "w1", 4, T0, "4\t1\tx")], LINE_SCHEMA)
    first = collect_lists(jobs.load_friend_lists(spark, landing, state))
    assert first == {"1": (["2", "3"], 0), "2": (["1"], 1)}
    # A newer file, then a file that lands late but is older than what we hold.
    land(spark, landing, "f2", [(10, "w3", 1, T0 + dt.timedelta(days=14), "1\t3")], LINE_SCHEMA)
    land(spark, landing, "f3", [(20, "w2", 1, T0 + dt.timedelta(days=7), "1\t9"),
                                (21, "w2", 2, T0 + dt.timedelta(days=7), "2\t5,5")], LINE_SCHEMA)
    second = collect_lists(jobs.load_friend_lists(spark, landing, state))
    assert second == {"1": (["3"], 10), "2": (["5", "5"], 21)}
    # Running again with nothing new changes nothing.
    assert collect_lists(jobs.load_friend_lists(spark, landing, state)) == second
    quarantined = spark.read.parquet(os.path.join(state, "table_quarantine", "batch=*"))
    assert {r["line_id"] for r in quarantined.collect()} == {2, 3}


def test_profile_load(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, "p1", [(0, "u1", 1, T0, "1,Ann,x,1 Oak,x,CA,00501"), (1, "u1", 2, T0, "")],
         LINE_SCHEMA)
    land(spark, landing, "p2", [(5, "u2", 1, T0 + dt.timedelta(days=1), "1,Ann,x,2 Elm,x,NY,10001")],
         LINE_SCHEMA)
    got = {r["user_id"]: (r["zip"], r["line_id"])
           for r in jobs.load_profiles(spark, landing, str(tmp_path / "s")).collect()}
    assert got == {"1": ("10001", 5)}


def event(eid, user, friend, action, minutes, late_minutes=0):
    t = T0 + dt.timedelta(minutes=minutes)
    return (eid, user, friend, action, t, t + dt.timedelta(minutes=late_minutes), "web")


def test_users_with_friends_stream(spark, tmp_path):
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    land(spark, landing, "f1", [(0, "w1", 1, T0, "1\t2"), (1, "w1", 2, T0, "2"),
                                (2, "w1", 3, T0, "3\t ")], LINE_SCHEMA)
    jobs.users_with_friends_incremental(spark, landing, state)
    land(spark, landing, "f2", [(3, "w2", 1, T0, "1\t5"), (4, "w2", 2, T0, "2\t1")], LINE_SCHEMA)
    rows = jobs.users_with_friends_incremental(spark, landing, state).collect()
    assert sorted((r["user_id"], r["marker"]) for r in rows) == [("1", 1), ("2", 1), ("3", 1)]


def test_events_landing_out_of_order_are_all_kept(spark, tmp_folder):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    for n, (first, days) in enumerate([(1, (30, 31)), (3, (40,)), (4, (5, 6))]):
        rows = [(first + k, "a", "b", "add", day(d), day(d), "web") for k, d in enumerate(days)]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_folder}/events/batch={n}")
    for prefix in ("", "file:"):
        events = jobs.dedup_events(spark, f"{prefix}{tmp_folder}/events")
        assert sorted(r.event_id for r in events.collect()) == [1, 2, 3, 4, 5]


def test_jobs_go_on_from_their_state(spark, tmp_path):
    base, state = str(tmp_path), str(tmp_path / "state")
    tables = [("friend_events", EVENT_SCHEMA, [event(1, "a", "x", "add", 0)], [event(2, "b", "x", "add", 1)]),
              ("friend_lists", LINE_SCHEMA, [(0, "w1", 1, T0, "1\t2,3")], [(1, "w2", 1, T0, "2\t1")])]
    for k in (2, 3):
        for name, schema, *batches in tables:
            land(spark, os.path.join(base, f"{name}.parquet"), f"f{k}", batches[k - 2], schema)
        counts = jobs.follower_counts_stream(spark, base, os.path.join(state, "followers"))
        assert [(r.friend_id, r.n_followers) for r in counts.collect()] == [("x", k - 1)]
        unique = jobs.dedup_friend_events(spark, base, os.path.join(state, "events"))
        assert sorted(r.event_id for r in unique.collect()) == list(range(1, k))
        lists = jobs.incremental_friend_list_load(spark, base, os.path.join(state, "lists"))
        assert sorted(collect_lists(lists)) == [str(i) for i in range(1, k)]


def test_saved_event_tables(spark, tmp_path):
    base = str(tmp_path)
    land(spark, base, "friend_events.parquet", [event(1, "a", "x", "add", 0), event(2, "b", "x", "add", 1, 90)], EVENT_SCHEMA)
    events.save_late_events(spark, base, os.path.join(base, "late"))
    events.save_friendship_state(spark, base, os.path.join(base, "state"))
    assert [(r.event_id, r.delay_seconds) for r in spark.read.parquet(os.path.join(base, "late")).collect()] == [(2, 5400)]
    found = {(r.user_id, r.friend_id, r.n_events) for r in spark.read.parquet(os.path.join(base, "state")).collect()}
    assert found == {("a", "x", 1), ("b", "x", 1)}
    with pytest.raises(AnalysisException):
        events.save_late_events(spark, base, os.path.join(base, "late"))
