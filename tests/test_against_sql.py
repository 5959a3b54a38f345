"""Each job with an exact answer matches its DuckDB statement on the sample tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from kinship.plans import ages, events, graph, lines, pairs, reports

TABLES = ["friend_lists", "profile_lines", "pair_requests", "score_lines", "friend_events"]

CASES = [
    (lines.read_friend_lists, lines.READ_FRIEND_LISTS_SQL),
    (lines.read_profiles, lines.READ_PROFILES_SQL),
    (lines.read_scores, lines.READ_SCORES_SQL),
    (lines.friend_list_diffs, lines.FRIEND_LIST_DIFFS_SQL),
    (ages.top_user_details, ages.TOP_USER_DETAILS_SQL),
    (ages.top_users_by_friend_age_per_state, ages.TOP_USERS_BY_FRIEND_AGE_PER_STATE_SQL),
    (pairs.changed_neighbours, pairs.CHANGED_NEIGHBOURS_SQL),
    (pairs.pair_mutual_friend_zips, pairs.PAIR_MUTUAL_FRIEND_ZIPS_SQL),
    (pairs.mutual_friends_report, pairs.MUTUAL_FRIENDS_REPORT_SQL),
    (pairs.pair_combined_friends_report, pairs.PAIR_COMBINED_FRIENDS_REPORT_SQL),
    (graph.clustering_coefficient, graph.CLUSTERING_COEFFICIENT_SQL),
    (lines.current_friend_lists, lines.CURRENT_FRIEND_LISTS_SQL),
    (lines.current_profiles, lines.CURRENT_PROFILES_SQL),
    (lines.validate_friend_lines, lines.VALIDATE_FRIEND_LINES_SQL),
    (lines.validate_profile_lines, lines.VALIDATE_PROFILE_LINES_SQL),
    (lines.duplicate_lines_report, lines.DUPLICATE_LINES_REPORT_SQL),
    (lines.write_friend_lists_text, lines.WRITE_FRIEND_LISTS_TEXT_SQL),
    (ages.user_ages, ages.USER_AGES_SQL),
    (ages.average_friend_age, ages.AVERAGE_FRIEND_AGE_SQL),
    (ages.average_age_by_first_name, ages.AVERAGE_AGE_BY_FIRST_NAME_SQL),
    (ages.top_first_names_by_age, ages.TOP_FIRST_NAMES_BY_AGE_SQL),
    (ages.top_users_by_friend_age, ages.TOP_USERS_BY_FRIEND_AGE_SQL),
    (ages.oldest_friend, ages.OLDEST_FRIEND_SQL),
    (ages.friend_age_gap, ages.FRIEND_AGE_GAP_SQL),
    (ages.birth_date_quality, ages.BIRTH_DATE_QUALITY_SQL),
    (reports.users_with_friends, reports.USERS_WITH_FRIENDS_SQL),
    (reports.zip_directory, reports.ZIP_DIRECTORY_SQL),
    (pairs.mutual_friends_for_requests, pairs.MUTUAL_FRIENDS_FOR_REQUESTS_SQL),
    (pairs.combined_friends_for_requests, pairs.COMBINED_FRIENDS_FOR_REQUESTS_SQL),
    (pairs.pair_friend_zips, pairs.PAIR_FRIEND_ZIPS_SQL),
    (graph.friend_edges, graph.FRIEND_EDGES_SQL),
    (graph.friend_degrees, graph.FRIEND_DEGREES_SQL),
    (graph.degree_histogram, graph.DEGREE_HISTOGRAM_SQL),
    (graph.most_listed_friends, graph.MOST_LISTED_FRIENDS_SQL),
    (graph.reciprocal_friendships, graph.RECIPROCAL_FRIENDSHIPS_SQL),
    (graph.one_way_friendships, graph.ONE_WAY_FRIENDSHIPS_SQL),
    (graph.dangling_friend_ids, graph.DANGLING_FRIEND_IDS_SQL),
    (graph.users_without_list, graph.USERS_WITHOUT_LIST_SQL),
    (graph.mutual_friend_counts, graph.MUTUAL_FRIEND_COUNTS_SQL),
    (graph.two_hop_reach, graph.TWO_HOP_REACH_SQL),
    (graph.zip_locality, graph.ZIP_LOCALITY_SQL),
    (graph.triangle_counts, graph.TRIANGLE_COUNTS_SQL),
    (events.friendship_state_from_events, events.FRIENDSHIP_STATE_FROM_EVENTS_SQL),
    (events.follower_counts, events.FOLLOWER_COUNTS_SQL),
    (events.friend_lists_from_events, events.FRIEND_LISTS_FROM_EVENTS_SQL),
    (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    (events.daily_active_users_by_client, events.DAILY_ACTIVE_USERS_BY_CLIENT_SQL),
    (events.hourly_friendship_changes, events.HOURLY_FRIENDSHIP_CHANGES_SQL),
    (events.hot_accounts_hourly_top, events.HOT_ACCOUNTS_HOURLY_TOP_SQL),
    (events.events_vs_lists_reconciliation, events.EVENTS_VS_LISTS_RECONCILIATION_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, con, job, sql):
    got = Counter(tuple(norm(x) for x in r) for r in job(spark, folder).collect())
    want = Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want
