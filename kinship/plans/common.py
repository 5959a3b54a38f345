"""Shared inputs of the jobs: raw tables and the current tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinship.functions.dates import as_of_date
from kinship.operators import ages as ages_op
from kinship.operators import lists as lists_op
from kinship.sources.lines import load_table


def friend_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "friend_lists")


def profile_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "profile_lines")


def pair_requests(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "pair_requests")


def score_lines(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "score_lines")


def friend_events(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "friend_events")


def friend_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "friend_snapshots")


def current_lists(spark: SparkSession, base: str) -> DataFrame:
    """One current friend list per user."""
    return lists_op.current_friend_lists(friend_lines(spark, base))


def current_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One current profile per user."""
    return lists_op.current_profiles(profile_lines(spark, base))


def neighbours(spark: SparkSession, base: str) -> DataFrame:
    """user_id, nbrs: distinct friends other than the user, per current list."""
    return lists_op.distinct_friends(current_lists(spark, base))


def edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct directed edges without self-loops."""
    return lists_op.edges_from_lists(current_lists(spark, base))


def profile_ages(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """user_id, birth_date, age, valid for every current profile."""
    return ages_op.user_ages(current_profiles(spark, base), as_of_date(as_of))


# DuckDB statements over the raw tables (registered as views under their
# table names) that state the exact results of several jobs.  They share
# these building blocks; each job's module composes its own statement.

# Parsed friend-list lines (fl) and the current list per user (cl).
FRIEND_LISTS_SQL = r"""
fl_fields AS (
  SELECT line_id, source_file, line_no, landed_at, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM friend_lists),
fl_trim AS (
  SELECT *, regexp_replace(coalesce(f[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lt
  FROM fl_fields),
fl AS (
  SELECT line_id, source_file, line_no, landed_at, line, f[1] AS user_id,
         CAST(len(f) AS INTEGER) AS n_fields,
         CASE WHEN regexp_replace(lt, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(lt, ',+$', ''), ',') END AS friends
  FROM fl_trim),
cl AS (
  SELECT user_id, friends, CAST(len(friends) AS INTEGER) AS n_friends, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM fl WHERE n_fields = 2) WHERE rn = 1),
e AS (
  SELECT DISTINCT user_id, friend_id FROM (
    SELECT user_id, unnest(friends) AS friend_id FROM cl) WHERE friend_id <> user_id)
"""

# Parsed profile lines (pl), current profiles (cp) and ages (ua, as of today).
PROFILES_SQL = r"""
pl_fields AS (
  SELECT line_id, source_file, line_no, landed_at, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM profile_lines),
pl AS (
  SELECT line_id, source_file, line_no, landed_at, line, f[1] AS user_id, f[2] AS field_1,
         f[4] AS address, f[6] AS state, f[7] AS zip, f[11] AS birth_raw,
         CAST(len(f) AS INTEGER) AS n_fields
  FROM pl_fields),
cp AS (
  SELECT user_id, field_1, address, state, zip, birth_raw, line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM pl WHERE line <> '') WHERE rn = 1),
ua_parts AS (
  SELECT user_id, birth_raw,
         coalesce(regexp_matches(birth_raw, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)'), false) AS valid,
         TRY_CAST(regexp_extract(birth_raw, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 1) AS INTEGER) AS m,
         TRY_CAST(regexp_extract(birth_raw, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 2) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(birth_raw, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)', 3) AS INTEGER) AS y
  FROM cp),
ua_dates AS (
  SELECT user_id, valid,
         CASE WHEN valid THEN (make_date(y, 1, 1) + to_months(m - 1))::DATE + (d - 1) END AS birth_date
  FROM ua_parts),
ua AS (
  SELECT user_id, birth_date,
         CAST(coalesce(year(current_date) - year(birth_date)
              - CASE WHEN dayofyear(current_date) < dayofyear(birth_date) THEN 1 ELSE 0 END, 0) AS INTEGER) AS age,
         valid
  FROM ua_dates)
"""


def with_ctes(*blocks: str, body: str) -> str:
    """``WITH <blocks> <body>`` with the blocks joined by commas."""
    return "WITH " + ",\n".join(b.strip().rstrip(",") for b in blocks) + "\n" + body
