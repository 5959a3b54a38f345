"""Jobs over the raw line tables: parsing, validation, current tables, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinship.functions.dates import birth_date_is_valid
from kinship.operators.latest import DELIVERY_ORDER
from kinship.plans import common
from kinship.sources import lines as src
from kinship.sources.sinks import write_lines


def read_friend_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every raw friend-list line parsed: line_id, user_id, friends, n_fields."""
    return src.read_friend_lists(common.friend_lines(spark, base))


def read_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every raw profile line split into the positional fields the jobs use."""
    return src.read_profiles(common.profile_lines(spark, base))


def read_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every line of an earlier key/average result read back as (line_id, key, score)."""
    return src.read_scores(common.score_lines(spark, base))


def current_friend_lists(spark: SparkSession, base: str) -> DataFrame:
    """The current list of every user: latest well-formed line wins."""
    return common.current_lists(spark, base)


def current_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The current profile of every user: latest non-empty line wins."""
    return common.current_profiles(spark, base)


def friend_line_status(lines: DataFrame) -> DataFrame:
    """Parsed friend lines with a status: ok, no_list or extra_fields."""
    parsed = src.parse_friend_lines(lines, keep=["line", "source_file", "line_no", "landed_at"])
    n = F.col("n_fields")
    status = F.when(n == 2, "ok").when(n > 2, "extra_fields").otherwise("no_list")
    return parsed.withColumn("status", status)


def validate_friend_lines(spark: SparkSession, base: str) -> DataFrame:
    """line_id, user_id, n_fields, status for every raw friend-list line."""
    return friend_line_status(common.friend_lines(spark, base)).select(
        "line_id", "user_id", "n_fields", "status")


def profile_line_status(lines: DataFrame) -> DataFrame:
    """Parsed profile lines with a status: empty, short, bad_birth_date or ok."""
    parsed = src.parse_profile_lines(lines, keep=["line", "source_file", "line_no", "landed_at"])
    status = (F.when(F.col("line") == "", "empty")
              .when(F.col("n_fields") < 11, "short")
              .when(~birth_date_is_valid("birth_raw"), "bad_birth_date")
              .otherwise("ok"))
    return parsed.withColumn("status", status)


def validate_profile_lines(spark: SparkSession, base: str) -> DataFrame:
    """line_id, user_id, n_fields, status for every raw profile line."""
    return profile_line_status(common.profile_lines(spark, base)).select(
        "line_id", "user_id", "n_fields", "status")


def quarantine(status: DataFrame) -> DataFrame:
    """Rows whose status is not ok, with the original text and origin."""
    return status.where(F.col("status") != "ok").select(
        "line_id", "user_id", "n_fields", "status", "line", "source_file", "line_no")


def write_quarantine(status: DataFrame, path: str) -> None:
    """Write the quarantined lines as Parquet into a new folder."""
    quarantine(status).write.mode("errorifexists").parquet(path)


def save_checked_lines(status: DataFrame, table: str, quarantine_path: str) -> None:
    """Part checked lines: usable ones become a raw table that all jobs read, the others are quarantined.

    ``status`` comes from ``friend_line_status`` or ``profile_line_status``.
    """
    write_quarantine(status, quarantine_path)
    status.where("status = 'ok'").select(*src.ORIGIN_COLUMNS, "line").write.mode("errorifexists").parquet(table)


def duplicate_lines(lines: DataFrame, source: str) -> DataFrame:
    """source, line, n_copies, first_line_id for non-empty texts seen more than once."""
    first = F.min_by("line_id", F.struct(*DELIVERY_ORDER))
    return (lines.where(F.col("line") != "")
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_copies"), first.alias("first_line_id"))
            .where(F.col("n_copies") > 1)
            .select(F.lit(source).alias("source"), "line", "n_copies", "first_line_id"))


def duplicate_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines delivered more than once, per table, with copy counts."""
    return duplicate_lines(common.friend_lines(spark, base), "friend_lists").unionByName(
        duplicate_lines(common.profile_lines(spark, base), "profile_lines"))


def friend_list_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Per well-formed line after a user's first: friends added and removed.

    The previous line of the same user comes from ``lag`` over a window
    partitioned by user id; a user's lines are few, so the window groups
    stay small even for users delivered many times.
    """
    parsed = src.parse_friend_lines(common.friend_lines(spark, base), keep=DELIVERY_ORDER)
    parsed = parsed.where(F.col("n_fields") == 2)
    w = Window.partitionBy("user_id").orderBy(*DELIVERY_ORDER)
    prev = parsed.select(
        "user_id", "line_id", "friends",
        F.lag("line_id").over(w).alias("prev_line_id"),
        F.lag("friends").over(w).alias("prev_friends"))
    return prev.where(F.col("prev_line_id").isNotNull()).select(
        "user_id", "line_id", "prev_line_id",
        F.sort_array(F.array_except("friends", "prev_friends")).alias("added"),
        F.sort_array(F.array_except("prev_friends", "friends")).alias("removed"))


def friend_list_text(lists: DataFrame) -> DataFrame:
    """user_id, line = user_id TAB friends joined by commas."""
    return lists.select("user_id", F.concat(
        F.col("user_id"), F.lit("\t"), F.array_join("friends", ",")).alias("line"))


def write_friend_lists_text(spark: SparkSession, base: str) -> DataFrame:
    """Current friend lists rendered back as adjacency lines (see ``save_friend_lists_text``)."""
    return friend_list_text(common.current_lists(spark, base))


def save_friend_lists_text(spark: SparkSession, base: str, out: str) -> None:
    """Write the current lists as adjacency text into a new folder (fails if it exists)."""
    write_lines(write_friend_lists_text(spark, base), "line", out)


# Exact results as DuckDB statements (see common.FRIEND_LISTS_SQL).
READ_FRIEND_LISTS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT line_id, user_id, friends, n_fields FROM fl""")

READ_PROFILES_SQL = common.with_ctes(common.PROFILES_SQL, body="""
SELECT line_id, user_id, field_1, address, state, zip, birth_raw, n_fields FROM pl""")

CURRENT_FRIEND_LISTS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT user_id, friends, n_friends, line_id FROM cl""")

CURRENT_PROFILES_SQL = common.with_ctes(common.PROFILES_SQL, body="""
SELECT user_id, field_1, address, state, zip, birth_raw, line_id FROM cp""")

VALIDATE_FRIEND_LINES_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT line_id, user_id, n_fields,
       CASE WHEN n_fields = 2 THEN 'ok' WHEN n_fields > 2 THEN 'extra_fields' ELSE 'no_list' END AS status
FROM fl""")

VALIDATE_PROFILE_LINES_SQL = common.with_ctes(common.PROFILES_SQL, body=r"""
SELECT line_id, user_id, n_fields,
       CASE WHEN line = '' THEN 'empty' WHEN n_fields < 11 THEN 'short'
            WHEN NOT coalesce(regexp_matches(birth_raw, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})([^0-9]|$)'), false)
            THEN 'bad_birth_date' ELSE 'ok' END AS status
FROM pl""")

DUPLICATE_LINES_REPORT_SQL = """
SELECT 'friend_lists' AS source, line, count(*) AS n_copies,
       arg_min(line_id, (landed_at, source_file, line_no)) AS first_line_id
FROM friend_lists WHERE line <> '' GROUP BY line HAVING count(*) > 1
UNION ALL
SELECT 'profile_lines' AS source, line, count(*) AS n_copies,
       arg_min(line_id, (landed_at, source_file, line_no)) AS first_line_id
FROM profile_lines WHERE line <> '' GROUP BY line HAVING count(*) > 1"""

WRITE_FRIEND_LISTS_TEXT_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT user_id, user_id || chr(9) || array_to_string(friends, ',') AS line FROM cl""")

READ_SCORES_SQL = r"""
WITH t AS (
  SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tl FROM score_lines),
f AS (
  SELECT line_id, CASE WHEN tl = '' THEN ['']
                       WHEN regexp_replace(tl, '\t+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(tl, '\t+$', ''), chr(9)) END AS f FROM t),
k AS (
  SELECT line_id,
         coalesce(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS key,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM f)
SELECT line_id, key,
       CASE WHEN s IN ('NaN', 'Infinity', '-Infinity') THEN CAST(s AS DOUBLE)
            WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE)
       END AS score
FROM k"""

FRIEND_LIST_DIFFS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, w AS (SELECT user_id, line_id, friends,
               lag(line_id) OVER (PARTITION BY user_id ORDER BY landed_at, source_file, line_no) AS prev_line_id,
               lag(friends) OVER (PARTITION BY user_id ORDER BY landed_at, source_file, line_no) AS prev
        FROM fl WHERE n_fields = 2)
SELECT user_id, line_id, prev_line_id,
       list_sort(list_distinct(list_filter(friends, lambda x: NOT list_contains(prev, x)))) AS added,
       list_sort(list_distinct(list_filter(prev, lambda x: NOT list_contains(friends, x)))) AS removed
FROM w WHERE prev_line_id IS NOT NULL""")
