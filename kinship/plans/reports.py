"""Key/value text reports over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.dates import age_on, as_of_date, birth_date_is_valid, lenient_birth_date
from kinship.functions.names import name_words
from kinship.operators import lists as lists_op
from kinship.operators.graph import in_degrees
from kinship.operators.latest import DELIVERY_ORDER, latest_per_key
from kinship.plans import common
from kinship.sources.lines import parse_friend_lines, parse_profile_lines
from kinship.sources.sinks import key_value_line, write_lines


def users_with_friends_from(lines: DataFrame) -> DataFrame:
    """Distinct user ids of lines with more than one field, each with marker 1."""
    parsed = parse_friend_lines(lines).where(F.col("n_fields") > 1)
    return parsed.select("user_id").distinct().select("user_id", F.lit(1).alias("marker"))


def users_with_friends(spark: SparkSession, base: str) -> DataFrame:
    """user_id, marker = 1 for every distinct user that has a friend list."""
    return users_with_friends_from(common.friend_lines(spark, base))


def save_users_with_friends(spark: SparkSession, base: str, out: str) -> None:
    """Write ``user_id<TAB>1`` lines in ascending byte order of user_id."""
    df = users_with_friends(spark, base)
    write_lines(df, key_value_line("user_id", "marker"), out, order_by=[F.col("user_id")])


def zip_directory(spark: SparkSession, base: str) -> DataFrame:
    """user_id, zip for every current profile, as the profile holds them."""
    return common.current_profiles(spark, base).select("user_id", "zip")


def save_zip_directory(spark: SparkSession, base: str, out: str) -> None:
    """Write ``user_id<TAB>zip`` lines in ascending byte order; a null zip as ''."""
    write_lines(zip_directory(spark, base), key_value_line("user_id", "zip"), out,
                order_by=[F.col("user_id")])


def user_overview(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """One row per user with a profile or a friend list: profile, age, friend counts and activity."""
    profiles = common.current_profiles(spark, base).select(
        "user_id", F.col("field_1").alias("first_name"), "zip",
        F.when(birth_date_is_valid("birth_raw"), age_on(lenient_birth_date("birth_raw"), as_of_date(as_of))).alias("age"))
    lists = common.current_lists(spark, base)
    friends = lists_op.distinct_friends(lists).select("user_id", F.size("nbrs").cast("long").alias("n_friends"))
    listers = (lists_op.edges_from_lists(lists).groupBy(F.col("friend_id").alias("user_id"))
               .agg(F.count(F.lit(1)).alias("n_listers")))
    activity = common.friend_events(spark, base).groupBy("user_id").agg(
        F.count_distinct("event_id").alias("n_events"), F.max("event_time").alias("last_event"))
    return (profiles.join(friends, "user_id", "full").join(listers, "user_id", "left").join(activity, "user_id", "left")
            .select("user_id", "first_name", "zip", F.col("age").cast("int").alias("age"), "n_friends",
                    F.coalesce("n_listers", F.lit(0)).alias("n_listers"),
                    F.coalesce("n_events", F.lit(0)).alias("n_events"), "last_event"))


def save_user_overview(spark: SparkSession, base: str, path: str, as_of=None) -> None:
    """Write the overview as Parquet into a new folder, for look-ups and dashboards."""
    user_overview(spark, base, as_of).write.mode("errorifexists").parquet(path)


def people_search_index(spark: SparkSession, base: str) -> DataFrame:
    """term, n_users, user_ids: for every word in a name, all users who carry it, those in most friend lists first."""
    lines = parse_profile_lines(common.profile_lines(spark, base).where("line != ''"), keep=DELIVERY_ORDER,
                                positions={"user_id": 0, "first_name": 1, "last_name": 2})
    names = latest_per_key(lines, ["user_id"], ["first_name", "last_name"])
    listers = in_degrees(common.edges(spark, base)).withColumnRenamed("friend_id", "user_id")
    words = (names.select("user_id", F.explode(name_words("first_name", "last_name")).alias("term"))
             .join(listers, "user_id", "left"))
    order = F.struct((-F.coalesce("n_listers", F.lit(0))).alias("listers"), "user_id")
    return (words.groupBy("term").agg(F.sort_array(F.collect_list(order))["user_id"].alias("user_ids"))
            .select("term", F.size("user_ids").cast("long").alias("n_users"), "user_ids"))


# Exact results as DuckDB statements.
USERS_WITH_FRIENDS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT DISTINCT user_id, 1 AS marker FROM fl WHERE n_fields > 1""")

ZIP_DIRECTORY_SQL = common.with_ctes(common.PROFILES_SQL, body="""
SELECT user_id, zip FROM cp""")
