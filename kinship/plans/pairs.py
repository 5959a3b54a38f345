"""Jobs over requested pairs of users, and the two-user text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.operators import pairs as P
from kinship.plans import common
from kinship.sources.sinks import key_value_line, write_lines


def _pair_lists(spark: SparkSession, base: str) -> DataFrame:
    pairs = P.distinct_pairs(common.pair_requests(spark, base))
    return P.pair_lists(pairs, common.current_lists(spark, base))


def mutual_friends_for_requests(spark: SparkSession, base: str) -> DataFrame:
    """user_a, user_b, mutual, n_mutual for every requested pair with two non-empty lists."""
    m = _pair_lists(spark, base).select(
        "user_a", "user_b", P.mutual_of(F.col("friends_a"), F.col("friends_b")).alias("mutual"))
    return m.select("user_a", "user_b", "mutual", F.size("mutual").cast("int").alias("n_mutual"))


def combined_friends_for_requests(spark: SparkSession, base: str) -> DataFrame:
    """user_a, user_b, combined, n_combined: both lists end to end."""
    c = _pair_lists(spark, base).select(
        "user_a", "user_b", P.combined_of(F.col("friends_a"), F.col("friends_b")).alias("combined"))
    return c.select("user_a", "user_b", "combined",
                    F.size("combined").cast("int").alias("n_combined"))


def changed_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """user_a, user_b, kept: combined list elements that differ from their predecessor."""
    c = combined_friends_for_requests(spark, base)
    return c.select("user_a", "user_b", P.changed_neighbours_of(F.col("combined")).alias("kept"))


def pair_friend_zips(spark: SparkSession, base: str) -> DataFrame:
    """user_a, user_b, pos, friend_id, zip for every profiled element of the combined list."""
    c = combined_friends_for_requests(spark, base)
    return P.elements_with_zip(c, "combined", common.current_profiles(spark, base))


def pair_mutual_friend_zips(spark: SparkSession, base: str) -> DataFrame:
    """user_a, user_b, pos, friend_id, zip for every profiled mutual friend."""
    m = mutual_friends_for_requests(spark, base)
    return P.elements_with_zip(m, "mutual", common.current_profiles(spark, base))


def _two_lists(spark: SparkSession, base: str, a: str, b: str) -> DataFrame:
    lists = common.current_lists(spark, base)
    return lists.where(F.col("user_id").isin(a, b) & (F.size("friends") > 0)).select(
        "user_id", "friends")


def mutual_friends_report(spark: SparkSession, base: str, a: str = "3", b: str = "25") -> DataFrame:
    """key, value rows: a's list, b's list and, when both exist, ``a b -> [mutual]``."""
    def list_of(user: str) -> Column:
        return F.max(F.when(F.col("user_id") == user, F.col("friends")))

    def line(key: Column, value: Column) -> Column:
        return F.struct(key.alias("key"), value.alias("value"))

    # Both lists on one row, so the lists are read once; a row whose list is missing has a null value.
    both = _two_lists(spark, base, a, b).agg(list_of(a).alias("fa"), list_of(b).alias("fb"))
    own = [line(F.lit(user), F.array_join(friends, ",")) for user, friends in {a: "fa", b: "fb"}.items()]
    mutual = P.bracket_list(P.mutual_of(F.col("fa"), F.col("fb")))
    pair = line(F.lit(f"{a} {b}"), F.when(F.col("fa").isNotNull() & F.col("fb").isNotNull(), mutual))
    return both.select(F.inline(F.array(*own, pair))).where("value is not null")


def friend_zips_report(spark: SparkSession, base: str, a: str = "3", b: str = "25") -> DataFrame:
    """pos, friend_id, zip for every profiled element of a's list followed by b's, when both have one."""
    def list_of(user: str) -> Column:
        return F.max(F.when(F.col("user_id") == user, F.col("friends")))

    both = _two_lists(spark, base, a, b).agg(P.combined_of(list_of(a), list_of(b)).alias("combined"))
    elements = both.select(F.posexplode("combined").alias("pos", "friend_id"))
    zips = common.current_profiles(spark, base).select(F.col("user_id").alias("friend_id"), "zip")
    return elements.join(zips, "friend_id").select("pos", "friend_id", "zip")


def save_friend_zips_report(spark: SparkSession, base: str, out: str, a: str, b: str) -> None:
    """Write ``friend_id<TAB>zip`` lines in list order; a null zip as ''."""
    write_lines(friend_zips_report(spark, base, a, b), key_value_line("friend_id", "zip"), out, order_by=[F.col("pos")])


def pair_combined_friends_report(spark: SparkSession, base: str, a: str = "3",
                                 b: str = "25") -> DataFrame:
    """One ``a b -> [a's list, b's list]`` row when both users have a list."""
    pairs = spark.createDataFrame([(a, b)], "user_a string, user_b string")
    pl = P.pair_lists(pairs, _two_lists(spark, base, a, b))
    return pl.select(
        F.concat_ws(" ", "user_a", "user_b").alias("key"),
        P.bracket_list(P.combined_of(F.col("friends_a"), F.col("friends_b"))).alias("value"))


def save_report(df: DataFrame, out: str) -> None:
    """Write ``key<TAB>value`` lines into a new folder."""
    write_lines(df, key_value_line("key", "value"), out)


# Exact results as DuckDB statements.
_PAIRS = """
, rq AS (SELECT DISTINCT user_a, user_b FROM pair_requests
         WHERE user_a IS NOT NULL AND user_b IS NOT NULL)
, pl2 AS (SELECT rq.user_a, rq.user_b, a.friends AS fa, b.friends AS fb
          FROM rq JOIN cl a ON a.user_id = rq.user_a AND len(a.friends) > 0
                  JOIN cl b ON b.user_id = rq.user_b AND len(b.friends) > 0)"""

MUTUAL_FRIENDS_FOR_REQUESTS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body=_PAIRS + """
SELECT user_a, user_b, list_filter(fa, lambda x: list_contains(fb, x)) AS mutual,
       CAST(len(list_filter(fa, lambda x: list_contains(fb, x))) AS INTEGER) AS n_mutual FROM pl2""")

COMBINED_FRIENDS_FOR_REQUESTS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body=_PAIRS + """
SELECT user_a, user_b, list_concat(fa, fb) AS combined,
       CAST(len(fa) + len(fb) AS INTEGER) AS n_combined FROM pl2""")

PAIR_FRIEND_ZIPS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body=_PAIRS + """
, el AS (SELECT user_a, user_b, CAST(generate_subscripts(c, 1) - 1 AS INTEGER) AS pos, unnest(c) AS friend_id
         FROM (SELECT user_a, user_b, list_concat(fa, fb) AS c FROM pl2))
SELECT el.user_a, el.user_b, el.pos, el.friend_id, cp.zip FROM el JOIN cp ON cp.user_id = el.friend_id""")

CHANGED_NEIGHBOURS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body=_PAIRS + """
, c AS (SELECT user_a, user_b, list_concat(fa, fb) AS c FROM pl2)
SELECT user_a, user_b, list_filter(c, lambda x, i: i > 1 AND x <> c[i - 1]) AS kept FROM c""")

PAIR_MUTUAL_FRIEND_ZIPS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body=_PAIRS + """
, m AS (SELECT user_a, user_b, list_filter(fa, lambda x: list_contains(fb, x)) AS m FROM pl2)
, el AS (SELECT user_a, user_b, CAST(generate_subscripts(m, 1) - 1 AS INTEGER) AS pos, unnest(m) AS friend_id FROM m)
SELECT el.user_a, el.user_b, el.pos, el.friend_id, cp.zip FROM el JOIN cp ON cp.user_id = el.friend_id""")

MUTUAL_FRIENDS_REPORT_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, two AS (SELECT user_id, friends FROM cl WHERE user_id IN ('3', '25') AND len(friends) > 0)
, a AS (SELECT friends FROM two WHERE user_id = '3')
, b AS (SELECT friends FROM two WHERE user_id = '25')
SELECT user_id AS key, array_to_string(friends, ',') AS value FROM two
UNION ALL
SELECT '3 25' AS key,
       '[' || array_to_string(list_filter(a.friends, lambda x: list_contains(b.friends, x)), ', ') || ']'
FROM a, b""")

PAIR_COMBINED_FRIENDS_REPORT_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, a AS (SELECT friends FROM cl WHERE user_id = '3' AND len(friends) > 0)
, b AS (SELECT friends FROM cl WHERE user_id = '25' AND len(friends) > 0)
SELECT '3 25' AS key, '[' || array_to_string(list_concat(a.friends, b.friends), ', ') || ']' AS value FROM a, b""")
