"""Jobs over the friendship graph built from the current friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.text import java_trim
from kinship.operators import graph as G
from kinship.operators import hubs as H
from kinship.operators import lists as L
from kinship.operators.skew import lookup_join
from kinship.operators.topk import top_k
from kinship.plans import common


def friend_edges(spark: SparkSession, base: str) -> DataFrame:
    """user_id, pos, friend_id: one row per element of every current list."""
    return L.friend_positions(common.current_lists(spark, base))


def friend_degrees(spark: SparkSession, base: str) -> DataFrame:
    """user_id, n_listed, n_friends, n_listers for every user with a current list."""
    lists = common.current_lists(spark, base)
    nbrs = L.distinct_friends(lists)
    return G.degrees(lists, nbrs, L.edges_from_lists(lists))


def degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """n_friends, n_users: how many users have each number of distinct friends."""
    nbrs = common.neighbours(spark, base)
    return (nbrs.groupBy(F.size("nbrs").cast("long").alias("n_friends"))
            .agg(F.count(F.lit(1)).alias("n_users")))


def most_listed_friends(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """rank, friend_id, n_listers: the k ids named in the most lists."""
    counts = G.in_degrees(common.edges(spark, base))
    return top_k(counts, [F.desc("n_listers"), F.asc("friend_id")], k).select(
        "rank", "friend_id", "n_listers")


def reciprocal_friendships(spark: SparkSession, base: str) -> DataFrame:
    """user_id, n_friends, n_reciprocated, share for every user with a current list."""
    lists = common.current_lists(spark, base)
    return G.reciprocity(L.distinct_friends(lists), L.edges_from_lists(lists))


def one_way_friendships(spark: SparkSession, base: str) -> DataFrame:
    """user_id, friend_id for edges that the friend's list does not return."""
    return G.one_way(common.edges(spark, base))


def dangling_friend_ids(spark: SparkSession, base: str) -> DataFrame:
    """friend_id, n_listers for listed ids that have no current profile."""
    counts = G.in_degrees(common.edges(spark, base))
    prof = common.current_profiles(spark, base).select(F.col("user_id").alias("friend_id"))
    return counts.join(prof, "friend_id", "left_anti")


def users_without_list(spark: SparkSession, base: str) -> DataFrame:
    """user_id, zip for current profiles whose id has no current list."""
    prof = common.current_profiles(spark, base).select("user_id", "zip")
    return prof.join(common.current_lists(spark, base).select("user_id"), "user_id", "left_anti")


def mutual_friend_counts(spark: SparkSession, base: str) -> DataFrame:
    """user_id, friend_id, n_mutual for every edge."""
    return G.mutual_counts(common.neighbours(spark, base))


def friend_recommendations(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """user_id, rank, candidate, n_mutual: top-n friends of friends per user."""
    lists = common.current_lists(spark, base)
    return H.recommendations_exact(L.distinct_friends(lists), L.edges_from_lists(lists), n)


def friend_recommendations_explained(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """user_id, rank, candidate, n_mutual, via: recommendations with all mutual friends behind each."""
    return H.recommendations_explained(common.neighbours(spark, base), n)


def triangle_counts(spark: SparkSession, base: str) -> DataFrame:
    """user_id, degree, triangles in the undirected graph."""
    return G.triangles(common.neighbours(spark, base))


def clustering_coefficient(spark: SparkSession, base: str) -> DataFrame:
    """user_id, degree, triangles, coefficient for ids with two or more links."""
    return G.clustering(triangle_counts(spark, base))


def two_hop_reach(spark: SparkSession, base: str) -> DataFrame:
    """user_id, n_direct, n_reach: distinct ids within two steps."""
    lists = common.current_lists(spark, base)
    return H.two_hop_reach_exact(lists, L.distinct_friends(lists))


def zip_locality(spark: SparkSession, base: str) -> DataFrame:
    """user_id, n_zip, n_same, share: how many friends live in the user's zip."""
    zips = (common.current_profiles(spark, base)
            .select("user_id", java_trim("zip").alias("zip"))
            .where(F.col("zip").isNotNull() & (F.col("zip") != "")))
    e = common.edges(spark, base)
    mine = zips.withColumnRenamed("zip", "zip_u")
    theirs = zips.select(F.col("user_id").alias("friend_id"), F.col("zip").alias("zip_f"))
    both = lookup_join(e.join(mine, "user_id"), theirs, "friend_id")
    agg = both.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_zip"),
        F.count(F.when(F.col("zip_u") == F.col("zip_f"), 1)).alias("n_same"))
    return agg.select("user_id", "n_zip", "n_same", (F.col("n_same") / F.col("n_zip")).alias("share"))


# Exact results as DuckDB statements (e = distinct self-loop-free edges).
FRIEND_EDGES_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT user_id, CAST(generate_subscripts(friends, 1) - 1 AS INTEGER) AS pos, unnest(friends) AS friend_id
FROM cl""")

FRIEND_DEGREES_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT cl.user_id, cl.n_friends AS n_listed,
       (SELECT count(*) FROM e WHERE e.user_id = cl.user_id) AS n_friends,
       (SELECT count(*) FROM e WHERE e.friend_id = cl.user_id) AS n_listers
FROM cl""")

DEGREE_HISTOGRAM_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, d AS (SELECT cl.user_id, count(e.friend_id) AS n_friends FROM cl LEFT JOIN e USING (user_id) GROUP BY cl.user_id)
SELECT n_friends, count(*) AS n_users FROM d GROUP BY n_friends""")

MOST_LISTED_FRIENDS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, c AS (SELECT friend_id, count(*) AS n_listers FROM e GROUP BY friend_id)
SELECT CAST(row_number() OVER (ORDER BY n_listers DESC, friend_id) AS INTEGER) AS rank, friend_id, n_listers
FROM c ORDER BY n_listers DESC, friend_id LIMIT 100""")

RECIPROCAL_FRIENDSHIPS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, r AS (SELECT e.user_id, count(*) AS n FROM e JOIN e b ON b.user_id = e.friend_id AND b.friend_id = e.user_id
        GROUP BY e.user_id)
, d AS (SELECT cl.user_id, count(e.friend_id) AS n_friends FROM cl LEFT JOIN e USING (user_id) GROUP BY cl.user_id)
SELECT d.user_id, d.n_friends, coalesce(r.n, 0) AS n_reciprocated,
       CASE WHEN d.n_friends > 0 THEN coalesce(r.n, 0) / d.n_friends END AS share
FROM d LEFT JOIN r USING (user_id)""")

ONE_WAY_FRIENDSHIPS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT user_id, friend_id FROM e
WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.user_id = e.friend_id AND b.friend_id = e.user_id)""")

DANGLING_FRIEND_IDS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body="""
SELECT friend_id, count(*) AS n_listers FROM e
WHERE friend_id NOT IN (SELECT user_id FROM cp WHERE user_id IS NOT NULL) GROUP BY friend_id""")

USERS_WITHOUT_LIST_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body="""
SELECT user_id, zip FROM cp WHERE NOT EXISTS (SELECT 1 FROM cl WHERE cl.user_id = cp.user_id)""")

MUTUAL_FRIEND_COUNTS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
SELECT e.user_id, e.friend_id,
       (SELECT count(*) FROM e x JOIN e y ON y.friend_id = x.friend_id
        WHERE x.user_id = e.user_id AND y.user_id = e.friend_id
          AND x.friend_id <> e.user_id AND x.friend_id <> e.friend_id) AS n_mutual
FROM e""")

TWO_HOP_REACH_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, r AS (SELECT user_id, friend_id AS t FROM e
        UNION SELECT a.user_id, b.friend_id FROM e a JOIN e b ON b.user_id = a.friend_id)
, d AS (SELECT cl.user_id, count(e.friend_id) AS n_direct FROM cl LEFT JOIN e USING (user_id) GROUP BY cl.user_id)
SELECT d.user_id, d.n_direct,
       (SELECT count(*) FROM r WHERE r.user_id = d.user_id AND r.t <> d.user_id) AS n_reach
FROM d""")

ZIP_LOCALITY_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, common.PROFILES_SQL, body=r"""
, z AS (SELECT user_id, regexp_replace(zip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS zip FROM cp)
, z2 AS (SELECT * FROM z WHERE zip IS NOT NULL AND zip <> '')
SELECT e.user_id, count(*) AS n_zip, count(*) FILTER (WHERE a.zip = b.zip) AS n_same,
       count(*) FILTER (WHERE a.zip = b.zip) / count(*) AS share
FROM e JOIN z2 a ON a.user_id = e.user_id JOIN z2 b ON b.user_id = e.friend_id
GROUP BY e.user_id""")

TRIANGLE_COUNTS_SQL = common.with_ctes(common.FRIEND_LISTS_SQL, body="""
, l AS (SELECT user_id AS u, friend_id AS v FROM e UNION SELECT friend_id, user_id FROM e)
, deg AS (SELECT u, count(*) AS degree FROM l GROUP BY u)
, tri AS (SELECT a.u, count(*) AS c FROM l a JOIN l b ON b.u = a.u AND a.v < b.v
          JOIN l c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT deg.u AS user_id, deg.degree, coalesce(tri.c, 0) AS triangles
FROM deg LEFT JOIN tri USING (u)""")

CLUSTERING_COEFFICIENT_SQL = TRIANGLE_COUNTS_SQL.replace(
    "SELECT deg.u AS user_id, deg.degree, coalesce(tri.c, 0) AS triangles\nFROM deg LEFT JOIN tri USING (u)",
    "SELECT deg.u AS user_id, deg.degree, coalesce(tri.c, 0) AS triangles,\n"
    "       coalesce(tri.c, 0) / (deg.degree * (deg.degree - 1) / 2) AS coefficient\n"
    "FROM deg LEFT JOIN tri USING (u) WHERE deg.degree >= 2")
