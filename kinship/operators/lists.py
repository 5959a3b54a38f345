"""Current friend lists, current profiles and the edge table derived from them.

* current lists: per user id (exact text) the list of its latest line with
  exactly two TAB fields;
* current profiles: per user id the latest non-empty profile line;
* edges: distinct (user_id, friend_id) pairs of the current lists without
  self-loops.  Each user has one current list, so deduplicating inside the
  row (``array_distinct``) is enough -- no shuffle is needed;
* links: the undirected version, as both directions of every edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.operators.latest import latest_per_key
from kinship.sources.lines import parse_friend_lines, parse_profile_lines

ORIGIN = ["landed_at", "source_file", "line_no"]


def current_friend_lists(friend_lines: DataFrame) -> DataFrame:
    """user_id, friends, n_friends, line_id from raw friend-list lines."""
    parsed = parse_friend_lines(friend_lines, keep=ORIGIN).where(F.col("n_fields") == 2)
    latest = latest_per_key(parsed, ["user_id"], ["friends", "line_id"])
    return latest.select(
        "user_id", "friends", F.size("friends").cast("int").alias("n_friends"), "line_id")


def current_profiles(profile_lines: DataFrame) -> DataFrame:
    """user_id, field_1, address, state, zip, birth_raw, line_id from raw profile lines."""
    parsed = parse_profile_lines(profile_lines.where(F.col("line") != ""), keep=ORIGIN)
    payload = ["field_1", "address", "state", "zip", "birth_raw", "line_id"]
    return latest_per_key(parsed, ["user_id"], payload)


def distinct_friends(lists: DataFrame) -> DataFrame:
    """Per user: the distinct friends other than the user, in first-seen order."""
    return lists.select(
        "user_id",
        F.array_distinct(F.filter("friends", lambda x: x != F.col("user_id"))).alias("nbrs"),
    )


def edges_from_lists(lists: DataFrame) -> DataFrame:
    """Distinct directed (user_id, friend_id) edges without self-loops."""
    return distinct_friends(lists).select("user_id", F.explode("nbrs").alias("friend_id"))


def undirected_links(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, deduplicated: (user_id, friend_id)."""
    both = edges.select("user_id", "friend_id").unionByName(
        edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")))
    return both.distinct()


def friend_positions(lists: DataFrame) -> DataFrame:
    """One row per element of every list: user_id, pos (0-based), friend_id."""
    return lists.select("user_id", F.posexplode("friends").alias("pos", "friend_id")).select(
        "user_id", F.col("pos").cast("int").alias("pos"), "friend_id")


def with_friend_list(adjacency: DataFrame) -> DataFrame:
    """Parsed lines that carry a list field (more than one TAB field)."""
    return adjacency.where(F.col("n_fields") > 1)


def well_formed(adjacency: DataFrame) -> DataFrame:
    """Parsed lines with exactly two TAB fields."""
    return adjacency.where(F.col("n_fields") == 2)


def lists_of(lists: DataFrame, ids) -> DataFrame:
    """Lists of the given users (exact, untrimmed ids): a list of ids or a
    DataFrame with a ``user_id`` column (semi-join, so any number of ids)."""
    if isinstance(ids, DataFrame):
        return lists.join(ids.select("user_id").distinct(), "user_id", "left_semi")
    return lists.where(F.col("user_id").isin(list(ids)))


def distinct_users(df: DataFrame) -> DataFrame:
    """One row per distinct user_id with the marker 1."""
    return df.select("user_id").distinct().select("user_id", F.lit(1).alias("marker"))


def user_zips(profiles: DataFrame) -> DataFrame:
    """user_id, zip as the profile holds them (untrimmed)."""
    return profiles.select("user_id", "zip")


def user_details(profiles: DataFrame, *columns: str) -> DataFrame:
    """user_id and the given detail columns, all trimmed like ``String.trim``."""
    from kinship.functions.text import java_trim

    return profiles.select(java_trim("user_id").alias("user_id"),
                           *[java_trim(c).alias(c) for c in columns])


def tagged_union(sources: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of same-shaped inputs with a ``source`` column naming each origin."""
    tagged = [df.withColumn("source", F.lit(tag)) for tag, df in sources.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
