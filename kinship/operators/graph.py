"""Graph measures over the distinct, self-loop-free edge table.

Inputs are ``nbrs`` frames (user_id, nbrs: distinct friends other than the
user) as built by ``lists.distinct_friends`` and the exploded edge table.

Scale notes:

* In-degrees (how many lists name an id) are aggregated with map-side
  partial counts, so a celebrity id named by a third of all lists costs one
  row per task before the shuffle.
* Joins that bring a friend's own neighbour array to each edge are keyed by
  the friend id, which is skewed for popular ids; ``skew.lookup_join``
  spreads the rows of each id over several tasks.
* No job enumerates all pairs of users that share a friend.  Mutual-friend
  counts intersect two neighbour arrays per edge; triangles orient every
  link from the lower-degree end (so every oriented neighbourhood holds at
  most sqrt(2m) ids) and intersect those small arrays per link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.operators.hubs import named, numbered
from kinship.operators.iterative import linked, told
from kinship.operators.skew import lookup_join
from kinship.operators.topk import top_k_per_group

SHARE = 5_000  # edges of a user that share one copy of the user's list


def in_degrees(edges: DataFrame) -> DataFrame:
    """friend_id, n_listers: number of edges pointing to each id."""
    return edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("n_listers"))


def degrees(lists: DataFrame, nbrs: DataFrame, edges: DataFrame) -> DataFrame:
    """user_id, n_listed, n_friends, n_listers for every user with a current list."""
    listers = in_degrees(edges).withColumnRenamed("friend_id", "user_id")
    own = lists.select("user_id", F.col("n_friends").alias("n_listed")).join(
        nbrs.select("user_id", F.size("nbrs").cast("long").alias("n_friends")), "user_id")
    return own.join(listers, "user_id", "left").select(
        "user_id", "n_listed", "n_friends",
        F.coalesce("n_listers", F.lit(0)).cast("long").alias("n_listers"))


def reversed_edges(edges: DataFrame) -> DataFrame:
    """Edges whose reverse also exists: user_id, friend_id."""
    rev = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return edges.join(rev, ["user_id", "friend_id"], "left_semi")


def reciprocity(nbrs: DataFrame, edges: DataFrame) -> DataFrame:
    """user_id, n_friends, n_reciprocated, share for every user with a current list."""
    recip = reversed_edges(edges).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reciprocated"))
    out = nbrs.select("user_id", F.size("nbrs").cast("long").alias("n_friends")).join(
        recip, "user_id", "left")
    n_rec = F.coalesce("n_reciprocated", F.lit(0)).cast("long")
    return out.select(
        "user_id", "n_friends", n_rec.alias("n_reciprocated"),
        F.when(F.col("n_friends") > 0, n_rec / F.col("n_friends")).alias("share"))


def one_way(edges: DataFrame) -> DataFrame:
    """Edges (user_id, friend_id) whose reverse is not an edge."""
    rev = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return edges.join(rev, ["user_id", "friend_id"], "left_anti")


def mutual_counts(nbrs: DataFrame) -> DataFrame:
    """user_id, friend_id, n_mutual for every edge: |N(u) & N(f)|.

    The shorter of the two lists travels to the longer one.  The other way
    round, a user with many friends would send a long list to each of them.
    """
    listers = in_degrees(nbrs.select("user_id", F.explode("nbrs").alias("friend_id"))).withColumnRenamed("friend_id", "user_id")
    copies = F.floor((F.size("nbrs") + F.coalesce("n_listers", F.lit(0))) / SHARE) + 1
    lists = nbrs.where(F.size("nbrs") > 0).join(listers.hint("merge"), "user_id", "left").select("user_id", "nbrs", copies.alias("copies"))
    end = F.struct(F.size("nbrs").alias("size"), F.col("user_id").alias("id"), "copies")
    edges = lists.select("user_id", end.alias("own"), F.explode("nbrs").alias("friend_id"))
    sized = lookup_join(edges, lists.select(F.col("user_id").alias("friend_id"), end.alias("far")), "friend_id", "left")
    # A friend without a list has no mutual friends; the user stands in for them, so that the pair stays.
    short, long = F.least("own", "far"), F.when(F.col("far").isNull(), F.col("own")).otherwise(F.greatest("own", "far"))
    copy_of = lambda end: F.pmod(F.xxhash64("user_id", "friend_id"), end["copies"]).cast("int")
    pairs = sized.select("user_id", "friend_id", F.col("far").isNull().alias("alone"), (short["id"] == F.col("user_id")).alias("first"),
                         copy_of(short).alias("short_copy"), copy_of(long).alias("long_copy"))

    def with_list(rows: DataFrame, side: str, owner: Column) -> DataFrame:
        """Add the list of ``owner``, whose pairs share the copies of it."""
        known = lists.select(F.col("user_id").alias("_id"), F.col("nbrs").alias(f"{side}_list"),
                             F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("_copy"))
        return (rows.join(known.hint("merge"), (owner == F.col("_id")) & (F.col(f"{side}_copy") == F.col("_copy")))
                .drop("_id", "_copy", f"{side}_copy"))

    both = with_list(pairs, "short", F.when(F.col("first"), F.col("user_id")).otherwise(F.col("friend_id")))
    both = with_list(both, "long", F.when(~F.col("alone") & F.col("first"), F.col("friend_id")).otherwise(F.col("user_id")))
    n = F.when(F.col("alone"), 0).otherwise(F.size(F.array_intersect("short_list", "long_list")))
    return both.select("user_id", "friend_id", n.cast("long").alias("n_mutual"))


def two_hop_paths(nbrs: DataFrame) -> DataFrame:
    """user_id, via, target for every path u -> via -> target (target may equal u)."""
    first = nbrs.select("user_id", F.explode("nbrs").alias("via"))
    second = nbrs.select(F.col("user_id").alias("via"), F.col("nbrs").alias("via_nbrs"))
    return first.join(second, "via").select(
        "user_id", "via", F.explode("via_nbrs").alias("target"))


def recommendations(nbrs: DataFrame, edges: DataFrame, n: int = 10) -> DataFrame:
    """user_id, rank, candidate, n_mutual: top-n friends of friends per user.

    Path counts are aggregated per (user, candidate) with map-side partial
    counts before the shuffle; existing friends are removed with an
    anti-join on the aggregated (much smaller) candidate table.
    """
    paths = two_hop_paths(nbrs).where(F.col("target") != F.col("user_id"))
    counts = paths.groupBy("user_id", F.col("target").alias("candidate")).agg(
        F.count(F.lit(1)).alias("n_mutual"))
    existing = edges.select("user_id", F.col("friend_id").alias("candidate"))
    fresh = counts.join(existing, ["user_id", "candidate"], "left_anti")
    ranked = top_k_per_group(fresh, ["user_id"], [F.desc("n_mutual"), F.asc("candidate")], n)
    return ranked.select("user_id", "rank", "candidate", "n_mutual")


def two_hop_reach(lists: DataFrame, nbrs: DataFrame) -> DataFrame:
    """user_id, n_direct, n_reach for every user with a current list."""
    direct = nbrs.select("user_id", F.explode("nbrs").alias("target"))
    hop2 = two_hop_paths(nbrs).select("user_id", "target")
    reach = (direct.unionByName(hop2).where(F.col("target") != F.col("user_id"))
             .groupBy("user_id").agg(F.count_distinct("target").alias("n_reach")))
    base = lists.select("user_id").join(
        nbrs.select("user_id", F.size("nbrs").cast("long").alias("n_direct")), "user_id")
    return base.join(reach, "user_id", "left").select(
        "user_id", "n_direct", F.coalesce("n_reach", F.lit(0)).cast("long").alias("n_reach"))


def triangles(nbrs: DataFrame) -> DataFrame:
    """user_id, degree, triangles for every id that the friend lists ``nbrs`` link, in either direction.

    Each link is oriented from the endpoint that is lower by (degree, id);
    a triangle is then found exactly once, on its lowest oriented edge, as
    an element of the intersection of the two oriented neighbourhoods.  Ids
    are numbers all the way, so these neighbourhoods travel as small arrays.
    """
    names, lists = numbered(nbrs)
    near = linked(lists)
    deg = near.groupBy("user").agg(F.sum(F.size("near")).alias("degree"))
    # A place is degree and number in one long, so places order as links are oriented.
    places = deg.select("user", (F.shiftleft("degree", 32) + F.col("user")).alias("place"))
    number = F.col("place").bitwiseAND((1 << 32) - 1).cast("int")
    # Oriented out-lists hold at most sqrt(2m) ids each.
    out = (told(near, places, "place").join(places.withColumnRenamed("place", "own").hint("merge"), "user").where("own < place")
           .groupBy("user").agg(F.collect_list(number).alias("out_u")).checkpoint())
    out_v = out.select(F.col("user").alias("friend"), F.col("out_u").alias("out_v"))
    # The far end first: links to an id without an out-list end here, before they carry arrays.
    tri = (out.select("user", F.explode("out_u").alias("friend")).join(out_v.hint("merge"), "friend")
           .join(out.hint("merge"), "user")
           .select("user", "friend", F.array_intersect("out_u", "out_v").alias("thirds")).where(F.size("thirds") > 0))
    # The link's ends are in as many triangles as there are thirds.
    ends = F.array(*[F.struct(F.col(end).alias("user"), F.size("thirds").alias("n")) for end in ("user", "friend")])
    credits = (tri.select(F.explode(F.concat(ends, F.transform("thirds", lambda x: F.struct(x.alias("user"), F.lit(1).alias("n"))))).alias("c"))
               .groupBy("c.user").agg(F.sum("c.n").alias("triangles")))
    return deg.join(credits.hint("merge"), "user", "left").join(named(names, "user", "user_id"), "user").select(
        "user_id", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))


def clustering(tri: DataFrame) -> DataFrame:
    """user_id, degree, triangles, coefficient for ids with at least two links."""
    d = F.col("degree")
    return tri.where(d >= 2).select(
        "user_id", "degree", "triangles",
        (F.col("triangles") / (d * (d - 1) / 2)).alias("coefficient"))
