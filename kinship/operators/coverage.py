"""Greedy choice of ids whose listers cover as many users as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.session import checkpoint_root

SEED_SCHEMA = "rank int, user_id string, n_audience bigint, n_new bigint, n_reached bigint"


def widest_reach(nbrs: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """rank, user_id, n_audience, n_new, n_reached for up to ``k`` of the ``candidates``.

    ``nbrs`` holds each user's distinct friends.  Every round chooses the id
    named by most users who name no id chosen before; ties go to the smallest
    id.  It then takes the newly reached users' lists off the counts, so over
    all rounds each list is expanded twice at most.  A user is reached if the
    list names a chosen id: that needs no table of reached users and no join.
    The driver sees one row a round.
    """
    spark = nbrs.sparkSession
    checkpoint_root(spark)
    nbrs = nbrs.select("nbrs").checkpoint()
    counts = nbrs.select(F.explode("nbrs").alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_audience"))
    counts = (counts.join(candidates.select("user_id").distinct(), "user_id", "left_semi")
              .withColumn("n_new", F.col("n_audience")).checkpoint())
    seeds, chosen, reached = [], [], 0
    while len(seeds) < k and (best := counts.orderBy(F.desc("n_new"), "user_id").first()):
        reached += best["n_new"]
        seeds.append((len(seeds) + 1, best["user_id"], best["n_audience"], best["n_new"], reached))
        if len(seeds) < k:
            newly = F.array_contains("nbrs", best["user_id"])
            if chosen:
                newly &= ~F.arrays_overlap("nbrs", F.array(*map(F.lit, chosen)))
            gone = nbrs.where(newly).select(F.explode("nbrs").alias("user_id")).groupBy("user_id").agg(
                F.lit(0).cast("long").alias("n_audience"), (-F.count(F.lit(1))).alias("n_new"))
            # Ids that were no candidates, or have nobody left to add, fall to 0 or less and stay out.
            counts = (counts.unionByName(gone).groupBy("user_id")
                      .agg(F.sum("n_audience").alias("n_audience"), F.sum("n_new").alias("n_new"))
                      .where("n_new > 0").checkpoint())
            chosen.append(best["user_id"])
    return spark.createDataFrame(seeds, SEED_SCHEMA)
