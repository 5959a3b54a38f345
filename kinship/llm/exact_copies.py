"""Exact deduplication that keeps frequent texts out of the shuffle.

Texts are compared by their SHA-256 digest.  A frequent-items sketch
(Misra-Gries counting, one fixed-size state per task) names the digests that
may be very common; an exact count confirms them and finds the row that
stays.  At most ``TOP`` such winners are broadcast, so their copies are
recognised where they are read.  All other digests are compared after one
ordinary shuffle, where no group can be large.

Two rows are copies when their texts are identical; a null text counts as
empty.  Of a group the row with the largest id stays (null ids come last; of
repeated rows with that id exactly one stays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 1_000       # most winners that are ever broadcast
TRACKED = 16_384  # counters of the sketch; any text above ~1/5000 of the rows is found


def _with_digest(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"),
                       F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"))


def frequent_winners(digests: DataFrame) -> DataFrame:
    """(digest, hot_size, hot_keep) of the most frequent digests: at most TOP rows.

    ``digests`` has columns id and digest.  The sketch only proposes; size and
    winner come from an exact aggregation with map-side partial counts.
    """
    proposed = (digests.select(F.expr(f"approx_top_k(digest, {TOP}, {TRACKED})").alias("top"))
                .select(F.explode("top").alias("t"))
                .where("t.count > 1").select(F.col("t.item").alias("digest")))
    return (digests.join(F.broadcast(proposed), "digest", "left_semi")
            .groupBy("digest").agg(F.count(F.lit(1)).alias("hot_size"), F.max("id").alias("hot_keep"))
            .where("hot_size > 1"))


def _split(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows known to be copies of a broadcast winner, and all other rows."""
    rows = _with_digest(docs, id_col, text_col)
    joined = rows.join(F.broadcast(frequent_winners(rows.select("id", "digest"))), "digest", "left")
    beaten = F.col("hot_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("hot_keep"))
    return joined.where(beaten), joined.where(~beaten)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    keep_id is the id of the row of the same text that stays; group_size
    counts the rows with that text.  An empty table gives an empty result.
    """
    beaten, rest = _split(docs.select(id_col, text_col), id_col, text_col)
    same = Window.partitionBy("digest")
    columns = [F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")]
    marked = rest.select(
        "id", "digest", F.max("id").over(same).alias("keep_id"),
        F.coalesce("hot_size", F.count(F.lit(1)).over(same)).alias("group_size"),
        (F.row_number().over(same.orderBy(F.col("id").desc_nulls_last())) == 1).alias("kept"))
    copies = beaten.select("id", "digest", F.col("hot_keep").alias("keep_id"),
                           F.col("hot_size").alias("group_size"), F.lit(False).alias("kept"))
    return marked.select(*columns).unionByName(copies.select(*columns))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    _, rest = _split(docs, id_col, text_col)
    order = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return rest.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("row.*")
