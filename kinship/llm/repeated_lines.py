"""Removal of lines that many documents share, such as menus and licence notes.

A line that at least ``MIN_DOCS`` documents hold stays only in the document
with the largest id among them.  Lines are compared by a 128-bit hash of their
key: the line without white space at its ends, A-Z as a-z.  Short keys never
count as shared.

What is known about hashes lies in sorted runs on levels, as in a
log-structured merge tree.  Documents come in batches.  A batch counts its own
hashes, leaves out those that earlier runs have settled already, and adds the
rest as a run.  When a level holds ``FANOUT`` runs, they are merged into one
run of the next level.  Very common lines are settled by the first batch, so
later runs never hold them again.

Null texts are empty, and an empty text is one empty line.  Rows with the same
id count as one document; a null id is smaller than any other.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.operators.skew import lookup_join
from kinship.session import work_dir

MIN_CHARS = 20   # code points of a key that can be shared
MIN_DOCS = 3
BATCHES = 4
FANOUT = 2       # runs on a level before they are merged
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


class Runs:
    """Sorted runs of (h1, h2, docs, last): how many documents hold a line, and the largest id."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS):
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        """Store a run, and merge its level into the next one when that is full."""
        path = os.path.join(self.folder, f"run-{self.written}")
        self.written += 1
        run.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merge(full), level + 1)

    def _merge(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.parquet(*paths).groupBy(*KEY)
                .agg(F.sum("docs").alias("docs"), F.max("last").alias("last")))

    def add(self, lines: DataFrame) -> None:
        """Add the lines (h1, h2, id) of a batch; all rows of an id have to be in one batch.

        A hash is settled once a run has seen it in enough documents and with
        an id that the batch doesn't surpass.
        """
        batch = lines.groupBy(*KEY).agg(
            (F.count_distinct("id") + F.max(F.col("id").isNull().cast("long"))).alias("docs"), F.max("id").alias("last"))
        for path in sum(self.levels, []):
            settled = (self.spark.read.parquet(path).where(F.col("docs") >= self.min_docs)
                       .select(*KEY, F.col("last").alias("known")).hint("merge"))
            surpassed = F.coalesce(F.col("last") > F.col("known"), F.col("last").isNotNull())
            batch = batch.join(settled, [*(batch[k] == settled[k] for k in KEY), ~surpassed], "left_anti")
        self._write(batch, 0)

    def shared(self) -> DataFrame:
        """(h1, h2, last) of all lines that enough documents hold."""
        return self._merge(sum(self.levels, [])).where(F.col("docs") >= self.min_docs).select(*KEY, "last")


def line_key(line: Column) -> Column:
    """What counts when lines are compared; plain ASCII takes a faster way to the same key."""
    key = F.btrim(line, F.lit(SPACES))
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """(id, text_hash, dropped): for each row with lines to drop, their positions from 0 on."""
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    folder = work_dir(spark, "repeated-lines")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n", -1).alias("lines"))
    lines = (texts.select("id", "text_hash", F.posexplode("lines").alias("pos", "line"))
             .select("id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch")))
    path = os.path.join(folder, "lines")
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    runs = Runs(spark, folder, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    keyed = lines.select("id", "text_hash", "pos", F.struct(*KEY).alias("hash"))
    found = lookup_join(keyed, runs.shared().select(F.struct(*KEY).alias("hash"), "last"), "hash", spread="text_hash")
    return (found.where(~F.col("id").eqNullSafe(F.col("last"))).groupBy("id", "text_hash")
            .agg(F.collect_set("pos").alias("dropped")))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """(row, n_lines, n_dropped, kept): every row of ``docs`` as a struct, and its text without shared lines."""
    dropped = shared_lines(docs, id_col, text_col, min_chars, min_docs, batches)
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col(f"row.{id_col}").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash"))
    joined = rows.join(dropped, same, "left").select("row", "dropped", F.split(text, "\n", -1).alias("lines"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return joined.select(
        "row", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), text)
        .otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")).alias("kept"))
