"""Quality rules for documents, with a verdict on the host they come from.

Every text is measured and checked against fixed rules.  Failures are counted
per host, and each host's failure rate is drawn towards the rate of all
documents: a beta prior, fitted to how much hosts really differ, counts as so
many documents seen before.  A host with few documents is thus not judged by
chance.  Hosts whose shrunken rate is high are suspect.  A suspect host does
not condemn its documents; they have to pass a stricter limit on repetition, so
clean ones stay.

Texts full of symbols count as failures and go as well.  How many symbols are too
many depends on the host: the limit rises as its rate falls below that of all
documents.  On a good host symbols are the way of writing (formulas, tables,
code), on a bad one they are a sign of junk.

Repeated rows and ids are judged one by one; a null host has the usual limits.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kinship.session import checkpoint_root, work_dir

WINDOW = 8               # words of a repeated passage
MIN_WORDS = 20
MAX_REPEATED = 30        # percent of a text's words
SUSPECT_RATE = 0.5       # shrunken failure rate from which a host is suspect
STRICT_REPEATED = 15     # percent, for documents of suspect hosts
MAX_SYMBOLS = 20         # symbols per 100 words on a host that fails as often as all documents
LEAST_SYMBOLS = 10       # the limit on the worst hosts
SYMBOLS, SPACES = "#*$%&|<>", " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WINDOW + 1)], np.uint64).view(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of WINDOW words that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    windows = sum(hashes[k:k + n] * _MIX[k] for k in range(WINDOW))
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measures(text: str) -> tuple[int, int, int, int, int]:
    """The MEASURES of one text; words are separated by ASCII white space."""
    words = text.encode().split()
    lines = Counter(text.split("\n"))
    repeated = sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(SPACES))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated,
            repeated_words(words))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of all columns) and the MEASURES of its text; a null text has no words."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(text or "") for text in batch.column(0).field(text_col).to_pylist()]
            columns = np.array(found, np.int64).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["row", *MEASURES])

    return rows.mapInArrow(run, StructType([*rows.schema, *(StructField(m, LongType()) for m in MEASURES)]))


def base_failed() -> Column:
    """Fails the fixed rules: too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _many_symbols(limit: Column) -> Column:
    return 100 * F.col("n_symbols") > limit * F.col("n_words")


def _much_repeated() -> Column:
    return 100 * F.col("n_repeat_words") > STRICT_REPEATED * F.col("n_words")


def host_verdicts(measured: DataFrame, host: Column) -> DataFrame:
    """(host, host_docs, host_rate, suspect, max_symbols) for every host; a null host gets no row.

    The prior's weight k solves  between-host variance = m (1 - m) / (k + 1)
    for the overall rate m, after taking out the variance that chance alone
    gives hosts of these sizes.
    """
    path = os.path.join(work_dir(measured.sparkSession, "host-rules"), "hosts")
    (measured.where(host.isNotNull()).groupBy(host.alias("host"))
             .agg(F.count(F.lit(1)).alias("host_docs"),
                  F.sum((base_failed() | _many_symbols(F.lit(MAX_SYMBOLS))).cast("long")).alias("failed"))
             .write.parquet(path))
    hosts = measured.sparkSession.read.parquet(path)  # its size is known, so Spark can spare documents a shuffle by host
    total = hosts.agg(F.sum("host_docs").alias("docs"), F.sum("failed").alias("failed"),
                      F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("host_docs")).alias("squares")).first()
    rate = (total.failed or 0) / (total.docs or 1)
    chance = rate * (1 - rate)
    between = (total.squares or 0) / (total.docs or 1) - rate ** 2 - chance * total.hosts / (total.docs or 1)
    weight = min(1e6, max(1.0, chance / between - 1)) if between > 0 else 1e6
    shrunken = (F.col("failed") + rate * weight) / (F.col("host_docs") + weight)
    usual = F.lit(float(MAX_SYMBOLS))
    limit = F.greatest(F.lit(float(LEAST_SYMBOLS)), F.coalesce(F.try_divide(usual * rate, shrunken), usual))
    return hosts.select("host", "host_docs", shrunken.alias("host_rate"), (shrunken > SUSPECT_RATE).alias("suspect"),
                        limit.alias("max_symbols"))


def judge(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """Add base_failed, host_rate, suspect and kept to a result of ``measure``.

    Documents that pass the fixed rules are kept, unless they have too many
    symbols for their host, or a suspect host and too much repetition.
    """
    host = F.col("row")[host_col]
    joined = measured.join(host_verdicts(measured, host).drop("host_docs"), host == F.col("host"), "left").drop("host")
    suspect, limit = F.coalesce("suspect", F.lit(False)), F.coalesce("max_symbols", F.lit(float(MAX_SYMBOLS)))
    kept = ~base_failed() & ~(suspect & _much_repeated()) & ~_many_symbols(limit)
    return joined.withColumns({"base_failed": base_failed(), "suspect": suspect, "kept": kept}).drop("max_symbols")


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    return judge(measure(docs, text_col), host_col).where("kept").select("row.*")


def document_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """Per document: id, the MEASURES, base_failed, kept, host_rate, suspect."""
    checkpoint_root(docs.sparkSession)
    small = F.struct(F.col("row")[id_col].alias(id_col), F.col("row")[host_col].alias(host_col)).alias("row")
    measured = measure(docs.select(id_col, text_col, host_col), text_col).select(small, *MEASURES).checkpoint()
    return judge(measured, host_col).select(f"row.{id_col}", *MEASURES, "base_failed", "kept", "host_rate", "suspect")
