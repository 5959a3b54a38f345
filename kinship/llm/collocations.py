"""Phrases whose words occur together far more often than apart.

Phrases are counted by fingerprint, not by text.  Each task turns its texts
into prefix polynomials, from which the fingerprint of any run of words is one
subtraction and one multiplication, adds up equal fingerprints, and passes on
one row for each: the count, and where one occurrence stands.  Only phrases
that are frequent in the whole corpus are ever written out as text.

Longer phrases are counted after shorter ones.  A phrase can only be frequent
if its parts are, so phrases with a rare part are left out early.  The frequent
parts reach the tasks as a bitmap of fixed size, which may let a rare phrase
through but never holds a frequent one back.

Two phrases may share a fingerprint.  Every row therefore also carries the
smallest and largest value of a second fingerprint; where these differ, the
phrases behind the fingerprint are counted again by their text.

Words are separated by spaces and tabs, phrases end at punctuation and line
breaks, and A-Z count as a-z.  Null texts are empty, a null language is
``und``.  Repeated rows and ids count as often as they occur.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.skew import lookup_join
from kinship.session import work_dir

MIN_COUNT = 10         # occurrences of a frequent phrase
MAX_WORDS = 3
COVERED = 50           # percent of a phrase's occurrences inside a longer one, from which it is dropped
TOP = 2000             # phrases reported for each language
FILTER_BITS = 26       # log2 of the bits of the bitmap of frequent parts
CHUNK_BYTES = 1 << 21  # text handled at once
HELD_ROWS = 1 << 19    # rows that a task adds up before it passes them on
SENT_ROWS = 1 << 16    # rows that it passes on at once

WORD = r"[^ \t.,;:!?\n\x0B\f\r]+"
_U = np.uint64
_SLICE = 1 << 18
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so that they have an inverse modulo 2^64
_SPACE, _BREAK = 32, 10
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A"):ord("Z") + 1] += 32
_LETTERS[ord("\t")] = _SPACE
_LETTERS[list(b".,;:!?\n\v\f\r")] = _BREAK

_PARTIAL = "fp long, n long, lo int, hi int, doc long, start int"


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, _U)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS = [(_powers(b, _SLICE + 1), _powers(pow(b, -1, 1 << 64), _SLICE + 1)) for b in _BASES]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all its bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    """Hash of values[start:end] for ascending starts and ascending ends, by prefix polynomials.

    With P(i) = sum over j < i of (values[j] + 1) * base^j, the hash is
    (P(end) - P(start)) / base^start modulo 2^64: equal ranges hash alike
    wherever they stand.  P is built slice by slice, so memory stays bounded.
    """
    powers, inverse = _POWERS[which]
    at_start, at_end = np.zeros(len(starts), _U), np.zeros(len(ends), _U)
    shrink = _powers(int(inverse[_SLICE]), len(values) // _SLICE + 1)
    before, scale = _U(0), _U(1)
    with np.errstate(over="ignore"):
        for offset in range(0, len(values), _SLICE):
            part = values[offset:offset + _SLICE].astype(_U) + _U(1)
            prefix = np.zeros(len(part) + 1, _U)
            np.cumsum(part * powers[:len(part)], out=prefix[1:])
            i, j = np.searchsorted(starts, (offset, offset + _SLICE))
            at_start[i:j] = before + scale * prefix[starts[i:j] - offset]
            i, j = np.searchsorted(ends, (offset + 1, offset + _SLICE + 1))
            at_end[i:j] = before + scale * prefix[ends[i:j] - offset]
            before, scale = before + scale * prefix[-1], scale * powers[_SLICE]
        return (at_end - at_start) * inverse[starts % _SLICE] * shrink[starts // _SLICE]


class Words:
    """The words of some texts, with the fingerprints of every run of them."""

    def __init__(self, texts: list[bytes], langs: np.ndarray):
        self.data = b"\n".join(texts)
        letters = _LETTERS[np.frombuffer(self.data, np.uint8)]
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = (letters != _SPACE) & (letters != _BREAK)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(letters == _BREAK), self.starts)
        self.begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        self.text = np.searchsorted(self.begins, self.starts, "right") - 1
        self.lang = langs.astype(_U)[self.text]
        with np.errstate(over="ignore"):
            self.hashes = [_mix(range_hashes(letters, self.starts, self.ends, w)) for w in (0, 1)]

    def runs(self, size: int) -> np.ndarray:
        """First word of every run of ``size`` words inside one piece."""
        first = np.arange(max(len(self.starts) - size + 1, 0))
        return first[self.piece[first] == self.piece[first + size - 1]]

    def fingerprints(self, first: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Fingerprints of the language and the ``size`` words from each of ``first`` on (ascending)."""
        with np.errstate(over="ignore"):
            return _mix(range_hashes(self.hashes[which], first, first + size, which) + self.lang[first] + _U(size))

    def phrase(self, first: int, size: int) -> str:
        words = (self.data[self.starts[i]:self.ends[i]].lower() for i in range(first, first + size))
        return b" ".join(words).decode()


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The rows of a batch with their words, about CHUNK_BYTES of text at a time."""
    group = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            rows = batch.slice(a, b - a)
            yield rows, Words([t.encode() for t in rows.column("text").to_pylist()], rows.column("lang_key").to_numpy())


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One row for each fingerprint: added counts, the range of the second fingerprint, one place."""
    fp, n, lo, hi, doc, start = (np.concatenate(column) for column in zip(*parts))
    if not len(fp):
        return fp, n, lo, hi, doc, start
    order = np.argsort(fp)
    fp = fp[order]
    heads = np.flatnonzero(np.concatenate(([True], fp[1:] != fp[:-1])))
    one = order[heads]
    return (fp[heads], np.add.reduceat(n[order], heads), np.minimum.reduceat(lo[order], heads),
            np.maximum.reduceat(hi[order], heads), doc[one], start[one])


def _has(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = fingerprints >> _U(64 - FILTER_BITS)
    return (bitmap[slot >> _U(6)] >> (slot & _U(63))) & _U(1) == 1


def _bitmap(fingerprints: DataFrame) -> np.ndarray:
    """A bit for each of the 2^FILTER_BITS values that the first bits of a fingerprint can have."""
    slot = F.shiftrightunsigned("fp", 64 - FILTER_BITS)
    rows = (fingerprints.groupBy(F.shiftright(slot, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fp, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
            .toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), _U)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(_U)
    return bitmap


def _texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """(doc, lang, lang_key, text); ``doc`` stands for the row's id, language and text."""
    text, lang = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(lang_col), F.lit("und"))
    return docs.select(F.xxhash64(id_col, lang, text).alias("doc"), lang.alias("lang"),
                       F.xxhash64(lang).alias("lang_key"), text.alias("text"))


def _count_runs(texts: DataFrame, size: int, parts: np.ndarray | None, mask: int) -> DataFrame:
    """Fingerprints of the runs of ``size`` words with their counts, added up over all tasks.

    ``parts`` is the bitmap of frequent runs one word shorter; runs with another part are left out.
    """
    shared = None if parts is None else texts.sparkSession.sparkContext.broadcast(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for rows, words in (chunk for batch in batches for chunk in _chunks(batch)):
            first = words.runs(size)
            if shared is not None:
                shorter = np.arange(len(words.starts) - size + 2)
                known = _has(shared.value, words.fingerprints(shorter, size - 1) & _U(mask))
                first = first[known[first] & known[first + 1]]
            check = (words.fingerprints(first, size, 1) >> _U(32)).astype(np.uint32).view(np.int32)
            text = words.text[first]
            held.append(((words.fingerprints(first, size) & _U(mask)).view(np.int64), np.ones(len(first), np.int64),
                         check, check, rows.column("doc").to_numpy()[text],
                         (words.starts[first] - words.begins[text]).astype(np.int32)))
            if sum(len(part[0]) for part in held) > HELD_ROWS:
                held = [_add_up(held)]
                if len(held[0][0]) > HELD_ROWS // 2:
                    yield from _batches(held.pop())
        if held:
            yield from _batches(_add_up(held))

    return (texts.mapInArrow(count, _PARTIAL).groupBy("fp")
            .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                 F.first("doc").alias("doc"), F.first("start").alias("start")))


def _batches(columns: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(columns[0]), SENT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[i:i + SENT_ROWS]) for c in columns],
                                         names=["fp", "n", "lo", "hi", "doc", "start"])


def _phrase_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"fp": pa.int64(), "lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


_PHRASES = "fp long, lang string, phrase string, size int, n long"


def _write_out(texts: DataFrame, frequent: DataFrame, max_words: int, mask: int) -> DataFrame:
    """The phrases behind fingerprints, read where one occurrence stands.

    The text there has to give the same fingerprint; another text with the same ``doc`` does not.
    """
    places = frequent.groupBy("doc").agg(F.collect_list(F.struct("fp", "size", "n", "start")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in (chunk for batch in batches for chunk in _chunks(batch)):
            langs, places, found = rows.column("lang").to_pylist(), rows.column("places"), []
            text = np.repeat(np.arange(len(rows)), np.diff(places.offsets.to_numpy()))
            fp, sizes, n, start = (places.flatten().field(i).to_numpy() for i in range(4))
            at = np.searchsorted(words.starts, words.begins[text] + start)
            for size in range(1, max_words + 1):
                first, there = words.runs(size), np.zeros(len(words.starts) + 1, _U)
                there[first] = words.fingerprints(first, size) & _U(mask)
                right = np.flatnonzero((sizes == size) & (there[at] == fp.view(_U)))
                found += [(fp[i], langs[text[i]], words.phrase(at[i], size), size, n[i]) for i in right.tolist()]
            yield _phrase_batch(found)

    return texts.join(places, "doc").mapInArrow(read, _PHRASES).dropDuplicates(["fp", "size"])


def _count_by_text(texts: DataFrame, shared: DataFrame, max_words: int, mask: int) -> DataFrame:
    """The phrases behind fingerprints that several phrases share, counted by their text."""
    bitmap = texts.sparkSession.sparkContext.broadcast(_bitmap(shared))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in (chunk for batch in batches for chunk in _chunks(batch)):
            langs, found = rows.column("lang").to_pylist(), Counter()
            for size in range(1, max_words + 1):
                first = words.runs(size)
                fp = words.fingerprints(first, size) & _U(mask)
                hit = _has(bitmap.value, fp)
                found.update((f, langs[words.text[i]], words.phrase(i, size), size)
                             for f, i in zip(fp[hit].view(np.int64).tolist(), first[hit].tolist()))
            yield _phrase_batch([(*phrase, n) for phrase, n in found.items()])

    return (texts.mapInArrow(count, _PHRASES).groupBy("fp", "lang", "phrase", "size").agg(F.sum("n").alias("n"))
            .join(shared.select("fp", "size"), ["fp", "size"], "left_semi"))


def frequent_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, fingerprint_bits: int = 64) -> DataFrame:
    """(lang, phrase, size, n): all phrases of up to ``max_words`` words with at least ``min_count`` occurrences.

    Fewer ``fingerprint_bits`` make more phrases share a fingerprint; the result stays the same.
    """
    spark, texts = docs.sparkSession, _texts(docs, id_col, text_col, lang_col)
    mask = (1 << 64) - (1 << (64 - fingerprint_bits))
    folder, parts = work_dir(spark, "phrases"), None
    for size in range(1, max_words + 1):
        path = os.path.join(folder, f"size={size}")
        _count_runs(texts, size, parts, mask).where(F.col("n") >= min_count).write.parquet(path)
        parts = _bitmap(spark.read.parquet(path)) if size < max_words else None
    frequent = spark.read.parquet(folder)
    alone, shared = frequent.where("lo = hi"), frequent.where("lo != hi")
    phrases = _write_out(texts, alone, max_words, mask)
    if not shared.isEmpty():
        phrases = phrases.unionByName(_count_by_text(texts, shared, max_words, mask))
    path = folder + "-text"
    phrases.where(F.col("n") >= min_count).drop("fp").write.parquet(path)
    return spark.read.parquet(path)


def _joined(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language.  The score is 1,000,000 a^2 / (l r),
    rounded down.  Phrases that stand inside a longer frequent phrase for at
    least COVERED percent of their occurrences are left out.
    """
    phrases = (frequent_phrases(docs, id_col, text_col, lang_col, min_count, max_words)
               .withColumn("words", F.split("phrase", " ")))
    counts = phrases.select(F.struct("lang", "phrase").alias("part"), F.col("n").alias("part_n"))
    several = phrases.where("size > 1")

    def count_of(part: Column, rows: DataFrame, name: str) -> DataFrame:
        keyed = rows.withColumn("part", F.struct("lang", part.alias("phrase")))
        return lookup_join(keyed, counts, "part", spread="phrase").drop("part").withColumnRenamed("part_n", name)

    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = count_of(_joined(F.lit(1), F.col("k")), cuts, "l")
    cuts = count_of(_joined(F.col("k") + 1, F.col("size") - F.col("k")), cuts, "r")
    big = {name: F.col(name).cast("decimal(19,0)") for name in ("n", "l", "r")}
    scored = cuts.withColumns({"over": big["n"] * big["n"] * F.lit(1_000_000), "under": big["l"] * big["r"]})
    weakest = (scored.groupBy("lang", "phrase", F.col("n").alias("a"))
               .agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")))
    # A longer phrase is at most as frequent as its parts, so phrases one word longer decide.
    ends = F.array(_joined(F.lit(1), F.col("size") - 1), _joined(F.lit(2), F.col("size") - 1))
    longer = (several.where("size > 2").select("lang", F.explode(ends).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = (weakest.join(longer, ["lang", "phrase"], "left")
              .where(F.col("inside").isNull() | (100 * F.col("inside") < COVERED * F.col("a")))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    lang = F.coalesce(F.col(lang_col), F.lit("und")).alias("lang")
    totals = docs.select(lang, F.regexp_count(text_col, F.lit(WORD)).alias("words")).groupBy("lang").agg(F.sum("words").alias("n"))
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
