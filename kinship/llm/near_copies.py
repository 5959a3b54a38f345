"""Near duplicates: an exact similarity join on sets of word 5-grams.

Documents link when their sets have a Jaccard similarity of at least 0.8; a
component is everything reachable over links.  Every link counts, none is
estimated.

1. Equal sets are one class from here on, however many copies there are.
2. Put a set's grams on a circle, in an order that all sets share (here: by
   hash).  Two linked sets of union u have 4 u / 5 grams in common, and the
   others, at most u / 5, part only so many of them from their neighbours.  So
   at least 3 u / 5 pairs of neighbours are equal, and n / 10 of these lie
   within the first n / 2 of both.  Only those pairs are shuffled.  Classes
   with too few in common with others leave.  One common gram is no sign of a
   near copy: in a large collection such accidents connect almost everything.
3. Of the pairs that a class shares, so many of the most frequent ones can be
   ignored that one still remains for every link.  This sets aside passages
   that many documents quote.  Classes joined by the remaining pairs form
   blocks, and no link leaves a block.
4. A large block is dealt into parts, and every two parts meet in one task, so
   a task's memory has a bound and no link is missed.  The price is that a
   block of k parts is read k - 1 times.
5. A task stores its sets in prefix trees, one per component found so far.  A
   search adds up overlaps on the way down, once for all sets below a node,
   and skips a branch when what remains of both sets can't suffice.
6. What the tasks have found is joined into components.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kinship.operators.skew import lookup_join
from kinship.session import checkpoint_root

WORDS = 5
SMALLEST = 4          # grams of the smallest set that can link with a different one
EXTRA = 1             # equal pairs among those shuffled that a link is sure to have, in tenths of a set's grams
PART_GRAMS = 524_288  # grams of the sets in one part of a large block: two parts take some 100 MB
_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WORDS + 1)], np.uint64)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct 5-grams; a shorter text is one gram, an empty one has none."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    n = len(words) - width + 1
    grams = sum(hashes[k:k + n] * _MIX[k] for k in range(width)) + np.uint64(width)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def linked(overlap: int, size: int, other: int) -> bool:
    return 100 * overlap >= 80 * (size + other - overlap)


class _Node:
    __slots__ = ("grams", "children", "shortest", "longest", "ends")

    def __init__(self, grams: tuple, size: int) -> None:
        self.grams, self.children, self.shortest, self.longest, self.ends = grams, {}, size, size, False


class PrefixTree:
    """Sets of ordered numbers; sets that begin alike share nodes."""

    def __init__(self) -> None:
        self.root = _Node((), 0)
        self.sets: list[tuple] = []

    def add(self, grams: tuple) -> None:
        self.sets.append(grams)
        node, at, size = self.root, 0, len(grams)
        while at < size:
            child = node.children.get(grams[at])
            if child is None:
                child = node.children[grams[at]] = _Node(grams[at:], size)
            same = 0
            for a, b in zip(child.grams, grams[at:]):
                if a != b:
                    break
                same += 1
            if same < len(child.grams):
                upper = _Node(child.grams[:same], size)
                upper.shortest, upper.longest = child.shortest, child.longest
                child.grams = child.grams[same:]
                upper.children[child.grams[0]] = child
                node.children[grams[at]] = child = upper
            child.shortest, child.longest = min(child.shortest, size), max(child.longest, size)
            node, at = child, at + same
        node.ends = True

    def has_link(self, grams: tuple) -> bool:
        """Whether any set in the tree links with this one."""
        wanted, size = set(grams), len(grams)
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, overlap, depth = stack.pop()
            overlap += len(wanted.intersection(node.grams))
            depth += len(node.grams)
            if node.ends and linked(overlap, size, depth):
                return True
            rest = size - bisect_right(grams, node.grams[-1])
            for child in node.children.values():
                other = max(child.shortest, -(-4 * size // 5))  # smaller sets can't link
                if other <= child.longest and linked(overlap + min(rest, child.longest - depth), size, other):
                    stack.append((child, overlap, depth))
        return False


def components(sets: list[np.ndarray]) -> list[int]:
    """For each set the index of the first set of its component.

    Frequent grams come first in the order of the trees, so that near copies
    share long paths.
    """
    grams, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    ranked = np.split(rank[inverse], np.cumsum([len(s) for s in sets])[:-1])
    trees, parent, least = {}, list(range(len(sets))), list(range(len(sets)))
    places: dict[int, set[int]] = {}  # components by the rare grams of their sets

    def component(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, ranks in enumerate(ranked):
        ranks = tuple(np.sort(ranks).tolist())
        rare = ranks[-(len(ranks) - -(-4 * len(ranks) // 5) + 1):]  # linked sets share one of these
        close = {component(c) for gram in rare for c in places.get(gram, ())}
        joined = [c for c in close if trees[c].has_link(ranks)]
        root = max(joined, key=lambda c: len(trees[c].sets), default=i)
        tree = trees.setdefault(root, PrefixTree())
        for other in {*joined, i} - {root}:
            parent[other], least[root] = root, min(least[root], least[other])
            for grams_of in trees.pop(other).sets if other in trees else ():
                tree.add(grams_of)
        tree.add(ranks)
        for gram in rare:
            places.setdefault(gram, set()).add(root)
    return [least[component(i)] for i in range(len(sets))]


def _digest(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _summary(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, n_shingles, digest of the set) per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text or "") for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([_digest(s) for s in sets], pa.int64())],
                                             names=["id", "text_hash", "n_shingles", "digest"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("text_hash", LongType()),
                         StructField("n_shingles", LongType()), StructField("digest", LongType())])
    return docs.select(id_col, F.xxhash64(text_col), text_col).mapInArrow(run, schema)


def first_pairs(grams: np.ndarray) -> np.ndarray:
    """Hashes of the first half of the pairs of neighbours in a sorted set, whose last gram is next to the first."""
    n = len(grams)
    pairs = grams * _MIX[0] + np.roll(grams, -1) * _MIX[1]
    return pairs[:n - -(-3 * n // 5) + 1 + EXTRA * n // 10]


def _first_grams(docs: DataFrame, text_col: str) -> DataFrame:
    """(gram, digest): the first pairs of neighbouring grams of each set that can have a link, a set once per task.

    ``gram`` stands for both grams of a pair and keeps all 64 bits.  Fewer
    would make different ones equal in a large collection.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            pairs, digests = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch.column(0).to_pylist():
                found = shingles(text or "")
                if len(found) >= SMALLEST and (digest := _digest(found)) not in seen:
                    seen.add(digest)
                    pairs.append(first_pairs(found))
                    digests.append(np.full(len(pairs[-1]), digest))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(pairs).view(np.int64)), pa.array(np.concatenate(digests))],
                                             names=["gram", "digest"])

    return docs.select(text_col).mapInArrow(run, "gram long, digest long")


def _connected(edges: DataFrame, node: str, label: str) -> DataFrame:
    """(node, label) for every node of ``edges``, two columns of nodes: label is the smallest of a connected part.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest one it knows.  This
    takes few rounds, whatever shape the parts have.
    """
    least = F.min("v").over(Window.partitionBy("u"))
    edges = edges.select(F.greatest(*edges.columns).alias("u"), F.least(*edges.columns).alias("v")).checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.withColumn("m", F.least("u", least)).where("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        tied = larger.withColumn("m", least)
        edges = (tied.select("u", F.col("m").alias("v"))
                 .unionByName(tied.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                 .distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            ends = edges.select(F.col("v").alias(node), F.col("v").alias(label)).distinct()
            return edges.select(F.col("u").alias(node), F.col("v").alias(label)).unionByName(ends)
        before = state


def _shared_grams(docs: DataFrame, classes: DataFrame, text_col: str) -> DataFrame:
    """(digest, least): ties every class that can have a link to the smallest one with the same rare pair of grams."""
    ordered = Window.partitionBy("gram").orderBy("digest")
    same_gram = Window.partitionBy("gram")
    shared = (_first_grams(docs, text_col)
              .withColumn("before", F.lag("digest").over(ordered))
              .where("before is null or before != digest")
              .withColumn("sets", F.count(F.lit(1)).over(same_gram)).where("sets > 1"))
    needed = F.expr(f"1 + {8 * EXTRA} * n_shingles div 100")  # common first pairs with the smallest set that can link
    grams = (shared.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("grams"))
             .join(classes, "digest").where(F.size("grams") >= needed)
             .select("digest", F.explode(F.slice("grams", F.lit(1), (F.size("grams") - needed + 1).cast("int")))
                     .alias("g")).select("digest", "g.gram"))
    return (grams.withColumn("least", F.min("digest").over(same_gram)).where("least != digest")
            .select("digest", "least").distinct())


def _tasks(candidates: DataFrame) -> DataFrame:
    """Add (left, right): the two parts of its block with which a class shares a task, one row per task."""
    sizes = (candidates.groupBy("block").agg(F.sum("n_shingles").alias("grams"))
             .select("block", F.ceil(F.col("grams") / PART_GRAMS).alias("parts")))
    part = F.pmod(F.xxhash64("digest"), F.col("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    others = F.filter(every, lambda k: (k != F.col("part")) | (F.col("parts") == 1))
    return (lookup_join(candidates, sizes, "block", spread="digest").withColumn("part", part)
            .withColumn("other", F.explode(others))
            .withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")}))


def _found_together(rows: DataFrame) -> DataFrame:
    """(digest, least): sets of one component, from rows of (block, left, right, digest, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([ids[i] for i in components(sets)])], names=["digest", "least"])

        for batch in batches:
            for i, key in enumerate(zip(*(batch.column(k).to_pylist() for k in range(3)))):
                if key != task and ids:
                    yield out()
                    ids, sets = [], []
                task = key
                ids.append(batch.column(3)[i].as_py())
                sets.append(shingles(batch.column(4)[i].as_py() or ""))
        if ids:
            yield out()

    key = ["block", "left", "right"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes can mean much work
    return (rows.select(*key, "digest", "text").repartition(tasks, *key).sortWithinPartitions(*key, "digest")
            .mapInArrow(run, "digest long, least long").where("digest != least"))


def _labelled(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, n_shingles, stays) per row; ``stays`` is the id and text_hash of its component's first row."""
    checkpoint_root(docs.sparkSession)
    summary = _summary(docs, id_col, text_col).checkpoint()
    place = F.struct(F.col("id").isNull().alias("missing"), "id", "text_hash")  # null ids come last
    classes = (summary.where("n_shingles > 0").groupBy("digest")
               .agg(F.min(place).alias("first"), F.first("n_shingles").alias("n_shingles")))
    blocks = _connected(_shared_grams(docs, classes, text_col), "digest", "block")
    texts = docs.select(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
                                 F.xxhash64(text_col).alias("text_hash")).alias("first"), F.col(text_col).alias("text"))
    found = _connected(_found_together(texts.join(_tasks(classes.join(blocks, "digest")), "first")), "digest", "component")
    labels = (classes.join(found, "digest", "left")
              .select("digest", "first", F.coalesce("component", "digest").alias("component")))
    firsts = labels.groupBy("component").agg(F.min("first").alias("stays"))
    labels = lookup_join(labels.drop("first"), firsts, "component", spread="digest").select("digest", "stays")
    return summary.join(labels, "digest", "left").drop("digest")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id.

    component_id is the smallest id reachable over links.  Null and empty
    texts link with nothing, not even with each other.
    """
    return _labelled(docs, id_col, text_col).select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("stays.id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that have a near copy with a smaller id.

    Rows are told apart by id and text, so repeated ids lose no text.  Rows
    with the same id and text stay or go together.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    first = F.col("id").eqNullSafe(F.col("stays.id")) & (F.col("text_hash") == F.col("stays.text_hash"))
    later = _labelled(docs, id_col, text_col).where((F.col("n_shingles") > 0) & ~first).select("id", "text_hash")
    same = F.col(f"row.{id_col}").eqNullSafe(F.col("id")) & (F.xxhash64(f"row.{text_col}") == F.col("text_hash"))
    return rows.join(later, same, "left_anti").select("row.*")
