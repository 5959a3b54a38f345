"""Document likelihood under a gated recurrent language model.

The model reads a document word by word.  A gate decides how much of its state
each word replaces, and the state runs through the whole document, however
many training windows that takes.  The output is factored: first a group of
classes, then the next word's class, then the word inside its class.  The most frequent words have
classes of CLASS_SIZE with a softmax inside.  All other words are classed by
their last letters, and inside such a class a word's share comes from its
count, so the vocabulary has no limit.

Training is data-parallel: in each of ROUNDS passes every task runs truncated
backpropagation over its share of that pass's documents, and the weights are
averaged by tokens.  Every training document is used once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, BinaryType, StructField, StructType

from kinship.session import checkpoint_root

END = b" "            # ends every document; no word holds a space
LONGEST = 64          # bytes; a digest stands for longer words
KNOWN_WORDS = 65_536  # frequent words at most, whose counts every task gets
CLASS_SIZE, WORD_CLASSES, ENDING_CLASSES = 64, 24, 72
GROUPS = 8            # of classes, all of the same size
STATE, LANES, WINDOW = 16, 512, 16
SCORED = 64  # words of a window where nothing is learnt; the result is the same for any
ROUNDS, RATE = 3, 0.1
CHUNK_TOKENS = 1 << 22
CACHED = 2_048  # words whose probabilities are worked out at once: they fit a processor's cache
SMOOTHING = 0.1


def _ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDING_CLASSES


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, then END."""
    words = (text or "").encode().lower().split()
    if max(map(len, words), default=0) > LONGEST:
        words = [w if len(w) <= LONGEST else sha256(w).digest() for w in words]
    return [*words, END]


class Vocabulary:
    """Frequent words with their counts, and what all other words share."""

    def __init__(self, frequent: list[tuple[bytes, int]], ending_counts: dict[int, tuple[int, int]]) -> None:
        """ending_counts: occurrences and distinct words by class of ending, over the whole corpus."""
        frequent = [(END, dict(frequent).get(END, 0)), *((w, c) for w, c in frequent if w != END)]
        self.full = CLASS_SIZE * WORD_CLASSES
        totals = np.array([ending_counts.get(k, (0, 0)) for k in range(ENDING_CLASSES)], float).reshape(-1, 2)
        for word, count in frequent[:self.full]:
            if count:
                totals[_ending(word)] -= count, 1
        # units: one per softmax word, then one per class of endings
        self.number = {w: i for i, (w, _) in enumerate(frequent)}
        self.units = np.array([i if i < self.full else self.full + _ending(w) for i, (w, _) in enumerate(frequent)], np.int32)
        self.counts = np.array([c for _, c in frequent], float)
        self.ending_mass = totals[:, 0] + SMOOTHING * (totals[:, 1] + 1)
        self.unit_counts = np.concatenate((np.zeros(self.full), totals[:, 0])) + 0.5
        self.unit_counts[:min(self.full, len(frequent))] += self.counts[:self.full]

    def numbers_of(self, words: list[bytes]) -> np.ndarray:
        """Places in the list of frequent words; -1 for other words."""
        return np.fromiter(map(self.number.get, words, repeat(-1)), np.int32, len(words))

    def units_of(self, words: list[bytes], numbers: np.ndarray | None = None) -> np.ndarray:
        numbers = self.numbers_of(words) if numbers is None else numbers
        units, rare = self.units[numbers], np.flatnonzero(numbers < 0)
        units[rare] = [self.full + _ending(words[i]) for i in rare.tolist()]
        return units


def initial_weights(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Small random weights; biases that make the untrained model predict plain frequencies."""
    rng, n = np.random.default_rng(7), len(vocabulary.unit_counts)
    counts, full = vocabulary.unit_counts, vocabulary.full
    classes = np.concatenate((counts[:full].reshape(WORD_CLASSES, -1).sum(1), counts[full:]))
    groups = classes.reshape(GROUPS, -1)
    shapes = {"input": (n, 2 * STATE), "state": (STATE, 2 * STATE), "group": (1, STATE + 1, GROUPS),
              "class": (GROUPS, STATE + 1, groups.shape[1]), "word": (WORD_CLASSES, STATE + 1, CLASS_SIZE)}
    weights = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in shapes.items()}
    weights["group"][0, -1] = np.log(groups.sum(1))  # the last row of a softmax layer holds its biases
    weights["class"][:, -1] = np.log(groups)
    weights["word"][:, -1] = np.log(counts[:full]).reshape(WORD_CLASSES, -1)
    return weights


def _bounded(layers: np.ndarray) -> np.ndarray:
    """The same softmax layers with biases shifted down where a logit could be so large that it overflows.

    States lie within -1 and 1, which bounds the logits; a softmax does not change when all of them are shifted.
    """
    most = (np.abs(layers[:, :-1]).sum(1) + layers[:, -1]).max(1, keepdims=True)
    layers = layers.copy()
    layers[:, -1] -= np.maximum(np.float32(0), most - np.float32(60))
    return layers


def _layer(states: np.ndarray, matrix: np.ndarray, target: np.ndarray, grads: np.ndarray | None):
    """Softmax over one set of choices: natural log of each target's probability, and the gradients of the states.

    ``states`` end in a column of ones, ``matrix`` is one of ``_bounded``.
    """
    rows = np.arange(len(target))
    p = states @ matrix
    np.exp(p, out=p)
    total = p @ np.ones(p.shape[1], np.float32) + np.float32(1e-30)
    logp = np.log(p[rows, target] / total + np.float32(1e-30))
    if grads is None:
        return logp, None
    p[rows, target] -= total
    share = (1 / total)[:, None]  # the small matrices are divided, not the large one
    grads += (states * share).T @ p
    return logp, (p @ matrix[:-1].T) * share


def _outputs(w: dict, states: np.ndarray, target: np.ndarray, grads: dict | None = None):
    """Natural log of each target's probability; with ``grads``, adds gradients and returns those of the states."""
    full = WORD_CLASSES * CLASS_SIZE
    klass = np.where(target < full, target // CLASS_SIZE, target - full + WORD_CLASSES).astype(np.int16)
    order = np.argsort(klass, kind="stable")  # 16-bit numbers sort in linear time
    klass = klass[order]
    with_ones = np.ones((len(states), STATE + 1), np.float32)
    with_ones[:, :-1] = states[order]
    logp, back = np.zeros(len(states), np.float32), np.zeros((len(states), STATE), np.float32) if grads else None
    group, in_group = np.divmod(klass, w["class"].shape[2])
    for name, parent, choice in (("group", np.zeros_like(klass), group), ("class", group, in_group),
                                 ("word", klass, target[order] % CLASS_SIZE)):
        layers, edges = _bounded(w[name]), np.searchsorted(parent, np.arange(len(w[name]) + 1)).tolist()
        for k, (first, last) in enumerate(zip(edges, edges[1:])):
            for a in range(first, last, CACHED):
                b = min(a + CACHED, last)
                own, more = _layer(with_ones[a:b], layers[k], choice[a:b], grads and grads[name][k])
                logp[a:b] += own
                if grads:
                    back[a:b] += more
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return logp[place], back[place] if grads else None


def _step_through(w: dict, state: np.ndarray, units: np.ndarray, first: np.ndarray):
    """States before each word of a window; units[t] are the words before, first marks starts of documents."""
    kept, live = [], (~first).astype(np.float32)[:, :, None]
    halves = np.repeat(np.float32((0.5, 1)), STATE)  # a logistic gate is a tanh of half its argument
    table, matrix = w["input"] * halves, w["state"] * halves
    for x, same in zip(table[units], live):
        state = state * same
        x += state @ matrix
        np.tanh(x, out=x)
        z, c = np.float32(0.5) * x[:, :STATE] + np.float32(0.5), x[:, STATE:]
        after = state + z * (c - state)
        kept.append((state, z, c, after))
        state = after
    return state, kept


def _gradients(w: dict, kept: list, units: np.ndarray, first: np.ndarray, back: np.ndarray, grads: dict) -> None:
    """Backpropagation through the steps of one window."""
    state, z, c, _ = (np.stack(part) for part in zip(*kept))
    live = (~first).astype(np.float32)[:, :, None]
    slopes = np.concatenate(((c - state) * z * (1 - z), z * (1 - c * c)), axis=2)
    stays, coming, inputs = live * (1 - z), np.zeros_like(back[0]), np.empty_like(slopes)
    for t in range(len(kept) - 1, -1, -1):
        d = back[t] + coming
        np.multiply(np.concatenate((d, d), axis=1), slopes[t], out=inputs[t])
        coming = d * stays[t] + (inputs[t] @ w["state"].T) * live[t]
    grads["state"] += state.reshape(-1, STATE).T @ inputs.reshape(-1, 2 * STATE)
    flat, inputs = units.ravel().astype(np.int16), inputs.reshape(-1, 2 * STATE)
    order = np.argsort(flat, kind="stable")
    starts = np.flatnonzero(np.diff(flat[order], prepend=-1))
    grads["input"][flat[order[starts]]] += np.add.reduceat(inputs[order], starts)


def _windows(documents: list[np.ndarray], width: int) -> Iterator[tuple]:
    """Windows over LANES streams of whole documents: (lanes, units before, units, starts, documents, valid)."""
    lanes = [(0, k, []) for k in range(min(LANES, len(documents)))]
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        size, k, own = lanes[0]
        own.append(i)
        heapq.heapreplace(lanes, (size + len(documents[i]), k, own))
    lanes.sort(reverse=True)
    streams = []
    for _, _, own in lanes:
        target = np.concatenate([documents[i] for i in own])
        sizes = [len(documents[i]) for i in own]
        first = np.zeros(len(target), bool)
        first[np.cumsum([0, *sizes[:-1]])] = True
        before = np.concatenate(([0], target[:-1]))
        before[first] = 0  # END
        streams.append(np.stack((before, target, first, np.repeat(own, sizes))).astype(np.int32))
    lengths = np.array([s.shape[1] for s in streams])
    for start in range(0, int(lengths[0]), width):
        active = int(np.count_nonzero(lengths > start))
        block = np.zeros((4, width, active), np.int32)
        for lane in range(active):
            part = streams[lane][:, start:start + width]
            block[:, :part.shape[1], lane] = part
        valid = np.arange(start, start + width)[:, None] < lengths[:active]
        yield active, block[0], block[1], block[2] > 0, block[3], valid


def train(weights: dict, documents: list[np.ndarray], memory: dict) -> None:
    """One pass of truncated backpropagation over documents of units; changes weights and the step memory."""
    state = np.zeros((LANES, STATE), np.float32)
    for active, before, target, first, _, valid in _windows(documents, WINDOW):
        state, kept = _step_through(weights, state[:active], before, first)
        grads = {k: np.zeros_like(v) for k, v in weights.items()}
        states = np.stack([k[3] for k in kept])
        back = np.zeros_like(states)
        back[valid] = _outputs(weights, states[valid], target[valid], grads)[1]
        _gradients(weights, kept, before, first, back, grads)
        scale = np.float32(1 / (LANES * WINDOW))  # windows with few documents left count for less
        for k, g in grads.items():
            g *= scale
            memory[k] += g * g
            weights[k] -= np.float32(RATE) * g / np.sqrt(memory[k])


def log_likelihoods(weights: dict, documents: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each document's units."""
    total, state = np.zeros(len(documents)), np.zeros((LANES, STATE), np.float32)
    for active, before, target, first, doc, valid in _windows(documents, SCORED):
        state, kept = _step_through(weights, state[:active], before, first)
        logp, _ = _outputs(weights, np.stack([k[3] for k in kept])[valid], target[valid])
        total += np.bincount(doc[valid], logp, len(documents))
    return total / math.log(10)


def _chunks(batches: Iterator[pa.RecordBatch], column: int, prepare) -> Iterator[tuple[list, list[tuple]]]:
    """Groups of documents with about CHUNK_TOKENS words: their (id, held_out) and what ``prepare`` makes of each.

    ``prepare`` gets a document's words and returns a tuple that begins with its units.
    """
    rows, ready, size = [], [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            rows.append([batch.column(k)[i:i + 1] for k in range(column)])
            ready.append(prepare(words_of(batch.column(column)[i].as_py())))
            size += len(ready[-1][0])
            if size >= CHUNK_TOKENS:
                yield rows, ready
                rows, ready, size = [], [], 0
    if rows:
        yield rows, ready


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, c) over all rows of one text column; each task adds up its own counts first."""
    def run(batches):
        for batch in batches:
            counts = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "c"])

    return texts.mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def frequent_words(counts: DataFrame, most: int = KNOWN_WORDS) -> list[tuple[bytes, int]]:
    """Words by falling count: as many as can be told from less frequent ones and are at most ``most``.

    Words are first counted by the size of their own count, in fine steps, so no more than ``most`` words leave the executors.
    """
    counts = counts.withColumn("step", F.floor(64 * F.log2("c")))
    left, lowest = most, None
    for step in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        left -= step["count"]
        if left < 0:
            break
        lowest = step.step
    chosen = [] if lowest is None else counts.where(F.col("step") >= lowest).select("word", "c").collect()
    return sorted(((bytes(r.word), r.c) for r in chosen), key=lambda r: (-r[1], r[0]))


def _trained(texts: DataFrame, vocabulary, weights: dict) -> dict:
    """Weights after one data-parallel pass over the texts."""
    shapes = {k: v.shape for k, v in weights.items()}

    def run(batches):
        own, seen = {k: v.copy() for k, v in weights.items()}, 0
        memory = {k: np.full_like(v, 1e-5) for k, v in own.items()}
        for _, ready in _chunks(batches, 0, lambda words: (vocabulary.value.units_of(words),)):
            units = [own_units for own_units, in ready]
            train(own, units, memory)
            seen += sum(map(len, units))
        if seen:
            flat = np.concatenate([v.ravel() for v in own.values()]).astype(np.float64) * seen
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [flat.tobytes()]})

    def add(batches):
        seen, total = 0, 0
        for batch in batches:
            for n, flat in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen, total = seen + n, total + np.frombuffer(flat)
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [total.tobytes()]})

    schema = "seen long, weights binary"
    sums = texts.mapInArrow(run, schema).repartition(4).mapInArrow(add, schema).collect()  # four rows at most
    if not sums:
        return weights
    mean = sum(np.frombuffer(r.weights) for r in sums) / sum(r.seen for r in sums)
    parts = np.split(mean.astype(np.float32), np.cumsum([math.prod(s) for s in shapes.values()])[:-1])
    return {k: part.reshape(s) for (k, s), part in zip(shapes.items(), parts)}


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents that are not held out and score all of them.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score (log10
    probability by smoothed word frequencies) and score (by the model).  A null
    text counts as empty: its only token is the end.  Every row of ``docs`` gives
    one row, also where ids repeat or are null.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    learn = rows.where("not held_out")
    counts = word_counts(learn.select("text")).checkpoint()
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    ending = F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")) % ENDING_CLASSES
    endings = {r.k: (r.c, r.n) for r in counts.groupBy(ending.alias("k")).agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    built = Vocabulary(frequent_words(counts), endings)
    vocabulary = spark.sparkContext.broadcast(built)
    weights = initial_weights(built)
    for k in range(ROUNDS):
        share = F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == k
        weights = _trained(learn.where(share).select("text"), vocabulary, weights)
    model = spark.sparkContext.broadcast(weights)
    base = math.log10(n_tokens + SMOOTHING * (n_words + 1))

    def run(batches):
        words = vocabulary.value
        log_counts = np.log10(words.counts + SMOOTHING)
        log_mass = np.log10(words.ending_mass)

        def prepare(document):
            """Units, what frequent words give, and how often the other words occur."""
            numbers = words.numbers_of(document)
            own = words.units_of(document, numbers)
            known = numbers[numbers >= 0]
            share = log_counts[known[known >= words.full]].sum() - log_mass[own[own >= words.full] - words.full].sum()
            return (own, int(np.count_nonzero(words.counts[known])), log_counts[known].sum() - len(document) * base,
                    share, Counter(document[j] for j in np.flatnonzero(numbers < 0).tolist()))

        first = TaskContext.get().partitionId() << 33  # rows are numbered from here
        for group, ready in _chunks(batches, 2, prepare):
            scores = log_likelihoods(model.value, [own for own, *_ in ready])
            ids, held = (pa.concat_arrays(column) for column in zip(*group))
            for start in range(0, len(ready), 1_000):
                part = ready[start:start + 1_000]
                rest = [r[4] for r in part]
                owners = np.repeat(np.arange(len(part)), [len(r) for r in rest])
                at = pa.array(np.concatenate((np.arange(len(part)), owners)) + start)
                # a document's own row has a key that is no word, so it meets no count
                numbers = first + start + np.arange(len(part))
                keys = [b" %d" % n for n in numbers.tolist()]
                times = [0] * len(part) + [n for r in rest for n in r.values()]

                def stats(values, kind):
                    return pa.array(np.concatenate((np.array(values, kind), np.zeros(len(owners), kind))))

                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((numbers, numbers[owners]))), ids.take(at), held.take(at),
                     pa.array([*keys, *(w for r in rest for w in r)], pa.binary()),
                     pa.array(times, pa.int64()), stats([len(r[0]) for r in part], np.int64),
                     stats([r[1] for r in part], np.int64), stats([r[2] for r in part], float),
                     stats([r[3] + score for r, score in zip(part, scores[start:])], float)], names=schema.names)
            first += len(ready)

    schema = StructType([StructField("row", LongType()), StructField("id", rows.schema["id"].dataType),
                         StructField("held_out", BooleanType()),
                         StructField("word", BinaryType()), StructField("times", LongType()),
                         StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                         StructField("base", DoubleType()), StructField("score", DoubleType())])
    c = F.coalesce("c", F.lit(0))
    share = F.col("times") * F.log10(c + SMOOTHING)
    return (rows.mapInArrow(run, schema).join(counts, "word", "left").groupBy("row", "id", "held_out")
            .agg(F.sum("n_tokens").alias("n_tokens"),
                 F.sum(F.col("n_known") + F.when(c > 0, F.col("times")).otherwise(0)).alias("n_known"),
                 F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
                 F.sum(F.col("base") + share).alias("base_score"), F.sum(F.col("score") + share).alias("score"))
            .drop("row").withColumnRenamed("id", id_col))
