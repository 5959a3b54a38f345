"""Packing documents into training sequences without changing their order.

Every task lays its documents end to end and chooses where sequences end.
Ends of documents cost nothing, ends of sentences a little, any other place
more; padding costs one per token.  The cheapest choice comes from dynamic
programming over the possible cuts.  With f(j) the cost of everything up to
cut j at position p(j), and sequences of at most S tokens,

    f(j) = penalty(j) + S - p(j) + min { f(i) + p(i) : p(j) - p(i) <= S }

and the minimum over the sliding range of i comes from a queue that is kept
in increasing order, so each cut enters and leaves it once.

What is left at the end of a task's documents is cut into powers of two,
which are not padded.  No data moves between tasks.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kinship.llm.token_counts import encode_text
from kinship.llm.vocabulary import token_bytes

SENTENCE_CUT, ANY_CUT = 2, 8  # cost of a cut inside a document, in tokens of padding
GRID = 64                     # cuts elsewhere are possible every so many tokens; it divides full sequences
BLOCK_TOKENS = 1 << 20        # documents are packed in blocks of about this size


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Indexes of the cheapest cuts, from the first position to the last.

    ``positions`` increase, by at most ``size`` each; the first is the start.
    """
    p, penalty = positions.tolist(), penalties.tolist()
    cost, before = [0] * len(p), [0] * len(p)
    queue = deque([(p[0], 0)])  # (f(i) + p(i), i), increasing
    for j in range(1, len(p)):
        here = p[j]
        while p[queue[0][1]] < here - size:
            queue.popleft()
        least, before[j] = queue[0]
        cost[j] = penalty[j] + size - here + least
        while queue and queue[-1][0] >= cost[j] + here:
            queue.pop()
        queue.append((cost[j] + here, j))
    cuts, j = [len(p) - 1], len(p) - 1
    while j:
        j = before[j]
        cuts.append(j)
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and penalties: document ends, sentence ends and every GRID tokens."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    positions = np.union1d(np.concatenate((sentences, doc_ends)), np.append(np.arange(0, len(ids), GRID), len(ids)))
    penalties = np.full(len(positions), ANY_CUT)
    penalties[np.searchsorted(positions, sentences)] = SENTENCE_CUT
    penalties[np.searchsorted(positions, doc_ends)] = 0
    return positions, penalties


def _powers_of_two(start: int, end: int) -> list[int]:
    """Ends of sequences that fill start..end, each a power of two long, longest first."""
    ends = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        ends.append(start)
    return ends


def pack(docs: DataFrame, path: str, size: int = 1024, separator: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it comes from and where it goes.

    id, start (tokens of the document before the piece), length, ids_crc32 (of
    the ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset
    (place in the sequence).  Every document ends with the id ``separator``,
    so an empty or null text is one token.  Sequences hold at most ``size``
    tokens.  ``path`` names a vocabulary file that every executor can read.
    """
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pieces(ids, doc_ids, sizes, given, cuts, first_sequence) -> pa.RecordBatch:
        """Rows for everything before the last cut.  given: tokens of the first document packed earlier."""
        ends = np.cumsum(sizes)
        stops = np.union1d(cuts[1:], ends[ends < cuts[-1]])
        starts = np.concatenate(([0], stops[:-1]))
        doc = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right") - 1
        begins = ends - sizes
        taken = np.where(doc == 0, given, 0)
        whole = sizes + np.where(np.arange(len(sizes)) == 0, given, 0)
        view = memoryview(ids.astype("<u4", copy=False))
        crc = [zlib.crc32(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
        columns = [starts - begins[doc] + taken, stops - starts, np.array(crc, np.int64), whole[doc],
                   first_sequence + sequence, starts - cuts[sequence]]
        return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(doc)), *map(pa.array, columns)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends_sentence = np.array([t.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n")) for t in token_bytes(path)])
        sequence = TaskContext.get().partitionId() << 40
        held: list[np.ndarray] = []   # token ids not packed yet, by document
        held_ids: list[pa.Array] = []
        given = waiting = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, held_ids, given, waiting, sequence
            ids, sizes = np.concatenate(held), np.array([len(x) for x in held])
            doc_ids = pa.concat_arrays(held_ids)
            positions, penalties = _possible_cuts(ids, np.cumsum(sizes), ends_sentence)
            cuts = positions[choose_cuts(positions, penalties, size)][:-1].tolist()
            if last:
                cuts += _powers_of_two(cuts[-1], len(ids))
            cuts = np.array(cuts)
            if len(cuts) > 1:
                yield pieces(ids, doc_ids, sizes, given, cuts, sequence)
            sequence += len(cuts) - 1
            first = int(np.searchsorted(np.cumsum(sizes), cuts[-1], "right"))  # first document with tokens left
            done = int(cuts[-1] - sizes[:first].sum())
            given = done + (given if first == 0 else 0)
            held, held_ids, waiting = held[first:], [doc_ids[first:]], int(len(ids) - cuts[-1])
            if done:
                held[0] = held[0][done:]

        for batch in batches:
            texts = batch.column(1)
            for i in range(batch.num_rows):
                ids = np.append(encode_text(texts[i].as_py() or "", path), np.uint32(separator))
                held.append(ids)
                held_ids.append(batch.column(0)[i:i + 1])
                waiting += len(ids)
                if waiting >= BLOCK_TOKENS:
                    yield from flush(False)
        if held:
            yield from flush(True)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, " + ", ".join(f"`{name}` long" for name in names[1:]))
