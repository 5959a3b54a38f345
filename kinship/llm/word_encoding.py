"""Byte-level BPE for whole tables: every distinct word is encoded once.

1. Each task splits its texts into pre-tokens ("words") and numbers the
   distinct words of a block of documents, most frequent first.  A document
   becomes the list of its words' numbers, in order of position.
2. The blocks' word lists are shuffled by a hash of the word.  A task then
   holds every list that can name a word, encodes each distinct word once and
   writes its ids next to the number it has in each block.
3. A second shuffle brings those ids back to the block, where each document's
   ids are put together in order of position.

A frequent word is one entry per block, however often it occurs, so no task
gets more of it than any other.  Only compact lists move, never the texts.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.vocabulary import SPLIT, load_encoding, token_bytes

BLOCK_WORDS = 6_000_000  # words of the documents that share one numbering
BLOCK_TYPE = "bucket int, block long, kind int, numbers binary, words binary"
END = b"\xff"            # occurs in no UTF-8 text


def _packed(values: np.ndarray) -> bytes:
    """Compressed 32-bit integers, byte by byte: first all lowest bytes, then the next ones."""
    planes = np.ascontiguousarray(values.astype("<u4", copy=False)).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes starts[i] ... starts[i] + counts[i] - 1, for every i in turn."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _split_blocks(batches: Iterator[pa.RecordBatch], buckets: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    find = regex.compile(SPLIT).findall
    partition = TaskContext.get().partitionId()
    blocks = itertools.count(partition << 24)
    texts = ((batch.column(0)[i:i + 1], batch.column(1)[i].as_py() or "")
             for batch in batches for i in range(batch.num_rows))
    while True:
        first_seen = defaultdict(itertools.count().__next__)
        ids, documents, total = [], [], 0
        for doc_id, text in texts:
            documents.append(np.array(list(map(first_seen.__getitem__, find(text))), np.uint32))
            ids.append(doc_id)
            total += len(documents[-1])
            if total >= BLOCK_WORDS:
                break
        if not ids:
            return
        block, flat = next(blocks), np.concatenate(documents)
        order = np.argsort(-np.bincount(flat, minlength=len(first_seen)), kind="stable")
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order), dtype=np.uint32)
        words = [word.encode() for word in first_seen]
        lengths = np.array([len(d) for d in documents], np.uint32)
        yield _rows(schema, [block % buckets], block, 0, [_packed(number[flat])], [_packed(lengths)],
                    [pa.concat_arrays(ids)])
        bucket = np.fromiter((crc32(word) % buckets for word in words), np.int64, len(words))
        by_bucket = np.argsort(bucket, kind="stable")
        groups = np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1) if words else []
        yield _rows(schema, [int(bucket[g[0]]) for g in groups], block, 1, [_packed(number[g]) for g in groups],
                    [zstandard.compress(END.join([words[i] for i in g]), 3) for g in groups])


def _rows(schema, buckets, block, kind, numbers, words, ids=None) -> pa.RecordBatch:
    n = len(buckets)
    columns = [buckets, [block] * n, [kind] * n, numbers, words, [x.to_pylist() for x in ids] if ids else [None] * n]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _encode_words(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Replace word lists by token ids; batches come sorted by bucket, and a word has one bucket."""
    encode = load_encoding(path).encode_ordinary
    current, known = None, {}
    for batch in batches:
        buckets, kinds = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        out = []
        for i, (bucket, kind) in enumerate(zip(buckets, kinds)):
            data = batch.column(4)[i].as_py()
            if kind == 1:
                if bucket != current:
                    current, known = bucket, {}
                ids = []
                for word in zstandard.decompress(data).split(END):
                    if (found := known.get(word)) is None:
                        found = known[word] = encode(word.decode())
                    ids.append(found)
                data = _packed(np.array([len(ids), *map(len, ids), *itertools.chain.from_iterable(ids)], np.uint32))
            out.append(data)
        yield batch.set_column(4, batch.schema.field(4), pa.array(out, batch.schema.field(4).type))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(document ids, token counts, all token ids) per block; batches come sorted by block and kind descending."""
    numbers, counts, tokens = [], [], []
    for batch in batches:
        for i in range(batch.num_rows):
            values = _unpacked(batch.column(3)[i].as_py())
            data = _unpacked(batch.column(4)[i].as_py())
            if batch.column(2)[i].as_py() == 1:
                n = int(data[0])
                numbers.append(values)
                counts.append(data[1:n + 1])
                tokens.append(data[n + 1:])
                continue
            number, count = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (numbers, counts))
            flat = np.concatenate(tokens) if tokens else np.zeros(0, np.uint32)
            numbers, counts, tokens = [], [], []
            known = int(values.max()) + 1 if len(values) else 0
            if known != len(number):
                raise RuntimeError("a block came back with other words than it was split into; "
                                   "give this job a table that reads the same each time")
            start_of, count_of = np.empty(known, np.int64), np.empty(known, np.int64)
            start_of[number], count_of[number] = np.cumsum(count) - count, count
            doc_ids, at, done = batch.column(5)[i].values, 0, 0
            lengths = data.astype(np.int64)
            while done < len(lengths):  # some documents at a time, to bound the index arrays
                more = max(1, int(np.searchsorted(np.cumsum(lengths[done:]), 500_000, "right")))
                words = values[at:at + int(lengths[done:done + more].sum())]
                per_word = count_of[words]
                ends = np.concatenate(([0], np.cumsum(per_word)))[np.cumsum(lengths[done:done + more])]
                yield doc_ids[done:done + more], np.diff(ends, prepend=0), flat[_spread(start_of[words], per_word)]
                at, done = at + len(words), done + more


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                     buckets: int | None = None) -> DataFrame:
    """(id, ids): the token ids of every whole text as little-endian 32-bit integers in one binary value.

    Each match of the split pattern is encoded separately, without special
    tokens.  Null and empty texts have no tokens; repeated rows are encoded
    each.  ``path`` names a vocabulary file that every executor can read.
    ``buckets`` is the number of groups the distinct words are dealt into;
    each group must fit in a task's memory.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_col].dataType
    block_type = f"{BLOCK_TYPE}, ids array<{id_type.simpleString()}>"

    def split(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        schema = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("kind", pa.int32()), ("numbers", pa.binary()),
                            ("words", pa.binary()), ("ids", pa.list_(to_arrow_type(id_type)))])
        return _split_blocks(batches, buckets, schema)

    def join(batches):
        for doc_ids, counts, tokens in _documents(batches):
            data, ends = tokens.tobytes(), np.cumsum(counts) * 4
            values = [data[a:b] for a, b in zip((ends - counts * 4).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(values, pa.binary())], names=[id_col, "ids"])

    blocks = docs.select(id_col, text_col).mapInArrow(split, block_type)
    encoded = (blocks.repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(lambda batches: _encode_words(batches, path), block_type))
    return (encoded.repartition("block").sortWithinPartitions("block", F.desc("kind"))
            .mapInArrow(join, f"`{id_col}` {id_type.simpleString()}, ids binary"))


def decode_documents(encoded: DataFrame, path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes of every token, joined in order, looked up in the vocabulary's token table."""
    def decode(batches):
        table = token_bytes(path)
        at = batches_schema.names.index(ids_col)
        for batch in batches:
            texts = [b"".join([table[i] for i in np.frombuffer(x or b"", "<u4").tolist()])
                     for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    batches_schema = encoded.schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batches_schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")
