"""Token counts of whole texts, huge ones encoded in overlapping chunks.

Encoding a text of many megabytes in one call needs memory for all of it at
once.  ``encode_text`` cuts such a text into chunks that overlap, encodes each
and splices neighbours at a position inside the overlap where both encodings
must agree with the encoding of the whole text: a space or line feed right
after a character that is no white space.  The split pattern never joins
these two characters and no special string holds white space, so every
encoding that sees them has a token boundary there, and from there on both
read the same characters.  An overlap without such a position (one very long
word, say) is widened until it has one or reaches the text's end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kinship.llm.vocabulary import load_encoding, token_bytes

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
STABLE = regex.compile(r"\S(?=[ \n])")


def _boundaries(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end, starting with 0."""
    return np.concatenate(([0], np.cumsum(lengths[ids])))


def encode_text(text: str, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """The ids (uint32) of the whole text, special strings inside it included."""
    encoding = load_encoding(path)
    if len(text) <= chunk + overlap:
        return encoding.encode_to_numpy(text, allowed_special="all")
    lengths = np.fromiter(map(len, token_bytes(path)), np.int64)
    parts = []
    start, end, skip = 0, chunk, 0  # skip: tokens of this chunk that the one before has given
    ids = encoding.encode_to_numpy(text[start:end], allowed_special="all")
    while end < len(text):
        width = overlap
        while not (found := STABLE.search(text, max(start, end - width), end)) and end - width > start:
            width *= 2
        cut = found.end() if found else None
        at = begin = None
        if cut:
            begin = max(start, end - width)
            following_end = min(len(text), begin + chunk + width)
            following = encoding.encode_to_numpy(text[begin:following_end], allowed_special="all")
            ends, next_ends = _boundaries(ids, lengths), _boundaries(following, lengths)
            here, there = len(text[start:cut].encode()), len(text[begin:cut].encode())
            at, after = np.searchsorted(ends, here), np.searchsorted(next_ends, there)
        if not cut or at < skip or ends[at] != here or next_ends[after] != there or following_end <= end:
            end = min(len(text), end + max(chunk, end - start))  # nothing to align on: a longer chunk
            ids = encoding.encode_to_numpy(text[start:end], allowed_special="all")
            continue
        parts.append(ids[skip:at])
        start, end, skip, ids = begin, following_end, after, following
    return np.concatenate([*parts, ids[skip:]])


def count_tokens(docs: DataFrame, path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    ``path`` names a vocabulary file that every executor can read.  A null
    text counts as empty and has no tokens; repeated rows are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            tokens = np.fromiter((len(encode_text(text, path)) for text in texts), np.int64, len(texts))
            n_bytes = np.fromiter((len(text.encode()) for text in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes), pa.array(tokens), pa.array(tokens > limit)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
