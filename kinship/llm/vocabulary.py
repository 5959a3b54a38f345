"""Byte-level BPE vocabularies from their public files, ready to encode.

``load_encoding`` takes the path of a ``tokenizers`` JSON file or of a
``tiktoken`` rank file and returns a ``tiktoken.Encoding``.  For the JSON file
the encoding gives the same ids as the ``tokenizers`` library's defaults,
special strings inside texts included, in a fraction of its time.
"""

from __future__ import annotations

import base64
import functools
import json
import os

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_of_chars() -> dict[str, int]:
    """How byte-level vocabularies print bytes: visible Latin-1 as itself, the rest from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _from_json(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
            or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    as_byte = _bytes_of_chars()
    ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [ranks[b"".join(bytes(as_byte[c] for c in part) for part in (m.split(" ") if isinstance(m, str) else m))]
              for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the order of the merges")
    return ranks, special


def _from_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}, {}


@functools.lru_cache(maxsize=4)
def _vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    return _from_json(path) if path.endswith(".json") else _from_ranks(path)


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in ``path``; read once per Python process."""
    ranks, special = _vocabulary(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id, in id order; ids without a token are empty."""
    ranks, special = _vocabulary(path)
    tokens = ranks | {text.encode(): i for text, i in special.items()}
    table = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        table[i] = token
    return table
