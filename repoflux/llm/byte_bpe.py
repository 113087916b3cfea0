"""Byte-level BPE: encode texts by ranked merges of bytes, and decode ids.

Texts are cut at white space, and the merges of each different chunk are worked out once per
task: the adjacent pair of lowest rank becomes one piece until no pair has a rank.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflux.llm.batches import keep_batches_small

#: The split pattern published with this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White-space runs are cut as in PATTERN; all that stands between them is one chunk,
#: whose words do not depend on what is around it.
CHUNKS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Chunks whose ids a task remembers before it starts afresh.
REMEMBERED_CHUNKS = 400_000
#: Rows whose results are handed on together, which bounds what a worker holds.
_ROWS_AT_ONCE = 256

_IDS = np.dtype("<u4")


def _read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return {base64.b64decode(piece): int(rank) for piece, rank in entries}


class ByteEncoder:
    """The merges of a vocabulary file."""

    def __init__(self, path: str, pattern: str) -> None:
        self.merges = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=_read_ranks(path), special_tokens={}
        )

    def encode(self, text: str, known: dict[str, bytes]) -> bytes:
        """Ids of a text as little-endian 32-bit integers; ``known`` keeps those of its chunks."""
        chunks = CHUNKS.findall(text)
        new = set(chunks).difference(known)
        if new:
            if len(known) > REMEMBERED_CHUNKS:
                known.clear()
                new = set(chunks)
            for chunk in new:
                known[chunk] = array("I", self.merges.encode_ordinary(chunk)).tobytes()
        return b"".join(map(known.__getitem__, chunks))


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> ByteEncoder:
    return ByteEncoder(path, pattern)


@lru_cache(maxsize=2)
def _pieces(path: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    return {rank: piece for piece, rank in _read_ranks(path).items()}


def _per_row(rows: DataFrame, convert, source: str, target: str) -> DataFrame:
    """Replace the column ``source`` by ``target``, a binary made from each value."""
    keep_batches_small(rows.sparkSession)
    kept = [name for name in rows.columns if name != source]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, _ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, _ROWS_AT_ONCE))
        for batch in parts:
            made = pa.array([convert(value.as_py()) for value in batch[source]], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), made], [*kept, target])

    return rows.mapInArrow(run, f"{fields}, {target} binary")


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``ids``, little-endian 32-bit integers.

    A null text counts as empty and has no ids. Special tokens are ordinary text. The
    file of ranks must be on every worker.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known: dict[str, bytes] = {}  # each task fills a copy, which goes when the task ends

    def encode(text: str | None) -> bytes:
        return _encoder(ranks_path, pattern).encode(text or "", known)

    return _per_row(rows, encode, "text", "ids")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``ids`` by ``bytes``, the pieces of all ids in a row."""

    def decode(ids: bytes) -> bytes:
        return b"".join(map(_pieces(ranks_path).__getitem__, np.frombuffer(ids, _IDS).tolist()))

    return _per_row(encoded, decode, "ids", "bytes")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
