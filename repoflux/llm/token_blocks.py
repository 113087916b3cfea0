"""Tokenize a corpus into a compact table of packed token ids.

The table is a folder of Parquet files in document order. A row is a block of whole
documents: ``doc_ids``, the running token count at the end of each (``ends``), and all
their ids in ``packed``, each in the fewest bits that hold the vocabulary. A document, or
any range of tokens, is read by computing its first bit; numpy unpacks it in one go.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A block ends with the document that reaches this many tokens.
BLOCK_TOKENS = 1 << 18
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Characters of text whose words are looked up together.
_AT_ONCE = 1 << 21

_IDS = np.dtype("<u4")
# str.split() also splits at these, which tokenizers treat as text.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_lowercase.encode()))
_IS_MARK = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after the other, ``bits`` bits each, lowest bit first."""
    octets = np.ascontiguousarray(ids, _IDS).view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    flags = np.unpackbits(octets, axis=1, count=bits, bitorder="little")
    return np.packbits(flags, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; only their bytes are touched."""
    first = start * bits // 8
    octets = np.frombuffer(packed, np.uint8)[first : -(-stop * bits // 8)]
    if bits % 8 == 0:
        ids = np.zeros((stop - start, 4), np.uint8)
        ids[:, : bits // 8] = octets.reshape(-1, bits // 8)
    else:
        skip = start * bits - first * 8
        flags = np.unpackbits(octets, bitorder="little")[skip : skip + (stop - start) * bits]
        ids = np.zeros((stop - start, 4), np.uint8)
        narrow = np.packbits(flags.reshape(-1, bits), axis=1, bitorder="little")
        ids[:, : narrow.shape[1]] = narrow
    return ids.reshape(-1).view(_IDS)


def _set_marks_apart(data: bytes) -> bytes:
    """Put a space between each letter a-z and a punctuation mark after it.

    An apostrophe stays, as it may begin a contraction.
    """
    octets = np.frombuffer(data, np.uint8)
    joints = np.flatnonzero(_IS_LETTER[octets[:-1]] & _IS_MARK[octets[1:]]) + 1
    return np.insert(octets, joints, ord(" ")).tobytes()


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and case, remembering words.

    Such a tokenizer never looks past a word, so the ids of a text are those of its
    words. It must also cut between a letter and a punctuation mark: the two are
    remembered apart, which keeps the number of different words low.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, _IDS).tobytes()

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        # The tokenizer lower-cases as well; doing so first leaves fewer different words.
        texts = [_set_marks_apart(text.encode().translate(_LOWER)).decode() for text in texts]
        split = [None if _SEPARATORS.search(text) else text.split() for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        self._learn(set().union(*filter(None, split)).difference(self.words))
        for text, words in zip(texts, split):
            yield self.whole(text) if words is None else b"".join(map(self.words.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        plain = list(filter(str.isalpha, words))
        if plain:  # one call for all: to the tokenizer, each of them is one word
            encoding = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
            ids, owners = np.array(encoding.ids, _IDS).tobytes(), np.array(encoding.word_ids)
            ends = (4 * (np.flatnonzero(np.diff(owners, append=-1)) + 1)).tolist()
            if len(ends) == len(plain):
                self.words.update(zip(plain, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        # The rest have other signs, or a letter came apart when lower-cased.
        for word in words.difference(self.words):
            self.words[word] = self.whole(word)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _stretches(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, null as empty, in lists of bounded length."""
    texts, length = [], 0
    for text in column:
        texts.append(text.as_py() or "")
        length += len(texts[-1])
        if length >= _AT_ONCE:
            yield texts
            texts, length = [], 0
    yield texts


def vocabulary_size(tokenizer_path: str) -> int:
    """One more than the highest id, added tokens included."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]
    return max(ids) + 1


_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("bits", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending id order.

    The rows are dealt out by ranges of ids, and each task packs its range block by
    block, so no task holds more than a block beyond its input. A null text has only
    the end id; null ids come first; rows with equal ids keep one place each. The
    tokenizer must drop white space and case, and its file must be on every worker.
    """
    bits = bits_for(max(vocabulary_size(tokenizer_path), end_id + 1))
    end = np.array([end_id], _IDS).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, tokenizer = TaskContext.get().partitionId(), _tokenizer(tokenizer_path)
        doc_ids: list[int | None] = []
        ends: list[int] = []
        pieces: list[bytes] = []
        block = 0

        def finished() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), _IDS)
            row = [part, block, bits, ends[-1], doc_ids, ends, pack(ids, bits)]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], field.type) for value, field in zip(row, _BLOCK)], schema=_BLOCK
            )

        for batch in batches:
            encoded = (ids for texts in _stretches(batch["text"]) for ids in tokenizer.encode_all(texts))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += end
                doc_ids.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4)
                pieces.append(ids)
                if ends[-1] >= BLOCK_TOKENS:
                    yield finished()
                    block += 1
                    doc_ids, ends, pieces = [], [], []
        if doc_ids:
            yield finished()

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    )
    ordered.mapInArrow(
        encode,
        "part int, block int, bits int, n_tokens long, doc_ids array<long>, ends array<long>, packed binary",
    ).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a table with ``start``, the number of tokens in all blocks before."""
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
        .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    )
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "part", "block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("block_start")
    ).join(parts, "part")
    return blocks.join(
        starts.select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start")),
        ["part", "block"],
    )


_DIGEST = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
)


def document_checksums(blocks: DataFrame) -> DataFrame:
    """Unpack every block: per document its first token, token count and CRC-32 of its ids."""

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                row = {name: batch[name][block].as_py() for name in ("start", "bits", "doc_ids", "ends", "packed")}
                starts = [0, *row["ends"][:-1]]
                sums = [
                    zlib.crc32(unpack(row["packed"], row["bits"], start, end).tobytes())
                    for start, end in zip(starts, row["ends"])
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": row["doc_ids"],
                        "start": [row["start"] + start for start in starts],
                        "n_tokens": [end - start for start, end in zip(starts, row["ends"])],
                        "ids_crc32": sums,
                    },
                    schema=_DIGEST,
                )

    return blocks.select("start", "bits", "doc_ids", "ends", "packed").mapInArrow(
        unpack_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
