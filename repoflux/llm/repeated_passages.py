"""Find and remove passages that stand in a corpus more than once.

Every window of 200 bytes is filed under one of its 64-byte pieces, chosen by content
alone, so equal windows are always filed alike. Only pieces found more than once need a
closer look. Neighbouring windows under one piece form a run; runs that are repeated as a
whole are settled by hash. What is left, mostly the edges of passages, is cut out of the
texts and indexed, and the index tells which windows have a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux import session
from repoflux.llm.batches import keep_batches_small
from repoflux.llm.rolling_hash import SubstringHasher
from repoflux.llm.run_length_index import RunLengthIndex

WINDOW = 200
PIECE = 64
#: Long texts are read in stretches of this many bytes.
_STRETCH = 1 << 20
_PLACE_BITS = np.uint64(24)
#: Extracts that one index holds, and the most under one piece before windows are counted
#: one by one across tasks instead.
EXTRACTS_PER_INDEX = 8_192
EXTRACTS_PER_PIECE = 4_096
#: An index takes many times the room of its extracts, so a task indexes the pieces dealt to
#: it in lots: a lot ends with the piece that reaches this many bytes.
LOT_BYTES = 1 << 18


def window_runs(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows filed under one piece: first window, windows, hash of the piece and of
    all bytes of the run. Every window of the text is in one run."""
    for at in range(0, len(data) - WINDOW + 1, _STRETCH):
        octets = np.frombuffer(data, np.uint8)[at : at + _STRETCH + WINDOW - 1]
        hasher = SubstringHasher(octets)
        pieces = hasher.windows(PIECE)
        # The smallest hash wins, and of equal ones the leftmost.
        best = (pieces >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(pieces), dtype=np.uint64)
        wanted, width = WINDOW - PIECE + 1, 1
        while width < wanted:
            step = min(width, wanted - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        chosen = (best & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        count = np.diff(first, append=len(chosen))
        whole = hasher.hash(first, first + count + WINDOW - 1)
        yield first + at, count, pieces[chosen[first]].view(np.int64), whole.view(np.int64)


#: The array holds the values of ``_RUN``.
_RUN_SCHEMA = "piece long, run array<long>"
_RUN = {"doc_id": "long", "start": "int", "windows": "int", "whole": "long"}


def _file_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, runs = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            for run in window_runs(text.as_py().encode()):
                ids.append(np.full(len(run[0]), doc_id, np.int64))
                runs.append(run)
        if runs:
            start, windows, piece, whole = (np.concatenate(column) for column in zip(*runs))
            packed = np.column_stack([np.concatenate(ids), start, windows, whole])
            offsets = np.arange(len(packed) + 1, dtype=np.int32) * len(_RUN)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.ListArray.from_arrays(offsets, packed.ravel())], names=["piece", "run"]
            )


def _spans(start: Column, windows: Column) -> list[Column]:
    return ["doc_id", start.cast("int").alias("start"), (start + windows + WINDOW - 1).cast("int").alias("end")]


def lots(pieces: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First row and end of each lot of whole pieces; rows are sorted by piece."""
    heads = np.flatnonzero(np.append(True, pieces[1:] != pieces[:-1]))
    before = (np.cumsum(sizes) - sizes)[heads]
    cuts = heads[np.diff(before // LOT_BYTES, prepend=-1) > 0]
    yield from zip(cuts.tolist(), [*cuts[1:].tolist(), len(pieces)])


def _match_by_index(extracts: DataFrame) -> DataFrame:
    """Spans of the extracts' windows that another extract, or another place, also has."""

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        sizes = pc.binary_length(table["extract"]).to_numpy()
        found = (
            hits
            for first, end in lots(table["piece"].to_numpy(), sizes)
            for hits in RunLengthIndex(table["extract"][first:end].to_pylist()).repeated(WINDOW)
        )
        doc_ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        spans = []
        for doc_id, start, hits in zip(doc_ids, starts, found):
            if len(hits):
                breaks = np.flatnonzero(np.diff(hits) > 1)
                first, last = hits[np.append(0, breaks + 1)], hits[np.append(breaks, -1)]
                spans.append((np.full(len(first), doc_id), start + first, start + last + WINDOW))
        columns = [np.concatenate(c) for c in zip(*spans)] or [np.empty(0, np.int64)] * 3
        types = (pa.int64(), pa.int32(), pa.int32())
        return pa.table(
            {name: pa.array(c.astype(t.to_pandas_dtype())) for name, c, t in zip(("doc_id", "start", "end"), columns, types)}
        )

    n_indexes = extracts.count() // EXTRACTS_PER_INDEX + 1
    index = F.pmod(F.xxhash64("piece"), F.lit(n_indexes))
    return (
        extracts.select("doc_id", "start", "piece", "extract", index.alias("index"))
        .groupBy("index")
        .applyInArrow(match, "doc_id long, start int, end int")
    )


def _match_by_counting(extracts: DataFrame) -> DataFrame:
    """The same for pieces with very many extracts: every window is hashed and counted."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [SubstringHasher(e.as_py()).windows(WINDOW).view(np.int64) for e in batch["extract"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["piece"], pa.array(hashes, pa.list_(pa.int64()))],
                names=["doc_id", "start", "piece", "hashes"],
            )

    windows = (
        extracts.select("doc_id", "start", "piece", "extract")
        .mapInArrow(hash_windows, "doc_id long, start int, piece long, hashes array<long>")
        .select("doc_id", "start", "piece", F.posexplode("hashes").alias("at", "hash"))
    )
    repeated = windows.groupBy("piece", "hash").count().where("count > 1").select("piece", "hash")
    return windows.join(repeated, ["piece", "hash"]).select(
        *_spans(F.col("start") + F.col("at"), F.lit(1))
    )


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte spans (doc_id, start, end) whose union is all that stands elsewhere as well.

    A byte belongs to the union if a 200-byte string over it also starts at another place
    of the corpus, in the same text or another. Spans may overlap. Texts are compared as
    UTF-8 and matches never cross texts. Null texts and rows without an id have no spans;
    rows with equal ids are taken to have equal texts. Strings are compared by two 64-bit
    hashes, or letter by letter in the index.
    """
    session.prepare(docs.sparkSession)
    keep_batches_small(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW)
    )
    # The runs take more room than the texts, so they are shuffled once for both their readers
    # and stored nowhere else. Readers share a shuffle only if they need the same columns of
    # it, which is why a run is one array.
    runs = texts.mapInArrow(_file_windows, _RUN_SCHEMA).repartition("piece")
    run = {name: F.get("run", F.lit(i)).cast(kind) for i, (name, kind) in enumerate(_RUN.items())}
    repeated = (
        runs.groupBy("piece")
        .agg(F.count("*").alias("n"), F.min(run["whole"]).alias("one"), F.max(run["whole"]).alias("other"))
        .where("n > 1")
        .select("piece", (F.col("one") == F.col("other")).alias("settled"))
    )
    filed = runs.join(repeated, "piece").select("piece", "settled", *(c.alias(n) for n, c in run.items())).checkpoint()
    spans = filed.where("settled").select(*_spans(F.col("start"), F.col("windows")))

    # Under the other pieces, runs with the same bytes share one extract.
    kinds = (
        filed.where("NOT settled")
        .groupBy("piece", "whole")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("place"))
        .select("piece", "whole", "n", "place.*")
        .checkpoint()
    )
    copied = filed.where("NOT settled").join(kinds.where("n > 1").select("piece", "whole"), ["piece", "whole"])
    spans = spans.union(copied.select(*_spans(F.col("start"), F.col("windows"))))

    crowded = kinds.groupBy("piece").agg((F.count("*") > EXTRACTS_PER_PIECE).alias("crowded"))
    extracts = _cut_out(kinds.join(crowded, "piece"), texts).checkpoint()
    return spans.union(_match_by_index(extracts.where("NOT crowded"))).union(
        _match_by_counting(extracts.where("crowded"))
    )


def _cut_out(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``extract``, the bytes of each run of windows."""
    data = F.col("text").cast("binary")
    extract = F.substring(data, F.col("start") + 1, F.col("windows") + WINDOW - 1)
    return places.join(texts, "doc_id").select("doc_id", "start", "piece", "crowded", extract.alias("extract"))


_CUT = T.StructType(
    [
        T.StructField("kept", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
    ]
)


@F.pandas_udf(_CUT)
def _without(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for one, start, end in zip(text, starts, ends):
        data = (one or "").encode()
        depth = np.zeros(len(data) + 1, np.int32)
        if start is not None:
            np.add.at(depth, np.minimum(start, len(data)), 1)
            np.add.at(depth, np.minimum(end, len(data)), -1)
        removed = np.cumsum(depth[:-1]) > 0
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
        n_spans = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
        rows.append((kept, len(data), int(removed.sum()), n_spans))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``cut`` to every row: the bytes kept, and counts of bytes, removed bytes and removed runs."""
    by_document = spans.groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends")
    )
    return (
        docs.join(by_document, docs[id_col] == F.col("_doc_id"), "left")
        .withColumn("cut", _without(F.col(text_col), "_starts", "_ends"))
        .drop("_doc_id", "_starts", "_ends")
    )
