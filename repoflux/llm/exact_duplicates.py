"""Find rows of equal text by merging sorted runs of digests over a tree of partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflux import session

#: How many partitions exchange their runs in one round, at most.
FAN = 32
#: Rows that a task gathers before it sorts them into a run.
RUN_ROWS = 1 << 20
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above this many row bits

# One text of a run: the row that stays so far, and how many rows have the text.
_RECORD = np.dtype(
    [("digest", "S32"), ("no_id", "u1"), ("doc_id", "<i8"), ("place", "<i8"), ("size", "<i8")]
)
_RUNS = pa.schema([("node", pa.int64()), ("run", pa.binary())])


def merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """One run from several, sorted by digest, with the smallest id of every text.

    Texts count as equal only if all 256 bits of their digests are. Rows without an
    id come last, and the place in the table decides between equal ids.
    """
    rows = np.concatenate([np.empty(0, _RECORD), *runs])
    rows = rows[np.lexsort((rows["place"], rows["doc_id"], rows["no_id"], rows["digest"]))]
    if not len(rows):
        return rows
    starts = np.flatnonzero(np.append(True, rows["digest"][1:] != rows["digest"][:-1]))
    merged = rows[starts]
    merged["size"] = np.add.reduceat(rows["size"], starts)
    return merged


def _cut(run: np.ndarray, node: int, step: int, fan: int, nodes: int) -> pa.RecordBatch:
    """Deal out a run of ``node`` for round ``step``.

    Node numbers are read as digits of base ``fan``. In each round a record moves to the
    node whose digit at ``step`` is that of its digest, so it meets the records of the same
    digests from the ``fan`` nodes that differ in this digit only. After the last round all
    digits are those of the digest, and every text is at one node.
    """
    bits = np.ascontiguousarray(run["digest"]).view("<u8")[::4]
    unit = fan**step
    own = node // unit % fan
    digits = (bits % np.uint64(nodes)).astype(np.int64) // unit % fan
    order = np.argsort(digits, kind="stable")  # records of one digit stay sorted by digest
    digits, run = digits[order], run[order]
    starts = np.flatnonzero(np.diff(digits, prepend=-1))
    pieces = np.split(run, starts[1:]) if len(run) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array(node + (digits[starts] - own) * unit, pa.int64()),
            pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        ],
        schema=_RUNS,
    )


def _first_runs(fan: int, nodes: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        node = 0

        def finished() -> pa.RecordBatch:
            return _cut(merge_runs(waiting), node, 0, fan, nodes)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.empty(batch.num_rows, _RECORD)
            rows["digest"] = batch["digest"].to_pylist()
            rows["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            rows["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
            rows["place"] = batch["place"].to_numpy()
            rows["size"] = 1
            node = int(rows["place"][0]) >> _ROW_BITS
            waiting.append(rows)
            if sum(map(len, waiting)) >= RUN_ROWS:
                yield finished()
                waiting = []
        if waiting:
            yield finished()

    return runs


def _merge_at_node(step: int, fan: int, nodes: int, last: bool):
    def merge(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        node = key[0].as_py()
        run = merge_runs(np.frombuffer(piece.as_py(), _RECORD) for piece in pieces["run"])
        if not last:
            return pa.Table.from_batches([_cut(run, node, step + 1, fan, nodes)])
        return pa.table({"node": [node], "run": [run.tobytes()]}, schema=_RUNS)

    return merge


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of merged runs that several rows have."""
    for batch in batches:
        for run in batch["run"]:
            rows = np.frombuffer(run.as_py(), _RECORD)
            rows = rows[rows["size"] > 1]
            digests = np.ascontiguousarray(rows["digest"]).tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "digest": pa.array([digests[i : i + 32] for i in range(0, len(digests), 32)], pa.binary()),
                    "keep_id": pa.array(rows["doc_id"], mask=rows["no_id"] > 0),
                    "keep_place": pa.array(rows["place"]),
                    "group_size": pa.array(rows["size"]),
                }
            )


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the row of equal text that stays, and how many rows have the text.

    Texts are equal if they are after every stretch of ASCII white space becomes one
    space; null counts as empty. The row of smallest id stays, and exactly one row of
    each text does: rows without an id only if no other has one, and of rows with equal
    ids the first. Other columns are ignored.

    Every partition sorts the digests of its rows into a run. In each round, groups of at
    most ``FAN`` partitions exchange parts of their runs and merge them, so a text that a
    third of all rows share is one record of every run, and no task ever holds more than
    its share of the different texts.
    """
    session.prepare(docs.sparkSession)
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.monotonically_increasing_id().alias("place"),
    ).checkpoint()  # a lost executor must not move rows to other places
    run = F.shiftright("place", _ROW_BITS)
    n_runs = (rows.agg(F.max(run)).first()[0] or 0) + 1
    rounds = 1
    while FAN**rounds < n_runs:
        rounds += 1
    fan = next(n for n in range(2, FAN + 1) if n**rounds >= n_runs)
    nodes = fan**rounds

    runs = rows.mapInArrow(_first_runs(fan, nodes), "node long, run binary")
    for step in range(rounds):
        merge = _merge_at_node(step, fan, nodes, last=step == rounds - 1)
        runs = runs.groupBy("node").applyInArrow(merge, "node long, run binary")
    repeated = runs.mapInArrow(
        _repeated, "digest binary, keep_id long, keep_place long, group_size long"
    )
    # A text has one row per run here, however many copies there are.
    rows = rows.withColumn("run", run)
    answers = rows.select("run", "digest").distinct().join(repeated, "digest")
    found = rows.join(answers, ["run", "digest"], "left")
    alone = F.col("keep_place").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep_place") == F.col("place"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
