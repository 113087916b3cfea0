"""Group near-duplicate documents: fast similarity sketches, banding, exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflux import session
from repoflux.llm.batches import keep_batches_small
from repoflux.llm.components import connected_components
from repoflux.llm.rolling_hash import SubstringHasher, mix

SHINGLE_WORDS = 5
MIN_SIMILARITY = 80
#: With 32 bands of 5, a pair at similarity 0.8 shares a band with probability 0.999997,
#: and one at 0.85 with probability 0.99999999.
BANDS, BAND_SIZE = 32, 5

# A-Z become a-z and all white space becomes spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_SEGMENT = 1 << 20
#: Members of a group that meet as many others in one task, and shingles compared at once.
BLOCK_MEMBERS = 512
_COLUMNS = 4096
_LARGEST = np.uint64((1 << 64) - 1)


def _word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words in order; long texts go in segments that end between words."""
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = at + _SEGMENT
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            cut = cut if cut >= 0 else data.find(b" ", end)
            end = cut + 1 if cut >= 0 else len(data)
        octets = np.frombuffer(data, np.uint8)[at:end]
        edges = np.flatnonzero(np.diff(octets != 32, prepend=False, append=False))
        found.append(SubstringHasher(octets).hash(edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different ``size``-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    words = _word_hashes((text or "").encode().translate(_FOLD))
    if not len(words):
        return words
    size = min(size, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = mix(hashes + words[i : len(words) - size + 1 + i])
    return np.unique(hashes)


@lru_cache(maxsize=64)
def _remembered_shingles(text: str | None) -> np.ndarray:
    """Shingles of texts compared with many others in a row."""
    return shingles(text)


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch: two sets agree in a coordinate as often as they are similar.

    In each of the first ``size`` rounds every element falls into a random bin; in the
    next ``size`` rounds all elements fall into bins 0, 1, ... in turn, so every bin is
    filled in the end. A bin keeps its smallest value, and values of earlier rounds are
    smaller. Rounds stop when all bins are filled; for small sets several are done at
    once, which changes nothing.
    """
    bins = np.full(size, _LARGEST)
    at_once = max(1, 2048 // len(elements))
    done = 0
    while done < 2 * size and (bins == _LARGEST).any():
        rounds = np.arange(done, min(2 * size, done + at_once), dtype=np.uint64)[:, None]
        values = mix(elements[None, :] ^ mix(rounds + np.uint64(1)))
        places = ((values & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        places = np.where(rounds < size, places, rounds - np.uint64(size))
        ranked = (rounds << np.uint64(32)) | (values >> np.uint64(32))
        np.minimum.at(bins, places.ravel().astype(np.int64), ranked.ravel())
        done += at_once
    return bins


def band_keys(elements: np.ndarray) -> np.ndarray:
    """One key per band; sets that agree in all coordinates of a band share its key."""
    bands = sketch(elements, BANDS * BAND_SIZE).reshape(BANDS, BAND_SIZE)
    keys = mix(np.arange(BANDS, dtype=np.uint64))
    for i in range(BAND_SIZE):
        keys = mix(keys + bands[:, i])
    return keys.view(np.int64)


_SKETCHED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ]
)


def _sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            elements = shingles(text.as_py())
            digest = hashlib.blake2b(elements.tobytes(), digest_size=16).digest()
            rows.append((len(elements), digest, band_keys(elements) if len(elements) else None))
        counts, digests, bands = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            schema=_SKETCHED,
        )


def _similar(common: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (left + right - common)


def _verify_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for one, other in zip(batch["text_a"], batch["text_b"]):
                left, right = _remembered_shingles(one.as_py()), _remembered_shingles(other.as_py())
                common = np.intersect1d(left, right, assume_unique=True)
                sizes.append((len(common), len(left), len(right)))
            linked = _similar(*np.array(sizes, np.int64).reshape(-1, 3).T, percent)
            rows = pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"])
            yield rows.filter(pa.array(linked))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(verify, "a long, b long")


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left with every right set."""
    values, owners = np.unique(np.concatenate(left + right), return_inverse=True)
    ends = np.cumsum([len(one) for one in left + right])
    rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    shared = np.flatnonzero(np.bincount(owners, minlength=len(values)) > 1)
    column = np.full(len(values), -1)
    column[shared] = np.arange(len(shared))
    column = column[owners]
    counts = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, len(shared), _COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((len(ends), _COLUMNS), np.float32)
        has[rows[some], column[some] - start] = 1
        counts += has[: len(left)] @ has[len(left) :].T
    return counts.astype(np.int64)


def _verify_groups(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between components that still share a group, all their members compared.

    ``members`` has key, node and component. Members of a group's largest component are
    linked already, so they only meet those outside of it; these meet everyone. Both kinds
    are cut into blocks, and every two blocks that must meet do so in a task of their own,
    which returns one link for each two components that it finds connected. A text of the
    largest component is copied once per block of members outside of it. No pairs of
    members are written out.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    groups = parts.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil(F.max("n") / BLOCK_MEMBERS).cast("int").alias("n_inner"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK_MEMBERS).cast("int").alias("n_outer"),
    )
    # Blocks of members outside the largest component come first.
    inside = F.col("component") == F.col("largest")
    spread = F.xxhash64("node")
    block = F.when(inside, F.col("n_outer") + F.pmod(spread, F.col("n_inner"))).otherwise(
        F.pmod(spread, F.col("n_outer"))
    )
    n_met = F.col("n_outer") + F.when(inside, 0).otherwise(F.col("n_inner"))
    blocks = (
        members.join(groups, "key")
        .withColumn("block", block.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_met - 1)))
        .select(
            "key",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "component",
            F.col("node").alias("doc_id"),
        )
        .join(texts, "doc_id")
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        sets = [shingles(text.as_py()) for text in table["text"]]
        block, component = table["block"].to_numpy(), table["component"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = np.empty((0, 2), np.int64)
        if len(left) and len(right):
            common = _common_counts([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(one) for one in sets])
            linked = _similar(common, sizes[left][:, None], sizes[right][None, :], percent)
            i, j = np.nonzero(linked & (component[left][:, None] != component[right][None, :]))
            links = np.unique(np.stack([component[left][i], component[right][j]], axis=1), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return blocks.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def group_near_duplicates(
    docs: DataFrame,
    min_similarity: int = MIN_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked if the Jaccard similarity of their sets of 5-word shingles is
    ``min_similarity`` percent or more; ``component_id`` is the smallest id reached over
    links, and only that document is ``kept``. Copies count as one document until the
    end. Documents that share a band key form a group; each is first compared with the
    group's most central member, and where that leaves a group in several components,
    the members outside the largest one are compared with all others, in blocks.

    A text without words, or null, is linked with nothing. Rows with equal ids count as
    one document. Rows without an id have no component and are not kept.
    """
    session.prepare(docs.sparkSession)
    keep_batches_small(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = rows.mapInArrow(
        _sketch_all, "doc_id long, n_shingles long, digest binary, bands array<long>"
    ).checkpoint()
    classes = (
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    )
    banded = classes.select("node", F.explode("bands").alias("key"))
    groups = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = banded.join(groups, "key").checkpoint()

    nodes = members.groupBy("node").agg(F.sum("size").alias("weight"))
    texts = (
        rows.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .checkpoint()
    )
    # Of many versions of one text, the original shares the most keys with the others.
    weighted = members.join(nodes, "node")
    centres = weighted.groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("centre"))
    pairs = (
        members.join(centres, "key")
        .where("node != centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )
    links = _verify_pairs(pairs, texts, min_similarity).checkpoint()
    component = connected_components(links)

    placed = members.where("size > 2").join(component, "node", "left").select(
        "key", "node", "size", F.coalesce("component", "node").alias("component")
    )
    # Bands often bring the same members together; one group of each kind is enough.
    open_groups = (
        placed.groupBy("key", "size")
        .agg(
            F.min("component").alias("first"),
            F.max("component").alias("last"),
            F.bit_xor(F.xxhash64("node")).alias("kind"),
        )
        .where("first != last")
        .dropDuplicates(["kind", "size"])
    )
    more = _verify_groups(placed.join(open_groups.select("key"), "key"), texts, min_similarity)
    component = connected_components(links.union(more))

    smallest = (
        sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
        .join(component, "node", "left")
        .select("digest", F.coalesce("component", "node").alias("component"))
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketched.join(smallest, "digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component_id))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"),
        )
    )
