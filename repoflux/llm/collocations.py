"""Mine phrases whose words stand together more often than their parts would suggest.

Counting every phrase of a corpus by its text moves far more data than the corpus itself,
and most phrases stand there once. So the corpus is split into shards, and the work is
done twice. First each shard counts its phrases by short hashes; a phrase that is frequent
in the whole corpus is so in at least one shard, at a support lowered to the shard's share
of all words. Then only phrases that were frequent in some shard are counted again, by
their text and over all documents. What the hashes mix up is counted in vain at most.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoflux import session
from repoflux.llm.batches import keep_batches_small
from repoflux.llm.rolling_hash import SubstringHasher, mix

MIN_COUNT = 10
LONGEST = 3
#: A shorter phrase is dropped for a longer one with this share of its occurrences.
COVERED_PERCENT = 50
#: The fewer shards, the higher is the support in each, and the fewer phrases are left.
SHARDS = 3
#: Bits of the filter that tells the second count which phrases were frequent: 16 MB.
FILTER_BITS = 27
#: Phrases that one task counts at once.
BUCKET_PHRASES = 1 << 22
#: Parts in which the phrases of a language are ranked before all of them are.
RANKED_PARTS = 32

# A-Z become a-z, tabs spaces, and all that ends a piece of text a line break.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in _ENDS else b for b in range(256)
)
_SEGMENT = 1 << 20
_GATHERED = 1 << 23
_DISTINCT = 1 << 18


def _segments(data: bytes) -> Iterator[bytes]:
    """Folded text in parts of about a megabyte that end where a piece ends."""
    data = re.sub(rb"  +", b" ", data.translate(_FOLD))
    at = 0
    while at < len(data):
        end = data.find(b"\n", at + _SEGMENT)
        end = len(data) if end < 0 else end + 1
        yield data[at:end]
        at = end


def _texts_by(keys: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[dict[tuple, bytes]]:
    """Many texts at a time, joined by their values in the columns ``keys``."""
    texts, size = defaultdict(list), 0
    for batch in batches:
        for *key, text in zip(*(batch[k].to_pylist() for k in keys), batch["text"]):
            texts[tuple(key)].append(text.as_py())
            size += len(texts[tuple(key)][-1])
            if size >= _GATHERED:
                yield {k: b"\n".join(v) for k, v in texts.items()}
                texts, size = defaultdict(list), 0
    yield {k: b"\n".join(v) for k, v in texts.items()}


def _phrases(segment: bytes, lang: str, longest: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """How many words a folded text has, and the hash, start and end of every phrase in it."""
    octets = np.frombuffer(segment, np.uint8)
    edges = np.flatnonzero(np.diff((octets != 32) & (octets != 10), prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(octets == 10, dtype=np.int32)[starts]
    seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    words = mix(SubstringHasher(octets).hash(starts, ends) ^ seed)
    found = [(words, starts, ends)]
    hashes = words
    for more in range(1, min(longest, len(words))):
        hashes = mix(hashes[:-1] * np.uint64(3) + words[more:])
        whole = pieces[more:] == pieces[:-more]
        found.append((hashes[whole], starts[:-more][whole], ends[more:][whole]))
    return len(words), *(np.concatenate(column) for column in zip(*found))


_SHARD_COUNTS = pa.schema(
    [
        ("bucket", pa.int32()),
        ("lang", pa.string()),
        ("shard", pa.int32()),
        ("words", pa.int64()),
        ("hashes", pa.binary()),
        ("counts", pa.binary()),
    ]
)


def _count_in_shards(bucket_bits: int, longest: int):
    """Hash all phrases and deal them out by the first bits of their hashes.

    Every bucket gets a row for each stretch of text, even without phrases, so that it
    knows how many words every shard has.
    """
    bounds = np.arange(1, 1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts_by(["lang", "shard"], batches):
            for (lang, shard), data in texts.items():
                parts = [_phrases(segment, lang, longest)[:2] for segment in _segments(data)]
                if not parts:
                    continue
                hashes, counts = np.unique(np.concatenate([p[1] for p in parts]), return_counts=True)
                cuts = np.searchsorted(hashes, bounds)
                # The next 32 bits are enough to tell the phrases of a bucket apart.
                short = (hashes << np.uint64(bucket_bits) >> np.uint64(32)).astype(np.uint32)
                n = len(bounds) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range(n), pa.int32()),
                        pa.array([lang] * n),
                        pa.array([shard] * n, pa.int32()),
                        pa.array([sum(p[0] for p in parts)] * n, pa.int64()),
                        pa.array([a.tobytes() for a in np.split(short, cuts)], pa.binary()),
                        pa.array([a.tobytes() for a in np.split(counts.astype(np.uint32), cuts)], pa.binary()),
                    ],
                    schema=_SHARD_COUNTS,
                )

    return count


def _mine_shards(bucket_bits: int, min_count: int):
    """Which phrases of a bucket are frequent in some shard, as bits by their hashes."""
    bits = FILTER_BITS - bucket_bits

    def mine(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        frequent = np.zeros(1 << bits, bool)
        words: Counter[str] = Counter()
        shards = defaultdict(list)
        for row in range(rows.num_rows):
            lang, shard, n, hashes, counts = (rows[c][row].as_py() for c in _SHARD_COUNTS.names[1:])
            words[lang] += n
            shards[lang, shard].append((n, np.frombuffer(hashes, np.uint32), np.frombuffer(counts, np.uint32)))
        for (lang, _), parts in shards.items():
            own, hashes, counts = zip(*parts)
            hashes, place = np.unique(np.concatenate(hashes), return_inverse=True)
            counts = np.bincount(place, np.concatenate(counts), len(hashes))
            support = -(-min_count * sum(own) // max(1, words[lang]))  # rounded up
            frequent[hashes[counts >= support] >> np.uint32(32 - bits)] = True
        return pa.table(
            {"bucket": pa.array([key[0].as_py()], pa.int32()), "frequent": [np.packbits(frequent).tobytes()]}
        )

    return mine


def _count_candidates(candidates, longest: int):
    """Count phrases that pass the filter by their text, and all words as the phrase ''."""

    def finished(counts: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": [lang] * len(found),
                    "phrase": pa.array(found.keys(), pa.binary()),
                    "n": pa.array(found.values(), pa.int64()),
                }
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = defaultdict(Counter)
        for texts in _texts_by(["lang"], batches):
            for (lang,), data in texts.items():
                for segment in _segments(data):
                    words, hashes, starts, ends = _phrases(segment, lang, longest)
                    bit = hashes >> np.uint64(64 - FILTER_BITS)
                    byte = candidates.value[(bit >> np.uint64(3)).astype(np.int64)]
                    passes = np.flatnonzero(byte >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1)
                    _, first, times = np.unique(hashes[passes], return_index=True, return_counts=True)
                    first = passes[first]
                    found = counts[lang]
                    found[b""] += words
                    for start, end, n in zip(starts[first].tolist(), ends[first].tolist(), times.tolist()):
                        found[segment[start:end]] += n
                    if sum(map(len, counts.values())) >= _DISTINCT:
                        yield from finished(counts)
                        counts = defaultdict(Counter)
        yield from finished(counts)

    return count


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    longest: int = LONGEST,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """All phrases of 1 to ``longest`` words that stand ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` (words joined by a space, A-Z in lower case) and ``n``,
    the exact number of its places; the phrase '' counts all words of the language. Words
    are split at spaces and tabs, and no phrase goes over one of ``.,;:!?`` or a line
    break. A null text has no words, and a null language is ``und``.
    """
    spark = docs.sparkSession
    session.prepare(spark)
    keep_batches_small(spark)
    texts = docs.select(
        F.coalesce(lang_col, F.lit("und")).alias("lang"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = n_bytes // 6 * longest // BUCKET_PHRASES  # a word takes about six bytes
    bucket_bits = min(max(3, buckets.bit_length()), FILTER_BITS - 3)

    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS)).cast("int").alias("shard")
    mined = (
        texts.select("lang", shard, "text")
        .mapInArrow(
            _count_in_shards(bucket_bits, longest),
            "bucket int, lang string, shard int, words long, hashes binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(_mine_shards(bucket_bits, min_count), "bucket int, frequent binary")
        .toArrow()  # always 2**FILTER_BITS bits in all
    )
    candidates = np.zeros(1 << FILTER_BITS >> 3, np.uint8).reshape(1 << bucket_bits, -1)
    for bucket, frequent in zip(mined["bucket"].to_pylist(), mined["frequent"]):
        candidates[bucket] = np.frombuffer(frequent.as_py(), np.uint8)
    counted = texts.mapInArrow(
        _count_candidates(spark.sparkContext.broadcast(candidates.ravel()), longest),
        "lang string, phrase binary, n long",
    )
    return (
        counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= min_count) | (F.col("phrase") == ""))
    )


def rank_collocations(counts: DataFrame, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, from the counts of :func:`count_phrases`.

    A phrase is cut in two at every place; with ``a`` its count and ``l`` and ``r`` those of
    the parts, the score is the smallest a * a / (l * r), in whole millionths. A phrase is
    left out if a longer one holds it in half of its places. Ties go to the higher count,
    then to the phrase that sorts first. Exact while 1,000,000 * a * a has 38 digits at most.
    """
    counts = counts.checkpoint()
    phrases = counts.where("phrase != ''").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    cuts = (
        phrases.withColumn("size", F.size(words))
        .where("size > 1")
        .withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    )
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r")}
    scored = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .select("lang", "phrase", "a", "k", "l", "r", *(exact[c].alias(f"_{c}") for c in exact))
        .withColumn("score", F.expr("_a * _a * 1000000 div (_l * _r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    # What a much longer phrase holds is also held by one that is a word longer.
    held = F.array(F.when(F.col("k") == 1, F.col("right")), F.when(F.col("k") == F.col("size") - 1, F.col("left")))
    longer = (
        cuts.where("size > 2")
        .select("lang", F.explode(F.array_compact(held)).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # Ranked in parts first, so that few phrases of a language meet in its last task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
        .withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
        .where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= best)
        .join(counts.where("phrase = ''").select("lang", "n"), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
