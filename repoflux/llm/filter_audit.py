"""Audit how text filters overlap, with the potential of the game that they play.

The filters are players, and a coalition is worth the rows that it removes. Each of the
32 coalitions of five filters has a potential; what one filter adds on average over all
orders (its Shapley value) is the potential of all filters less that of all the others.
What it does in one order is the difference in worth of two coalitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoflux.llm.batches import keep_batches_small

#: Short, repetitive, capitalised, with symbols, and a copy of a text with a smaller id.
TEXT_FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
_COPY = 1 << TEXT_FILTERS.index("E")


def failed_filters(text: bytes) -> int:
    """Which of the filters A to D the text fails, as bits from 1 for A on."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _LATER_BYTES))
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITAL_PERCENT * characters,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "failed": pa.array([failed_filters(text) for text in texts], pa.int32()),
                "digest": pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
            }
        )


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language and set of failed filters: all documents, the good and the toxic ones.

    ``failed`` has one bit per filter of ``TEXT_FILTERS``. A null text or language counts
    as empty. Of equal texts in the whole table, the one of smallest id passes the last
    filter: exactly one row, even if ids repeat or are missing. Documents without a label
    are neither good nor toxic; of repeated labels any counts.
    """
    keep_batches_small(docs.sparkSession)
    judged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(_judge, "doc_id long, part string, failed int, digest binary")
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    # Equal texts fail the same of the other filters, so copies are counted before they
    # meet: a text has one row here per language and label.
    kinds = ["digest", "failed", "part", "good", "toxic"]
    alike = (
        judged.join(labelled, "doc_id", "left")
        .na.fill(0, ["good", "toxic"])
        .groupBy(*kinds)
        .agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    )
    by_id = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic")
    original = (F.row_number().over(by_id) == 1).cast("long")
    copies = F.struct(
        F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed"),
        (F.col("docs") - F.col("original")).alias("docs"),
    )
    originals = F.struct("failed", F.col("original").alias("docs"))
    return (
        alike.withColumn("original", original)
        .select("part", "good", "toxic", F.inline(F.array(originals, copies)))
        .groupBy("part", "failed")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum(F.col("docs") * F.col("good")).alias("good"),
            F.sum(F.col("docs") * F.col("toxic")).alias("toxic"),
        )
        .where("docs > 0")
    )


def removed_by_coalition(failed: Sequence[int], rows: Sequence[int], n_filters: int) -> list[int]:
    """For every set of filters, as bits: the rows that fail at least one of them."""
    return [
        sum(n for bits, n in zip(failed, rows) if bits & coalition) for coalition in range(1 << n_filters)
    ]


def potentials(worth: Sequence[int]) -> list[Fraction]:
    """The potential of every coalition, from those with one member less.

    The gains in potential that the members bring add up to what the coalition is worth.
    """
    found = [Fraction(0)]
    for coalition in range(1, len(worth)):
        members = [1 << i for i in range(coalition.bit_length()) if coalition >> i & 1]
        without = sum(found[coalition ^ member] for member in members)
        found.append((worth[coalition] + without) / len(members))
    return found


_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit_orders(counts: DataFrame, filters: str = TEXT_FILTERS) -> DataFrame:
    """What every filter does at each step of each order in which they can be applied.

    ``counts`` is as from :func:`count_failures`; ``filters`` names the filters by one
    letter each. ``shapley`` is the sum over all orders of what the step's filter removes.
    """
    everyone = (1 << len(filters)) - 1
    n_orders = factorial(len(filters))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        removed, good, toxic = (
            removed_by_coalition(part["failed"].tolist(), part[column].tolist(), len(filters))
            for column in ("docs", "good", "toxic")
        )
        total = int(part["docs"].sum())
        potential = potentials(removed)
        rows = []
        for order in permutations(range(len(filters))):
            name, before = "".join(filters[i] for i in order), 0
            for step, i in enumerate(order, 1):
                after, others = before | 1 << i, everyone ^ 1 << i
                here = removed[after] - removed[before]
                rows.append(
                    (
                        part["part"].iloc[0],
                        name,
                        step,
                        total - removed[after],
                        here,
                        removed[1 << i] - here,
                        removed[everyone] - removed[others],
                        good[after] - good[before],
                        toxic[after] - toxic[before],
                        int(n_orders * (potential[everyone] - potential[others])),
                    )
                )
                before = after
        return pd.DataFrame(rows)

    return counts.groupBy("part").applyInPandas(audit, _AUDIT)
