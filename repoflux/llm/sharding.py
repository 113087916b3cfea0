"""A reproducible shuffle into shards whose row counts differ by one at most.

Rows are numbered in id order, and a Feistel network permutes the numbers. The
permutation is a formula: which shard and slot a row gets, and which row a slot
holds, can be computed without a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoflux.llm.ordering import number_rows

ROUNDS = 6
_MAX_WALK = 64


def permute(number: Column, n_rows: int, seed: int = 0) -> Column:
    """Permutation of 0 to ``n_rows`` - 1.

    The network works on pairs of digits whose product covers the numbers with less
    than one row of digits to spare. A result outside the range is sent through
    again (cycle walking). Fewer numbers than the square root of ``n_rows`` lie
    outside, so a second walk is rare and the limit of 64 is never reached.
    """
    high = max(1, math.isqrt(max(n_rows - 1, 0)) + 1)
    low = max(1, -(-n_rows // high))

    def network(value: Column) -> Column:
        left, right = F.floor(value / low).cast("long"), F.pmod(value, F.lit(low))
        n_left, n_right = high, low
        for i in range(ROUNDS):
            mixed = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed * ROUNDS + i)), F.lit(n_left)), F.lit(n_left))
            left, right, n_left, n_right = right, mixed, n_right, n_left
        return left * low + right

    return F.aggregate(
        F.when(network(number) >= n_rows, F.sequence(F.lit(1), F.lit(_MAX_WALK))).otherwise(
            F.array().cast("array<int>")
        ),
        network(number),
        lambda value, _: F.when(value < n_rows, value).otherwise(network(value)),
    )


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int = 16,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every row: doc_id, size (UTF-8 bytes of the text plus 1), shard and slot.

    Slots of a shard run from 0 without gaps. The same ids give the same placement
    on every run. Null ids come first; rows with equal ids keep one place each. A
    null text has size 1.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered = number_rows(rows, F.col("doc_id").asc_nulls_first(), F.col("size"), F.col("text_crc32"))
    n_rows = numbered.count()
    place = permute(F.col("row_number"), n_rows, seed)
    return numbered.withColumn("place", place).select(
        "doc_id",
        "size",
        "text_crc32",
        F.pmod("place", F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / n_shards).cast("long").alias("slot"),
    )
