"""Gapless global row numbers without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repoflux import session

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above this many row bits


def number_rows(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``row_number``, the 0-based position of each row in the given order.

    The rows are split into ranges, each range is sorted in its own task, and a
    range's first number is the sum of the sizes of the ranges before it (one
    small row per range). Rows that tie in ``order`` are told apart by where they
    were read, so any number of equal rows spreads over many ranges. Pass narrow
    rows: they are checkpointed, so that a lost executor cannot renumber them.
    """
    session.prepare(rows.sparkSession)
    kept = rows.columns
    keys = {f"_key{i}": key for i, key in enumerate(order)}
    # Sort keys must be plain columns: a range split samples them before the shuffle.
    keyed = rows.select("*", F.monotonically_increasing_id().alias("_read_at"))
    placed = (
        keyed.repartitionByRange(*keys.values(), "_read_at")
        .sortWithinPartitions(*keys.values(), "_read_at")
        .select(*kept, F.monotonically_increasing_id().alias("_place"))
        .checkpoint()
        .withColumn("_range", F.shiftright("_place", _ROW_BITS))
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_range")
        .agg(F.count("*").alias("_rows"))
        .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.join(F.broadcast(starts), "_range").select(
        *kept, (F.col("_start") + within).alias("row_number")
    )
