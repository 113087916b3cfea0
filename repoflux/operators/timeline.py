"""Time-ordered analyses that must not funnel a whole table into one task.

Sessions over a global timeline and the union of time intervals are both
gaps-and-islands problems. Sessions order one summary per slot of time, whose
number is bounded by the time span and not by the rows; intervals are merged
per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, time_col: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start``: the first time of the session each row is in.

    A session starts at the first row and at every row more than
    ``gap_seconds`` after the previous row in time order; equal times stay
    together. Time is cut into slots no longer than the gap, so no session
    starts within a slot: only the first and last time of each slot are put in
    order, never the rows. Rows without a time have no session.
    """
    gap = int(gap_seconds * 1_000_000)
    micros = F.unix_micros(time_col)
    rows = df.withColumn("_slot", micros - F.pmod(micros, F.lit(max(gap, 1))))
    slots = rows.groupBy("_slot").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    in_order = Window.orderBy("_slot")
    before = F.lag("_last").over(in_order)
    starts = before.isNull() | (F.unix_micros("_first") - F.unix_micros(before) > gap)
    sessions = slots.withColumn("_start", F.when(starts, F.col("_first"))).select(
        "_slot",
        F.max("_start")
        .over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("session_start"),
    )
    return rows.join(sessions, "_slot", "left").drop("_slot")


def landing_sessions(attempts: DataFrame, gap_seconds: int) -> DataFrame:
    """Landing runs separated by idle gaps of more than ``gap_seconds``.

    ``attempts`` has the fetch_date, query, page, attempt and landed_at of landed rows;
    rows of the same query, page and attempt count once.
    """
    distinct = attempts.dropDuplicates(["query", "page", "attempt"])
    return sessionize(distinct, "landed_at", gap_seconds).groupBy("session_start").agg(
        F.max("landed_at").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("query").alias("searches"),
        F.count_distinct("fetch_date").alias("days"),
    )


def join_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``joined_start`` and ``joined_end``: the session that intervals no more than
    ``gap_seconds`` apart make up together.

    ``intervals`` has a ``session_start`` and a ``session_end`` and one row per landing run,
    so it is put in order in one task.
    """
    in_order = Window.orderBy("session_start", "session_end")
    reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reach) > gap_seconds * 1_000_000
    starts = F.when(reach.isNull() | apart, F.col("session_start"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn("_start", starts)
        .withColumn("joined_start", F.max("_start").over(so_far))
        .withColumn("joined_end", F.max("session_end").over(Window.partitionBy("joined_start")))
        .drop("_start")
    )


def covered_seconds(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Distinct whole seconds inside at least one [start, end] interval.

    ``intervals`` has ``group_cols`` plus ``lo`` and ``hi`` as whole epoch
    seconds, both included. Overlapping intervals are merged per group by
    gaps-and-islands; the result has ``group_cols`` and ``covered_seconds``.
    """
    w = Window.partitionBy(*group_cols).orderBy("lo", "hi")
    reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("_reach", reach).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach")), 1).otherwise(0)
    )
    marked = marked.withColumn(
        "_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    islands = marked.groupBy(*group_cols, "_island").agg(
        (F.max("hi") - F.min("lo") + 1).alias("_len")
    )
    return islands.groupBy(*group_cols).agg(F.sum("_len").cast("bigint").alias("covered_seconds"))
