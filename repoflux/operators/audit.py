"""Audits that account for dropped, filled, missing and unreconciled records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflux.operators.cleaning import impute_sizes, prepare_candidates, tag_rejections

REASONS = ("flag", "duplicate", "null_key")


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included;
    empty when ``start`` is after ``end``."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    if start_d > end_d:
        return spark.range(0).select(F.lit(None).cast("date").alias("day")).limit(0)
    days = (end_d - start_d).days
    return spark.range(days + 1).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("day")
    )


def cleaning_audit(
    items: DataFrame,
    batch_cols: Sequence[str] = ("fetch_date",),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Per collection day and in total (``fetch_date`` NULL): raw rows, rows
    removed by flags, as duplicates and for missing keys, and final rows."""
    return count_rejections(tag_rejections(items, batch_cols, order))


def count_rejections(tagged: DataFrame) -> DataFrame:
    """The counts of :func:`cleaning_audit` for rows that are tagged already."""
    reason = F.col("reason")
    return tagged.rollup("fetch_date").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(reason == "flag").alias("removed_flags"),
        F.count_if(reason == "duplicate").alias("duplicates"),
        F.count_if(reason == "null_key").alias("null_keys"),
        F.count_if(reason.isNull()).alias("final"),
    )


def size_imputation_report(items: DataFrame) -> DataFrame:
    """Per collection day, among rows that survive steps 1 to 3: kept rows,
    missing sizes, and how many were filled from the owner, from the day,
    or left missing."""
    survivors = prepare_candidates(items)
    filled = impute_sizes(survivors, track=True)
    source = F.col("size_source")
    return filled.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(source.isNotNull() | F.col("size").isNull()).alias("missing"),
        F.count_if(source == "owner").alias("by_owner"),
        F.count_if(source == "day").alias("by_day"),
        F.count_if(F.col("size").isNull()).alias("left"),
    )


def reconcile_counts(
    spine: DataFrame, audit: DataFrame, stored: DataFrame
) -> DataFrame:
    """Per day of the spine and in total: searches, reported and landed item
    counts, stored rows and the gap between reported and stored.

    ``audit`` is a fetch audit (one row per search); ``stored`` is the stored
    table. Both are reduced to one row per day before they meet the spine,
    and the spine is one row per calendar day.
    """
    per_search = audit.groupBy(F.col("fetch_date").alias("day")).agg(
        F.count_distinct("query").alias("searches"),
        F.sum("total_count").alias("reported"),
        F.sum("items_kept").alias("landed"),
    )
    per_store = stored.groupBy(F.col("fetch_date").alias("day")).agg(
        F.count(F.lit(1)).alias("stored")
    )
    days = (
        spine.join(per_search, "day", "left")
        .join(per_store, "day", "left")
        .select(
            "day",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("searches", "reported", "landed", "stored")
            ],
        )
    )
    days = days.withColumn("gap", F.col("reported") - F.col("stored"))
    total = days.agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("searches", "reported", "landed", "stored", "gap")]
    ).select(F.lit(None).cast("date").alias("day"), "*")
    return days.unionByName(total)


def days_without_data(spine: DataFrame, pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Days of the spine with nothing landed, or nothing stored."""
    landed = pages.select(F.col("fetch_date").alias("day")).distinct().withColumn(
        "_landed", F.lit(True)
    )
    kept = stored.select(F.col("fetch_date").alias("day")).distinct().withColumn(
        "_stored", F.lit(True)
    )
    out = spine.join(landed, "day", "left").join(kept, "day", "left").select(
        "day",
        F.col("_landed").isNull().alias("no_pages"),
        F.col("_stored").isNull().alias("no_rows"),
    )
    return out.where(F.col("no_pages") | F.col("no_rows"))
