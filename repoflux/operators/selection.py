"""Selections over raw repository records and checks that run before cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repoflux.functions.columns import is_iso_instant, try_instant
from repoflux.operators.cleaning import TIMESTAMP_COLUMNS


def quality_bar(min_size: int = 500, min_stars: int = 1, min_forks: int = 1) -> Column:
    """True for records that are public, not archived, at least ``min_size``
    KB, with ``min_stars`` stars, ``min_forks`` forks, a readme and a license;
    NULL (treated as false) when a tested field is NULL."""
    return (
        (F.col("private") == F.lit(False))
        & (F.col("archived") == F.lit(False))
        & (F.col("size") >= min_size)
        & (F.col("stargazers_count") >= min_stars)
        & (F.col("forks") >= min_forks)
        & (F.col("has_readme") == F.lit(True))
        & F.col("license").isNotNull()
    )


def quality_filter(
    items: DataFrame, min_size: int = 500, min_stars: int = 1, min_forks: int = 1
) -> DataFrame:
    """Records meeting the quality bar; a NULL in any tested field drops the
    record. The predicates on plain columns reach the Parquet scan as pushed
    filters."""
    return items.where(quality_bar(min_size, min_stars, min_forks))


def quality_pass_rate(
    items: DataFrame, min_size: int = 500, min_stars: int = 1, min_forks: int = 1
) -> DataFrame:
    """Per collection day: records, records meeting the quality bar, and the
    share that passes -- how much of a bulk export the search qualifiers
    would have returned. One partial aggregate, no shuffle of rows."""
    passes = F.coalesce(quality_bar(min_size, min_stars, min_forks), F.lit(False))
    counts = items.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(passes).alias("passing")
    )
    return counts.withColumn("pass_rate", F.col("passing") / F.col("records"))


def created_between(items: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Records created on UTC days ``start`` to ``end``, both included."""
    start_d = dt.date.fromisoformat(str(start))
    stop_d = dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)
    created = try_instant("created_at")
    lo = F.lit(dt.datetime(start_d.year, start_d.month, start_d.day)).cast("timestamp")
    hi = F.lit(dt.datetime(stop_d.year, stop_d.month, stop_d.day)).cast("timestamp")
    return items.where((created >= lo) & (created < hi))


def newest_per_day(items: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` newest records of each UTC creation day, rank 1 the newest.

    A ``rank <= n`` filter on a row number lets Spark cut each day to ``n``
    rows inside every map task before the shuffle.
    """
    dated = items.withColumn("_created", try_instant("created_at")).where(
        F.col("_created").isNotNull()
    )
    dated = dated.withColumn("creation_date", F.to_date("_created"))
    w = Window.partitionBy("creation_date").orderBy(F.desc("_created"), F.asc("seq"))
    return (
        dated.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "creation_date",
            F.col("rank").cast("int"),
            "seq",
            "id",
            F.col("_created").alias("created_at"),
        )
    )


def timestamp_problems(items: DataFrame) -> DataFrame:
    """Timestamp texts that would stop the cleaning: not NULL, not '' and not
    an ISO-8601 instant with Z or an offset. One row per (row, column)."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in TIMESTAMP_COLUMNS)
    long = items.selectExpr(
        "seq", "fetch_date", f"stack({len(TIMESTAMP_COLUMNS)}, {pairs}) AS (column_name, value)"
    )
    bad = F.col("value").isNotNull() & (F.col("value") != "") & ~is_iso_instant("value")
    return long.where(bad).distinct()


def union_batches(*frames: DataFrame) -> DataFrame:
    """Union all by column name; duplicates stay and a column absent from a
    frame reads as NULL there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def union_item_sources(bulk: DataFrame, landed: DataFrame) -> DataFrame:
    """Bulk records and landed search items as one raw set, by column name."""
    bulk_rows = bulk.select(
        F.lit("bulk").alias("source"),
        "fetch_date",
        "seq",
        "id",
        "created_at",
        F.col("owner.id").alias("owner_id"),
        "language",
    )
    search_rows = landed.select(
        F.lit("search").alias("source"),
        "fetch_date",
        "query",
        "page",
        "position",
        "id",
        "created_at",
        "owner_id",
        "language",
    )
    return bulk_rows.unionByName(search_rows, allowMissingColumns=True).select(
        "source",
        "fetch_date",
        "seq",
        "query",
        "page",
        "position",
        "id",
        "created_at",
        "owner_id",
        "language",
    )
