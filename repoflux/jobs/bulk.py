"""Queries over the raw bulk export ``repo_items`` under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflux.operators import audit, cleaning, pages, selection
from repoflux.session import run_folder
from repoflux.sources.store import by_partition, materialize
from repoflux.sources import tables


def clean_bulk_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw bulk records to the flat clean table, one collection day per batch."""
    return cleaning.clean_items(tables.repo_items(spark, root))


def clean_whole_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw bulk records cleaned as one batch: one row per id overall."""
    return cleaning.clean_items(tables.repo_items(spark, root), batch_cols=())


QUALITY_PARAMS = {"min_size": 500, "min_stars": 1, "min_forks": 1}
CREATED_RANGE = ("2025-03-01", "2025-03-31")
NEWEST_PER_DAY = 1000


def quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bulk records meeting the quality bar, identified by seq, day and id."""
    kept = selection.quality_filter(tables.repo_items(spark, root), **QUALITY_PARAMS)
    return kept.select("fetch_date", "seq", "id")


def quality_pass_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day: bulk records, those meeting the quality bar, share."""
    return selection.quality_pass_rate(tables.repo_items(spark, root), **QUALITY_PARAMS)


def created_between(spark: SparkSession, root: str) -> DataFrame:
    """Bulk records created during March 2025 (UTC)."""
    kept = selection.created_between(tables.repo_items(spark, root), *CREATED_RANGE)
    return kept.select("fetch_date", "seq", "id")


def newest_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 newest bulk records of each creation day."""
    return selection.newest_per_day(tables.repo_items(spark, root), NEWEST_PER_DAY)


def timestamp_check(spark: SparkSession, root: str) -> DataFrame:
    """Bulk records whose timestamp text would stop the cleaning job."""
    return selection.timestamp_problems(tables.repo_items(spark, root))


def union_item_sources(spark: SparkSession, root: str) -> DataFrame:
    """Bulk records and landed search items as one raw set."""
    landed = pages.landed_items(pages.annotate(tables.search_pages(spark, root)))
    return selection.union_item_sources(tables.repo_items(spark, root), landed)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day and in total: raw, removed by each step, final."""
    return audit.cleaning_audit(tables.repo_items(spark, root))


def size_imputation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day: sizes filled from owner, from day, left missing."""
    return audit.size_imputation_report(tables.repo_items(spark, root))


def quarantine_rejected_items(
    spark: SparkSession, root: str, quarantine: str | None = None
) -> DataFrame:
    """Tag every bulk record with the cleaning step that rejected it and set
    the rejected records aside, with their reason, in a quarantine table.

    The quarantine table (all raw columns plus ``reason``, partitioned by
    ``fetch_date``) is written to ``quarantine``, by default a new folder
    under the checkpoint root. Returns one row per raw record.
    """
    target = quarantine or f"{run_folder(spark, 'quarantine_rejected_items')}/quarantine"
    tagged = materialize(cleaning.tag_rejections(tables.repo_items(spark, root)))
    (
        by_partition(tagged.where(F.col("reason").isNotNull()), "fetch_date")
        .write.mode("overwrite")
        .partitionBy("fetch_date")
        .parquet(target)
    )
    return tagged.select("fetch_date", "seq", "id", "reason")
