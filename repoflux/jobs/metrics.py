"""Metric queries over the stored repositories table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflux.operators import metrics
from repoflux.sources import tables


def daily_repo_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day and owner type: creators, repositories, means, Python."""
    return metrics.daily_repo_metrics(tables.repositories(spark, root))


def language_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per language: stored rows and mean stars."""
    return metrics.language_summary(tables.repositories(spark, root))


def top_creators(spark: SparkSession, root: str) -> DataFrame:
    """The 100 owner accounts with the most stars."""
    return metrics.top_creators(tables.repositories(spark, root))
