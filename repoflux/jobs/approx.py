"""Approximate and graph queries over the stored table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflux.operators import analytics, identity, sketches
from repoflux.sources import tables


def approx_daily_creators(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct creators per creation day and owner type."""
    return sketches.approx_daily_creators(tables.repositories(spark, root))


def approx_star_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate star percentiles per language."""
    return sketches.approx_star_quantiles(tables.repositories(spark, root))


def approx_heavy_owners(spark: SparkSession, root: str) -> DataFrame:
    """Owners with at least 1% of all stored rows, in one bounded-memory pass."""
    return sketches.approx_heavy_owners(tables.repositories(spark, root))


def approx_distinct_repos_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct repositories created per month."""
    return sketches.approx_distinct_repos_by_month(tables.repositories(spark, root))


def owner_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of owner ids and logins linked through shared ids or logins."""
    pairs = analytics.owner_login_pairs(tables.repositories(spark, root), tables.repo_items(spark, root))
    return identity.owner_identity_components(pairs)
