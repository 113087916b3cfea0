"""Analyses of the stored repositories table (and raw records) under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflux.operators import analytics as A
from repoflux.sources import tables


def _repos(spark: SparkSession, root: str) -> DataFrame:
    return tables.repositories(spark, root)


def spike_days(spark: SparkSession, root: str) -> DataFrame:
    """Creation days with abnormally many repositories for their weekday."""
    return A.spike_days(_repos(spark, root))


def star_percentiles_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p90 and p99 of stars per language."""
    return A.star_percentiles_by_language(_repos(spark, root))


def push_latency_by_language(spark: SparkSession, root: str) -> DataFrame:
    """How soon after creation repositories get their last push, per language."""
    return A.push_latency_by_language(_repos(spark, root))


def owner_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day, the share of its most active owner."""
    return A.owner_concentration(_repos(spark, root))


def language_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Languages stored under spellings differing in case or edge space."""
    return A.language_spelling_variants(_repos(spark, root))


def repeated_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions shared by many repositories of several owners."""
    return A.repeated_descriptions(_repos(spark, root))


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 repositories per language for manual review."""
    return A.review_sample(_repos(spark, root))


def star_history(spark: SparkSession, root: str) -> DataFrame:
    """Stars per repository and collection day with the change since the last."""
    return A.star_history(_repos(spark, root))


def hourly_creation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per weekday, UTC hour and owner type."""
    return A.hourly_creation_profile(_repos(spark, root))


def repositories_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each kind of violation of the clean-load guarantees."""
    return A.integrity_check(_repos(spark, root))


def latest_repository_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per repository."""
    return A.latest_repository_state(_repos(spark, root))


def cross_day_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repositories stored under more than one collection day."""
    return A.cross_day_duplicates(_repos(spark, root))


def owner_renames(spark: SparkSession, root: str) -> DataFrame:
    """Owner ids seen under more than one login."""
    pairs = A.owner_login_pairs(_repos(spark, root), tables.repo_items(spark, root))
    return A.owner_renames(pairs)


def monthly_language_share(spark: SparkSession, root: str) -> DataFrame:
    """Each language's share of each month's new repositories."""
    return A.monthly_language_share(_repos(spark, root))


def weekly_creation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and distinct creators per week and owner type."""
    return A.weekly_creation_trend(_repos(spark, root))


def rolling_7day_repos(spark: SparkSession, root: str) -> DataFrame:
    """Daily repositories per owner type with a trailing seven-day sum."""
    return A.rolling_7day_repos(_repos(spark, root))


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Repositories per day against the previous calendar day."""
    return A.day_over_day_change(_repos(spark, root))


def cumulative_repos(spark: SparkSession, root: str) -> DataFrame:
    """Running total of repositories per owner type."""
    return A.cumulative_repos(_repos(spark, root))


def creator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per owner account: repositories, span, languages and stars."""
    return A.creator_activity(_repos(spark, root))


def top_languages_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The three most common languages of each creation day."""
    return A.top_languages_per_day(_repos(spark, root))


def bulk_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per days between creation day and collection day."""
    return A.bulk_lateness_profile(tables.repo_items(spark, root))
