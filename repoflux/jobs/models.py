"""Learned estimates over the tables under ``root`` (Spark ML)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflux.operators import models
from repoflux.operators.cleaning import clean_items
from repoflux.sources import tables


def predict_missing_language(spark: SparkSession, root: str) -> DataFrame:
    """Guess the language of stored repositories recorded as 'Unknown'."""
    contents = tables.read_table(spark, root, "repo_contents")
    return models.predict_missing_language(tables.repositories(spark, root), contents)


def model_size_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing sizes of cleaned bulk records with a learned estimate."""
    contents = tables.read_table(spark, root, "repo_contents")
    return models.model_size_imputation(models.model_input(tables.repo_items(spark, root)), contents)


def forecast_daily_creations(spark: SparkSession, root: str) -> DataFrame:
    """Forecast repositories created per day and owner type for 30 days."""
    return models.forecast_daily_creations(tables.repositories(spark, root))


def star_observations(spark: SparkSession, root: str) -> DataFrame:
    """All star counts of repositories that any table under ``root`` has."""
    return models.star_observations(
        tables.repositories(spark, root),
        clean_items(tables.repo_items(spark, root)),
        snapshots=tables.read_table(spark, root, "star_snapshots"),
    )


def star_growth_regression(spark: SparkSession, root: str) -> DataFrame:
    """Project each repository's stars to 2026-01-01 from learned growth."""
    return models.project_stars(star_observations(spark, root))
