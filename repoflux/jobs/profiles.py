"""Tables for dashboards: repository profiles, star series, contents and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflux.operators import profiles, stars
from repoflux.plans import metric_tables
from repoflux.session import prepare, run_folder
from repoflux.sources import schemas, store, tables


def refresh_star_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring the stored star counts up to date from the latest snapshots.

    Replaces the stored table, then recomputes the three metric tables from it. Run
    again on the same ``warehouse``, it reads what it stored and changes nothing.
    """
    prepare(spark)
    folder = warehouse or run_folder(spark, "refresh_star_counts")
    target = f"{folder}/repositories"
    if store.table_exists(spark, target):
        repos = store.read_table(spark, target, schemas.REPOSITORIES)
    else:
        repos = tables.repositories(spark, root)
    renewed = stars.with_newest_stars(repos, tables.read_table(spark, root, "star_snapshots"))
    store.seed_table(renewed, target)
    stored = store.read_table(spark, target, schemas.REPOSITORIES)
    metric_tables.refresh_metric_tables(spark, stored, f"{folder}/metrics")
    return stored.select(*schemas.STORED_COLUMNS)


def repository_profiles(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store one wide row per repository, so that dashboards need no joins."""
    prepare(spark)
    target = f"{warehouse or run_folder(spark, 'repository_profiles')}/repository_profiles"
    rows = profiles.repository_profiles(
        tables.repositories(spark, root),
        tables.read_table(spark, root, "star_snapshots"),
        tables.read_table(spark, root, "repo_contents"),
    )
    store.seed_table(rows, target, partition_by=None)
    return store.read_table(spark, target, rows.schema)


def complete_star_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stars of every watched repository, missed weeks filled in between."""
    return stars.complete_weeks(tables.read_table(spark, root, "star_snapshots"))


def monthly_root_entries(spark: SparkSession, root: str) -> DataFrame:
    """How common each root file or folder is among a month's new repositories."""
    return profiles.monthly_root_entries(
        tables.repositories(spark, root), tables.read_table(spark, root, "repo_contents")
    )


def creation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and creators by month, owner type and language, with all subtotals."""
    return profiles.creation_totals(tables.repositories(spark, root))
