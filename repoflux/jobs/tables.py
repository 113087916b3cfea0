"""Jobs that write tables: loads, metric tables, database copies, landing
maintenance. Each takes the folder ``root`` holding the input tables and,
optionally, a ``warehouse`` folder for the stored tables; by default every
run gets a new warehouse under the cluster's checkpoint folder, seeded from
the input ``repositories`` table where the job reads it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflux.operators import pages as P
from repoflux.operators.cleaning import clean_items
from repoflux.operators.metrics import METRIC_TABLES
from repoflux.plans import current_state, loads, metric_tables
from repoflux.session import prepare, run_folder
from repoflux.sources import database, schemas, store, tables
from repoflux.sources.schemas import CLEAN_COLUMNS, STORED_COLUMNS

log = logging.getLogger(__name__)

YEAR = ("2025-01-01", "2025-12-31")
PAGE_LOAD_DAYS = ("2025-12-25", "2025-12-31")
BULK_LOAD_DAYS = ("2025-12-01", "2025-12-31")


def _warehouse(spark: SparkSession, label: str, warehouse: str | None) -> str:
    prepare(spark)
    return warehouse or run_folder(spark, label)


def _seed_repositories(spark: SparkSession, root: str, target: str) -> None:
    """Copy the input repositories table into the stored table ``target``."""
    store.seed_table(tables.repositories(spark, root), target)


def _memory_db(spark: SparkSession, label: str) -> str:
    """An embedded in-memory Derby database private to this Spark JVM.

    On a cluster every executor would write to a database of its own, so there a
    URL is required.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("pass the url of a database that all executors reach")
    return f"jdbc:derby:memory:{label}_{uuid.uuid4().hex[:8]};create=true"


def backfill_repositories(
    spark: SparkSession, root: str, warehouse: str | None = None, landing: str | None = None
) -> DataFrame:
    """Rebuild the stored repositories table from all landed search pages.

    ``landing`` is a folder to read them from instead, filled by
    :func:`repoflux.sources.tables.add_to_landing`.
    """
    wh = _warehouse(spark, "backfill_repositories", warehouse)
    pages = tables.scan_pages(spark, landing) if landing else tables.search_pages(spark, root)
    with loads.timed("backfill"):
        return loads.backfill(spark, pages, f"{wh}/repositories", by_query=landing is not None)


def load_bulk_items(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored repositories table from the bulk export."""
    wh = _warehouse(spark, "load_bulk_items", warehouse)
    return loads.load_bulk(spark, tables.repo_items(spark, root), f"{wh}/repositories")


def full_load_and_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Backfill 2025 from landed pages, refresh the three metric tables, and
    return the refreshed daily metrics. Errors propagate."""
    wh = _warehouse(spark, "full_load_and_refresh", warehouse)
    with loads.timed("full load and refresh"):
        pages = loads.in_days(tables.search_pages(spark, root), *YEAR)
        stored = loads.backfill(spark, pages, f"{wh}/repositories")
        counts = metric_tables.refresh_metric_tables(spark, stored, f"{wh}/metrics")
        for r in counts.collect():
            log.info("refreshed %s: %d rows", r["table_name"], r["row_count"])
    return store.read_table(spark, f"{wh}/metrics/daily_repo_metrics")


def resume_backfill_after_stop(
    spark: SparkSession, root: str, warehouse: str | None = None, max_days: int | None = None
) -> DataFrame:
    """Backfill committing day by day; rerun with the same ``warehouse`` to
    finish after a stop."""
    wh = _warehouse(spark, "resume_backfill_after_stop", warehouse)
    return loads.resume_backfill(
        spark,
        tables.search_pages(spark, root),
        f"{wh}/repositories",
        f"{wh}/_progress",
        max_days=max_days,
    )


def daily_load_pages(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    first: str = PAGE_LOAD_DAYS[0],
    last: str = PAGE_LOAD_DAYS[1],
) -> DataFrame:
    """Load the landed pages of [first, last] into the stored table."""
    wh = _warehouse(spark, "daily_load_pages", warehouse)
    target = f"{wh}/repositories"
    if warehouse is None:
        _seed_repositories(spark, root, target)
    return loads.load_page_days(spark, tables.search_pages(spark, root), target, first, last)


def daily_load_bulk_items(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    first: str = BULK_LOAD_DAYS[0],
    last: str = BULK_LOAD_DAYS[1],
) -> DataFrame:
    """Load the bulk records of collection days [first, last] into the stored table."""
    wh = _warehouse(spark, "daily_load_bulk_items", warehouse)
    target = f"{wh}/repositories"
    if warehouse is None:
        _seed_repositories(spark, root, target)
    return loads.load_bulk_days(spark, tables.repo_items(spark, root), target, first, last)


def create_metric_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the three metric tables for the first time."""
    wh = _warehouse(spark, "create_metric_tables", warehouse)
    return metric_tables.create_metric_tables(spark, tables.repositories(spark, root), f"{wh}/metrics")


def refresh_metric_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Recompute the three stored metric tables in full."""
    wh = _warehouse(spark, "refresh_metric_tables", warehouse)
    return metric_tables.refresh_metric_tables(spark, tables.repositories(spark, root), f"{wh}/metrics")


def incremental_daily_metrics(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the default days of landed pages, then update the stored daily
    metrics only for the creation dates the load changed."""
    wh = _warehouse(spark, "incremental_daily_metrics", warehouse)
    target = f"{wh}/repositories"
    metrics_path = f"{wh}/metrics/daily_repo_metrics_by_date"
    if warehouse is None:
        _seed_repositories(spark, root, target)
        initial = METRIC_TABLES["daily_repo_metrics"](store.read_table(spark, target))
        store.seed_table(initial, metrics_path, "creation_date")
    first, last = PAGE_LOAD_DAYS
    after, changed = loads.load_page_days_tracked(
        spark, tables.search_pages(spark, root), target, first, last
    )
    return metric_tables.refresh_daily_metrics_for(spark, after, metrics_path, changed)


def export_repositories_to_database(
    spark: SparkSession, root: str, url: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Copy the stored repositories table (without ``fetch_date``) into the
    database table ``repositories``, replacing its contents."""
    db = url or _memory_db(spark, "repositories")
    rows = tables.repositories(spark, root).select(*CLEAN_COLUMNS)
    database.write_jdbc(rows, db, "repositories", properties)
    if not database.db_table_exists(spark, db, "repositories", properties):
        # Nothing was ever written: an empty input leaves no table behind.
        return rows.limit(0)
    return tables.scan_table(spark, db, **(properties or {}))


def publish_metrics_to_database(
    spark: SparkSession, root: str, url: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Write the three metric tables into database tables of the same names."""
    db = url or _memory_db(spark, "metrics")
    counts = metric_tables.publish_to_database(tables.repositories(spark, root), db, properties)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def metrics_from_database(
    spark: SparkSession, root: str, url: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Load the stored repositories into the database, and compute the three metric tables
    from what the database then holds, so that they agree with what its readers see.

    Several connections read ranges of ids of the database table, and Spark aggregates
    them. Returns the daily metrics as the database holds them. An empty
    ``repositories`` changes no database table.
    """
    db = url or _memory_db(spark, "dashboards")
    if tables.repositories(spark, root).isEmpty():
        log.warning("no repositories to load; the database stays as it was")
    else:
        copy = export_repositories_to_database(spark, root, db, properties)
        metric_tables.publish_to_database(copy, db, properties)
    name = "daily_repo_metrics"
    if not database.db_table_exists(spark, db, name, properties):
        return spark.createDataFrame([], schemas.DAILY_REPO_METRICS)
    return database.read_db_table(spark, db, name, properties).select(*schemas.DAILY_REPO_METRICS.fieldNames())


def upsert_current_repositories(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge the cleaned bulk records into a current-state table seeded from
    the stored repositories table: one current row per id."""
    wh = _warehouse(spark, "upsert_current_repositories", warehouse)
    seed = tables.repositories(spark, root).select(*STORED_COLUMNS).withColumn(
        "source", F.lit("stored")
    )
    bulk = clean_items(tables.repo_items(spark, root)).withColumn("source", F.lit("bulk"))
    return current_state.merge_current(spark, f"{wh}/current_repositories", bulk, seed)


def compact_landing(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the landing table with only the counted attempt of each page."""
    wh = _warehouse(spark, "compact_landing", warehouse)
    target = f"{wh}/search_pages"
    counted = P.annotate(tables.search_pages(spark, root)).where("is_final").select(*P.LANDED_COLUMNS)
    store.replace_table(counted, target)
    return store.read_or_empty(spark, target, counted.schema)


def quarantine_bad_pages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Set aside counted pages that could not be used, with the reason and
    the body, so their searches can be landed again."""
    wh = _warehouse(spark, "quarantine_bad_pages", warehouse)
    target = f"{wh}/quarantined_pages"
    bad = store.materialize(P.unusable_pages(P.annotate(tables.search_pages(spark, root))))
    store.by_partition(bad, "fetch_date").write.mode("overwrite").partitionBy("fetch_date").parquet(
        target
    )
    return bad.select(
        "fetch_date", "query", "page", "attempt", "status", "outcome", "ends_search", "later_pages"
    )


def plan_followup_searches(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the searches that the collector still has to run, with narrowed windows, for
    what the result cap or an early end left out. A new list replaces the old one."""
    wh = _warehouse(spark, "plan_followup_searches", warehouse)
    target = f"{wh}/followup_searches"
    planned = P.followup_searches(P.annotate(tables.search_pages(spark, root)))
    store.seed_table(planned, target, partition_by=None)
    return store.read_table(spark, target, planned.schema)
