"""Jobs for deliveries and rebuilds that need a report or a look before they count."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflux.operators import pages as P
from repoflux.operators.cleaning import clean_items
from repoflux.plans import erasure, loads
from repoflux.session import prepare, run_folder
from repoflux.sources import schemas, store, tables
from repoflux.sources.schemas import CLEAN_COLUMNS, STORED_COLUMNS

log = logging.getLogger(__name__)

YEAR = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(365)]
SAME_SIZE = 1e-9
ERASED_ACCOUNT = 83104552


def backfill_listed_days(
    spark: SparkSession, root: str, days: Iterable[dt.date] = YEAR, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stored table from the landed pages of ``days`` only and report on each.

    The report has one row per different day: items landed, removed by each cleaning
    step and stored, and whether the day was loaded, had no items, or none that is
    valid. Fails before it writes if a listed day has a search ending on an HTTP error.
    """
    prepare(spark)
    target = f"{warehouse or run_folder(spark, 'backfill_listed_days')}/repositories"
    days = sorted(set(days))
    listed = spark.createDataFrame([(day,) for day in days], "fetch_date date")
    pages = tables.search_pages(spark, root).where(F.col("fetch_date").isin(days))
    annotated = loads.annotate_landed(pages)
    loads.check_http_errors(annotated)
    clean, counts = loads.clean_and_count(P.explode_items(annotated), loads.PAGE_ORDER)
    store.replace_table(clean, target)
    names = ["raw", "removed_flags", "duplicates", "null_keys", "final"]
    # Both sides have one row per day.
    report = listed.join(counts, "fetch_date", "left").na.fill(0, names)
    status = (
        F.when(F.col("final") > 0, "loaded")
        .when(F.col("raw") == 0, "no_items")
        .otherwise("no_valid_records")
    )
    return report.select("fetch_date", status.alias("status"), *names)


def load_complete_days(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the late delivery ``closing_pages``, except days with a failed search.

    Each complete day with clean rows replaces that day of the stored table; all other
    days stay as stored. The failed searches go to the table ``failed_searches``, with
    the page and status they ended on, so that they can be run again.
    """
    prepare(spark)
    folder = warehouse or run_folder(spark, "load_complete_days")
    target = f"{folder}/repositories"
    if not store.table_exists(spark, target):
        store.seed_table(tables.repositories(spark, root), target)
    delivery = tables.read_table(spark, root, "closing_pages", schemas.SEARCH_PAGES)
    annotated = loads.annotate_landed(delivery)
    at_end = F.col("is_final") & (F.col("page") == F.col("end_page"))
    failed = annotated.where(at_end & (F.col("outcome") == "http_error")).select(
        "fetch_date", "query", "page", "status"
    )
    held = [r[0] for r in failed.select("fetch_date").distinct().collect()]
    complete = annotated.where(~F.col("fetch_date").isin(held))
    store.replace_partitions(loads.clean_landed(complete).select(*STORED_COLUMNS), target)
    store.seed_table(failed, f"{folder}/failed_searches", partition_by=None)
    log.info("held back %d days with a failed search", len(held))
    return store.read_table(spark, target, schemas.REPOSITORIES).select(*STORED_COLUMNS)


def _differs(name: str) -> Column:
    new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
    if name == "size":
        close = F.abs(new - old) <= SAME_SIZE * F.greatest(F.abs(new), F.abs(old))
        return ~F.coalesce(close, new.isNull() & old.isNull())
    return ~new.eqNullSafe(old)


def preview_bulk_reload(spark: SparkSession, root: str) -> DataFrame:
    """What a full reload from the bulk export would add, remove or change; nothing is written.

    One row per (fetch_date, id) that would be 'added', 'removed', 'changed' (with the
    names of the columns that differ) or is 'repeated', stored more than once though equal.
    """
    prepare(spark)
    compared = [name for name in CLEAN_COLUMNS if name != "id"]
    keys = ["fetch_date", "id"]

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.struct(*(rows[c] for c in compared)).alias(name))

    clean = packed(clean_items(tables.repo_items(spark, root)), "new")
    differing = F.array_compact(F.array(*(F.when(_differs(c), F.lit(c)) for c in sorted(compared))))
    pairs = (
        clean.join(packed(tables.repositories(spark, root), "old"), keys, "full")
        .groupBy(*keys)
        .agg(
            F.count("old").alias("stored_rows"),
            F.count("new").alias("clean_rows"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(differing)))).alias("columns"),
        )
    )
    change = (
        F.when(F.col("stored_rows") == 0, "added")
        .when(F.col("clean_rows") == 0, "removed")
        .when(F.size("columns") > 0, "changed")
        .when(F.col("stored_rows") > 1, "repeated")
    )
    altered = store.materialize(
        pairs.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*keys, "change", "stored_rows", F.when(F.col("change") == "changed", F.col("columns")).alias("changed_columns"))
    )
    kinds = {r["change"]: r["count"] for r in altered.groupBy("change").count().collect()}
    log.info("a reload would alter %s", kinds)
    # Without a clean row, a reload leaves the table alone.
    return altered.limit(0) if set(kinds) == {"removed"} and clean.isEmpty() else altered


def erase_owner_account(
    spark: SparkSession, root: str, account: int = ERASED_ACCOUNT, target: str | None = None
) -> DataFrame:
    """Remove one owner account's records from every table, as a deletion request demands.

    The tables are written anew under ``target``, with the names that they have under
    ``root``, so the job can read what it wrote: it then erases nothing.
    """
    prepare(spark)
    return erasure.erase_account(spark, root, target or run_folder(spark, "erase_owner_account"), account)
