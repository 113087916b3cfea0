"""Loads of the stored repositories table: full rebuilds and daily loads.

The stored table is partitioned by ``fetch_date``. Full
rebuilds replace it whole; daily loads replace only the days that receive
rows, so history stays and a repeated load changes nothing.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflux.operators import audit
from repoflux.operators import pages as P
from repoflux.operators.cleaning import clean_items, finish_cleaning, flatten_owner, tag_rejections
from repoflux.sources import schemas
from repoflux.sources.schemas import CLEAN_COLUMNS
from repoflux.sources.store import (
    materialize,
    publish,
    read_or_empty,
    replace_partitions,
    replace_table,
    write_version,
)

log = logging.getLogger(__name__)

PAGE_ORDER = ("query", "page", "position")
#: Days that the resumable backfill writes in one job.
DAYS_PER_GROUP = 31


class HttpErrorEnding(RuntimeError):
    """A search ended on a page with an HTTP error; nothing was written."""


def in_days(df: DataFrame, first: dt.date | str | None, last: dt.date | str | None) -> DataFrame:
    """Rows whose ``fetch_date`` lies in [first, last]; a filter that reaches
    the Parquet scan and prunes partitions of stored tables."""
    if first is not None:
        df = df.where(F.col("fetch_date") >= F.lit(dt.date.fromisoformat(str(first))))
    if last is not None:
        df = df.where(F.col("fetch_date") <= F.lit(dt.date.fromisoformat(str(last))))
    return df


def annotate_landed(pages: DataFrame, by_query: bool = False) -> DataFrame:
    """Classified and counted pages, computed once into a checkpoint.

    The raw body is dropped after decoding; the checkpoint serves both the
    check for HTTP-error endings and the cleaning, so bodies are decoded once.
    """
    return materialize(P.annotate(pages, by_query).drop("body"))


def check_http_errors(annotated: DataFrame) -> None:
    """Stop the job when any search ended on an HTTP-error page."""
    failed = P.http_error_endings(annotated).select("fetch_date", "query").limit(5).collect()
    if failed:
        listed = "; ".join(f"{r['fetch_date']} {r['query']}" for r in failed)
        raise HttpErrorEnding(f"searches ended on an HTTP error: {listed}")


def clean_landed(annotated: DataFrame) -> DataFrame:
    """Items of kept pages, cleaned one fetch_date at a time in page order."""
    return clean_items(P.explode_items(annotated), order=PAGE_ORDER)


def backfill(spark: SparkSession, pages: DataFrame, target: str, by_query: bool = False) -> DataFrame:
    """Rebuild the stored table at ``target`` from landed pages.

    Fails before writing if a search ended on an HTTP error; computes all
    rows before replacing; leaves the table alone when no row survives.
    Returns the stored table read back. ``by_query`` says that the pages are
    bucketed by search, which saves a shuffle.
    """
    annotated = annotate_landed(pages, by_query)
    check_http_errors(annotated)
    clean, _ = clean_and_count(P.explode_items(annotated), PAGE_ORDER)
    replace_table(clean, target)
    return read_or_empty(spark, target, schemas.REPOSITORIES)


def clean_and_count(
    items: DataFrame, order: tuple[str, ...] = ("seq",)
) -> tuple[DataFrame, DataFrame]:
    """The clean rows of ``items``, and the raw, removed and final counts per collection
    day and in total, which are logged."""
    surviving, counts = select_and_count(items, order)
    return finish_cleaning(surviving), counts


def select_and_count(items: DataFrame, order: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """As :func:`clean_and_count`, but the rows still lack the last steps of the cleaning.

    Every record is ranked and tagged once, into a checkpoint that serves both. What is
    known of removed records is not kept there. The counts have one row per day, so
    collecting them is bounded by the calendar, not by the data.
    """
    tagged = flatten_owner(tag_rejections(items, order=order))
    needed = [c for c in tagged.columns if c in CLEAN_COLUMNS]
    survives = F.col("reason").isNull()
    tagged = materialize(
        tagged.select("fetch_date", "reason", *(F.when(survives, tagged[c]).alias(c) for c in needed))
    )
    counts = audit.count_rejections(tagged)
    for r in counts.orderBy(F.asc_nulls_last("fetch_date")).collect():
        log.info(
            "day %s: raw %d, flags %d, duplicates %d, null keys %d, final %d",
            r["fetch_date"] or "total",
            r["raw"],
            r["removed_flags"],
            r["duplicates"],
            r["null_keys"],
            r["final"],
        )
    return tagged.where(survives), counts


def load_bulk(spark: SparkSession, items: DataFrame, target: str) -> DataFrame:
    """Rebuild the stored table at ``target`` from a bulk export."""
    clean, _ = clean_and_count(items)
    replace_table(clean, target)
    return read_or_empty(spark, target, schemas.REPOSITORIES)


def load_page_days(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    first: dt.date | str | None,
    last: dt.date | str | None,
) -> DataFrame:
    """Clean the landed pages of days [first, last] and replace those days
    in the stored table; other days stay exactly as stored."""
    annotated = annotate_landed(in_days(pages, first, last))
    check_http_errors(annotated)
    replace_partitions(clean_landed(annotated), target)
    return read_or_empty(spark, target, schemas.REPOSITORIES)


def load_page_days_tracked(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    first: dt.date | str | None,
    last: dt.date | str | None,
) -> tuple[DataFrame, DataFrame]:
    """As :func:`load_page_days`, and also return the UTC creation dates
    whose rows were added or removed: those of the replaced days' old rows
    and of their new rows."""
    annotated = annotate_landed(in_days(pages, first, last))
    check_http_errors(annotated)
    fresh = materialize(clean_landed(annotated))
    # One row per replaced day: bounded by the length of the loaded range.
    replaced = fresh.select("fetch_date").distinct()
    old = read_or_empty(spark, target, schemas.REPOSITORIES)
    before = materialize(
        old.join(F.broadcast(replaced), "fetch_date", "left_semi").select(
            F.to_date("created_at").alias("creation_date")
        )
    )
    replace_partitions(fresh, target)
    changed = before.unionByName(fresh.select(F.to_date("created_at").alias("creation_date")))
    return read_or_empty(spark, target, schemas.REPOSITORIES), changed.distinct()


def load_bulk_days(
    spark: SparkSession,
    items: DataFrame,
    target: str,
    first: dt.date | str | None,
    last: dt.date | str | None,
) -> DataFrame:
    """Clean the bulk records of days [first, last] and replace those days
    in the stored table; other days stay exactly as stored."""
    replace_partitions(clean_items(in_days(items, first, last)), target)
    return read_or_empty(spark, target, schemas.REPOSITORIES)


def timed(label: str):
    """Log the run time of a job step."""

    class _Timer:
        def __enter__(self):
            self.start = time.monotonic()
            return self

        def __exit__(self, *exc):
            log.info("%s took %.1f s", label, time.monotonic() - self.start)
            return False

    return _Timer()


def resume_backfill(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    progress: str,
    max_days: int | None = None,
) -> DataFrame:
    """Backfill that commits one fetch day at a time and records each commit.

    ``progress`` is a Parquet table of committed days. A restarted run with
    the same arguments reads only the pages of uncommitted days and continues
    with the first of them; a day that was published but not yet recorded is
    simply published again, so no day is lost or doubled. Records are read and
    ranked once for all days. Days are finished and written in groups; where a group
    fails, its days are written one by one, so that all days before the faulty one are
    committed. ``max_days`` stops after that many
    commits, as an interruption would. A day with a search ending on an HTTP
    error fails without committing.
    """
    # Committed days: one row per calendar day at most.
    done = sorted(
        r["fetch_date"]
        for r in read_or_empty(spark, progress, _PROGRESS).select("fetch_date").distinct().collect()
    )
    todo_pages = pages.where(~F.col("fetch_date").isin(done)) if done else pages
    annotated = annotate_landed(todo_pages)
    bad_days = {
        r["fetch_date"]
        for r in P.http_error_endings(annotated).select("fetch_date").distinct().collect()
    }
    all_days = sorted(r["fetch_date"] for r in annotated.select("fetch_date").distinct().collect())
    good_days = list(itertools.takewhile(lambda day: day not in bad_days, all_days))[:max_days]
    if good_days:
        good_pages = annotated.where(F.col("fetch_date").isin(good_days))
        surviving, _ = select_and_count(P.explode_items(good_pages), PAGE_ORDER)

    def commit(days: list[dt.date]) -> None:
        rows = finish_cleaning(surviving.where(F.col("fetch_date").isin(days)))
        try:
            version = write_version(rows, target, "fetch_date")
        except Exception:
            if len(days) == 1:
                raise
            for day in days:
                commit([day])
            return
        publish(spark, target, version, "fetch_date", days, one_by_one=True)
        now = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(day, now) for day in days], _PROGRESS).coalesce(1).write.mode("append").parquet(
            progress
        )
        log.info("committed %s to %s", days[0], days[-1])

    for start in range(0, len(good_days), DAYS_PER_GROUP):
        commit(good_days[start : start + DAYS_PER_GROUP])
    if len(good_days) < len(all_days) and (max_days is None or len(good_days) < max_days):
        raise HttpErrorEnding(f"a search of {all_days[len(good_days)]} ended on an HTTP error")
    return read_or_empty(spark, target, schemas.REPOSITORIES)


_PROGRESS = "fetch_date date, committed_at timestamp"
