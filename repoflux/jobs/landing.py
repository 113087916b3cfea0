"""Queries over the landed search responses ``search_pages`` under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoflux.functions.columns import try_instant, window_end, window_start
from repoflux.operators import audit, timeline
from repoflux.operators import pages as P
from repoflux.sources import tables
from repoflux.sources.schemas import ITEM_FIELDS

SESSION_GAP_SECONDS = 30 * 60
YEAR = ("2025-01-01", "2025-12-31")


def _annotated(spark: SparkSession, root: str) -> DataFrame:
    return P.annotate(tables.search_pages(spark, root))


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed page attempt with what its response means."""
    return P.page_outcomes(_annotated(spark, root))


def landed_items(spark: SparkSession, root: str) -> DataFrame:
    """The items of every search's kept pages, one typed row each."""
    return P.landed_items(_annotated(spark, root))


def fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per search: reported total, kept pages and items, ending, cap loss."""
    return P.fetch_audit(_annotated(spark, root))


def retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per status and how many of their pages recovered."""
    return P.retry_stats(_annotated(spark, root))


def landing_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day: searches, first and last landing, whole days of delay."""
    pages = tables.search_pages(spark, root)
    per_day = pages.groupBy("fetch_date").agg(
        F.count_distinct("query").alias("searches"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    day_end = F.date_add("fetch_date", 1).cast("timestamp")
    delay = F.floor(
        (F.unix_micros("last_landed") - F.unix_micros(day_end)) / F.lit(86_400_000_000)
    )
    return per_day.withColumn("max_delay_days", delay.cast("bigint"))


def capped_search_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per day: searches, capped ones, cut-short ones and reported items never landed."""
    audit = P.fetch_audit(_annotated(spark, root))
    return audit.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("over_cap").alias("over_cap"),
        F.count_if(~F.col("end_outcome").isin("empty", "capped")).alias("cut_short"),
        F.sum(
            F.when(
                F.col("total_count").isNotNull(),
                F.greatest(F.lit(0), F.col("total_count") - F.col("items_kept")),
            )
        )
        .cast("bigint")
        .alias("lost"),
    )


def window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each creation day covered by the landed searches' windows."""
    pages = tables.search_pages(spark, root)
    searches = P.search_windows(pages)
    day_lo = F.unix_seconds(F.col("fetch_date").cast("timestamp"))
    day_hi = day_lo + F.lit(86_399)
    lo = F.greatest(F.unix_seconds("window_start"), day_lo)
    hi = F.least(F.unix_seconds("window_end"), day_hi)
    intervals = (
        searches.where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
        .select("fetch_date", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
    )
    covered = timeline.covered_seconds(intervals, ["fetch_date"])
    counts = searches.groupBy("fetch_date").agg(F.count(F.lit(1)).alias("searches"))
    out = counts.join(covered, "fetch_date", "left").withColumn(
        "covered_seconds", F.coalesce(F.col("covered_seconds"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "fetch_date",
        F.col("searches").cast("bigint").alias("searches"),
        "covered_seconds",
        (F.col("covered_seconds") / F.lit(86_400.0)).alias("coverage"),
    )


def items_outside_window(spark: SparkSession, root: str) -> DataFrame:
    """Landed items created outside the window their search asked for."""
    annotated = _annotated(spark, root)
    items = P.landed_items(annotated).withColumn(
        "_t", F.unix_seconds(try_instant("created_at"))
    )
    lo = F.unix_seconds(window_start("query"))
    hi = F.unix_seconds(window_end("query"))
    items = items.withColumns({"_lo": lo, "_hi": hi})
    off = F.when(F.col("_t") < F.col("_lo"), F.col("_lo") - F.col("_t")).when(
        F.col("_t") > F.col("_hi"), F.col("_t") - F.col("_hi")
    )
    return (
        items.where(F.col("_t").isNotNull() & F.col("_lo").isNotNull() & F.col("_hi").isNotNull())
        .withColumn("_off", off)
        .where(F.col("_off").isNotNull())
        .select(
            "fetch_date",
            "query",
            "page",
            "position",
            "id",
            F.floor(F.col("_off") / 60).cast("bigint").alias("minutes_off"),
        )
    )


def sort_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Landed items newer than the nearest earlier dated item of their search."""
    items = P.landed_items(_annotated(spark, root)).withColumn(
        "_t", try_instant("created_at")
    )
    dated = items.where(F.col("_t").isNotNull())
    w = Window.partitionBy("query").orderBy("page", "position")
    return (
        dated.withColumn("_prev", F.lag("_t").over(w))
        .where(F.col("_t") > F.col("_prev"))
        .select("fetch_date", "query", "page", "position", "id")
    )


def cross_page_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repositories a search returned more than once, with their pages."""
    annotated = _annotated(spark, root)
    items = P.explode_items(annotated)
    content = F.struct(*[F.col(f.name) for f in ITEM_FIELDS])
    grouped = (
        items.where(F.col("id").isNotNull())
        .groupBy("query", "id")
        .agg(
            F.min("fetch_date").alias("fetch_date"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("page")).alias("pages"),
            (F.count_distinct(content) == 1).alias("same_content"),
        )
    )
    return grouped.where(F.col("copies") >= 2).select(
        "fetch_date", "query", "id", "copies", "pages", "same_content"
    )


def landing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Landing runs separated by idle gaps of more than 30 minutes."""
    return timeline.landing_sessions(tables.search_pages(spark, root), SESSION_GAP_SECONDS)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day of 2025 and in total: reported, landed and stored counts."""
    spine = audit.date_spine(spark, *YEAR)
    fetched = P.fetch_audit(_annotated(spark, root))
    return audit.reconcile_counts(spine, fetched, tables.repositories(spark, root))


def days_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Days of 2025 with no landed page or no stored row."""
    spine = audit.date_spine(spark, *YEAR)
    return audit.days_without_data(
        spine, tables.search_pages(spark, root), tables.repositories(spark, root)
    )
