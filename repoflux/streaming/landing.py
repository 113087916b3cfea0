"""Hourly landing throughput, as a batch aggregate and as a stream.

The stream keeps the few figures it needs of each landed row, without bodies,
by landing hour. Every micro-batch recomputes the hours that received rows.
Identical landed rows share their landing time, so they always fall into the
same recomputed hour and are counted once there; no unbounded deduplication
state is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux.operators import pages as P
from repoflux.session import prepare, run_folder
from repoflux.sources import schemas
from repoflux.sources.store import read_or_empty, seed_table
from repoflux.sources.tables import stream_path
from repoflux.streaming.days import landed_days, run_day_stream

HOURLY = "hour_start timestamp, attempts bigint, failed bigint, items bigint, body_bytes bigint"
# What is kept of each landed row; landed_hour counts hours since 1970.
FIGURES = T.StructType(
    [schemas.SEARCH_PAGES[name] for name in ("query", "page", "attempt", "landed_at")]
    + [T.StructField("outcome", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ("item_count", "body_bytes", "landed_hour")]
)


def hourly_throughput(classified: DataFrame) -> DataFrame:
    """Per UTC hour of landing: attempts, failures, items and body bytes.

    ``classified`` holds distinct landed rows as given by :func:`row_figures`.
    """
    return classified.groupBy(F.date_trunc("hour", "landed_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome").isin("lost", "http_error")).alias("failed"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("bigint").alias("body_bytes"),
    )


def row_figures(pages: DataFrame) -> DataFrame:
    """What the hourly throughput needs to know of each landed row."""
    return P.parse_pages(pages).select(
        "query",
        "page",
        "attempt",
        "landed_at",
        "outcome",
        "item_count",
        F.octet_length("body").alias("body_bytes"),
    )


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _hourly_figures(pages: DataFrame) -> DataFrame:
    figures = row_figures(pages.where("landed_at IS NOT NULL")).withColumn("landed_hour", _hour("landed_at"))
    return figures.select(*(F.col(f.name).cast(f.dataType) for f in FIGURES))


def stream_throughput(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int = 64
) -> DataFrame:
    """Read landed rows under ``source`` as a stream and keep the hourly
    throughput table under ``state``/hourly current. Restarting with the same
    ``state`` resumes from the checkpoint. Readers of the table see whole versions of it.
    """
    landing, target = f"{state}/landing", f"{state}/hourly"

    def on_hours(hours: list) -> None:
        landed = landed_days(spark, landing, FIGURES, hours, "landed_hour")
        recomputed = hourly_throughput(landed.dropDuplicates(["query", "page", "attempt"]))
        # One row per hour.
        others = read_or_empty(spark, target, HOURLY).where(~_hour("hour_start").isin(hours))
        seed_table(others.unionByName(recomputed), target, partition_by=None)

    run_day_stream(
        spark, source, schemas.SEARCH_PAGES, state, on_hours, "landed_hour", max_files_per_trigger, _hourly_figures
    )
    return read_or_empty(spark, target, HOURLY)


def landing_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly throughput kept current while ``search_pages`` is read as a stream."""
    state = run_folder(spark, "landing_throughput_hourly")
    return stream_throughput(spark, stream_path(root, "search_pages"), state)
