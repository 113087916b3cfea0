"""Streams that keep day-partitioned tables current as landed rows arrive.

Each micro-batch is appended to a copy of the landed rows, partitioned by
the day it belongs to; then every day that received rows is recomputed from
all of its rows so far and replaces that day in the output table. This is
exactly the batch job restricted to the affected days, so when the stream
has read the whole landing table the output equals the batch result.

Restarts resume from the streaming checkpoint. Each micro-batch has a folder of
its own in the copy, which a replay after a failure writes anew, so replays
change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux.operators import pages as P
from repoflux.operators.cleaning import clean_items
from repoflux.plans import loads
from repoflux.session import prepare
from repoflux.sources import schemas
from repoflux.sources.store import (
    by_partition,
    read_or_empty,
    read_table,
    replace_partitions,
    seed_table,
    table_exists,
)


def run_day_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    state: str,
    on_days: Callable[[list], None],
    day_col: str = "fetch_date",
    max_files_per_trigger: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Stream ``source`` into ``state``/landing and call ``on_days`` with the
    days each micro-batch touched. Runs until all available input is read.
    ``keep`` says what of the rows is stored; it must give them a ``day_col``."""
    prepare(spark)
    landing = f"{state}/landing"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = keep(reader.parquet(source))

    def apply(batch: DataFrame, batch_id: int) -> None:
        by_partition(batch, day_col).write.mode("overwrite").partitionBy(day_col).parquet(
            f"{landing}/batch={batch_id}"
        )
        # The days of one micro-batch: bounded by the calendar.
        days = sorted(r[0] for r in batch.select(day_col).distinct().collect())
        if days:
            on_days(days)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_days(
    spark: SparkSession, landing: str, schema: T.StructType, days: list, day_col: str = "fetch_date"
) -> DataFrame:
    """The landed copy's rows of the given days (partition-pruned)."""
    fields = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    rows = spark.read.schema(fields).parquet(landing).select(*schema.fieldNames())
    return rows.where(F.col(day_col).isin(days))


def stream_pages(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load landed search pages into ``state``/repositories as they arrive.

    A day with a search that ends on an HTTP error stays as stored before until
    more of its pages arrive. If such a day is left when all input is read, an
    error is raised. These days are kept with the other state, so a restart that
    finds no new pages raises the error again.
    """
    landing = f"{state}/landing"
    target = f"{state}/repositories"
    failed_days = f"{state}/failed_days"

    def failed_so_far() -> set:
        return {r[0] for r in read_or_empty(spark, failed_days, "fetch_date date").collect()}

    def on_days(days: list) -> None:
        annotated = loads.annotate_landed(landed_days(spark, landing, schemas.SEARCH_PAGES, days))
        failed = {r[0] for r in P.http_error_endings(annotated).select("fetch_date").distinct().collect()}
        ready = [day for day in days if day not in failed]
        fresh = loads.clean_landed(annotated.where(F.col("fetch_date").isin(ready)))
        replace_partitions(fresh.select(*schemas.STORED_COLUMNS), target, also=ready)
        before = failed_so_far()
        now = before - set(days) | failed
        if now != before:
            rows = spark.createDataFrame([(day,) for day in now], "fetch_date date")
            seed_table(rows, failed_days, partition_by=None)

    run_day_stream(spark, source, schemas.SEARCH_PAGES, state, on_days,
                   max_files_per_trigger=max_files_per_trigger)
    blocked = failed_so_far()
    if blocked:
        listed = ", ".join(map(str, sorted(blocked)))
        raise loads.HttpErrorEnding(f"searches of these days end on an HTTP error: {listed}")
    return read_or_empty(spark, target, schemas.REPOSITORIES).select(*schemas.STORED_COLUMNS)


def stream_bulk(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean bulk records into ``state``/repositories as they arrive."""
    landing = f"{state}/landing"
    target = f"{state}/repositories"

    def on_days(days: list) -> None:
        raw = landed_days(spark, landing, schemas.REPO_ITEMS, days)
        replace_partitions(clean_items(raw), target, also=days)

    run_day_stream(spark, source, schemas.REPO_ITEMS, state, on_days,
                   max_files_per_trigger=max_files_per_trigger)
    return read_or_empty(spark, target, schemas.REPOSITORIES).select(*schemas.STORED_COLUMNS)


AUDIT_COLUMNS = [
    "fetch_date",
    "query",
    "total_count",
    "pages_kept",
    "items_kept",
    "end_outcome",
    "over_cap",
]


def stream_audit(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the per-search fetch audit in ``state``/fetch_audit current."""
    landing = f"{state}/landing"
    target = f"{state}/fetch_audit"

    def on_days(days: list) -> None:
        pages = landed_days(spark, landing, schemas.SEARCH_PAGES, days)
        audit = P.fetch_audit(P.annotate(pages)).select(*AUDIT_COLUMNS)
        replace_partitions(audit, target, also=days)

    run_day_stream(spark, source, schemas.SEARCH_PAGES, state, on_days,
                   max_files_per_trigger=max_files_per_trigger)
    if not table_exists(spark, target):
        return spark.createDataFrame(
            [],
            "fetch_date date, query string, total_count bigint, pages_kept bigint, "
            "items_kept bigint, end_outcome string, over_cap boolean",
        )
    return read_table(spark, target).select(*AUDIT_COLUMNS)
