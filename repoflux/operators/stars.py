"""Star counts over time: the newest known count, and weekly series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns of a stored repository that all hold its number of stars.
STAR_COLUMNS = ("stargazers_count", "watchers_count", "watchers")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest known count of each watched repository: id, snapshot_date, snapshot_stars."""
    return (
        snapshots.where(F.col("stargazers_count").isNotNull())
        .groupBy("id")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            F.max_by("stargazers_count", "snapshot_date").alias("snapshot_stars"),
        )
    )


def with_newest_stars(repos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``repos`` with the counts of snapshots taken after a row was stored.

    All other columns, and rows without a later snapshot, stay as they are.
    """
    newer = F.col("snapshot_date") > F.col("fetch_date")
    renewed = {
        name: F.when(newer, F.col("snapshot_stars")).otherwise(F.col(name)) for name in STAR_COLUMNS
    }
    joined = repos.join(latest_snapshots(snapshots), "id", "left")
    return joined.withColumns(renewed).select(*repos.columns)


def complete_weeks(snapshots: DataFrame) -> DataFrame:
    """Stars of each repository on every Monday between its first and last known day.

    A Monday without a count gets the value on the straight line between the known days
    around it, and is marked as ``filled``. Each known day yields the Mondays up to the
    next one, so a repository's days are put in order once.
    """
    in_order = Window.partitionBy("id").orderBy("snapshot_date")
    known = snapshots.where(F.col("stargazers_count").isNotNull()).select(
        "id",
        F.col("snapshot_date").alias("day"),
        F.col("stargazers_count").alias("stars"),
        F.lead("snapshot_date").over(in_order).alias("next_day"),
        F.lead("stargazers_count").over(in_order).alias("next_stars"),
    )
    # Of a repeated row, only the last copy has another day, or none, after it.
    spans = known.where("next_day IS NULL OR next_day > day")
    first = F.trunc(F.date_add("day", 6), "week")
    last = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    mondays = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    weeks = spans.withColumn("week", F.explode(mondays))
    passed = F.date_diff("week", "day") / F.date_diff("next_day", "day")
    filled = F.col("week") > F.col("day")
    on_line = F.col("stars") + (F.col("next_stars") - F.col("stars")) * passed
    return weeks.select(
        "id",
        "week",
        F.when(filled, on_line).otherwise(F.col("stars").cast("double")).alias("stars"),
        filled.alias("filled"),
    )
