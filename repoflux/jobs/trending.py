"""Rankings of watched repositories by the stars they gain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoflux.sources import tables


def weekly_trending(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` watched repositories that gained the most stars in each week.

    The gain is over exactly seven days; repositories without a count on both days are
    left out that week. Ties go to the smaller id. The language is that of the latest
    stored row, null if the repository is not stored.
    """
    counts = (
        tables.read_table(spark, root, "star_snapshots")
        .select("id", "snapshot_date", F.col("stargazers_count").alias("stars"))
        .distinct()
        .withColumn("day", F.unix_date("snapshot_date"))
    )
    week_before = Window.partitionBy("id").orderBy("day").rangeBetween(-7, -7)
    best_first = Window.partitionBy("snapshot_date").orderBy(F.desc("gain"), "id")
    top = (
        counts.withColumn("gain", F.col("stars") - F.first("stars").over(week_before))
        .where(F.col("gain").isNotNull())
        .withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= k)
        .select("snapshot_date", "id", "stars", "gain")
    )
    languages = (
        tables.repositories(spark, root)
        .join(top.select("id").distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(F.max_by("language", F.struct("fetch_date", "language")).alias("language"))
    )
    return top.join(languages, "id", "left").select("snapshot_date", "id", "stars", "gain", "language")
