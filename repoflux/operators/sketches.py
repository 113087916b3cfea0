"""Approximate aggregates with bounded memory for very large tables.

Distinct counts use Spark's DataSketches HLL sketches (``hll_sketch_agg``):
small groups are held as exact lists of hashed values and only large ones
switch to registers, so a day with a dozen creators is counted exactly and a
month with millions of ids is estimated with a bounded relative error.
Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``). All
are partial aggregates that merge across tasks. Heavy hitters use a Misra-Gries
summary of ``k`` counters per task, merged by summation: each task's counts
are low by at most (its rows) / (k + 1), so merged counts are low by at most
N / (k + 1) for N rows in total, whatever the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflux.functions.columns import utc_date
from repoflux.sources.store import materialize

# log2 of the sketch size. Relative standard error 1.04 / sqrt(2^k): 0.8% at
# 14 keeps a 5% bound at six standard errors; 0.4% at 16 keeps 3% at seven.
CREATORS_LG_K = 14
REPOS_LG_K = 16
# Greenwald-Khanna accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int):
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_creators(repos: DataFrame, lg_k: int = CREATORS_LG_K) -> DataFrame:
    """Approximate distinct creators per UTC creation date and owner type."""
    return repos.groupBy(utc_date("created_at").alias("creation_date"), "user_type").agg(
        approx_distinct("user_id", lg_k).alias("approx_creators")
    )


def approx_distinct_repos_by_month(repos: DataFrame, lg_k: int = REPOS_LG_K) -> DataFrame:
    """Approximate distinct repository ids per UTC creation month."""
    month = F.trunc(utc_date("created_at"), "month")
    return repos.groupBy(month.alias("month")).agg(
        approx_distinct("id", lg_k).alias("approx_repos")
    )


def approx_star_quantiles(repos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of stars per language, with exact n."""
    q = F.percentile_approx("stargazers_count", [0.5, 0.9, 0.99], accuracy)
    agg = repos.groupBy("language").agg(F.count("stargazers_count").alias("n"), q.alias("_q"))
    return agg.select(
        "language",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def _misra_gries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            seen = batch[column].dropna().astype("int64").value_counts()
            counts = counts.add(seen, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame(
            {"value": counts.index.astype("int64"), "count": counts.values.astype("int64")}
        )
        total = pd.DataFrame({"value": [None], "count": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype(
            {"value": "Int64", "count": "int64"}
        )

    return summarize


def summed_counts(df: DataFrame, column: str, k: int) -> DataFrame:
    """Frequent values of ``column`` with low counts, and a row of value NULL for all rows."""
    summaries = df.select(column).mapInPandas(_misra_gries(column, k), "value long, count long")
    return summaries.groupBy("value").agg(F.sum("count").alias("approx_rows"))


def heavy_hitters(
    df: DataFrame, column: str, share: float, slack: float, k: int
) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, in one pass.

    Returns every value with at least ``share * N`` rows and none with fewer
    than ``(share - slack) * N``, with ``approx_rows`` low by at most
    N / (k + 1); ``k`` must exceed 1 / slack.
    """
    # Kept, so that the total and the values come from the same single pass.
    merged = materialize(summed_counts(df, column, k))
    total = merged.where(F.col("value").isNull()).select(
        F.lit(1).alias("_k"), F.col("approx_rows").alias("_n")
    )
    counted = merged.where(F.col("value").isNotNull()).withColumn("_k", F.lit(1))
    # The total is a single row.
    joined = counted.join(F.broadcast(total), "_k")
    threshold = (F.lit(share) - F.lit(slack) / 2) * F.col("_n")
    return joined.where(F.col("approx_rows") >= threshold).select(
        F.col("value").alias(column), F.col("approx_rows").cast("bigint")
    )


def approx_heavy_owners(repos: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Owner ids with at least 1% of all stored rows (none below 0.9%)."""
    k = int(2 / slack) + 1
    return heavy_hitters(repos, "user_id", share, slack, k)
