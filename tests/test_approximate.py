"""Approximate queries stay within their stated error bounds of the exact
answers computed by DuckDB, and the review sample is complete and stable."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from repoflux.jobs import analytics, approx

from .helpers import duck_query

SCALES = ["sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_creators_within_5_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = approx.approx_daily_creators(spark, root).toPandas()
    got["creation_date"] = pd.to_datetime(got["creation_date"])
    exact = duck_query(
        root,
        "SELECT CAST(created_at AS DATE) AS creation_date, user_type, "
        "count(DISTINCT user_id) AS n FROM repositories GROUP BY 1, 2",
    )
    exact["creation_date"] = pd.to_datetime(exact["creation_date"])
    merged = got.merge(exact, on=["creation_date", "user_type"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.approx_creators - merged.n).abs() <= 0.05 * merged.n).all()


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_repos_by_month_within_3_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = approx.approx_distinct_repos_by_month(spark, root).toPandas()
    got["month"] = pd.to_datetime(got["month"])
    exact = duck_query(
        root,
        "SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, "
        "count(DISTINCT id) AS n FROM repositories GROUP BY 1",
    )
    exact["month"] = pd.to_datetime(exact["month"])
    merged = got.merge(exact, on="month", how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.approx_repos - merged.n).abs() <= 0.03 * merged.n).all()


@pytest.mark.parametrize("scale", SCALES)
def test_star_quantiles_have_ranks_near_target(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = approx.approx_star_quantiles(spark, root).toPandas()
    values = duck_query(
        root, "SELECT language, stargazers_count AS s FROM repositories WHERE stargazers_count IS NOT NULL"
    )
    counts = duck_query(
        root, "SELECT language, count(stargazers_count) AS n FROM repositories GROUP BY language"
    )
    assert sorted(zip(got.language, got.n)) == sorted(zip(counts.language, counts.n))
    for row in got.itertuples():
        if row.n == 0:
            assert row.p50 is None or row.p50 != row.p50
            continue
        sorted_vals = sorted(values[values.language == row.language].s)
        for f, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(sorted_vals) if x == v]
            assert ranks, (row.language, f, v)
            # Within 1% of n, or one rank for very small groups.
            slack = max(0.01 * row.n, 1.0)
            assert min(abs(r - f * row.n) for r in ranks) <= slack, (row.language, f, v)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_owners_bounds(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = approx.approx_heavy_owners(spark, root).toPandas()
    exact = duck_query(root, "SELECT user_id, count(*) AS n FROM repositories GROUP BY user_id")
    total = int(exact.n.sum())
    heavy = set(exact[exact.n >= 0.01 * total].user_id)
    light = set(exact[exact.n < 0.009 * total].user_id)
    returned = set(got.user_id)
    assert heavy <= returned
    assert not (returned & light)
    truth = dict(zip(exact.user_id, exact.n))
    for row in got.itertuples():
        assert abs(row.approx_rows - truth[row.user_id]) <= 0.001 * total


def test_heavy_owners_bounds_hold_with_many_small_tasks(spark):
    """Merged summaries keep the bound when every task sees few rows."""
    from pyspark.sql import functions as F

    from repoflux.operators.sketches import heavy_hitters

    # Made-up owner ids: one owner holds a third of the rows, the rest are spread.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997 + 100).alias("user_id")
    ).repartition(24)
    got = {r["user_id"]: r["approx_rows"] for r in heavy_hitters(df, "user_id", 0.01, 0.001, 50).collect()}
    assert 7 in got
    assert abs(got[7] - 10_000) <= 30_000 / 51 * 1.0 + 1


@pytest.mark.parametrize("scale", SCALES)
def test_review_sample_is_complete_and_stable(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    first = analytics.review_sample(spark, root).toPandas()
    second = analytics.review_sample(spark, root).toPandas()
    key = ["language", "id"]
    assert first.sort_values(key).values.tolist() == second.sort_values(key).values.tolist()
    assert not first.duplicated(key).any()
    distinct = duck_query(
        root, "SELECT language, count(DISTINCT id) AS m FROM repositories GROUP BY language"
    )
    per_language = first.groupby("language", dropna=False).size().to_dict()
    for row in distinct.itertuples():
        assert per_language.get(row.language, 0) == min(20, row.m)
    pairs = duck_query(root, "SELECT DISTINCT language, id FROM repositories")
    known = set(zip(pairs.language, pairs.id))
    assert set(zip(first.language, first.id)) <= known
