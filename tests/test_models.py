"""Learned estimates: held-out quality against simple baselines, and complete
outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from repoflux.jobs import models as jobs
from repoflux.operators import models
from repoflux.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_language_model_learns_when_words_carry_the_language(spark):
    # Made-up repositories whose names name their language, plus noise words.
    rows = []
    for i in range(600):
        lang = ["Python", "Go", "Rust"][i % 3]
        word = {"Python": "django flask", "Go": "goroutine gin", "Rust": "cargo tokio"}[lang]
        rows.append((i, f"demo-{i % 7}", f"{word} tool {i % 11}", lang, 1000 + i % 5, "User"))
    df = spark.createDataFrame(
        rows, "id long, name string, description string, language string, user_id long, user_type string"
    )
    _, report = models.language_model(df)
    r = report.first()
    assert r["accuracy"] > 0.9 > r["baseline_accuracy"]


def test_root_entries_tell_the_language(spark, root):
    contents = tables.read_table(spark, root, "repo_contents")
    r = models.language_model(tables.repositories(spark, root), contents)[1].first()
    assert r["accuracy"] > 0.8 and r["held_out"] > 1000


def test_language_predictions_cover_every_unknown_row(spark, root):
    got = jobs.predict_missing_language(spark, root)
    unknown = tables.repositories(spark, root).where(F.col("language") == "Unknown").count()
    assert got.count() == unknown
    assert got.where(F.col("predicted_language").isNull()).count() == 0
    assert got.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_size_model_beats_owner_means_on_held_out_sizes(spark, root):
    contents = tables.read_table(spark, root, "repo_contents")
    _, report = models.size_model(models.model_input(tables.repo_items(spark, root)), contents)
    r = report.first()
    assert r["held_out"] > 100
    assert r["model_mae"] < r["means_mae"]


def test_size_imputation_fills_every_missing_size(spark, root):
    got = jobs.model_size_imputation(spark, root)
    assert got.where(F.col("size_filled").isNull()).count() == 0
    assert got.where(F.col("size_filled") < 0).count() == 0
    known = got.where(F.col("method") == "known")
    assert known.where(F.col("size_filled") != F.col("size_known")).count() == 0


def test_forecast_beats_recent_mean_on_the_last_30_days(spark, root):
    r = models.forecast_backtest(tables.repositories(spark, root)).first()
    assert r["model_mae"] < r["naive_mae"]


def test_forecast_has_30_days_per_owner_type(spark, root):
    got = jobs.forecast_daily_creations(spark, root)
    types = tables.repositories(spark, root).select("user_type").distinct().count()
    assert got.count() == 30 * types
    assert got.where(F.col("forecast_repos") < 0).count() == 0


def test_star_growth_beats_no_growth_at_every_horizon(spark, root):
    report = models.star_growth_model(jobs.star_observations(spark, root))[1].collect()
    assert {r["quarters"] for r in report} == {1, 2, 3, 4}
    for r in report:
        assert r["held_out"] > 50
        assert r["model_rmse"] < r["no_growth_rmse"]


def test_projected_stars_never_fall(spark, root):
    got = jobs.star_growth_regression(spark, root)
    assert got.where(F.col("projected_stars") < F.col("last_stars")).count() == 0
    assert got.select("id").distinct().count() == got.count()
