"""Cleaning, audit and metrics on hand-made records with every edge case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repoflux.operators import audit, cleaning, selection
from repoflux.sources.schemas import STORED_COLUMNS

from .records import ANN, BO, edge_case_rows, item, items_frame

D1, D2, D3, D4 = (dt.date(2025, 1, d) for d in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def raw(spark):
    return items_frame(spark, edge_case_rows())


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_items(raw)


def test_the_documented_example(spark):
    rows = [item(1, 1, 123, ("user-a", 456, "User"), language=None),
            item(2, 1, 456, ("org-b", 789, "Organization"), language="Python")]
    got = cleaning.clean_items(items_frame(spark, rows)).select(
        "id", "language", "user", "user_type", "user_id"
    )
    assert sorted(map(tuple, got.collect())) == [
        (123, "Unknown", "user-a", "User", 456),
        (456, "Python", "org-b", "Organization", 789),
    ]


def test_clean_rows_and_columns(clean):
    assert clean.columns == STORED_COLUMNS
    got = {(r["fetch_date"], r["id"]): r for r in clean.collect()}
    assert sorted(got) == [(D1, 1), (D1, 2), (D1, 3), (D1, 4), (D1, 5), (D2, 4), (D2, 12), (D3, 13)]
    # The first copy of id 1 wins; the second is a duplicate.
    assert got[(D1, 1)]["stargazers_count"] == 5
    # The owner's mean fills id 3; the day's mean of filled sizes fills id 5.
    assert got[(D1, 3)]["size"] == 1500.0
    assert got[(D1, 5)]["size"] == 1275.0
    # A day with no known size keeps NULL; '' language stays; NULL becomes Unknown.
    assert got[(D3, 13)]["size"] is None
    assert got[(D3, 13)]["language"] == ""
    assert got[(D1, 2)]["language"] == "Unknown"
    # An archived first copy loses to the later clean copy.
    assert got[(D2, 12)]["size"] == 800.0
    assert got[(D3, 13)]["pushed_at"] is None


def test_cleaning_audit(raw):
    rows = {r["fetch_date"]: tuple(r)[1:] for r in audit.cleaning_audit(raw).collect()}
    assert rows == {
        D1: (15, 4, 2, 4, 5),
        D2: (3, 1, 0, 0, 2),
        D3: (1, 0, 0, 0, 1),
        D4: (1, 1, 0, 0, 0),
        None: (20, 6, 2, 4, 8),
    }


def test_rejection_reasons_match_the_clean_rows(raw, clean):
    tagged = cleaning.tag_rejections(raw)
    survivors = tagged.where(F.col("reason").isNull()).select("fetch_date", "id")
    assert sorted(map(tuple, survivors.collect())) == sorted(
        map(tuple, clean.select("fetch_date", "id").collect())
    )
    reasons = {r["seq"]: r["reason"] for r in tagged.collect()}
    assert reasons[6] == "duplicate" and reasons[8] == "duplicate"
    assert reasons[7] == "null_key" and reasons[13] == "null_key"
    assert reasons[12] == "flag" and reasons[16] == "flag"


def test_identical_copies_one_survives(spark):
    row = item(1, 1, 77, ANN)
    tagged = cleaning.tag_rejections(items_frame(spark, [row, row]))
    assert sorted(r["reason"] or "" for r in tagged.collect()) == ["", "duplicate"]


def test_many_null_ids_first_is_null_key_rest_duplicates(spark):
    rows = [item(s, 1, None, BO) for s in range(1, 6)] + [item(9, 1, 3, BO)]
    tagged = cleaning.tag_rejections(items_frame(spark, rows))
    reasons = {r["seq"]: r["reason"] for r in tagged.collect()}
    assert reasons == {1: "null_key", 2: "duplicate", 3: "duplicate", 4: "duplicate",
                       5: "duplicate", 9: None}


def test_empty_created_at_is_kept_as_null(spark):
    clean = cleaning.clean_items(items_frame(spark, [item(1, 1, 1, BO, created_at="")]))
    rows = clean.collect()
    assert len(rows) == 1 and rows[0]["created_at"] is None


def test_malformed_timestamp_fails(spark):
    clean = cleaning.clean_items(items_frame(spark, [item(1, 1, 1, BO, created_at="nope")]))
    with pytest.raises(Exception, match="malformed timestamp"):
        clean.collect()


def test_timestamp_check_finds_what_would_fail(spark):
    rows = [item(1, 1, 1, BO, created_at="nope"), item(2, 1, 2, BO, created_at=""),
            item(3, 1, 3, BO, pushed_at="2025-01-01 12:00:00")]
    got = sorted((r["seq"], r["column_name"]) for r in selection.timestamp_problems(
        items_frame(spark, rows)).collect())
    assert got == [(1, "created_at"), (3, "pushed_at")]


def test_quality_filter_boundaries(spark):
    rows = [item(1, 1, 1, BO, size=499), item(2, 1, 2, BO, size=500),
            item(3, 1, 3, BO, size=800, stars=0), item(4, 1, 4, BO, size=800, stars=1),
            item(5, 1, 5, BO, size=800, forks=0), item(6, 1, 6, BO, size=800, forks=1),
            item(7, 1, 7, BO, size=800, archived=None)]
    got = sorted(r["seq"] for r in selection.quality_filter(items_frame(spark, rows)).collect())
    assert got == [2, 4, 6]


def test_cleaning_days_together_equals_apart(raw):
    together = sorted(map(tuple, cleaning.clean_items(raw).collect()), key=str)
    apart = []
    for day in (D1, D2, D3, D4):
        part = cleaning.clean_items(raw.where(F.col("fetch_date") == day))
        apart.extend(map(tuple, part.collect()))
    assert together == sorted(apart, key=str)


def test_result_does_not_depend_on_partitioning(raw):
    a = sorted(map(tuple, cleaning.clean_items(raw).collect()), key=str)
    b = sorted(map(tuple, cleaning.clean_items(raw.repartition(7)).collect()), key=str)
    c = sorted(map(tuple, cleaning.clean_items(raw.coalesce(1)).collect()), key=str)
    assert a == b == c


def test_group_then_batch_mean_equals_the_fused_size_fill(raw):
    survivors = cleaning.prepare_candidates(raw)
    stepwise = cleaning.impute_batch_mean(
        cleaning.impute_group_mean(
            survivors.withColumn("size", F.col("size").cast("double")), "size", ["user_id"]
        ),
        "size",
    )
    fused = cleaning.impute_sizes(survivors)
    pick = ["fetch_date", "id", "size"]
    a = sorted(map(tuple, stepwise.select(*pick).collect()), key=str)
    b = sorted(map(tuple, fused.select(*pick).collect()), key=str)
    assert a == b


def test_union_batches_by_name_keeps_duplicates(spark):
    rows = [item(1, 1, 1, BO), item(2, 1, 2, BO)]
    full = items_frame(spark, rows)
    without = items_frame(spark, rows[:1]).drop("description")
    got = selection.union_batches(full, without)
    assert got.count() == 3
    assert got.where(F.col("description").isNull()).count() == 1
    assert got.where(F.col("id") == 1).count() == 2
