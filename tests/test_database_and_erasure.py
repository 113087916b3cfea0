"""Replacing database tables in one transaction, and erasing an account, on made-up rows."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from repoflux.jobs import tables
from repoflux.operators import erasure
from repoflux.plans.erasure import TEXTS_AT_ONCE, erase_account

from .records import item, items_frame, json_item, page_row, pages_frame


def query(spark, url, sql):
    return spark.read.jdbc(url, f"({sql}) q").collect()


# Erasure ----------------------------------------------------------------------


@pytest.mark.parametrize(
    "body, positions, expected",
    [
        ('{"items": [1, 2, 3], "n": 1.50}', [0], '{"items": [2, 3], "n": 1.50}'),
        ('{"items": [1, 2 ,3]}', [1], '{"items": [1 ,3]}'),
        ('{"items": [1, 2, 3]}', [1, 2], '{"items": [1]}'),
        ('{"items":[1]}', [0], '{"items":[]}'),
        ('{"n": {"items": [7]}, "s": "\\"items\\": [", "items": [{"a": "]"}, {"b": 1e5}]}', [0],
         '{"n": {"items": [7]}, "s": "\\"items\\": [", "items": [{"b": 1e5}]}'),
    ],
)
def test_items_are_cut_out_of_the_text(body, positions, expected):
    assert erasure.cut_items(body, positions) == expected


def owned(i, owner):
    return {**json_item(i), "owner": owner}


def test_all_records_of_an_account_go_and_nothing_else(spark, tmp_path):
    root, out, again = (str(tmp_path / name) for name in ("in", "out", "again"))
    # Made-up accounts: 7 is known as Ann in one table and as ann-2 in another.
    items = [
        item(1, 1, 1, ("Ann", 7, "User")),
        item(2, 1, 2, ("ANN-2", None, "User")),
        item(3, 1, 3, ("ann", 8, "User")),
        item(4, 1, 4, None),
        item(5, 1, 5, (None, 7, None)),
    ]
    items_frame(spark, items).write.parquet(f"{root}/repo_items.parquet")
    spark.createDataFrame([(1, "bo", 9), (2, None, 7)], "id long, user string, user_id long").write.parquet(
        f"{root}/repositories.parquet"
    )
    bodies = [
        json.dumps({"total_count": 3, "items": [
            owned(1, {"login": "ann-2", "id": 7}), owned(2, {"login": "aNN", "id": None}), owned(3, {"login": "x", "id": 70})]}),
        '{"items": [{"owner": {"login": "\\u0041nn"}, "score": 1.50}, null, {"owner": null}], "big": 1e400}',
        '{"items": null, "note": "ann 7"}', "<html>ann</html>", "[7]", None,
    ]
    pages = [page_row("2025-01-01", f"q{i}", 1, body) for i, body in enumerate(bodies)]
    pages_frame(spark, pages).write.parquet(f"{root}/search_pages.parquet")
    pages_frame(spark, []).write.parquet(f"{root}/closing_pages.parquet")

    counts = {r[0]: (r[1], r[2]) for r in erase_account(spark, root, out, 7).collect()}
    assert counts == {"repositories": (1, 1), "repo_items": (3, 2), "search_pages": (3, 2), "closing_pages": (0, 0)}
    left = {r.query: r.body for r in spark.read.parquet(f"{out}/search_pages.parquet").collect()}
    assert json.loads(left["q0"]) == {"total_count": 3, "items": [owned(3, {"login": "x", "id": 70})]}
    assert left["q1"] == '{"items": [null, {"owner": null}], "big": 1e400}'
    assert [left[f"q{i}"] for i in range(2, 6)] == bodies[2:]
    assert {r.id for r in spark.read.parquet(f"{out}/repo_items.parquet").collect()} == {3, 4}
    assert all(r.erased == 0 for r in erase_account(spark, out, again, 7).collect())


def test_response_texts_are_edited_a_few_at_a_time(spark, tmp_path, monkeypatch):
    most, cut = TEXTS_AT_ONCE, erasure.cut_items

    @F.pandas_udf("string")
    def cut_few(bodies: pd.Series, positions: pd.Series) -> pd.Series:
        assert len(bodies) <= most
        return pd.Series([cut(b, p) for b, p in zip(bodies, positions)], dtype=object)

    monkeypatch.setattr(erasure, "_cut_items", cut_few)
    # Made-up account 7, which owns the only record of every response.
    body = json.dumps({"items": [owned(1, {"login": "ann", "id": 7})]})
    pages = pages_frame(spark, [page_row("2025-01-01", f"q{i}", 1, body) for i in range(3 * most)])
    for name in ("search_pages", "closing_pages"):
        pages.coalesce(1).write.parquet(f"{tmp_path}/in/{name}.parquet")
    items_frame(spark, []).write.parquet(f"{tmp_path}/in/repo_items.parquet")
    spark.createDataFrame([], "id long, user string, user_id long").write.parquet(f"{tmp_path}/in/repositories.parquet")
    counts = erase_account(spark, f"{tmp_path}/in", f"{tmp_path}/out", 7).collect()
    assert sum(r.erased for r in counts) == 6 * most
