"""Jobs for listed days, late deliveries and reload previews, on made-up rows."""

from __future__ import annotations

import datetime as dt

from repoflux.jobs import deliveries
from repoflux.operators.cleaning import clean_items
from repoflux.sources import store
from repoflux.sources.schemas import STORED_COLUMNS

from .records import ANN, BO, item, items_frame, json_item, page_body, page_row, pages_frame

D1, D2, D3, D4 = (dt.date(2025, 1, day) for day in (1, 2, 3, 4))


def search(day, *items, ending=(200, None)):
    """A search with one page of items, and the page that it ended on."""
    status, body = ending
    query = f"created:{day}T00:00:00Z..{day}T23:59:59Z"
    return [
        page_row(str(day), query, 1, page_body(list(items))),
        page_row(str(day), query, 2, body or page_body([]), status=status),
    ]


def test_listed_days_are_loaded_and_reported(spark, tmp_path):
    archived = {**json_item(3), "archived": True}
    rows = search(D1, json_item(1), json_item(1), json_item(2)) + search(D2, archived) + search(D4, json_item(4))
    pages_frame(spark, rows).write.parquet(f"{tmp_path}/search_pages.parquet")
    out = f"{tmp_path}/out"
    report = deliveries.backfill_listed_days(spark, str(tmp_path), [D3, D1, D2, D1], out)
    assert sorted(map(tuple, report.collect())) == [
        (D1, "loaded", 3, 0, 1, 0, 2),
        (D2, "no_valid_records", 1, 1, 0, 0, 0),
        (D3, "no_items", 0, 0, 0, 0, 0),
    ]
    assert {(r.fetch_date, r.id) for r in store.read_table(spark, f"{out}/repositories").collect()} == {(D1, 1), (D1, 2)}


def test_days_with_a_failed_search_are_held_back(spark, tmp_path):
    stored = clean_items(items_frame(spark, [item(1, 1, 10, ANN), item(2, 2, 20, ANN), item(3, 3, 30, BO)]))
    stored.select(*STORED_COLUMNS).write.parquet(f"{tmp_path}/repositories.parquet")
    delivery = search(D1, json_item(1)) + search(D2, json_item(2), ending=(502, '{"message": "made up"}'))
    pages_frame(spark, delivery).write.parquet(f"{tmp_path}/closing_pages.parquet")
    out = f"{tmp_path}/out"
    table = deliveries.load_complete_days(spark, str(tmp_path), out)
    assert {(r.fetch_date, r.id) for r in table.collect()} == {(D1, 1), (D2, 20), (D3, 30)}
    failed = store.read_table(spark, f"{out}/failed_searches").collect()
    assert [(r.fetch_date, r.page, r.status) for r in failed] == [(D2, 2, 502)]


def test_a_reload_is_previewed_row_by_row(spark, tmp_path):
    kept, changed, gone, twice = (item(n, 1, n, ANN, size=100 * n) for n in (1, 2, 3, 4))
    stored = clean_items(items_frame(spark, [kept, changed, gone, twice])).select(*STORED_COLUMNS)
    stored.union(stored.where("id = 4")).write.parquet(f"{tmp_path}/repositories.parquet")
    newer = item(2, 1, 2, ANN, size=201, language="Rust")
    items_frame(spark, [kept, newer, twice, item(5, 2, 5, BO)]).write.parquet(f"{tmp_path}/repo_items.parquet")
    preview = deliveries.preview_bulk_reload(spark, str(tmp_path)).collect()
    assert sorted((r.id, r.change, r.stored_rows, r.changed_columns) for r in preview) == [
        (2, "changed", 1, ["language", "size"]),
        (3, "removed", 1, None),
        (4, "repeated", 2, None),
        (5, "added", 0, None),
    ]
