"""Page endings, table writes and their boundary cases, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from repoflux.operators import cleaning
from repoflux.operators import pages as P
from repoflux.plans import current_state, loads
from repoflux.sources import store
from repoflux.sources.schemas import CLEAN_COLUMNS, STORED_COLUMNS
from repoflux.streaming import days as streams

from .records import (
    BO,
    edge_case_rows,
    item,
    items_frame,
    json_item,
    page_body,
    page_row,
    pages_frame,
)


def q(day):
    return f"created:{day}T00:00:00Z..{day}T23:59:59Z is:public"


def two(start, day):
    return [json_item(start, day), json_item(start + 1, day)]


# One search per day; each ends in a different way. Bodies are made up.
CASES = {
    "2025-02-01": ([(1, page_body(two(1, "2025-02-01"))), (2, page_body([json_item(3, "2025-02-01")])),
                    (3, page_body([]))], 3, "empty"),
    "2025-02-02": ([(1, '{"total_count": 0, "items": null}')], 0, "empty"),
    "2025-02-03": ([(1, page_body(two(10, "2025-02-03"), total=1500)), (2, ("422", None))], 2, "capped"),
    "2025-02-04": ([(1, page_body(two(20, "2025-02-04"))), (2, '{"message": "x"}'),
                    (3, page_body(two(22, "2025-02-04")))], 2, "invalid"),
    "2025-02-05": ([(1, "<html>")], 0, "invalid"),
    "2025-02-06": ([(1, "[1]")], 0, "invalid"),
    "2025-02-07": ([(1, page_body(two(30, "2025-02-07"))), (2, ("lost", None))], 2, "lost"),
    "2025-02-09": ([(1, page_body(two(50, "2025-02-09"))), (3, page_body(two(52, "2025-02-09")))],
                   2, "missing"),
}


def case_rows(with_http_error=False):
    rows = []
    for day, (pages, _, _) in CASES.items():
        for page, body in pages:
            if isinstance(body, tuple):
                status = None if body[0] == "lost" else int(body[0])
                rows.append(page_row(day, q(day), page, body[1], status=status))
            else:
                rows.append(page_row(day, q(day), page, body))
    # A retried page: the failed first attempt is superseded.
    day = "2025-02-10"
    rows.append(page_row(day, q(day), 1, '{"message": "busy"}', status=500, attempt=1))
    rows.append(page_row(day, q(day), 1, page_body(two(60, day)), attempt=2, minute=1))
    rows.append(page_row(day, q(day), 2, page_body([]), minute=2))
    rows.append(page_row(day, q(day), 2, page_body([]), minute=2))
    if with_http_error:
        day = "2025-02-08"
        rows.append(page_row(day, q(day), 1, page_body(two(40, day))))
        rows.append(page_row(day, q(day), 2, '{"message": "boom"}', status=500))
    return rows


@pytest.fixture(scope="module")
def landed(spark):
    return pages_frame(spark, case_rows())


def test_each_search_ends_as_expected(landed):
    audit = {r["fetch_date"].isoformat(): r for r in P.fetch_audit(P.annotate(landed)).collect()}
    for day, (_, kept, ending) in CASES.items():
        assert (audit[day]["items_kept"], audit[day]["end_outcome"]) == (kept, ending), day
    assert audit["2025-02-03"]["over_cap"] is True
    assert audit["2025-02-01"]["over_cap"] is False
    assert audit["2025-02-10"]["items_kept"] == 2
    assert audit["2025-02-10"]["end_outcome"] == "empty"


def test_identical_landed_rows_count_once(landed):
    outcomes = P.page_outcomes(P.annotate(landed))
    assert outcomes.where(F.col("fetch_date") == dt.date(2025, 2, 10)).count() == 3


def test_retry_stats(landed):
    got = [tuple(r) for r in P.retry_stats(P.annotate(landed)).collect()]
    assert got == [(500, 1, 1)]


def test_unusable_pages_mark_the_ending_page(landed):
    bad = {(r["fetch_date"].isoformat(), r["page"]): r for r in P.unusable_pages(P.annotate(landed)).collect()}
    assert bad[("2025-02-04", 2)]["ends_search"] is True
    assert bad[("2025-02-04", 2)]["later_pages"] == 1
    assert ("2025-02-03", 2) not in bad


def test_backfill_stores_kept_items(spark, landed, tmp_path):
    stored = loads.backfill(spark, landed, str(tmp_path / "repositories"))
    per_day = {r[0].isoformat(): r[1] for r in stored.groupBy("fetch_date").count().collect()}
    expected = {day: kept for day, (_, kept, _) in CASES.items() if kept}
    expected["2025-02-10"] = 2
    assert per_day == expected


def test_backfill_fails_on_http_error_ending_and_writes_nothing(spark, tmp_path):
    target = str(tmp_path / "repositories")
    with pytest.raises(loads.HttpErrorEnding):
        loads.backfill(spark, pages_frame(spark, case_rows(with_http_error=True)), target)
    assert not store.table_exists(spark, target)


def test_resume_after_stop_equals_uninterrupted_backfill(spark, landed, tmp_path):
    target, progress = str(tmp_path / "r"), str(tmp_path / "p")
    loads.resume_backfill(spark, landed, target, progress, max_days=2)
    # Two days are committed; the second yields no clean row, so stores nothing.
    assert spark.read.parquet(progress).count() == 2
    assert store.read_table(spark, target).select("fetch_date").distinct().count() == 1
    resumed = loads.resume_backfill(spark, landed, target, progress)
    whole = loads.backfill(spark, landed, str(tmp_path / "whole"))
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    committed = spark.read.parquet(progress)
    assert committed.count() == committed.select("fetch_date").distinct().count()


def test_jobs_of_a_resumable_backfill_do_not_grow_with_its_days(spark, tmp_path):
    # Made-up responses, one for each day.
    days = [f"2025-01-{i:02d}" for i in range(1, 21)]
    rows = [page_row(day, f"q{i}", 1, page_body([json_item(i, day)])) for i, day in enumerate(days)]
    target, progress = str(tmp_path / "r"), str(tmp_path / "p")
    spark.sparkContext.setJobGroup("twenty days", "")
    try:
        stored = loads.resume_backfill(spark, pages_frame(spark, rows), target, progress)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("twenty days")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stored.count() == spark.read.parquet(progress).count() == 20
    assert len(jobs) < 3 * 20
    # Every day was published on its own: each entry of the log has one day more.
    log = spark.read.parquet(f"{target}/_log").orderBy("entry").collect()
    assert [len(r["folders"]) for r in log] == list(range(1, 21))


# Table writes -----------------------------------------------------------------


@pytest.fixture()
def edge_items(spark):
    return items_frame(spark, edge_case_rows())


def test_replace_table_and_empty_guard(spark, edge_items, tmp_path):
    target = str(tmp_path / "repositories")
    assert loads.load_bulk(spark, edge_items, target).count() == 8
    day3 = edge_items.where(F.col("fetch_date") == dt.date(2025, 1, 3))
    assert loads.load_bulk(spark, day3, target).count() == 1
    loads.load_bulk(spark, edge_items, target)
    day4 = edge_items.where(F.col("fetch_date") == dt.date(2025, 1, 4))
    assert loads.load_bulk(spark, day4, target).count() == 8


def test_daily_load_replaces_only_its_days_and_repeats_safely(spark, edge_items, tmp_path):
    target = str(tmp_path / "repositories")
    loads.load_bulk_days(spark, edge_items, target, "2025-01-01", "2025-01-01")
    loads.load_bulk_days(spark, edge_items, target, "2025-01-02", "2025-01-02")
    again = loads.load_bulk_days(spark, edge_items, target, "2025-01-02", "2025-01-02")
    assert again.count() == 7


def test_reads_open_only_current_folders(spark, tmp_path):
    target = str(tmp_path / "counts")
    days = [dt.date(2025, 1, day) for day in (1, 2, 3)]
    rows = spark.createDataFrame([(day, 0) for day in days], "fetch_date date, n int")
    store.replace_table(rows, target)
    opened = store.read_table(spark, target)
    for n in range(1, 13):
        store.replace_partitions(rows.where(F.col("fetch_date") == days[1]).withColumn("n", F.lit(n)), target)
    table = store.read_table(spark, target)
    assert {(r.fetch_date, r.n) for r in table.collect()} == {(days[0], 0), (days[1], 12), (days[2], 0)}
    folders = {file.rsplit("/", 1)[0] for file in table.inputFiles()}
    assert len(folders) == 3
    assert {r.n for r in opened.collect()} == {0}  # a reader keeps what it has opened
    store.replace_partitions(rows.limit(0), target, also=days)
    assert store.read_table(spark, target).columns == ["n", "fetch_date"]
    assert store.read_table(spark, target, rows.schema).count() == 0


def test_malformed_timestamp_leaves_the_stored_table(spark, edge_items, tmp_path):
    target = str(tmp_path / "repositories")
    loads.load_bulk(spark, edge_items, target)
    bad = items_frame(spark, [item(1, 1, 1, BO, created_at="nope")])
    with pytest.raises(Exception, match="malformed timestamp"):
        loads.load_bulk(spark, bad, target)
    assert store.read_table(spark, target).count() == 8


def test_current_state_merge_is_idempotent(spark, edge_items, tmp_path):
    path = str(tmp_path / "current")
    bulk = cleaning.clean_items(edge_items).withColumn("source", F.lit("bulk"))
    first = sorted(map(tuple, current_state.merge_current(spark, path, bulk).collect()), key=str)
    second = sorted(map(tuple, current_state.merge_current(spark, path, bulk).collect()), key=str)
    assert first == second
    assert len(first) == len({r[0] for r in first})


# Streams: restart with late input ----------------------------------------------


def test_page_stream_with_late_files_and_restart(spark, landed, tmp_path):
    source = tmp_path / "landing"
    rows = landed.orderBy("fetch_date")
    early = rows.where(F.col("fetch_date") < dt.date(2025, 2, 6))
    late = rows.where(F.col("fetch_date") >= dt.date(2025, 2, 4))
    early.coalesce(1).write.parquet(str(source / "part=1"))
    state = str(tmp_path / "state")
    glob = str(source / "*")
    streams.stream_pages(spark, glob, state)
    late.coalesce(1).write.parquet(str(source / "part=2"))
    got = streams.stream_pages(spark, glob, state)
    whole = loads.backfill(spark, landed, str(tmp_path / "whole")).select(*STORED_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_bulk_stream_with_late_files_and_restart(spark, edge_items, tmp_path):
    source = tmp_path / "landing"
    edge_items.where(F.col("seq") <= 10).coalesce(1).write.parquet(str(source / "part=1"))
    state = str(tmp_path / "state")
    streams.stream_bulk(spark, str(source / "*"), state)
    edge_items.where(F.col("seq") > 6).coalesce(1).write.parquet(str(source / "part=2"))
    got = streams.stream_bulk(spark, str(source / "*"), state)
    whole = cleaning.clean_items(edge_items)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert os.path.isdir(os.path.join(state, "checkpoint"))


def test_audit_and_throughput_streams_with_late_files(spark, landed, tmp_path):
    from repoflux.streaming import landing as landing_stream

    source = tmp_path / "landing"
    landed.where(F.col("fetch_date") < dt.date(2025, 2, 5)).coalesce(1).write.parquet(
        str(source / "part=1")
    )
    glob = str(source / "*")
    audit_state, hourly_state = str(tmp_path / "audit"), str(tmp_path / "hourly")
    streams.stream_audit(spark, glob, audit_state)
    landing_stream.stream_throughput(spark, glob, hourly_state)
    # Late rows, some repeating rows already read.
    landed.where(F.col("fetch_date") >= dt.date(2025, 2, 3)).coalesce(1).write.parquet(
        str(source / "part=2")
    )
    audit_rows = streams.stream_audit(spark, glob, audit_state)
    hourly = landing_stream.stream_throughput(spark, glob, hourly_state)
    whole_audit = P.fetch_audit(P.annotate(landed)).select(*streams.AUDIT_COLUMNS)
    assert sorted(map(tuple, audit_rows.collect()), key=str) == sorted(
        map(tuple, whole_audit.collect()), key=str
    )
    distinct = landed.dropDuplicates(["query", "page", "attempt"])
    whole_hourly = landing_stream.hourly_throughput(landing_stream.row_figures(distinct))
    assert sorted(map(tuple, hourly.collect()), key=str) == sorted(
        map(tuple, whole_hourly.collect()), key=str
    )


def test_database_jobs_with_an_empty_table(spark, tmp_path):
    from repoflux.jobs import tables as jobs
    from repoflux.sources import schemas

    root = tmp_path / "empty"
    spark.createDataFrame([], schemas.REPOSITORIES).write.parquet(str(root / "repositories.parquet"))
    url = "jdbc:derby:memory:repoflux_empty_test;create=true"
    assert jobs.export_repositories_to_database(spark, str(root), url).count() == 0
    counts = {r[0]: r[1] for r in jobs.publish_metrics_to_database(spark, str(root), url).collect()}
    assert counts == {"daily_repo_metrics": 0, "language_summary": 0, "top_creators": 0}


def test_page_stream_gets_past_a_retried_error(spark, tmp_path):
    # Made-up responses: page 2 fails first and is landed again in a later file.
    day, source = "2025-02-10", tmp_path / "landing"
    first = [
        page_row(day, q(day), 1, page_body(two(60, day))),
        page_row(day, q(day), 2, '{"message": "busy"}', status=500, attempt=1),
    ]
    retry = [
        page_row(day, q(day), 2, page_body(two(70, day)), attempt=2, minute=1),
        page_row(day, q(day), 3, page_body([]), minute=2),
    ]
    state, glob = str(tmp_path / "state"), str(source / "*")
    pages_frame(spark, first).coalesce(1).write.parquet(str(source / "part=1"))
    for _ in range(2):  # a restart without new pages fails as well
        with pytest.raises(loads.HttpErrorEnding, match=day):
            streams.stream_pages(spark, glob, state)
    pages_frame(spark, retry).coalesce(1).write.parquet(str(source / "part=2"))
    got = streams.stream_pages(spark, glob, state)
    whole = loads.backfill(spark, pages_frame(spark, first + retry), str(tmp_path / "whole"))
    assert got.count() == 4
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, whole.select(*STORED_COLUMNS).collect()), key=str)


def test_failed_replacement_leaves_rows_readable_and_open_readers_keep_theirs(spark, tmp_path):
    path = str(tmp_path / "numbers")
    store.replace_table(spark.range(5), path, partition_by=None)
    opened = store.read_table(spark, path)
    with pytest.raises(Exception, match="stop"):
        store.replace_table(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path, None)
    assert store.read_table(spark, path).count() == 5
    store.replace_table(spark.range(3), path, partition_by=None)
    assert (opened.count(), store.read_table(spark, path).count()) == (5, 3)
