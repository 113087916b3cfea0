"""Physical plans: the work stays in the JVM, filters reach the scan, and the
page rules and dedupe shuffle as little as intended."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from repoflux.jobs import registry
from repoflux.jobs.tables import backfill_repositories
from repoflux.operators import cleaning, sketches
from repoflux.operators import pages as P
from repoflux.plans import loads
from repoflux.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
LAZY = [
    "daily_repo_metrics", "language_summary", "top_creators", "clean_bulk_items",
    "clean_whole_table", "page_outcomes", "landed_items", "fetch_audit", "cleaning_audit",
    "spike_days", "star_history", "latest_repository_state", "owner_renames",
    "monthly_language_share", "rolling_7day_repos", "window_coverage", "landing_sessions",
    "reconcile_counts", "approx_daily_creators",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plans(spark, root, name):
    plan = plan_of(registry.QUERIES[name](spark, root))
    found = [n for n in PYTHON_NODES if n in plan]
    assert not found, found


def test_heavy_owners_are_counted_in_one_narrow_pass(spark, root):
    plan = plan_of(sketches.summed_counts(tables.repositories(spark, root), "user_id", 2001))
    assert len(re.findall(r"^\(\d+\) Scan", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) MapInPandas", plan, re.M)) == 1
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_dedupe_limits_rows_before_the_shuffle(spark, root):
    plan = plan_of(cleaning.clean_items(tables.repo_items(spark, root)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_filter_reaches_the_scan(spark, root):
    plan = plan_of(loads.in_days(tables.repo_items(spark, root), "2025-12-01", "2025-12-31"))
    assert "PushedFilters: [IsNotNull(fetch_date), GreaterThanOrEqual(fetch_date" in plan


def test_page_rules_shuffle_once_by_query(spark, root):
    plan = plan_of(P.fetch_audit(P.annotate(tables.search_pages(spark, root))))
    exchanges = re.findall(r"^\(\d+\) Exchange", plan, re.M)
    assert len(exchanges) == 1
    assert "hashpartitioning(query" in plan


def test_page_rules_need_no_shuffle_on_a_landing_table(spark, root, tmp_path):
    pages, landing = tables.search_pages(spark, root), str(tmp_path / "landing")
    tables.add_to_landing(pages.where("page = 1"), landing)
    tables.add_to_landing(pages.where("page > 1"), landing)
    audit = P.fetch_audit(P.annotate(tables.scan_pages(spark, landing, "2025-01-01", "2025-12-31"), by_query=True))
    plan = plan_of(audit)
    assert "Exchange" not in plan and "GreaterThanOrEqual(fetch_date" in plan
    assert sorted(audit.collect()) == sorted(P.fetch_audit(P.annotate(pages)).collect())
    stored = backfill_repositories(spark, "", landing=landing)
    assert stored.exceptAll(backfill_repositories(spark, root)).isEmpty()
