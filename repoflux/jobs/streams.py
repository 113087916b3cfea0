"""Streaming jobs over the landed tables under ``root``.

Each run keeps its state (landed copy, streaming checkpoint, output table)
in a new folder under the checkpoint root; pass ``state`` to resume a
previous run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflux.jobs.landing import SESSION_GAP_SECONDS
from repoflux.session import prepare, run_folder
from repoflux.sources.tables import stream_path
from repoflux.streaming import days, sessions


def _state(spark: SparkSession, label: str, state: str | None) -> str:
    prepare(spark)
    return state or run_folder(spark, label)


def stream_pages_to_repositories(
    spark: SparkSession, root: str, state: str | None = None
) -> DataFrame:
    """Continuously load landed search pages into the stored table."""
    st = _state(spark, "stream_pages_to_repositories", state)
    return days.stream_pages(spark, stream_path(root, "search_pages"), st)


def stream_bulk_items(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Clean bulk records as they arrive and keep the stored table current."""
    st = _state(spark, "stream_bulk_items", state)
    return days.stream_bulk(spark, stream_path(root, "repo_items"), st)


def stream_fetch_audit(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep the per-search fetch audit current while pages stream in."""
    st = _state(spark, "stream_fetch_audit", state)
    return days.stream_audit(spark, stream_path(root, "search_pages"), st)


def stream_landing_sessions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Landing runs separated by idle gaps of more than 30 minutes, kept current
    while landed pages stream in, in whatever order."""
    st = _state(spark, "stream_landing_sessions", state)
    return sessions.stream_sessions(spark, stream_path(root, "search_pages"), st, SESSION_GAP_SECONDS)
