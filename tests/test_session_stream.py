"""Landing runs from a stream equal those of the whole table, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from repoflux.operators import timeline
from repoflux.streaming.sessions import stream_sessions

from .records import pages_frame

GAP = 30 * 60
START = dt.datetime(2026, 1, 2, 22, 0)


def attempt(minute, query="q", page=1, day=1, number=1):
    landed = START + dt.timedelta(minutes=minute)
    return (dt.date(2025, 1, day), query, page, number, 200, landed, "made-up body")


def deliver(spark, rows, source, number):
    pages_frame(spark, rows).coalesce(1).write.parquet(f"{source}/part={number}")


def test_a_late_row_joins_two_sessions(spark, tmp_path):
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")

    def sessions():
        found = stream_sessions(spark, f"{source}/*", state, GAP).collect()
        minutes = [((r[0] - START).total_seconds() / 60, (r[1] - START).total_seconds() / 60) for r in found]
        return sorted((*span, *r[2:]) for span, r in zip(minutes, found))

    deliver(spark, [attempt(0), attempt(60, page=2), attempt(200, "other", day=2)], source, 1)
    assert sessions() == [(0, 0, 1, 1, 1), (60, 60, 1, 1, 1), (200, 200, 1, 1, 1)]
    assert len(sessions()) == 3  # nothing new
    # Exactly the gap on both sides; a repeated row does not count again.
    deliver(spark, [attempt(30, page=3), attempt(0)], source, 2)
    assert sessions() == [(0, 60, 3, 1, 1), (200, 200, 1, 1, 1)]
    # Over midnight, before all others, and one minute too far away.
    deliver(spark, [attempt(170, "more", day=3), attempt(-31, "first"), attempt(231, "last")], source, 3)
    assert sessions() == [(-31, -31, 1, 1, 1), (0, 60, 3, 1, 1), (170, 200, 2, 2, 2), (231, 231, 1, 1, 1)]


@pytest.mark.parametrize("seed", [1])
def test_any_order_gives_the_sessions_of_the_whole_table(spark, tmp_path, seed):
    dice = random.Random(seed)
    rows = [attempt(dice.randrange(0, 6000), f"q{i % 40}", i // 40 + 1, i % 9 + 1) for i in range(260)]
    arriving = rows + dice.sample(rows, 40)
    dice.shuffle(arriving)
    source, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for number in range(4):
        deliver(spark, arriving[number::4], source, number)
        if number % 2:  # stop and restart; two files at a time, one per micro-batch
            got = stream_sessions(spark, f"{source}/*", state, GAP, max_files_per_trigger=1)
    expected = timeline.landing_sessions(pages_frame(spark, rows), GAP).select(*got.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
