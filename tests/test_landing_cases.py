"""Hand-made cases of the landed-page analyses. All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from repoflux.jobs import landing
from repoflux.operators import pages as P
from repoflux.operators.sketches import heavy_hitters
from repoflux.operators.timeline import sessionize

from .records import json_item, page_body, page_row, pages_frame

DAY = "2025-03-01"


def search(first: str, last: str, day: str = DAY) -> str:
    return f"created:{day}T{first}Z..{day}T{last}Z"


def store(spark, rows, root) -> str:
    pages_frame(spark, rows).write.parquet(f"{root}/search_pages.parquet")
    return str(root)


ODD_BODIES = {
    # body: (outcome, item_count, total_count)
    '{"total_count": 3, "items": [{"id": 1}]} and more': ("invalid", 0, None),
    '{"items": [{"id": 1}]}{"items": []}': ("invalid", 0, None),
    '{"items": [{"id": 1}]},{"items": []}': ("invalid", 0, None),
    '[{"items": [{"id": 1}]}]': ("invalid", 0, None),
    '{"total_count": 3}': ("invalid", 0, 3),
    "": ("invalid", 0, None),
    '{"total_count": 3, "items": {"id": 1}}': ("ok", 0, 3),
    '{"total_count": 3, "items": [1, 2]}': ("ok", 2, 3),
    '{"total_count": "3", "items": [{"id": 1}]}': ("ok", 1, None),
    '{"total_count": 3, "items": null}': ("empty", 0, 3),
    ' {"total_count": 3, "items": [ ]} ': ("empty", 0, 3),
}


def test_odd_bodies(spark):
    rows = [page_row(DAY, f"search {i}", 1, body) for i, body in enumerate(ODD_BODIES)]
    got = {r["query"]: r for r in P.page_outcomes(P.annotate(pages_frame(spark, rows))).collect()}
    for i, (body, expected) in enumerate(ODD_BODIES.items()):
        row = got[f"search {i}"]
        assert (row["outcome"], row["item_count"], row["total_count"]) == expected, body


def test_values_of_the_wrong_type_are_null_and_texts_stay(spark):
    items = [
        {"id": "7", "name": 123, "created_at": 5.5, "language": {"a": "b"}, "size": "9", "archived": "true"},
        {"id": 8, "name": 'say "name": 123', "language": ["Go"], "owner": {"login": True, "id": 3, "type": "User"}},
        6,
        {"id": 9, "name": "", "owner": "ann"},
    ]
    rows = [
        page_row(DAY, "mixed", 1, json.dumps({"items": items})),
        page_row(DAY, "records", 1, json.dumps({"items": items[:2]}, separators=(",", ":"))),
    ]
    found = P.landed_items(P.annotate(pages_frame(spark, rows))).collect()
    for query, n in (("mixed", 4), ("records", 2)):
        got = {r["position"]: r for r in found if r["query"] == query}
        assert sorted(got) == list(range(n))
        assert not any(list(got[0].asDict().values())[4:])
        assert (got[1]["id"], got[1]["name"], got[1]["language"]) == (8, 'say "name": 123', None)
        assert (got[1]["owner_login"], got[1]["owner_id"], got[1]["owner_type"]) == (None, 3, "User")
    mixed = {r["position"]: r for r in found if r["query"] == "mixed"}
    assert mixed[2]["id"] is None
    assert (mixed[3]["id"], mixed[3]["name"], mixed[3]["owner_login"]) == (9, "", None)


@pytest.mark.parametrize("job", [P.page_outcomes, P.fetch_audit, P.retry_stats])
def test_audits_shuffle_neither_bodies_nor_items(spark, job):
    rows = [page_row(DAY, "a", 1, page_body([json_item(1)]))]
    plan = job(P.annotate(pages_frame(spark, rows)))._jdf.queryExecution().optimizedPlan()
    text = plan.toString()
    above = text[: text.index("RepartitionByExpression")]
    below = text[text.index("RepartitionByExpression") :].split("\n")[1]
    assert "body#" not in above and "items#" not in above
    kept = [name.split("#")[0].split(" AS ")[-1].strip() for name in below.split(", ")]
    assert "body" not in kept and "items" not in kept, below


def test_sessions_start_after_more_than_the_gap(spark):
    start = dt.datetime(2026, 1, 1, 0, 10)
    # Exactly 30 minutes apart is one session; a microsecond more is not.
    steps = [0, 0, 1800, 1800, 1800.000001, 60, 86_400, 5]
    times, now = [], start
    for step in steps:
        now += dt.timedelta(seconds=step)
        times.append(now)
    expected = [start] * 4 + [times[4]] * 2 + [times[6]] * 2
    frame = spark.createDataFrame([*zip(range(8), times), (8, None)], "i int, at timestamp")
    got = {r["i"]: r["session_start"] for r in sessionize(frame, "at", 1800).collect()}
    assert [got[i] for i in range(8)] == expected and got[8] is None
    apart = {r["session_start"] for r in sessionize(frame, "at", 0).collect()}
    assert apart == {*times, None}


def test_landing_sessions_count_repeated_rows_once(spark, tmp_path):
    body = page_body([])
    rows = [
        page_row(DAY, "a", 1, body, minute=0),
        page_row(DAY, "a", 1, body, minute=0),
        page_row("2025-03-02", "b", 1, body, minute=30),
        page_row("2025-03-02", "b", 2, body, minute=59),
    ]
    (only,) = landing.landing_sessions(spark, store(spark, rows, tmp_path)).collect()
    assert only.session_start == dt.datetime(2026, 1, 2, 3, 0)
    assert only.session_end == dt.datetime(2026, 1, 2, 3, 59)
    assert (only.attempts, only.searches, only.days) == (3, 2, 2)


def test_overlapping_windows_cover_each_second_once(spark, tmp_path):
    body = page_body([])
    rows = [
        page_row(DAY, search("00:00:00", "00:59:59"), 1, body),
        page_row(DAY, search("00:00:00", "00:59:59"), 2, body),
        page_row(DAY, search("00:30:00", "01:29:59"), 1, body),
        page_row(DAY, search("12:00:00", "12:00:00"), 1, body),
    ]
    (day,) = landing.window_coverage(spark, store(spark, rows, tmp_path)).collect()
    assert (day.searches, day.covered_seconds) == (3, 5401)
    assert day.coverage == pytest.approx(5401 / 86_400)


def test_repeats_within_and_across_pages(spark, tmp_path):
    one, two, other = json_item(1), json_item(2), {**json_item(2), "size": 1}
    rows = [
        page_row(DAY, "a", 1, page_body([one, two, one])),
        page_row(DAY, "a", 2, page_body([other, json_item(3)])),
        page_row(DAY, "a", 4, page_body([json_item(3)])),  # page 3 is missing, so this is not kept
        page_row(DAY, "b", 1, page_body([one])),
    ]
    got = landing.cross_page_repeats(spark, store(spark, rows, tmp_path)).collect()
    assert sorted((r.query, r.id, r.copies, r.pages, r.same_content) for r in got) == [
        ("a", 1, 2, [1, 1], True),
        ("a", 2, 2, [1, 2], False),
    ]


def test_heavy_values_come_from_one_pass(spark):
    frame = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN NULL ELSE id END AS owner")
    found = heavy_hitters(frame, "owner", share=0.3, slack=0.02, k=101)
    assert "MapInPandas" not in found._jdf.queryExecution().toString()
    ((owner, rows),) = found.collect()
    assert owner == 7 and 970 <= rows <= 1000


def test_followup_searches_start_where_the_last_kept_page_ended(spark):
    def items(*times):
        return [{**json_item(i), "created_at": t and f"{DAY}T{t}" if t != "" else ""} for i, t in enumerate(times)]

    window = search("10:00:00", "12:00:00")
    rows = [
        # Capped after page 2: the latest time on that page counts, within the window and in UTC.
        page_row(DAY, f"{window} a", 1, page_body(items("11:59:00Z", "11:50:00Z"), total=1500)),
        page_row(DAY, f"{window} a", 2, page_body(items("11:20:00Z", "13:30:00+02:00", "12:00:01Z", None, "", "soon"), 1500)),
        page_row(DAY, f"{window} a", 3, '{"message": "made up"}', status=422),
        # All was returned: nothing to do.
        page_row(DAY, f"{window} b", 1, page_body(items("11:00:00Z"))),
        page_row(DAY, f"{window} b", 2, page_body([])),
        # Complete, but the total is over the cap.
        page_row(DAY, f"is:public {window} c", 1, page_body(items("12:00:00.7Z"), total=1001)),
        page_row(DAY, f"is:public {window} c", 2, page_body([])),
        # No page was kept, and the total is unknown.
        page_row(DAY, f"{window} d", 1, None, status=None),
        # The last kept page has no time to go by.
        page_row(DAY, f"{window} e", 1, page_body(items("09:59:59Z", None), total=1)),
        # There is no window to narrow.
        page_row(DAY, "f", 1, "<html>"),
    ]
    found = P.followup_searches(P.annotate(pages_frame(spark, rows)))
    got = {r.query[-1]: (r.end_outcome, r.items_kept, r.missing, r.next_end and f"{r.next_end:%H:%M:%S}", r.next_query)
           for r in found.collect()}
    assert got == {
        "a": ("capped", 8, 1492, "11:30:00", search("10:00:00", "11:30:00") + " a"),
        "c": ("empty", 1, 1000, "12:00:00", f"is:public {window} c"),
        "d": ("lost", 0, None, "12:00:00", f"{window} d"),
        "e": ("missing", 2, 0, "12:00:00", f"{window} e"),
        "f": ("invalid", 0, None, None, "f"),
    }
