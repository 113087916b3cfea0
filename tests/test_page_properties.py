"""The page rules agree with a brute-force version on random landings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repoflux.operators import pages as P

from .records import json_item, page_body, page_row, pages_frame

DAY = "2025-03-01"
# Made-up response kinds: (status, body builder, outcome, items).
KINDS = {
    "ok": (200, lambda i: page_body([json_item(i, DAY), json_item(i + 1, DAY)], total=40), "ok", 2),
    "empty": (200, lambda i: page_body([], total=40), "empty", 0),
    "null_items": (200, lambda i: '{"total_count": 40, "items": null}', "empty", 0),
    "invalid": (200, lambda i: '{"message": "x"}', "invalid", 0),
    "html": (200, lambda i: "<html>", "invalid", 0),
    "lost": (None, lambda i: None, "lost", 0),
    "capped": (422, lambda i: '{"message": "cap"}', "capped", 0),
    "error": (500, lambda i: '{"message": "boom"}', "http_error", 0),
}


@st.composite
def landings(draw):
    rows, truth = [], {}
    for s in range(draw(st.integers(min_value=1, max_value=3))):
        query = f"created:{DAY}T0{s}:00:00Z..{DAY}T0{s}:59:59Z"
        counted = {}
        for page in draw(st.lists(st.integers(1, 5), min_size=1, max_size=5, unique=True)):
            attempts = draw(st.integers(1, 2))
            for attempt in range(1, attempts + 1):
                kind = draw(st.sampled_from(sorted(KINDS)))
                status, body, outcome, n = KINDS[kind]
                row = page_row(DAY, query, page, body(100 * page + 10 * s), status=status,
                               attempt=attempt, minute=page * 3 + attempt)
                rows.append(row)
                if draw(st.booleans()) and draw(st.booleans()):
                    rows.append(row)
                counted[page] = (outcome, n)
        truth[query] = counted
    return rows, truth


def brute_force(truth):
    audit = {}
    for query, counted in truth.items():
        k = 1
        while k in counted and counted[k][0] == "ok":
            k += 1
        kept = [p for p in range(1, k)]
        end = counted[k][0] if k in counted else "missing"
        audit[query] = (len(kept), sum(counted[p][1] for p in kept), end)
    return audit


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=landings())
def test_fetch_audit_matches_brute_force(spark, data):
    rows, truth = data
    got = {
        r["query"]: (r["pages_kept"], r["items_kept"], r["end_outcome"])
        for r in P.fetch_audit(P.annotate(pages_frame(spark, rows))).collect()
    }
    assert got == brute_force(truth)
