"""Cleaning agrees with a brute-force version of its rules on random inputs,
and its audit accounts for every raw row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repoflux.operators import audit, cleaning

from .records import item, items_frame

OWNERS = [("ann", 1, "User"), ("bo", 2, "User"), ("acme", 3, "Organization"), None,
          ("nul", None, "User"), ("typ", 4, None)]


@st.composite
def raw_rows(draw):
    # Made-up records over two days with few ids, so repeats and ties are common.
    n = draw(st.integers(min_value=1, max_value=14))
    rows = []
    for seq in range(1, n + 1):
        day = draw(st.sampled_from([1, 2]))
        rid = draw(st.sampled_from([None, 1, 2, 3, 4]))
        owner = draw(st.sampled_from(OWNERS))
        size = draw(st.sampled_from([None, 100, 250, 900]))
        language = draw(st.sampled_from([None, "Go", "", "python"]))
        archived = draw(st.sampled_from([False, False, True, None]))
        created = draw(st.sampled_from(["noon", "noon", None, ""]))
        rows.append(item(seq, day, rid, owner, size=size, language=language,
                         archived=archived, created_at=created))
        if draw(st.booleans()) and draw(st.booleans()):
            rows.append(rows[-1])
    return rows


def brute_force(rows):
    """The six cleaning steps, one day at a time, in plain Python."""
    by_day = defaultdict(list)
    for r in rows:
        by_day[r[20]].append(r)
    out = {}
    for day, day_rows in by_day.items():
        passed = [r for r in sorted(day_rows, key=lambda r: r[21])
                  if r[13] is False and r[14] is False and r[15] is False]
        first = {}
        for r in passed:
            first.setdefault(r[0], r)
        kept = [r for key, r in first.items()
                if key is not None and r[3] is not None and r[18] is not None
                and r[18][1] is not None and r[18][2] is not None]
        sizes = defaultdict(list)
        for r in kept:
            if r[6] is not None:
                sizes[r[18][1]].append(float(r[6]))
        filled = []
        for r in kept:
            s = float(r[6]) if r[6] is not None else None
            if s is None and sizes[r[18][1]]:
                s = sum(sizes[r[18][1]]) / len(sizes[r[18][1]])
            filled.append((r, s))
        known = [s for _, s in filled if s is not None]
        day_mean = sum(known) / len(known) if known else None
        for r, s in filled:
            size = s if s is not None else day_mean
            created = None if r[3] == "" else dt.datetime.fromisoformat(r[3].replace("Z", "+00:00"))
            out[(day, r[0])] = (
                None if size is None else round(size, 6),
                "Unknown" if r[12] is None else r[12],
                None if created is None else created.replace(tzinfo=None),
                r[18][0],
            )
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows())
def test_clean_matches_brute_force(spark, rows):
    got = {
        (r["fetch_date"], r["id"]): (
            None if r["size"] is None else round(r["size"], 6),
            r["language"],
            r["created_at"],
            r["user"],
        )
        for r in cleaning.clean_items(items_frame(spark, rows)).collect()
    }
    assert got == brute_force(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows())
def test_audit_accounts_for_every_row(spark, rows):
    df = items_frame(spark, rows)
    total = [r for r in audit.cleaning_audit(df).collect() if r["fetch_date"] is None][0]
    assert total["raw"] == len(rows)
    assert total["raw"] == (total["removed_flags"] + total["duplicates"]
                            + total["null_keys"] + total["final"])
    assert total["final"] == cleaning.clean_items(df).count()
