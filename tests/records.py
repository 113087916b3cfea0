"""Builders of small raw tables for tests. All values are made up."""

from __future__ import annotations

import datetime as dt
import json

from repoflux.sources import schemas

DAY = dt.date(2025, 1, 1)


def item(
    seq,
    day,
    id,
    owner,
    size=700,
    stars=1,
    forks=1,
    language="Go",
    archived=False,
    disabled=False,
    is_template=False,
    created_at="noon",
    pushed_at="noon",
    description="made-up repository",
):
    """One bulk record on day number ``day`` (1 = 2025-01-01)."""
    fetch = DAY + dt.timedelta(days=day - 1)
    noon = f"{fetch.isoformat()}T12:00:00Z"
    created = noon if created_at == "noon" else created_at
    pushed = noon if pushed_at == "noon" else pushed_at
    return (
        id,
        f"repo-{seq}",
        description,
        created,
        noon,
        pushed,
        size,
        stars,
        stars,
        forks,
        stars,
        1.0,
        language,
        archived,
        disabled,
        is_template,
        False,
        True,
        None if owner is None else tuple(owner),
        ("mit",),
        fetch,
        seq,
    )


def items_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.REPO_ITEMS)


# The cleaning edge cases: (seq, day, id, owner, size, stars, forks, language, extra).
ANN = ("ann", 10, "User")
ACME = ("acme", 20, "Organization")
BO = ("bo", 30, "User")


def edge_case_rows():
    return [
        item(1, 1, 1, ANN, 1000, 5, 1, "Python"),
        item(2, 1, 2, ANN, 2000, 3, 2, None),
        item(3, 1, 3, ANN, None, 2, 2, "python"),
        item(4, 1, 4, ACME, 600, 10, 4, "Go"),
        item(5, 1, 5, BO, None, 1, 1, "Python"),
        item(6, 1, 1, ANN, 9000, 99, 1, "Python"),
        item(7, 1, 6, None, 700, 1, 1, "Go"),
        item(8, 1, 6, BO, 700, 1, 1, "Go"),
        item(9, 1, 7, BO, archived=True),
        item(10, 1, 8, BO, disabled=True),
        item(11, 1, 9, BO, is_template=True),
        item(12, 1, 10, BO, archived=None),
        item(13, 1, None, BO),
        item(14, 1, 11, BO, created_at=None),
        item(15, 1, 14, ("bo", 30, None)),
        item(16, 2, 12, ACME, 100, 1, 1, "Go", archived=True),
        item(17, 2, 12, ACME, 800, 4, 3, "Go"),
        item(18, 2, 4, ACME, 600, 10, 4, "Go", created_at="2025-01-01T12:00:00Z"),
        item(19, 3, 13, ("ann2", 10, "User"), None, None, 1, "", pushed_at=None),
        item(20, 4, 15, BO, archived=True),
    ]


def page_body(items, total=None):
    return json.dumps({"total_count": total if total is not None else len(items), "items": items})


def json_item(i, day="2025-02-01"):
    return {
        "id": i,
        "name": f"r{i}",
        "description": None,
        "created_at": f"{day}T10:00:00Z",
        "updated_at": f"{day}T11:00:00Z",
        "pushed_at": f"{day}T10:30:00Z",
        "size": 600 + i,
        "stargazers_count": 3,
        "watchers_count": 3,
        "forks": 1,
        "watchers": 3,
        "score": 1.0,
        "language": "Go",
        "archived": False,
        "disabled": False,
        "is_template": False,
        "private": False,
        "has_readme": True,
        "owner": {"login": f"o{i % 3}", "id": 500 + i % 3, "type": "User"},
        "license": {"key": "mit"},
    }


def page_row(day, query, page, body, status=200, attempt=1, minute=0):
    landed = dt.datetime(2026, 1, 2, 3, minute, 0)
    return (dt.date.fromisoformat(day), query, page, attempt, status, landed, body)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_PAGES)
