"""Star counts, profiles, series, root entries and totals on made-up rows."""

from __future__ import annotations

import datetime as dt

from repoflux.jobs import profiles as jobs
from repoflux.operators import profiles, stars
from repoflux.operators.cleaning import clean_items
from repoflux.sources import store
from repoflux.sources.schemas import STORED_COLUMNS

from .records import ANN, BO, item, items_frame

SNAPSHOTS = "id long, snapshot_date date, stargazers_count long"
CONTENTS = "id long, files long, root_entries array<string>"


def january(day):
    return dt.date(2025, 1, day)


def stored(spark, *items):
    return clean_items(items_frame(spark, list(items))).select(*STORED_COLUMNS)


def test_only_later_snapshots_renew_stored_stars(spark, tmp_path):
    rows = stored(spark, item(1, 6, 1, ANN), item(2, 6, 2, ANN), item(3, 6, 3, BO), item(4, 20, 1, ANN))
    rows.union(rows.where("id = 2")).write.parquet(f"{tmp_path}/repositories.parquet")
    counts = [
        (1, january(13), 0),  # lower than before, and older than the second row of id 1
        (1, january(20), None),
        (2, january(13), 70),
        (2, january(13), 70),
        (3, january(6), 80),  # the day on which id 3 was stored
        (9, january(13), 90),  # not stored
    ]
    spark.createDataFrame(counts, SNAPSHOTS).write.parquet(f"{tmp_path}/star_snapshots.parquet")
    before = {(r.id, r.fetch_date): r for r in rows.collect()}
    out = f"{tmp_path}/out"
    first = jobs.refresh_star_counts(spark, str(tmp_path), out).collect()
    renewed = {(1, january(6)): 0, (2, january(6)): 70}
    assert sorted((r.id, r.fetch_date) for r in first) == sorted([*before, (2, january(6))])
    for row in first:
        key = row.id, row.fetch_date
        expected = before[key].asDict()
        if key in renewed:
            expected |= dict.fromkeys(stars.STAR_COLUMNS, renewed[key])
        assert row.asDict() == expected
    again = jobs.refresh_star_counts(spark, str(tmp_path), out).collect()
    assert sorted(again, key=str) == sorted(first, key=str)
    top = store.read_table(spark, f"{out}/metrics/top_creators")
    assert top.count() == 2


def test_a_profile_has_the_newest_known_count(spark):
    repos = stored(spark, item(1, 6, 1, ANN), item(2, 13, 1, ANN), item(3, 13, 2, ANN), item(4, 13, 3, BO))
    repos = repos.selectExpr(
        *(c for c in STORED_COLUMNS if c != "stargazers_count"),
        "CASE WHEN id != 3 THEN 10 * day(fetch_date) END AS stargazers_count",
    )
    snapshots = [(1, january(13), 7), (2, january(6), 8)]
    contents = [(1, 5, []), (2, None, None)]
    found = profiles.repository_profiles(
        repos, spark.createDataFrame(snapshots, SNAPSHOTS), spark.createDataFrame(contents, CONTENTS)
    )
    assert sorted((r.id, r.stars, r.stars_on, r.files, r.entries, r.owner_repos) for r in found.collect()) == [
        (1, 7, january(13), 5, 0, 2),
        (2, 130, january(13), None, None, 2),
        (3, None, None, None, None, 1),
    ]


def test_missed_weeks_lie_on_a_line_between_known_days(spark):
    rows = [
        (1, january(6), 10),
        (1, january(6), 10),
        (1, january(13), None),
        (1, january(22), 26),  # a Wednesday
        (1, january(27), 31),
        (2, january(8), 5),  # no Monday between its first and last day
        (3, january(6), None),
    ]
    weeks = stars.complete_weeks(spark.createDataFrame(rows, SNAPSHOTS)).collect()
    assert sorted(map(tuple, weeks)) == [
        (1, january(6), 10.0, False),
        (1, january(13), 17.0, True),
        (1, january(20), 24.0, True),
        (1, january(27), 31.0, False),
    ]


def test_root_entries_are_shares_of_repositories_with_a_listed_root(spark):
    repos = stored(spark, item(1, 1, 1, ANN), item(2, 2, 1, ANN), *(item(n, 1, n, ANN) for n in (3, 4, 5)))
    month = repos.first().created_at.date().replace(day=1)
    contents = [(1, 1, ["a", "a", None]), (3, 1, ["A", "a"]), (4, 1, []), (5, 1, None)]
    found = profiles.monthly_root_entries(repos, spark.createDataFrame(contents, CONTENTS)).collect()
    assert sorted(map(tuple, found)) == [(month, "A", 1, 1 / 3), (month, "a", 2, 2 / 3)]


def test_totals_count_repeated_rows_once_on_every_level(spark):
    repos = stored(spark, item(1, 1, 1, ANN, language="Go"), item(2, 2, 1, ANN, language="C"), item(3, 1, 2, BO, language="Go"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in profiles.creation_totals(repos).collect()}
    assert found[None, None, None] == (2, 2)
    assert found[None, None, "Go"] == (2, 2)
    assert found[None, None, "C"] == (1, 1)
    assert profiles.creation_totals(repos.limit(0)).count() == 0
