"""Wide rows and totals that dashboards read without joining or adding up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflux.operators.stars import latest_snapshots
from repoflux.sources.store import materialize

DESCRIBING = ["name", "created_at", "language", "user", "user_type", "user_id"]
DIMENSIONS = ["month", "user_type", "language"]


def repository_profiles(repos: DataFrame, snapshots: DataFrame, contents: DataFrame) -> DataFrame:
    """One row per repository: stored state, newest star count, contents and owner.

    The state is that of the latest collection day; ties go to the most stars, the most
    forks, then the smallest describing columns. A snapshot beats a count stored on the
    same day. The states are kept before owners are counted, so ``repos`` is read once.
    """
    describing = F.struct(*(repos[name] for name in DESCRIBING))
    # Smallest first; NULL stars and forks lie below any number.
    order = F.struct(
        -F.unix_date("fetch_date"),
        F.col("stargazers_count").isNull(),
        -F.col("stargazers_count"),
        F.col("forks").isNull(),
        -F.col("forks"),
        describing,
    )
    count = F.struct("fetch_date", "stargazers_count")
    states = materialize(
        repos.groupBy("id")
        .agg(
            F.min_by(describing, order).alias("state"),
            F.max(F.when(F.col("stargazers_count").isNotNull(), count)).alias("stored"),
        )
        .select("id", "state.*", "stored")
    )
    owners = states.groupBy("user_id").agg(F.count("*").alias("owner_repos"))
    held = contents.select(
        "id", "files", F.when(F.col("root_entries").isNotNull(), F.size("root_entries")).cast("long").alias("entries")
    )
    joined = (
        states.join(latest_snapshots(snapshots), "id", "left").join(held, "id", "left").join(owners, "user_id", "left")
    )
    stored_on = F.col("stored.fetch_date")
    by_snapshot = F.col("snapshot_date").isNotNull() & (
        stored_on.isNull() | (F.col("snapshot_date") >= stored_on)
    )
    return joined.select(
        "id",
        *(joined[name] for name in DESCRIBING),
        F.when(by_snapshot, F.col("snapshot_stars")).otherwise(F.col("stored.stargazers_count")).alias("stars"),
        F.when(by_snapshot, F.col("snapshot_date")).otherwise(stored_on).alias("stars_on"),
        "files",
        "entries",
        "owner_repos",
    )


def monthly_root_entries(repos: DataFrame, contents: DataFrame) -> DataFrame:
    """Share of each month's new repositories that hold a file or folder of a given name.

    A repository stored several times counts once a month. Those whose root was never
    listed are left out; those with an empty root count in the month's total.
    """
    month = F.trunc("created_at", "month").alias("month")
    # Partitioned by id alone, the rows need no second shuffle for the join.
    created = repos.select("id", month).repartition("id").distinct()
    roots = contents.where(F.col("root_entries").isNotNull()).select(
        "id", F.array_distinct(F.array_compact("root_entries")).alias("names")
    )
    # The NULL that every repository gets besides its names counts the month's repositories.
    named = created.join(roots, "id").select(
        "month", F.explode(F.array_append("names", F.lit(None))).alias("entry")
    )
    counts = materialize(named.groupBy("month", "entry").agg(F.count("*").alias("repos")))
    totals = counts.where("entry IS NULL").select("month", F.col("repos").alias("total"))
    # One row per month.
    return (
        counts.where("entry IS NOT NULL")
        .join(F.broadcast(totals), "month")
        .select("month", "entry", "repos", (F.col("repos") / F.col("total")).alias("share"))
    )


def _distinct_on_every_level(rows: DataFrame, counted: str, name: str) -> DataFrame:
    """Distinct values of ``counted`` for each combination of dimensions and each subtotal.

    Equal rows go first, so that a value in very many rows is no heavier than its
    combinations. Then all rows of a value lie in one partition, where it is brought to
    every level and counted once there: the eightfold rows are never shuffled.
    """
    once = rows.select(counted, *DIMENSIONS).distinct().repartition(counted)
    levels = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))).alias("level")
    kept = [
        F.when(F.col("level").bitwiseAND(1 << bit) == 0, F.col(dimension)).alias(dimension)
        for bit, dimension in enumerate(DIMENSIONS)
    ]
    on_levels = once.select("*", levels).select(counted, "level", *kept).distinct()
    return on_levels.groupBy("level", *DIMENSIONS).agg(F.count(counted).alias(name))


def creation_totals(repos: DataFrame) -> DataFrame:
    """Distinct repositories and creators by month, owner type and language.

    Holds every subtotal up to the grand total; a column that is summed over is NULL.
    """
    rows = repos.withColumn("month", F.trunc("created_at", "month"))
    counted = {"repos": "id", "creators": "user_id"}
    parts = [_distinct_on_every_level(rows, column, name) for name, column in counted.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (
        together.groupBy("level", *DIMENSIONS)
        .agg(*(F.max(name).alias(name) for name in counted))
        .select(*DIMENSIONS, *counted)
    )
