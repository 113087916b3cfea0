"""A current-state table: one row per repository, merged from new records.

Choosing the current row is a maximum over candidates, which is associative
and idempotent: merging new rows into the stored state gives the same table
as choosing over all rows ever seen, and merging the same rows again changes
nothing. The choice is one partial-then-final aggregate by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflux.sources.schemas import STORED_COLUMNS
from repoflux.sources.store import read_table, seed_table, table_exists

CURRENT_COLUMNS = STORED_COLUMNS + ["source"]

# Columns that settle the remaining ties, each smallest first, NULL first.
TIE_BREAK = [
    "user_id",
    "name",
    "watchers",
    "watchers_count",
    "size",
    "score",
    "language",
    "description",
    "created_at",
    "updated_at",
    "pushed_at",
    "user",
    "user_type",
]


def choose_current(candidates: DataFrame) -> DataFrame:
    """One row per id: the latest ``fetch_date``; then a 'bulk' row before a
    'stored' one; then most stars, then most forks (NULL below any number).
    Remaining ties are settled column by column (``TIE_BREAK``), so reruns agree.
    """
    priority = F.struct(
        -F.datediff(F.col("fetch_date"), F.lit("1970-01-01")),
        (F.col("source") != F.lit("bulk")),
        F.col("stargazers_count").isNull(),
        -F.col("stargazers_count"),
        F.col("forks").isNull(),
        -F.col("forks"),
        *[F.col(c) for c in TIE_BREAK],
    )
    row = F.struct(*[F.col(c) for c in CURRENT_COLUMNS])
    chosen = candidates.groupBy("id").agg(F.min_by(row, priority).alias("_row"))
    return chosen.select(*[F.col(f"_row.{c}").alias(c) for c in CURRENT_COLUMNS])


def merge_current(spark: SparkSession, path: str, updates: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` (clean rows with a ``source``) into the current-state
    table at ``path``, creating it from ``seed`` the first time."""
    if table_exists(spark, path):
        state = read_table(spark, path).select(*CURRENT_COLUMNS)
    elif seed is not None:
        state = seed.select(*CURRENT_COLUMNS)
    else:
        state = updates.limit(0).select(*CURRENT_COLUMNS)
    merged = choose_current(state.unionByName(updates.select(*CURRENT_COLUMNS)))
    seed_table(merged, path, partition_by=None)
    return read_table(spark, path).select(*CURRENT_COLUMNS)
