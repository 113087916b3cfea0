"""Cleaning of raw repository records into the flat ``repositories`` rows.

Raw records are cleaned one batch at a time; a batch is a collection day by
default (``batch_cols=("fetch_date",)``) or the whole input
(``batch_cols=()``). The steps run in a fixed order, and the order matters:

1. drop records whose ``archived``, ``disabled`` or ``is_template`` is not
   exactly false (a NULL flag drops the record);
2. keep the first record of each id in the batch, by arrival order;
3. drop records without id, creation time, owner id or owner type;
4. fill a missing size with the owner's mean size in the batch, then what
   is still missing with the batch's mean of the sizes after that fill;
5. fill a missing language with 'Unknown';
6. parse the three timestamps; '' becomes NULL, malformed text fails.

Because step 2 runs before step 3, an id whose first record lacks a key is
lost even when a later copy is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repoflux.functions.columns import parse_instant
from repoflux.sources.schemas import CLEAN_COLUMNS

FLAG_COLUMNS = ("archived", "disabled", "is_template")
KEY_COLUMNS = ("id", "created_at", "user_id", "user_type")
TIMESTAMP_COLUMNS = ("created_at", "updated_at", "pushed_at")
UNKNOWN_LANGUAGE = "Unknown"

_BATCH = "_batch"


def flags_pass() -> Column:
    """True only when all three status flags are exactly false."""
    cond = None
    for name in FLAG_COLUMNS:
        term = F.col(name) == F.lit(False)
        cond = term if cond is None else cond & term
    return F.coalesce(cond, F.lit(False))


def drop_inactive(items: DataFrame) -> DataFrame:
    """Step 1: keep records that are not archived, disabled or templates."""
    return items.where(flags_pass())


def flatten_owner(items: DataFrame) -> DataFrame:
    """Owner login, type and id as ``user``, ``user_type`` and ``user_id``."""
    return items.withColumns(
        {
            "user": F.col("owner.login"),
            "user_type": F.col("owner.type"),
            "user_id": F.col("owner.id"),
        }
    )


def select_existing(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Project the listed columns in list order, skipping absent ones."""
    present = set(df.columns)
    return df.select(*[c for c in keep if c in present])


def dedupe_first(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    batch_cols: Sequence[str] = ("fetch_date",),
) -> DataFrame:
    """Step 2: keep the first row of each key within each batch.

    A NULL key is one value, as in a group-by. Written as ``row_number() = 1``
    so that Spark applies a partial group limit before the shuffle: at most
    one row per key leaves each map task, however often a key repeats.
    """
    w = Window.partitionBy(*batch_cols, *keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def drop_null_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Step 3: drop rows with a NULL in any key column."""
    return df.na.drop(subset=list(keys))


def _with_batch(df: DataFrame, batch_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if batch_cols:
        return df, list(batch_cols)
    return df.withColumn(_BATCH, F.lit(0)), [_BATCH]


# Batch columns whose per-batch tables have one row per calendar day at most.
CALENDAR_BATCHES = {"fetch_date", _BATCH}


def per_batch(table: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Broadcast a table with one row per batch when batches are calendar
    days (or the whole input), a size bounded by the calendar; for any other
    batching leave the join strategy to adaptive execution, which broadcasts
    only what it measures to be small."""
    return F.broadcast(table) if set(batch) <= CALENDAR_BATCHES else table


def impute_sizes(
    df: DataFrame,
    batch_cols: Sequence[str] = ("fetch_date",),
    group_cols: Sequence[str] = ("user_id",),
    track: bool = False,
) -> DataFrame:
    """Step 4: fill NULL sizes from the owner's mean, then the batch's mean.

    Equivalent to :func:`impute_group_mean` followed by
    :func:`impute_batch_mean` on ``size`` (the batch mean is taken over the
    sizes after the owner fill, so imputed values count), fused so that the
    rows are deduplicated and scanned once. Both means come from one partial aggregate per
    (batch, owner); only the rows with a NULL size are joined to it, and the
    per-batch means (one row per batch) are broadcast. Rows with a size never
    move. With ``track`` a ``size_source`` column tells 'owner', 'day' or
    NULL for rows that were not filled or stay NULL.
    """
    df, batch = _with_batch(df, batch_cols)
    df = df.withColumn("size", F.col("size").cast("double"))
    keyed = None
    for g in group_cols:
        term = F.col(g).isNotNull()
        keyed = term if keyed is None else keyed & term

    owners = df.groupBy(*batch, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("size").alias("_k"),
        F.sum("size").alias("_s"),
        F.avg("size").alias("_owner_mean"),
    )
    # After the owner fill an owner with any known size has all n rows filled
    # (sum s + (n - k) * mean); rows without an owner key keep their k values.
    filled_sum = F.when(keyed, F.col("_s") + (F.col("_n") - F.col("_k")) * F.col("_owner_mean"))
    filled_n = F.when(keyed, F.col("_n")).otherwise(F.col("_k"))
    days = (
        owners.where(F.col("_k") > 0)
        .groupBy(*batch)
        .agg(
            F.sum(F.coalesce(filled_sum, F.col("_s"))).alias("_ds"),
            F.sum(filled_n).alias("_dn"),
        )
        .select(*batch, F.when(F.col("_dn") > 0, F.col("_ds") / F.col("_dn")).alias("_day_mean"))
    )

    present = df.where(F.col("size").isNotNull())
    missing = (
        df.where(F.col("size").isNull())
        .join(owners.select(*batch, *group_cols, "_owner_mean"), [*batch, *group_cols], "left")
        .join(per_batch(days, batch), batch, "left")
    )
    source = (
        F.when(F.col("_owner_mean").isNotNull(), F.lit("owner"))
        .when(F.col("_day_mean").isNotNull(), F.lit("day"))
    )
    missing = missing.withColumns(
        {
            "size_source": source,
            "size": F.coalesce(F.col("_owner_mean"), F.col("_day_mean")),
        }
    ).drop("_owner_mean", "_day_mean")
    present = present.withColumn("size_source", F.lit(None).cast("string"))
    out = present.unionByName(missing)
    if not track:
        out = out.drop("size_source")
    if not batch_cols:
        out = out.drop(_BATCH)
    return out


def impute_group_mean(
    df: DataFrame,
    col: str,
    group_cols: Sequence[str],
    batch_cols: Sequence[str] = ("fetch_date",),
) -> DataFrame:
    """Fill NULLs of ``col`` with the mean of its non-NULL values in the same
    group and batch (a whole-group mean, not a running one). The group means
    are one partial aggregate joined back to the rows that need them."""
    df, batch = _with_batch(df, batch_cols)
    keys = [*batch, *group_cols]
    means = df.groupBy(*keys).agg(F.avg(col).alias("_group_mean"))
    missing = df.where(F.col(col).isNull()).join(means, keys, "left")
    filled = missing.withColumn(col, F.col("_group_mean").cast(df.schema[col].dataType)).drop(
        "_group_mean"
    )
    out = df.where(F.col(col).isNotNull()).unionByName(filled)
    return out if batch_cols else out.drop(_BATCH)


def impute_batch_mean(
    df: DataFrame, col: str, batch_cols: Sequence[str] = ("fetch_date",)
) -> DataFrame:
    """Fill NULLs of ``col`` with the mean of its non-NULL values in the
    batch. The per-batch means have one row per batch and are broadcast."""
    df, batch = _with_batch(df, batch_cols)
    means = df.groupBy(*batch).agg(F.avg(col).alias("_batch_mean"))
    out = df.join(per_batch(means, batch), batch, "left").withColumn(
        col, F.coalesce(F.col(col), F.col("_batch_mean").cast(df.schema[col].dataType))
    ).drop("_batch_mean")
    return out if batch_cols else out.drop(_BATCH)


def fill_language(df: DataFrame, value: str = UNKNOWN_LANGUAGE) -> DataFrame:
    """Step 5: a NULL language becomes ``value``; '' and other text stay."""
    return df.na.fill({"language": value})


def parse_timestamps(df: DataFrame, cols: Sequence[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Step 6: ISO-8601 text to UTC instants; malformed text fails the job."""
    return df.withColumns({c: parse_instant(c, c) for c in cols if c in df.columns})


def prepare_candidates(
    items: DataFrame,
    batch_cols: Sequence[str] = ("fetch_date",),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Steps 1 to 3: the rows that survive the flags, dedupe and key checks.

    Rows with a NULL id are removed before the dedupe: they can never survive
    step 3, and removing them does not change which row is first for any
    other id.
    """
    df = flatten_owner(drop_inactive(items))
    df = df.where(F.col("id").isNotNull())
    df = dedupe_first(df, ("id",), order, batch_cols)
    return drop_null_keys(df)


def finish_cleaning(survivors: DataFrame, batch_cols: Sequence[str] = ("fetch_date",)) -> DataFrame:
    """Steps 4 to 6 for the rows that survive the others: the clean columns plus fetch_date.

    Columns that a source never had are left out.
    """
    df = impute_sizes(survivors, batch_cols)
    df = fill_language(df)
    df = parse_timestamps(df)
    return select_existing(df, [*CLEAN_COLUMNS, "fetch_date"])


def clean_items(
    items: DataFrame,
    batch_cols: Sequence[str] = ("fetch_date",),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """All six steps: raw records to the sixteen clean columns plus fetch_date.

    One row per (batch, id). ``order`` gives arrival order within a batch
    (``seq`` for bulk exports; query, page and position for search results).
    """
    return finish_cleaning(prepare_candidates(items, batch_cols, order), batch_cols)


def tag_rejections(
    items: DataFrame,
    batch_cols: Sequence[str] = ("fetch_date",),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Every raw row with ``reason``: NULL for a survivor, else the first step
    that removed it: 'flag', 'duplicate' or 'null_key'.

    Ranking within (batch, id) decides duplicates. Rows with a NULL id are
    ranked only among their exact copies (same arrival position), and the
    batch's first NULL-id row is found with an aggregate, so a mass of NULL
    ids never lands in one task.
    """
    items, batch = _with_batch(items, batch_cols)
    items = items.withColumn("_ok", flags_pass())
    ok = F.col("_ok")
    id_null = F.col("id").isNull()
    position = F.struct(*[F.col(c) for c in order])
    # Flagged rows rank among themselves (the flag is part of the key), so
    # one window serves every row and the records are scanned once for it.
    w = Window.partitionBy(
        *batch, "_ok", "id", *[F.when(id_null, F.col(c)) for c in order]
    ).orderBy(*order)
    ranked = items.withColumn("_rank", F.row_number().over(w))
    first_null = (
        items.where(ok & id_null).groupBy(*batch).agg(F.min(position).alias("_first_null"))
    )
    ranked = ranked.join(per_batch(first_null, batch), batch, "left")
    is_first = (F.col("_rank") == 1) & (~id_null | (position == F.col("_first_null")))
    key_missing = (
        id_null
        | F.col("created_at").isNull()
        | F.col("owner.id").isNull()
        | F.col("owner.type").isNull()
    )
    out = ranked.withColumn(
        "reason",
        F.when(~ok, F.lit("flag"))
        .when(~is_first, F.lit("duplicate"))
        .when(key_missing, F.lit("null_key")),
    ).drop("_rank", "_first_null", "_ok")
    if not batch_cols:
        out = out.drop(_BATCH)
    return out
