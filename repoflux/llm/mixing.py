"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repoflux.llm.ordering import number_rows

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn. They share
    ``total_share`` of all sizes by weight. A target stops at ``max_copies`` times its
    source's size and the excess goes to the others by weight. With sources ordered by
    where they would stop, the level (size per weight) that uses everything up is the
    highest one reached when the first k sources are full, over all k.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.select(
        "source",
        "source_size",
        F.get(F.array(*map(F.lit, weights)), F.pmod(position, F.lit(len(weights)))).alias("weight"),
        (F.col("source_size") * max_copies).cast("double").alias("cap"),
    )
    everything = Window.partitionBy()
    fuller = Window.orderBy(
        F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, -1)
    left_over = F.sum("source_size").over(everything) * total_share - F.coalesce(
        F.sum("cap").over(fuller), F.lit(0.0)
    )
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    return (
        weighted.withColumn("level", left_over / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many copies of each row the mix takes, so that sources meet their targets.

    Every document of a source expects target / source_size copies. These are summed
    along the source, one random offset is added, and a document is taken once for
    each whole number its sum crosses. Documents are lined up by size, so documents
    of all lengths are taken at the same rate and the words taken differ from the
    target by no more than the longest document. Returns doc_id, size (words),
    source, source_size, target and copies. A null text has size 0; a null source is
    a source; reruns with the same seed agree.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^ \t\n\x0B\f\r]+"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        words.cast("long").alias("size"),
    )
    lined_up = number_rows(
        rows,
        F.col("source").asc_nulls_last(),
        F.col("size"),
        F.xxhash64("doc_id", F.lit(seed)),
        F.col("doc_id"),
    )
    sources = lined_up.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("row_number").alias("first_row")
    )
    targets = source_targets(sources.select("source", "source_size"), weights, total_share, max_copies)
    plan = sources.select("source", "first_row").alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))
    ).select("s.source", "first_row", "source_size", "target")
    return with_copies(lined_up, plan, seed)


def with_copies(lined_up: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Count the whole numbers that each document's running sum crosses."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "plan.source"), F.lit(1 << 30)) / (1 << 30)
    before = F.col("row_number") - F.col("first_row")

    def crossed(documents: Column) -> Column:
        return F.floor(offset + rate * documents)

    return (
        lined_up.alias("docs")
        .join(plan.alias("plan"), F.col("docs.source").eqNullSafe(F.col("plan.source")))
        .select(
            "doc_id",
            "size",
            "docs.source",
            "source_size",
            "target",
            (crossed(before + 1) - crossed(before)).cast("int").alias("copies"),
        )
    )
