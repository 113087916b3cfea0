"""Readers for the input tables and the stored tables.

Input tables live under one root folder as ``<root>/<name>.parquet``; stored
tables written by the jobs are Parquet folders, partitioned by ``fetch_date``
where they hold repositories.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux.session import prepare
from repoflux.sources import database, schemas, store

#: Buckets of a landing table.
LANDING_BUCKETS = 64

DECLARED = {
    "repo_items": schemas.REPO_ITEMS,
    "search_pages": schemas.SEARCH_PAGES,
    "repositories": schemas.REPOSITORIES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path for ``readStream`` that matches table ``name`` under ``root``
    whether it is a single Parquet file or a folder of part files (the file
    stream source needs a glob or a folder, not a single file name)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    prepare(spark)
    declared = schema or DECLARED.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(root, name))


def repo_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_items")


def search_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_pages")


def repositories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repositories")


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table folder written by the jobs."""
    prepare(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _register_landing(spark: SparkSession, path: str, buckets: int) -> str:
    """Name a landing folder in the catalog, which is where Spark keeps how it is bucketed."""
    name = f"landing_{hashlib.sha256(f'{path} {buckets}'.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.SEARCH_PAGES)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (query) SORTED BY (fetch_date) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name


def add_to_landing(pages: DataFrame, path: str, buckets: int = LANDING_BUCKETS) -> None:
    """Append landed search responses to a folder that is bucketed by search.

    All attempts of a search lie in one bucket, so the page rules, which compare them, can
    run where the rows are read. Choose ``buckets`` so that one fits a task when the table
    is full; it cannot be changed later.
    """
    spark = pages.sparkSession
    prepare(spark)
    name = _register_landing(spark, path, buckets)
    by_bucket = pages.select(*schemas.SEARCH_PAGES.fieldNames()).repartition(buckets, "query")
    by_bucket.write.insertInto(name)


def scan_pages(
    spark: SparkSession, path: str, start=None, end=None, buckets: int = LANDING_BUCKETS
) -> DataFrame:
    """The landed responses that :func:`add_to_landing` stored, for fetch days [start, end].

    The day filter skips row groups. Pass the rows to the page rules with
    ``by_query=True``: they then need no shuffle.
    """
    prepare(spark)
    pages = spark.table(_register_landing(spark, path, buckets))
    if start is not None:
        pages = pages.where(F.col("fetch_date") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        pages = pages.where(F.col("fetch_date") <= F.lit(dt.date.fromisoformat(str(end))))
    return pages


def scan_table(spark: SparkSession, source: str, table: str = "repositories", **jdbc) -> DataFrame:
    """The stored repositories from a table folder or, when ``source`` is a JDBC
    URL, from the database ``table``: several connections read ranges of its ids.

    Columns have their declared types and order. The database copy has no ``fetch_date``.
    """
    prepare(spark)
    if not source.startswith("jdbc:"):
        return store.read_table(spark, source, schemas.REPOSITORIES)
    rows = database.read_db_table(spark, source, table, jdbc or None, partition_column="id")
    declared = {field.name: field.dataType for field in schemas.REPOSITORIES}
    return rows.select(*(rows[c].cast(declared[c]).alias(c) for c in schemas.CLEAN_COLUMNS))
