"""Stored tables that are replaced by publishing a new version.

Rows are written once, as Parquet, to a new folder ``version=<number>`` below the
table. Then an entry of the table's log names every folder that makes up the table
from now on: that of the version or, if only some partitions were replaced, one
folder for each partition, old or new. An entry is one file, so it appears in one step,
and the latest one says it all. Readers open the folders named there and no others,
however often a table was replaced.

A write that fails leaves the table as it was, and a reader that opened the table
before a replacement keeps its rows. Old versions stay until they are cleaned up
outside this library. One job at a time may write a table.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux.session import checkpoint_root

log = logging.getLogger(__name__)

# Folders below the table; none for a table without rows.
_ENTRY = "folders array<string>"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _current_folders(spark: SparkSession, path: str) -> list[str] | None:
    """What the latest log entry names, or None for a plain Parquet folder."""
    try:
        entries = spark.read.schema(_ENTRY).parquet(f"{path}/_log").inputFiles()
    except AnalysisException:
        return None
    latest = max(entries, key=lambda file: int(re.search(r"/entry=(\d+)/", file)[1]), default=None)
    return spark.read.schema(_ENTRY).parquet(latest).first()[0] if latest else None


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable table is stored at ``path``."""
    if _current_folders(spark, path) is not None:
        return True
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException:
        return False
    return "version" not in columns  # else written, but never published


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The published rows of the table at ``path``; also reads a plain Parquet folder."""
    folders = _current_folders(spark, path)
    reader = spark.read.schema(schema) if schema else spark.read
    if folders is None:
        return reader.parquet(path)
    if not folders:  # all partitions were replaced by nothing
        return spark.createDataFrame([], schema) if schema else reader.parquet(path).drop("version").limit(0)
    rows = reader.option("basePath", path).parquet(*(f"{path}/{folder}" for folder in folders))
    return rows.select(*schema.fieldNames()) if schema else rows.drop("version")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if none exists."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if table_exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def by_partition(df: DataFrame, column: str | None) -> DataFrame:
    """Group rows by the output partition column before a partitioned write.

    The rebalance hint lets adaptive execution cluster each day's rows into
    few tasks (few files per folder) while still splitting a skewed day over
    several tasks, so one heavy day never lands in a single task.
    """
    return df.hint("rebalance", column) if column else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute all rows now into a reliable checkpoint and cut the lineage.

    The checkpoint lives under the cluster's checkpoint folder (see
    :func:`repoflux.session.checkpoint_root`), so it survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_version(df: DataFrame, path: str, partition_by: str | None) -> int:
    """Write ``df`` to a new version of the table, not yet read by anyone."""
    version = time.time_ns()
    writer = by_partition(df, partition_by).write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/version={version}")
    return version


def written(df: DataFrame, path: str, version: int) -> DataFrame:
    """The rows of one version, published or not."""
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/version={version}")


def _partition_folders(spark: SparkSession, path: str, folder: str) -> dict[str, str]:
    """The partitions below a folder of the table by name, ``column=value``.

    Taken from Spark's listing of the files; nothing is read.
    """
    files = spark.read.schema("version long").parquet(f"{path}/{folder}").inputFiles()
    below = {re.search(r"/(version=\d+)/([^/]+=[^/]+)/[^/]+$", unquote(file)) for file in files}
    return {found[2]: f"{found[1]}/{found[2]}" for found in below if found}


def publish(
    spark: SparkSession,
    path: str,
    version: int,
    partition_by: str | None = None,
    values: Iterable | None = None,
    one_by_one: bool = False,
) -> None:
    """Read the whole table, or the partitions ``values``, from ``version`` on.

    ``one_by_one`` publishes each partition with an entry of its own, in the order of
    ``values``. One job writes these entries, and each says all that holds after it, so a
    stop in between leaves every partition either old or new.
    """
    new = f"version={version}"
    states = []
    if values is None:
        states.append([new])
    else:
        current: dict[str, str] = {}
        for folder in _current_folders(spark, path) or []:
            if "/" in folder:
                current[folder.split("/")[1]] = folder
            else:
                current |= _partition_folders(spark, path, folder)
        found = _partition_folders(spark, path, new)
        for value in values:
            name = f"{partition_by}={_NULL_FOLDER if value is None else value}"
            current.pop(name, None)
            if name in found:
                current[name] = found[name]
            states.append(sorted(current.values()))
        if not one_by_one:
            states = [sorted(current.values())]
    now = time.time_ns()
    entries = [(now + i, folders) for i, folders in enumerate(states)]
    spark.createDataFrame(entries, f"entry long, {_ENTRY}").coalesce(1).write.mode("append").partitionBy(
        "entry"
    ).parquet(f"{path}/_log")


def replace_table(df: DataFrame, path: str, partition_by: str | None = "fetch_date") -> bool:
    """Replace the whole table at ``path`` with ``df``; skip when empty.

    Returns whether the table was replaced.
    """
    version = write_version(df, path, partition_by)
    if written(df, path, version).isEmpty():
        log.warning("no rows to store; %s left as it was", path)
        return False
    publish(df.sparkSession, path, version)
    return True


def replace_partitions(
    df: DataFrame, path: str, partition_by: str = "fetch_date", also: list | None = None
) -> bool:
    """Replace only the partitions of ``path`` that ``df`` has rows for, keeping
    every other partition as stored. Partitions listed in ``also`` are replaced
    even if ``df`` has no rows for them. Skip when there are none."""
    version = write_version(df, path, partition_by)
    # One value per partition of the new rows: bounded by the calendar.
    found = written(df, path, version).select(partition_by).distinct().collect()
    values = {r[0] for r in found} | set(also or ())
    if not values:
        log.warning("no rows to store; %s left as it was", path)
        return False
    publish(df.sparkSession, path, version, partition_by, values)
    return True


def seed_table(df: DataFrame, path: str, partition_by: str | None = "fetch_date") -> None:
    """Store ``df`` as the whole contents of a table, even if it is empty."""
    publish(df.sparkSession, path, write_version(df, path, partition_by))
