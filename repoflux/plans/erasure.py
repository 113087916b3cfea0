"""Deletion requests: rewrite all tables that name owners without one account's records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repoflux.operators import erasure
from repoflux.session import python_batches
from repoflux.sources.tables import table_path

log = logging.getLogger(__name__)

FLAT_TABLES = {"repositories": ("user_id", "user"), "repo_items": ("owner.id", "owner.login")}
PAGE_TABLES = ("search_pages", "closing_pages")
#: Response texts, up to a hundred records each, that one Python task holds while it edits them.
TEXTS_AT_ONCE = 100


def _account_logins(tables: dict[str, DataFrame], account: int) -> list[str]:
    """The logins that occur with the account's id anywhere: one account's few names."""
    found = [erasure.page_logins(tables[name], account) for name in PAGE_TABLES]
    for name, (owner_id, login) in FLAT_TABLES.items():
        rows = tables[name]
        found.append(rows.where(F.col(owner_id) == account).select(_column(rows, login).alias("login")))
    names = found[0]
    for more in found[1:]:
        names = names.union(more)
    return [r["login"] for r in names.where("login IS NOT NULL").distinct().collect()]


def _column(rows: DataFrame, name: str):
    # A bare "user" that is not found would silently mean the current user.
    return rows[name] if "." not in name else F.col(name)


def erase_account(spark: SparkSession, root: str, target: str, account: int) -> DataFrame:
    """Write the tables under ``root`` anew under ``target`` without the account's records.

    Every table is read once to find the account's logins and once to be written; the
    second pass also counts. Returns one row per table: records erased and kept.
    """
    tables = {
        name: spark.read.parquet(table_path(root, name)) for name in (*FLAT_TABLES, *PAGE_TABLES)
    }
    logins = _account_logins(tables, account)
    counts = []
    for name, rows in tables.items():
        counted = Observation(f"erase {name}")
        if name in FLAT_TABLES:
            owner_id, login = (_column(rows, column) for column in FLAT_TABLES[name])
            marked = rows.withColumn("_gone", erasure.owned_by(owner_id, login, account, logins))
            gone, records = F.count_if("_gone"), F.count("*")
            left = marked.observe(counted, gone.alias("gone"), records.alias("records")).where("NOT _gone").drop("_gone")
        else:
            marked = erasure.mark_page_records(rows, account, logins)
            gone, records = F.sum(F.size("gone")), F.sum("records")
            left = erasure.erase_from_pages(marked.observe(counted, gone.alias("gone"), records.alias("records")))
        with python_batches(spark, TEXTS_AT_ONCE):
            left.write.parquet(table_path(target, name))
        erased, total = (counted.get[key] or 0 for key in ("gone", "records"))
        log.info("%s: erased %d of %d records", name, erased, total)
        counts.append((name, erased, total - erased))
    return spark.createDataFrame(counts, "table_name string, erased bigint, kept bigint")
