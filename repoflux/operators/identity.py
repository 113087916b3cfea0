"""Owner identity resolution: connected components of (owner id, login) pairs.

Two pairs are linked when they share an owner id or a login. Each owner id
starts labelled with itself; every round gives each login the smallest label
of its ids and then each id the smallest label of its logins, until no label
changes. The label is then the smallest owner id of the component. Each
round is two partial aggregates and two joins; the loop runs as many rounds
as the longest chain of renames needs, and every round's labels are
checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflux.sources.store import materialize


def label_components(pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, login), distinct and non-NULL, to one row per
    owner id with ``cluster``, the smallest owner id of its component."""
    pairs = materialize(pairs.select("user_id", "login").distinct())
    labels = materialize(pairs.select("user_id", F.col("user_id").alias("cluster")).distinct())
    while True:
        by_login = (
            pairs.join(labels, "user_id")
            .groupBy("login")
            .agg(F.min("cluster").alias("cluster"))
        )
        new = materialize(
            pairs.join(by_login, "login")
            .groupBy("user_id")
            .agg(F.min("cluster").alias("cluster"))
        )
        moved = new.join(labels.withColumnRenamed("cluster", "_old"), "user_id").where(
            F.col("cluster") < F.col("_old")
        )
        labels = new
        if moved.isEmpty():
            return labels


def owner_identity_components(pairs: DataFrame) -> DataFrame:
    """One row per distinct pair with its cluster and the cluster's number
    of distinct owner ids."""
    pairs = pairs.select("user_id", "login").distinct()
    labels = label_components(pairs)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return pairs.join(labels, "user_id").join(sizes, "cluster").select(
        "user_id", "login", "cluster", "cluster_size"
    )
