"""Judge URLs by a list of rules, and by what the rules' verdicts have in common.

URLs that a rule decides are labelled examples. FP-growth finds combinations of URL parts
that go with blocking; those combinations then judge the URLs that no rule fits.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, its subdomains included, and the start of a path."""

    verdict: str
    site: str


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
_BLOCKED = "verdict block"


def _first_fit(rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        host, slash, path = rule.site.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(inside & F.col("path").startswith(slash + path), value(rule)).otherwise(found)
    return found


def _url_parts() -> Column:
    """Different parts of a URL, digits as 0 so that page numbers do not set it apart."""
    host = F.split("host", r"\.")
    path = F.array_remove(F.split(F.regexp_replace("path", "[0-9]+", "0"), "/"), "")
    return F.array_distinct(
        F.concat(
            F.transform(F.array_remove(host, ""), lambda part: F.concat(F.lit("host "), part)),
            F.transform(path, lambda part: F.concat(F.lit("path "), part)),
        )
    )


def _telling_parts(labelled: DataFrame, least: int) -> DataFrame:
    """One row with ``items``, a map from each part in ``least`` rows or more to its item.

    Rarer parts are in no combination that counts. Parts that stand in the same rows share
    an item, as a rule with one of them holds with any other: so a long path that many URLs
    have in common counts as one part, not as all combinations of its parts.
    """
    row = F.xxhash64("parts", "verdict")
    places = labelled.select(F.explode("parts").alias("part"), row.alias("row")).groupBy("part").agg(
        F.count("*").alias("n"),
        F.sum(F.col("row").bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftrightunsigned("row", 32)).alias("high"),
    )
    same_rows = places.where(F.col("n") >= least).groupBy("n", "low", "high")
    items = same_rows.agg(F.min("part").alias("item"), F.collect_list("part").alias("parts"))
    entries = items.select("item", F.explode("parts").alias("part"))
    return entries.agg(F.map_from_entries(F.collect_list(F.struct("part", "item"))).alias("items"))


def mine_block_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Combinations of parts (``needed``) that mostly belong to blocked URLs.

    ``labelled`` has ``parts`` and ``verdict``. Combinations seen in under ``min_support``
    of the rows, or blocked in under ``min_confidence`` of theirs, are left out. ``key``
    is the part under which a combination is looked up.
    """
    baskets = labelled.select(
        F.concat("parts", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items")
    )
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = rules.associationRules.where(F.col("consequent")[0] == _BLOCKED)
    return mined.select(
        F.sort_array("antecedent").alias("needed"), "confidence", "support"
    ).withColumn("key", F.element_at("needed", -1))


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule and verdict.

    The longest rule that fits decides; ``rule`` is null where none does. Then a URL is
    blocked if it has all parts of a mined combination, and allowed otherwise. All parts
    of a URL count, however long it is. A null
    URL, or one without ``://``, has an empty host and path and is allowed. With no
    URL that a rule decides, nothing is mined.
    """
    place = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    judged = (
        pages.select(
            F.col(id_col).alias("page_id"),
            F.translate(
                F.regexp_extract(url, place, 1), string.ascii_uppercase, string.ascii_lowercase
            ).alias("host"),
            F.regexp_extract(url, place, 2).alias("path"),
        )
        .withColumn("rule", _first_fit(rules, lambda r: F.lit(r.site)))
        .withColumn("verdict", _first_fit(rules, lambda r: F.lit(r.verdict)))
        .withColumn("parts", _url_parts())
    )
    decided = judged.where(F.col("rule").isNotNull())
    columns = ["page_id", "host", "path", "rule", "verdict"]
    n_decided = decided.count()
    if not n_decided:
        return judged.withColumn("verdict", F.lit("allow")).select(columns)
    telling = F.broadcast(_telling_parts(decided, ceil(min_support * n_decided)))
    items = F.transform("parts", lambda part: F.try_element_at("items", part))
    known = judged.crossJoin(telling).withColumn("parts", F.array_distinct(F.array_compact(items))).drop("items")
    mined = mine_block_rules(known.where(F.col("rule").isNotNull()), min_support, min_confidence)
    open_rows = known.where(F.col("rule").isNull()).withColumn("row", F.monotonically_increasing_id())
    looked_up = open_rows.withColumn("key", F.explode_outer("parts")).join(
        mined.select("key", "needed"), "key", "left"
    )
    fits = F.coalesce(F.size(F.array_except("needed", "parts")) == 0, F.lit(False))
    by_parts = (
        looked_up.groupBy("row", "page_id", "host", "path")
        .agg(F.bool_or(fits).alias("blocked"))
        .select(
            "page_id",
            "host",
            "path",
            F.lit(None).cast("string").alias("rule"),
            F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"),
        )
    )
    return decided.select(columns).unionByName(by_parts)
