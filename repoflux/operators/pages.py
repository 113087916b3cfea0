"""Landed search responses: outcomes, counted attempts, kept pages, items.

A search (one ``query``) is paged from 1; each page may be landed several
times (``attempt``), and identical rows may be landed twice. The rules:

* only the highest attempt of each (query, page) counts;
* a counted page's outcome is 'lost' (no status), 'capped' (422),
  'http_error' (any other status of 400 or more), 'invalid' (the body is not
  a JSON object with an ``items`` key), 'empty' (``items`` NULL or []) or
  'ok';
* a search keeps pages 1 to k-1, where k is the first page number that is
  missing or not 'ok'; page k's outcome is how the search ended.

Bodies are decoded where they are read; the rest is computed after one shuffle by ``query``. A search holds at
most a few pages (the endpoint returns at most 1,000 items per search), so
the per-query groups stay small however large the landing table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux.functions.columns import try_instant, window_end, window_start
from repoflux.sources.schemas import ITEM, ITEM_FIELDS, PAGE_BODY

OUTCOMES = ("lost", "capped", "http_error", "invalid", "empty", "ok")
UNUSABLE = ("lost", "http_error", "invalid")
LANDED_COLUMNS = ["fetch_date", "query", "page", "attempt", "status", "landed_at", "body"]


def _text_fields(schema: T.DataType) -> set[str]:
    """Names of all text fields of a record, nested ones included."""
    names = set()
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            names |= _text_fields(field.dataType)
        elif isinstance(field.dataType, T.StringType):
            names.add(field.name)
    return names


def _hide_wrong_texts(body: Column) -> Column:
    """Rename the keys of text fields that hold something other than a text.

    ``from_json`` would turn a number or an object under such a key into text.
    """
    names = "|".join(sorted(_text_fields(ITEM)))
    return F.regexp_replace(body, rf'"({names})"(\s*:\s*[^"\sn])', '"_$1"$2')


def parse_pages(pages: DataFrame) -> DataFrame:
    """Decode each landed body once and add ``outcome``, ``total_count``,
    ``items`` and ``item_count``. No shuffle.

    A body is read as the only element of a list, so that text after its JSON
    object makes it invalid. Items of the wrong type become items without
    values; ``items`` that is not a list is a usable answer without items.
    """
    wrapped = F.concat(F.lit("["), _hide_wrong_texts(F.col("body")), F.lit("]"))
    decoded = pages.withColumn("_bodies", F.from_json(wrapped, T.ArrayType(PAGE_BODY)))
    parsed = F.when(F.size("_bodies") == 1, F.get("_bodies", F.lit(0)))
    decoded = decoded.withColumn("_parsed", parsed).drop("_bodies")

    # from_json reads a missing key, a null and a value of the wrong type alike
    # as NULL, so only bodies without a list of records are looked at again.
    raw = F.when(F.col("_parsed.items").isNull(), F.get_json_object("body", "$.items"))
    one_by_one = F.transform(
        F.from_json(F.when(raw.startswith("["), raw), T.ArrayType(T.StringType())),
        lambda item: F.from_json(_hide_wrong_texts(item), ITEM),
    )
    items = F.coalesce("_parsed.items", one_by_one)
    has_items_key = F.col("_parsed.items").isNotNull() | F.coalesce(
        F.array_contains(F.json_object_keys("body"), "items"), F.lit(False)
    )
    status = F.col("status")
    outcome = (
        F.when(status.isNull(), F.lit("lost"))
        .when(status == 422, F.lit("capped"))
        .when(status >= 400, F.lit("http_error"))
        .when(F.col("_parsed").isNull() | ~has_items_key, F.lit("invalid"))
        .when((F.size("_parsed.items") == 0) | (F.col("_parsed.items").isNull() & raw.isNull()), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    n_items = F.when(F.col("outcome") == "ok", F.greatest(F.size(items), F.lit(0))).otherwise(0)
    return (
        decoded.withColumn("outcome", outcome)
        .withColumns(
            {
                "total_count": F.col("_parsed.total_count"),
                "items": items,
                "item_count": n_items.cast("bigint"),
            }
        )
        .drop("_parsed")
    )


def count_attempts(parsed: DataFrame) -> DataFrame:
    """Add ``is_final`` (the attempt is its (query, page)'s highest, so it
    counts) and ``final_outcome`` (the outcome of that counted attempt)."""
    per_page = Window.partitionBy("query", "page")
    attempts = Window.partitionBy("query", "page").orderBy(F.desc("attempt"))
    ranked = parsed.withColumn("is_final", F.row_number().over(attempts) == 1)
    final_outcome = F.max(F.when(F.col("is_final"), F.col("outcome"))).over(per_page)
    return ranked.withColumn("final_outcome", final_outcome)


def take_page_prefix(counted: DataFrame) -> DataFrame:
    """Add ``kept`` (a counted 'ok' page with every page before it counted
    and 'ok') and ``end_page`` (k, the first page missing or not 'ok').

    Page p is kept when the running count of counted 'ok' pages up to p
    equals p, which also stops the prefix at a page that never landed.
    """
    running = (
        Window.partitionBy("query")
        .orderBy("page", F.desc("attempt"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ok_final = F.when(F.col("is_final") & (F.col("outcome") == "ok"), 1).otherwise(0)
    marked = counted.withColumn("_ok_run", F.sum(ok_final).over(running))
    kept = F.col("is_final") & (F.col("outcome") == "ok") & (F.col("_ok_run") == F.col("page"))
    marked = marked.withColumn("kept", kept)
    whole = Window.partitionBy("query")
    return marked.withColumn(
        "end_page", (F.sum(F.col("kept").cast("int")).over(whole) + 1).cast("int")
    ).drop("_ok_run")


def annotate(pages: DataFrame, by_query: bool = False) -> DataFrame:
    """One row per distinct landed attempt, decoded and classified, with
    ``is_final``, ``final_outcome``, ``kept`` and ``end_page``.

    Identical landed rows are kept once. Bodies are decoded first, so only
    the columns that a caller uses are shuffled. That happens once, by
    ``query``; every later window partitions by ``query`` (and page), so they
    all run on that one partitioning. With ``by_query`` the rows come from a table that
    is bucketed by ``query``, and stay where they are.
    """
    parsed = parse_pages(pages)
    searches = parsed if by_query else parsed.repartition("query")
    copies = Window.partitionBy("query", "page", "attempt").orderBy("landed_at")
    distinct = (
        searches.withColumn("_copy", F.row_number().over(copies))
        .where("_copy = 1")
        .drop("_copy")
    )
    return take_page_prefix(count_attempts(distinct))


def page_outcomes(annotated: DataFrame) -> DataFrame:
    """Every distinct landed attempt with its outcome."""
    return annotated.select(
        "fetch_date",
        "query",
        "page",
        "attempt",
        "outcome",
        "item_count",
        "total_count",
        "is_final",
    )


def explode_items(annotated: DataFrame, only_kept: bool = True) -> DataFrame:
    """One row per item of each kept page, in arrival order.

    ``position`` counts from 0 within the page. Item fields become columns,
    absent keys and wrong types reading as NULL; texts are untouched.
    """
    src = annotated.where("kept") if only_kept else annotated.where("is_final")
    exploded = src.select(
        "fetch_date", "query", "page", F.posexplode("items").alias("position", "item")
    )
    return exploded.select(
        "fetch_date",
        "query",
        "page",
        "position",
        *[F.col(f"item.{f.name}").alias(f.name) for f in ITEM_FIELDS],
    )


def landed_items(annotated: DataFrame) -> DataFrame:
    """Items of kept pages as flat typed rows."""
    items = explode_items(annotated)
    return items.select(
        "fetch_date",
        "query",
        "page",
        "position",
        "id",
        "name",
        "created_at",
        "size",
        "stargazers_count",
        "forks",
        "language",
        "archived",
        "disabled",
        "is_template",
        F.col("owner.login").alias("owner_login"),
        F.col("owner.id").alias("owner_id"),
        F.col("owner.type").alias("owner_type"),
    )


def fetch_audit(annotated: DataFrame, cap: int = 1000, more: Sequence[Column] = ()) -> DataFrame:
    """Per search: reported total, kept pages and items, how it ended, and
    whether the result cap lost items. Grouped on the query partitioning, so
    no further shuffle. ``more`` aggregates of each search's pages may follow.
    """
    at_end = F.col("is_final") & (F.col("page") == F.col("end_page"))
    audit = annotated.groupBy("fetch_date", "query").agg(
        F.max(F.when(F.col("is_final") & (F.col("page") == 1), F.col("total_count"))).alias(
            "total_count"
        ),
        F.count_if("kept").alias("pages_kept"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("item_count"))), F.lit(0))
        .cast("bigint")
        .alias("items_kept"),
        F.coalesce(F.max(F.when(at_end, F.col("outcome"))), F.lit("missing")).alias(
            "end_outcome"
        ),
        *more,
    )
    return audit.withColumn("over_cap", F.col("total_count") > F.lit(cap))


def followup_searches(annotated: DataFrame) -> DataFrame:
    """Searches still to run for what the result cap or an early end left out.

    Results come newest first, so what is missing is older than the last kept page. The
    new search ends at the latest creation time on that page, which it returns again:
    other repositories may have been created in the same second. Times count in whole
    seconds, and only if they lie in the old window; without any, the window stays whole.
    """
    start, end = F.unix_seconds(window_start("query")), F.unix_seconds(window_end("query"))

    def created(item: Column) -> Column:
        seconds = F.unix_seconds(try_instant(item["created_at"]))
        return F.when(seconds.between(start, end), seconds)

    on_last_page = F.col("kept") & (F.col("page") == F.col("end_page") - 1)
    latest = F.max(F.when(on_last_page, F.array_max(F.transform("items", created))))
    searches = fetch_audit(annotated, more=[latest.alias("_latest")])
    next_end = F.timestamp_seconds(F.coalesce("_latest", end))
    text = F.date_format("next_end", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    replaced = F.regexp_replace("query", F.lit(r"(?s)^(.*?created:[^\s]+?\.\.)[0-9T:+\-Z.]+"), F.concat(F.lit("$1"), text))
    return (
        searches.where(F.coalesce("over_cap", F.lit(False)) | (F.col("end_outcome") != "empty"))
        .withColumn("next_end", next_end)
        .select(
            "fetch_date",
            "query",
            "end_outcome",
            "items_kept",
            "total_count",
            F.when(
                F.col("total_count").isNotNull(),
                F.greatest(F.lit(0), F.col("total_count") - F.col("items_kept")),
            ).alias("missing"),
            "next_end",
            F.coalesce(replaced, "query").alias("next_query"),
        )
    )


def http_error_endings(annotated: DataFrame) -> DataFrame:
    """Searches that ended on a page with an HTTP error."""
    return fetch_audit(annotated).where(F.col("end_outcome") == "http_error")


def unusable_pages(annotated: DataFrame) -> DataFrame:
    """Counted pages that could not be used ('lost', 'http_error', 'invalid'),
    whether each ended its search, and how many landed pages lie above it.
    """
    counted = annotated.where("is_final")
    above = Window.partitionBy("query").orderBy(F.desc("page"))
    counted = counted.withColumn("later_pages", (F.row_number().over(above) - 1).cast("bigint"))
    return counted.where(F.col("outcome").isin(*UNUSABLE)).select(
        "fetch_date",
        "query",
        "page",
        "attempt",
        "status",
        "outcome",
        (F.col("page") == F.col("end_page")).alias("ends_search"),
        "later_pages",
        "landed_at",
        "body",
    )


def retry_stats(annotated: DataFrame) -> DataFrame:
    """Failed (superseded) attempts per status, and how many of their pages
    were recovered by a final 'ok' attempt."""
    failed = annotated.where(~F.col("is_final"))
    recovered_page = F.when(
        F.col("final_outcome") == "ok", F.struct(F.col("query"), F.col("page"))
    )
    return failed.groupBy("status").agg(
        F.count(F.lit(1)).alias("failed"),
        F.count_distinct(recovered_page).alias("recovered"),
    )


def search_windows(annotated: DataFrame) -> DataFrame:
    """Each distinct (fetch_date, query) with its requested creation window."""
    return (
        annotated.select("fetch_date", "query")
        .distinct()
        .withColumns({"window_start": window_start("query"), "window_end": window_end("query")})
    )
