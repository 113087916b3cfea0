"""Declared schemas of the landed, stored and derived tables.

Reading with a declared schema keeps the jobs independent of what a file
happens to contain and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

OWNER = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)

LICENSE = T.StructType([T.StructField("key", T.StringType())])

# Fields of one repository record as the search endpoint returns it.
ITEM_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("pushed_at", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("watchers_count", T.LongType()),
    T.StructField("forks", T.LongType()),
    T.StructField("watchers", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("language", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("disabled", T.BooleanType()),
    T.StructField("is_template", T.BooleanType()),
    T.StructField("private", T.BooleanType()),
    T.StructField("has_readme", T.BooleanType()),
    T.StructField("owner", OWNER),
    T.StructField("license", LICENSE),
]

ITEM = T.StructType(ITEM_FIELDS)

# A bulk export row: an item plus the collection day and arrival order.
REPO_ITEMS = T.StructType(
    ITEM_FIELDS
    + [
        T.StructField("fetch_date", T.DateType()),
        T.StructField("seq", T.LongType()),
    ]
)

# One landed attempt at one page of one search.
SEARCH_PAGES = T.StructType(
    [
        T.StructField("fetch_date", T.DateType()),
        T.StructField("query", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The part of a response body the jobs use. Unknown keys are ignored.
PAGE_BODY = T.StructType(
    [
        T.StructField("total_count", T.LongType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

# The sixteen columns of the clean table, in stored order.
CLEAN_COLUMNS = [
    "id",
    "name",
    "description",
    "created_at",
    "updated_at",
    "pushed_at",
    "size",
    "stargazers_count",
    "watchers_count",
    "language",
    "forks",
    "watchers",
    "score",
    "user",
    "user_type",
    "user_id",
]

REPOSITORIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("pushed_at", T.TimestampType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("watchers_count", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("forks", T.LongType()),
        T.StructField("watchers", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("user", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("fetch_date", T.DateType()),
    ]
)

STORED_COLUMNS = CLEAN_COLUMNS + ["fetch_date"]

DAILY_REPO_METRICS = T.StructType(
    [
        T.StructField("creation_date", T.DateType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("total_unique_creators", T.LongType()),
        T.StructField("total_repos", T.LongType()),
        T.StructField("avg_forks", T.DoubleType()),
        T.StructField("avg_size", T.DoubleType()),
        T.StructField("avg_watchers", T.DoubleType()),
        T.StructField("python_repos", T.LongType()),
    ]
)
