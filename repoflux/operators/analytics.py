"""Analyses of the stored repositories table.

Every analysis first reduces the rows with a partial-then-final aggregate;
windows (ranks, running sums, shares, medians over days) then run on the
aggregated table, whose size is bounded by days, languages or owner types,
never by the number of stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoflux.functions.columns import strip_edges, try_instant, utc_date

DAY = 86_400


def _creation_date(repos: DataFrame) -> DataFrame:
    return repos.withColumn("creation_date", utc_date("created_at"))


def daily_counts(repos: DataFrame, *by: str) -> DataFrame:
    """Stored rows per UTC creation date (and the given columns)."""
    return (
        _creation_date(repos)
        .groupBy("creation_date", *by)
        .agg(F.count(F.lit(1)).alias("repos"))
    )


def spike_days(repos: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Creation dates whose count exceeds the weekday's median by more than
    ``threshold`` median absolute deviations."""
    days = daily_counts(repos).withColumn("_dow", F.dayofweek("creation_date"))
    med = days.groupBy("_dow").agg(F.median("repos").alias("weekday_median"))
    dev = days.join(F.broadcast(med), "_dow").withColumn(
        "_abs_dev", F.abs(F.col("repos") - F.col("weekday_median"))
    )
    mad = dev.groupBy("_dow").agg(F.median("_abs_dev").alias("weekday_mad"))
    out = dev.join(F.broadcast(mad), "_dow")
    return out.where(
        (F.col("repos") > F.col("weekday_median") + F.lit(threshold) * F.col("weekday_mad"))
        & (F.col("weekday_mad") > 0)
    ).select(
        "creation_date",
        F.col("repos").cast("bigint").alias("repos"),
        F.col("weekday_median").cast("double"),
        F.col("weekday_mad").cast("double"),
    )


def star_percentiles_by_language(repos: DataFrame) -> DataFrame:
    """Exact interpolated p50, p90 and p99 of stars per language.

    Spark's exact percentile keeps a count per distinct value, so its buffer
    grows with the distinct star counts of a language, not with its rows.
    """
    pct = F.percentile(F.col("stargazers_count"), [0.5, 0.9, 0.99])
    agg = repos.groupBy("language").agg(
        F.count("stargazers_count").alias("n"), pct.alias("_p")
    )
    return agg.select(
        "language",
        "n",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def push_latency_by_language(repos: DataFrame) -> DataFrame:
    """Rows per language by time from creation to the last recorded push."""
    lag = F.unix_seconds("pushed_at") - F.unix_seconds("created_at")
    pushed = F.col("pushed_at").isNotNull()
    return repos.groupBy("language").agg(
        F.count(F.lit(1)).alias("repos"),
        F.count_if(pushed & (lag <= DAY)).alias("within_day"),
        F.count_if(pushed & (lag > DAY) & (lag <= 7 * DAY)).alias("within_week"),
        F.count_if(pushed & (lag > 7 * DAY)).alias("later"),
        F.count_if(~pushed).alias("never"),
    )


def owner_concentration(repos: DataFrame) -> DataFrame:
    """Per creation date, the share of rows from the most active owner."""
    per_owner = daily_counts(repos, "user_id")
    per_day = per_owner.groupBy("creation_date").agg(
        F.sum("repos").cast("bigint").alias("repos"),
        # Ties go to the smallest owner id, so reruns agree.
        F.max_by("user_id", F.struct(F.col("repos"), -F.col("user_id"))).alias("top_user_id"),
        F.max("repos").cast("bigint").alias("top_rows"),
    )
    return per_day.withColumn("top_share", F.col("top_rows") / F.col("repos"))


def language_spelling_variants(repos: DataFrame) -> DataFrame:
    """Languages stored under spellings that differ only in case or edge space."""
    norm = F.lower(strip_edges("language"))
    per_spelling = repos.groupBy(norm.alias("norm"), "language").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    grouped = per_spelling.where(F.col("norm").isNotNull()).groupBy("norm").agg(
        F.count("language").alias("variants"),
        F.sort_array(F.collect_list("language")).alias("spellings"),
        F.sum("_rows").cast("bigint").alias("repos"),
    )
    return grouped.where(F.col("variants") >= 2)


def repeated_descriptions(repos: DataFrame, min_repos: int = 5, min_owners: int = 2) -> DataFrame:
    """Descriptions shared by many repositories of several owners."""
    text = strip_edges("description")
    grouped = (
        repos.select(text.alias("text"), "id", "user_id")
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .groupBy("text")
        .agg(
            F.count_distinct("id").alias("repos"),
            F.count_distinct("user_id").alias("owners"),
        )
    )
    return grouped.where((F.col("repos") >= min_repos) & (F.col("owners") >= min_owners))


def review_sample(repos: DataFrame, k: int = 20, seed: int = 17) -> DataFrame:
    """Up to k distinct ids per language, chosen by a seeded hash of the id.

    The same input always gives the same choice. The rank filter lets Spark
    keep at most k rows per language in each task before the shuffle, so a
    dominant language does not load one task.
    """
    pairs = repos.select("language", "id").where(F.col("id").isNotNull()).distinct()
    w = Window.partitionBy("language").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def star_history(repos: DataFrame) -> DataFrame:
    """Stars per (id, collection day) and the change since the previous day."""
    per_day = repos.groupBy("id", "fetch_date").agg(F.max("stargazers_count").alias("stars"))
    w = Window.partitionBy("id").orderBy("fetch_date")
    return per_day.select(
        "id",
        "fetch_date",
        "stars",
        F.lag("fetch_date").over(w).alias("prev_day"),
        (F.col("stars") - F.lag("stars").over(w)).alias("change"),
    )


def hourly_creation_profile(repos: DataFrame) -> DataFrame:
    """Rows per ISO weekday (1 = Monday), UTC hour and owner type."""
    return repos.groupBy(
        (F.weekday("created_at") + 1).alias("weekday"),
        F.hour("created_at").alias("hour"),
        "user_type",
    ).agg(F.count(F.lit(1)).alias("repos"))


def integrity_check(repos: DataFrame) -> DataFrame:
    """Counts of the seven kinds of violation of what a clean load promises."""
    row_level = repos.agg(
        F.count_if(
            F.col("id").isNull()
            | F.col("created_at").isNull()
            | F.col("user_id").isNull()
            | F.col("user_type").isNull()
        ).alias("null_key"),
        F.count_if(F.col("language").isNull()).alias("null_language"),
        F.count_if(utc_date("created_at") > F.col("fetch_date")).alias("created_after_fetch"),
        F.count_if(
            (F.col("size") < 0) | (F.col("stargazers_count") < 0) | (F.col("forks") < 0)
        ).alias("negative_count"),
        F.count_if(F.col("size").isNull()).alias("null_size"),
    )
    repeated = (
        repos.groupBy("fetch_date", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_day_id"))
    )
    many_days = (
        repos.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count_distinct("fetch_date").alias("_d"))
        .agg(F.count_if(F.col("_d") > 1).alias("id_on_many_days"))
    )

    def long(df: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in df.columns)
        return df.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (check_name, violations)")

    return long(row_level).unionByName(long(repeated)).unionByName(long(many_days))


def latest_repository_state(repos: DataFrame) -> DataFrame:
    """One row per id: the version under its latest collection day; ties go
    to the most stars, then the most forks (NULL below any number)."""
    # Smallest first: latest day, most stars, most forks (NULL below any
    # number), then owner id and language so that reruns agree.
    priority = F.struct(
        -F.datediff(F.col("fetch_date"), F.lit("1970-01-01")),
        F.col("stargazers_count").isNull(),
        -F.col("stargazers_count"),
        F.col("forks").isNull(),
        -F.col("forks"),
        F.col("user_id"),
        F.col("language"),
    )
    chosen = F.struct("fetch_date", "stargazers_count", "forks", "user_id", "language")
    agg = repos.groupBy("id").agg(
        F.count(F.lit(1)).alias("times_stored"), F.min_by(chosen, priority).alias("_c")
    )
    return agg.select(
        "id",
        F.col("_c.fetch_date").alias("fetch_date"),
        "times_stored",
        F.col("_c.stargazers_count").alias("stargazers_count"),
        F.col("_c.forks").alias("forks"),
        F.col("_c.user_id").alias("user_id"),
        F.col("_c.language").alias("language"),
    )


def cross_day_duplicates(repos: DataFrame) -> DataFrame:
    """Ids stored under at least two collection days."""
    agg = repos.groupBy("id").agg(
        F.count_distinct("fetch_date").alias("days"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.min("fetch_date").alias("first_day"),
        F.max("fetch_date").alias("last_day"),
    )
    return agg.where(F.col("days") >= 2)


def owner_login_pairs(repos: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Distinct (owner id, login) pairs seen in stored rows and raw records."""
    pairs = repos.select(F.col("user_id"), repos["user"].alias("login"))
    if items is not None:
        pairs = pairs.unionByName(
            items.select(F.col("owner.id").alias("user_id"), F.col("owner.login").alias("login"))
        )
    return pairs.where(F.col("user_id").isNotNull() & F.col("login").isNotNull()).distinct()


def owner_renames(pairs: DataFrame) -> DataFrame:
    """Owner ids seen under at least two logins."""
    agg = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("logins"),
        F.sort_array(F.collect_list("login")).alias("login_list"),
        (F.count_distinct(F.lower("login")) == 1).alias("case_only"),
    )
    return agg.where(F.col("logins") >= 2)


def monthly_language_share(repos: DataFrame) -> DataFrame:
    """Each language's share of the rows created in each UTC month."""
    month = F.trunc(utc_date("created_at"), "month")
    counts = repos.groupBy(month.alias("month"), "language").agg(
        F.count(F.lit(1)).alias("repos")
    )
    total = F.sum("repos").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("repos") / total)


def weekly_creation_trend(repos: DataFrame) -> DataFrame:
    """Rows and distinct creators per Monday-based week and owner type."""
    week = F.to_date(F.date_trunc("week", "created_at"))
    return repos.groupBy(week.alias("week_start"), "user_type").agg(
        F.count(F.lit(1)).alias("repos"),
        F.count_distinct("user_id").alias("creators"),
    )


def rolling_7day_repos(repos: DataFrame) -> DataFrame:
    """Daily rows per owner type with the trailing seven-calendar-day sum."""
    counts = daily_counts(repos, "user_type")
    day_no = F.datediff("creation_date", F.lit("1970-01-01"))
    w = (
        Window.partitionBy("user_type")
        .orderBy(day_no)
        .rangeBetween(-6, 0)
    )
    return counts.select(
        "creation_date",
        "user_type",
        "repos",
        F.sum("repos").over(w).cast("bigint").alias("repos_7d"),
    )


def day_over_day_change(repos: DataFrame) -> DataFrame:
    """Rows per creation date against the previous calendar day."""
    counts = daily_counts(repos)
    prev = counts.select(
        F.date_add("creation_date", 1).alias("creation_date"), F.col("repos").alias("prev_repos")
    )
    out = counts.join(prev, "creation_date", "left").withColumn(
        "prev_repos", F.coalesce(F.col("prev_repos"), F.lit(0)).cast("bigint")
    )
    change = F.col("repos") - F.col("prev_repos")
    return out.select(
        "creation_date",
        "repos",
        "prev_repos",
        change.alias("change"),
        F.when(F.col("prev_repos") > 0, change / F.col("prev_repos")).alias("pct_change"),
    )


def cumulative_repos(repos: DataFrame) -> DataFrame:
    """Running total of rows through each creation date, per owner type."""
    counts = daily_counts(repos, "user_type")
    w = (
        Window.partitionBy("user_type")
        .orderBy("creation_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("cumulative", F.sum("repos").over(w).cast("bigint"))


def creator_activity(repos: DataFrame) -> DataFrame:
    """Per owner id: repositories, active span, languages and stars."""
    return repos.groupBy("user_id").agg(
        F.count_distinct("id").alias("repos"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.count_distinct("language").alias("languages"),
        F.sum("stargazers_count").alias("stars"),
    )


def top_languages_per_day(repos: DataFrame, k: int = 3) -> DataFrame:
    """The k most common languages of each creation date."""
    counts = daily_counts(repos, "language")
    w = Window.partitionBy("creation_date").orderBy(F.desc("repos"), F.asc_nulls_last("language"))
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select("creation_date", "language", "repos")
    )


def bulk_lateness_profile(items: DataFrame) -> DataFrame:
    """Raw rows per number of days between UTC creation day and collection day."""
    created = try_instant("created_at")
    dated = items.withColumn("_created", created).where(F.col("_created").isNotNull())
    counts = dated.groupBy(
        F.datediff("fetch_date", F.to_date("_created")).cast("int").alias("lateness_days")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
    # One row per distinct lateness value: a few hundred rows at most.
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("rows") / total)
