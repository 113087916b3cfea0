"""Learned estimates over the repositories data, trained with Spark ML.

All training and scoring run as distributed Spark ML pipelines over
DataFrames; only model coefficients live on the driver. Each model is checked
on a held-out split chosen by a hash of the repository id, so the same input
always gives the same split, and reports its error next to a simple baseline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoflux.functions.columns import utc_date
from repoflux.operators.cleaning import (
    UNKNOWN_LANGUAGE,
    fill_language,
    impute_sizes,
    parse_timestamps,
    prepare_candidates,
)
from repoflux.sources.store import materialize

HOLDOUT_SHARE = 0.2
EMPTY_LANGUAGE = "(empty)"
HASH_FEATURES = 1 << 18
ROOT_ENTRY_WEIGHT = 5


def _language_category():
    # Category names must not be empty for the one-hot encoder.
    lang = F.coalesce(F.col("language"), F.lit(UNKNOWN_LANGUAGE))
    return F.when(lang == "", F.lit(EMPTY_LANGUAGE)).otherwise(lang)


def holdout(col: str = "id", share: float = HOLDOUT_SHARE, seed: int = 11):
    """True for rows in the held-out split, chosen by a hash of ``col``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(1000)) < int(share * 1000)


# Language from root files, name, description and owner -------------------------


def _language_words(df: DataFrame, contents: DataFrame | None) -> DataFrame:
    """Add ``_words``: the names in the root folder, the words of name and description, and
    the owner. Root names tell most, so each counts several times."""
    name = F.regexp_replace(F.coalesce(F.col("name"), F.lit("")), r"([a-z])([A-Z])", "$1 $2")
    text = F.lower(F.concat_ws(" ", name, "description"))
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != "")
    owner = F.array(
        F.concat(F.lit("owner "), F.coalesce(F.col("user_id").cast("string"), F.lit(""))),
        F.concat(F.lit("type "), F.coalesce("user_type", F.lit(""))),
    )
    if contents is None:
        return df.withColumn("_words", F.concat(words, owner))
    files = contents.select("id", F.transform("root_entries", lambda e: F.concat(F.lit("/"), e)).alias("_files"))
    files_or_none = F.coalesce("_files", F.array().cast("array<string>"))
    return df.join(files, "id", "left").withColumn(
        "_words", F.concat(*[files_or_none] * ROOT_ENTRY_WEIGHT, words, owner)
    )


def language_pipeline() -> Pipeline:
    # The complement form is not drawn to the most common languages.
    return Pipeline(
        stages=[
            StringIndexer(inputCol="language", outputCol="label", handleInvalid="keep"),
            HashingTF(inputCol="_words", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(smoothing=1.0, modelType="complement"),
        ]
    )


def language_model(
    repos: DataFrame, contents: DataFrame | None = None, holdout_share: float = HOLDOUT_SHARE
):
    """Train on repositories with a known language and, where given, on the names in
    their root folders (``id``, ``root_entries``); returns the fitted
    pipeline and its held-out accuracy next to the most-common-language
    baseline, as a one-row DataFrame. Held-out languages that training never saw
    count as misses. Spellings that differ in case or outer spaces are one
    language, named as it is spelled most often."""
    spelled = repos.where((F.col("language") != UNKNOWN_LANGUAGE) & (F.trim("language") != ""))
    key = F.lower(F.trim("language"))
    # One row per language.
    names = (
        spelled.groupBy(key.alias("_key"), "language")
        .count()
        .groupBy("_key")
        .agg(F.max_by("language", F.struct("count", "language")).alias("_name"))
    )
    spelled = spelled.withColumn("_key", key).join(names, "_key").withColumn("language", F.col("_name"))
    # Stored once, as every step of the training reads it.
    known = materialize(_language_words(spelled, contents).select("id", "language", "_words"))
    test_mask = holdout("id", holdout_share)
    train, test = known.where(~test_mask), known.where(test_mask)
    model = language_pipeline().fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    top = labels[0]
    report = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("language") == F.lit(top)).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("held_out"),
    )
    return model, report


def predict_missing_language(repos: DataFrame, contents: DataFrame | None = None) -> DataFrame:
    """Guess the language of rows stored as 'Unknown'."""
    model, _ = language_model(repos, contents)
    labels = model.stages[0].labels
    unknown = _language_words(repos.where(F.col("language") == UNKNOWN_LANGUAGE), contents)
    # These rows have no label; score with the later stages only.
    scored = model.stages[2].transform(model.stages[1].transform(unknown))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "id",
        "fetch_date",
        "user_id",
        names[F.col("prediction").cast("int")].alias("predicted_language"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


# Sizes from owner, language and counts ---------------------------------------


def _size_features(df: DataFrame, contents: DataFrame | None) -> DataFrame:
    """Numeric features, among them the number of files (``id``, ``files``) where it is known. The owner's mean log size in the batch leaves the
    row itself out, so training never sees its own target. Owner and day
    statistics are partial aggregates joined back, so a dominant owner does
    not load one task."""
    df = df.withColumn("_log_size", F.log1p(F.col("size").cast("double")))
    owners = df.groupBy("fetch_date", "user_id").agg(
        F.count("_log_size").alias("_n"), F.sum("_log_size").alias("_s")
    )
    days = df.groupBy("fetch_date").agg(F.avg("_log_size").alias("_day_log_size"))
    df = df.join(owners, ["fetch_date", "user_id"], "left").join(
        F.broadcast(days), "fetch_date", "left"
    )
    others = F.when(F.col("_log_size").isNotNull(), F.col("_n") - 1).otherwise(F.col("_n"))
    others_sum = F.when(
        F.col("_log_size").isNotNull(), F.col("_s") - F.col("_log_size")
    ).otherwise(F.col("_s"))
    own = F.when(others > 0, others_sum / others)
    if contents is None:
        df = df.withColumn("files", F.lit(None).cast("long"))
    else:
        df = df.join(contents.select("id", "files"), "id", "left")
    return df.withColumns(
        {
            "_has_owner_size": own.isNotNull().cast("double"),
            "_owner_log_size_f": F.coalesce(own, F.col("_day_log_size"), F.lit(0.0)),
            "_has_files": F.col("files").isNotNull().cast("double"),
            "_log_files": F.log1p(F.coalesce(F.col("files"), F.lit(0)).cast("double")),
            "_log_stars": F.log1p(F.coalesce(F.col("stargazers_count"), F.lit(0)).cast("double")),
            "_log_forks": F.log1p(F.coalesce(F.col("forks"), F.lit(0)).cast("double")),
            "_log_watchers": F.log1p(F.coalesce(F.col("watchers"), F.lit(0)).cast("double")),
            "_language": _language_category(),
        }
    )


def size_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="_language", outputCol="_lang_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_lang_idx"], outputCols=["_lang_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[
                    "_owner_log_size_f",
                    "_has_owner_size",
                    "_has_files",
                    "_log_files",
                    "_log_stars",
                    "_log_forks",
                    "_log_watchers",
                    "_lang_vec",
                ],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="_log_size", regParam=0.01),
        ]
    )


def size_model(
    rows: DataFrame, contents: DataFrame | None = None, holdout_share: float = HOLDOUT_SHARE
):
    """Train on rows with a known size; report the mean absolute error (KB) on held-out
    sizes next to that of the owner and day means with which the cleaning fills them."""
    mask = holdout("id", holdout_share)
    hidden = rows.withColumn("_true_size", F.col("size")).withColumn("size", F.when(~mask, F.col("size")))
    feats = materialize(_size_features(hidden, contents))
    model = size_pipeline().fit(feats.where(F.col("_log_size").isNotNull()))
    held_out = mask & F.col("_true_size").isNotNull()
    by_means = impute_sizes(hidden).where(held_out)
    report = model.transform(feats.where(held_out)).agg(
        F.avg(F.abs(F.expm1("prediction") - F.col("_true_size"))).alias("model_mae"),
        F.count(F.lit(1)).alias("held_out"),
    )
    means = by_means.agg(F.avg(F.abs(F.col("size") - F.col("_true_size"))).alias("means_mae"))
    return model, report.crossJoin(means)  # one row each


def model_size_imputation(rows: DataFrame, contents: DataFrame | None = None) -> DataFrame:
    """Every row that survives the key checks, with its size filled by the
    learned estimate where it is missing. ``method`` tells 'known' or 'model'."""
    feats = materialize(_size_features(rows, contents))
    model = size_pipeline().fit(feats.where(F.col("_log_size").isNotNull()))
    estimate = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(feats).select(
        "fetch_date",
        "id",
        "user_id",
        "language",
        F.col("size").cast("double").alias("size_known"),
        F.coalesce(F.col("size").cast("double"), estimate).alias("size_filled"),
        F.when(F.col("size").isNull(), F.lit("model")).otherwise(F.lit("known")).alias("method"),
    )


def model_input(items: DataFrame) -> DataFrame:
    """Rows after the flag, dedupe and key steps, with languages filled and
    timestamps parsed, but sizes left as landed."""
    return parse_timestamps(fill_language(prepare_candidates(items)))


# Daily creations forecast ----------------------------------------------------


def daily_series(repos: DataFrame) -> DataFrame:
    """Rows per (creation_date, user_type), with day index and weekday."""
    counts = repos.groupBy(utc_date("created_at").alias("creation_date"), "user_type").agg(
        F.count(F.lit(1)).alias("repos")
    )
    return counts.withColumns(
        {
            "_t": F.datediff("creation_date", F.lit("2025-01-01")).cast("double"),
            "_dow": F.dayofweek("creation_date").cast("string"),
            "_y": F.log1p(F.col("repos").cast("double")),
        }
    )


def forecast_pipeline() -> Pipeline:
    """Log rows per day ~ owner type + weekday + a trend slope per owner type
    (the day index times the one-hot owner type), fitted with a Huber loss."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="_dow", outputCol="_dow_idx"),
            StringIndexer(inputCol="user_type", outputCol="_type_idx", handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["_dow_idx", "_type_idx"],
                outputCols=["_dow_vec", "_type_vec"],
                dropLast=False,
            ),
            VectorAssembler(inputCols=["_t"], outputCol="_t_vec"),
            Interaction(inputCols=["_t_vec", "_type_vec"], outputCol="_t_by_type"),
            VectorAssembler(
                inputCols=["_t_by_type", "_dow_vec", "_type_vec"], outputCol="features"
            ),
            LinearRegression(featuresCol="features", labelCol="_y", loss="huber"),
        ]
    )


def forecast_daily_creations(
    repos: DataFrame, start: dt.date | str = "2026-01-01", days: int = 30
) -> DataFrame:
    """Forecast rows per day and owner type for ``days`` days from ``start``:
    a log-linear trend per owner type with weekday effects, fitted with a
    Huber loss so that launch-day spikes do not bend the trend."""
    series = daily_series(repos).where(F.col("user_type").isNotNull())
    model = forecast_pipeline().fit(series)
    first = dt.date.fromisoformat(str(start))
    last = first + dt.timedelta(days=days - 1)
    # One row per owner type and day ahead, by expanding a date sequence.
    future = series.select("user_type").distinct().select(
        "user_type",
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("creation_date"),
    ).withColumns(
        {
            "_t": F.datediff("creation_date", F.lit("2025-01-01")).cast("double"),
            "_dow": F.dayofweek("creation_date").cast("string"),
        }
    )
    scored = model.transform(future)
    return scored.select(
        "creation_date",
        "user_type",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_repos"),
    )


def forecast_backtest(repos: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Fit on all but the last ``holdout_days`` days and report mean absolute
    error on them next to repeating the mean of the last seven fitted days."""
    series = daily_series(repos).where(F.col("user_type").isNotNull())
    last = series.agg(F.max("creation_date")).first()[0]
    cut = last - dt.timedelta(days=holdout_days)
    train = series.where(F.col("creation_date") <= F.lit(cut))
    test = series.where(F.col("creation_date") > F.lit(cut))
    model = forecast_pipeline().fit(train)
    recent = (
        train.where(F.col("creation_date") > F.lit(cut - dt.timedelta(days=7)))
        .groupBy("user_type")
        .agg(F.avg("repos").alias("_naive"))
    )
    scored = model.transform(test).join(recent, "user_type", "left")
    return scored.agg(
        F.avg(F.abs(F.expm1("prediction") - F.col("repos"))).alias("model_mae"),
        F.avg(F.abs(F.col("_naive") - F.col("repos"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("held_out"),
    )


# Star growth between collection days ------------------------------------------


def star_observations(*tables: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Stars of each repository on each day that any source has them for.

    ``snapshots`` (``id``, ``snapshot_date``, ``stargazers_count``) add days, and the tables
    what is known of the repository; of several values the largest counts.
    """
    facts = ["created_at", "user_type", "language", "size"]
    rows = tables[0].select("id", "fetch_date", "stargazers_count", *facts)
    for table in tables[1:]:
        rows = rows.unionByName(table.select(rows.columns))
    known = rows.groupBy("id").agg(*(F.max(c).alias(c) for c in facts))
    counts = rows.select("id", "fetch_date", "stargazers_count")
    if snapshots is not None:
        dated = snapshots.withColumnRenamed("snapshot_date", "fetch_date")
        counts = counts.unionByName(dated.select(counts.columns))
    by_day = counts.where("stargazers_count IS NOT NULL").groupBy("id", "fetch_date")
    return by_day.agg(F.max("stargazers_count").alias("stars")).join(known, "id", "left")


def _growth_features(df: DataFrame) -> DataFrame:
    age = F.greatest(F.datediff("fetch_date", F.to_date("created_at")), F.lit(0))
    age = F.coalesce(age, F.lit(0)).cast("double")
    df = df.withColumns(
        {
            "_log_age": F.log1p(age),
            "_log_gap": F.log1p(F.col("_gap").cast("double")),
            # How many times older the repository is in the end.
            "_log_ageing": F.log1p(age + F.col("_gap")) - F.log1p(age),
            "_log_stars": F.log1p(F.col("stars").cast("double")),
            "_log_size": F.log1p(F.coalesce(F.col("size"), F.lit(0.0)).cast("double")),
            "_language": _language_category(),
            "_user_type": F.coalesce(F.col("user_type"), F.lit("none")),
        }
    )
    return df.withColumn("_stars_ageing", F.col("_log_stars") * F.col("_log_ageing"))


def growth_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="_language", outputCol="_lang_idx", handleInvalid="keep"),
            StringIndexer(inputCol="_user_type", outputCol="_type_idx", handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["_lang_idx", "_type_idx"],
                outputCols=["_lang_vec", "_type_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[
                    "_log_age",
                    "_log_gap",
                    "_log_ageing",
                    "_log_stars",
                    "_stars_ageing",
                    "_log_size",
                    "_lang_vec",
                    "_type_vec",
                ],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="_growth", regParam=0.01),
        ]
    )


def growth_pairs(obs: DataFrame) -> DataFrame:
    """Every observation with the last one of the same repository: the earlier one's
    features, the gap in days and the growth in log stars. So the gaps reach as far as
    the projections do, from days to most of a year."""
    last = obs.groupBy("id").agg(F.max(F.struct("fetch_date", "stars")).alias("_last"))
    pairs = obs.join(last, "id").where(F.col("fetch_date") < F.col("_last.fetch_date"))
    pairs = pairs.withColumns(
        {
            "_gap": F.datediff("_last.fetch_date", "fetch_date"),
            "_growth": F.log1p(F.col("_last.stars").cast("double"))
            - F.log1p(F.col("stars").cast("double")),
        }
    )
    return _growth_features(pairs)


def star_growth_model(obs: DataFrame, holdout_share: float = HOLDOUT_SHARE):
    """Fit the growth of log stars; report the error on held-out repositories next to
    assuming no growth, per length of the projection in quarters of a year."""
    pairs = materialize(growth_pairs(obs))
    mask = holdout("id", holdout_share)
    model = growth_pipeline().fit(pairs.where(~mask))
    quarters = F.ceil(F.col("_gap") / 91.25).cast("int").alias("quarters")
    report = model.transform(pairs.where(mask)).groupBy(quarters).agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("_growth"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("_growth"), 2))).alias("no_growth_rmse"),
        F.count(F.lit(1)).alias("held_out"),
    )
    return model, report


def project_stars(obs: DataFrame, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Each repository's latest stars projected to ``as_of``."""
    obs = materialize(obs)
    model, _ = star_growth_model(obs)
    latest_day = Window.partitionBy("id").orderBy(F.desc("fetch_date"))
    latest = obs.withColumn("_r", F.row_number().over(latest_day)).where("_r = 1").drop("_r")
    target = F.lit(dt.date.fromisoformat(str(as_of)))
    latest = _growth_features(
        latest.withColumn("_gap", F.greatest(F.datediff(target, "fetch_date"), F.lit(0)))
    )
    scored = model.transform(latest)
    projected = F.expm1(F.log1p(F.col("stars").cast("double")) + F.col("prediction"))
    return scored.select(
        "id",
        F.col("fetch_date").alias("last_seen"),
        F.col("stars").alias("last_stars"),
        target.alias("as_of"),
        F.greatest(projected, F.col("stars").cast("double")).alias("projected_stars"),
    )
