"""Prepare a document table for model training, from quality rules to token ids.

``STAGES`` lists the steps in order. Each takes what the step before has kept; ``run``
writes every result as Parquet and reads it again. After a stop, ``run`` with the same
folder goes on with the first stage that was not finished. Documents may have further
columns of any name; all stages but the last hand them on.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflux import session
from repoflux.llm import byte_bpe, mixing, near_duplicates, quality, repeated_passages


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates.

    Documents without an id stay. A row that repeats both id and text stays once; rows
    with one id and different texts stay or go together.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    stay = docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = stay.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        stay = stay.join(repeated, "doc_id", "left_anti").unionByName(once)
    return stay.select(docs.columns)


@F.pandas_udf(T.StringType())
def _whole_letters(data: pd.Series) -> pd.Series:
    """UTF-8 text without the letters that a cut has left incomplete."""
    return data.map(lambda octets: octets.decode("utf-8", "ignore"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that stand elsewhere in the corpus as well; every document stays."""
    others = F.struct(*(docs[c] for c in docs.columns if c not in ("doc_id", "text")))
    packed = docs.select("doc_id", "text", others.alias("others"))  # out of the way of new columns
    cut = repeated_passages.remove_spans(packed, repeated_passages.find_repeats(packed))
    text = F.when(F.col("cut.n_removed") > 0, _whole_letters("cut.kept")).otherwise(F.col("text"))
    n_chars = F.when(F.col("cut.n_removed") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars.cast("long")}
    return cut.withColumn("text", text).select(
        *(new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share.

    Documents without an id are taken once; rows with equal ids are taken equally often.
    """
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("document"))  # out of the way of new columns
    times = F.coalesce("copies", F.lit(1))
    return (
        rows.join(copies, F.col("document.doc_id") == F.col("doc_id"), "left")
        .select("document", F.explode(F.array_repeat(F.lit(1), times)))
        .select("document.*")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("ids").alias("token_ids"), "ids"
    )
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", "token_ids", F.col("bytes").cast("string").alias("text")
    )


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("byte-level tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents``, skipping those that ``folder`` already has."""
    session.prepare(spark)
    folder = folder or session.run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        finished = f"{folder}/finished/{number}"
        path = _path_in(spark, finished)
        if path is None:
            path = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(path)
            spark.createDataFrame([(path,)], "path string").write.mode("append").parquet(finished)
        docs = spark.read.parquet(path)
    return docs


def _path_in(spark: SparkSession, finished: str) -> str | None:
    """Where the result of a finished stage lies."""
    try:
        found = spark.read.schema("path string").parquet(finished).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and found["path"]
