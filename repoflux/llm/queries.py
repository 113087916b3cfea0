"""Each operator applied to a whole table, with its result reduced to a few columns per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflux import session
from repoflux.llm import (
    byte_bpe,
    collocations,
    exact_duplicates,
    filter_audit,
    licences,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    token_blocks,
    url_filter,
    vector_search,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and identifiers of every document, and how freely it may be reused."""
    found = licences.scan_licences(_table(spark, root, "documents"))
    base = F.filter("notices", lambda n: n["phrase"].isin(*licences.BASE_NOTICES))
    words = F.transform("base", lambda n: n["word"])
    labels = F.transform("base", lambda n: n["label"])
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join("licences", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, distances from ordinary prose and verdict of every document."""
    return quality.judge_quality(_table(spark, root, "documents"))


def shard_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into 16 shards."""
    placed = sharding.shuffle_into_shards(_table(spark, root, "documents"), n_shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates_by_document(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, at similarity 0.85."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"), min_similarity=85)


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents into a packed table, read it back and checksum every document."""
    path = session.run_folder(spark, "token-blocks")
    token_blocks.write_token_blocks(
        _table(spark, root, "documents"), path, token_blocks.default_tokenizer()
    )
    return token_blocks.document_checksums(token_blocks.read_token_blocks(spark, path))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document byte by byte, decode the ids, and hash both."""
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_texts(_table(spark, root, "documents"), ranks)
    hashed = encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return byte_bpe.decode_ids(hashed, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 vectors of highest inner product for each embedding whose id is divisible by 100."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.search_top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources to their target weights takes."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL by rules and by combinations mined from their verdicts."""
    return url_filter.judge_urls(_table(spark, root, "pages"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that also stand elsewhere."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_spans(docs, repeated_passages.find_repeats(docs))
    return cut.select(
        "doc_id",
        "cut.n_bytes",
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, per language."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return filter_audit.audit_orders(filter_audit.count_failures(documents, labels))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one of equal text that stays."""
    return exact_duplicates.find_exact_duplicates(_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.rank_collocations(collocations.count_phrases(_table(spark, root, "documents")))
