"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from vidlake.llm import (
    chats,
    decontamination,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    token_counts,
    url_filter,
)
from vidlake.llm.corpus import deduplicate_by_id, read_table
from vidlake.llm.similarity import Similarity
from vidlake.storage import checkpoint

VOCABULARY_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def load_vocabulary(path: str | None = None) -> token_counts.Vocabulary:
    """Load a SentencePiece vocabulary, defaulting to the model file in ``$TOKENIZER_DIR``."""
    model_path = path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return token_counts.Vocabulary.from_sentencepiece(model_path)


def pack_documents(
    documents: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's tokens and pack them into sequences of the standard lengths."""
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    lengths = token_counts.count_tokens(texts, load_vocabulary(vocabulary_path))
    return packing.pack_sequences(lengths, packing.training_costs(SEQUENCE_LENGTHS))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the thresholds and the tree model."""
    documents = read_table(spark, data_dir, "documents")
    forest = quality_rules.fit_rules(documents, read_table(spark, data_dir, "labels"))
    return quality_rules.evaluate_quality(documents, forest)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return repeated_passages.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping any that is a prefix of another."""
    return chats.format_chats(read_table(spark, data_dir, "conversations"))


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(documents, load_vocabulary(vocabulary_path))


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Assign each document's tokens to training sequences of four lengths."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity over three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        documents, Similarity(shingle_words=3, percent=85)
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot.

    ``grown_shard`` is the document's shard if one more shard were added. ``size`` includes a
    separator byte. ``law`` is always ``key``, meaning that the document id determines the shard.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, "doc_id", sharding.equal_weights(shards))
    grown_shard = sharding.shard_for_key(
        col("doc_id"), sharding.equal_weights(shards + 1)
    )
    return sharded.withColumn("grown_shard", grown_shard)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the longest matching rule."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    typed_rules = rule_array.cast(f"array<struct<{url_filter.RULE_SCHEMA}>>")
    rules = spark.range(1, numPartitions=1).select(inline(typed_rules))
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = quality_classifier.MIN_SCORE
) -> DataFrame:
    """Score each document's quality with a discriminant model trained with a 25% holdout.

    Rows with a null id are scored normally and are never held out.
    """
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    features = checkpoint(
        quality_classifier.extract_features(read_table(spark, data_dir, "documents"))
    )
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_discriminant(features, labels)
    predicted = (col("score") >= threshold).cast("int")
    return quality_classifier.score_documents(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
