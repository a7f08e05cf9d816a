"""Shared helpers for deduplicating and filtering documents by id, and removing text spans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from vidlake.llm.words import Words
from vidlake.operators import frames
from vidlake.storage import checkpoint_and_count

# A text span as word offsets and UTF-8 byte offsets. Both are zero-based and end-exclusive.
SPAN_FIELDS = "start_word int, end_word int, start_byte int, end_byte int"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_work"
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def _join_ids(documents: DataFrame, ids: DataFrame, n_ids: int, how: str) -> DataFrame:
    join_key = temp_column_name(documents)
    lookup = frames.broadcast_if_small(ids.toDF(join_key), n_ids)
    return documents.join(lookup, col("doc_id") == col(join_key), how)


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents listed in the single-column ``ids``. No text is shuffled if it is small."""
    return _join_ids(documents, *checkpoint_and_count(ids), "semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents listed in the single-column ``ids``. No text is shuffled if it is small."""
    return _join_ids(documents, *checkpoint_and_count(ids), "anti")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts last. All rows with a null id are kept.

    Duplicates are detected from the id column alone, and only duplicate rows are shuffled.
    """
    id_counts = (
        frames.filter_not_null(documents.select("doc_id"), "doc_id")
        .groupBy("doc_id")
        .count()
    )
    duplicate_ids, n_ids = checkpoint_and_count(
        id_counts.filter("count > 1").select("doc_id")
    )
    if not n_ids:
        return documents
    sort_key = struct("text", to_json(struct("*")))
    duplicates = _join_ids(documents, duplicate_ids, n_ids, "semi")
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return _join_ids(documents, duplicate_ids, n_ids, "anti").union(
        deduplicated.select("row.*")
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return frames.filter_not_null(texts, "doc_id")


def intervals_to_spans(
    words: Words, text_index: int, intervals: Iterable[tuple[int, int]]
) -> list[dict]:
    """Convert one text's word intervals to spans with word and byte offsets."""
    word_offset = words.offsets[text_index]
    byte_offset = words.text_starts[text_index]
    return [
        {
            "start_word": start,
            "end_word": end,
            "start_byte": words.starts[word_offset + start] - byte_offset,
            "end_byte": words.ends[word_offset + end - 1] - byte_offset,
        }
        for start, end in intervals
    ]


def count_span_words(spans: Column) -> Column:
    """Return the total word count of non-overlapping spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.start_word,
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping spans from a text, preserving surrounding whitespace."""
    starts = concat(array(lit(0)), spans.end_byte)
    ends = concat(spans.start_byte, array(octet_length(text)))

    def concat_remaining(data: Column) -> Column:
        segments = zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    # Bind the bytes once as a lambda argument to avoid re-encoding the text for every span.
    cleaned = transform(array(text.cast("binary")), concat_remaining)[0]
    return when(size(spans) > 0, cleaned).otherwise(text)


def with_spans_removed(documents: DataFrame, spans: Column) -> DataFrame:
    """Remove spans from ``text`` and update the ``n_chars`` column if present."""
    documents = documents.withColumn("text", remove_spans(col("text"), spans))
    if "n_chars" not in documents.columns:
        return documents
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    n_chars = when(size(spans) > 0, length).otherwise(col("n_chars"))
    return documents.withColumn("n_chars", n_chars)
