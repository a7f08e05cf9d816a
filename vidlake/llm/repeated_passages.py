"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Join each compact window to only the earliest window with the same min-hash, not to all matches.
2. Use an interval join within each document to keep windows that overlap under enough hashes.
3. Fetch the words around those windows from the source documents and verify each passage.
4. The earliest window may be unrelated text, or a version that is too dissimilar. To handle this,
   deduplicate identical passages into variants and compare each unresolved passage with all earlier
   variants that share enough of its min-hashes. Stop at the first match and verify it as in step 3.
5. Match the remaining possible duplicates by fingerprint, so that no exact duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    nullif,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from vidlake.llm import arrays, corpus
from vidlake.llm.compact_windows import PassageConfig, compact_windows
from vidlake.llm.tasks import Batches, arrow_schema, map_batches
from vidlake.llm.variants import Tiles
from vidlake.llm.verification import (
    VARIANT_POSITION_FIELDS,
    Candidate,
    Excerpts,
    Repeats,
    Text,
)
from vidlake.llm.words import Words, chunk_by_size, encode_utf8
from vidlake.operators import frames
from vidlake.session import get_shuffle_partitions
from vidlake.storage import checkpoint_and_release, checkpoint_and_count

# Requests to a heavily referenced source are split into tasks of about this many windows each.
BLOCK_WINDOWS = 20_000
# Fixed cost of one excerpt request, measured in windows.
_REQUEST_OVERHEAD = 100
# A hot key's variants are split into blocks of about this size. Every pair of blocks is compared.
BLOCK_VARIANTS = 2048

_SPAN_SCHEMA = f"{corpus.SPAN_FIELDS}, source_id long"
_EXCERPT_SCHEMA = (
    "doc_id long, source_id long, keys array<long>, centres array<int>, words binary"
)
_VARIANT_FIELD_TYPES = {"key": "long", "variant": "long"} | dict.fromkeys(
    VARIANT_POSITION_FIELDS, "int"
)
_VARIANTS_SCHEMA = ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _VARIANT_FIELD_TYPES.items()
)
_FINDING_SCHEMA = f"doc_id long, {_SPAN_SCHEMA}, fingerprint long, variants struct<{_VARIANTS_SCHEMA}>"
_VARIANT_MATCH_SCHEMA = "doc_id long, window long, source_id long, source_centre int"
_IS_UNRESOLVED = "open_from < open_to"


def find_repeated_passages(
    documents: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_removed_words``, ``spans`` and remaining ``text``.

    Each span duplicates text from ``source_id``, a document with a lower id, so first occurrences
    and repeats within a single document are preserved. All exact duplicates are found. Near
    duplicates are found with high probability, and start and end on matching words. Words are
    split on ASCII whitespace, with A to Z lowercased.

    Null texts, short texts and rows with a null id have no spans and pass through unchanged. Rows
    are deduplicated by id, keeping the maximum text.
    """
    annotated = _with_spans(documents.select("doc_id", "text"), "spans", config)
    spans = col("spans")
    return annotated.select(
        "doc_id",
        corpus.count_span_words(spans).alias("n_removed_words"),
        spans,
        corpus.remove_spans(col("text"), spans).alias("text"),
    )


def remove_repeated_passages(
    documents: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove duplicate spans, preserving all columns. Drop documents that lose all their words."""
    temp_column = corpus.temp_column_name(documents)
    cleaned = corpus.with_spans_removed(
        _with_spans(documents, temp_column, config), col(temp_column)
    )
    return cleaned.filter((size(temp_column) == 0) | col("text").rlike(r"\S")).drop(
        temp_column
    )


def _with_spans(documents: DataFrame, name: str, config: PassageConfig) -> DataFrame:
    documents = corpus.deduplicate_by_id(documents)
    texts = corpus.select_texts_with_id(documents)
    overlapping = _filter_overlapping_windows(
        _with_first_occurrence(_compute_windows(texts, config)), config.min_hashes
    )
    requests = checkpoint_and_release(_build_excerpt_requests(overlapping, "minhash"))
    findings = _verify_candidates(texts, requests, config, Candidate.match_minhashes)
    variant_matches = _match_variants(texts, _find_candidate_variants(findings), config)
    requests, count = checkpoint_and_count(
        _build_excerpt_requests(variant_matches, "window")
    )
    if count:
        # Add a margin because a duplicate may extend beyond the window that matched its source.
        variant_findings = _verify_candidates(
            texts, requests, config, Candidate.match_windows, config.width
        )
        findings = findings.union(variant_findings)
    spans, count = checkpoint_and_count(_merge_findings(findings))

    sorted_spans = sort_array(collect_list("span")).alias("spans")
    spans_by_doc = (
        spans.groupBy("doc_id")
        .agg(sorted_spans)
        .select(struct("doc_id", "spans").alias(name))
    )
    spans_by_doc = frames.broadcast_if_small(spans_by_doc, count)
    annotated = documents.join(spans_by_doc, col("doc_id") == col(name).doc_id, "left")
    empty_spans = array().cast(f"array<struct<{_SPAN_SCHEMA}>>")
    return annotated.withColumn(name, coalesce(col(name).spans, empty_spans))


def _iter_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield chunks of rows together with their tokenized ``text`` column."""
    for batch in batches:
        offset = 0
        for texts in chunk_by_size(encode_utf8(batch["text"])):
            yield batch.slice(offset, len(texts)), Words(texts)
            offset += len(texts)


def _compute_windows(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Compute compact windows, with one row per document and min-hash.

    If a min-hash repeats within a document, ``recurs`` is true and the row spans all its windows.
    """

    def extract_windows(batches: Batches) -> Batches:
        for rows, words in _iter_chunks(batches):
            shingles, offsets = words.shingles(config.shingle_words)
            windows = compact_windows(shingles, offsets, config)
            doc_indices = np.searchsorted(offsets, windows.centre, "right") - 1
            first, last = arrays.find_runs(windows.minhash + doc_indices)
            doc_offsets = offsets[doc_indices[first]]
            columns = {
                "doc_id": rows["doc_id"].to_numpy()[doc_indices[first]],
                "minhash": windows.minhash[first],
                "centre": (windows.centre[first] - doc_offsets).astype(np.int32),
                "first": (windows.first[first] - doc_offsets).astype(np.int32),
                "last": (windows.last[last] - doc_offsets).astype(np.int32),
                "recurs": last > first,
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, minhash long, centre int, first int, last int, recurs boolean"
    )
    return map_batches(texts, extract_windows, schema)


def _first_occurrences(windows: DataFrame, key: str) -> DataFrame:
    """Return the first occurrence of each key that appears more than once."""
    first = windows.groupBy(key).agg(
        F.min("doc_id").alias("source_id"),
        min_by("centre", "doc_id").alias("source_centre"),
        F.count("*").alias("occurrences"),
    )
    return first.filter("occurrences > 1")


def _with_first_occurrence(windows: DataFrame) -> DataFrame:
    """Join later windows to the first occurrence of each min-hash shared by multiple documents."""
    joined = frames.join_lookup(
        windows, _first_occurrences(windows, "minhash"), "minhash"
    )
    later_windows = joined.filter((col("doc_id") != col("source_id")) | col("recurs"))
    return later_windows.select(
        "doc_id", "minhash", "first", "last", "source_id", "source_centre"
    )


def _find_candidate_variants(findings: DataFrame) -> DataFrame:
    """Return the first occurrence of each candidate variant.

    Only keys that an unresolved passage shares with an earlier document are included.
    """
    variant_arrays = frames.filter_not_null(findings, "variants").select(
        "doc_id", "variants.*"
    )
    exploded = variant_arrays.select(
        "doc_id", inline(arrays_zip(*_VARIANT_FIELD_TYPES))
    )
    last_unresolved = F.max(when(expr(_IS_UNRESOLVED), col("doc_id"))).alias(
        "last_open"
    )
    keys = exploded.groupBy("key").agg(
        F.min("doc_id").alias("earliest"), last_unresolved
    )
    keys = keys.filter("earliest < last_open").drop("earliest")
    candidates = exploded.join(
        frames.broadcast_if_small(*checkpoint_and_count(keys)), "key"
    )
    first_positions = (
        min_by(name, "doc_id").alias(name) for name in VARIANT_POSITION_FIELDS
    )
    grouped = candidates.filter("doc_id <= last_open").groupBy("key", "variant")
    return checkpoint_and_release(
        grouped.agg(F.min("doc_id").alias("doc_id"), *first_positions)
    )


def _with_context_words(
    texts: DataFrame, variants: DataFrame, config: PassageConfig
) -> DataFrame:
    """Add ``words``, the word hashes within one passage length of each variant's centre."""
    variants = variants.withColumn(
        "origin", expr(f"greatest(centre - {config.width - 1}, 0)")
    )
    variants_by_doc = variants.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("variants")
    )
    variant_texts = corpus.filter_by_ids(texts, variants.select("doc_id").distinct())

    def extract_context(batches: Batches) -> Batches:
        for rows, words in _iter_chunks(batches):
            hashes, offsets = words.hashes, words.offsets
            variant_batch = pa.RecordBatch.from_struct_array(rows["variants"].flatten())
            doc_indices = np.repeat(
                np.arange(len(rows)), rows["variants"].value_lengths().to_numpy()
            )
            starts = offsets[doc_indices] + variant_batch["origin"].to_numpy()
            ends = (
                offsets[doc_indices] + variant_batch["centre"].to_numpy() + config.words
            )
            bounds = zip(
                starts.tolist(), ends.clip(max=offsets[doc_indices + 1]).tolist()
            )
            contexts = [hashes[start:end].tobytes() for start, end in bounds]
            yield variant_batch.append_column("words", pa.array(contexts, pa.binary()))

    fields = ", ".join(f"{name} {dtype}" for name, dtype in variants.dtypes)
    with_text = variant_texts.join(variants_by_doc, "doc_id")
    return map_batches(with_text, extract_context, f"{fields}, words binary")


def _match_variants(
    texts: DataFrame, variants: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return windows whose unresolved passage matches an earlier variant, with the source location.

    For each key, a tile compares the unresolved variants of one block (the queries) with all
    variants of another (the sources).
    """
    blocked = frames.with_hash_blocks(
        variants, ["key"], "variant", lit(1), BLOCK_VARIANTS
    )
    other_block = explode(sequence(lit(0), col("n_blocks") - 1))
    block_pairs = explode(
        array_distinct(array(array("block", "to"), array("to", "block")))
    )
    replicated = _with_context_words(texts, blocked, config).withColumn(
        "to", other_block
    )
    role_flags = {
        "asks": (col("tile")[0] == col("block")) & expr(_IS_UNRESOLVED),
        "only_asks": col("tile")[1] != col("block"),
    }
    tiled = (
        replicated.withColumn("tile", block_pairs)
        .withColumns(role_flags)
        .filter("asks OR NOT only_asks")
    )
    repartitioned = tiled.repartition(
        get_shuffle_partitions(texts.sparkSession), "key", "tile"
    )
    member = struct(
        "only_asks", "doc_id", *VARIANT_POSITION_FIELDS, "origin", "asks", "words"
    )
    tiles = repartitioned.groupBy("key", "tile").agg(
        sort_array(collect_list(member)).alias("members")
    )
    schema = arrow_schema(_VARIANT_MATCH_SCHEMA)

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            offset, members = 0, batch["members"]
            for sizes in chunk_by_size(
                members.value_lengths().to_pylist(), int, BLOCK_VARIANTS
            ):
                matches = Tiles(members.slice(offset, len(sizes)), config).partners()
                yield pa.RecordBatch.from_pylist(list(matches), schema)
                offset += len(sizes)

    return map_batches(
        tiles.select("members"), search_tiles, _VARIANT_MATCH_SCHEMA
    ).distinct()


def _build_excerpt_requests(windows: DataFrame, key: str) -> DataFrame:
    """Build one request per document and source, listing the source centre for each ``key``."""
    anchors = collect_list(struct(key, "source_centre")).alias("anchors")
    return windows.groupBy("doc_id", "source_id").agg(anchors)


def _filter_overlapping_windows(windows: DataFrame, min_hashes: int) -> DataFrame:
    """Keep windows that contain a passage covered by at least ``min_hashes`` windows."""
    bounds = stack(lit(2), col("first"), lit(1), col("last") + 1, lit(-1))
    events = windows.repartition("doc_id").select("*", bounds.alias("position", "step"))
    window_spec = Window.partitionBy("doc_id")
    overlap_count = F.sum("step").over(window_spec.orderBy("position"))
    flagged_events = events.withColumn(
        "deep", when(overlap_count >= min_hashes, col("position"))
    )
    next_overlap = F.min("deep").over(window_spec.orderBy(desc("position")))
    return (
        flagged_events.filter("step = 1")
        .withColumn("deep", next_overlap)
        .filter("deep <= last")
    )


def _extract_excerpts(
    texts: DataFrame, requests: DataFrame, config: PassageConfig, margin: int
) -> DataFrame:
    """Extract source words within one passage length plus ``margin`` of each request's windows."""
    cost = size("anchors") + _REQUEST_OVERHEAD
    blocked = frames.with_hash_blocks(
        requests, ["source_id"], "doc_id", cost, BLOCK_WINDOWS
    )
    blocks = blocked.select("source_id", "block").distinct()
    requested_blocks = frames.broadcast_if_small(*checkpoint_and_count(blocks))
    sources = texts.toDF("source_id", "text").join(requested_blocks, "source_id")
    request_list = collect_list(struct("doc_id", "anchors")).alias("requests")
    requests_by_block = blocked.groupBy("source_id", "block").agg(request_list)
    schema = arrow_schema(_EXCERPT_SCHEMA)
    radius = config.width + margin

    def iter_excerpts(rows: pa.RecordBatch, words: Words) -> Iterator[dict]:
        for row_index, source_hashes in enumerate(
            np.split(words.hashes, words.offsets[1:-1])
        ):
            for request in rows["requests"][row_index]:
                keys, centres = map(np.asarray, request["anchors"].values.flatten())
                ends = centres + radius + config.shingle_words - 1
                starts, ends = arrays.merge_intervals(
                    (centres - radius + 1).clip(min=0), ends
                )
                positions = arrays.ranges(
                    starts, ends.clip(max=len(source_hashes)) - starts
                )
                yield {
                    "doc_id": request["doc_id"].as_py(),
                    "source_id": rows["source_id"][row_index].as_py(),
                    "keys": keys,
                    "centres": np.searchsorted(positions, centres).astype(np.int32),
                    "words": source_hashes[positions].tobytes(),
                }

    def build_excerpt_batches(batches: Batches) -> Batches:
        for rows, words in _iter_chunks(batches):
            for chunk in chunk_by_size(
                iter_excerpts(rows, words), lambda excerpt: len(excerpt["words"])
            ):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    with_text = requests_by_block.join(sources, ["source_id", "block"])
    return map_batches(with_text, build_excerpt_batches, _EXCERPT_SCHEMA)


def _verify_candidates(
    texts: DataFrame,
    requests: DataFrame,
    config: PassageConfig,
    match: Callable[[Candidate, Excerpts], Repeats],
    margin: int = 0,
) -> DataFrame:
    """Verify candidates against their source excerpts and checkpoint the findings.

    Each row holds a confirmed span with a ``source_id``, an unresolved span with a
    ``fingerprint``, or a document's ``variants``.
    """
    # A window that recurs within its first document has no other source, so use a null source id.
    source = nullif("source_id", "doc_id").alias("source_id")
    excerpt_list = collect_list(struct(source, "keys", "centres", "words")).alias(
        "excerpts"
    )
    excerpts = (
        _extract_excerpts(texts, requests, config, margin)
        .groupBy("doc_id")
        .agg(excerpt_list)
    )
    candidates = corpus.filter_by_ids(texts, requests.select("doc_id").distinct())
    schema = arrow_schema(_FINDING_SCHEMA)

    def iter_spans(
        candidate: Candidate, source_excerpts: pa.ListScalar
    ) -> Iterator[tuple[int, int, dict]]:
        for start, end, source_id in match(
            candidate, _read_excerpts(source_excerpts.values)
        ):
            yield start, end, {"source_id": source_id}
        for start in candidate.possible_copies():
            yield start, start + config.width, {"fingerprint": candidate.prints[start]}

    def verify_batches(batches: Batches) -> Batches:
        for rows, words in _iter_chunks(batches):
            shingles, offsets = words.shingles(config.shingle_words)
            findings = []
            for row_index, doc_shingles in enumerate(np.split(shingles, offsets[1:-1])):
                document = {"doc_id": rows["doc_id"][row_index].as_py()}
                hashes = words.hashes[
                    words.offsets[row_index] : words.offsets[row_index + 1]
                ]
                candidate = Candidate(Text(hashes, doc_shingles), config, margin)
                for start, end, match_fields in iter_spans(
                    candidate, rows["excerpts"][row_index]
                ):
                    word_interval = (start, end + config.shingle_words - 1)
                    findings.append(
                        corpus.intervals_to_spans(words, row_index, [word_interval])[0]
                        | document
                        | match_fields
                    )
                if variants := candidate.variants():
                    findings.append(document | {"variants": variants})
            yield pa.RecordBatch.from_pylist(findings, schema)

    joined = candidates.join(excerpts, "doc_id")
    return checkpoint_and_release(map_batches(joined, verify_batches, _FINDING_SCHEMA))


def _read_excerpts(rows: pa.StructArray) -> Excerpts:
    source_ids, keys, centres, words = rows.flatten()
    offsets = keys.offsets.to_numpy()
    anchors = keys.flatten().to_numpy(), centres.flatten().to_numpy()
    return Excerpts(
        source_ids.to_pylist(), words.to_pylist(), offsets - offsets[0], *anchors
    )


def _merge_findings(findings: DataFrame) -> DataFrame:
    """Resolve fingerprinted spans, then merge overlapping or adjacent spans in each document."""
    unresolved = frames.filter_not_null(findings, "fingerprint").drop("source_id")
    earliest = unresolved.groupBy("fingerprint").agg(F.min("doc_id").alias("source_id"))
    resolved = frames.join_lookup(unresolved, earliest, "fingerprint").filter(
        "doc_id > source_id"
    )
    spans = frames.filter_not_null(findings, "source_id").unionByName(resolved)

    window_spec = Window.partitionBy("doc_id").orderBy("start_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        prev_max_end.isNull() | (prev_max_end < col("start_word")), col("start_word")
    )
    with_group_start = spans.withColumn("opens", group_start)
    with_group_id = with_group_start.withColumn(
        "stretch", F.max("opens").over(window_spec)
    )
    span = struct(
        F.min("start_word").alias("start_word"),
        F.max("end_word").alias("end_word"),
        F.min("start_byte").alias("start_byte"),
        F.max("end_byte").alias("end_byte"),
        F.min("source_id").alias("source_id"),
    )
    return (
        with_group_id.groupBy("doc_id", "stretch")
        .agg(span.alias("span"))
        .drop("stretch")
    )
