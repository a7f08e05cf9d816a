"""Detect and remove benchmark contamination in training documents.

Document words are streamed through a suffix automaton of the benchmark items, so no shuffle is
needed. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased,
so matching ignores differences in ASCII case, punctuation and whitespace.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, octet_length, zeroifnull

from vidlake.llm import arrays, corpus
from vidlake.llm.bloom import BloomFilter
from vidlake.llm.suffix_automaton import SuffixAutomaton
from vidlake.llm.tasks import arrow_schema, apply_arrow_udf, apply_text_udf
from vidlake.llm.words import LETTER_OR_DIGIT, Words, chunk_by_size, encode_utf8
from vidlake.operators import frames, ordering
from vidlake.storage import checkpoint

_MATCH_SCHEMA = (
    f"n_words long, spans array<struct<{corpus.SPAN_FIELDS}>>, "
    "item_ids array<string>, closes_up boolean"
)
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and memory limits for contamination detection.

    A match must have at least ``words`` words or cover ``item_share`` of a benchmark item.

    An automaton holds at most ``automaton_bytes`` of items, plus one item. A larger benchmark is
    searched in multiple passes, over only the documents flagged by a Bloom filter of at most
    ``screen_bytes``. Neither limit affects the result; a filter as large as the benchmark rules
    out nearly every clean document.
    """

    words: int = 10
    item_share: float = 1.0
    automaton_bytes: int = 2 << 20
    screen_bytes: int = 64 << 20

    def window(self, item_words: int) -> int:
        return max(
            min(self.words, item_words, math.ceil(self.item_share * item_words)), 1
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matching ``spans``, their ``item_ids`` and ``n_hit`` per row.

    ``benchmark`` has ``item_id`` and ``text``. ``n_hit`` counts the words in the spans, and
    ``item_ids`` are sorted as strings. A null text has no words, and an item without words matches
    nothing. An item with a null id produces spans but is not listed; duplicates are listed once.
    Each row is searched independently, even if its id is null or duplicated.
    """
    texts = documents.select("doc_id", "text")
    matched = _with_matches(texts, "found", benchmark, config, check_remainder=False)
    n_hit = corpus.count_span_words(col("found.spans")).alias("n_hit")
    return matched.select(
        "doc_id", "found.n_words", "found.spans", "found.item_ids", n_hit
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_share: float = 0.5,
) -> DataFrame:
    """Remove the spans that ``find_contamination`` reports, preserving all columns.

    A document is dropped if more than ``max_share`` of its words match, or if removing the spans
    would create a new match. Rows without matches, including null texts, are unchanged.
    """
    temp_col = corpus.temp_column_name(documents)
    result = col(temp_col)
    should_keep = (
        corpus.count_span_words(result.spans) <= max_share * result.n_words
    ) & ~result.closes_up
    retained = _with_matches(
        documents, temp_col, benchmark, config, check_remainder=True
    ).filter(should_keep)
    return corpus.with_spans_removed(retained, result.spans).drop(temp_col)


def _with_matches(
    rows: DataFrame,
    name: str,
    benchmark: DataFrame,
    config: MatchConfig,
    check_remainder: bool,
) -> DataFrame:
    """Add each text's match result as column ``name``, without materializing or shuffling clean rows."""

    def run_pass(df: DataFrame, items: DataFrame, search_remainder: bool) -> DataFrame:
        result = _search(
            _BenchmarkMatcher(items.toArrow(), config), col(name), search_remainder
        )
        return frames.with_column_evaluated_once(df, name, result)

    parts = _partition_benchmark(benchmark, config.automaton_bytes)
    if len(parts) == 1:
        initial = rows.withColumn(name, lit(None).cast(f"struct<{_MATCH_SCHEMA}>"))
        return run_pass(initial, parts[0], check_remainder)

    passes = [(part, False) for part in parts]
    if check_remainder:
        # The remaining text is only known after the last partition, so recheck it against the others.
        passes[-1:] = [(part, True) for part in reversed(parts)]
    prefiltered = frames.with_column_evaluated_once(
        rows, name, _prefilter_texts(parts, config)
    )
    candidates = checkpoint(prefiltered.filter(isnull(name)))
    for items, search_remainder in passes:
        candidates = checkpoint(run_pass(candidates, items, search_remainder))
    return frames.filter_not_null(prefiltered, name).union(candidates)


def _empty_match_result(n_words: int) -> dict:
    return {"n_words": n_words, "spans": [], "item_ids": [], "closes_up": False}


def _prefilter_texts(parts: list[DataFrame], config: MatchConfig) -> Column:
    """Return an empty match result for texts the Bloom filter rules out, and null for candidates."""
    bloom_filter = BloomFilter(
        min(len(parts) * config.automaton_bytes, config.screen_bytes)
    )
    window_sizes = set()
    for items in parts:
        words = Words(list(encode_utf8(items.toArrow()["text"])), LETTER_OR_DIGIT)
        item_windows = np.array(
            [config.window(count) for count in words.counts.tolist()]
        )
        for size in np.unique(item_windows[words.counts > 0]).tolist():
            hashes, offsets = words.shingles(size)
            bloom_filter.add(hashes[np.repeat(item_windows == size, np.diff(offsets))])
            window_sizes.add(size)
    result_type = pa.struct(arrow_schema(_MATCH_SCHEMA))

    def prefilter_chunk(chunk: list[bytes]) -> pa.Array:
        words = Words(chunk, LETTER_OR_DIGIT)
        is_candidate = np.zeros(len(chunk), bool)
        for hashes, offsets in map(words.shingles, window_sizes):
            is_candidate[
                np.searchsorted(offsets, bloom_filter.find(hashes), "right") - 1
            ] = True
        return pa.array(
            list(map(_empty_match_result, words.counts.tolist())),
            result_type,
            mask=is_candidate,
        )

    return apply_text_udf(prefilter_chunk, _MATCH_SCHEMA, col("text"))


def _partition_benchmark(benchmark: DataFrame, capacity: int) -> list[DataFrame]:
    """Split the benchmark into partitions of at most ``capacity`` bytes of text, plus one item."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter(col("text") != "")
    n_bytes = octet_length("text")
    if items.agg(zeroifnull(F.sum(n_bytes))).first()[0] <= capacity:
        return [items]
    distinct_items = checkpoint(items.distinct().withColumn("benchmark", lit(0)))
    with_totals = ordering.with_running_total(
        distinct_items, ["benchmark"], ["item_id", "text"], n_bytes
    )
    part = floor((col("running_total") - n_bytes) / capacity)
    partitioned = checkpoint(with_totals.select("item_id", "text", part.alias("part")))
    part_ids = partitioned.select("part").distinct().collect()
    return [partitioned.filter(col("part") == part_id) for (part_id,) in part_ids]


class _BenchmarkMatcher:
    """A suffix automaton with a word-hash prefilter that skips text which cannot match."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        words = Words(list(encode_utf8(items["text"])), LETTER_OR_DIGIT)
        item_words = map(words.spelled, words.offsets[:-1], words.offsets[1:])
        self.automaton = SuffixAutomaton(
            zip(items["item_id"].to_pylist(), item_words), config.window
        )
        self.maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe_known[words.hashes >> (64 - _FILTER_BITS)] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield the text index, start, end and item ids of each matching window.

        An out-of-vocabulary word resets the automaton, so only the runs between such words are
        scanned, and only if they are long enough to contain a window.
        """
        unknown = np.flatnonzero(~self.maybe_known[words.hashes >> (64 - _FILTER_BITS)])
        starts = np.sort(np.concatenate([words.offsets[:-1], unknown + 1]))
        ends = np.sort(np.concatenate([words.offsets[1:], unknown]))
        long_enough = ends - starts >= self.automaton.shortest_window
        starts = starts[long_enough]
        ends = ends[long_enough]
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        run_offsets = starts - words.offsets[text_indices]
        for text_index, start, end, offset in np.column_stack(
            [text_indices, starts, ends, run_offsets]
        ).tolist():
            for match_start, match_end, item_ids in self.automaton.occurrences(
                words.spelled(start, end)
            ):
                yield text_index, offset + match_start, offset + match_end, item_ids


def _remaining_text(text: bytes, spans: list[dict]) -> bytes:
    bounds = [
        0,
        *(span[key] for span in spans for key in ("start_byte", "end_byte")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _search(
    matcher: _BenchmarkMatcher, previous_result: Column, search_remainder: bool
) -> Column:
    result_type = pa.struct(arrow_schema(_MATCH_SCHEMA))

    def search_chunk(chunk: list[tuple[bytes, dict | None]]) -> pa.Array:
        words = Words([text for text, _ in chunk], LETTER_OR_DIGIT)
        results = [
            previous or _empty_match_result(count)
            for (_, previous), count in zip(chunk, words.counts.tolist())
        ]
        intervals_by_text = defaultdict(list)
        item_ids_by_text = defaultdict(set)
        for text_index, start, end, item_ids in matcher.occurrences(words):
            intervals_by_text[text_index].append((start, end))
            item_ids_by_text[text_index] |= item_ids
        for text_index, intervals in intervals_by_text.items():
            result = results[text_index]
            intervals += [
                (span["start_word"], span["end_word"]) for span in result["spans"]
            ]
            merged = zip(*arrays.merge_intervals(*np.array(intervals).T))
            result["spans"] = corpus.intervals_to_spans(words, text_index, merged)
            result["item_ids"] = sorted(
                item_ids_by_text[text_index].union(result["item_ids"]) - {None}
            )
        if search_remainder:
            matched = [
                (text, result)
                for (text, _), result in zip(chunk, results)
                if result["spans"]
            ]
            remaining = Words(
                [_remaining_text(text, result["spans"]) for text, result in matched],
                LETTER_OR_DIGIT,
            )
            for text_index, *_ in matcher.occurrences(remaining):
                matched[text_index][1]["closes_up"] = True
        return pa.array(results, result_type)

    def search_batch(texts: pa.Array, previous: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            zip(encode_utf8(texts), previous.to_pylist()), lambda row: len(row[0])
        )
        return pa.concat_arrays([search_chunk(chunk) for chunk in chunks])

    return apply_arrow_udf(
        search_batch, _MATCH_SCHEMA, col("text").cast("string"), previous_result
    )
