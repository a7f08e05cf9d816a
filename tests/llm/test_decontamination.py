import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_words,
    split,
    text,
    windows,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, rows
from vidlake.llm import arrays, decontamination
from vidlake.llm.bloom import BloomFilter
from vidlake.llm.decontamination import MatchConfig, decontaminate, find_contamination
from vidlake.llm.suffix_automaton import SuffixAutomaton
from vidlake.storage import checkpoint

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_occurrences(words, items, window_size_fn):
    for item_id, item_words in items:
        size = window_size_fn(len(item_words))
        item_ngrams = set(windows(item_words, size)) if item_words else set()
        for start, ngram in enumerate(windows(words, size)):
            if ngram in item_ngrams:
                yield start, start + size, item_id


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd", max_size=30))
def test_automaton_finds_longest_matches_and_all_occurrences(items, words):
    window_size_fn = MatchConfig(words=4).window
    automaton = SuffixAutomaton(enumerate(items), window_size_fn)
    for end, (_, length) in enumerate(automaton.longest_matches(words), 1):
        match_lengths = (
            end - i for i in range(end) if any(words[i:end] in item for item in items)
        )
        assert length == max(match_lengths, default=0)
    actual = {
        (start, end, item_id)
        for start, end, item_ids in automaton.occurrences(words)
        for item_id in item_ids
    }
    assert actual == set(reference_occurrences(words, enumerate(items), window_size_fn))


@pytest.mark.parametrize(
    "limits", [MatchConfig(), MatchConfig(item_share=0.5, automaton_bytes=300)]
)
def test_contamination_matches_brute_force_search(spark, limits):
    item = generate_words(1, 40)
    other_item = generate_words(2, 12)
    items = [
        (2, text(item)),
        (10, text(item[25:], other_item)),
        (3, "Two, words!"),
        (3, "two words"),
    ]
    items += [(4, None), (5, "?!"), (None, "one"), (6, text(other_item[:6]))]
    texts = [
        *EDGE_CASE_TEXTS,
        text(generate_words(3, 20), item, generate_words(4, 20)),
        "-".join(item[3:13]).replace("a", "A"),
        text(item[:9]),
        text(item[9:15], generate_words(5, 1), other_item[:3]),
        text(generate_words(6, 100_000), item[30:], other_item),
    ]
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, items), "part", "doc_id"
    )
    result_df = find_contamination(
        with_conflicting_columns(make_documents_df(spark, texts)), benchmark_df, limits
    )
    expected = []
    tokenized_items = [
        (item_id, split(content, WORD_PATTERN)) for item_id, content in items
    ]
    for doc_id, words in enumerate(split(content, WORD_PATTERN) for content in texts):
        hits = list(reference_occurrences(words, tokenized_items, limits.window))
        hit_positions = {i for start, end, _ in hits for i in range(start, end)}
        item_ids = sorted({str(item_id) for *_, item_id in hits if item_id is not None})
        expected.append((doc_id, len(words), len(hit_positions), item_ids))
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize("limits", [MatchConfig(), MatchConfig(automaton_bytes=50)])
def test_removes_matching_spans_and_drops_heavily_contaminated_documents(spark, limits):
    item = generate_words(1, 12)
    other_item = generate_words(2, 12)
    clean_words = generate_words(3, 30)
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, text(item)), (2, text(other_item))]
    )
    records = [
        (1, text(clean_words)),
        (1, text(clean_words)),
        (2, None),
        (3, text(clean_words[:5], item)),
    ]
    records += [
        (4, text(clean_words, other_item[:6], item, other_item[6:])),
        (None, f"{text(clean_words)}: {text(item)}. É"),
    ]
    records += [(5, text(clean_words, item[:6], other_item, item[6:]))]
    cleaned_df = decontaminate(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, records)),
        benchmark_df,
        limits,
    )
    assert physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    assert assert_columns_preserved(cleaned_df) == [
        *records[:3],
        (None, f"{text(clean_words)}: . É"),
    ]

    char_counts_df = make_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, n_chars int",
        [(1, "é", 7), (2, text(item, clean_words), 7)],
    )
    expected = [(1, 7), (2, len(text(clean_words)) + 1)]
    assert (
        rows(decontaminate(char_counts_df, benchmark_df), "doc_id", "n_chars")
        == expected
    )


@pytest.mark.parametrize(("screen_bytes", "suspects"), [(1 << 20, 2), (1, 302)])
def test_large_benchmark_is_matched_only_against_candidate_documents(
    spark, monkeypatch, screen_bytes, suspects
):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    items = [generate_words(seed, 30) for seed in range(20)]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(map(text, items))))
    texts = [
        text(items[0][:10]),
        text(items[9]),
        *(text(generate_words(100 + n, 40)) for n in range(300)),
    ]
    limits = MatchConfig(automaton_bytes=3000, screen_bytes=screen_bytes)
    actual = rows(
        find_contamination(make_documents_df(spark, texts), benchmark_df, limits),
        "n_words",
        "n_hit",
    )
    assert actual == [(10, 10), (30, 30), *[(40, 0)] * 300]
    assert {df.count() for df in checkpoints if "doc_id" in df.columns} == {suspects}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = arrays.mix64(np.arange(1_000_000, dtype=np.uint64))
    bloom_filter = BloomFilter(60_000)
    bloom_filter.add(hashes[:10_000])
    hit_indices = bloom_filter.find(hashes)
    assert (
        hit_indices[:10_000].tolist() == list(range(10_000))
        and len(hit_indices) < 10_020
    )


def test_empty_inputs_return_no_hits(spark):
    empty_benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert rows(
        find_contamination(make_documents_df(spark, ["a b"]), empty_benchmark_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert rows(decontaminate(make_documents_df(spark, []), benchmark_df)) == []
