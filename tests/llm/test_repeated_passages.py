import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_words,
    text,
    windows,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from vidlake.llm import arrays, repeated_passages
from vidlake.llm.compact_windows import PassageConfig, compact_windows
from vidlake.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from vidlake.llm.words import Words


def cartesian_tree(values, left, right):
    """Return each node's index with the first and last index of its subtree."""
    if left > right:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    descendants = cartesian_tree(values, left, root - 1) + cartesian_tree(
        values, root + 1, right
    )
    return [(root, left, right), *descendants]


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 11))
def test_compact_windows_match_wide_cartesian_tree_nodes(tokens, width):
    shingles = arrays.mix64(np.array(tokens, np.uint64))
    config = PassageConfig(words=width, shingle_words=1, hashes=1, min_hashes=1)
    actual = compact_windows(shingles, np.array([0, len(tokens)]), config)
    tree = cartesian_tree(shingles * arrays.odd_seeds(1), 0, len(tokens) - 1)
    # A node's passages lie within its subtree and include the node itself.
    expected = [
        (root, max(left, root - width + 1), min(root, right - width + 1))
        for root, left, right in tree
        if right - left + 1 >= width
    ]
    assert sorted(zip(actual.centre, actual.first, actual.last)) == sorted(expected)


def collect_repeated_passages(spark, texts, config=PassageConfig()):
    df = with_conflicting_columns(make_documents_df(spark, texts))
    return find_repeated_passages(df, config).toArrow().sort_by("doc_id").to_pylist()


def get_span_tuples(row):
    return [
        (span["start_word"], span["end_word"], span["source_id"])
        for span in row["spans"]
    ]


def minhashes(words):
    """Return the set of MinHash values for each 50-word passage."""
    shingles, _ = Words([text(words).encode()]).shingles(5)
    hashes = shingles[:, None] * arrays.odd_seeds(4)
    return [
        set(hashes[start : start + 46].min(axis=0)) for start in range(len(words) - 49)
    ]


def test_later_duplicate_passages_are_removed_at_exact_word_boundaries(spark):
    passage = generate_words(1, 120)
    long_doc = generate_words(2, 100_000)
    cases = [
        (text(generate_words(3, 70), passage, generate_words(4, 70)), []),
        (text(["Früh"], passage, ["😀"]), [(1, 121, 0)]),
        (
            text(generate_words(5, 60), passage[10:60], generate_words(6, 60)),
            [(60, 110, 0)],
        ),
        (text(generate_words(7, 60), passage[10:59], generate_words(8, 60)), []),
        (
            text(
                generate_words(9, 30),
                replace_words(passage, 30, 90),
                generate_words(10, 30),
            ),
            [(30, 150, 0)],
        ),
        (text(replace_words(passage, *range(0, 120, 15), mark="far")), []),
        (text(generate_words(11, 80) * 2), []),
        (text(["la"] * 300), []),
        (text(generate_words(12, 5), ["LA"] * 60), [(5, 65, 7)]),
        (text(long_doc), []),
        (
            text(long_doc[-55:], generate_words(13, 20), long_doc[:55]),
            [(0, 55, 9), (75, 130, 9)],
        ),
        *((doc_text, []) for doc_text in EDGE_CASE_TEXTS * 2),
    ]
    actual = collect_repeated_passages(spark, [doc_text for doc_text, _ in cases])
    for row, (doc_text, spans) in zip(actual, cases, strict=True):
        assert [
            (s["start_word"], s["end_word"], s["source_id"]) for s in row["spans"]
        ] == spans
        assert row["n_removed_words"] == sum(end - start for start, end, _ in spans)
        assert spans or row["text"] == doc_text
    assert actual[1]["text"] == "Früh  😀"


def test_finds_all_exact_duplicates_in_repetitive_corpus(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_WINDOWS", 200)
    rng = random.Random(1)
    fragments = [generate_words(seed, rng.randint(3, 14)) for seed in range(7)]
    docs = [sum(rng.choices(fragments, k=rng.randint(1, 9)), []) for _ in range(150)]
    actual = collect_repeated_passages(
        spark, [text(words) for words in docs], PassageConfig(words=20, shingle_words=3)
    )
    seen = {}
    for words, row in zip(docs, actual, strict=True):
        shingles_by_passage = {
            passage: set(windows(passage, 3)) for passage in windows(words, 20)
        }
        exact_positions, near_positions = set(), set()
        for start, passage in enumerate(windows(words, 20)):
            shingles = shingles_by_passage[passage]
            if passage in seen:
                exact_positions.update(range(start, start + 20))
            if any(
                5 * len(shingles & other) >= 4 * len(shingles | other)
                for other in seen.values()
            ):
                near_positions.update(range(start, start + 20))
        removed_positions = {
            pos
            for span in row["spans"]
            for pos in range(span["start_word"], span["end_word"])
        }
        assert exact_positions <= removed_positions <= near_positions
        seen |= shingles_by_passage


def test_finds_near_duplicates_when_every_source_shingle_appeared_earlier(spark):
    originals = [generate_words(seed, 96) for seed in range(20)]
    shingle_docs = [
        text(shingle * 12) for words in originals for shingle in windows(words, 5)
    ]
    # The edit leaves no run of 50 unchanged words, so there is no exact match.
    near_duplicates = [
        text(generate_words(100 + n, 30), replace_words(words, 48))
        for n, words in enumerate(originals)
    ]
    actual = collect_repeated_passages(
        spark, [*shingle_docs, *map(text, originals), *near_duplicates]
    )
    spans = [
        [(s["start_word"], s["end_word"], s["source_id"]) for s in r["spans"]]
        for r in actual
    ]
    assert not any(spans[:-20])
    assert spans[-20:] == [[(30, 126, len(shingle_docs) + i)] for i in range(20)]


def test_earlier_less_similar_variant_does_not_mask_near_duplicate(spark):
    originals = [generate_words(seed, 50) for seed in range(30)]
    less_similar = [replace_words(words, 5, 44, mark="far") for words in originals]
    near_duplicates = [replace_words(words, 25) for words in originals]
    actual = collect_repeated_passages(
        spark, [text(words) for words in less_similar + originals + near_duplicates]
    )
    candidates = [
        n
        for n in range(30)
        if len(minhashes(originals[n])[0] & minhashes(near_duplicates[n])[0]) >= 2
    ]
    assert len(candidates) > 25
    assert not any(row["spans"] for row in actual[:60])
    assert [get_span_tuples(actual[60 + n]) for n in candidates] == [
        [(0, 50, 30 + n)] for n in candidates
    ]


@pytest.mark.parametrize(("min_hashes", "block"), [(2, 2048), (1, 5), (3, 5)])
def test_compares_all_earlier_variants_that_meet_minhash_threshold(
    spark, monkeypatch, min_hashes, block
):
    monkeypatch.setattr(repeated_passages, "BLOCK_VARIANTS", block)
    rng = random.Random(2)

    def make_variant():
        return replace_words(
            generate_words(rng.randrange(2), 60), *rng.sample(range(5, 55, 7), 3)
        )

    docs = [
        make_variant() + generate_words(100 + i, 3) + make_variant() for i in range(25)
    ]
    actual = collect_repeated_passages(
        spark, [text(words) for words in docs], PassageConfig(min_hashes=min_hashes)
    )
    seen = []
    for words, row in zip(docs, actual, strict=True):
        doc_passages = [
            (p, set(windows(p, 5)), m)
            for p, m in zip(windows(words, 50), minhashes(words))
        ]
        required, allowed = set(), set()
        for start, (passage, shingles, signature) in enumerate(doc_passages):
            for other_passage, other_shingles, other_signature in seen:
                if (shared := shingles & other_shingles) and 5 * len(shared) >= 4 * len(
                    shingles | other_shingles
                ):
                    allowed.update(range(start, start + 50))
                    same_ends = (
                        passage[:5] + passage[-5:]
                        == other_passage[:5] + other_passage[-5:]
                    )
                    if same_ends and len(signature & other_signature) >= min_hashes:
                        required.update(range(start, start + 50))
        assert (
            required
            <= {
                pos
                for start, end, _ in get_span_tuples(row)
                for pos in range(start, end)
            }
            <= allowed
        )
        seen += doc_passages


def test_edit_near_boundary_does_not_shorten_near_duplicate_span(spark):
    edits = [
        *(
            (lambda words, pos=pos: replace_words(words, pos), (0, 52))
            for pos in (1, 3, 4, 47, 48, 50)
        ),
        (lambda words: replace_words(words, 1, 3), (0, 52)),
        (lambda words: words[:3] + words[4:], (0, 51)),
        (lambda words: [*words[:49], "added", *words[49:]], (0, 53)),
        (lambda words: replace_words(words, 0, 1), (2, 52)),
        (lambda words: replace_words(words, 0, 1, 2), None),
    ]
    originals = [generate_words(seed, 52) for seed in range(len(edits))]
    near_duplicates = [edit(words) for (edit, _), words in zip(edits, originals)]
    # These earlier documents are also similar, but their matching spans are too short.
    short_matches = [
        replace_words(words, 0, 1, 50, 51, mark="far") for words in originals
    ]
    for earlier_docs in ([], short_matches):
        actual = collect_repeated_passages(
            spark, [text(words) for words in earlier_docs + originals + near_duplicates]
        )
        expected = [
            [(*span, len(earlier_docs) + n)] if span else []
            for n, (_, span) in enumerate(edits)
        ]
        assert [get_span_tuples(row) for row in actual[-len(edits) :]] == expected
        assert not any(row["spans"] for row in actual[: -len(edits)])


def test_removal_preserves_columns_and_drops_fully_duplicated_documents(spark):
    passage = text(generate_words(1, 90))
    input_rows = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, f"own {passage}"),
        (4, None),
        (None, passage),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    )
    assert assert_columns_preserved(deduplicated_df) == [
        (1, passage),
        (3, "own "),
        (4, None),
        (None, passage),
    ]


def test_empty_input_returns_no_passages(spark):
    assert rows(find_repeated_passages(make_documents_df(spark, []))) == []
