import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    split,
    windows,
    with_conflicting_columns,
)
from tests.support import make_df
from vidlake.llm import arrays, corpus
from vidlake.llm.words import Words

_PIECES = ["a", "A", "é", "\x00", " ", "\n", "abcdefgh", "x" * 31]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_PIECES), max_size=20).map("".join), max_size=5
)


@settings(deadline=None)
@given(_TEXTS, st.integers(1, 3))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    hashes, offsets = Words([text.encode() for text in texts]).shingles(size)
    expected = [windows(split(text), size) for text in texts]
    assert list(np.diff(offsets)) == [len(doc_shingles) for doc_shingles in expected]
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_intervals(starts, starts + lengths)
    assert list(arrays.ranges(merged_starts, merged_ends - merged_starts)) == sorted(
        set(arrays.ranges(starts, lengths))
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_connected_components_label_shuffled_path_with_min_node_id():
    path = np.random.default_rng(1).permutation(500)
    assert list(arrays.label_components(501, path[1:], path[:-1])) == [0] * 500 + [500]


def test_deduplicate_by_id_keeps_max_text(spark):
    input_rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
    ]
    deduplicated_df = corpus.deduplicate_by_id(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows))
    )
    assert assert_columns_preserved(deduplicated_df) == [
        (1, "b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
    ]
