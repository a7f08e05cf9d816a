import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from vidlake.llm.queries import load_vocabulary
from vidlake.llm.token_counts import (
    SPACE_MARKER,
    TokenCounter,
    Vocabulary,
    count_tokens,
)


def make_reference_counter(vocabulary):
    """Return a token counter backed by a full Unigram tokenizer with the same vocabulary."""
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda value: (
        len(tokenizer.encode(SPACE_MARKER + value.replace(" ", SPACE_MARKER)))
        if value
        else 0
    )


# Use a narrow score range so that ties are common.
_SCORES = st.dictionaries(
    st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=4),
    st.integers(-4, -1).map(float),
    min_size=1,
)


@settings(deadline=None, max_examples=500)
@given(_SCORES, st.booleans(), st.text("aabé? ", max_size=25))
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, doc_text
):
    vocabulary = Vocabulary(scores, byte_fallback)
    for sample in (doc_text, doc_text.replace(" ", "") * 70):
        assert TokenCounter(vocabulary).count(sample) == make_reference_counter(
            vocabulary
        )(sample)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    char_scores = dict.fromkeys(f"{SPACE_MARKER}abc", -1.0)
    vocabulary = Vocabulary({**char_scores, "bc": -2.0, f"{SPACE_MARKER}ab": -3.0})
    assert (
        TokenCounter(vocabulary).count("abc")
        == make_reference_counter(vocabulary)("abc")
        == 3
    )


def test_counts_tokens_for_every_row_with_real_vocabulary(spark):
    vocabulary = load_vocabulary()
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> indented:\n" + " " * 37 + "x",
        text(generate_words(1, 50_000)),
    ]
    input_rows = [(None, "no id"), (0, None), *enumerate(texts)]
    counts_df = count_tokens(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, input_rows)),
        vocabulary,
    )
    reference_counter = make_reference_counter(vocabulary)
    assert rows(counts_df) == [
        (doc_id, reference_counter(doc_text)) for doc_id, doc_text in input_rows
    ]
    assert rows(count_tokens(make_df(spark, DOCUMENTS_SCHEMA, []), vocabulary)) == []


def test_rejects_empty_vocabulary():
    with pytest.raises(ValueError):
        TokenCounter(Vocabulary({}))
