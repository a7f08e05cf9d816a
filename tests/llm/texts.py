"""Synthetic test documents and simple reference helpers for tokenizing them."""

import random
import re
import string

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two  WORDS",
    "two words",
    "no break space \x1c\x85 \x00",
    "ÉCOLE école 😀😀 é 日本語",
    "x" * 70_000,
    "a a a a a a a a\na a a a a a a a\n\n \n \n",
    "#*$%&|<> <b>\r\n<b>\r\n<b>",
]

# Column names that can collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "_work",
    "_WORK_",
    "count",
    "found",
    "kept",
    "n_tokens",
    "node",
    "quality",
    "row",
    "score",
    "spans",
    "with.dot",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed, count, vocabulary=50_000):
    """Generate a deterministic list of synthetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeiostnrlé")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(count)
    ]


def text(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def replace_words(words, *positions, mark="new"):
    return [
        f"{mark}{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def split(value, pattern=r"[^\x20\x09-\x0D]+", fold_case=True):
    return re.findall(pattern, (value or "").translate(_LOWER if fold_case else {}))


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def make_documents_df(spark, texts):
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def assert_columns_preserved(df):
    """Assert that a filter preserved its input columns, and return the (doc_id, text) pairs."""
    table = df.toArrow()
    assert table.schema.names == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {
        value for name in CONFLICTING_COLUMNS for value in table[name].to_pylist()
    } == {"mine"}
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), key=repr)
