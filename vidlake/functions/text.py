"""Tokenisation and text cleanup. Text is lower-cased but never Unicode-normalised or truncated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

# Java regular expressions, in which \s matches only ASCII whitespace.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}\p{Nd}]*"
_HASHTAG_PATTERN = r"(?:^|\s)#([\p{L}\p{M}\p{Nd}_]+)"
_IRREGULAR_SPACE_PATTERN = r"\s{2,}|[\s&&[^ ]]"


def words(text: Column | str) -> Column:
    """Extract all words, keeping duplicates: a letter followed by any letters, marks or digits."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags, without the leading ``#``."""
    tags = regexp_extract_all(text, lit(_HASHTAG_PATTERN), 1)
    return array_distinct(transform(tags, lower))


def wording(text: Column | str) -> Column:
    """Normalise case and whitespace, which often differ between duplicates of a text."""
    return trim(regexp_replace(lower(text), _IRREGULAR_SPACE_PATTERN, " "))
