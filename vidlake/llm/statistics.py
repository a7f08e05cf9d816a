"""Document-level counts and ratios used as text quality features.

Words are split on ASCII whitespace and are case-sensitive. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from vidlake.llm import arrays
from vidlake.llm.words import Words, byte_class

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

# Exclude UTF-8 continuation bytes (0x80 to 0xBF) to count code points rather than bytes.
_COUNTED_BYTES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.,;:]"),
    "n_marks": byte_class(rb"[!?]"),
}

# Maps each ratio name to its (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stops": ("n_stops", "n_words"),
    "marks": ("n_marks", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}


def count(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute all counts, each as an array with one value per text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts words in a three-word window that occurs more than once in the
    text. ``n_stutters`` counts words equal to the preceding word.
    """
    words = Words(texts, fold_case=False)
    counts = {"n_words": words.counts}
    for name, table in _COUNTED_BYTES.items():
        flags = np.frombuffer(words.data.translate(table), np.uint8)
        counts[name] = np.add.reduceat(flags, words.text_starts[:-1], dtype=np.int64)

    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts["n_lines"] = np.array([len(lines) for lines in lines_by_text], np.int64)
    counts["n_dup_lines"] = counts["n_lines"] - [
        len(set(lines)) for lines in lines_by_text
    ]

    word_flags = {
        "n_short_words": words.ends - words.starts <= SHORT_WORD_BYTES,
        "n_stutters": _flag_consecutive_repeats(words),
        "n_repeat_words": _flag_repeated_windows(words),
    }
    for name, flags in word_flags.items():
        counts[name] = arrays.count_per_segment(flags, words.offsets)
    return counts


def compute_ratios(
    counts: Mapping[str, np.ndarray], pseudocounts: Mapping[str, float]
) -> np.ndarray:
    """Add ``pseudocounts`` to the counts, then return one row per text and one column per ratio."""
    smoothed = {
        name: values + pseudocounts.get(name, 0) for name, values in counts.items()
    }
    return np.column_stack(
        [
            smoothed[numerator] / smoothed[denominator]
            for numerator, denominator in RATIOS.values()
        ]
    )


def _flag_consecutive_repeats(words: Words) -> np.ndarray:
    flags = words.hashes == np.roll(words.hashes, 1)
    flags[words.offsets[:-1][words.counts > 0]] = False
    return flags


def _flag_repeated_windows(words: Words) -> np.ndarray:
    windows, offsets = words.shingles(REPEAT_WINDOW)
    keys = windows + arrays.offsets_to_segment_ids(offsets).astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    window_starts = arrays.ranges(words.offsets[:-1], np.diff(offsets))
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    flags = np.zeros(len(words.starts), bool)
    for word_offset in range(REPEAT_WINDOW):
        flags[repeated_starts + word_offset] = True
    return flags
