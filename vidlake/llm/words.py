"""Vectorized tokenization and word hashing for batches of UTF-8 text, in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash

from vidlake.llm import arrays

T = TypeVar("T")

# Process text in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_LONG_WORD_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table mapping bytes that match ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int] = len, capacity: int = CHUNK_BYTES
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items totaling about ``capacity``. Items are never split."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= capacity:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def encode_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating nulls as empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


class Words:
    """A tokenized batch of texts. Text i spans word indices ``offsets[i]:offsets[i + 1]``.

    A word is a run of bytes in the byte class ``word_bytes``. ``fold_case`` lowercases ASCII only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_bytes: bytes = NOT_SPACE,
        fold_case: bool = True,
    ):
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if fold_case else joined
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = 1 + arrays.lengths_to_offsets(
            [len(text) + 1 for text in texts]
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def spelled(self, start_idx: int, end_idx: int) -> list[bytes]:
        """Return the bytes of each word from ``start_idx`` to ``end_idx`` (exclusive)."""
        bounds = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
        )
        return [self.data[start:stop] for start, stop in bounds]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array(
            [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * arrays.GOLDEN_GAMMA
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending] + offset]
                & masks[(lengths[pending] - offset).clip(max=8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ block)
            pending = np.flatnonzero(lengths > offset + 8)
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``size``-word shingles and the per-text offsets."""
        num_windows = max(len(self.starts) - size + 1, 0)
        rolling_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(size):
            rolling_hashes *= arrays.GOLDEN_GAMMA
            rolling_hashes += self.hashes[offset : offset + num_windows]
        counts = (self.counts - size + 1).clip(min=0)
        shingle_hashes = rolling_hashes[arrays.ranges(self.offsets[:-1], counts)]
        return arrays.mix64(shingle_hashes), arrays.lengths_to_offsets(counts)
