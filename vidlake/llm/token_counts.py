"""Count tokens for a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds the pieces that occur in a word. The Viterbi recurrence then tracks
only the best score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from vidlake.llm import arrays
from vidlake.llm.aho_corasick import Automaton
from vidlake.llm.tasks import Batches, map_batches
from vidlake.llm.words import chunk_by_size, encode_utf8

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A unigram tokenizer scores an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0

# Words are deduplicated within chunks of this size, so each distinct word is processed once.
CHUNK_BYTES = 8 << 20
# Maximum word length in characters, and batch size, for the vectorised Viterbi pass.
SHORT_WORD_LENGTH = 64
WORD_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per byte; otherwise a run of
    them counts as one token. ``model`` is a SentencePiece model used to normalise texts. Without
    it, each text gets a leading space and spaces are replaced with ``SPACE_MARKER``.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Vocabulary:
        """Load a model file's regular pieces. Special token names are treated as plain text."""
        model = Path(path).read_bytes()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        piece_ids = range(sp.get_piece_size())
        scores = {
            sp.id_to_piece(piece_id): sp.get_score(piece_id)
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        return cls(scores, any(map(sp.is_byte, piece_ids)), model)


class TokenCounter:
    """Counts tokens using the tokenizer's own segmentation rules.

    At each position, the pieces ending there are tried from longest to shortest, followed by the
    unknown character. Only a strictly better score replaces an earlier one, so ties go to the path
    with the longest final piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = list(vocabulary.scores)
        if not pieces:
            raise ValueError("the vocabulary has no pieces")
        self.automaton = Automaton(pieces)
        self.lengths = np.array([len(piece) for piece in pieces])
        self.scores = np.array(list(vocabulary.scores.values()), float)
        self.unknown_score = float(self.scores.min()) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        self.normaliser = None
        if vocabulary.model:
            self.normaliser = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.model
            )
        # Words can be counted independently only if no token spans a word boundary.
        has_inner_space = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        self.by_words = SPACE_MARKER in vocabulary.scores and not has_inner_space

    def count(self, text: str | None) -> int:
        return int(self.count_all([(text or "").encode()])[0])

    def count_all(self, texts: list[bytes]) -> np.ndarray:
        words, offsets = self._split([self._normalised(text) for text in texts])
        encoded = words.dictionary_encode()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        longest_first = np.argsort(-lengths)
        num_long_words = np.count_nonzero(lengths > SHORT_WORD_LENGTH)
        counts = np.zeros(len(lengths), np.int64)
        for word_id in longest_first[:num_long_words]:
            counts[word_id] = self._viterbi(encoded.dictionary[word_id].as_py())
        for batch_start in range(num_long_words, len(lengths), WORD_BATCH_SIZE):
            word_ids = longest_first[batch_start : batch_start + WORD_BATCH_SIZE]
            codes = _code_points(encoded.dictionary.take(word_ids))
            counts[word_ids] = self._viterbi_side_by_side(codes, lengths[word_ids])
        return np.diff(
            arrays.lengths_to_offsets(counts[encoded.indices.to_numpy()])[offsets]
        )

    def _normalised(self, text: bytes) -> bytes:
        if self.normaliser is not None:
            return self.normaliser.normalize(text)
        return (b" " + text).replace(b" ", SPACE_MARKER.encode()) if text else b""

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading spaces, and each text's word offset."""
        data = b"".join(texts)
        text_starts = arrays.lengths_to_offsets([len(text) for text in texts])
        is_word_start = np.zeros(len(data) + 1, bool)
        if self.by_words:
            raw, (first, second, third) = (
                np.frombuffer(data, np.uint8),
                SPACE_MARKER.encode(),
            )
            is_word_start[:-3] = (
                (raw[:-2] == first) & (raw[1:-1] == second) & (raw[2:] == third)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        is_word_start[text_starts] = True
        bounds = np.flatnonzero(is_word_start)
        buffers = pa.py_buffer(bounds), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)
        return words, np.searchsorted(bounds, text_starts)

    def _viterbi(self, word: str) -> int:
        """Count a word's tokens. ``best[i]`` and ``counts[i]`` track the best path to offset i."""
        lengths = self.lengths.data
        scores = self.scores.data
        shorter = self.automaton.shorter.data
        best, counts, prev_unknown = [0.0], [0], False
        for character, piece in zip(word, self.automaton.longest_matches(word)):
            max_score, count, length = -math.inf, 0, 0
            while piece >= 0:
                length = lengths[piece]
                if best[-length] + scores[piece] > max_score:
                    max_score = best[-length] + scores[piece]
                    count = counts[-length] + 1
                piece = shorter[piece]
            is_unknown = length != 1 and best[-1] + self.unknown_score > max_score
            if is_unknown:
                cost = (
                    len(character.encode()) if self.byte_fallback else not prev_unknown
                )
                max_score = best[-1] + self.unknown_score
                count = counts[-1] + cost
            best.append(max_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]

    def _viterbi_side_by_side(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run vectorised Viterbi with one column per word. Words must be sorted longest first."""
        num_words = len(lengths)
        starts = arrays.lengths_to_offsets(lengths)
        best = np.full((lengths[0] + 1, num_words), -np.inf)
        counts = np.zeros(best.shape, np.int16)
        best[0] = 0
        states = np.zeros(num_words, np.int64)
        prev_unknown = np.zeros(num_words, bool)
        for end in range(1, lengths[0] + 1):
            word_ids = np.arange(np.count_nonzero(lengths >= end))
            code = codes[starts[word_ids] + end - 1]
            states = self.automaton.step_all(states[word_ids], code)
            unknown_score = best[end - 1, word_ids] + self.unknown_score

            pieces = self.automaton.longest[states]
            while len(matching := np.flatnonzero(pieces >= 0)):
                word_ids = word_ids[matching]
                pieces = pieces[matching]
                length = self.lengths[pieces]
                predecessors = (end - length) * num_words + word_ids
                score = best.take(predecessors) + self.scores[pieces]
                improved = np.flatnonzero(score > best[end][word_ids])
                best[end][word_ids[improved]] = score[improved]
                counts[end][word_ids[improved]] = (
                    counts.take(predecessors[improved]) + 1
                )
                unknown_score[word_ids[length == 1]] = -np.inf
                pieces = self.automaton.shorter[pieces]

            is_unknown = unknown_score > best[end, : len(code)]
            word_ids = np.flatnonzero(is_unknown)
            cost = (
                _utf8_lengths(code[word_ids])
                if self.byte_fallback
                else ~prev_unknown[word_ids]
            )
            best[end, word_ids] = unknown_score[word_ids]
            counts[end, word_ids] = counts[end - 1, word_ids] + cost
            prev_unknown = is_unknown
        return counts[lengths, np.arange(num_words)]


def _code_points(words: pa.Array) -> np.ndarray:
    """Return the Unicode code points of the concatenated words."""
    word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
    text = pc.binary_join(word_list, pa.scalar("", words.type))[0].as_py()
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _utf8_lengths(codes: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], codes, "right")


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row's full text, excluding special tokens.

    Null and empty texts have zero tokens. Rows are counted independently, even if their ids are
    null or duplicated. No shuffle is required.
    """
    counter = TokenCounter(vocabulary)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            chunks = chunk_by_size(encode_utf8(batch["text"]), capacity=CHUNK_BYTES)
            counts = np.concatenate([counter.count_all(chunk) for chunk in chunks])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})

    text = make_valid_utf8(col("text").cast("string")).alias("text")
    texts = documents.select(col("doc_id").cast("long"), text)
    return map_batches(texts, process_batches, "doc_id long, n_tokens long")
