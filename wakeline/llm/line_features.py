"""Extract per-line surface features for the quality model, independent of vocabulary and language."""

import string

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import parent_indices
from wakeline.llm.crf import ChainBatch
from wakeline.llm.words import Words

_SENTENCE_ENDS = ".!?"
_PROSE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_MARKS,
    "exclamations": "!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_MARKS + _SENTENCE_ENDS
    ),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

FEATURES = (
    *_CHARACTER_CLASSES,
    "is_blank",
    "log_words",
    "log_word_length",
    "distinct_words",
    "stutters",
    "words_ending_in_symbols",
    "starts_with_capital",
    "ends_sentence",
)


class LineFeatures:
    """Per-line `features` and `sizes` (excluding whitespace) for a batch of texts, with line `counts` per text."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        data = np.frombuffer(words.data, np.uint8)
        char_classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
        line_offsets = np.concatenate(([0], np.flatnonzero(data == ord("\n")) + 1))
        first_word_indices = np.searchsorted(words.starts, line_offsets)
        word_counts = np.diff(first_word_indices)
        word_line_indices = parent_indices(word_counts)
        nonblank_lines = np.flatnonzero(word_counts)

        def sum_by_line(
            line_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(line_indices, weights, minlength=len(word_counts))

        self.counts = np.diff(np.searchsorted(line_offsets, words.text_starts))
        self.sizes = sum_by_line(word_line_indices, words.ends - words.starts)
        per_byte = 1 / self.sizes.clip(min=1)
        per_word = 1 / word_counts.clip(min=1)
        features = {
            name: np.diff(
                np.searchsorted(np.flatnonzero(char_classes == class_id), line_offsets)
            )
            * per_byte
            for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
        }
        line_word_keys = word_line_indices << 32 | (words.hashes() >> 32).view(np.int64)
        sorted_keys = np.sort(line_word_keys)
        last_bytes = data[words.ends[first_word_indices[nonblank_lines + 1] - 1] - 1]
        features |= {
            "is_blank": word_counts == 0,
            "log_words": np.log1p(word_counts),
            "log_word_length": np.log1p(self.sizes * per_word),
            "distinct_words": 1
            - sum_by_line(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32)
            * per_word,
            "stutters": sum_by_line(
                word_line_indices[1:][line_word_keys[1:] == line_word_keys[:-1]]
            )
            * per_word,
            "words_ending_in_symbols": sum_by_line(
                word_line_indices[
                    char_classes[words.ends - 1] == _get_character_class("#")
                ]
            )
            * per_word,
            "starts_with_capital": sum_by_line(
                nonblank_lines[
                    char_classes[words.starts[first_word_indices[nonblank_lines]]]
                    == _get_character_class("A")
                ]
            ),
            "ends_sentence": sum_by_line(
                nonblank_lines[np.isin(last_bytes, list(_SENTENCE_ENDS.encode()))]
            ),
        }
        self.features = np.column_stack([features[name] for name in FEATURES]).astype(
            np.float32
        )


def with_neighbours(features: np.ndarray, chains: ChainBatch) -> np.ndarray:
    """Append the previous and next line's features to each line. At a text boundary, the line's own are reused."""
    line_indices = np.arange(len(features))
    prev_indices = np.maximum(line_indices - 1, chains.offsets[chains.owners])
    next_indices = np.minimum(line_indices + 1, chains.offsets[chains.owners + 1] - 1)
    return np.hstack((features, features[prev_indices], features[next_indices]))


def _get_character_class(character: str) -> int:
    return _CLASS_OF_BYTE[ord(character)]
