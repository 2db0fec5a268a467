"""Vectorised word splitting and hashing of words and n-grams, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from wakeline.llm.arrays import lengths_to_offsets, parent_indices, mix64
from wakeline.llm.batches import make_sliced_udf

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


class Words:
    """The words in a batch of texts, indexed consecutively. A word is a maximal run of bytes not in `separators`.

    `data` holds the newline-terminated texts, which begin at the byte offsets in `text_starts`. Word `i` is
    `data[starts[i]:ends[i]]`, and text `t` has `counts[t]` words starting at word index `offsets[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.text_starts = _to_line_buffer(texts)
        in_word = np.frombuffer(
            self.data.translate(_build_word_byte_table(separators)), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def passage(self, start: int, stop: int) -> bytes:
        """Return the text from word `start` up to, but excluding, word `stop`."""
        return self.data[self.starts[start] : self.ends[stop - 1]]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_spans(self.data, self.starts, self.ends - self.starts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each whole string."""
    data, starts = _to_line_buffer(strings)
    return _hash_spans(data, starts[:-1], np.diff(starts) - 1)


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each word. Hashes are invalid where it overruns its text."""
    return mix64(
        _polynomial_hashes(
            np.concatenate((word_hashes, np.zeros(length - 1, np.uint64))), length
        )
    )


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return make_sliced_udf(lambda texts: [Words(texts).counts], "words bigint")(text)[
        "words"
    ]


def _to_line_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    lines = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    starts = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    return lines.buffers()[2][: starts[-1]].to_pybytes() if len(lines) else b"", starts


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans. Short spans are hashed in vectorised eight-byte steps; long ones fall back to xxHash."""
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    prefixes = chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def _polynomial_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute polynomial rolling hashes in O(log `length`) passes by recursively combining half-length hashes."""
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = _polynomial_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_MULTIPLIER, half, 2**64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_MULTIPLIER) + hashes[length - 1 :]
        if length % 2
        else combined
    )


def _build_word_byte_table(separators: bytes) -> bytearray:
    table = bytearray([1]) * 256
    for byte in separators:
        table[byte] = 0
    return table
