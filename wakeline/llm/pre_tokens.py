"""Split texts into pre-tokens: the normalised substrings that a tokenizer encodes independently of each other."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wakeline.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from wakeline.llm.words import WHITESPACE

# The letters of the Latin, Greek and Cyrillic blocks, none of which combine under normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# An apostrophe may start a contraction, which is left to the tokenizer.
_PUNCTUATION = string.punctuation.replace("'", "")


class PreTokenizer:
    """Produces the same pre-tokens as a `tokenizers.Tokenizer`. Each added token is a separate pre-token.

    The library takes microseconds per word. If a probe shows that the tokenizer drops whitespace, lowercases and splits
    letters from punctuation, plain words such as `Hello,` take an Arrow fast path and only the rest use the library.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_literal = (
            not (token.lstrip or token.rstrip or token.single_word)
            for token in added_tokens
        )
        is_normalized = self._normalizer is not None and any(
            token.normalized for token in added_tokens
        )
        if self._splitter is None or is_normalized or not all(is_literal):
            raise ValueError(
                "The tokenizer must have a pre-tokenizer, and match its added tokens literally"
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        lowered = pc.utf8_lower(_LETTERS).as_py()
        case_map = {
            char: lower
            for char, lower in zip(_LETTERS, lowered)
            if self.split(f"a{char}a") == [f"a{lower}a"]
        }
        self._letters = "".join(case_map)
        probe = self.split(f"{self._letters}{_PUNCTUATION}{WHITESPACE.decode()}A b")
        is_unambiguous = (
            token.split() == [token] and token.lstrip(_LETTERS).strip(_PUNCTUATION)
            for token in longest_first
        )
        self._cuts_plain_words = probe == [
            "".join(case_map.values()),
            _PUNCTUATION,
            "a",
            "b",
        ] and all(is_unambiguous)

    def split(self, text: str) -> list[str]:
        """Split one text into pre-tokens using the `tokenizers` library."""
        pre_tokens = []
        for i, part in enumerate(self._added.split(text)):
            if i % 2:
                pre_tokens.append(part)
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens += (
                    normalized[start:stop]
                    for _, (start, stop) in self._splitter.pre_tokenize_str(normalized)
                )
        return pre_tokens

    def occurrences(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens in `texts`, plus the text index and pre-token index of each occurrence."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._cuts_plain_words:
            words = pc.ascii_split_whitespace(texts)
            text_indices = parent_indices(list_lengths(words))
            parts = words.flatten().dictionary_encode()
            part_indices, pre_tokens = self._split_words(parts.dictionary)
        else:
            text_indices = np.arange(len(texts))
            parts = texts.dictionary_encode()
            part_indices, pre_tokens = self._split_all(parts.dictionary)
        encoded = pre_tokens.dictionary_encode()
        codes_by_part = encoded.indices.to_numpy()[
            np.argsort(part_indices, kind="stable")
        ]
        sizes = np.bincount(part_indices, minlength=len(parts.dictionary))
        part_codes = parts.indices.to_numpy()
        starts = lengths_to_offsets(sizes).take(part_codes)
        lengths = sizes.take(part_codes)
        return (
            encoded.dictionary,
            np.repeat(text_indices, lengths),
            codes_by_part[concat_ranges(starts, lengths)],
        )

    def _split_all(self, parts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        pre_tokens = pa.array(map(self.split, parts.to_pylist()), pa.list_(pa.string()))
        return parent_indices(list_lengths(pre_tokens)), pre_tokens.flatten()

    def _split_words(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        suffixes = pc.utf8_ltrim(words, self._letters)
        is_plain = np.asarray(pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), ""))
        plain = np.flatnonzero(is_plain)
        fallback = np.flatnonzero(~is_plain)
        stems = pc.utf8_lower(pc.ascii_rtrim(words.take(plain), _PUNCTUATION))
        fallback_indices, fallback_pre_tokens = self._split_all(words.take(fallback))
        pre_tokens = pa.concat_arrays(
            [stems, suffixes.take(plain), fallback_pre_tokens]
        )
        is_nonempty = np.asarray(pc.not_equal(pre_tokens, ""))
        return np.concatenate((plain, plain, fallback[fallback_indices]))[
            is_nonempty
        ], pre_tokens.filter(is_nonempty)
