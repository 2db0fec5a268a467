"""Tests for vectorised word splitting and hashing against a pure-Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from wakeline.llm.words import Words, hash_ngrams

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a", "\0", "é", "b" * 7, "c" * 30, " ", "\n"])).map(
        "".join
    )
)


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None, database=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.passage(pos, pos + 1).decode() for pos in range(len(words))
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]

    hashes = hash_ngrams(words.hashes(), ngram_size)
    ngram_hash_pairs = {
        (tuple(expected[pos : pos + ngram_size]), hashes[pos])
        for pos in range(len(words) - ngram_size + 1)
    }
    assert (
        len(ngram_hash_pairs)
        == len({ngram for ngram, _ in ngram_hash_pairs})
        == len({ngram_hash for _, ngram_hash in ngram_hash_pairs})
    )
