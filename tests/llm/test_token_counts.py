"""Tests that token counts match the encoding lengths from the `tokenizers` library."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, count_rows, documents, random_text, table
from tests.support import settings
from wakeline.config import MAX_BROADCAST_ROWS
from wakeline.llm import queries
from wakeline.llm.pre_tokens import PreTokenizer
from wakeline.llm.token_counts import count_tokens

EDGE_CASE_TEXTS = [
    "It's 1999, isn't it?! 'S 'll''ve ...'s",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "İstanbul, İ. ΟΔΟΣ! ǅ ẞ Straße. Привет, мир!",
    "e\N{COMBINING ACUTE ACCENT}. \N{COMBINING ACUTE ACCENT} =\N{COMBINING LONG SOLIDUS OVERLAY} ½ ٣ “quoted”,",
    "a\N{NO-BREAK SPACE}b\x1cc\x85d\N{IDEOGRAPHIC SPACE}e  \n\n  f ",
]


def tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer(Tokenizer.from_file(tokenizer_path()))


@given(texts=st.lists(st.text() | st.text("".join(EDGE_CASE_TEXTS)), min_size=1))
@examples(deadline=None, database=None)
def test_arrow_pre_tokenization_matches_library(splitter, texts):
    pre_tokens, text_indices, pre_token_indices = splitter.occurrences(pa.array(texts))
    actual = [
        pre_tokens.take(pre_token_indices[text_indices == i]).to_pylist()
        for i in np.arange(len(texts))
    ]
    assert actual == [splitter.split(text) for text in texts]


@pytest.mark.parametrize(
    ("name", "broadcast_rows"),
    [
        ("word_bpe_49k.json", 0),
        ("word_bpe_49k.json", 60),
        ("byte_bpe_50k.json", 100_000),
    ],
)
def test_edge_case_counts_match_library_for_any_broadcast_limit(
    spark, name, broadcast_rows
):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, EDGE_CASE_TEXTS[0]),
        (0, "other"),
        (None, "no id"),
        (7, random_text(20_000, 7)),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    with settings(spark, {MAX_BROADCAST_ROWS.name: broadcast_rows}):
        result = count_tokens(documents(spark, records), tokenizer_path(name))
    expected = (
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in records
    )
    assert count_rows(result, "doc_id", "n_tokens") == Counter(expected)


def test_token_counts_query_matches_library(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in table(data_dir, "documents")}
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    expected = (
        (doc_id, len(texts[doc_id].encode()), len(encoding), len(encoding) > 2048)
        for doc_id, encoding in zip(texts, encodings)
    )
    result = queries.token_counts(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert count_rows(result, "doc_id", "n_bytes", "n_tokens", "over_limit") == Counter(
        expected
    )
