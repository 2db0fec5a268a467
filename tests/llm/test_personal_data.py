"""Tests for PII detection: known formats against reference regexes, and new ones learned from context. All PII is synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, table
from wakeline.llm import queries
from wakeline.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_known_identifiers,
    find_candidate_identifiers,
)
from wakeline.llm.personal_data import Bootstrap, find_personal_data


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


FRAGMENTS = [*"a@.+- (0", "b.c", "x@y.z", "1.", "255", "0256", "4111", "1111", "+49 "]
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = (
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_known_identifiers_match_reference_regexes(text):
    actual = [
        (kind, start, end) for start, end, kind in find_known_identifiers(text.encode())
    ]
    assert sorted(actual) == sorted(brute_force(text))


@pytest.mark.parametrize(
    "unit", [b"a", b"1", b"a@", b"@a", b"+1", b"1 ", b"1..", b" @a.b"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 200_000 + b" 1@"
    start_time = time.process_time()
    list(find_candidate_identifiers(text, list(find_known_identifiers(text))))
    assert time.process_time() - start_time < 5


def test_spans_use_code_point_offsets_and_may_overlap(spark):
    text = "é😀 4111 1111 1111 1111@example.org, +1.202.55.50.143 ü 10.0.0.256 jo@example.com"
    result = find_personal_data(
        documents(
            spark, [(1, text), (1, text), (None, text), (1, "no data"), *EDGE_CASE_ROWS]
        )
    )
    assert {kind for kind, _, _ in brute_force(text)} == set(IDENTIFIER_KINDS)
    rows = result.collect()
    assert len(rows) == 4 + len(EDGE_CASE_ROWS)
    for row in rows:
        assert [span[:3] for span in row.spans] == (
            brute_force(text) if row.text == text else []
        )


@pytest.mark.parametrize(("turns", "learned_last"), [(1, set()), (4, {"ZX-99812"})])
def test_confidence_propagates_from_seeds_only_through_selective_patterns(
    spark, turns, learned_last
):
    local_phones = [f"0171 555 01{i:02d}" for i in range(8)]
    sentences = [f"call me on +1 202 555 01{i:02d}" for i in range(30)]
    sentences += [
        f"{phrase} {phone}"
        for phone in local_phones
        for phrase in ("Call me on", "my pager:")
    ]
    sentences += [
        "my pager: ZX-99812",
        *(f"invoice number 2024-{i:04d}" for i in range(20)),
    ]
    sentences += [
        *(f"the user{i}@example.com" for i in range(20)),
        "the 1990s-era",
        *["the end"] * 200,
    ]
    sentences += [*["write to same@example.com"] * 20, "write to room-101"]
    texts = [
        f"{random_text(5, i)} {sentence}. {random_text(5, -i - 1)}"
        for i, sentence in enumerate(sentences)
    ]
    result = find_personal_data(
        documents(spark, enumerate(texts)), Bootstrap(max_turns=turns)
    ).collect()
    spans = [
        (row.text[span.start : span.end], span) for row in result for span in row.spans
    ]
    assert {text for text, span in spans if span.kind == "identifier"} == {
        *local_phones,
        *learned_last,
    }
    assert all(
        0.5 <= span.confidence < 1 for _, span in spans if span.kind == "identifier"
    )
    assert sum(span.confidence == 1 for _, span in spans) == 70


def test_personal_data_query_matches_brute_force(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc in table(data_dir, "documents"):
        spans, row = brute_force(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
