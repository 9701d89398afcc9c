"""Tests for PII detection and masking. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re
import time

import pytest

from chartfold.llm import queries
from chartfold.llm.personal_data import mask_personal_data, find_pii_spans
from tests.llm import corpus
from tests.support import assert_same_rows, dicts


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_expansion_matches_full_regex_search():
    fragments = [
        *"@@...  --+()a1059é😀_",
        "255",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "4111111111111111",
        "555 0100",
        "+33",
        "٣",
    ]
    rng = random.Random(0)
    seen_types = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 24)))
        expected = find_reference_spans(text)
        assert [
            span for span in find_pii_spans(text) if span[0] in PATTERNS
        ] == expected, text
        seen_types.update(pii_type for pii_type, *_ in expected)
    assert seen_types == set(PATTERNS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("ask @some_body today", [("handle", "@some_body")]),
        (
            "see https://example.org/users/ann.",
            [("url", "https://example.org/users/ann")],
        ),
        ("see https://example.org/about", []),
        ("Tel: 01 99 00 12 34, please", [("local_phone", "01 99 00 12 34")]),
        ("hotel 0199001234", []),
        (
            "IBAN GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32.", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN: 000-45-6789", []),
        ("Account no. 12345678", [("account", "12345678")]),
        ("on account of 1848", []),
        (
            "+1 (202) 555-0100 4111111111111111",
            [("inner_phone", "+1 (202) 555-0100"), ("inner_card", "4" + "1" * 15)],
        ),
        ("in 2024 4111 1111 1111 1111 12/29", [("inner_card", "4111 1111 1111 1111")]),
        ("order 4111111111111112", []),
    ],
)
def test_detects_pii_from_prefixes_context_keywords_and_adjacent_numbers(
    text, expected
):
    assert [
        (pii_type, text[start:end]) for pii_type, start, end in find_pii_spans(text)
    ] == expected


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "a", "+1", "+1 ", "http://", "tel "])
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_report_counts_and_lists_pii_spans(spark, tmp_path):
    text = "😀 ann@example.org, 10.0.0.1; 4111-1111-1111-1111 or +1 (202) 555-0100 or @ann_b"
    docs = [*corpus.make_edge_case_documents(), corpus.make_document(1, text)]
    base_spans = "email:2:17,ip:19:27,card:29:48,phone:52:69"

    def make_expected_row(doc_id, count, spans_to_hash, spans):
        counts = {f"n_{pii_type}": count for pii_type in PATTERNS}
        return dict(
            doc_id=doc_id,
            **counts,
            base_sha256=hashlib.sha256(spans_to_hash.encode()).hexdigest(),
            spans=spans,
        )

    expected = [
        *[make_expected_row(doc["doc_id"], 0, "", "") for doc in docs[:-1]],
        make_expected_row(1, 1, base_spans, base_spans + ",handle:73:79"),
    ]
    assert_same_rows(
        dicts(queries.personal_data_report(spark, corpus.write_corpus(tmp_path, docs))),
        expected,
    )


def test_masking_covers_overlapping_spans(spark):
    texts = ["mail ann@10.0.0.1 or +1 202 555 0100.", "nothing here", None]
    docs_df = corpus.create_documents_df(
        spark, [corpus.make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    rows = dicts(
        mask_personal_data(corpus.with_conflicting_columns(docs_df)).orderBy("doc_id")
    )
    assert [row["masked_text"] for row in rows] == [
        "mail [EMAIL] or [PHONE].",
        None,
        None,
    ]
    assert all(map(corpus.kept_clashing_columns, rows))
