"""Tests for PII detection. All names, addresses and numbers are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import jobs, personal_data
from tallyworks.llm.personal_data import find_pii_spans
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    unruly_rows,
    write_documents,
)
from tests.support import assert_rows_equal

CARD = "4111 1111 1111 1111"
TEXTS = [
    f"\U0001f600 İ ann.lee+x@mail.example.org, 10.0.0.255 and {CARD}; call +1 (555) 010-9999.",
    "a@b@c.d@e.f x@y. @z.z 1.2.3.4.5.6.7.8 256.1.1.1.1 0001.02.3.4 1.2.3",
    f"{CARD} 1, {CARD.replace(' ', '-')}, 4111 1111 1111 1112, +{CARD[:17]} +1234567890123456 +12 (3",
    f"1.2.3.4@5.6.7.8 {'9' * 5000}.1.1.1 {'0' * 5000}.1.1.1",
    f"{'filler ' * 1_000_000}bob@example.com",
]
ROWS = [*unruly_rows(), *((1000 + n, text, "web") for n, text in enumerate(TEXTS))]
TEXT_FRAGMENTS = [
    *"@.+- ()a_%é٣\n:09",
    "25",
    "1.2",
    ".3.4",
    "b.c",
    "0000000",
    "555 010",
    CARD,
]
ADVERSARIAL_INPUTS = [
    "a",
    "@",
    "a@",
    "a@a.",
    "1",
    "1.",
    "1 ",
    "+1",
    "+1 ",
    "a:",
    "1:g",
    "é:a:",
    "://",
    "a at a dot ",
    "1 A St",
]

ADVERSARIAL_INPUTS += [
    "a%40",
    "o'a@b.",
    '"@a.b',
    "skype:",
    "skype:a.",
    "btc 1",
    "geo:1.",
    "po box 1",
    "4111 ",
]


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2])
        + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("rows", [ROWS, []], ids=len)
def test_report_counts_and_spans_match_reference_regexes(spark, tmp_path, rows):
    expected = []
    for doc_id, text, _ in rows:
        spans = reference_pattern_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = jobs.personal_data_findings(
        spark, write_documents(tmp_path, rows)
    ).collect()
    pattern_spans = [
        ",".join(
            span for span in row.spans.split(",") if span.split(":")[0] in PATTERNS
        )
        for row in report
    ]
    assert_rows_equal(
        [
            (*row[:6], serialized_spans)
            for row, serialized_spans in zip(report, pattern_spans)
        ],
        expected,
    )


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30))
def test_anchor_expansion_matches_full_regex_scan(fragments):
    text = "".join(fragments)
    assert [
        span for span in find_pii_spans(text) if span[0] in PATTERNS
    ] == reference_pattern_spans(text)


@pytest.mark.parametrize(
    "before, value, kind",
    [
        ("Write to ", "josé@exämple.org", "intl_email"),
        ("Write to ", "ann.lee [at] example [dot] org", "spelled_email"),
        ("Write to ", "ann(AT)example.org", "spelled_email"),
        ("Write to ", "ann at mail dot example dot com", "spelled_email"),
        ("Write to ", '"ann lee"@example.org', "quoted_email"),
        ("https://example.org/join?mail=", "ann.lee%40example.org", "escaped_email"),
        ('{"to": "', r"ann\u0040example.org", "escaped_email"),
        ("<p>", "ann&#64;example.org", "escaped_email"),
        ("https://www.linkedin.com/in/", "ann-lee-made-up", "profile"),
        ("skype:", "ann.lee", "profile"),
        ("bitcoin:", "1111111111111111111114oLvT2", "wallet"),
        ("geo:", "-12.34567,123.45678", "location"),
        ("Paid with ", CARD.replace(" ", "."), "grouped_card"),
        ("Driver's licence: ", "D1234567", "national_id"),
        ("Sort code ", "12-34-56", "account"),
        ("Send it to ", "P.O. Box 1234, Little Town, ZZ 12345", "address"),
        ("Come to ", "10 Old Mill Street, Little Town ZZ1A 2BC", "address"),
        ("ftp://", "ann:pw", "url_user"),
        ("From ", "2001:db8::8a2e:370:7334", "ipv6"),
        ("From ", "00:1A:2b:3c:4d:5e", "mac"),
        ("Pay to ", "DE89 3704 0044 0532 0130 00", "iban"),
        ("Pay to ", "GB82WEST12345698765432", "iban"),
        ("It is ", "123-45-6789", "national_id"),
        ("Passport no. ", "X1234567", "national_id"),
        ("My account number is ", "0012-345678", "account"),
        ('{"customer_id": "', "AB-778899", "account"),
        ("Ring ", "(555) 010-9999", "local_phone"),
        ("Tél. : ", "01 23 45 67 89", "local_phone"),
        ("tel:", "030/1234567", "local_phone"),
        ("Date of birth: ", "3 March 1980", "birth_date"),
        ("DOB ", "1980-03-03", "birth_date"),
        ("Come to ", "12 N. Old Mill Road, Apt 4B, Little Town, ZZ 12345", "address"),
        ("Komm zur ", "Beispielstraße 12a, 12345 Musterstadt", "address"),
        ("Venez au ", "128 rue de la Fiction, 75000 Nulleville", "address"),
        ("Ven a ", "Calle del Ejemplo, 7", "address"),
    ],
)
def test_anchors_expand_to_full_value(before, value, kind):
    text = f"{before}{value}{'@host' * (kind == 'url_user')}. And so on"
    assert find_pii_spans(text) == [(kind, len(before), len(before) + len(value))]


def test_email_with_apostrophe_is_matched_in_full():
    assert find_pii_spans("'ann.o'lee@example.org'") == [
        ("quoted_email", 1, 22),
        ("email", 7, 22),
    ]


@pytest.mark.parametrize(
    "value, rest, kind",
    [
        (CARD, " 12 29 123", "grouped_card"),
        (CARD.replace(" ", ""), " 1229", "grouped_card"),
        ("3782 822463 10005", " 12 29 1234", "grouped_card"),
        ("+1 555 010 9999", " 2024-03-05", "grouped_phone"),
    ],
)
def test_detects_number_followed_by_other_digits(value, rest, kind):
    assert find_pii_spans(value + rest) == [(kind, 0, len(value))]


@pytest.mark.parametrize(
    "text",
    [
        generate_text(1, 5000),
        "Meet me at noon, at 10:30:15, on 2024-03-05. Version 1.2.3 costs 1,234.50, up +5.",
        "@property std::vector a::b dead:beef https://example.org/a@b see 1 Kings 2:3",
        "The account of 1066 tells of 20 Roman roads. Call 911. Policy 12. A hotel 1234567.",
        "DE89 3704 0044 0532 0130 01, 000-12-3456, ISBN 978-3-16-148410-0, 100 200 3000",
        "pkg%401.2.3 up 5%40 Skype: a program. BTC 1111111111111111111114oLvT3 geo:95.00000,1.00000 a tempo box 12",
        "2016 2017 2018 2019 2020 2021 2022 2023 2024 2025 2026 2027 2028 2029 and 4111.1111.1111.1112",
    ],
    ids=len,
)
def test_no_false_positives_on_clean_text(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize("unit", ADVERSARIAL_INPUTS)
@pytest.mark.parametrize("ending", ["", "@"])
def test_adversarial_inputs_are_scanned_in_linear_time(unit, ending):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000 + ending)
    assert time.process_time() - start_time < 5


def test_overlapping_findings_are_redacted_once(spark):
    docs = make_documents_df(
        spark, f"müller@example.de paid with {CARD}.", "nothing here", "", None
    )
    redacted = [
        row.text
        for row in personal_data.redact_personal_data(docs).orderBy("doc_id").collect()
    ]
    assert redacted == ["<INTL_EMAIL> paid with <CARD>.", "nothing here", "", None]
