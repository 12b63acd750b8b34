"""PII detection and redaction tests. All addresses and numbers in this file are synthetic."""

import random
import re
from collections import Counter

from cohortkit.llm.pii import BASE_RECOGNIZERS, detect_pii, redact_pii
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    edge_case_rows,
    collect_row_counts,
)
from tests.support import collect_by_key, get_query_plan

CARD_NUMBER = "4111111111111111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text: str) -> bool:
    terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(term - 9 * (term > 9) for term in terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(6)
    fragments = [
        *"  ..--@+()0é\n\U0001f6d2",
        "ab",
        "x.y",
        "a@b.c",
        "255",
        "256",
        "1.2.3",
        "007",
        CARD_NUMBER,
    ]
    fragments += ["0000000", "4111 1111", "+27 (11) 555", " order ", "version "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(800)
    ] + edge_case_rows()
    docs = documents(spark, rows, clashing=True)
    detected_df = detect_pii(docs, BASE_RECOGNIZERS)
    assert_passes_columns_through(docs, detected_df, "pii_spans")
    actual = [
        (row.doc_id, tuple(span[:3] for span in row.pii_spans))
        for row in detected_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 today": [("iban", 0.85)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        CARD_NUMBER: [("card", 0.8)],
        f"my Visa is {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the order": [("card", 0.6)],
        f"visa {'far ' * 20}{CARD_NUMBER}": [("card", 0.8)],
        "visa 4111111111111112": [],
        f"10.0.0.4 {CARD_NUMBER}": [("ip", 0.7), ("adjoining_card", 0.6)],
        "+1 (974) 555-3436 10.20.30.40": [("adjoining_phone", 0.6), ("ip", 0.7)],
        "call +1 (974) 555-3436": [("phone", 1.0)],
        "call (974) 555-3436": [("local_phone", 0.65)],
        "lot (974) 555-3436": [],
        "SSN 123-45-6789": [("ssn", 0.75)],
        "part 123-45-6789": [],
        "identity no. 8001015009087": [("national_id", 0.75)],
        "identity no. 8001015009088": [],
    }
    actual = collect_by_key(
        detect_pii(documents(spark, enumerate(expected))), "text", "pii_spans"
    )
    assert {
        text: [(s.kind, s.score) for s in spans] for text, spans in actual.items()
    } == expected


def test_redaction_uses_built_in_expressions_only(spark):
    expected = {
        "\ufeff\U0001f6d2 a@b.org\ufeff é 10.0.0.1.": "\ufeff\U0001f6d2 [EMAIL]\ufeff é [IP].",
        f"x{CARD_NUMBER}y@10.0.0.1.org!": "[EMAIL]!",
        "nothing in 2024": "nothing in 2024",
        "": "",
        None: None,
    }
    redacted_df = redact_pii(documents(spark, enumerate(expected)))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(redacted_df))
    assert collect_by_key(redacted_df, "text", "redacted_text") == expected
    assert redact_pii(documents(spark, [])).collect() == []


def test_avoids_quadratic_time_on_long_runs_and_many_matches(spark):
    long_runs = f"{'7' * 200_000}; {'1 ' * 100_000}; {'a' * 200_000} @ "
    rows = [(1, f"{long_runs}b@{'c.' * 50_000}d"), (2, "é a@b.co " * 20_000)]
    assert collect_row_counts(
        redact_pii(documents(spark, rows)), "redacted_text"
    ) == Counter([(f"{long_runs}[EMAIL]",), ("é [EMAIL] " * 20_000,)])
