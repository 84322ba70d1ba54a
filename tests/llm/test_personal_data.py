"""All addresses, card numbers and other personal data in these tests are synthetic."""

import random
import re

import pytest

from daywright.llm.personal_data import mask_personal_data, with_personal_data
from tests.compare import get_physical_plan, collect_sorted_rows, count_shuffles
from tests.llm.corpora import documents


def is_card(found):
    digits = [int(digit) for digit in re.findall("[0-9]", found)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= sum(map(str.isdigit, found)) <= 15,
    ),
}


def collect_spans(spark, texts):
    spans_df = with_personal_data(documents(spark, enumerate(texts))).select(
        "doc_id", "personal_data"
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def test_detection_matches_reference_regexes_on_random_texts(spark):
    rng = random.Random(4)
    fragments = [*"a_@.. -+(0179é😀\n", "b@c.d", "1.2", "255", "256", "0025"]
    fragments += ["4111 1111 1111 1111", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]
    texts.append("😀 a@b.c_d@e.f 1.2.3.4.5.6.7.8 1.2.3.999.1.1.1 " * 200)
    detected_kinds = set()
    for text, spans in zip(texts, collect_spans(spark, texts)):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == expected
        detected_kinds.update(span.kind for span in spans)
    assert detected_kinds >= REFERENCE_DETECTORS.keys()


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0.7)],
        "4111-1111-1111-1112": [],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "4111-1111-1111-1111 is the invoice": [("card", 0.4)],
        "card" + " x" * 40 + " 4111-1111-1111-1111": [("card", 0.7)],
        "GB82 WEST 1234 5698 7654 32 AND MORE": [("iban", 0.85)],
        "GB83 WEST 1234 5698 7654 32": [],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "version 1.2.3.4": [("ip", 0.3)],
        "123-45-6789 or (202) 555-0143": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "call (202) 555-0143": [("local_phone", 0.65)],
        "call +1 (202) 555-0143": [("phone", 0.95)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "a.", "+1", "a@"])
def test_long_repetitive_input_does_not_hang_or_overflow(spark, run):
    text = "x@y" + run * 100_000 + "\n" + run * 100_000 + "\nlast@mail.example"
    emails = [span for span in collect_spans(spark, [text])[0] if span.kind == "email"]
    assert emails[-1][1:3] == (len(text) - 17, len(text))


def test_detection_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.example"),
        (3, "a@b.example"),
        (None, "nothing"),
    ]
    result_df = with_personal_data(
        documents(spark, rows).withColumnRenamed("lang", "personal_data")
    )
    assert len(result_df.columns) == 5
    assert [len(row.personal_data) for row in result_df.collect()] == [0, 0, 1, 1, 0]
    assert count_shuffles(
        get_physical_plan(result_df)
    ) == 0 and "Python" not in get_physical_plan(result_df)
    assert with_personal_data(documents(spark, [])).isEmpty()


def plain_mask(text, spans):
    segments, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.start >= offset:
            segments += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(segments) + text[offset:]


def test_masking_matches_reference_on_random_texts(spark):
    rng = random.Random(5)
    fragments = [*"a. +1é😀\n", "b@c.d", "1.2", "4111 1111 1111 1111", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)]
    rows = sorted(mask_personal_data(documents(spark, enumerate(texts))).collect())
    spans = [row.personal_data for row in rows]
    assert [row.text for row in rows] == list(map(plain_mask, texts, spans))
    assert any(row.text.count("[") < len(row.personal_data) for row in rows)


def test_masking_handles_edge_case_rows_and_long_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing": "nothing",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "to root@10.0.0.1 from 10.0.0.2!": "to [EMAIL] from [IP]!",
        "😀 a@b.example " * 30_000: "😀 [EMAIL] " * 30_000,
    }
    masked_df = mask_personal_data(documents(spark, enumerate(cases)))
    assert collect_sorted_rows(masked_df.select("doc_id", "text")) == list(
        enumerate(cases.values())
    )
    assert count_shuffles(
        get_physical_plan(masked_df)
    ) == 0 and "Python" not in get_physical_plan(masked_df)
    assert mask_personal_data(documents(spark, [])).isEmpty()
