"""All addresses, numbers and tokens in these tests are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.arrays import sigmoid
from starmart.llm.boosting import fit_boosted_trees, fit_platt_scaling
from starmart.llm.pii import detect_pii, fit_pii_model, redact
from starmart.llm.pii_examples import synthetic_examples
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = (
    *"a_@.-+ (\n😀",
    "b@c.d",
    "0",
    "1.2",
    ".256",
    ".0007",
    "4111 1111",
    "11111111",
    "+1 (555) 555",
)


@pytest.fixture(scope="module")
def model():
    return fit_pii_model(synthetic_examples())


def find_reference_base_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=500)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_rules(model, text):
    assert [
        finding[:3] for finding in model.find(text) if finding[3]
    ] == find_reference_base_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("write to jo.doe [at] example [dot] org today", "write to [EMAIL] today"),
        ("Call (212) 555-0188 or 212-555-0199.", "Call [PHONE] or [PHONE]."),
        ("now +1 (843) 555-7672 203.0.113.218 then", "now [PHONE] [IP] then"),
        ("paid 4111111111111111 5555555555554444 twice", "paid [CARD] [CARD] twice"),
        ("from 2001:db8:85a3::8a2e:370:7334 at noon", "from [IP] at noon"),
        ("IBAN DE89 3704 0044 0532 0130 00, thanks", "IBAN [IBAN], thanks"),
        ("my SSN is 219-09-9999", "my SSN is [SSN]"),
        ('token = "0123456789abcdef0fedcba98765432100112233"', 'token = "[SECRET]"'),
        ("commit 0123456789abcdef0fedcba98765432100112233", None),
        ("Order 212-555-0199 of 2024-03-05 14:30:00 cost 1 250 000 000 EUR", None),
        ("ISBN 978-3-16-148410-0, Version 2.0, years 1990 1991 1992 1994", None),
    ],
)
def test_model_redacts_pii_missed_by_rules_without_false_positives(
    model, text, expected
):
    assert redact(text, model.find(text)) == (expected or text)


def test_precision_and_recall_on_unseen_examples(model):
    predicted, expected = set(), set()
    for i, (line, spans) in enumerate(synthetic_examples(1_000, seed=1)):
        predicted |= {(i, *finding[:3]) for finding in model.find(line)}
        expected |= {(i, *span) for span in spans}
    assert len(predicted & expected) > 0.95 * len(expected) and len(
        predicted & expected
    ) > 0.93 * len(predicted)


def test_boosting_learns_interaction_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (3_000, 3)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    trees = fit_boosted_trees(features[:2_000], labels[:2_000])
    assert ((trees.margins(features[2_000:]) > 0) == labels[2_000:]).all()
    margins = rng.normal(0, 3, 20_000)
    outcomes = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, outcomes) == pytest.approx((0.5, -1), abs=0.05)


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_text = " ".join(
        fragment * 200_000 for fragment in ("a", "7", "1.", "a-", "@", "+1")
    )
    rows = [(1, f"{long_text} jo@example.com"), *EDGE_CASE_ROWS]
    pii_df = detect_pii(with_clashing_columns(documents(spark, rows)), model)
    expected = [(1, " [EMAIL]"), *((doc_id, None) for doc_id, _ in EDGE_CASE_ROWS)]
    assert_rows(pii_df.selectExpr("doc_id", "right(redacted, 8)"), expected)
    assert detect_pii(documents(spark, []), model).collect() == []


def test_query_reports_base_spans_on_sample_data(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    for row in (
        queries.personal_data(spark, sample_dir).join(docs_df, "doc_id").collect()
    ):
        spans = [
            ":".join(map(str, span)) for span in find_reference_base_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in PII_PATTERNS
        )
        assert set(spans) <= set(row.spans.split(","))
