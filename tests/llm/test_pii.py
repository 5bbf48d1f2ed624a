"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)
from tillworks.llm import boosting, pii
from tillworks.llm.pii_candidates import find_strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._+-() é٣01",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0000",
    "4242 4242",
    "+44 20",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train(
        make_documents_df(
            spark, with_edge_case_rows(random_text(seed, 80) for seed in range(50))
        )
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_regexes(text):
    assert find_strict_spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("mail ann.lee@example.org from 10.0.0.7", "mail [EMAIL] from [IP]"),
        ("ann [at] example [dot] org wrote", "[EMAIL] wrote"),
        ("ring (202) 555-0147 today", "ring [PHONE] today"),
        ("Phone: 2025550147.", "Phone: [PHONE]."),
        ("+1 (202) 555-0147 4242424242424242 ok", "[PHONE] [CARD] ok"),
        ("pay DE89370400440532013000 now", "pay [IBAN] now"),
        ("it is 078-05-1120, they said", "it is [NATIONAL_ID], they said"),
        ("at 2001:db8::ff00 it fails", "at [IP] it fails"),
        ("so password=0123abcd9876fedc55 then", "so password=[SECRET] then"),
        ("😀 a@b.cd\n\nx 1.2.3.4@example.org", "😀 [EMAIL]\n\nx [EMAIL]"),
    ],
)
def test_redacts_pii(detector, text, expected):
    assert detector.redacted(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "order 2025550147 has shipped",
        "on 2011-06-30 at 12:45:10 it cost 1499.95",
        "under the licence, version 2.0.",
        "see commit 0123abcd9876fedc550123abcd9876fedc55aa11 for more",
        "ISBN 978-3-161-48410-0",
        "Note: nothing (really) here, 256.1.1.1",
    ],
)
def test_no_false_positives_on_text_resembling_pii(detector, text):
    assert detector.spans(text) == []


@pytest.mark.parametrize("unit", ["a", "1", "a.", "1.", "a@", "+1(", "1 ", "a:", "a="])
def test_adversarial_input_is_scanned_in_linear_time(detector, unit):
    start = time.process_time()
    detector.spans(unit * 50_000 + " @")
    assert time.process_time() - start < 10


def test_detects_and_redacts_pii_preserving_rows_and_columns(spark, detector):
    rows = with_edge_case_rows(["to a@b.cd", f"{random_text(1, 40_000)} 10.0.0.7"])
    docs = make_documents_df(spark, rows)
    detections = pii.detect_pii(docs, detector).collect()
    assert sort_rows(
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in detections
    ) == sort_rows((doc_id, reference_spans(text or "")) for doc_id, text in rows)
    redacted = pii.redact(docs, detector)
    assert redacted.columns == docs.columns
    assert sort_rows(redacted.select("doc_id", "text")) == sort_rows(
        (doc_id, text and text.replace("a@b.cd", "[EMAIL]").replace("10.0.0.7", "[IP]"))
        for doc_id, text in rows
    )


def test_calibrated_trees_recover_known_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (9000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 3) & (features[:, 1] < 6), 0.9, 0.2)
    labels = rng.random(9000) < true_probs
    trees = boosting.fit_trees(features[:6000], labels[:6000], count=10, depth=2)
    trees = trees.calibrated(features[6000:], labels[6000:])
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.03
