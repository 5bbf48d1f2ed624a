"""Detect and redact personally identifiable information (PII).

Well-formed emails, IP addresses, card numbers and international phone numbers are always flagged.
In addition, loose patterns generate overlapping candidates, which boosted trees score on format and
context against a calibrated threshold per PII kind. The model is trained on a bounded number of
examples and shipped in the task closure, so detection takes one scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillworks.llm.boosting import BoostedTrees, fit_trees
from tillworks.llm.corpus import sample_by_hash, to_keyed_texts, text_or_empty
from tillworks.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    extract_features,
    iter_candidate_lines,
)
from tillworks.llm.pii_examples import Example, generate_synthetic_examples

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)
_EXAMPLE_CHARS = 200
_CANDIDATES_PER_BATCH = 4096


@dataclass(frozen=True)
class Detector:
    """PII detector with calibrated boosted trees and a probability threshold per PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return ``(kind, start, end, certain)`` for each detection, sorted by start, then kind."""
        detections = []
        for offset, line in iter_candidate_lines(text):
            strict_spans = find_strict_spans(line)
            for spans, is_certain in (
                (strict_spans, True),
                (self._selected(line, strict_spans), False),
            ):
                detections += [
                    (kind, offset + start, offset + end, is_certain)
                    for kind, start, end in spans
                ]
        return sorted(detections, key=lambda span: (span[1], PII_KINDS.index(span[0])))

    def redacted(self, text: str) -> str:
        """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlaps."""
        parts, cursor = [], 0
        for kind, start, end, _ in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _selected(self, line: str, strict_spans: list[Span]) -> Iterator[Span]:
        """Yield candidates that meet their threshold and cover new text, most probable first."""
        mask = np.zeros(len(line), bool)
        for _, start, end in strict_spans:
            mask[start:end] = True
        spans = [
            span
            for span in find_candidate_spans(line)
            if not mask[span.start : span.end].all()
        ]
        for probability, span in sorted(
            zip(self._probabilities(line, spans), spans), reverse=True
        ):
            covered = mask[span.start : span.end]
            if probability >= self.thresholds[span.kind] and not covered.all():
                covered[:] = True
                yield span

    def _probabilities(self, line: str, spans: list[Span]) -> Iterator[float]:
        for start in range(0, len(spans), _CANDIDATES_PER_BATCH):
            features = [
                extract_features(line, span)
                for span in spans[start : start + _CANDIDATES_PER_BATCH]
            ]
            yield from self.trees.probabilities(np.array(features, float))


def fit_detector(
    examples: Iterable[Example], target_precision: float = 0.98
) -> Detector:
    """Fit a detector on lines annotated with PII spans. The examples must fit in memory.

    Two thirds of the lines train the trees. The rest are held out for calibration and for choosing
    each kind's threshold: the lowest value, at least 0.5, that achieves ``target_precision``.
    """
    rows = [
        (extract_features(line, span), span in pii_spans, span.kind, i % 3 == 0)
        for i, (line, pii_spans) in enumerate(examples)
        for span in find_candidate_spans(line)
    ]
    if all(is_held_out for *_, is_held_out in rows):
        raise ValueError("The examples hold too few candidates to learn from")
    features, labels, kinds, held_out = map(np.array, zip(*rows))
    trees = fit_trees(features[~held_out], labels[~held_out])
    trees = trees.calibrated(features[held_out], labels[held_out])
    probabilities = trees.probabilities(features)

    def select_threshold(kind: str) -> float:
        indices = np.flatnonzero(held_out & (kinds == kind) & (probabilities >= 0.5))
        indices = indices[np.argsort(-probabilities[indices], kind="stable")]
        meets_target = labels[indices].cumsum() >= target_precision * np.arange(
            1, len(indices) + 1
        )
        return (
            0.5
            if meets_target[-1:].all()
            else probabilities[indices[meets_target]].min(initial=1.0)
        )

    return Detector(trees, {kind: float(select_threshold(kind)) for kind in PII_KINDS})


def train(docs: DataFrame, num_examples: int = 6000) -> Detector:
    """Train a detector for an unannotated corpus on ``num_examples`` synthetic examples.

    Their context is short snippets from at most ``num_examples`` documents, sampled by hash.
    """
    start = (
        F.pmod("row_key", F.greatest(F.length("text") - _EXAMPLE_CHARS, F.lit(1))) + 1
    )
    snippet = F.translate(
        F.substring("text", start.cast("int"), _EXAMPLE_CHARS), "\n", " "
    )
    sample = sample_by_hash(docs, num_examples, snippet.alias("line"))
    return fit_detector(
        generate_synthetic_examples(
            [row.line for row in sample.collect()], num_examples
        )
    )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``certain``).

    Offsets are zero-based code point indices, with an exclusive end. Null or empty text has no
    spans. Null and duplicate ids pass through.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([detector.spans(text.as_py()) for text in texts], _SPANS_TYPE)

    return to_keyed_texts(docs).select("doc_id", detect_spans("text").alias("spans"))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and columns. Null text stays null."""

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array([detector.redacted(text.as_py()) for text in texts], texts.type)

    return docs.withColumn(
        "text", F.when(docs["text"].isNotNull(), redact_texts(text_or_empty(docs)))
    )
