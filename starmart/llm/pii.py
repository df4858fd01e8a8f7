"""PII detection and redaction using gradient boosting over candidate spans.

Four base rules match plain email addresses, IPv4 addresses, card numbers and international phone numbers;
their matches are always reported. High-recall patterns then generate overlapping candidates for what the
rules miss: obfuscated addresses, IPv6, national phone numbers, adjacent numbers, IBANs, social security
numbers and access tokens. Boosted trees score each candidate on its format and context. Candidates that
meet their kind's calibrated threshold are selected greedily by score, skipping overlaps.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.arrays import sigmoid
from starmart.llm.boosting import BoostedTrees, fit_boosted_trees, fit_platt_scaling
from starmart.llm.pii_candidates import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    span_features,
    iter_candidate_lines,
)
from starmart.llm.pii_examples import Example
from starmart.llm.texts import map_texts

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"
CANDIDATE_BATCH_SIZE = 4_096

Finding = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, text: str) -> list[Finding]:
        """Return the PII spans in a text, sorted by start offset and then in ``KINDS`` order."""
        findings = [
            (kind, offset + start, offset + end, is_base, probability)
            for offset, line in iter_candidate_lines(text)
            for kind, start, end, is_base, probability in self._find_in_line(line)
        ]
        return sorted(
            findings,
            key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2]),
        )

    def probabilities(self, line: str, candidates: Sequence[Span]) -> Iterator[float]:
        for start in range(0, len(candidates), CANDIDATE_BATCH_SIZE):
            batch = candidates[start : start + CANDIDATE_BATCH_SIZE]
            features = np.array([span_features(line, span) for span in batch])
            yield from sigmoid(
                self.slope * self.trees.margins(features) + self.intercept
            ).tolist()

    def _find_in_line(self, line: str) -> Iterator[Finding]:
        base_mask, selected_mask = np.zeros((2, len(line)), bool)
        for span in find_base_spans(line):
            base_mask[span.start : span.end] = True
            yield *span, True, 1.0
        candidates = [
            span
            for span in find_candidate_spans(line)
            if not base_mask[span.start : span.end].all()
        ]
        scored = list(zip(self.probabilities(line, candidates), candidates))
        # Among spans with similar probabilities, prefer the longest because it redacts the most.
        scored.sort(key=lambda pair: (-round(pair[0], 1), pair[1].start - pair[1].end))
        for probability, span in scored:
            if (
                probability >= self.thresholds[span.kind]
                and not selected_mask[span.start : span.end].any()
            ):
                selected_mask[span.start : span.end] = True
                yield *span, False, probability


def fit_pii_model(
    examples: Iterable[Example], precision: float = 0.97, max_examples: int = 50_000
) -> PiiModel:
    """Fit the trees on two thirds of the labelled lines, and calibrate them on the rest.

    Uses the first ``max_examples`` lines; ``pii_examples.synthetic_examples`` provides synthetic ones. A
    kind's threshold is the lowest probability, from 0.5 up, at which its held-out spans reach ``precision``.
    """
    rows = [
        (index % 3 == 0, span.kind, span in spans, span_features(line, span))
        for index, (line, spans) in enumerate(islice(examples, max_examples))
        for span in find_candidate_spans(line)
    ]
    if len({row[0] for row in rows}) < 2:
        raise ValueError("too few of the examples have a candidate span")
    held_out, kinds, labels, features = map(np.array, zip(*rows))
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        trees.margins(features[held_out]),
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    calibrated = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            calibrated[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for percent in range(50, 100):
        selected_labels = labels[probabilities >= percent / 100]
        if selected_labels.sum() >= precision * len(selected_labels):
            return percent / 100
    return 0.99


def redact(text: str, findings: Iterable[Finding]) -> str:
    """Replace each span with its kind, such as ``[EMAIL]``. Overlapping spans merge under the first kind."""
    parts, position = [], 0
    for kind, start, end, *_ in findings:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def detect_pii(
    docs: DataFrame, model: PiiModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the PII ``spans`` in each row's ``text``, and the ``redacted`` text.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``base`` flag for base rule
    matches, and a ``probability``. Base spans may overlap others. A text without PII, including a null or
    empty one, has no spans, and its ``redacted`` is null because the text is unchanged.
    """

    def detect_batch(texts: list[str]) -> list[list]:
        findings = [model.find(text) for text in texts]
        return [
            findings,
            [
                redact(text, spans) if spans else None
                for text, spans in zip(texts, findings)
            ],
        ]

    return map_texts(docs, detect_batch, f"spans {SPANS_TYPE}, redacted string", keep)
