"""PII detection and redaction using strict patterns and a boosted-tree classifier for candidate spans."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from carelake.llm.batches import (
    map_slices,
    broadcast_model,
    to_strings,
    with_computed_columns,
)
from carelake.llm.learning import BoostedTrees, Calibration
from carelake.llm.pii_candidates import PII_KINDS, Span, features, propose

TRAINING_CANDIDATES = 20_000

# Cost of a false negative (missed span) relative to a false positive, used to tune the thresholds.
FALSE_NEGATIVE_COST = 2.0

_THRESHOLDS = np.linspace(0.2, 0.8, 13)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree candidate classifier, its probability calibration, and a redaction threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def train_detector(
    annotated_docs: DataFrame,
    max_candidates: int = TRAINING_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> PiiDetector | None:
    """Train a detector on up to ``max_candidates`` candidates sampled from texts with ground-truth ``spans``.

    A candidate is positive if it contains a ground-truth span of the same kind. The trees are fitted on 75% of the
    sample, and the rest is held out for calibration and threshold tuning. Returns None with fewer than two examples.
    """

    def label_candidates(texts: pa.Array, annotations: pa.Array) -> Iterable:
        examples = [
            (
                span.kind,
                features(text, span),
                any(
                    _contains_span(span, Span(**true_span))
                    for true_span in true_spans or ()
                ),
            )
            for text, true_spans in zip(to_strings(texts), annotations.to_pylist())
            for span in propose(text)[1]
        ]
        return [[example[i] for example in examples] for i in range(3)]

    examples = map_slices(
        annotated_docs.select("text", "spans"),
        label_candidates,
        "kind string, x array<double>, y boolean",
    )
    sample = examples.orderBy(xxhash64("x"), "y").limit(max_candidates).toArrow()
    if len(sample) < 2:
        return None
    kinds, x, y = (
        sample["kind"].to_numpy(),
        np.stack(sample["x"].to_numpy()),
        sample["y"].to_numpy(),
    )
    holdout_mask = np.arange(len(y)) >= len(y) * 3 // 4
    trees = BoostedTrees.fit(x[~holdout_mask], y[~holdout_mask])
    kinds, logits, y = kinds[holdout_mask], trees(x[holdout_mask]), y[holdout_mask]
    calibration = Calibration.fit(logits, y)

    # Break cost ties by choosing the threshold closest to the optimum for a perfectly calibrated model.
    threshold_grid = _THRESHOLDS[
        np.argsort(abs(_THRESHOLDS - 1 / (1 + false_negative_cost)))
    ]
    costs = np.where(
        calibration(logits) >= threshold_grid[:, None], ~y, false_negative_cost * y
    )
    return PiiDetector(
        trees,
        calibration,
        {
            kind: threshold_grid[costs[:, kinds == kind].sum(1).argmin()]
            for kind in PII_KINDS
        },
    )


def detect_pii(docs: DataFrame, detector: PiiDetector | None) -> DataFrame:
    """Detect PII in each text and add ``strict_spans``, ``spans`` (all detections) and ``redacted_text``.

    Strict spans are well-formed emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers;
    they are always included. The detector adds candidates that meet their kind's threshold, by descending probability
    and then start offset, unless already fully covered. Spans are code point ranges, sorted by kind and start.
    In the redacted text, each group of overlapping spans is replaced by one placeholder such as ``[EMAIL]``.

    Null or empty texts have no spans and are left unchanged. Each row, including duplicates, is scanned
    independently in time linear in its length. No shuffle is required.
    """
    broadcast_detector = broadcast_model(docs.sparkSession, detector)

    def detect_batch(column: pa.Array) -> tuple:
        texts = to_strings(column)
        strict, candidates = zip(*map(propose, texts))
        spans = list(
            map(
                _select_spans,
                texts,
                strict,
                _filter_candidates(texts, candidates, broadcast_detector.value),
            )
        )
        redacted = pa.array(map(redact, texts, spans), pa.string())
        return strict, spans, pc.if_else(column.is_valid(), redacted, None)

    return with_computed_columns(
        docs,
        ["text"],
        detect_batch,
        f"strict_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, redacted_text string",
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _contains_span(outer: Span, inner: Span) -> bool:
    return (
        outer.kind == inner.kind
        and outer.start <= inner.start
        and inner.end <= outer.end
    )


def _filter_candidates(
    texts: Sequence[str], candidates: Sequence[list[Span]], detector: PiiDetector | None
) -> list[list[Span]]:
    """Score a whole batch at once and return each text's candidates that meet their threshold, by descending probability."""
    accepted: list[list[Span]] = [[] for _ in texts]
    flat_candidates = [
        (row, span) for row, spans in enumerate(candidates) for span in spans
    ]
    if flat_candidates and detector:
        probabilities = detector.calibration(
            detector.trees(
                np.array([features(texts[row], span) for row, span in flat_candidates])
            )
        )
        for probability, (row, span) in sorted(
            zip(probabilities, flat_candidates),
            key=lambda pair: (-pair[0], pair[1][1].start),
        ):
            if probability >= detector.thresholds[span.kind]:
                accepted[row].append(span)
    return accepted


def _select_spans(text: str, strict: list[Span], accepted: list[Span]) -> list[Span]:
    if not accepted:
        return strict
    spans, covered = [], np.zeros(len(text), bool)
    for i, span in enumerate(strict + accepted):
        if i < len(strict) or not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            spans.append(span)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )
