"""Brute-force Python reference implementations of jobs, written directly from their definitions."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np

ASCII_SPACE = " \t\n\r\f\v"


def try_parse_datetime(text: str | None) -> datetime | None:
    try:
        return datetime.fromisoformat(text or "")
    except ValueError:
        return None


def density_clusters(
    ids: Sequence[str], points: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    adjacency = np.array(
        [np.square(points - point).sum(axis=1) <= radius**2 for point in points]
    )
    is_core = adjacency.sum(axis=1) >= min_points
    labels = {}
    for start in sorted(np.flatnonzero(is_core), key=ids.__getitem__):
        stack = [] if start in labels else [start]
        while stack:
            neighbours = [
                j
                for j in np.flatnonzero(adjacency[stack.pop()] & is_core)
                if j not in labels
            ]
            labels |= dict.fromkeys(neighbours, ids[start])
            stack += neighbours
    rows = []
    for i, point_id in enumerate(ids):
        cluster_id = min(
            (labels[core] for core in np.flatnonzero(adjacency[i] & is_core)),
            default=None,
        )
        rows.append(
            (
                point_id,
                "core" if is_core[i] else "border" if cluster_id else "noise",
                cluster_id,
            )
        )
    return rows


def find_phrase_offsets(text: str, phrase: str) -> Iterator[int]:
    """Yield the start offset of each case-insensitive, whole-word match of ``phrase``."""
    for start in range(len(text) if phrase else 0):
        end = start + len(phrase)
        if text[start:end].lower() == phrase.lower() and not re.search(
            r"\w", text[:start][-1:] + text[end : end + 1]
        ):
            yield start


def entities(text: str, terms: Sequence[dict]) -> list[tuple]:
    cue_spans = [
        (start, start + len(term["phrase"]))
        for term in terms
        if term["kind"] == "negation"
        for start in find_phrase_offsets(text, term["phrase"])
    ]
    mentions = set()
    for term in (
        term
        for term in terms
        if term["kind"] in ("condition", "medication", "lab_test", "severity")
    ):
        for start in find_phrase_offsets(text, term["phrase"]):
            negated = term["kind"] == "condition" and any(
                begin <= start <= end + 60 for begin, end in cue_spans
            )
            matched_text = text[start : start + len(term["phrase"])]
            mentions.add(
                (
                    "negated_finding" if negated else term["kind"],
                    term["concept"],
                    matched_text,
                    start,
                )
            )
    return [
        (*entity, count)
        for entity, count in Counter(mention[:3] for mention in mentions).items()
    ]


def risk_factors(text: str, terms: Sequence[dict]) -> list[tuple]:
    negation_cues = (
        "denies",
        "denied",
        "no ",
        "not ",
        "without",
        "negative for",
        "absence of",
        "rules out",
    )
    rows = []
    for factor in {term["concept"] for term in terms if term["kind"] == "risk_factor"}:
        factor_terms, exclusion_terms = (
            [t for t in terms if (t["kind"], t["concept"]) == (kind, factor)]
            for kind in ("risk_factor", "risk_veto")
        )
        affirmed = [
            start
            for term in factor_terms
            for start in find_phrase_offsets(text, term["phrase"])
            if not any(cue in text[:start][-80:].lower() for cue in negation_cues)
        ]
        if affirmed and not any(
            True
            for term in exclusion_terms
            for _ in find_phrase_offsets(text, term["phrase"])
        ):
            match = factor == "pack_years" and re.search(
                r"(\d+(?:\.\d+)?)\s+\Z", text[: min(affirmed)], re.ASCII
            )
            weight = max(
                (term["weight"] for term in factor_terms if term["weight"] is not None),
                default=None,
            )
            rows.append((factor, weight, float(match[1]) if match else None))
    return rows


def extractive_summary(text: str, stop_words: set[str]) -> tuple[int, str]:
    segments = (segment.strip(ASCII_SPACE) for segment in re.split(r"[.!?]+", text))
    sentences = [segment for segment in segments if len(segment) > 15]
    if len(sentences) <= 4:
        return len(sentences), text
    counts = [
        Counter(t for t in re.findall(r"\w\w+", doc.lower()) if t not in stop_words)
        for doc in [*sentences, text]
    ]
    doc_freq = Counter(token for document in counts for token in document)
    *sentence_vectors, text_vector = [
        {
            token: count * (1 + math.log((1 + len(counts)) / (1 + doc_freq[token])))
            for token, count in document.items()
        }
        for document in counts
    ]

    def cosine_similarity(vector: dict) -> float:
        dot = sum(weight * text_vector[token] for token, weight in vector.items())
        return (
            round(
                dot / math.hypot(*vector.values()) / math.hypot(*text_vector.values()),
                9,
            )
            if vector
            else 0.0
        )

    top_indices = sorted(
        range(len(sentences)), key=lambda i: (cosine_similarity(sentence_vectors[i]), i)
    )[-4:]
    return len(sentences), ". ".join(sentences[i] for i in sorted(top_indices)) + "."


def isotonic_fit(weights: Sequence[int], positives: Sequence[int]) -> list[float]:
    """Fit an isotonic regression by pooling adjacent violators. Inputs must be ordered by ascending score."""
    pools = []
    for pool in zip(positives, weights, [1] * len(weights)):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = tuple(map(sum, zip(pools.pop(), pool)))
        pools.append(pool)
    return [
        num_positives / weight
        for num_positives, weight, num_scores in pools
        for _ in range(num_scores)
    ]
