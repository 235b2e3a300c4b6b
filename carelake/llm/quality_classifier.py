"""Compression-based quality classifier: good text compresses better with a dictionary built from good text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from carelake.llm.batches import broadcast_model, to_utf8_bytes, with_computed_columns
from carelake.llm.dictionaries import build_dictionary
from carelake.llm.learning import Calibration
from carelake.llm.tables import sample_documents
from carelake.sources.workspace import materialise

QUALITY_THRESHOLD = 0.3
TRAINING_ROWS = 8_000

_DICTIONARY_BYTES = 64 * 1024

# On longer input, zstandard adapts to the text's own statistics and the dictionary has little effect.
_BLOCK_BYTES = 512

# Features get half weight at this text length, and almost no weight for much shorter texts.
_HALF_CONFIDENCE_BYTES = 128

_CALIBRATION_MODULUS = 3


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _build_dictionary(texts: Sequence[bytes]) -> bytes:
    return build_dictionary(
        [block for text in texts for block in _split_into_blocks(text)],
        _DICTIONARY_BYTES,
    )


def _compute_compression_features(
    texts: Sequence[bytes], good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    """Return each text's length-based confidence and the per-byte saving of the good dictionary over the bad one."""
    compressed_sizes = []
    for dictionary in (good_dictionary, bad_dictionary):
        compress = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
            write_content_size=False,
        ).compress
        compressed_sizes.append(
            np.array(
                [
                    sum(map(len, map(compress, _split_into_blocks(text))))
                    for text in texts
                ]
            )
        )
    lengths = np.array([len(text) for text in texts])
    return (
        np.column_stack([lengths, compressed_sizes[1] - compressed_sizes[0]])
        / (lengths + _HALF_CONFIDENCE_BYTES)[:, None]
    )


@dataclass(frozen=True)
class CompressionClassifier:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Calibration

    def __call__(self, texts: Sequence[bytes]) -> np.ndarray:
        return self.calibration(
            _compute_compression_features(
                texts, self.good_dictionary, self.bad_dictionary
            )
        )


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> CompressionClassifier:
    """Train on at most ``max_rows`` documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Rows are sampled by ID hash. Two thirds are used to build the dictionaries, and the remaining third to
    calibrate the score. Null labels and labels with no matching document are ignored. If a document has
    conflicting labels, the lower one is used. With no labels, every text scores 0.5.

    Both steps read full texts. The dictionary training texts are collected to the driver and must fit in memory.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_df = sample_documents(
        materialise(valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")),
        max_rows,
    )
    examples_df = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_df), "doc_id"
    )
    examples_df = materialise(
        examples_df.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    )
    # Split by text hash so that duplicate documents don't leak between the training and calibration sets.
    is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0

    train_table = examples_df.filter(~is_calibration).toArrow().sort_by("doc_id")
    texts = train_table["text"].combine_chunks()
    is_good = train_table["quality"].to_numpy() == 1
    good_dictionary, bad_dictionary = (
        _build_dictionary(to_utf8_bytes(texts.filter(mask)))
        for mask in (is_good, ~is_good)
    )

    def compute_features(calibration_texts: pa.Array) -> np.ndarray:
        return _compute_compression_features(
            to_utf8_bytes(calibration_texts), good_dictionary, bad_dictionary
        ).T

    calibration_set = with_computed_columns(
        examples_df.filter(is_calibration),
        ["text"],
        compute_features,
        "trust double, saving double",
    )
    calibration_set = calibration_set.drop("text").toArrow().sort_by("doc_id")
    features = np.column_stack(
        [calibration_set["trust"].to_numpy(), calibration_set["saving"].to_numpy()]
    )
    return CompressionClassifier(
        good_dictionary,
        bad_dictionary,
        Calibration.fit(features, calibration_set["quality"].to_numpy() == 1),
    )


def score_quality(
    docs: DataFrame,
    classifier: CompressionClassifier,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is good) and ``predicted`` (1 at or above the threshold).

    The score uses the full text and no other column, so duplicate rows score the same and no shuffle is needed.
    Null or empty texts have all-zero features and get the calibrated baseline score.
    """
    broadcast_classifier = broadcast_model(docs.sparkSession, classifier)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = broadcast_classifier.value(to_utf8_bytes(texts))
        return scores, (scores >= threshold).astype(np.int32)

    return with_computed_columns(
        docs, ["text"], score_batch, "score double, predicted int"
    )
