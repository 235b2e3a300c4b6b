"""Lesion detection and segmentation in stored images, using distributed training of a convolutional network.

Training slices are partitioned once into shards of bounded size. In each epoch, every shard updates the shared weights
by mini-batch descent and Spark averages the results (Zinkevich et al., "Parallelized Stochastic Gradient Descent").
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    avg,
    col,
    floor,
    least,
    lit,
    size,
    try_divide,
    when,
    zip_with,
)

from carelake.functions.draws import uniform
from carelake.functions.numeric import is_true
from carelake.ml import convolution, experiment
from carelake.ml.imaging import ABNORMAL_THRESHOLD
from carelake.ml.splits import TEST, TRAIN, UNLABELLED, is_test, is_train
from carelake.operators.cells import positions_by_value
from carelake.settings import SEED
from carelake.sources import files
from carelake.sources.tables import read_spread, store
from carelake.sources.workspace import output_folder, materialise

log = logging.getLogger(__name__)

SHARD_SLICES = 256

_SHARDS_PER_TASK = 32
_SLICES_PER_BLOB = 16
_BATCH_SIZE = 8
_LEARNING_RATE = 0.01
_WEIGHTS_SCHEMA = "place bigint, value double"


def select_valid_slices(slices_df: DataFrame, seed: int) -> DataFrame:
    """Return slices with valid pixels, with a ``label`` if the mask is valid too. ``split`` is assigned per study."""
    pixel_count = col("height").cast("long") * col("width")
    # Unlike forall, these checks support codegen. array_contains returns null for an absent value if any element is null.
    has_no_null = array_contains(array_remove("pixels", 0), 0).isNotNull()
    is_binary = size(array_remove(array_remove("mask", 0), 1)) == 0
    has_valid_pixels = (
        (least("height", "width") > 0) & (size("pixels") == pixel_count) & has_no_null
    )
    is_annotated = is_true((size("mask") == pixel_count) & is_binary)
    split = when(~is_annotated, UNLABELLED).when(
        uniform("image_id", seed=seed, stream="split") < 0.2, TEST
    )
    label = when(is_annotated, array_contains("mask", 1))
    return slices_df.filter(has_valid_pixels).withColumns(
        {"label": label, "split": split.otherwise(TRAIN)}
    )


def _iter_mini_batches(
    slices: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield mini-batches in which all slices have the same height and width."""
    shape_keys = (
        slices["height"].to_numpy().astype(np.int64) << 32 | slices["width"].to_numpy()
    )
    for _, indices in positions_by_value(shape_keys):
        yield from map(
            slices.take, np.array_split(indices, math.ceil(len(indices) / _BATCH_SIZE))
        )


def _to_image_array(batch: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return (
        pc.list_flatten(batch[column])
        .to_numpy()
        .reshape(len(batch), batch["height"][0].as_py(), -1)
    )


def _pack_shard(shard: pa.Table) -> pa.Table:
    """Serialise a shard's sorted slices into compressed Arrow IPC blobs to avoid per-pixel processing in Spark."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blobs = []
    for batch in shard.sort_by("slice_id").to_batches(_SLICES_PER_BLOB):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), batch.schema, options=options
        ) as writer:
            writer.write(batch)
        blobs.append(sink.getvalue().to_pybytes())
    return pa.table({"shard": shard["shard"][: len(blobs)], "slices": blobs})


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialise a partition's shards one at a time. A shard's rows are contiguous but may span batches."""
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        yield pa.concat_tables(
            pa.ipc.open_stream(row["slices"]).read_all() for row in rows
        )


def _stage_shards(train_df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Materialise serialised shards evenly over a whole number of tasks per core, so no core idles as an epoch ends."""
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_shards, num_cores * math.ceil(num_shards / (num_cores * _SHARDS_PER_TASK))
    )
    shard_id = floor(uniform("slice_id", seed=seed, stream="shard") * num_shards).cast(
        "int"
    )
    sharded_df = train_df.select(
        "slice_id", "height", "width", "pixels", "mask", shard_id.alias("shard")
    )
    by_shard = sharded_df.repartitionById(num_tasks, "shard").groupBy("shard")
    return materialise(by_shard.applyInArrow(_pack_shard, "shard int, slices binary"))


def _train_shard(
    shard: pa.Table,
    weights: np.ndarray,
    rate: float,
    seed: list[int],
    buffer_pool: convolution.BufferPool,
) -> pa.RecordBatch:
    """Run one epoch of Adam on a shard. Return the updated weights with the mean loss appended."""
    rng = np.random.default_rng(seed)
    batches = list(_iter_mini_batches(shard.take(rng.permutation(len(shard)))))
    first_moment, second_moment, losses = 0.0, 0.0, []
    for step, batch in enumerate(
        (batches[index] for index in rng.permutation(len(batches))), 1
    ):
        loss, gradient = convolution.loss_and_gradient(
            weights,
            _to_image_array(batch, "pixels"),
            _to_image_array(batch, "mask"),
            buffer_pool,
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights = weights - rate * first_moment / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
        losses.append(loss)
    values = np.append(weights, np.mean(losses))
    return pa.RecordBatch.from_pydict(
        {"place": np.arange(len(values)), "value": values}
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, rate: float, seed: list[int]
) -> Iterator[pa.RecordBatch]:
    buffer_pool = convolution.BufferPool()
    for shard in _unpack_shards(batches):
        yield _train_shard(shard, weights, rate, seed, buffer_pool)


def train_network(
    train_df: DataFrame, num_epochs: int, seed: int
) -> tuple[np.ndarray, list[float]]:
    """Train the network and return the final weights and the training loss per epoch."""
    weights = convolution.init_weights(seed)
    losses = []
    if not (num_shards := math.ceil(train_df.count() / SHARD_SLICES)):
        return weights, losses
    staged_df = _stage_shards(train_df, num_shards, seed)
    for epoch in range(num_epochs):
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - epoch / num_epochs))
        results_df = staged_df.mapInArrow(
            partial(
                _train_partition,
                weights=weights,
                rate=learning_rate,
                seed=[seed, epoch],
            ),
            _WEIGHTS_SCHEMA,
        )
        # Decimal sums are order-independent, which keeps reruns deterministic.
        means_df = results_df.groupBy("place").agg(
            avg(col("value").cast("decimal(24, 12)")).cast("double")
        )
        *mean_weights, loss = (mean for _, mean in sorted(means_df.collect()))
        weights = np.array(mean_weights)
        losses.append(loss)
        log.info("Pass %d: training loss %.4f", epoch + 1, loss)
    return weights, losses


def apply_network(slices_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace each slice's pixels with its ``score`` (probability of being abnormal) and its ``predicted_mask``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer_pool = convolution.BufferPool()
        for mini_batch in (
            mini_batch for batch in batches for mini_batch in _iter_mini_batches(batch)
        ):
            pixel_probs, image_probs = convolution.predict(
                weights, _to_image_array(mini_batch, "pixels"), buffer_pool
            )
            masks = pa.array(
                list((pixel_probs >= 0.5).astype(np.int32).reshape(len(mini_batch), -1))
            )
            scored_batch = mini_batch.drop_columns("pixels").append_column(
                "score", pa.array(image_probs.astype(float))
            )
            yield scored_batch.append_column("predicted_mask", masks)

    prediction_cols = {
        "score": lit(None).cast("double"),
        "predicted_mask": lit(None).cast("array<int>"),
    }
    return slices_df.mapInArrow(
        score_partition, slices_df.drop("pixels").withColumns(prediction_cols).schema
    )


def imaging_pixel_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    passes: int = 12,
    seed: int = SEED,
) -> DataFrame:
    """Train a convolutional network on annotated slices, then classify and segment every slice with valid pixels.

    Writes the weights, scores and test metrics, including the Dice score over all test pixels, to ``imaging_pixels``.
    """
    folder = f"{output_folder(spark, output_dir)}/imaging_pixels"
    slices_df = select_valid_slices(
        read_spread(spark, data_dir, "imaging_slices"), seed
    )
    weights, losses = train_network(slices_df.filter(is_train()), passes, seed)
    files.write_json(spark, f"{folder}/network.json", {"weights": weights.tolist()})
    scores_df = store(apply_network(slices_df, weights), f"{folder}/scores")

    overlap_mask = zip_with(
        "mask", "predicted_mask", lambda actual, predicted: actual * predicted
    )
    overlap_area, actual_area, predicted_area = (
        F.sum(size(array_remove(mask, 0)))
        for mask in (overlap_mask, "mask", "predicted_mask")
    )
    dice = (
        scores_df.filter(is_test())
        .agg(try_divide(2 * overlap_area, actual_area + predicted_area))
        .first()[0]
    )
    metrics = experiment.make_classifier_evaluator(ABNORMAL_THRESHOLD, "abnormal_rate")(
        scores_df
    )
    metrics |= {
        "dice": dice,
        "images": scores_df.count(),
        "training_loss_by_pass": losses,
    }
    files.write_json(spark, f"{folder}/metrics.json", metrics)
    return experiment.with_predicted_label(scores_df, ABNORMAL_THRESHOLD).select(
        "slice_id",
        col("label").alias("is_abnormal"),
        "split",
        "probability",
        "predicted",
        "predicted_mask",
    )
