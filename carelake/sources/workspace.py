"""Checkpoint intermediate results to survive executor loss, and collect or broadcast small results."""

import tempfile
from collections.abc import Iterable, Sequence
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.session import is_local
from carelake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_KEYS = 500_000

_shared_folder_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        # Spark writes its checkpoints to a subdirectory of the configured directory.
        active_dir = (sc.getCheckpointDir() or "").rpartition("/")[0]
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="carelake-")
        if not active_dir or not files.is_same_path(spark, active_dir, checkpoint_dir):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(
    spark: SparkSession, output_dir: str | None, apart_from: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory.

    A job whose outputs have the same names as its inputs passes its data directory as ``apart_from``, to guard
    against accidentally overwriting the source.
    """
    if output_dir and apart_from and files.is_same_path(spark, output_dir, apart_from):
        raise ValueError(
            f"The output folder must differ from the data folder, {apart_from}"
        )
    return output_dir or f"{shared_folder(spark)}/carelake-{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, to avoid recomputation or truncate lineage in a loop."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df = materialise(df)
    return checkpointed_df, checkpointed_df.count()


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count materialised join keys and broadcast them if within the limit, to avoid shuffling the other side."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as a code list, to the driver. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids a Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
