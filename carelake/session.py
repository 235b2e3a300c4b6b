"""Spark session configuration and helpers for running independent Spark actions concurrently."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

TIME_ZONE_SETTING = "spark.sql.session.timeZone"
_UTC_ALIASES = ("UTC", "Etc/UTC", "GMT")

SESSION_DEFAULTS = {
    TIME_ZONE_SETTING: "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "carelake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the library's defaults. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, so day and hour boundaries match the stored UTC timestamps on any cluster.

    Does nothing if the session is already in UTC; otherwise logs a warning. The previous time zone can't be
    restored afterwards, because job results are evaluated lazily.
    """
    time_zone = spark.conf.get(TIME_ZONE_SETTING)
    if time_zone not in _UTC_ALIASES:
        log.warning(
            "Switching the session's time zone from %s to UTC, in which all times are stored",
            time_zone,
        )
        spark.conf.set(TIME_ZONE_SETTING, "UTC")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for streams started in this context, unless configured otherwise.

    Each state partition has its own store, so local mode uses one partition per core instead of Spark's default 200.
    """
    local_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    defaults = _ROCKSDB_STATE_STORE_CONF | local_conf
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, so that a small final stage doesn't leave the cluster idle.

    Results are returned in input order. Worker threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently."""
    return run_concurrently(spark, *(lambda item=item: action(item) for item in items))
