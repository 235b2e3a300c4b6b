"""Ingest event feeds into deduplicated landing tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.stays import emergency_visit_minutes
from carelake.sources.workspace import output_folder
from carelake.streaming.feeds import open_feed
from carelake.streaming.outputs import StreamOutput, run_streaming_queries


@dataclass(frozen=True)
class Feed:
    """Configuration for an event feed: its table, deduplication key, event time column and partition columns.

    ``schema`` is required only for tables that the library doesn't declare.
    """

    table: str
    key: tuple[str, ...]
    time: str
    partition_by: tuple[str, ...] = ("hospital_id",)
    schema: str | None = None


FEEDS = {
    feed.table: feed
    for feed in (
        Feed("emergency_visits", ("visit_id",), "arrival_datetime"),
        Feed("admissions", ("admission_id",), "admit_date"),
        Feed("appointments", ("appointment_id",), "appointment_date"),
        Feed(
            "wearable_data",
            ("device_id", "timestamp"),
            "timestamp",
            partition_by=("device_type",),
        ),
    )
}


def ingest_feed(
    spark: SparkSession,
    source: str,
    feed: Feed,
    output_dir: str,
    max_messages: int | None = None,
    live: bool = False,
    period: str = "year",
) -> DataFrame:
    """Append a feed's new events to its table in ``output_dir``, and return the table when the stream ends.

    Events are deduplicated only within their ``period``. Use a short period for high-volume feeds.
    A table keeps the period it was created with.
    """
    events = open_feed(spark, source, feed.table, feed.schema, max_messages)
    output = StreamOutput(
        output_dir,
        feed.table,
        refresh_seconds=10,
        live=live,
        partition_by=feed.partition_by,
    )
    run_streaming_queries(
        lambda: output.append_new(events, feed.key, feed.time, period)
    )
    return output.read(spark, events.schema)


def feed_landing(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    table: str = "appointments",
    max_messages: int | None = None,
    live: bool = False,
    period: str = "year",
) -> DataFrame:
    """Ingest the appointment, admission, emergency or wearable feed, dropping duplicates and keeping late events."""
    if table not in FEEDS:
        raise ValueError(f"There is no feed of {table}; choose from {', '.join(FEEDS)}")
    return ingest_feed(
        spark,
        source,
        FEEDS[table],
        output_folder(spark, output_dir),
        max_messages,
        live,
        period,
    )


def emergency_stream_landing(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    max_messages: int | None = None,
    live: bool = False,
    period: str = "year",
) -> DataFrame:
    """Ingest the emergency visit feed, and return the deduplicated visits with their duration in minutes."""
    landing_dir = output_folder(spark, output_dir)
    return ingest_feed(
        spark,
        source,
        FEEDS["emergency_visits"],
        landing_dir,
        max_messages,
        live,
        period,
    ).select(
        "visit_id",
        "patient_id",
        "hospital_id",
        "arrival_datetime",
        "triage_level",
        "disposition",
        emergency_visit_minutes().alias("total_ed_minutes"),
    )
