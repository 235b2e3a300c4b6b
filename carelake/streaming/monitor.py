"""The bedside monitoring service, which maintains the readings, alerts and window tables from one message stream.

In every job ``source`` is a data directory containing ``icu_vitals``, or ``kafka://host:port/topic``.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.vitals import CRITICAL
from carelake.operators.joins import align_summaries
from carelake.session import state_on_disk
from carelake.sources.monitors import BEDSIDE_ID_COLUMNS, VITAL_SIGNS
from carelake.sources.tables import write_table
from carelake.sources.workspace import output_folder, materialise
from carelake.streaming.feeds import open_feed
from carelake.streaming.outputs import StreamOutput, run_streaming_queries
from carelake.streaming.vitals import (
    CLOCK_SKEW_TOLERANCE,
    alerts,
    enriched_readings,
    vitals_windows,
)

log = logging.getLogger(__name__)

# Called with a batch ID and its critical alert count. May be called again for the same batch after a failure.
Notifier = Callable[[int, int], None]

_BATCHES_PER_FOLDER = 1_000


def readings_output(folder: str, live: bool = False) -> StreamOutput:
    return StreamOutput(
        folder,
        "icu_readings",
        refresh_seconds=10,
        live=live,
        partition_by=("hospital_id",),
    )


def log_critical_alerts(batch: int, critical_alerts: int) -> None:
    log.warning("%d critical alerts in batch %d", critical_alerts, batch)


class MonitorService:
    """Writes monitor messages to three sinks, each with its own streaming query and trigger interval.

    If ``messages`` is rate-limited, pass the same feed without a limit as ``unlimited`` for the windowed aggregation.
    A backlog is not in event time order, so the watermark must not advance until all of it has been processed.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        live: bool = False,
        notify: Notifier = log_critical_alerts,
        unlimited: DataFrame | None = None,
    ):
        self.spark = messages.sparkSession
        self.messages = messages
        self.unlimited = messages if unlimited is None else unlimited
        self.notify = notify
        self.readings = readings_output(folder, live)
        self.alerts = StreamOutput(folder, "icu_alerts", refresh_seconds=5, live=live)
        self.windows = StreamOutput(
            folder, "icu_windows", refresh_seconds=60, live=live
        )

    def start_readings(self) -> StreamingQuery:
        return self.readings.append(enriched_readings(self.messages))

    def start_alerts(self) -> StreamingQuery:
        def write_and_notify(batch: DataFrame, batch_id: int) -> None:
            alerts_df = materialise(batch)
            count, critical_count = alerts_df.agg(
                F.count("*"), count_if(col("alert_severity") == CRITICAL)
            ).first()
            if count:
                # A replayed batch overwrites its own partition, so the write is idempotent.
                write_table(
                    alerts_df,
                    f"{self.alerts.path}/series={batch_id // _BATCHES_PER_FOLDER}/batch={batch_id}",
                )
            if critical_count:
                self.notify(batch_id, critical_count)

        return self.alerts.for_each_batch(alerts(self.messages), write_and_notify)

    def start_windows(self) -> StreamingQuery:
        tolerance = CLOCK_SKEW_TOLERANCE if self.windows.live else None
        with state_on_disk(self.spark):
            return self.windows.append(
                vitals_windows(self.unlimited, clock_tolerance=tolerance)
            )

    def run(self) -> None:
        """Run all three streaming queries. If one fails, stop the others and raise the error."""
        run_streaming_queries(
            self.start_windows, self.start_readings, self.start_alerts
        )

    def stored_readings(self) -> DataFrame:
        return self._stored(self.readings, enriched_readings)

    def stored_alerts(self) -> DataFrame:
        return self._stored(self.alerts, alerts)

    def stored_windows(self) -> DataFrame:
        return self._stored(self.windows, vitals_windows)

    def summary(self) -> DataFrame:
        """Count each table's rows per hospital to reconcile with the feed. Malformed messages count under null."""
        counts = [
            self.stored_readings()
            .groupBy("hospital_id")
            .agg(
                F.count("*").alias("reading_rows"),
                count_distinct("event_id").alias("distinct_events"),
            ),
            self.stored_alerts()
            .groupBy("hospital_id")
            .agg(
                F.count("*").alias("alert_rows"),
                count_if(col("alert_severity") == CRITICAL).alias("critical_alerts"),
            ),
            self.stored_windows()
            .groupBy("hospital_id")
            .agg(F.count("*").alias("window_rows")),
        ]
        return align_summaries(counts, "hospital_id").fillna(0)

    def _stored(
        self, output: StreamOutput, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return output.read(self.spark, transform(self.messages).schema)


def _build_service(
    spark: SparkSession,
    source: str,
    output_dir: str | None,
    max_messages: int | None,
    live: bool,
) -> MonitorService:
    messages = open_feed(spark, source, "icu_vitals", max_messages=max_messages)
    unthrottled_messages = open_feed(spark, source, "icu_vitals", whole_backlog=True)
    return MonitorService(
        messages, output_folder(spark, output_dir), live, unlimited=unthrottled_messages
    )


def icu_monitor(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    max_messages: int | None = None,
    live: bool = False,
) -> DataFrame:
    """Run the full monitoring service, and return its tables' row counts per hospital when it terminates."""
    service = _build_service(spark, source, output_dir, max_messages, live)
    service.run()
    return service.summary()


def icu_stream_ingest(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    max_messages: int | None = None,
    live: bool = False,
) -> DataFrame:
    """Decode and append every monitor message to ``icu_readings``, partitioned by hospital, and return the vitals."""
    service = _build_service(spark, source, output_dir, max_messages, live)
    run_streaming_queries(service.start_readings)
    return service.stored_readings().select(
        "event_id",
        *BEDSIDE_ID_COLUMNS,
        "event_timestamp",
        *VITAL_SIGNS,
        "pulse_pressure",
        "shock_index",
        "is_critical_vitals",
    )


def icu_stream_alerts(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    max_messages: int | None = None,
    live: bool = False,
) -> DataFrame:
    """Append an alert to ``icu_alerts`` for every vital sign that breaches a threshold, and notify on critical ones."""
    service = _build_service(spark, source, output_dir, max_messages, live)
    run_streaming_queries(service.start_alerts)
    return service.stored_alerts()


def icu_stream_rolling_vitals(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    max_messages: int | None = None,
    live: bool = False,
) -> DataFrame:
    """Append each patient's five-minute sliding window statistics to ``icu_windows`` as the windows close."""
    service = _build_service(spark, source, output_dir, max_messages, live)
    run_streaming_queries(service.start_windows)
    return service.stored_windows()
