import json
import os
from datetime import date, datetime
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import date_format

from carelake.analytics.watchlists import icu_active_alerts
from carelake.functions.vitals import ALERT_RULES
from carelake.sources.workspace import create_small_dataframe
from carelake.streaming.boards import access_log_watch, icu_stream_live_windows
from carelake.streaming.feeds import read_file_stream, kafka_messages, kafka_options
from carelake.streaming.landing import Feed, emergency_stream_landing, ingest_feed
from carelake.streaming.monitor import (
    MonitorService,
    icu_stream_alerts,
    icu_stream_ingest,
    icu_stream_rolling_vitals,
)
from carelake.streaming.outputs import StreamOutput, run_streaming_queries
from carelake.streaming.vitals import alerts, vitals_windows
from tests.support import assert_same_rows, append_batch_file, make_dataframe


def make_message(event_id: int, time_of_day: str = "10:00:00", **fields) -> dict:
    """Build a synthetic ICU monitor message."""
    reading = {
        "patient_id": "P1",
        "hospital_id": "H1",
        "timestamp": f"2024-03-01T{time_of_day}",
        "heart_rate": 80,
    } | fields
    return {"event_id": event_id, "payload": json.dumps(reading)}


def delete_checkpoint_commit(output_dir, sink_name: str, batch_id: int) -> None:
    """Delete a commit log entry to simulate a crash after a batch is written but before it is committed."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "_progress" / sink_name / "commits" / filename).unlink()


def format_time_of_day(column: str):
    return date_format(column, "HH:mm")


def test_alert_rule_thresholds_are_exclusive(spark):
    breaching_values = [
        rule.threshold + (1 if rule.comparison == ">" else -1) for rule in ALERT_RULES
    ]
    messages = [
        make_message(n, **{rule.vital: breaching_values[n]})
        for n, rule in enumerate(ALERT_RULES)
    ]
    messages += [
        make_message(100 + n, **{rule.vital: rule.threshold})
        for n, rule in enumerate(ALERT_RULES)
    ]
    raised_alerts = {
        (row.event_id, row.alert_type): row.alert_message
        for row in alerts(make_dataframe(spark, "icu_vitals", messages)).collect()
    }
    assert all(
        (n, rule.name) in raised_alerts and (100 + n, rule.name) not in raised_alerts
        for n, rule in enumerate(ALERT_RULES)
    )
    assert {
        "[WARNING] HYPOXIA_WARNING: 91.0 (threshold: 92)",
        "[CRITICAL] HYPOTHERMIA: 34.0 (threshold: 35.0)",
        "[CRITICAL] BRADYPNEA: 7 (threshold: 8)",
    } <= set(raised_alerts.values())


def test_tumbling_windows_do_not_overlap(spark):
    messages_df = make_dataframe(
        spark,
        "icu_vitals",
        [
            make_message(1, "10:04:59"),
            make_message(2, "10:05:00"),
            make_message(3, timestamp="pending"),
        ],
    )
    windows_df = vitals_windows(messages_df, slide="5 minutes").select(
        format_time_of_day("window_start"), "reading_count", "critical_count"
    )
    assert_same_rows(windows_df, [("10:00", 1, None), ("10:05", 1, None)])


def test_service_resumes_from_checkpoint_without_data_loss_or_duplicates(
    spark, tmp_path
):
    notifications = []

    def run_service() -> MonitorService:
        stream_df = read_file_stream(spark, str(tmp_path / "feed"), "icu_vitals")
        service = MonitorService(
            stream_df,
            str(tmp_path),
            notify=lambda batch_id, critical_count: notifications.append(
                (batch_id, critical_count)
            ),
        )
        service.run()
        return service

    truncated_message = {"event_id": 3, "payload": '{"hospital_id": "H1", "heart_'}
    append_batch_file(
        tmp_path / "feed",
        "icu_vitals",
        [
            make_message(1, "10:00:30", heart_rate=160, spo2=80),
            make_message(2, "10:12:00"),
            truncated_message,
        ],
    )
    assert_same_rows(
        run_service().stored_windows().select(format_time_of_day("window_end")),
        [("10:01",), ("10:02",)],
    )

    delete_checkpoint_commit(tmp_path, "icu_readings", 0)
    delete_checkpoint_commit(tmp_path, "icu_alerts", 0)
    within_watermark = make_message(4, "10:04:10", heart_rate=100, spo2=90)
    behind_watermark = make_message(5, "09:00:00")
    append_batch_file(
        tmp_path / "feed",
        "icu_vitals",
        [within_watermark, behind_watermark, make_message(6, "10:15:00")],
    )
    service = run_service()

    windows_df = service.stored_windows().select(
        format_time_of_day("window_end"), "avg_hr"
    )
    assert_same_rows(
        windows_df,
        [*((f"10:0{minute}", 160.0) for minute in range(1, 5)), ("10:05", 130.0)],
    )
    assert_same_rows(service.summary(), [("H1", 5, 5, 4, 2, 5), (None, 1, 1, 0, 0, 0)])
    assert set(notifications) == {(0, 2)}
    assert (tmp_path / "icu_readings" / "hospital_id=H1").is_dir()
    assert {"broker_time", "topic_offset", "device_id", "ingested_at"} <= set(
        service.stored_readings().columns
    )


def test_sink_failure_stops_live_service_and_raises(spark, tmp_path):
    def fail_notification(batch_id: int, critical_count: int) -> None:
        raise ConnectionError("the pager is down")

    stream_df = read_file_stream(
        spark,
        append_batch_file(
            tmp_path / "feed", "icu_vitals", [make_message(1, heart_rate=200)]
        ),
        "icu_vitals",
    )
    with pytest.raises(StreamingQueryException, match="the pager is down"):
        MonitorService(
            stream_df, str(tmp_path), live=True, notify=fail_notification
        ).run()
    assert spark.streams.active == []


def test_live_query_processes_files_added_after_start(spark, tmp_path):
    notified = Event()
    stream_df = read_file_stream(
        spark,
        append_batch_file(tmp_path / "feed", "icu_vitals", [make_message(1)]),
        "icu_vitals",
    )
    query = MonitorService(
        stream_df, str(tmp_path), live=True, notify=lambda *_: notified.set()
    ).start_alerts()
    try:
        append_batch_file(
            tmp_path / "feed", "icu_vitals", [make_message(2, heart_rate=200)]
        )
        assert notified.wait(60) and query.isActive
    finally:
        query.stop()


def test_max_messages_splits_backlog_into_micro_batches(spark, tmp_path):
    for start_id in range(0, 8, 2):
        data_dir = append_batch_file(
            tmp_path / "feed",
            "icu_vitals",
            [make_message(start_id + n, heart_rate=200) for n in range(2)],
        )
    notifications = []
    stream_df = read_file_stream(spark, data_dir, "icu_vitals", max_messages=5)
    run_streaming_queries(
        MonitorService(
            stream_df, str(tmp_path), notify=lambda *args: notifications.append(args)
        ).start_alerts
    )
    assert notifications == [(0, 4), (1, 4)]


def test_live_windows_include_late_data_and_are_idempotent_on_replay(spark, tmp_path):
    data_dir = append_batch_file(
        tmp_path / "feed",
        "icu_vitals",
        [make_message(1, spo2=97), make_message(2, "23:00:00", hospital_id=None)],
    )
    icu_stream_live_windows(spark, data_dir, output_dir=str(tmp_path))
    delete_checkpoint_commit(tmp_path, "icu_board", 0)
    late_message = make_message(
        3, "10:04:59", heart_rate=100, spo2=91.5, alarm_triggered=True
    )
    append_batch_file(
        tmp_path / "feed",
        "icu_vitals",
        [late_message, make_message(4, "23:01:00", hospital_id=None, heart_rate=None)],
    )
    windows_df = icu_stream_live_windows(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        windows_df.withColumn("window_start", format_time_of_day("window_start")),
        [("10:00", "H1", 2, 1, 90.0, 91.5), ("23:00", None, 2, 0, 80.0, None)],
    )


def test_bulk_access_is_detected_across_batches(spark, tmp_path):
    def make_access_events(*patient_refs):
        return [
            {
                "user_id": "u",
                "accessed_at": datetime(2024, 3, 1, 10, 5),
                "patient_ref": ref,
            }
            for ref in patient_refs
        ]

    data_dir = append_batch_file(
        tmp_path / "feed",
        "access_log",
        [*make_access_events("P1", "P2", None), {"patient_ref": "P9"}],
    )
    metric_cols = ["access_count", "distinct_patients", "bulk_access"]
    assert_same_rows(
        access_log_watch(
            spark, data_dir, output_dir=str(tmp_path), patient_limit=2
        ).select(metric_cols),
        [(3, 2, False)] * 4,
    )
    append_batch_file(tmp_path / "feed", "access_log", make_access_events("P2", "P3"))
    assert_same_rows(
        access_log_watch(
            spark, data_dir, output_dir=str(tmp_path), patient_limit=2
        ).select(metric_cols),
        [(5, 3, True)] * 4,
    )


def test_visits_are_ingested_exactly_once_despite_duplicates_replays_and_late_data(
    spark, tmp_path
):
    def make_visit(visit_id: str, year: int) -> dict:
        return {
            "visit_id": visit_id,
            "hospital_id": "007",
            "arrival_datetime": datetime(year, 1, 1),
        }

    data_dir = append_batch_file(
        tmp_path / "feed",
        "emergency_visits",
        [make_visit("V1", 2020), make_visit("V1", 2020), make_visit("V2", 2024)],
    )
    emergency_stream_landing(spark, data_dir, output_dir=str(tmp_path))
    delete_checkpoint_commit(tmp_path, "emergency_visits", 0)
    append_batch_file(
        tmp_path / "feed",
        "emergency_visits",
        [make_visit("V1", 2020), make_visit("V0", 2017)],
    )
    ingested_df = emergency_stream_landing(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        ingested_df.select("visit_id", "hospital_id"),
        [("V0", "007"), ("V1", "007"), ("V2", "007")],
    )


def test_ingest_feed_supports_custom_schema(spark, tmp_path):
    (tmp_path / "pumps.csv").write_text(
        "ward,dose_id,given_at\nICU,1,\nICU,1,\n,2,2024-01-01\n"
    )
    feed = Feed(
        "pumps",
        ("dose_id",),
        "given_at",
        ("ward",),
        "dose_id int, given_at date, ward string",
    )
    assert_same_rows(
        ingest_feed(spark, str(tmp_path), feed, str(tmp_path / "out")).drop("given_at"),
        [(1, "ICU"), (2, None)],
    )


def test_kafka_messages_match_stored_message_schema(spark):
    records = [
        (b"P1", b"{}", datetime(2024, 1, 1), partition, 7) for partition in (0, 1)
    ]
    messages_df = kafka_messages(
        create_small_dataframe(
            spark,
            records,
            "key binary, value binary, timestamp timestamp, partition int, offset long",
        )
    )
    assert messages_df.dtypes == make_dataframe(spark, "icu_vitals", []).dtypes
    assert messages_df.select("event_id").distinct().count() == 2
    options = kafka_options("kafka://a.invalid:9092,b.invalid:9092/icu.vitals", 500)
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == (
        "icu.vitals",
        "500",
    )


def test_max_messages_does_not_drop_windows_from_out_of_order_backlog(spark, tmp_path):
    for hour in (14, 13, 12, 11):
        data_dir = append_batch_file(
            tmp_path, "icu_vitals", [make_message(hour, f"{hour}:00:00")]
        )
    assert icu_stream_rolling_vitals(spark, data_dir, max_messages=1).count() == 15


def test_future_event_timestamp_does_not_stall_live_windows(spark, tmp_path):
    def append_messages(*messages: dict) -> str:
        broker_metadata = {"broker_time": datetime(2024, 3, 1, 11)}
        return append_batch_file(
            tmp_path / "feed",
            "icu_vitals",
            [message | broker_metadata for message in messages],
        )

    stream_df = read_file_stream(
        spark,
        append_messages(make_message(1, timestamp="2099-01-01T00:00:00")),
        "icu_vitals",
    )
    service = MonitorService(stream_df, str(tmp_path), live=True)
    service.windows = StreamOutput(
        str(tmp_path), "icu_windows", refresh_seconds=0, live=True
    )
    query = service.start_windows()
    try:
        query.processAllAvailable()
        append_messages(make_message(2, "10:00:00"), make_message(3, "11:00:00"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert service.stored_windows().count() == 5


def test_old_file_is_ingested_after_restart_without_scanning_other_partitions(
    spark, tmp_path
):
    def make_visit(number: int, year: int) -> dict:
        return {
            "visit_id": f"V{number}",
            "hospital_id": "",
            "arrival_datetime": datetime(year, 6, 1),
        }

    data_dir = append_batch_file(
        tmp_path / "feed",
        "emergency_visits",
        [make_visit(1, 2017), make_visit(2, 2020), make_visit(3, 2024)],
    )
    emergency_stream_landing(spark, data_dir, output_dir=str(tmp_path))
    (pruned_file,) = tmp_path.glob(
        "emergency_visits/*/event_period=2020-01-01/*.parquet"
    )
    original_bytes = pruned_file.read_bytes()
    pruned_file.write_bytes(b"deliberately unreadable".ljust(len(original_bytes)))

    append_batch_file(
        tmp_path / "feed",
        "emergency_visits",
        [make_visit(4, 2017), make_visit(3, 2024)],
    )
    os.utime(tmp_path / "feed" / "emergency_visits" / "batch-2.parquet", (1e9, 1e9))
    ingested_df = emergency_stream_landing(spark, data_dir, output_dir=str(tmp_path))
    pruned_file.write_bytes(original_bytes)
    assert_same_rows(
        ingested_df.select("visit_id", "hospital_id"),
        [(f"V{number}", "") for number in range(1, 5)],
    )


def test_watchlist_pushes_down_time_filter_to_stored_readings(spark, tmp_path, capsys):
    messages = [
        make_message(1, heart_rate=200),
        make_message(2, "23:30:00", heart_rate=200, hospital_id=""),
    ]
    icu_stream_ingest(
        spark,
        append_batch_file(tmp_path / "feed", "icu_vitals", messages),
        output_dir=str(tmp_path),
    )
    active_alerts_df = icu_active_alerts(
        spark, str(tmp_path), as_of=date(2024, 3, 1), from_readings=True
    )
    assert_same_rows(active_alerts_df.select("event_id", "hospital_id"), [(2, "")])
    active_alerts_df.explain("formatted")
    assert "GreaterThanOrEqual(event_timestamp," in capsys.readouterr().out


def test_batch_without_alerts_leaves_no_output_directory(spark, tmp_path):
    data_dir = append_batch_file(tmp_path / "feed", "icu_vitals", [make_message(1)])
    assert icu_stream_alerts(spark, data_dir, output_dir=str(tmp_path)).count() == 0
    append_batch_file(
        tmp_path / "feed", "icu_vitals", [make_message(2, heart_rate=200)]
    )
    assert {
        row.event_id
        for row in icu_stream_alerts(
            spark, data_dir, output_dir=str(tmp_path)
        ).collect()
    } == {2}
    assert [path.parts[-2:] for path in tmp_path.glob("icu_alerts/*/*")] == [
        ("series=0", "batch=1")
    ]
