import math
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import hour, raise_error

from carelake.operators.versions import greatest_per_key
from carelake.plans.interchange import export_and_reload
from carelake.session import TIME_ZONE_SETTING
from carelake.sources import snapshots
from carelake.sources.snapshots import MergedTable, SnapshotTable
from carelake.sources.tables import (
    FORMATS,
    MissingTableError,
    find_table,
    read_raw,
    read_table,
    write_table,
)
from carelake.sources.warehouse import open_warehouse
from carelake.sources.workspace import (
    collect_bounded,
    output_folder,
    shared_folder,
    create_small_dataframe,
    materialise,
)
from tests.support import (
    assert_same_rows,
    append_batch_file,
    make_dataframe,
    settings,
    write_tables,
)

# Synthetic strings that cover serialisation edge cases.
COMPLAINTS = [
    None,
    "",
    " ",
    '""',
    'said "ouch", twice',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "  padded\t",
    "back\\slash\\",
    "\\N",
    "null",
    "#hash",
    "é 通 🙂",
    "long " * 5000,
]


def test_edge_case_values_round_trip_in_every_format(spark, tmp_path):
    arrival = datetime(2024, 5, 1, 12, 0, 0, 123456)
    visits = [
        {"visit_id": "V", "arrival_datetime": arrival, "chief_complaint": text}
        for text in COMPLAINTS * 2
    ]
    original_df = make_dataframe(spark, "emergency_visits", visits)
    reloaded_df = export_and_reload(original_df, "emergency_visits", str(tmp_path))
    assert_same_rows(
        reloaded_df,
        [
            (file_format, *row)
            for row in original_df.collect()
            for file_format in FORMATS
        ],
    )


def test_batch_directory_takes_precedence_over_single_file(spark, tmp_path):
    data_dir = write_tables(tmp_path, patients=[{"patient_id": "single"}])
    assert [
        row.patient_id for row in read_table(spark, data_dir, "patients").collect()
    ] == ["single"]

    write_table(
        make_dataframe(spark, "patients", [{"patient_id": "csv"}]),
        f"{data_dir}/patients",
        "csv",
    )
    assert [
        row.patient_id for row in read_table(spark, data_dir, "patients").collect()
    ] == ["csv"]

    append_batch_file(tmp_path, "patients", [{"patient_id": "first"}])
    append_batch_file(tmp_path, "patients", [{"patient_id": "second"}])
    assert sorted(
        row.patient_id for row in read_table(spark, data_dir, "patients").collect()
    ) == ["first", "second"]


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(
        "occupation,deceased_flag,patient_id\r\nbaker,true,P1\r\n"
    )
    patient = read_table(spark, str(tmp_path), "patients").first()
    assert (patient.patient_id, patient.deceased_flag, patient.first_name) == (
        "P1",
        True,
        None,
    )


def test_read_table_conforms_files_to_declared_schema(spark, tmp_path):
    source_data = {
        "quantity": [2, 3],
        "invoice_id": ["I1", "I2"],
        "service_date": ["2024-02-29", "soon"],
        "gross_amount": [5, 6],
    }
    (tmp_path / "billing" / "hospital_id=007").mkdir(parents=True)
    pq.write_table(
        pa.table(source_data),
        tmp_path / "billing" / "hospital_id=007" / "batch.parquet",
    )

    invoices_df = read_table(spark, str(tmp_path), "billing")
    assert invoices_df.dtypes == make_dataframe(spark, "billing", []).dtypes
    assert_same_rows(
        invoices_df.select("hospital_id", "service_date", "gross_amount", "amount_due"),
        [("007", date(2024, 2, 29), 5.0, None), ("007", None, 6.0, None)],
    )
    assert read_table(spark, str(tmp_path), "billing", keep_others=True).columns == [
        *invoices_df.columns,
        "quantity",
    ]


def test_read_table_merges_schemas_across_batch_files(spark, tmp_path):
    (tmp_path / "patients").mkdir()
    for column in ("gender", "ethnicity"):
        pq.write_table(
            pa.table({"patient_id": [column], column: ["known"]}),
            tmp_path / "patients" / f"{column}.parquet",
        )
    patients_df = read_table(spark, str(tmp_path), "patients").select(
        "gender", "ethnicity"
    )
    assert_same_rows(patients_df, [("known", None), (None, "known")])


def test_find_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="patients"):
        find_table(spark, str(tmp_path), "patients")


def test_read_table_converts_nan_to_null_and_read_raw_preserves_it(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, admissions=[{"admission_id": "A", "actual_cost": math.nan}]
    )
    assert read_table(spark, data_dir, "admissions").first().actual_cost is None
    assert math.isnan(read_raw(spark, data_dir, "admissions").first().actual_cost)


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert output_folder(spark, None).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert output_folder(spark, None) != output_folder(spark, None)


def test_materialise_checkpoints_to_shared_folder_and_truncates_lineage(
    spark, tmp_path
):
    shared_dir = Path(shared_folder(spark))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialised_df = materialise(
        read_table(
            spark, write_tables(tmp_path, patients=[{"patient_id": "P1"}]), "patients"
        )
    )
    write_tables(tmp_path, patients=[])
    assert materialised_df.first().patient_id == "P1"
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "codes")) == 3
    with pytest.raises(ValueError, match="at most 3 codes"):
        collect_bounded(spark.range(4), 3, "codes")


def test_jdbc_warehouse_truncates_on_overwrite_and_omits_password_from_repr(spark):
    # The URL and password are dummy values; no connection is opened.
    url = "jdbc:postgresql://warehouse.invalid/care?password=made-up"
    mock_df = mock.Mock()
    warehouse = open_warehouse(spark, url, "raw")
    warehouse.replace("billing", mock_df)
    actual_url, table, mode, options = mock_df.write.jdbc.call_args.args
    assert (actual_url, table, mode, options["truncate"]) == (
        url,
        "billing",
        "overwrite",
        "true",
    )
    assert "made-up" not in repr(warehouse)


class TestSnapshotTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_small_dataframe(
            spark, values, "id string, year int, value int"
        )

    @pytest.fixture
    def table(self, spark, tmp_path, rows):
        table = SnapshotTable(spark, str(tmp_path), "year")
        table.commit(rows(("a", 2023, 1), ("b", 2024, 1), (None, None, 1)))
        return table

    @pytest.fixture
    def merged(self, spark, table):
        return lambda: MergedTable(
            spark,
            table.path,
            "year",
            lambda df: greatest_per_key(df, ["id"], ["value"]),
        )

    def test_upsert_moves_keys_across_partitions_and_preserves_existing_slices(
        self, table, merged, rows
    ):
        merged().upsert(rows(("a", 2025, 2), (None, None, 2), ("c", 2024, 2)))
        assert_same_rows(
            merged().current(),
            [("a", 2025, 2), ("b", 2024, 1), ("c", 2024, 2), (None, None, 2)],
        )
        assert set(table.slices()) < set(merged().slices())

    def test_upsert_writes_only_incoming_rows_without_reading_existing_files(
        self, tmp_path, merged, rows
    ):
        for data_file in tmp_path.glob("update=*/*/*.parquet"):
            data_file.write_bytes(b"deliberately unreadable")
        merged().upsert(rows(("a", 2023, 2)))
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in tmp_path.glob("update=2-*/*/*.parquet")
            )
            == 1
        )

    def test_repeated_upserts_trigger_compaction(self, merged, rows, monkeypatch):
        monkeypatch.setattr(snapshots, "MERGE_EVERY", 2)
        for value in range(2, 8):
            merged().upsert(rows(("a", 2023, value)))
        assert len(merged().slices("2023")) == 3
        assert_same_rows(
            merged().current(), [("a", 2023, 7), ("b", 2024, 1), (None, None, 1)]
        )

    def test_compact_deduplicates_entire_table(self, merged, rows, monkeypatch):
        monkeypatch.setattr(snapshots, "MERGE_EVERY", 3)
        for value in range(2, 9):
            merged().upsert(rows(("a", 2023, value)), batch=value)
        assert_same_rows(
            merged().read(),
            [("a", 2023, 7), ("a", 2023, 8), ("b", 2024, 1), (None, None, 1)],
        )
        merged().compact()
        assert_same_rows(
            merged().read(), [("a", 2023, 8), ("b", 2024, 1), (None, None, 1)]
        )
        assert merged().has_applied(8) and not merged().has_applied(9)

    def test_failed_commit_leaves_table_unchanged(self, spark, table):
        original_rows = table.read().collect()
        with pytest.raises(PySparkException, match="lost"):
            table.commit(
                table.read().withColumn("value", raise_error("lost").cast("int")),
                table.slices(),
            )
        assert_same_rows(SnapshotTable(spark, table.path, "year").read(), original_rows)

    def test_concurrent_commit_is_rejected(self, spark, table, rows):
        concurrent_writer = SnapshotTable(spark, table.path, "year")
        table.commit(rows(("x", 2020, 1)))
        with pytest.raises(FileExistsError):
            concurrent_writer.commit(rows(("y", 2020, 1)))

    def test_writer_deletes_only_its_own_superseded_directories(
        self, spark, tmp_path, table, rows, monkeypatch
    ):
        monkeypatch.setattr(snapshots, "GRACE_UPDATES", 1)
        second_writer = SnapshotTable(spark, table.path, "year")
        for value in range(4):
            second_writer.commit(rows(("a", 2023, value)), second_writer.slices())
        assert sorted(path.name[:8] for path in tmp_path.glob("update=*")) == [
            "update=1",
            "update=4",
            "update=5",
        ]
        assert_same_rows(second_writer.read(), [("a", 2023, 3)])


@pytest.mark.parametrize(
    "zone, afterwards, warnings",
    [("America/New_York", "UTC", 1), ("Etc/UTC", "Etc/UTC", 0)],
)
def test_only_non_utc_session_switches_to_utc_and_warns_once(
    spark, tmp_path, caplog, zone, afterwards, warnings
):
    data_dir = write_tables(
        tmp_path, emergency_visits=[{"arrival_datetime": datetime(2024, 3, 10, 2, 30)}]
    )
    with settings(spark, {TIME_ZONE_SETTING: zone}):
        for _ in range(2):
            assert (
                read_table(spark, data_dir, "emergency_visits")
                .select(hour("arrival_datetime"))
                .first()[0]
                == 2
            )
        assert spark.conf.get(TIME_ZONE_SETTING) == afterwards
    assert caplog.text.count("Switching the session's time zone") == warnings
