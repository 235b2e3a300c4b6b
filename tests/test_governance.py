"""Data governance tests. All personal data and keys are synthetic."""

import hashlib
import hmac
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit

from carelake.governance import erasure
from carelake.governance.access import role_based_extracts, table_for_role
from carelake.governance.audit import AuditLog, access_log_review, access_log_trails
from carelake.governance.deidentification import deidentify, patient_deidentification
from carelake.governance.encryption import (
    decrypt_fields,
    encrypt_fields,
    phi_encryption,
)
from carelake.governance.erasure import patient_erasure
from carelake.governance.keys import (
    ENCRYPTION_SETTING,
    PSEUDONYM_SETTING,
    Cipher,
    MissingKeyError,
    Pseudonymizer,
)
from carelake.governance.retention import RETAINED_TABLES, retention_enforcement
from carelake.sources.workspace import create_small_dataframe
from tests.support import assert_same_rows, read_json, settings, write_tables

PATIENTS = [
    {
        "patient_id": "P1",
        "first_name": "Zoë",
        "last_name": " Quill ",
        "dob": "2014-12-31",
        "address_zip": "12345-6789",
        "gender": "F",
    },
    {
        "patient_id": "P2",
        "first_name": "",
        "last_name": " Quill ",
        "dob": "2015-01-01",
        "address_zip": "12",
        "gdpr_erasure_flag": False,
    },
    {
        "patient_id": "P3",
        "first_name": "Forgetmenot",
        "dob": "1904-01-01",
        "hospital_id": "H1",
        "gdpr_erasure_flag": True,
    },
    {"patient_id": "P4", "last_name": "", "dob": "2025-06-01"},
    {"patient_id": "P5", "dob": "unknown"},
]


def pseudonym(text: str, key: str = "made-up key") -> str:
    return hmac.new(key.encode(), text.encode(), hashlib.sha256).hexdigest()[:16]


@pytest.fixture
def register(tmp_path) -> str:
    return write_tables(tmp_path / "in", patients=PATIENTS)


def test_deidentification_outputs_only_pseudonyms_and_generalized_values(
    spark, register
):
    deidentified_df = patient_deidentification(spark, register, key="made-up key").drop(
        "gender", "ethnicity", "address_state"
    )
    assert_same_rows(
        deidentified_df,
        [
            ("P1", pseudonym("Zoë"), pseudonym(" Quill "), 2014, "10-19", "123"),
            ("P2", "", pseudonym(" Quill "), 2015, "0-9", "12"),
            ("P3", pseudonym("Forgetmenot"), None, 1904, "90+", None),
            ("P4", None, "", 2025, None, None),
            ("P5", None, None, None, None, None),
        ],
    )


def test_deidentify_drops_direct_identifiers_and_strict_mode_drops_indirect_identifiers(
    spark,
):
    df = create_small_dataframe(
        spark,
        [],
        "ssn string, ip_address string, address_city string, phone_hash string, dob date",
    )
    assert deidentify(df, Pseudonymizer(spark, "k")).columns == [
        "address_city",
        "phone_hash",
        "birth_year",
    ]
    assert deidentify(df, Pseudonymizer(spark, "k"), strict=True).columns == [
        "birth_year"
    ]


def test_key_is_read_from_session_config_and_not_exposed_in_query_plan(spark, capsys):
    with settings(spark, {PSEUDONYM_SETTING: "session key"}):
        pseudonyms_df = spark.range(1).select(
            Pseudonymizer(spark)(col("id").cast("string"))
        )
    assert pseudonyms_df.first()[0] == pseudonym("0", "session key")
    pseudonyms_df.explain("extended")
    assert "363636" not in capsys.readouterr().out


def test_missing_key_fails_pseudonymization_and_encryption_falls_back_to_hashing(
    spark, register
):
    with settings(spark, {PSEUDONYM_SETTING: "", ENCRYPTION_SETTING: ""}):
        for job in (patient_deidentification, role_based_extracts):
            with pytest.raises(MissingKeyError):
                job(spark, register)
        first_row = phi_encryption(spark, register).orderBy("patient_id").first()
    assert (
        first_row.dob_encrypted == "ENC:" + hashlib.sha256(b"2014-12-31").hexdigest()
        and first_row.dob_decrypted is None
    )


class TestEncryption:
    def test_encryption_is_nondeterministic_and_round_trips(
        self, spark, register, tmp_path
    ):
        rows = (
            phi_encryption(spark, register, output_dir=str(tmp_path), key="made-up key")
            .orderBy("patient_id")
            .collect()
        )
        assert [(row.last_name_decrypted, row.dob_decrypted) for row in rows] == [
            (p.get("last_name"), p["dob"]) for p in PATIENTS
        ]
        assert rows[0].last_name_encrypted != rows[1].last_name_encrypted
        assert (
            rows[0].last_name_digest == "ENC:" + hashlib.sha256(b" Quill ").hexdigest()
        )
        assert rows[2].last_name_encrypted is rows[2].last_name_digest is None
        assert spark.read.parquet(f"{tmp_path}/patients_encrypted").columns == [
            "patient_id",
            "last_name_encrypted",
            "dob_encrypted",
        ]

    @pytest.fixture
    def protected(self, spark):
        return encrypt_fields(
            create_small_dataframe(spark, [("Quill",)], "name string"),
            ["name"],
            Cipher(spark, "right"),
        )

    @pytest.mark.parametrize("role", ["analyst", "executive", "visitor"])
    def test_unauthorized_roles_cannot_decrypt(self, spark, protected, role):
        with pytest.raises(PermissionError):
            decrypt_fields(protected, ["name"], Cipher(spark, "right"), role)

    def test_rejects_wrong_key_or_tampered_ciphertext(self, spark, protected):
        tampered_df = protected.withColumn(
            "name_encrypted", concat("name_encrypted", lit("00"))
        )
        for df, key in [(protected, "wrong"), (tampered_df, "right")]:
            with pytest.raises(PySparkException, match="AES_CRYPTO_ERROR"):
                decrypt_fields(df, ["name"], Cipher(spark, key), "nurse").collect()


class TestRoles:
    def test_extracts_are_masked_by_role_and_reads_are_audited(
        self, spark, register, tmp_path
    ):
        extracts_df = role_based_extracts(
            spark, register, output_dir=str(tmp_path), key="made-up key"
        )
        plaintext = ("Zoë", " Quill ", "2014-12-31", None)
        deidentified = (pseudonym("Zoë"), pseudonym(" Quill "), None, 2014, "123", "F")
        expected = {"billing_staff": (*plaintext, None, None)}
        expected |= dict.fromkeys(
            ["physician", "nurse"], (*plaintext, "12345-6789", "F")
        )
        expected |= dict.fromkeys(
            ["analyst", "researcher", "data_engineer"], deidentified
        )
        first_patient_df = extracts_df.filter("patient_id = 'P1'").drop(
            "patient_id", "insurance_provider"
        )
        assert_same_rows(
            first_patient_df, [(role, *values) for role, values in expected.items()]
        )
        events_df = AuditLog(spark, f"{tmp_path}/job_audit").read()
        assert_same_rows(
            events_df.select("user_role", "action"),
            [(role, "READ") for role in expected],
        )

    @pytest.mark.parametrize("role", ["executive", "visitor"])
    def test_denied_request_raises_without_logging_read(
        self, spark, register, tmp_path, role
    ):
        with pytest.raises(PermissionError):
            table_for_role(spark, register, output_dir=str(tmp_path), role=role)
        assert not (tmp_path / "job_audit").exists()


def test_erasure_purges_phi_logs_once_and_warns_on_unknown_patients(
    spark, register, tmp_path, caplog
):
    output_dir = str(tmp_path / "out")
    patient_erasure(spark, register, output_dir=output_dir)
    for patient_ids in (["P1", "P1"], ["P1"], ["nobody"]):
        stored_df = patient_erasure(
            spark, register, output_dir=output_dir, patient_ids=patient_ids
        )

    rows = {row.patient_id: tuple(row)[1:] for row in stored_df.collect()}
    assert rows["P1"] == (*["ERASED"] * 7, None, True) and rows["P3"] == (
        *["ERASED"] * 7,
        "H1",
        True,
    )
    assert (
        rows["P2"] == ("", " Quill ", "2015-01-01", None, None, None, "12", None, False)
        and len(rows) == 5
    )
    file_contents = str(
        [
            pq.read_table(path).to_pylist()
            for path in (tmp_path / "out").rglob("*.parquet")
        ]
    )
    assert "Zoë" not in file_contents and "Forgetmenot" not in file_contents
    events_df = AuditLog(spark, f"{output_dir}/job_audit").read()
    assert_same_rows(
        events_df.select("patient_ref", "action"), [("P1", "DELETE"), ("P3", "DELETE")]
    )
    assert "1 erasure requests name unknown patients" in caplog.text


def test_erasure_recovers_from_failed_partition_overwrite_and_erases_new_patients(
    spark, register, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    write_table = erasure.write_table

    def fail_partition_overwrite(df, path, **options):
        if options.get("keep_other_partitions"):
            for existing_file in output_dir.glob("patient_store/bucket=*/*.parquet"):
                existing_file.unlink()
            raise ConnectionError("stopped")
        write_table(df, path, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(erasure, "write_table", fail_partition_overwrite)
        patient_erasure(spark, register, output_dir=str(output_dir))
    new_patient = {
        "patient_id": "P6",
        "first_name": "Newcomer",
        "gdpr_erasure_flag": True,
    }
    stored_df = patient_erasure(
        spark,
        write_tables(tmp_path / "later", patients=[new_patient]),
        output_dir=str(output_dir),
    )

    assert [row.first_name for row in sorted(stored_df.collect())] == [
        "Zoë",
        "",
        "ERASED",
        None,
        None,
        "ERASED",
    ]
    file_contents = str(
        [pq.read_table(path).to_pylist() for path in output_dir.rglob("*.parquet")]
    )
    assert "Newcomer" not in file_contents and "Forgetmenot" not in file_contents


def test_retention_expires_only_records_strictly_before_cutoff(spark, tmp_path, caplog):
    admit_dates = {
        "old": "2018-01-01T23:59:59",
        "kept": "2018-01-02T00:00:00",
        "undated": "pending",
    }
    tables = dict.fromkeys(RETAINED_TABLES, []) | {
        "admissions": [
            {"admission_id": k, "admit_date": v} for k, v in admit_dates.items()
        ]
    }
    retention_enforcement(
        spark, write_tables(tmp_path / "in", **tables), output_dir=str(tmp_path)
    )
    flags_df = spark.read.parquet(f"{tmp_path}/retention/admissions").select(
        "admission_id", "retention_expired"
    )
    assert dict(flags_df.collect()) == {"old": True, "kept": False, "undated": False}
    assert caplog.text.count("past the retention period") == 1


def make_access_record(
    user_id: str,
    accessed_at: datetime,
    patient_ref: str | None = None,
    audit_id: str = "A",
) -> dict:
    return {
        "audit_id": audit_id,
        "user_id": user_id,
        "accessed_at": accessed_at,
        "patient_ref": patient_ref,
        "query": "select 1",
    }


def test_audit_log_retains_all_events_and_returns_ordered_trail(spark, tmp_path):
    noon = datetime(2024, 1, 31, 12)
    access_records = [
        make_access_record("u", noon + timedelta(days=1), "P1"),
        make_access_record("u", noon, "P1", "B"),
        make_access_record("u", noon, "P2"),
        make_access_record("u", noon),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        access_log=access_records + [make_access_record("u", noon, "P1")] * 2,
    )
    assert access_log_trails(spark, data_dir, output_dir=str(tmp_path)).count() == 5

    audit_log = AuditLog(spark, f"{tmp_path}/access_audit")
    trail = audit_log.trail_of("P1").collect()
    assert [(row.trail_position, row.audit_id) for row in trail] == [
        (1, "A"),
        (1, "A"),
        (3, "B"),
        (4, "A"),
    ]
    assert trail[0].query_hash == hashlib.sha256(b"select 1").hexdigest()[:16]
    assert trail[0].retention_expires - trail[0].accessed_at == timedelta(days=2555)
    assert audit_log.read().count() == 6 and "query" not in audit_log.read().columns


def test_compliance_report_flags_bulk_and_after_hours_access(spark, tmp_path):
    start_time = datetime(2024, 1, 1, 9, 30)
    access_records = [
        make_access_record("bulk", start_time + timedelta(seconds=36 * n), f"P{n}")
        for n in range(101)
    ]
    access_records += [
        make_access_record("busy", start_time + timedelta(seconds=36.01 * n), f"P{n}")
        for n in range(150)
    ]
    access_records += [
        make_access_record("owl", start_time.replace(hour=hour, minute=59))
        for hour in (5, 6, 18, 19)
    ]
    activity_df = access_log_review(
        spark,
        write_tables(tmp_path / "in", access_log=access_records),
        output_dir=str(tmp_path),
    )
    assert_same_rows(
        activity_df,
        [
            ("bulk", 101, 0, 101, True),
            ("busy", 150, 0, 100, False),
            ("owl", 4, 2, 0, False),
        ],
    )

    report = read_json(tmp_path / "compliance_report.json")
    assert (report["total_access_events"], report["anomalies_detected"]) == (255, 2)
    anomalies_df = spark.read.json(report["anomaly_details"]).select(
        "user_id", "type", "count"
    )
    assert_same_rows(
        anomalies_df, [("bulk", "BULK_ACCESS", 101), ("owl", "AFTER_HOURS_ACCESS", 2)]
    )


def test_rows_rewritten_per_erasure_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure, "BUCKET_BYTES", 1_000)
    for row_count in (300, 1_500):
        # At 10 bytes per row, each bucket holds about 100 rows.
        patients = [
            {"patient_id": f"P{n:04}", "first_name": "Anna"} for n in range(row_count)
        ]
        data_dir = write_tables(tmp_path / f"in{row_count}", patients=patients)
        output_dir = tmp_path / f"out{row_count}"
        patient_erasure(spark, data_dir, output_dir=str(output_dir))
        original_files = set(output_dir.glob("patient_store/*/*.parquet"))
        assert (
            patient_erasure(
                spark, data_dir, output_dir=str(output_dir), patient_ids=["P0007"]
            ).count()
            == row_count
        )
        rewritten_files = (
            set(output_dir.glob("patient_store/*/*.parquet")) - original_files
        )
        assert (
            0 < sum(pq.read_metadata(path).num_rows for path in rewritten_files) < 150
        )
