from datetime import date

import pytest

from carelake.catalog import discover_jobs
from carelake.cli import build_parser, main
from tests.support import assert_same_rows


def test_every_job_is_documented_and_listed():
    help_text = build_parser().format_help()
    assert all(
        job.__doc__ and name in help_text for name, job in discover_jobs().items()
    )


def test_job_kwargs_are_parsed_as_typed_options():
    args = build_parser().parse_args(
        ["daily_batch_run", "raw", "--as-of", "2025-03-01", "--fail-on-error"]
    )
    assert (args.as_of, args.fail_on_error, args.table, args.output_dir) == (
        date(2025, 3, 1),
        True,
        "all",
        None,
    )
    assert build_parser().parse_args(
        ["patient_erasure", "raw", "--patient-ids", "P1", "P2"]
    ).patient_ids == ["P1", "P2"]


def test_rejects_encryption_key_argument():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["phi_encryption", "raw", "--key", "anything"])


def test_prints_or_saves_job_result(spark, small_data, tmp_path, capsys):
    main(["claim_denial_reasons", small_data, "--top", "2"])
    assert "denial_reason" in capsys.readouterr().out
    main(
        [
            "claim_denial_reasons",
            small_data,
            "--top",
            "2",
            "--save",
            f"{tmp_path}/out",
            "--save-format",
            "json",
        ]
    )
    assert spark.read.json(f"{tmp_path}/out").count() == 2


def test_missing_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="payer_mix stopped: No table billing"):
        main(["payer_mix", str(tmp_path)])


def test_note_icd_coding_runs_on_daily_batch_output(spark, small_data, tmp_path):
    main(["daily_batch_run", small_data, "--output-dir", f"{tmp_path}/processed"])
    main(["note_icd_coding", f"{tmp_path}/processed", "--save", f"{tmp_path}/codes"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/codes"),
        discover_jobs()["note_icd_coding"](spark, small_data).collect(),
    )
