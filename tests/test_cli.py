"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

from tests.support import collect_dicts
from tollgauge.cli import discover_jobs, build_parser, main
from tollgauge.sources.warehouse import RESULTS, Warehouse


def parse_job_args(job, *options):
    return build_parser().parse_args([job, "--data", "in", *options])


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_options_are_parsed_as_job_parameter_types():
    assert parse_job_args("plant_unbilled", "--fraction", "0.2").fraction == Decimal(
        "0.2"
    )
    assert parse_job_args("bill_run", "--idle-months").idle_months is True
    assert parse_job_args(
        "build_date_dimension", "--start", "2025-01-01"
    ).start == date(2025, 1, 1)
    assert parse_job_args(
        "weekly_alert_log", "--run-dates", "2023-07-10"
    ).run_dates == [date(2023, 7, 10)]


def test_job_result_is_written_and_printed(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--data", awkward_dir, "--out", str(tmp_path)]
    assert (
        main(["reconcile_usage_billing", *path_args, "--tolerance", "99999999999999"])
        == 0
    )
    output_rows = collect_dicts(
        Warehouse(spark, str(tmp_path)).read(RESULTS, "reconcile_usage_billing")
    )
    assert "UNBILLED_USAGE_LEAKAGE" not in {
        row["leakage_category"] for row in output_rows
    }
    assert "leakage_category" in capsys.readouterr().out


def test_failed_quality_gate_returns_nonzero_exit_code(spark, awkward_dir):
    assert main(["pre_load_gate", "--data", awkward_dir, "--enforce"]) == 1
