"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta

import pytest

from modelcensus import cli
from modelcensus.jobs import discover_jobs
from tests.support.compare import values
from tests.support.exports import version


def parse_cli_args(*args: object):
    return cli.build_parser().parse_args([str(arg) for arg in args])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("--help")
    help_tokens = capsys.readouterr().out.split()
    assert all(
        name in help_tokens for name in [*discover_jobs(), "artifact_folder_scan"]
    )


def test_extracted_at_defaults_to_now_and_can_be_overridden():
    command = (
        "registry_report",
        "export",
        "--out",
        "reports",
        "--host",
        "https://a.example",
    )
    assert datetime.now(UTC) - parse_cli_args(*command).extracted_at < timedelta(
        minutes=1
    )
    args = parse_cli_args(
        *command, "--extracted-at", "2025-07-01T02:00+02:00", "--no-include-params"
    )
    assert args.extracted_at == datetime(2025, 7, 1, tzinfo=UTC)
    assert (args.include_params, args.include_metrics) == (False, True)


def test_job_that_writes_tables_requires_output_path(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("registry_csv_export", "export")
    assert "--out" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        ("report_snapshot_archive", "--host, --exported-at"),
        ("run_failure_model", "--cutoff"),
    ],
)
def test_export_metadata_options_are_required(capsys, job, missing):
    with pytest.raises(SystemExit):
        parse_cli_args(job, "export")
    assert f"required: {missing}" in capsys.readouterr().err


def test_run_saves_and_prints_result(spark, make_export, tmp_path, capsys):
    export_dir = make_export(
        registered_models=[{"name": "chosen"}, {"name": "other"}],
        model_versions=[version("chosen", 7)],
    )
    options = (
        "--host",
        "https://a.example",
        "--names",
        "chosen",
        "--save",
        tmp_path / "result",
    )
    cli.run(spark, parse_cli_args("model_report", export_dir, *options))
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert values(saved_df, "model_name", "version_number") == [("chosen", 7)]
    assert "chosen" in capsys.readouterr().out
