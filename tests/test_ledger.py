"""Tests for extracting multiple workspaces into one folder and for map-typed version tags."""

from datetime import UTC, datetime, timedelta

import pytest

from modelcensus import (
    Registry,
    Workspace,
    extract_workspaces,
    registry_report,
    session,
)
from modelcensus.plans.extraction.report import prune_unreferenced_runs
from modelcensus.plans.ingest.validation import verify_schemas
from modelcensus.plans.maintenance.versions import versions_as_of
from modelcensus.plans.terms import version_tags
from modelcensus.sources.files import glob_paths
from modelcensus.sources.report_csv import read_report_csv
from modelcensus.sources.schemas import TABLES
from modelcensus.sources.scratch import get_shared_folder
from tests.support.compare import assert_same_rows, collect, values
from tests.support.exports import JULY, update, version

TAGS = [
    {"key": "a", "value": "1"},
    {"key": "b", "value": None},
    {"key": "a", "value": "2"},
]


@pytest.fixture
def with_lists(make_export):
    return make_export(
        registered_models=[{"name": "m"}, {"name": "empty"}],
        model_versions=[version("m", 1, "lost", tags=TAGS)],
        version_updates=[update(1, 5, "m", 2, tags=TAGS)],
    )


@pytest.fixture
def with_maps(spark, with_lists, tmp_path):
    registry = Registry(spark, str(with_lists))
    for name in TABLES:
        df = registry.table(name)
        df = df.withColumn("tags", version_tags(df)) if name == "model_versions" else df
        df.write.parquet(str(tmp_path / "maps" / f"{name}.parquet"))
    return tmp_path / "maps"


def test_supports_map_typed_version_tags(spark, with_lists, with_maps):
    verify_schemas(Registry(spark, str(with_maps)))
    assert_same_rows(
        registry_report(spark, with_maps), collect(registry_report(spark, with_lists))
    )
    assert values(versions_as_of(spark, with_maps), "version") == [("1",), ("2",)]


def test_ledger_has_one_row_per_host_and_timestamp(
    spark, with_lists, make_export, tmp_path
):
    output_dir = tmp_path / "out"
    extract_workspaces(
        spark, [Workspace(with_lists, "https://a.example", JULY)] * 2, out=output_dir
    )
    ledger_df = extract_workspaces(
        spark, [Workspace(make_export(), "https://b.example")], out=output_dir
    )

    count_columns = (
        "total_models",
        "total_rows",
        "errors",
        "column_count",
        "version_tag_count",
    )
    assert values(ledger_df, "workspace_host", *count_columns) == [
        ("https://a.example", 2, 2, 1, 47, 2),
        ("https://b.example", 0, 0, 0, 47, 0),
    ]
    for row in collect(ledger_df):
        report_df = read_report_csv(spark, str(output_dir / row["csv_path"]))
        expected = [(row["workspace_host"], row["extracted_at"])] * row["total_rows"]
        assert values(report_df, "workspace_host", "extracted_at") == expected
    (explicit_timestamp,), (default_timestamp,) = values(ledger_df, "extracted_at")
    assert explicit_timestamp == "2025-07-01T00:00:00"
    assert datetime.now(UTC) - datetime.fromisoformat(
        f"{default_timestamp}Z"
    ) < timedelta(minutes=10)


def test_report_is_written_only_as_csv_and_counts_edge_case_names(
    spark, make_export, tmp_path
):
    names = [
        "",
        " ",
        "NULL",
        "a\nb",
        "a\rb",
        "a\r\nb",
        'a,"b"\\',
        "#a",
        "model_name",
        "\0",
    ]
    export_dir = make_export(
        registered_models=[{"name": name} for name in names],
        model_versions=[version(name, 1, "lost", tags=TAGS) for name in names],
    )
    initial_scratch_paths = glob_paths(spark, get_shared_folder(spark), "*/step-*")
    ledger_df = extract_workspaces(
        spark, [Workspace(export_dir, "h")], out=tmp_path / "out"
    )
    totals = values(
        ledger_df, "total_models", "total_rows", "errors", "version_tag_count"
    )
    assert totals == [(10, 10, 10, 20)]
    assert (
        glob_paths(spark, get_shared_folder(spark), "*/step-*") == initial_scratch_paths
    )


def test_large_export_uses_more_partitions_and_preserves_session_config(
    spark, make_export, as_on_a_cluster, monkeypatch, tmp_path
):
    versions = [version("m", i, f"run {i}") for i in range(200)]
    export_dir = make_export(registered_models=[{"name": "m"}], model_versions=versions)
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 1000)
    initial_conf = spark.conf.getAll
    extract_workspaces(spark, [Workspace(export_dir, "h")], out=tmp_path / "out")
    assert len(list(tmp_path.glob("out/*/*.csv/part-*"))) > session.shuffle_partitions(
        spark
    )
    assert spark.conf.getAll == initial_conf


def test_prunes_only_unreferenced_runs_even_with_saturated_filter(
    spark, make_export, monkeypatch
):
    runs = [{"run_id": f"run {i}"} for i in range(2000)]
    versions = [version("m", i, f"run {i}") for i in range(0, 2000, 4)]
    registry = Registry(spark, str(make_export(runs=runs, model_versions=versions)))
    referenced_run_ids = values(registry.registered_run_ids)
    assert (
        values(prune_unreferenced_runs(registry).runs, "run_id") == referenced_run_ids
    )
    monkeypatch.setattr("modelcensus.operators.joins.FILTER_WORDS", 8)
    assert set(values(prune_unreferenced_runs(registry).runs, "run_id")) > set(
        referenced_run_ids
    )


def test_workspace_requires_host(spark, with_lists):
    with pytest.raises(ValueError, match="needs a host"):
        extract_workspaces(spark, [Workspace(with_lists, "")])
    assert extract_workspaces(spark, []).isEmpty()
