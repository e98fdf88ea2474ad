"""Tests that upserts, refreshes and snapshots are idempotent and recover from interruptions."""

import re
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException

from modelcensus import Registry, build_report
from modelcensus.plans.maintenance.reports import (
    _get_incremental_run_details,
    get_updated_registry,
    report_incremental_refresh,
    report_snapshot_archive,
)
from modelcensus.plans.maintenance.versions import version_upsert, versions_as_of
from modelcensus.sources import tables
from modelcensus.sources.schemas import REPORT
from modelcensus.sources.scratch import materialize
from modelcensus.sources.tables import KeyedTable, StoredTable
from tests.support.compare import (
    assert_same_rows,
    collect,
    physical_plan,
    table,
    values,
)
from tests.support.exports import JULY, update, version
from tests.support.outages import Outage, failing_during_write, stopping_at_write

INTERRUPTION_SCENARIOS = {
    "after write 1": partial(stopping_at_write, 1),
    "during write 2": partial(failing_during_write, 2),
    "after write 2": partial(stopping_at_write, 2),
}
MONTH = timedelta(days=31)


def run_snapshot_archive(spark, export_dir, output_dir, exported_at=JULY):
    timestamps = {"exported_at": exported_at, "refreshed_at": exported_at + MONTH}
    return values(
        report_snapshot_archive(
            spark, export_dir, out=output_dir, host="h", **timestamps
        )
    )


@pytest.fixture
def folder(make_export):
    return make_export(
        registered_models=[{"name": name} for name in ("kept", "emptied", "filled")],
        model_versions=[
            version("kept", 1),
            version("emptied", 1),
            version("emptied", 2),
        ],
        version_updates=[
            update(1, 5, "emptied", 1, deleted=True),
            update(2, 5, "emptied", 2, deleted=True),
            update(3, 5, "filled", 4, current_stage="Production"),
            update(4, 5, "unknown", 1),
        ],
    )


def test_upsert_ignores_late_arriving_stale_updates(spark, make_export, tmp_path):
    versions = [version("m", 1), version("m", 2), version("m", 3, aliases=["best"])]
    newer = [update(8, 20, "m", 1, deleted=True), update(9, 20, "m", 2, status="NEW")]
    older = [
        update(1, 10, "m", 1),
        update(2, 10, "m", 2, status="OLD"),
        update(3, 10, "m", 4),
    ]
    for updates in (newer, older, older):
        export_dir = make_export(model_versions=versions, version_updates=updates)
        merged_df = version_upsert(spark, export_dir, out=tmp_path)
    expected = [("2", "NEW", 9), ("3", None, None), ("4", None, 3)]
    assert values(merged_df, "version", "status", "update_id") == expected
    target_df = KeyedTable(
        spark, str(tmp_path / "model_versions"), ["name", "version"]
    ).read()
    assert values(target_df.filter("version = '3'"), "aliases") == [(["best"],)]


@pytest.mark.parametrize("stop", INTERRUPTION_SCENARIOS)
def test_interrupted_upsert_can_be_retried(spark, folder, tmp_path, stop):
    with pytest.raises((Outage, PySparkException)), INTERRUPTION_SCENARIOS[stop]():
        version_upsert(spark, folder, out=tmp_path)
    merged_df = version_upsert(spark, folder, out=tmp_path)
    assert values(merged_df, "name", "version") == [
        ("filled", "4"),
        ("kept", "1"),
        ("unknown", "1"),
    ]


@pytest.mark.parametrize("stop", INTERRUPTION_SCENARIOS)
def test_interrupted_refresh_resumes_and_writes_only_updated_models(
    spark, folder, tmp_path, stop
):
    with pytest.raises((Outage, PySparkException)), INTERRUPTION_SCENARIOS[stop]():
        report_incremental_refresh(spark, folder, out=tmp_path)
    report_df = report_incremental_refresh(spark, folder, out=tmp_path)
    assert values(report_df, "model_name", "version_number", "extracted_at") == [
        ("emptied", 0, "2025-08-01T00:00:00"),
        ("filled", 4, "2025-08-01T00:00:00"),
        ("kept", 1, "2025-07-01T00:00:00"),
    ]
    *_, latest_layer_path = (
        KeyedTable(spark, str(tmp_path / "current_report"), ["model_name"])
        .layers()
        .values()
    )
    assert values(spark.read.parquet(latest_layer_path), "model_name") == [
        ("emptied",),
        ("filled",),
    ]


def test_retried_archive_does_not_duplicate_snapshots(spark, folder, tmp_path):
    for scenario in ("during write 2", "after write 2"):
        with pytest.raises((Outage, PySparkException)), INTERRUPTION_SCENARIOS[
            scenario
        ]():
            run_snapshot_archive(spark, folder, tmp_path)
    assert run_snapshot_archive(spark, folder, tmp_path) == [
        ("2025-07-01T00:00:00", 3, 4, 0, 0),
        ("2025-08-01T00:00:00", 3, 3, 0, 1),
    ]
    assert StoredTable(spark, str(tmp_path / "report_history")).read().schema == REPORT


def test_second_export_preserves_existing_snapshots(
    spark, folder, make_export, tmp_path
):
    initial_snapshots = run_snapshot_archive(spark, folder, tmp_path)
    second_export = make_export(registered_models=[{"name": "m"}])
    all_snapshots = run_snapshot_archive(
        spark, second_export, tmp_path, JULY + 2 * MONTH
    )
    assert all_snapshots[:2] == initial_snapshots
    assert [total_models for _, total_models, *_ in all_snapshots[2:]] == [1, 1]


def test_refreshes_with_disjoint_updates_match_full_rebuild(
    spark, make_export, tmp_path
):
    models = [{"name": "m"}]
    versions = [version("m", 1)]
    build_export = partial(
        make_export, registered_models=models, model_versions=versions
    )
    first_batch = [update(1, 20, "m", 2, status="NEW")]
    second_batch = [update(2, 30, "m", 3), update(3, 10, "m", 2, status="OLD")]
    for updates in (first_batch, second_batch):
        report_df = report_incremental_refresh(
            spark, build_export(version_updates=updates), out=tmp_path
        )
    full_registry = get_updated_registry(
        Registry(spark, str(build_export(version_updates=first_batch + second_batch)))
    )
    assert values(report_df, "version_number") == [(1,), (2,), (3,)]
    assert_same_rows(
        report_df, collect(build_report(full_registry, extracted_at=JULY + MONTH))
    )


def test_reusing_stored_run_details_shuffles_them_once(spark, folder, as_on_a_cluster):
    registry = Registry(spark, str(folder))
    stored_report_df = materialize(spark.createDataFrame([], REPORT))
    plan = physical_plan(_get_incremental_run_details(registry, stored_report_df))
    shuffle_column_counts = map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", plan))
    assert sum(count > len(REPORT) / 2 for count in shuffle_column_counts) == 1


def test_latest_layer_is_read_without_shuffle(spark, tmp_path, as_on_a_cluster):
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["key"])
    for rows in ([("a", 1), ("b", 1), ("c", 1)], [("b", 2), ("c", 2)], [("c", 3)]):
        keyed_table.replace_keys(table(spark, rows, "key string, value int"))
    assert values(keyed_table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    plan_tree = physical_plan(keyed_table.read()).split("\n\n")[0]
    assert "Union" in plan_tree
    assert "Exchange" not in plan_tree.rpartition("\n   +- ")[2]


def test_repeated_upserts_compact_layers(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    results = [values(version_upsert(spark, folder, out=tmp_path)) for _ in range(3)]
    assert results[0] == results[2]
    assert len(KeyedTable(spark, str(tmp_path / "model_versions"), []).layers()) == 2


@pytest.mark.parametrize(
    ("microseconds", "names"), [(-1, "ek"), (0, "fku"), (1, "fku")]
)
def test_versions_as_of_before_at_and_after_update(spark, folder, microseconds, names):
    as_of = JULY + timedelta(minutes=5, microseconds=microseconds)
    rows = values(versions_as_of(spark, folder, as_of=as_of), "name")
    assert {name[0] for (name,) in rows} == set(names)
