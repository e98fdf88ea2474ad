"""Test that final streaming results are unaffected by arrival order, duplicates and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from modelcensus import Registry
from modelcensus.jobs import discover_jobs, load_equivalent_sql
from modelcensus.streaming import feeds
from modelcensus.streaming.fetches import stream_update_fetch_match
from modelcensus.streaming.versions import (
    stream_change_bursts,
    stream_production_watch,
    stream_version_state,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.brute_force import BruteForce
from tests.support.compare import assert_same_rows, values
from tests.support.exports import run_sql, update, version, write_export, write_table
from tests.support.outages import stopping_at_write

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_after_failure_and_processes_new_files(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("modelcensus.sources.tables.MAX_LAYERS", 2)
    tables = generate_edge_case_tables(seed=2)
    job = STREAMING_JOBS[name]
    source_dir = tmp_path / "live"

    def write_batch(batch_id: int) -> None:
        for feed in feeds.ARRIVAL_ORDER:
            write_table(
                source_dir / f"{feed}.parquet" / f"{batch_id}.parquet",
                feed,
                tables[feed][batch_id::3],
            )

    for table in tables.keys() - feeds.ARRIVAL_ORDER.keys():
        write_table(source_dir / f"{table}.parquet", table, tables[table])
    write_batch(0)
    job(spark, source_dir, out=tmp_path)
    write_batch(1)
    with pytest.raises(StreamingQueryException, match="Outage"), stopping_at_write(1):
        job(spark, source_dir, out=tmp_path)
    write_batch(2)
    result_df = job(spark, source_dir, out=tmp_path)

    assert len(list(tmp_path.glob(f"{name}/checkpoint/commits/[0-9]*"))) == 3
    if query := load_equivalent_sql(job):
        assert_same_rows(
            result_df, run_sql(write_export(tmp_path / "whole", **tables), query)
        )
    else:
        assert values(result_df) == sorted(getattr(BruteForce(tables, []), name)())


def test_single_file_is_split_into_batches_and_processed_once(spark, samples, tmp_path):
    for _ in range(2):
        stream_version_state(spark, samples / "sf0.001", out=tmp_path, batches=4)
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 4


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, name):
    for table in ("model_versions", "runs", "experiments"):
        write_table(tmp_path / f"{table}.parquet", table, [])
    for feed in feeds.ARRIVAL_ORDER:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert STREAMING_JOBS[name](spark, tmp_path).isEmpty()


def test_stream_rejects_zero_batches(spark, samples):
    with pytest.raises(ValueError, match="at least one batch"):
        stream_version_state(spark, samples / "sf0.001", batches=0)


def test_resolved_alert_is_cleared(spark, make_export, tmp_path):
    def get_alerts_after(*updates):
        versions = [version("m", 1, current_stage="Production")]
        export_dir = make_export(model_versions=versions, version_updates=list(updates))
        return values(stream_production_watch(spark, export_dir, out=tmp_path))

    assert get_alerts_after(update(1, 10, "m", 1, deleted=True)) == [
        ("m", "lost_production", 1, 0)
    ]
    assert get_alerts_after(update(2, 20, "m", 2, current_stage="Production")) == []


def test_late_update_merges_two_bursts(spark, make_export, tmp_path):
    updates = [update(1, 10, "m", 1), update(2, 70, "m", 2), update(3, 40, "m", 1)]
    registry = Registry(spark, str(make_export(version_updates=updates)))

    def get_bursts_after(condition: str):
        batch_registry = registry.with_tables(
            version_updates=registry.updates.filter(condition)
        )
        return values(
            stream_change_bursts(spark, batch_registry, out=tmp_path),
            "updates",
            "versions",
        )

    assert get_bursts_after("update_id < 3") == [(1, 1), (1, 1)]
    assert get_bursts_after("update_id = 3") == [(3, 2)]


def test_batches_respect_byte_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "BATCH_BYTES", 1)
    for i in range(3):
        file = tmp_path / "version_updates.parquet" / f"{i}.parquet"
        write_table(file, "version_updates", [update(i, 0, "m", i)])
    stream_version_state(spark, tmp_path, out=tmp_path, batches=1)
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (stream_update_fetch_match, "events"),
        (stream_production_watch, "versions"),
        (stream_change_bursts, "slots"),
    ],
)
def test_late_batch_does_not_read_unrelated_history(
    spark, make_export, tmp_path, job, history
):
    versions = [
        version(name, 1, current_stage="Production") for name in ("early", "late")
    ]
    early_update = update(1, 20_000, "early", 1, run_id="r")
    late_update = update(2, 0, "late", 1, run_id="r")
    job(
        spark,
        make_export(model_versions=versions, version_updates=[early_update]),
        out=tmp_path,
    )
    export_dir = make_export(
        model_versions=versions, version_updates=[early_update, late_update]
    )
    expected = run_sql(export_dir, load_equivalent_sql(job))

    # Corrupt the first batch's files so that any attempt to read them fails.
    unrelated_files = list(max(tmp_path.glob(f"*/{history}/part=*")).rglob("*.parquet"))
    assert unrelated_files
    for file in unrelated_files:
        file.write_bytes(b"spoiled")
    assert_same_rows(
        job(spark, make_export(version_updates=[late_update]), out=tmp_path), expected
    )
