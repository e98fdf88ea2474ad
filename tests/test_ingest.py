"""What the ingest jobs store besides their result. The broken inputs are made up for the tests."""

import hashlib
import json
import math

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from modelcensus import Registry
from modelcensus.plans.ingest.artifact_folders import artifact_folder_scan
from modelcensus.plans.ingest.model_pages import listing_page_gaps, model_pages_ingest
from modelcensus.plans.ingest.run_fetches import (
    failed_run_repair,
    run_fetches_ingest,
    run_refetch_changes,
)
from modelcensus.plans.ingest.validation import (
    SchemaMismatchError,
    registry_export_validation,
)
from modelcensus.sources import artifact_tree
from modelcensus.sources.schemas import RUNS
from modelcensus.sources.tables import KeyedTable, StoredTable
from tests.support.compare import collect, table, values
from tests.support.exports import FEATURE_SPEC, JULY, MANIFEST, version


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name)).read()


def fetch(
    fetch_id: int, run_id: str, status: int | None = 200, body: str | None = None
) -> dict:
    metrics = [{"key": "a", "value": "NaN"}, {"key": "b", "value": "-Infinity"}]
    run = {
        "info": {"run_id": run_id, "run_name": f"try {fetch_id}"},
        "data": {"metrics": metrics},
    }
    request = {"fetch_id": fetch_id, "run_id": run_id, "fetched_at": JULY}
    return request | {"http_status": status, "body": body or json.dumps({"run": run})}


def test_invalid_pages_and_entries_are_quarantined_once(
    spark, make_export, tmp_path, stored
):
    bodies = [
        '{"registered_models": [{"name": "a", "description": "old"}, {"name": ""}, 7]}',
        '{"registered_models": [{"name": "cut"}',
        '{"registered_models": {"name": "lone"}}',
        '{"registered_models": [{"name": "a", "description": "new"}]}',
        "{}",
    ]
    pages = [
        {"page_id": i, "fetched_at": JULY, "body": body}
        for i, body in enumerate(bodies)
    ]
    model_pages_ingest(spark, make_export(model_pages=pages * 2), out=tmp_path)
    assert values(stored("listed_models")) == [("a", "new", 2)]
    assert values(
        stored("quarantined_pages"), "page_id", "entry_pos", "problem", "body"
    ) == [
        (0, 2, "nameless_entry", None),
        (0, 3, "nameless_entry", None),
        (1, None, "not_a_json_object", bodies[1]),
        (2, None, "models_not_an_array", bodies[2]),
    ]


def test_pagination_gaps_are_detected_per_listing(spark, make_export):
    body_with_token = '{"next_page_token": "t"}'
    requests = [
        (None, "cut"),
        (None, body_with_token),
        ("t", "{}"),
        (None, body_with_token),
        (None, "cut"),
    ]
    pages = [
        {"page_id": i, "fetched_at": JULY, "page_token": token, "body": body}
        for i, (token, body) in enumerate(requests)
    ]
    gaps_df = listing_page_gaps(spark, make_export(model_pages=pages))
    assert values(gaps_df, "page_id", "gap") == [
        (3, "next_page_missing"),
        (4, "unreadable"),
    ]


def test_fetch_body_allows_duplicate_json_keys(spark, make_export):
    body = '{"run":{"info":{"run_id":"r","status":"A","status":"B"},"x":1,"x":2}}'
    result_df = run_fetches_ingest(
        spark, make_export(run_fetches=[fetch(1, "r", body=body)])
    )
    assert values(result_df, "run_id", "status") == [("r", "B")]


def test_ingests_valid_fetches_and_quarantines_invalid_ones(
    spark, make_export, tmp_path, stored
):
    fetches = [
        fetch(1, "r"),
        fetch(2, "r"),
        fetch(3, "r", 429),
        fetch(4, "r", None),
        fetch(5, "r", body='{"run": {'),
        fetch(6, "r", body=fetch(6, "other")["body"]),
    ]
    run_fetches_ingest(spark, make_export(run_fetches=fetches * 2), out=tmp_path)
    assert values(stored("quarantined_fetches"), "fetch_id", "problem") == [
        (3, "http_429"),
        (4, "timeout"),
        (5, "not_a_json_object"),
        (6, "wrong_run_id"),
    ]
    assert stored("fetched_runs").schema == RUNS
    (run,) = collect(stored("fetched_runs"))
    assert run["run_name"] == "try 2"
    assert math.isnan(run["metrics"]["a"])
    assert run["metrics"]["b"] == -math.inf


def test_repair_upserts_recovered_runs_and_lists_retryable_ones(
    spark, make_export, tmp_path, stored
):
    run_ids = ["fine", "failed", "missing", "gone", "busy", "untried"]
    export_dir = make_export(
        model_versions=[
            version(run_id, number, run_id) for run_id in run_ids for number in (1, 2)
        ],
        runs=[
            {"run_id": "fine"},
            *({"run_id": run_id, "fetch_error": "X"} for run_id in ("failed", "busy")),
        ],
        run_fetches=[
            *(fetch(i, run_id) for i, run_id in enumerate(run_ids[:3])),
            fetch(3, "gone", 404),
            fetch(4, "busy", 429),
        ],
    )
    for _ in range(2):
        failed_run_repair(spark, export_dir, out=tmp_path)
    runs_df = KeyedTable(spark, str(tmp_path / "runs"), ["run_id"]).read()
    assert values(runs_df, "run_id", "run_name", "fetch_error") == [
        ("busy", None, "X"),
        ("failed", "try 1", None),
        ("fine", None, None),
        ("missing", "try 2", None),
    ]
    assert values(stored("runs_to_retry")) == [("busy",), ("untried",)]


def test_refetched_run_is_compared_field_by_field(spark, make_export):
    metrics = {"a": math.nan, "b": 0.5}
    runs = [
        {
            "run_id": "moved",
            "run_name": "try 2",
            "tags": {"t": "x", "u": None},
            "metrics": metrics,
        },
        {"run_id": "same", "run_name": "try 3", "metrics": metrics | {"b": -math.inf}},
        {"run_id": "unread", "fetch_error": "X"},
        {"run_id": "not fetched"},
    ]
    fetches = [
        fetch(1, "moved"),
        fetch(2, "moved"),
        fetch(3, "same"),
        fetch(4, "unread"),
    ]
    assert values(
        run_refetch_changes(spark, make_export(runs=runs, run_fetches=fetches * 2))
    ) == [
        ("moved", 2, "metric:b", "0.5", "-Infinity"),
        ("moved", 2, "tag:t", "x", None),
    ]


def test_each_violation_is_stored_with_its_key(spark, make_export, tmp_path, stored):
    export_dir = make_export(model_versions=[version("m", "v1", "r")])
    registry_export_validation(spark, export_dir, out=tmp_path)
    checks = ["missing_run", "non_integer_version", "orphan_version"]
    assert values(stored("violations")) == [
        (name, '{"name":"m","version":"v1"}') for name in checks
    ]


def test_validation_reports_every_schema_mismatch(spark, make_export):
    registry = Registry(spark, str(make_export()))
    invalid_registry = registry.with_tables(
        runs=registry.runs.withColumn("start_time", col("start_time").cast("string")),
        experiments=registry.experiments.drop("name").withColumn("extra", lit(1)),
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        registry_export_validation(spark, invalid_registry)
    assert str(exc_info.value) == (
        "runs.start_time should be bigint but is string; "
        "experiments.name should be string but is missing"
    )


@pytest.fixture
def store(tmp_path):
    files = {
        f"store é/r1/{MANIFEST}": b"\xffnot yaml",
        f"store é/r 2/{FEATURE_SPEC}": b"input_tables: []",
        f"store é/r 2/{MANIFEST}": b"",
        f"store é/r3/draft/{MANIFEST}": b"deeper",
        f"store é/r3/{MANIFEST}/inside": b"the manifest's path is a folder",
        "store é/r3/model/weights.bin": b"weights",
        "store é/stray": b"no run",
        f"outside/{MANIFEST}": b"beyond the root",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path / "store é"


def test_artifact_scan_reads_only_manifests_and_feature_specs(
    spark, store, tmp_path, stored
):
    result_df = artifact_folder_scan(spark, store, out=tmp_path)
    expected_files = [
        ("r 2", FEATURE_SPEC, b"input_tables: []"),
        ("r1", MANIFEST, b"\xffnot yaml"),
    ]
    assert values(stored("run_artifacts")) == expected_files
    assert values(result_df) == [
        (*key, len(content), hashlib.sha256(content).hexdigest())
        for *key, content in expected_files
    ]


def test_artifact_scan_prevents_path_traversal_via_run_ids(spark, store):
    run_ids_df = table(
        spark, [("r1",), ("r1",), ("../outside",), ("",), (None,)], "run_id string"
    )
    assert values(artifact_folder_scan(spark, store, run_ids=run_ids_df), "run_id") == [
        ("r1",)
    ]


def test_run_folders_are_distributed_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(artifact_tree, "PAGE_NAMES", 7)
    for i in range(400):
        (tmp_path / f"run{i}").mkdir()
    folders_df = artifact_tree.list_run_folders(spark, str(tmp_path))
    assert values(folders_df) == sorted((path.name,) for path in tmp_path.iterdir())
    assert max(values(folders_df.groupBy(spark_partition_id()).count(), "count")) < (
        100,
    )
