"""The rules of the report, a model for each. The broken documents are made up for the tests."""

import csv
import json
import logging
from datetime import datetime
from itertools import product

import pytest

import modelcensus
from modelcensus.sources.report_csv import read_report_csv, write_report_csv
from modelcensus.sources.schemas import REPORT, TABLES
from modelcensus.sources.tables import StoredTable
from modelcensus.sources.tables import StoredTable
from tests.support.compare import assert_same_rows, collect, table, values
from tests.support.exports import (
    FEATURE_SPEC,
    HISTORY,
    JULY,
    MANIFEST,
    make_artifact,
    version,
    write_export,
)

SIGNATURE = 'signature: {inputs: \'[{"name": "x"}]\'}\n'
BOOSTED_MANIFEST = (
    SIGNATURE + "flavors: {boosted: {}, python_function: {loader_module: load.boosted}}"
)
EXPECTED_MANIFEST_FORMAT = '["boosted","python_function"]', "load.boosted"
EMPTY_LOADER_HISTORY = '[{"flavors": {"python_function": {"loader_module": ""}}}]'

# Each case is (history tag, manifest, expected flavors and loader).
MODEL_FORMAT_CASES = {
    "the last entry wins": (
        '[{"flavors": {"old": {}}},'
        ' {"flavors": {"z": {}, "python_function": {"loader_module": "z"}}}]',
        BOOSTED_MANIFEST,
        ('["z","python_function"]', "z"),
    ),
    "an entry without flavors hides the manifest's": (
        "[{}]",
        BOOSTED_MANIFEST,
        ("[]", "load.boosted"),
    ),
    "a repeated flavor": (
        '[{"flavors": {"b": 1, "a": 2, "b": 3}}]',
        None,
        ('["b","a"]', None),
    ),
    "no history": (None, BOOSTED_MANIFEST, EXPECTED_MANIFEST_FORMAT),
    "cut off history": ("[{", BOOSTED_MANIFEST, EXPECTED_MANIFEST_FORMAT),
    "empty history": ("[]", BOOSTED_MANIFEST, EXPECTED_MANIFEST_FORMAT),
    "history with a tail": ("[{}] x", BOOSTED_MANIFEST, EXPECTED_MANIFEST_FORMAT),
    "history that ends in a number": (
        "[{}, 1]",
        BOOSTED_MANIFEST,
        EXPECTED_MANIFEST_FORMAT,
    ),
    "history that is an object": (
        '{"flavors": {}}',
        BOOSTED_MANIFEST,
        EXPECTED_MANIFEST_FORMAT,
    ),
    "history with null flavors": (
        '[{"flavors": null}]',
        BOOSTED_MANIFEST,
        EXPECTED_MANIFEST_FORMAT,
    ),
    "empty loader and no manifest": (
        EMPTY_LOADER_HISTORY,
        None,
        ('["python_function"]', ""),
    ),
    "empty loader, silent manifest": (
        EMPTY_LOADER_HISTORY,
        "flavors: {}",
        ('["python_function"]', None),
    ),
    "empty loader and a bad manifest": (
        EMPTY_LOADER_HISTORY,
        "flavors: null",
        ('["python_function"]', ""),
    ),
    "manifest with null flavors": (None, SIGNATURE + "flavors: null", (None, None)),
    "manifest with a bad signature": (
        None,
        "signature: oops\nflavors: {a: {}}",
        (None, None),
    ),
}

SPEC = """
input_tables: [{b: {}}, {a: {}}, {b: {}}, {e: {}}, stray]
input_columns:
  - c1: {source: feature_store, table_name: b, feature_name: f2, lookup_key: [z, id]}
  - c2: {source: feature_store, table_name: a, lookup_key: id}
  - c3: {source: feature_store, table_name: b, feature_name: f2, lookup_key: [id, m]}
  - c4: {source: feature_store, table_name: u, feature_name: f4, lookup_key: null}
  - c5: {source: training_data, table_name: a, lookup_key: [q]}
"""
EXPECTED_FEATURE_TABLES = [
    {"table_name": "b", "features": ["f2", "f2"], "lookup_keys": ["z", "id", "m"]},
    {"table_name": "a", "features": ["c2"], "lookup_keys": ["id"]},
    {"table_name": "b", "features": [], "lookup_keys": []},
    {"table_name": "e", "features": [], "lookup_keys": []},
]

# Each case is (loader, feature spec, expected feature tables).
FEATURE_CASES = {
    "features go to the first declaration": (
        "x.feature_store.y",
        SPEC,
        EXPECTED_FEATURE_TABLES,
    ),
    "the loader's case matters": ("Feature_Store", SPEC, None),
    "the underscore is no wildcard": ("featureXstore", SPEC, None),
    "a null key that counts": ("feature_store", SPEC.replace("[z, id]", "null"), None),
    "null columns": ("feature_store", "input_tables: [{a: {}}]\ninput_columns:", None),
    "no declared tables": ("feature_store", "input_tables: []", None),
}

NOTEBOOK_TAGS = {"mlflow.databricks.notebookPath": "/n"}
RUN_CASES = {
    "bare run": {"experiment_id": "gone", "lifecycle_stage": "deleted"},
    "notebook only": {"tags": NOTEBOOK_TAGS, "metrics": {"loss": float("nan")}},
    "empty source name": {"tags": NOTEBOOK_TAGS | {"mlflow.source.name": ""}},
    "long failure": {"fetch_error": "😀" * 300, "run_name": "leftover"},
    "silent failure": {"fetch_error": ""},
}
RUN_COLUMNS = REPORT.names[12:44]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    runs = [{"run_id": name} | fields for name, fields in RUN_CASES.items()]
    runs += [
        {"run_id": name, "tags": {HISTORY: case[0]}}
        for name, case in MODEL_FORMAT_CASES.items()
    ]
    artifacts = [
        make_artifact(name, MANIFEST, case[1])
        for name, case in MODEL_FORMAT_CASES.items()
    ]
    artifacts += [
        make_artifact("missing run", MANIFEST, BOOSTED_MANIFEST),
        make_artifact("bare run", "x/MLmodel", BOOSTED_MANIFEST),
    ]
    for name, (loader, spec, _) in FEATURE_CASES.items():
        manifest = f"flavors: {{python_function: {{loader_module: {loader}}}}}"
        artifacts += [
            make_artifact(name, MANIFEST, manifest),
            make_artifact(name, FEATURE_SPEC, spec),
        ] * 2
        runs.append({"run_id": name})
    versions = [
        version(name, 1, name)
        for name in [*RUN_CASES, *MODEL_FORMAT_CASES, *FEATURE_CASES, "missing run"]
    ]
    versions += [
        version("o'brien", 1, None),
        version("o'brien", 2, ""),
        version("denied", 1),
    ]
    versions += [
        version("cut short", v, listing_pos=i) for i, v in enumerate(["3", "v2", "1"])
    ]
    model_names = {row["name"] for row in versions} | {"bare"}
    return write_export(
        tmp_path_factory.mktemp("rules"),
        registered_models=[
            {"name": n, "list_error": "NO" if n == "denied" else None}
            for n in model_names
        ],
        model_versions=[*versions, version("orphan", 1)],
        runs=runs,
        run_artifacts=artifacts,
    )


@pytest.fixture(scope="module")
def report(spark, folder):
    return collect(modelcensus.registry_report(spark, folder))


@pytest.fixture
def cells(report):
    def get_model_values(model_name: str, *columns: str) -> list[tuple]:
        rows = sorted(
            (r for r in report if r["model_name"] == model_name),
            key=lambda r: r["version_number"],
        )
        return [tuple(row[column] for column in columns) for row in rows]

    return get_model_values


@pytest.mark.parametrize("case", MODEL_FORMAT_CASES)
def test_flavors_and_loader(cells, case):
    assert cells(case, "model_flavors", "loader_module") == [
        MODEL_FORMAT_CASES[case][2]
    ]
    assert cells(case, "extraction_error") == [(None,)]


@pytest.mark.parametrize("case", FEATURE_CASES)
def test_feature_tables(cells, case):
    ((tables_json,),) = cells(case, "feature_tables_json")
    assert (tables_json and json.loads(tables_json)) == FEATURE_CASES[case][2]


def test_signature_is_extracted_despite_malformed_flavors(cells):
    signatures = cells(
        "manifest with null flavors",
        "model_signature_inputs",
        "model_signature_outputs",
    )
    assert signatures == [('[{"name": "x"}]', None)]


def test_version_without_run_id_has_no_error(cells):
    assert cells("o'brien", "version_run_id", "version_tags") == [("", "{}")] * 2
    assert cells("o'brien", *RUN_COLUMNS, "extraction_error") == [(None,) * 33] * 2


def test_artifacts_are_parsed_when_run_is_missing(cells):
    actual = cells("missing run", "extraction_error", "run_git_commit", "loader_module")
    assert actual == [("RUN_NOT_FOUND: missing run", None, "load.boosted")]


def test_failed_run_fetch_reports_error_and_nulls_run_columns(cells):
    assert cells("long failure", "extraction_error", "run_name") == [("😀" * 200, None)]
    assert cells("silent failure", "extraction_error", "run_tags_json") == [("", None)]


def test_run_without_tags_experiment_or_manifest_has_no_error(cells):
    assert cells(
        "bare run", "run_experiment_id", "run_git_commit", "run_tags_json"
    ) == [("gone", "", "{}")]
    null_columns = (
        "run_experiment_name",
        "mlflow_user",
        "model_flavors",
        "extraction_error",
    )
    assert cells("bare run", *null_columns) == [(None,) * 4]


def test_source_name_falls_back_to_notebook_path_only_when_missing(cells):
    assert cells("notebook only", "run_source_notebook_path") == [("/n",)]
    assert cells("empty source name", "run_source_notebook_path") == [("",)]


def test_nan_metrics_are_serialized_as_json_strings(cells):
    assert cells("notebook only", "run_metrics_json") == [('{"loss":"NaN"}',)]


def test_placeholder_rows(cells):
    columns = "version_number", "version_status", "version_tags", "extraction_error"
    assert cells("bare", *columns) == [(0, "NO_VERSIONS", None, None)]
    assert cells("denied", *columns) == [(-1, "ERROR", None, "NO")]
    assert cells("cut short", *columns) == [
        (-1, "ERROR", None, "INVALID_VERSION: v2"),
        (3, None, "{}", None),
    ]
    assert cells("orphan", *columns) == []


def test_options_affect_only_their_own_columns(spark, folder, report):
    result_df = modelcensus.registry_report(
        spark,
        folder,
        host="https://elsewhere.example",
        extracted_at=datetime(2026, 1, 2, 3, 4, 5),
        include_params=False,
        include_metrics=False,
    )
    expected_changes = {
        "workspace_host": "https://elsewhere.example",
        "extracted_at": "2026-01-02T03:04:05",
        "run_params_json": None,
        "run_metrics_json": None,
    }
    assert_same_rows(result_df, [row | expected_changes for row in report])


def test_reports_accept_selected_models_versions_or_runs(spark, folder):
    models_df = modelcensus.model_report(
        spark, folder, names=["o'brien", "bare", "bare", "unknown"]
    )
    assert values(models_df, "model_name", "version_number") == [
        ("bare", 0),
        ("o'brien", 1),
        ("o'brien", 2),
    ]

    versions_df = modelcensus.Registry(spark, str(folder)).versions
    selected_df = versions_df.filter("name IN ('orphan', 'denied')")
    metadata_df = modelcensus.version_metadata(spark, folder, versions=selected_df)
    assert values(metadata_df, "model_name", "version_number") == [
        ("denied", 1),
        ("orphan", 1),
    ]

    run_ids_df = table(
        spark, [("no history",), ("no history",), ("",), ("x",)], "run_id string"
    )
    lineage_df = modelcensus.run_lineage(spark, folder, run_ids=run_ids_df)
    assert values(lineage_df, "run_id", "loader_module") == [
        ("no history", "load.boosted"),
        ("x", None),
    ]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_report_is_identical_across_input_formats(
    spark, folder, report, tmp_path, file_format
):
    for name in list(TABLES)[:5]:
        df = modelcensus.Registry(spark, str(folder)).table(name)
        df.write.save(str(tmp_path / f"{name}.{file_format}"), file_format)
    converted_registry = modelcensus.Registry(spark, str(tmp_path), file_format)
    assert_same_rows(modelcensus.build_report(converted_registry), report)


def test_empty_registry_writes_table_schema_and_csv_header(
    spark, make_export, tmp_path
):
    assert (
        modelcensus.registry_csv_export(spark, make_export(), out=tmp_path).count() == 0
    )
    stored_df = StoredTable(spark, str(tmp_path / "registry_report")).read()
    assert stored_df.schema == REPORT
    (file,) = tmp_path.glob("*.csv/*.csv")
    assert file.read_text() == ",".join(REPORT.names) + "\n"


def test_csv_exports_are_timestamped_and_never_overwritten(
    spark, folder, report, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "modelcensus")
    modelcensus.registry_csv_export(spark, folder, out=tmp_path)
    view_df = spark.sql("SELECT * FROM registry_report")
    assert_same_rows(view_df, report)
    for log_fragment in (
        f"'total_rows': {len(report)}",
        "'errors': 4",
        "'column_count': 47",
        "run_by",
    ):
        assert log_fragment in caplog.text
    assert str(tmp_path / "registry_metadata_20250701_000000.csv") in caplog.text
    totals_df = StoredTable(spark, str(tmp_path / "registry_report_totals")).read()
    path = str(tmp_path / "registry_metadata_20250701_000000.csv")
    assert values(totals_df, "total_rows", "errors", "csv_path") == [
        (len(report), 4, path)
    ]

    write_report_csv(view_df, str(tmp_path), JULY)
    write_report_csv(view_df, str(tmp_path), datetime(2025, 8, 1, 12, 30))
    assert sorted(path.name for path in tmp_path.glob("*.csv")) == [
        "registry_metadata_20250701_000000-2.csv",
        "registry_metadata_20250701_000000.csv",
        "registry_metadata_20250801_123000.csv",
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    edge_case_chars = 'a ,"\\\r\n\t#\0\ufeffé😀'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(edge_case_chars, repeat=length)
    ]
    texts += ["NULL", "null", "\\N", "x" * 100_000]
    rows = [
        dict.fromkeys(REPORT.names)
        | {"model_name": text, "version_number": i, "extracted_at": text}
        for i, text in enumerate(texts)
    ]
    report_df = spark.createDataFrame(rows, REPORT).coalesce(2)
    path = write_report_csv(report_df, str(tmp_path), JULY)

    columns = "version_number", "model_name", "extracted_at"
    expected = [(i, text or None, text or None) for i, text in enumerate(texts)]
    assert values(read_report_csv(spark, path), *columns) == expected
    records = []
    for file in tmp_path.glob("*/*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += [
                tuple(row[name] or None for name in columns)
                for row in csv.DictReader(csv_file)
            ]
    assert sorted((int(i), *rest) for i, *rest in records) == expected
