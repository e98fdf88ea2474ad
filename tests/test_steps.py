"""Test that each extraction step produces the same values as the final report."""

import json

import pytest

from modelcensus.jobs import discover_jobs, load_equivalent_sql
from modelcensus.plans.extraction import steps
from modelcensus.plans.extraction.runs import run_context
from modelcensus.sources.schemas import MODEL_VERSIONS, REPORT
from tests.support.brute_force import BruteForce, compact, parse_integer
from tests.support.compare import assert_same_rows, collect
from tests.support.exports import FEATURE_SPEC, MANIFEST, read_export_tables, run_sql

RUN_INFO_COLUMNS = (
    "run_experiment_id run_artifact_uri run_name run_status run_user_id run_start_time"
    " run_end_time run_lifecycle_stage"
)
PLACEHOLDER_COLUMNS = (
    "model_name model_description version_number version_status extraction_error"
)
REPORT_COLUMNS = " ".join(REPORT.names)

# Maps each subject (a set of expected rows) to its steps and their output columns.
STEP_COLUMNS_BY_SUBJECT = {
    "models": {
        "scan_registered_models": "name description list_error",
        "project_model_identity": "model_name model_description",
    },
    "stored versions": {"scan_model_versions": " ".join(MODEL_VERSIONS.names)},
    "versions": {
        "project_version_details": "name version version_number version_status"
        " version_description version_source version_run_id version_run_link version_creation_ts"
        " version_last_updated_ts version_current_stage",
        "normalize_tags": "name version version_tags",
        "normalize_aliases": "name version aliases",
        "join_version_run": f"name version {RUN_INFO_COLUMNS} extraction_error",
        "flag_run_errors": "name version extraction_error",
        "maps_to_json": "name version version_tags run_params_json run_metrics_json run_tags_json",
        "join_version_artifacts": "name version model_signature_inputs model_signature_outputs"
        " model_flavors feature_tables_json dataset_inputs_json datasets_tag_json loader_module",
    },
    "trained versions": {"filter_versions_with_run": "name version run_id"},
    "listed versions": {"join_model_versions": "name version model_description"},
    "feature store versions": {
        "filter_feature_store_models": "name version loader_module"
    },
    "empty models": {"anti_join_versionless_models": PLACEHOLDER_COLUMNS},
    "failed models": {"flag_model_errors": PLACEHOLDER_COLUMNS},
    "runs": {
        "project_run_info": f"run_id {RUN_INFO_COLUMNS}",
        "project_source_provenance": "run_id run_source_notebook_path run_source_type"
        " run_git_commit run_git_branch run_git_repo_url",
        "project_user_context": "run_id mlflow_user mlflow_notebook_path job_id job_run_id"
        " cluster_id",
        "project_datasets_tag": "run_id datasets_tag_json",
        "dataset_input_lineage": "run_id dataset_inputs_json",
        "join_run_experiment": "run_id experiment_owner_email automl_training_table"
        " automl_target_col run_experiment_id run_experiment_name",
    },
    "experiments": {
        "scan_experiments": "experiment_id name tags",
        "project_experiment_owner": "run_experiment_id run_experiment_name experiment_owner_email",
        "project_automl_source": "run_experiment_id automl_training_table automl_target_col",
    },
    "documents": {"scan_run_artifacts": "run_id path content"},
    "histories": {
        "latest_history_entry": "run_id artifact_path utc_time_created flavors loader_module",
        "history_flavors": "run_id flavors",
        "history_loader": "run_id loader_module",
    },
    "manifests": {"manifest_signature": "run_id signature_inputs signature_outputs"},
    "formats": {
        "resolve_flavors": "run_id model_flavors",
        "resolve_loader": "run_id loader_module",
    },
    "specs": {"collect_feature_tables": "run_id feature_tables_json"},
    "declarations": {"declared_feature_tables": "run_id table_pos table_name"},
    "lookups": {
        "feature_store_columns": "run_id column_name table_name feature_name lookup_keys"
    },
    "feature tables": {
        "collect_table_features": "run_id table_pos table_name features",
        "collect_lookup_keys": "run_id table_pos table_name lookup_keys",
    },
    "features": {"join_features_to_tables": "run_id table_pos table_name feature_name"},
    "report": {
        "union_report_rows": " ".join([*REPORT.names[:44], "extraction_error"]),
        "stamp_snapshot": REPORT_COLUMNS,
        "sink_report_table": REPORT_COLUMNS,
    },
    "csv": {"sink_report_csv": REPORT_COLUMNS},
}
SUBJECT_BY_STEP = {
    step: subject
    for subject, step_columns in STEP_COLUMNS_BY_SUBJECT.items()
    for step in step_columns
}


def rows_to_dicts(column_names: str, rows) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=False)) for row in rows]


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


@pytest.fixture(scope="module")
def known(folder):
    return BruteForce(
        read_export_tables(folder), run_sql(folder, load_equivalent_sql(run_context))
    )


@pytest.fixture(scope="module")
def expected(known):
    report = known.registry_report()
    versions = [
        v | known.version_row(v) | {"aliases": v["aliases"] or []}
        for v in known.versions
    ]
    report_keys = {
        (row["model_name"], row["version_number"], row["version_creation_ts"])
        for row in report
    }
    history_columns = "artifact_path utc_time_created flavors loader_module"
    latest_history_by_run = {
        row[0]: row[3:] for row in known.logged_model_history() if row[2]
    }
    feature_tables = rows_to_dicts(
        "run_id table_pos table_name features lookup_keys", known.run_feature_tables()
    )
    spec_run_ids = known.having(FEATURE_SPEC)
    return {
        "models": [
            model
            | {"model_name": name, "model_description": model["description"] or ""}
            for name, model in known.models.items()
        ],
        "stored versions": known.versions,
        "versions": versions,
        "trained versions": known.trained,
        "listed versions": [
            row
            for row in versions
            if (row["name"], parse_integer(row["version"]), row["creation_timestamp"])
            in report_keys
        ],
        "feature store versions": [
            v for v in versions if "feature_store" in str(v["loader_module"])
        ],
        "empty models": [
            row for row in report if row["version_status"] == "NO_VERSIONS"
        ],
        "failed models": [row for row in report if row["version_status"] == "ERROR"],
        "runs": [row | known.lineage(run_id) for run_id, row in known.contexts.items()],
        "experiments": [
            row
            | {"run_experiment_id": experiment_id, "run_experiment_name": row["name"]}
            | {
                "experiment_owner_email": (row["tags"] or {}).get("mlflow.ownerEmail"),
                "automl_training_table": (row["tags"] or {}).get(
                    "_databricks_automl.table_name"
                ),
                "automl_target_col": (row["tags"] or {}).get(
                    "_databricks_automl.target_col"
                ),
            }
            for experiment_id, row in known.experiments.items()
        ],
        "documents": rows_to_dicts(
            "run_id path content",
            (
                (*key, content)
                for key, content in known.files.items()
                if key[1] in (MANIFEST, FEATURE_SPEC)
            ),
        ),
        "histories": rows_to_dicts(
            f"run_id {history_columns}",
            (
                (run_id, *latest_history_by_run.get(run_id, [None] * 4))
                for run_id in known.runs
            ),
        ),
        "manifests": rows_to_dicts(
            "run_id _ signature_inputs signature_outputs", known.decode_manifests()
        ),
        "formats": known.run_model_format(),
        "specs": [
            {
                "run_id": run_id,
                "feature_tables_json": compact(run_tables) if run_tables else None,
            }
            for run_id in spec_run_ids
            for run_tables in [known.feature_tables(run_id)]
        ],
        "declarations": rows_to_dicts(
            "run_id table_pos table_name",
            (
                (run_id, *entry)
                for run_id in spec_run_ids
                for entry in enumerate(known.declared(run_id), 1)
            ),
        ),
        "lookups": rows_to_dicts(
            "run_id _ column_name source table_name feature_name lookup_keys",
            (row for row in known.feature_spec_columns() if row[3] == "feature_store"),
        ),
        "feature tables": feature_tables,
        "features": [
            row | {"feature_name": name}
            for row in feature_tables
            for name in row["features"]
        ],
        "report": report,
        "csv": list(known.registry_csv_export()),
    }


@pytest.mark.parametrize("step", SUBJECT_BY_STEP)
def test_step_returns_expected_columns_and_rows(spark, folder, expected, step):
    result_df = discover_jobs()[step](spark, folder)
    columns = STEP_COLUMNS_BY_SUBJECT[SUBJECT_BY_STEP[step]][step].split()
    expected_rows = [
        {name: row[name] for name in columns} for row in expected[SUBJECT_BY_STEP[step]]
    ]
    assert result_df.columns == columns
    assert expected_rows
    assert_same_rows(result_df, expected_rows)


def test_scan_runs_returns_source_rows_unchanged(spark, folder, known):
    assert json.dumps(collect(steps.scan_runs(spark, folder))) == json.dumps(
        known.tables["runs"]
    )


def test_every_feature_spec_is_decoded_or_flagged(spark, folder, known):
    decoded_df = steps.decode_feature_specs(spark, folder).select("run_id", "readable")
    expected_rows = [
        (run_id, known.file_state(run_id, FEATURE_SPEC) == "ok")
        for run_id in known.having(FEATURE_SPEC)
    ]
    assert_same_rows(decoded_df, rows_to_dicts("run_id readable", expected_rows))


def test_summary_step_matches_extraction_summary_job(spark, folder):
    expected_summary = collect(discover_jobs()["extraction_summary"](spark, folder))
    assert_same_rows(steps.summarize_extraction(spark, folder), expected_summary)
