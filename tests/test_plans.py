"""Test the structure of physical plans under a cluster-like configuration."""

import re

import pytest

from modelcensus import (
    Registry,
    build_report,
    extraction_summary,
    model_report,
    run_lineage,
)
from modelcensus.jobs import discover_jobs
from tests.support.compare import physical_plan


@pytest.fixture
def registry(spark, samples, as_on_a_cluster):
    return Registry(spark, str(samples / "sf0.001"))


def operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


def test_report_parses_each_document_type_once_without_forcing_broadcast(registry):
    plan = physical_plan(build_report(registry))
    assert operators(plan, "ArrowEvalPython") == 1
    assert plan.count("read_yaml(") == 2
    for disallowed in (
        "BatchEvalPython",
        "CartesianProduct",
        "Broadcast",
        "Window",
        "SinglePartition",
    ):
        assert disallowed not in plan


def test_feature_spec_parsing_is_conditional_on_loader(spark, registry):
    plan = physical_plan(run_lineage(spark, registry))
    assert re.search(r"read_yaml\(.*Contains\(.*feature_store\).*spec#", plan)


def test_document_path_filters_are_pushed_down(registry):
    plan = physical_plan(build_report(registry))
    assert "EqualTo(path,model/MLmodel)" in plan
    assert "EqualTo(path,model/data/feature_store/feature_spec.yaml)" in plan


def test_disabled_map_columns_are_pruned(registry):
    columns = extract_read_schemas(
        physical_plan(build_report(registry, include_params=False))
    )
    assert "metrics:" in columns
    assert "params:" not in columns
    assert "aliases:" not in columns


def test_summary_reads_no_documents_or_maps(spark, registry):
    columns = extract_read_schemas(physical_plan(extraction_summary(spark, registry)))
    assert "content:" not in columns
    assert "map<" not in columns


def test_lineage_shuffles_each_of_its_four_inputs_once(spark, registry, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert operators(physical_plan(run_lineage(spark, registry)), "Exchange") == 4


def test_reports_have_expected_shuffle_count(spark, registry, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    for report_df in (build_report(registry), model_report(spark, registry)):
        plan = physical_plan(report_df)
        assert plan.count("partial_min(") == 1
        assert operators(plan, "Exchange") == 14


@pytest.mark.parametrize(
    "name",
    [
        "run_payload_json",
        "logged_model_history",
        "version_tags_normalized",
        "dataset_tag_reconciliation",
    ],
)
def test_row_level_jobs_use_no_shuffles_or_python_udfs(spark, registry, name):
    plan = physical_plan(discover_jobs()[name](spark, registry))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_model_name_filter_is_pushed_down(spark, registry):
    versions_df = discover_jobs()["scan_model_versions"](
        spark, registry, name="o'brien"
    )
    assert "EqualTo(name,o'brien)" in physical_plan(versions_df)
