"""Validate an export's schema and data quality before reporting on it."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, struct, to_json

from modelcensus.functions.values import named, zero_if_null, version_number
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.terms import VERSION_KEY
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.schemas import SNAPSHOT_TABLES
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import publish


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an export or has the wrong type."""


def verify_schemas(registry: Registry) -> None:
    """Raise an error listing any missing columns and type mismatches. Extra columns are allowed."""
    mismatches = []
    for table in SNAPSHOT_TABLES:
        actual_types = {
            f.name: f.dataType.simpleString() for f in registry.stored_schema(table)
        }
        for field in registry.declared_schema(table):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                mismatches.append(
                    f"{table}.{field.name} should be {expected} but is {actual}"
                )
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


@dataclass(frozen=True)
class Check:
    """A data quality check's tested rows, failed rows and key columns."""

    tested: DataFrame
    failed: DataFrame
    key: list[str]


def _forbidden_condition_check(
    df: DataFrame, key_columns: list[str], condition: Column
) -> Check:
    """Build a check that fails rows matching ``condition`` and skips rows where it is null."""
    return Check(df.filter(condition.isNotNull()), df.filter(condition), key_columns)


def _foreign_key_check(
    df: DataFrame, key_columns: list[str], parent_df: DataFrame, join_key: str
) -> Check:
    """Build a check that fails rows with no match in the parent table."""
    return Check(
        df, lookup_join(df, parent_df.select(join_key), join_key, "anti"), key_columns
    )


def _build_checks(registry: Registry) -> dict[str, Check]:
    versions = registry.versions
    runs = registry.readable_runs
    artifacts = registry.artifacts.select("run_id", "path").distinct()
    return {
        "orphan_version": _foreign_key_check(
            versions, VERSION_KEY, registry.models, "name"
        ),
        "non_integer_version": _forbidden_condition_check(
            versions, VERSION_KEY, version_number("version").isNull()
        ),
        "missing_run": _foreign_key_check(
            registry.versions_with_run, VERSION_KEY, registry.runs, "run_id"
        ),
        "updated_before_created": _forbidden_condition_check(
            versions, VERSION_KEY, expr("last_updated_timestamp < creation_timestamp")
        ),
        "missing_experiment": _foreign_key_check(
            runs, ["run_id"], registry.experiments, "experiment_id"
        ),
        "ended_before_started": _forbidden_condition_check(
            runs, ["run_id"], expr("end_time < start_time")
        ),
        "orphan_artifact": _foreign_key_check(
            artifacts, artifacts.columns, registry.runs, "run_id"
        ),
    }


def registry_export_validation(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Validate an export's referential integrity and values, and return row counts per check.

    Writes the ``violations`` table to ``out``, with the key of each failed row as JSON.
    """
    registry = open_registry(spark, source)
    verify_schemas(registry)
    tested_count_dfs, violation_dfs = [], []
    for name, check in _build_checks(registry).items():
        row_key = to_json(struct(*check.key))
        tested_count_dfs.append(
            check.tested.agg(*named(check_name=lit(name), checked=count("*")))
        )
        violation_dfs.append(
            check.failed.select(named(check_name=lit(name), row_key=row_key))
        )
    violations = publish(
        reduce(DataFrame.union, violation_dfs),
        resolve_output_folder(spark, out),
        "violations",
    )
    violation_counts = violations.groupBy("check_name").count()
    summary = reduce(DataFrame.union, tested_count_dfs).join(
        violation_counts, "check_name", "left"
    )
    return summary.select(
        "check_name", "checked", zero_if_null("count").alias("violations")
    )
