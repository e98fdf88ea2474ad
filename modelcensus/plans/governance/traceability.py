"""Audit the traceability of model versions to their runs, code and data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from modelcensus import vocabulary as words
from modelcensus.functions.collections import true_condition_names
from modelcensus.functions.times import utc_quarter
from modelcensus.functions.values import is_non_empty, named, zero_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction.documents import manifests
from modelcensus.plans.terms import (
    VERSION_KEY,
    in_production,
    is_finished,
    has_dataset,
    stage_name,
    tag,
    join_versions_with_runs,
)
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.scratch import materialize


def lineage_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the versions with a known run, user, commit, dataset and signature.

    Level 2 groups by stage and quarter, level 1 groups by stage and level 0 is the grand total.
    """
    registry = open_registry(spark, source)
    lineage_flags = {
        "with_run": lit(True),
        "with_user": is_non_empty(tag(words.USER_TAG)),
        "with_commit": is_non_empty(tag(words.COMMIT_TAG)),
        "with_dataset": has_dataset(),
    }
    signature_flags = manifests(registry.artifacts, registry.registered_run_ids).select(
        "run_id", col("signature_inputs").isNotNull().alias("with_signature")
    )
    versions = lookup_join(
        join_versions_with_runs(registry, "left", **lineage_flags),
        signature_flags,
        "run_id",
    )
    criteria = [*lineage_flags, "with_signature"]
    counts = {name: count_if(col(name)) for name in criteria}
    complete_count = count_if(expr(" AND ".join(criteria)))
    quarter = coalesce(utc_quarter("creation_timestamp"), lit("unknown"))
    base_counts = versions.groupBy(named(stage=stage_name(), quarter=quarter))
    base_counts = materialize(
        base_counts.agg(*named(versions=count("*"), **counts, complete=complete_count))
    )

    # Union the levels instead of using rollup, which omits the grand total row on empty input.
    sums = [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("versions", *criteria, "complete")
    ]
    dimensions = ["stage", "quarter"]
    levels = [
        base_counts.groupBy(dimensions[:level]).agg(
            lit(level).alias("level"),
            *(lit("all").alias(d) for d in dimensions[level:]),
            *sums
        )
        for level in range(len(dimensions) + 1)
    ]
    complete_share = try_divide("complete", "versions").alias("complete_share")
    scorecard = reduce(DataFrame.unionByName, levels)
    return scorecard.select("level", *dimensions, "versions", *criteria, complete_share)


def production_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find production versions that can't be traced or reproduced, with one row per finding."""
    registry = open_registry(spark, source)
    production_versions = registry.versions.filter(in_production())
    run_findings = true_condition_names(
        run_deleted=col("lifecycle_stage") == "deleted",
        run_not_finished=~is_finished(),
        no_commit=~is_non_empty(tag(words.COMMIT_TAG)),
        no_dataset=~has_dataset(),
    )
    audited_versions = join_versions_with_runs(
        registry.with_tables(model_versions=production_versions),
        "left",
        run_findings=run_findings,
    )
    multi_production_models = (
        production_versions.groupBy("name").count().filter("count > 1")
    )
    version_findings = true_condition_names(
        not_ready=~col("status").eqNullSafe("READY"),
        several_in_production=col("count").isNotNull(),
        no_run_id=~is_non_empty("run_id"),
        run_unavailable=is_non_empty("run_id") & col("run_findings").isNull(),
    )
    findings = concat(version_findings, coalesce("run_findings", array()))
    audited_versions = lookup_join(audited_versions, multi_production_models, "name")
    return audited_versions.select(*VERSION_KEY, explode(findings).alias("finding"))
