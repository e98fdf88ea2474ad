"""Monthly registry trends, grouped by the UTC month in which each version was created."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, explode_outer

from modelcensus.functions.times import utc_month
from modelcensus.functions.values import named, zero_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.median import exact_median
from modelcensus.plans.extraction.documents import MANIFEST
from modelcensus.plans.extraction.history import last_logged_model
from modelcensus.plans.extraction.lineage import (
    get_runs_with_documents,
    resolved_flavors,
)
from modelcensus.plans.terms import count_dependents, join_versions_with_runs
from modelcensus.sources.registry import Registry, Source, open_registry


def _with_version_month(registry: Registry) -> Registry:
    """Add a ``month`` column to the versions, dropping those without a creation timestamp."""
    dated_versions = registry.versions.filter("creation_timestamp IS NOT NULL")
    dated_versions = dated_versions.withColumn("month", utc_month("creation_timestamp"))
    return registry.with_tables(model_versions=dated_versions)


def flavor_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly registrations per model flavor, to plan runtime support and migrations.

    A version is counted once per flavor, so a month's shares may sum to more than 1.
    """
    registry = _with_version_month(open_registry(spark, source))
    runs = get_runs_with_documents(registry, {"logged": last_logged_model()}, MANIFEST)
    runs = runs.select("run_id", resolved_flavors().alias("flavors"))
    versions = lookup_join(registry.versions, runs, "run_id")
    flavors = versions.withColumn("flavor", explode_outer(array_compact("flavors")))
    adoption = count_dependents(
        flavors.fillna({"flavor": "unknown"}), ["month", "flavor"]
    )
    adoption = lookup_join(
        adoption, registry.versions.groupBy("month").count(), "month", "inner"
    )
    share = (col("versions") / col("count")).alias("share")
    return adoption.select("month", "flavor", "versions", "models", share)


def registration_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly registry growth and the median delay from run end to registration."""
    registry = _with_version_month(open_registry(spark, source))
    first_months = registry.versions.groupBy("name").agg(F.min("month").alias("month"))
    delays = join_versions_with_runs(registry, "inner", end_time="end_time").select(
        "month", (col("creation_timestamp") - col("end_time")).alias("wait")
    )
    median_delays = exact_median(
        delays.filter("wait >= 0"), ["month"], "wait", "median_wait_ms"
    )
    monthly_stats = (
        count_dependents(registry.versions, ["month"])
        .join(first_months.groupBy("month").count(), "month", "left")
        .join(median_delays, "month", "left")
    )
    # The unpartitioned window is safe: it has one row per month, regardless of registry size.
    running_total = F.sum("versions").over(Window.orderBy("month"))
    growth_columns = named(
        active_models="models",
        new_models=zero_if_null("count"),
        total_versions=running_total,
    )
    return monthly_stats.select("month", "versions", *growth_columns, "median_wait_ms")
