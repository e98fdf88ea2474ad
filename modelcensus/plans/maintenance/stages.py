"""Stage history and stage transitions of model versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    max_by,
    struct,
    unix_micros,
)

from modelcensus import defaults
from modelcensus.functions.times import as_utc
from modelcensus.functions.values import named
from modelcensus.operators.running import previous_non_null, with_running_aggregates
from modelcensus.plans.terms import (
    UPDATE_ORDER,
    VERSION_KEY,
    stage_after_update,
    stage_name,
)
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import publish


def _stage_entries(registry: Registry, exported_at: datetime) -> DataFrame:
    """Return each ``stage`` a version entered, with ``valid_from`` and any prior stage (``before``).

    History starts at the export, so earlier update timestamps are clamped to ``exported_at``. When
    changes share a timestamp, only the last is kept.
    """
    export_ts = lit(as_utc(exported_at))
    exported = registry.versions.select(
        *VERSION_KEY, *named(valid_from=export_ts, stage=stage_name())
    )
    updated = registry.updates.select(
        *VERSION_KEY,
        *UPDATE_ORDER,
        *named(
            valid_from=greatest("changed_at", export_ts), stage=stage_after_update()
        ),
    )
    events = (
        exported.unionByName(updated, allowMissingColumns=True)
        .groupBy(*VERSION_KEY, "valid_from")
        .agg(max_by("stage", struct(*UPDATE_ORDER)).alias("stage"))
    )
    events = with_running_aggregates(
        events, VERSION_KEY, ["valid_from"], before=previous_non_null("stage")
    )
    return events.filter("stage IS DISTINCT FROM before")


def version_stage_history(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    exported_at: datetime = defaults.EXPORTED_AT,
) -> DataFrame:
    """Build each version's stage history as contiguous SCD Type 2 periods for point-in-time audits.

    Writes the ``version_stage_history`` table to ``out``.
    """
    entries = _stage_entries(open_registry(spark, source), exported_at).drop("before")
    entries = entries.withColumn("newest_first", -unix_micros("valid_from"))
    periods = with_running_aggregates(
        entries, VERSION_KEY, ["newest_first"], valid_to=previous_non_null("valid_from")
    )
    is_current = col("valid_to").isNull().alias("is_current")
    history = periods.select(
        *VERSION_KEY, "valid_from", "valid_to", "stage", is_current
    )
    return publish(history, resolve_output_folder(spark, out), "version_stage_history")


def stage_transitions(
    spark: SparkSession, source: Source, *, exported_at: datetime = defaults.EXPORTED_AT
) -> DataFrame:
    """Count transitions between each pair of stages, such as direct promotions to production."""
    transitions = _stage_entries(open_registry(spark, source), exported_at).filter(
        "before IS NOT NULL"
    )
    return transitions.groupBy(named(from_stage="before", to_stage="stage")).agg(
        *named(
            moves=count("*"), models=count_distinct("name"), latest=F.max("valid_from")
        )
    )
