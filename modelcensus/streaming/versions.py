"""Streaming jobs over model version updates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from modelcensus.functions.times import to_microseconds, time_bucket_start
from modelcensus.functions.values import ColumnOrName, is_true, named, empty_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction.runs import context_fields, with_experiment, with_run
from modelcensus.plans.terms import (
    UPDATE_ORDER,
    VERSION_KEY,
    in_production,
    stage_after_update,
)
from modelcensus.sources.registry import Registry, Source
from modelcensus.sources.scratch import Folder, materialize
from modelcensus.sources.tables import PARTITION_COLUMN
from modelcensus.streaming.feeds import (
    BATCHES,
    StreamJob,
    hash_partition,
    collect_partition_ids,
)

HOUR = timedelta(hours=1)


def get_latest_state(updates: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``columns`` of each version's latest update, tolerating duplicates and late data."""
    latest = F.max(struct(*UPDATE_ORDER, *columns)).alias("latest")
    return updates.groupBy(*VERSION_KEY).agg(latest).select(*VERSION_KEY, "latest.*")


def stream_version_state(
    spark: SparkSession, source: Source, *, out: Folder = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain the current state of every updated version.

    Deleted versions are kept as tombstones so that a late-arriving older update can't restore them.
    """
    job = StreamJob(spark, source, out, "stream_version_state", batches)
    state_columns = ["deleted", "status", "current_stage", "run_id"]
    state = get_latest_state(job.feed("version_updates"), *state_columns)
    state = state.select(*VERSION_KEY, "update_id", "changed_at", *state_columns)
    return job.maintain("versions", VERSION_KEY, state)


def enrich_updates(updates: DataFrame, registry: Registry) -> DataFrame:
    """Enrich each update with its run context, using the same rules as the report."""
    runs = with_run(
        updates, registry.with_tables(model_versions=updates), context_fields()
    )
    return with_experiment(runs, registry.experiments).select(
        "update_id",
        *VERSION_KEY,
        "current_stage",
        empty_if_null("run_id").alias("version_run_id"),
        "run_status",
        col("mlflow_user").alias("run_user"),
        "run_git_commit",
        "run_experiment_name",
        "experiment_owner_email",
        "extraction_error",
    )


def stream_version_enrichment(
    spark: SparkSession, source: Source, *, out: Folder = None, batches: int = BATCHES
) -> DataFrame:
    """Capture run context for each version update as it arrives, ahead of the next extraction."""
    job = StreamJob(spark, source, out, "stream_version_enrichment", batches)
    enriched_table = job.table("enriched_updates", [])

    def append_enriched_updates(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that Spark knows its size and can avoid shuffling the runs.
        enriched_table.replace_keys(
            enrich_updates(materialize(batch_df, spark), job.registry), batch_id
        )

    updates = job.feed("version_updates").filter("NOT deleted")
    updates = updates.select("update_id", *VERSION_KEY, "current_stage", "run_id")
    job.run(updates.dropDuplicates(["update_id"]), append_enriched_updates)
    return enriched_table.read()


def stream_stage_activity(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    batches: int = BATCHES,
    late_after_minutes: int = 60,
) -> DataFrame:
    """Count updates, distinct models and late arrivals per hour and resulting stage.

    Streaming queries don't support distinct aggregations, so each update is exploded into an update
    row and a model row, which are deduplicated and counted. This avoids a set of models per hour.
    """
    job = StreamJob(spark, source, out, "stream_stage_activity", batches)
    group_keys = ["hour_start", "stage"]
    delay = unix_micros("received_at") - unix_micros("changed_at")
    is_late = delay > to_microseconds(timedelta(minutes=late_after_minutes))
    update_struct = struct("update_id", *named(name=lit(None), is_late=is_late))
    model_struct = struct(*named(update_id=lit(None), name="name", is_late=lit(False)))
    exploded = job.feed("version_updates").select(
        *named(
            hour_start=time_bucket_start("changed_at", HOUR), stage=stage_after_update()
        ),
        inline(array(update_struct, model_struct)),
    )
    agg_exprs = named(
        updates=count("update_id"),
        models=count("name"),
        late_updates=count_if("is_late"),
    )
    return job.maintain(
        "counts", group_keys, exploded.distinct().groupBy(*group_keys).agg(*agg_exprs)
    )


def production_alerts(counts: DataFrame) -> DataFrame:
    """Sum the production version counts per model and derive ``alert``, which is null if healthy."""
    before = F.sum("production_before")
    now = F.sum("production_now")
    alert = when((before > 0) & (now == 0), "lost_production").when(
        (now > 1) & (now > before), "several_in_production"
    )
    agg_exprs = named(alert=alert, production_before=before, production_now=now)
    return counts.groupBy("name").agg(*agg_exprs, hash_partition("name"))


def stream_production_watch(
    spark: SparkSession, source: Source, *, out: Folder = None, batches: int = BATCHES
) -> DataFrame:
    """Alert on models that have lost their last production version or gained an extra one.

    The export is read once to seed the ``versions`` and ``alerts`` tables. Each micro-batch then
    updates the counts of only the models it affects. A null alert clears an open one.
    """
    job = StreamJob(spark, source, out, "stream_production_watch", batches)
    production_versions = job.registry.versions.filter(in_production())
    partition_col = hash_partition(*VERSION_KEY)
    initial_versions = production_versions.select(
        *VERSION_KEY, lit(1).alias("live"), partition_col
    )
    initial_counts = initial_versions.select(
        "name", *named(production_before="live", production_now="live")
    )
    initial_alerts = production_alerts(initial_counts)
    versions_table = job.table("versions", VERSION_KEY, initial_versions.schema)
    alerts_table = job.table("alerts", ["name"], initial_alerts.schema)
    versions_table.seed(initial_versions)
    alerts_table.seed(initial_alerts)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # For idempotency, reads exclude this batch's own layer so a replay sees the same counts.
        layer = batch_id + 1
        batch_df = versions_table.replace_keys(
            batch_df.select(*VERSION_KEY, "live", partition_col), layer
        )
        previous = versions_table.read(collect_partition_ids(batch_df), layer).join(
            batch_df, VERSION_KEY, "semi"
        )
        deltas = batch_df.unionByName(previous.withColumn("live", -col("live")))
        deltas = deltas.select(
            "name", *named(production_before=lit(0), production_now="live")
        )
        affected_models = batch_df.select("name", hash_partition("name")).distinct()
        counts = alerts_table.read(collect_partition_ids(affected_models), layer).join(
            affected_models, "name", "semi"
        )
        alerts_table.replace_keys(
            production_alerts(counts.select(deltas.columns).union(deltas)), layer
        )

    is_live = is_true(~col("deleted") & in_production()).cast("int").alias("live")
    job.run(get_latest_state(job.feed("version_updates"), is_live), upsert_alerts)
    return alerts_table.read().filter("alert IS NOT NULL").drop(PARTITION_COLUMN)


def sessionize_slots(slot_counts: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each model's time slots into bursts, splitting on inactivity longer than ``gap``."""
    slots = slot_counts.groupBy("name", "slot").agg(
        *named(first=F.min("first"), last=F.max("last"))
    )
    # Each window partition has at most one row per time slot, regardless of update volume.
    model_window = Window.partitionBy("name").orderBy("slot")
    idle_us = unix_micros("first") - unix_micros(lag("last").over(model_window))
    burst_starts = slots.withColumn(
        "opened", when(~is_true(idle_us <= to_microseconds(gap)), col("first"))
    )
    bursts = burst_starts.select(
        "name", "slot", F.max("opened").over(model_window).alias("burst_start")
    )
    agg_exprs = named(
        burst_end=F.max("last"),
        updates=F.sum("updates"),
        versions=count_distinct("version"),
        deletions=F.sum("deletions"),
    )
    return (
        lookup_join(slot_counts, bursts, ["name", "slot"])
        .groupBy("name", "burst_start")
        .agg(*agg_exprs)
    )


def stream_change_bursts(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    batches: int = BATCHES,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each model's updates into bursts so its owner gets one notification per burst.

    The stream counts updates per version in time slots of ``gap_minutes``. A slot never spans two
    bursts, so a late update changes only one stored count, even when it merges two bursts.
    Each micro-batch recomputes the ``bursts`` table for only the models it affects.
    """
    job = StreamJob(spark, source, out, "stream_change_bursts", batches)
    gap = timedelta(minutes=gap_minutes)
    group_keys = [*VERSION_KEY, "slot"]
    updates = job.feed("version_updates").select(*VERSION_KEY, *UPDATE_ORDER, "deleted")
    slot = time_bucket_start("changed_at", gap)
    updates_with_slot = updates.dropDuplicates(["update_id"]).withColumn("slot", slot)
    agg_exprs = named(
        first=F.min("changed_at"),
        last=F.max("changed_at"),
        updates=count("*"),
        deletions=count_if("deleted"),
    )
    slots_table = job.table("slots", group_keys)
    bursts_table = job.table("bursts", ["name"])

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = slots_table.replace_keys(
            batch_df.select("*", hash_partition("name")), batch_id
        )
        affected_models = batch_df.select("name").distinct()
        slot_counts = lookup_join(
            slots_table.read(collect_partition_ids(batch_df)),
            affected_models,
            "name",
            "semi",
        )
        bursts_table.replace_keys(
            sessionize_slots(materialize(slot_counts), gap), batch_id
        )

    job.run(updates_with_slot.groupBy(*group_keys).agg(*agg_exprs), upsert_bursts)
    return bursts_table.read()
