"""Streaming jobs over run fetch events."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from modelcensus.functions.times import to_microseconds
from modelcensus.functions.values import named
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.running import (
    earlier_min,
    preceding_sum,
    with_running_aggregates,
)
from modelcensus.plans.terms import VERSION_KEY
from modelcensus.sources.registry import Source
from modelcensus.sources.responses import HTTP_OK, HTTP_THROTTLED
from modelcensus.sources.scratch import Folder
from modelcensus.sources.tables import PARTITION_COLUMN
from modelcensus.streaming.feeds import BATCHES, StreamJob, collect_partition_ids

MICROS_PER_DAY = to_microseconds(timedelta(days=1))


def stream_fetch_health(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    batches: int = BATCHES,
    window: str = "6 hours",
    slide: str = "1 hour",
) -> DataFrame:
    """Compute the run fetch failure rate over sliding windows to detect outages and throttling."""
    job = StreamJob(spark, source, out, "stream_fetch_health", batches)
    fetches = job.feed("run_fetches").select("fetch_id", "fetched_at", "http_status")
    status = col("http_status")
    total = count("*")
    failures = count_if(~status.eqNullSafe(HTTP_OK))
    metrics = {
        "fetches": total,
        "failures": failures,
        "throttled": count_if(status == HTTP_THROTTLED),
        "timeouts": count_if(status.isNull()),
        "failure_rate": failures / total,
    }
    windows = fetches.dropDuplicates(["fetch_id"]).groupBy(
        F.window("fetched_at", window, slide)
    )
    health = windows.agg(*named(**metrics)).select(
        *named(window_start="window.start"), *metrics
    )
    return job.maintain("windows", ["window_start"], health)


def match_fetches(events: DataFrame, tolerance_us: int) -> DataFrame:
    """Match each update in ``events`` to its run's fetches within ``tolerance_us`` microseconds.

    A range join would pair every update of a busy run with every nearby fetch. Instead, both bounds
    of each update's interval are unioned with the fetches and scanned in reverse time order. The
    match count is the difference in the running fetch count between the bounds, and the earliest
    match is the running minimum.
    """
    updates = events.filter("update_id IS NOT NULL")
    bounds = updates.withColumn("side", explode(lit([-1, 1])))
    fetches = events.filter("fetch_id IS NOT NULL").withColumn("side", lit(0))
    is_fetch = col("side") == 0
    timeline = with_running_aggregates(
        bounds.union(fetches).withColumn(
            "backwards", col("side") * tolerance_us - col("at")
        ),
        ["run_id"],
        ["backwards", "side", "update_id", "fetch_id"],
        passed=preceding_sum(is_fetch.cast("long")),
        earliest=earlier_min(when(is_fetch, struct("at", "fetch_id"))),
    )
    match_count = F.sum(col("side") * col("passed"))
    earliest_match = when(match_count > 0, F.min("earliest"))
    agg_exprs = named(
        matches=match_count,
        fetch_id=earliest_match["fetch_id"],
        fetched_at=timestamp_micros(earliest_match["at"]),
    )
    return (
        timeline.filter(~is_fetch)
        .groupBy("update_id", *VERSION_KEY, "run_id")
        .agg(*agg_exprs)
    )


def _epoch_day(epoch_us: Column) -> Column:
    return call_function(
        "div", epoch_us - pmod(epoch_us, lit(MICROS_PER_DAY)), lit(MICROS_PER_DAY)
    )


def _get_affected_events(
    events: DataFrame, new_events: DataFrame, tolerance_us: int
) -> DataFrame:
    """Return the updates whose matches ``new_events`` may change, and their candidate fetches."""
    time_ranges = new_events.groupBy("run_id", PARTITION_COLUMN).agg(
        *named(first=F.min("at"), last=F.max("at"))
    )
    first, last = col("first"), col("last")
    days = sequence(
        _epoch_day(first - 2 * tolerance_us), _epoch_day(last + 2 * tolerance_us)
    )
    time_ranges = time_ranges.withColumn(PARTITION_COLUMN, explode(days))
    margin = when(col("update_id").isNotNull(), tolerance_us).otherwise(
        2 * tolerance_us
    )
    in_range = col("at").between(first - margin, last + margin)
    affected = lookup_join(
        events, time_ranges, ["run_id", PARTITION_COLUMN], "inner"
    ).filter(in_range)
    return affected.select(events.columns).distinct()


def stream_update_fetch_match(
    spark: SparkSession,
    source: Source,
    *,
    out: Folder = None,
    batches: int = BATCHES,
    tolerance_minutes: int = 60,
) -> DataFrame:
    """Match each version update to a successful fetch of its run within ``tolerance_minutes``.

    Unmatched updates are retained with zero matches until a matching fetch arrives. Events are
    partitioned by day, and each micro-batch reads only its own and nearby partitions.
    """
    job = StreamJob(spark, source, out, "stream_update_fetch_match", batches)
    tolerance_us = to_microseconds(timedelta(minutes=tolerance_minutes))
    events_table = job.table("events", [])
    matches_table = job.table("matches", ["update_id"])
    margin_days = math.ceil(2 * tolerance_us / MICROS_PER_DAY)

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = events_table.replace_keys(
            batch_df.withColumn(PARTITION_COLUMN, _epoch_day(col("at"))), batch_id
        )
        days = {
            day + offset
            for day in collect_partition_ids(batch_df)
            for offset in range(-margin_days, margin_days + 1)
        }
        affected = _get_affected_events(events_table.read(days), batch_df, tolerance_us)
        matches_table.replace_keys(match_fetches(affected, tolerance_us), batch_id)

    updates = job.feed("version_updates").filter("NOT deleted AND run_id != ''")
    updates = updates.select(
        "run_id", "update_id", *VERSION_KEY, *named(at="changed_at")
    )
    fetches = job.feed("run_fetches").filter(col("http_status") == HTTP_OK)
    fetches = fetches.select("run_id", "fetch_id", *named(at="fetched_at"))
    events = updates.unionByName(fetches, allowMissingColumns=True)
    events = events.withColumn("at", unix_micros("at"))
    job.run(events.dropDuplicates(["update_id", "fetch_id"]), upsert_matches)
    return matches_table.read()
