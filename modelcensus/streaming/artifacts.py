"""Streaming lineage extraction from artifact files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, when

from modelcensus import vocabulary as words
from modelcensus.functions.values import named
from modelcensus.functions.yaml_documents import read_feature_spec, read_manifest
from modelcensus.sources.registry import Source
from modelcensus.sources.scratch import Folder
from modelcensus.streaming.feeds import BATCHES, StreamJob


def stream_artifact_lineage(
    spark: SparkSession, source: Source, *, out: Folder = None, batches: int = BATCHES
) -> DataFrame:
    """Parse manifests and feature specs as they arrive, maintaining one lineage row per run."""
    job = StreamJob(spark, source, out, "stream_artifact_lineage", batches)
    is_manifest = col("path") == words.MANIFEST_PATH

    def aggregate_parse_status(is_readable: Column) -> Column:
        any_readable = bool_or(is_readable)
        return (
            when(any_readable, "ok")
            .when(~any_readable, "unreadable")
            .otherwise("missing")
        )

    files = job.feed("run_artifacts").filter(col("path").isin(*words.DOCUMENT_PATHS))
    parsed = files.withColumns(
        {
            "manifest": read_manifest(when(is_manifest, col("content"))),
            "spec": read_feature_spec(when(~is_manifest, col("content"))),
        }
    )
    aggregates = named(
        manifest_state=aggregate_parse_status(
            when(is_manifest, col("manifest.readable"))
        ),
        spec_state=aggregate_parse_status(when(~is_manifest, col("spec.readable"))),
        loader_module=F.max("manifest.loader_module"),
        feature_tables=coalesce(F.max("spec.tables"), array()),
    )
    return job.maintain(
        "lineage", ["run_id"], parsed.groupBy("run_id").agg(*aggregates)
    )
