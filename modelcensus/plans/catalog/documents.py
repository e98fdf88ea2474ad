"""Catalog tables built from manifests, feature specs and logged-model histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, posexplode, size, transform, when

from modelcensus import vocabulary as words
from modelcensus.functions.values import named
from modelcensus.plans.extraction.documents import (
    feature_specs,
    manifests,
    signature_entries,
)
from modelcensus.plans.extraction.history import history_entries, logged_model
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import publish


def decode_manifests(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Parse all model manifests into a typed table, with ``readable`` false for invalid files.

    Writes the ``manifests`` table to ``out``, which also records each invalid file's ``problem``.
    """
    output_cols = [
        "readable",
        "signature_inputs",
        "signature_outputs",
        "flavors",
        "loader_module",
    ]
    decoded = manifests(open_registry(spark, source).artifacts).select(
        "run_id", *output_cols, "problem"
    )
    return publish(decoded, resolve_output_folder(spark, out), "manifests").drop(
        "problem"
    )


def feature_spec_columns(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Return one row per feature spec input column, flagging features from undeclared tables.

    Writes the ``feature_spec_columns`` table to ``out``.
    """
    specs = feature_specs(open_registry(spark, source).artifacts)
    exploded = specs.select("*", posexplode("input_columns").alias("index", "entry"))
    entry = col("entry")
    feature_cols = {
        name: entry[name] for name in ("table_name", "feature_name", "lookup_keys")
    }
    feature_cols["declared"] = exists(
        "tables", lambda table: table.eqNullSafe(entry["table_name"])
    )
    is_from_feature_store = entry["source"] == words.FEATURE_STORE
    result = exploded.select(
        "run_id",
        (col("index") + 1).alias("column_pos"),
        "entry.column_name",
        "entry.source",
        *(
            when(is_from_feature_store, value).alias(name)
            for name, value in feature_cols.items()
        ),
    )
    return publish(result, resolve_output_folder(spark, out), "feature_spec_columns")


def signature_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per input or output column in each run's model signature."""
    entries = {
        side: signature_entries(f"signature_{side}") for side in ("inputs", "outputs")
    }
    signatures = manifests(open_registry(spark, source).artifacts).select(
        "run_id", *named(**entries)
    )
    exploded = signatures.unpivot("run_id", list(entries), "side", "signature").select(
        "run_id", "side", posexplode("signature").alias("index", "entry")
    )
    return exploded.filter("entry IS NOT NULL").select(
        "run_id",
        "side",
        *named(
            column_pos=col("index") + 1,
            column_name="entry.name",
            column_type="entry.type",
        ),
    )


def logged_model_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every model logged by each run. The report uses only the last one."""
    models = transform(history_entries(), logged_model)
    histories = open_registry(spark, source).readable_runs.select(
        "run_id", models.alias("models")
    )
    entries = histories.withColumn("length", size("models")).select(
        "run_id", "length", posexplode("models").alias("index", "model")
    )
    position = col("index") + 1
    return entries.filter("model IS NOT NULL").select(
        "run_id",
        *named(entry_pos=position, is_latest=position == col("length")),
        "model.*",
    )
