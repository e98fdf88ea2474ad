"""Recommendations for each model based on its nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelcensus.functions.collections import has_items
from modelcensus.functions.values import named
from modelcensus.operators.affinity import recommend_items
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.ranking import latest_per_group
from modelcensus.operators.similarity import find_similar_sets
from modelcensus.plans.extraction.documents import column_names, manifests
from modelcensus.plans.lineage.features import get_version_feature_tables
from modelcensus.plans.terms import VERSION_ORDER
from modelcensus.sources.registry import Source, open_registry


def similar_model_signatures(
    spark: SparkSession, source: Source, *, threshold: float = 0.7
) -> DataFrame:
    """Match each model to another with similar input columns, to find redundant models.

    Models are compared using their latest version that has named inputs.
    """
    registry = open_registry(spark, source)
    parsed_manifests = manifests(registry.artifacts, registry.registered_run_ids)
    inputs = parsed_manifests.select(
        "run_id", column_names("signature_inputs").alias("items")
    )
    versions = lookup_join(
        registry.versions, inputs.filter(has_items("items")), "run_id", "inner"
    )
    input_sets = latest_per_group(versions, ["name"], VERSION_ORDER).withColumn(
        "id", col("name")
    )
    matches = find_similar_sets(input_sets, threshold)
    return matches.select(*named(name="id", similar_name="partner"), "similarity")


def feature_table_suggestions(
    spark: SparkSession, source: Source, *, top_n: int = 3
) -> DataFrame:
    """Suggest feature tables for each model, from the tables that other models use together."""
    table_usage = get_version_feature_tables(open_registry(spark, source))
    suggestions = recommend_items(
        table_usage.select(named(owner="name", item="table_name")), top_n
    )
    return suggestions.select(
        named(
            name="owner",
            place="place",
            table_name="item",
            score="score",
            because_of="source",
        )
    )
