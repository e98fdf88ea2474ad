"""Feature store lineage. Feature specs are included regardless of the model's loader."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    min_by,
    sort_array,
    struct,
    transform,
)

from modelcensus import vocabulary as words
from modelcensus.functions.values import named, zero_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction.documents import feature_specs, stored_feature_columns
from modelcensus.plans.terms import (
    count_per_model,
    in_production,
    in_stage,
    roll_up_model_counts,
)
from modelcensus.sources.registry import Registry, Source, open_registry
from modelcensus.sources.scratch import materialize

FEATURE_KEY = ["table_name", "feature_name"]


def used_features() -> Column:
    """Return a spec's distinct ``{table_name, feature_name}``, including undeclared tables."""
    features = transform(
        stored_feature_columns(),
        lambda entry: struct(*(entry[k].alias(k) for k in FEATURE_KEY)),
    )
    valid_features = F.filter(
        features, lambda f: (f["table_name"] != "") & f["feature_name"].isNotNull()
    )
    return array_distinct(valid_features)


def get_version_feature_tables(registry: Registry) -> DataFrame:
    """Return one row per version and distinct ``table_name`` declared in its run's feature spec."""
    specs = feature_specs(registry.artifacts, registry.registered_run_ids)
    tables = specs.select(
        "run_id", array_distinct(array_compact("tables")).alias("tables")
    )
    versions = lookup_join(registry.versions, tables, "run_id", "inner")
    return versions.withColumn("table_name", explode("tables"))


def feature_table_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count each feature table's dependent versions and models, in total and in production."""
    version_tables = get_version_feature_tables(open_registry(spark, source))
    per_model = count_per_model(
        version_tables, ["table_name"], newest=F.max("creation_timestamp")
    )
    return roll_up_model_counts(
        per_model, ["table_name"], last_registered_ts=F.max("newest")
    )


def feature_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count and rank feature usage, showing features that no production or staging version uses."""
    registry = open_registry(spark, source)
    specs = feature_specs(registry.artifacts, registry.registered_run_ids)
    per_run = specs.select("run_id", used_features().alias("features"))
    version_features = lookup_join(
        registry.versions, per_run, "run_id", "inner"
    ).select("*", inline("features"))
    is_live = in_production() | in_stage(words.STAGING)
    per_model = count_per_model(version_features, FEATURE_KEY, live=count_if(is_live))
    usage = materialize(
        roll_up_model_counts(per_model, FEATURE_KEY, live_versions=F.sum("live"))
    )

    # Features with equal counts share a rank, so only a table's few distinct counts are ranked.
    rank_window = Window.partitionBy("table_name").orderBy(desc("models"))
    higher_ranked_count = F.sum("count").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = usage.groupBy("table_name", "models").count()
    ranks = ranks.withColumn(
        "usage_rank", (zero_if_null(higher_ranked_count) + 1).cast("int")
    )
    ranked = lookup_join(usage, ranks, ["table_name", "models"], "inner")
    return ranked.select(
        *FEATURE_KEY, "versions", "models", "live_versions", "usage_rank"
    )


def lookup_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find feature tables with inconsistent lookup keys, a sign of incorrect joins at scoring time.

    The key set used by the most runs is flagged with ``is_usual``.
    """

    def to_lookup_struct(entry: Column) -> Column:
        key_set = array_join(sort_array(array_distinct(entry["lookup_keys"])), ",")
        return struct(*named(table_name=entry["table_name"], key_set=key_set))

    run_lookups = array_distinct(transform(stored_feature_columns(), to_lookup_struct))
    lookups = feature_specs(open_registry(spark, source).artifacts).select(
        inline(run_lookups)
    )
    key_sets = materialize(
        lookups.filter("table_name != '' AND key_set != ''")
        .groupBy("table_name", "key_set")
        .agg(count("*").alias("runs"))
    )
    most_common = min_by("key_set", struct(-col("runs"), "key_set"))
    tables = key_sets.groupBy("table_name").agg(
        *named(usual=most_common, choices=count("*"))
    )
    conflicts = lookup_join(
        key_sets, tables.filter("choices > 1"), "table_name", "inner"
    )
    return conflicts.select(
        *key_sets.columns, expr("key_set = usual").alias("is_usual")
    )
