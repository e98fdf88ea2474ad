"""Catalogs of tags, aliases and parameter keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from modelcensus.functions.collections import normalize_tags
from modelcensus.functions.values import named, null_if_empty, zero_if_null
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction.steps import normalize_aliases
from modelcensus.plans.terms import VERSION_KEY, version_tags
from modelcensus.sources.registry import Source, open_registry


def version_tags_normalized(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per version and tag key, keeping the last value for duplicate keys."""
    versions = open_registry(spark, source).versions
    entries = normalize_tags("tags", versions.schema["tags"].dataType)
    tags = versions.select(
        *VERSION_KEY,
        entries["key"].alias("all_keys"),
        posexplode(version_tags(versions)).alias("index", "tag_key", "tag_value"),
    )
    occurrences = size(F.filter("all_keys", lambda key: key == col("tag_key")))
    derived_cols = named(tag_pos=col("index") + 1, occurrences=occurrences)
    return tags.select(*VERSION_KEY, "tag_key", "tag_value", *derived_cols)


def version_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version's aliases, flagging those shared with another version of the same model."""
    versions = normalize_aliases(spark, source)
    assignments = versions.select(
        *VERSION_KEY, explode(array_distinct("aliases")).alias("alias")
    )
    duplicate_aliases = assignments.groupBy("name", "alias").count().filter("count > 1")
    # The collected list is bounded: it is a subset of the version's own aliases.
    conflicts = (
        lookup_join(assignments, duplicate_aliases, ["name", "alias"], "semi")
        .groupBy(*VERSION_KEY)
        .agg(sort_array(collect_list("alias")).alias("contested"))
    )
    flagged = versions.join(conflicts, VERSION_KEY, "left")
    return flagged.withColumn("contested", coalesce("contested", array()))


def metadata_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each tag and parameter key, including usage and blank counts and its most common value."""
    registry = open_registry(spark, source)
    scopes = {
        "run_tag": (registry.readable_runs, "tags"),
        "run_param": (registry.readable_runs, "params"),
        "experiment_tag": (registry.experiments, "tags"),
        "version_tag": (registry.versions, version_tags(registry.versions)),
    }
    entries = [
        df.select(
            lit(scope).alias("scope"), explode(map_col).alias("entry_key", "value")
        )
        for scope, (df, map_col) in scopes.items()
    ]
    value_counts = (
        reduce(DataFrame.union, entries)
        .groupBy("scope", "entry_key", null_if_empty("value").alias("value"))
        .agg(count("*").alias("uses"))
    )
    is_blank = col("value").isNull()
    frequency = col("uses")
    aggregates = named(
        holders=F.sum(frequency),
        blanks=zero_if_null(F.sum(when(is_blank, frequency))),
        distinct_values=count("value"),
        max_length=zero_if_null(F.max(length("value"))),
        top_value=min_by("value", when(~is_blank, struct(-frequency, "value"))),
        top_count=zero_if_null(F.max(when(~is_blank, frequency))),
    )
    return value_counts.groupBy("scope", "entry_key").agg(*aggregates)
