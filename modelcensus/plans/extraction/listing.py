"""Determine which rows each registered model contributes to the report.

A model's versions are included in listing order, up to the first non-integer version. That version
becomes an ``ERROR`` row, as does a failed listing. A model without versions gets a ``NO_VERSIONS``
row. Every model therefore appears in the report, while versions of unknown models are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from modelcensus.functions.values import named, empty_if_null, version_number
from modelcensus.operators.joins import lookup_join
from modelcensus.plans.extraction.runs import Fields, format_error

INVALID_VERSION = "INVALID_VERSION"

# Sentinel version numbers and statuses for placeholder rows.
FAILED_NUMBER, FAILED_STATUS = -1, "ERROR"
EMPTY_NUMBER, EMPTY_STATUS = 0, "NO_VERSIONS"


@dataclass(frozen=True)
class Listing:
    """The result of listing models, where ``rows`` has one row per report row.

    Each row is either a version with its ``model_description``, or a placeholder
    (``is_placeholder``) with the model's ``list_error`` and ``invalid_version``.
    """

    rows: DataFrame

    @property
    def versions(self) -> DataFrame:
        """The versions that get a full report row."""
        return self.rows.filter("NOT is_placeholder")

    @property
    def shortfalls(self) -> DataFrame:
        """Placeholder rows for models with a failed listing, an invalid version or no versions."""
        return self.rows.filter("is_placeholder")

    def placeholders(self) -> DataFrame:
        """Select the report columns populated for placeholder rows."""
        model_cols = named(
            model_name="name", model_description=empty_if_null("model_description")
        )
        return self.shortfalls.select(*model_cols, *named(**placeholder_fields()))


def placeholder_fields() -> Fields:
    """Build the version number, status and error columns for a placeholder row."""
    message = coalesce(
        "list_error", concat(lit(f"{INVALID_VERSION}: "), "invalid_version")
    )
    has_error = message.isNotNull()
    return {
        "version_number": when(has_error, FAILED_NUMBER)
        .otherwise(EMPTY_NUMBER)
        .cast("long"),
        "version_status": when(has_error, FAILED_STATUS).otherwise(EMPTY_STATUS),
        "extraction_error": format_error(message),
    }


def list_models(models: DataFrame, versions: DataFrame) -> Listing:
    """Join models with their versions.

    Each model's first invalid version is found by aggregation and joined back. Unlike a window,
    this never sends all versions of a large model to one task. One placeholder row per model goes
    through the same join and is kept only if the model needs it.
    """
    position = struct("listing_pos", "version")
    cutoff = col("stop")
    cutoffs = versions.groupBy("name").agg(
        *named(
            listed=count("*"),
            stop=F.min(when(version_number("version").isNull(), position)),
        )
    )
    model_details = models.select(
        "name", "list_error", *named(model_description="description")
    )
    placeholders = models.select("name", lit(True).alias("is_placeholder"))
    candidates = versions.withColumn("is_placeholder", lit(False))
    candidates = candidates.unionByName(placeholders, allowMissingColumns=True)
    rows = lookup_join(
        candidates, model_details.join(cutoffs, "name", "left"), "name", "inner"
    )
    needs_placeholder = expr(
        "list_error IS NOT NULL OR stop IS NOT NULL OR listed IS NULL"
    )
    include_version = isnull("list_error") & (cutoff.isNull() | (position < cutoff))
    rows = rows.filter(
        when(col("is_placeholder"), needs_placeholder).otherwise(include_version)
    )
    return Listing(
        rows.withColumn("invalid_version", cutoff["version"]).drop("stop", "listed")
    )
