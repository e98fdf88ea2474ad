"""Ingest paginated model listing responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from modelcensus.functions.collections import true_condition_names
from modelcensus.functions.values import (
    is_non_empty,
    is_true,
    named,
    empty_if_null,
    zero_if_null,
)
from modelcensus.operators.joins import lookup_join
from modelcensus.operators.running import (
    preceding_sum,
    previous_non_null,
    with_running_aggregates,
)
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.responses import page_entries, parse_pages
from modelcensus.sources.scratch import Folder, materialize, resolve_output_folder
from modelcensus.sources.tables import publish


def model_pages_ingest(
    spark: SparkSession, source: Source, *, out: Folder = None
) -> DataFrame:
    """Load raw listing pages into a models table and diff it against the stored table.

    Keeps the latest entry per model. Writes two tables to ``out``: ``listed_models``, and
    ``quarantined_pages`` for invalid pages and unnamed entries with their rejection reason.
    """
    registry = open_registry(spark, source)
    output_folder = resolve_output_folder(spark, out)
    entries = materialize(page_entries(registry.pages))
    rejected = entries.filter("problem IS NOT NULL").drop("name").distinct()
    publish(rejected, output_folder, "quarantined_pages")

    latest_description = max_by(
        "description", struct("fetched_at", "page_id", "entry_pos")
    )
    entries_by_name = entries.filter("problem IS NULL").groupBy("name")
    listed_models = entries_by_name.agg(
        *named(description=latest_description, pages=count_distinct("page_id"))
    )
    listed_models = publish(listed_models, output_folder, "listed_models")

    stored_models = registry.models.select(
        "name", empty_if_null("description").alias("stored")
    )
    change_type = (
        when(col("stored").isNull(), "new")
        .when(col("description").isNull(), "unlisted")
        .when(col("description") != col("stored"), "changed")
        .otherwise("same")
    )
    return listed_models.join(stored_models, "name", "full").select(
        "name",
        coalesce("description", "stored").alias("description"),
        *named(change=change_type, pages=zero_if_null("pages")),
    )


def listing_page_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pagination gaps, which can make a model incorrectly appear unlisted.

    A listing spans from one request without a page token to the next, ordered by fetch time.
    A page is flagged ``unreadable`` if it is invalid and no retry in its listing succeeded, or
    ``next_page_missing`` if its listing never requested its next page token. First-page requests
    immediately following a failed first page are treated as its retries.
    """
    pages = parse_pages(open_registry(spark, source).pages).drop("body", "entries")
    is_first_page = ~is_non_empty("page_token")
    is_valid = col("problem").isNull()
    pages = with_running_aggregates(
        materialize(pages.dropDuplicates(["page_id"])),
        [],
        ["fetched_at", "page_id"],
        opener=previous_non_null(when(is_first_page, col("page_id"))),
        attempt=preceding_sum((is_valid | ~is_first_page).cast("long")),
    )

    def request_key(listing_id: Column, token_column: str) -> Column:
        return struct(*named(listing=listing_id, token=empty_if_null(token_column)))

    def resolve_listing_id(first_page_column: str) -> Column:
        return when(is_first_page, col(first_page_column)).otherwise(col("opener"))

    pages = pages.withColumns(
        {
            "request": request_key(resolve_listing_id("attempt"), "page_token"),
            "next_request": request_key(
                resolve_listing_id("page_id"), "next_page_token"
            ),
        }
    )
    requests = pages.groupBy("request").agg(bool_or(is_valid).alias("was_answered"))
    next_request_lookup = requests.select(
        named(next_request="request", was_followed=lit(True))
    )
    gaps = true_condition_names(
        unreadable=~col("was_answered"),
        next_page_missing=is_non_empty("next_page_token") & ~is_true("was_followed"),
    )
    pages_with_status = lookup_join(
        lookup_join(pages, requests, "request"), next_request_lookup, "next_request"
    )
    return pages_with_status.select("page_id", "fetched_at", explode(gaps).alias("gap"))
