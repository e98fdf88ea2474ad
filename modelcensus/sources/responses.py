"""Parse raw registry service responses into typed rows, flagging invalid ones in ``problem``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    is_variant_null,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from modelcensus.functions.collections import entries_to_map
from modelcensus.functions.strict_json import (
    json_double,
    json_integer,
    json_string,
    parse_strict_json,
)
from modelcensus.functions.values import is_non_empty, named, empty_if_null
from modelcensus.sources.schemas import DATASET_INPUT, LONG, RUN_INFO

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_THROTTLED = 429


def _with_variant_leaves(schema: StructType) -> str:
    return "struct<{}>".format(", ".join(f"{name}:variant" for name in schema.names))


PAGE_SCHEMA = "struct<registered_models:variant, next_page_token:variant>"
PAGE_ENTRIES_SCHEMA = "array<struct<name:variant, description:variant>>"
PAIRS_SCHEMA = "array<struct<key:variant, value:variant>>"
FETCH_SCHEMA = f"""struct<run:struct<
    info:{_with_variant_leaves(RUN_INFO)},
    data:struct<tags:{PAIRS_SCHEMA}, params:{PAIRS_SCHEMA}, metrics:{PAIRS_SCHEMA}>,
    inputs:struct<dataset_inputs:array<struct<dataset:{_with_variant_leaves(DATASET_INPUT)}>>>
>>"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse model listing pages, adding ``entries``, ``next_page_token`` and ``problem``."""
    models = col("page.registered_models")
    entries = transform(
        models.try_cast(PAGE_ENTRIES_SCHEMA),
        lambda entry: struct(
            json_string(entry["name"]).alias("name"),
            empty_if_null(json_string(entry["description"])).alias("description"),
        ),
    )
    is_malformed = (
        col("entries").isNull() & models.isNotNull() & ~is_variant_null(models)
    )
    error_code = when(col("page").isNull(), "not_a_json_object").when(
        is_malformed, "models_not_an_array"
    )
    return (
        pages.withColumn("page", parse_strict_json("body", PAGE_SCHEMA))
        .withColumn("entries", entries)
        .withColumn("next_page_token", json_string(col("page.next_page_token")))
        .withColumn("problem", error_code)
        .drop("page")
    )


def page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry. An invalid page yields one row with its ``body``."""
    exploded = parse_pages(pages).select(
        "*", posexplode_outer("entries").alias("index", "entry")
    )
    is_name_missing = col("index").isNotNull() & ~is_non_empty("entry.name")
    return exploded.filter("index IS NOT NULL OR problem IS NOT NULL").select(
        "page_id",
        "fetched_at",
        (col("index") + 1).alias("entry_pos"),
        "entry.*",
        when(col("problem").isNotNull(), col("body")).alias("body"),
        when(is_name_missing, "nameless_entry")
        .otherwise(col("problem"))
        .alias("problem"),
    )


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Parse each fetch into a ``run`` struct with the runs schema, or set ``problem`` on error."""
    raw_run = col("answer.run")
    status = col("http_status")
    error_code = (
        when(status.isNull(), "timeout")
        .when(status != HTTP_OK, concat(lit("http_"), status.cast("string")))
        .when(col("answer").isNull(), "not_a_json_object")
        .when(
            ~json_string(raw_run["info"]["run_id"]).eqNullSafe(col("run_id")),
            "wrong_run_id",
        )
    )
    inputs = transform(
        raw_run["inputs"]["dataset_inputs"],
        lambda entry: struct(*_typed_fields(entry["dataset"], DATASET_INPUT)),
    )
    run = struct(
        *_typed_fields(raw_run["info"], RUN_INFO),
        *named(
            tags=_pairs_to_map(raw_run["data"]["tags"], json_string),
            params=_pairs_to_map(raw_run["data"]["params"], json_string),
            metrics=_pairs_to_map(raw_run["data"]["metrics"], json_double),
            dataset_inputs=coalesce(inputs, array()),
            fetch_error=lit(None).cast("string"),
        ),
    )
    return (
        fetches.withColumn(
            "answer", when(status == HTTP_OK, parse_strict_json("body", FETCH_SCHEMA))
        )
        .withColumn("problem", error_code)
        .withColumn("run", when(col("problem").isNull(), run))
        .drop("answer")
    )


def _typed_fields(raw_struct: Column, schema: StructType) -> list[Column]:
    parsers = {
        f.name: json_integer if f.dataType == LONG else json_string for f in schema
    }
    return [parse(raw_struct[name]).alias(name) for name, parse in parsers.items()]


def _pairs_to_map(pairs: Column, parse_value: Callable[[Column], Column]) -> Column:
    def parse_pair(pair: Column) -> Column:
        return struct(
            *named(key=json_string(pair["key"]), value=parse_value(pair["value"]))
        )

    return entries_to_map(transform(pairs, parse_pair))
