"""Strict parsing of untrusted JSON.

Spark's parsers ignore trailing content after the first value, and its casts coerce ``7`` to
``"7"``. Here the entire document must be valid JSON, and schemas declare leaf fields as ``variant``
so that ``json_string`` and the related helpers can reject values of the wrong type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    concat,
    format_string,
    get,
    json_array_length,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from modelcensus.functions.values import ColumnOrName, bind, named

# JSON string representations of non-finite numbers.
NON_FINITE_NAMES = ("NaN", "Infinity", "-Infinity")

# Matches a key with its colon, any other string, a brace, or the text between them.
TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[{}]|[^"{}]++|"'


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse the text as ``schema``; null unless it is exactly one JSON value of that type.

    A nested field of the wrong type becomes null without affecting its siblings. A missing
    ``variant`` field is SQL null, while an explicit ``null`` is a variant. If an object has
    duplicate keys, the last value is used.
    """
    # Append the text's hash as a sentinel. It is the second element only if the text is one value.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    # Variants reject duplicate keys. Retry with them masked only if the JSON is otherwise valid.
    masked = when(json_array_length(wrapped) == 2, _mask_duplicate_keys(wrapped))
    return bind(
        coalesce(try_parse_json(wrapped), try_parse_json(masked)),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "long") == sentinel,
            try_variant_get(pair, "$[0]", schema),
        ),
    )


def _mask_duplicate_keys(text: Column) -> Column:
    """Rename all but the last occurrence of each key in a JSON object to a placeholder."""

    def mask_tokens(reversed_tokens: Column) -> Column:
        def scan_token(state: Column, token: Column) -> Column:
            key_stack = state["objects"]
            index = state["place"]
            seen_keys = get(key_stack, 0)
            outer_stack = F.slice(key_stack, 2, size(key_stack))
            key = try_parse_json(regexp_extract(token, r'(?s)\A(".*"\s*):\z', 1)).cast(
                "string"
            )
            updated_stack = array_prepend(
                outer_stack, array_union(seen_keys, array(key))
            )
            fields = named(
                objects=when(token == "}", array_prepend(key_stack, empty_keys))
                .when(token == "{", outer_stack)
                .when(key.isNotNull(), updated_stack)
                .otherwise(key_stack),
                repeats=when(
                    array_contains(seen_keys, key),
                    array_append(state["repeats"], index),
                ).otherwise(state["repeats"]),
                place=index + 1,
            )
            return struct(*fields)

        def rebuild_json(state: Column) -> Column:
            def mask_if_duplicate(token: Column, index: Column) -> Column:
                placeholder = format_string('"\\u0000%d":', index)
                return when(
                    array_contains(state["repeats"], index), placeholder
                ).otherwise(token)

            return array_join(
                reverse(transform(reversed_tokens, mask_if_duplicate)), ""
            )

        empty_keys = array().cast("array<string>")
        state_type = (
            "struct<objects:array<array<string>>, repeats:array<int>, place:int>"
        )
        initial_state = struct(array(), array(), lit(0)).cast(state_type)
        return aggregate(reversed_tokens, initial_state, scan_token, rebuild_json)

    return bind(reverse(regexp_extract_all(text, lit(TOKEN_PATTERN), 0)), mask_tokens)


def is_json_array(text: ColumnOrName) -> Column:
    """Check whether the entire text is a single JSON array. Never returns null."""
    return parse_strict_json(text, "array<variant>").isNotNull()


def is_json_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Never returns null."""
    return value.try_cast("map<string,variant>").isNotNull()


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a 64-bit integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_double(value: Column) -> Column:
    """Return a variant as a double if it is numeric or in ``NON_FINITE_NAMES``, otherwise null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return when(
        is_number | json_string(value).isin(*NON_FINITE_NAMES), value.try_cast("double")
    )
