"""Parse the logged-model history, a run tag holding a JSON array with one entry per logged model."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    from_json,
    get_json_object,
    json_object_keys,
    lit,
    struct,
    try_element_at,
    try_variant_get,
    when,
    zip_with,
)

from modelcensus import vocabulary as words
from modelcensus.functions.strict_json import (
    is_json_object,
    json_string,
    parse_strict_json,
)
from modelcensus.functions.values import bind, named
from modelcensus.plans.terms import tag

HISTORY_SCHEMA = (
    "array<struct<artifact_path:variant, utc_time_created:variant, flavors:variant>>"
)


def history_entries() -> Column:
    """Return the entries of a run's history, or null if the tag is not a JSON array.

    Each entry has typed ``fields`` (null if it is not an object) and the raw ``text``, which is
    the only form that preserves key order.
    """
    history = tag(words.HISTORY_TAG)
    return zip_with(
        parse_strict_json(history, HISTORY_SCHEMA),
        from_json(history, "array<string>"),
        lambda fields, text: struct(*named(fields=fields, text=text)),
    )


def logged_model(entry: Column) -> Column:
    """Extract model metadata from a ``history_entries`` element, or null if it is not an object.

    ``flavors`` is empty if the field is missing, and null if it is not an object.
    """
    fields = entry["fields"]
    flavors = fields["flavors"]
    flavor_names = array_distinct(
        json_object_keys(get_json_object(entry["text"], "$.flavors"))
    )
    loader = try_variant_get(flavors, "$.python_function.loader_module", "variant")
    model_cols = named(
        artifact_path=json_string(fields["artifact_path"]),
        utc_time_created=json_string(fields["utc_time_created"]),
        flavors=when(flavors.isNull(), array()).when(
            is_json_object(flavors), flavor_names
        ),
        loader_module=json_string(loader),
    )
    return when(fields.isNotNull(), struct(*model_cols))


def last_logged_model() -> Column:
    """Return the last ``logged_model`` in a run's history, by array position rather than timestamp."""
    return bind(try_element_at(history_entries(), lit(-1)), logged_model)
