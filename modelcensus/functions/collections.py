"""Column expressions for tag lists, maps and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    concat,
    create_map,
    element_at,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    reverse,
    size,
    struct,
    to_json,
    transform,
    transform_keys,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from modelcensus.functions.values import ColumnOrName, bind, column, named


def entries_to_map(entries: ColumnOrName) -> Column:
    """Convert an array of ``{key, value}`` structs to a map. A null array becomes an empty map.

    A duplicate key keeps its first position and its last value. Entries with null keys are dropped.
    """

    def to_map(valid_entries: Column) -> Column:
        keys = array_distinct(valid_entries["key"])
        deduped_entries = bind(
            reverse(valid_entries["key"]),
            lambda reversed_keys: transform(
                keys,
                lambda key: element_at(
                    valid_entries, -array_position(reversed_keys, key).cast("int")
                ),
            ),
        )
        return map_from_entries(
            when(size(keys) == size(valid_entries), valid_entries).otherwise(
                deduped_entries
            )
        )

    valid_entries = F.filter(entries, lambda entry: entry["key"].isNotNull())
    return bind(coalesce(valid_entries, array()), to_map)


def normalize_tags(tags: ColumnOrName, data_type: DataType) -> Column:
    """Normalize map or struct-array tags to a ``{key, value}`` array; empty for other types."""
    if isinstance(data_type, MapType):
        return map_entries(tags)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return column(tags)
    return array().cast("array<struct<key:string,value:string>>")


def alias_list(aliases: ColumnOrName, data_type: DataType) -> Column:
    """Return the aliases array, or an empty array if the column is null or not an array."""
    empty_array = array().cast("array<string>")
    return (
        coalesce(aliases, empty_array)
        if isinstance(data_type, ArrayType)
        else empty_array
    )


def map_to_json(map_col: ColumnOrName) -> Column:
    """Serialize a map to compact JSON, preserving key order. A null map becomes ``{}``."""
    return coalesce(to_json(map_col), lit("{}"))


def array_to_json(items: ColumnOrName) -> Column:
    """Serialize an array to compact JSON, keeping null fields. An empty array becomes null."""
    return when(has_items(items), to_json(items, {"ignoreNullFields": "false"}))


def item_count(items: ColumnOrName) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return greatest(size(items), lit(0))


def has_items(items: ColumnOrName) -> Column:
    """Check whether an array or map is non-empty. Never returns null."""
    return item_count(column(items)) > 0


def prefix_keys(map_col: ColumnOrName, prefix: str) -> Column:
    """Prefix each key so the map can be merged with others. A null map becomes an empty map."""
    prefixed = transform_keys(map_col, lambda key, _: concat(lit(prefix), key))
    return coalesce(prefixed, create_map())


def diff_maps(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return a ``{key, old_value, new_value}`` struct for each entry that differs between two maps.

    A null value is treated as a missing key, and a null map as an empty map.
    """
    pairs = map_zip_with(
        coalesce(old, create_map()),
        coalesce(new, create_map()),
        lambda key, old_val, new_val: struct(
            *named(key=key, old_value=old_val, new_value=new_val)
        ),
    )
    return F.filter(
        map_values(pairs), lambda p: ~p["old_value"].eqNullSafe(p["new_value"])
    )


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the keyword names whose condition is true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
