"""Sparse vectors for Spark ML, built entirely in the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from modelcensus.functions.values import bind, named

SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from an array of ``{index, amount}``, summing amounts per index."""

    def to_vector_json(sorted_entries: Column) -> Column:
        def sum_at_index(index: Column) -> Column:
            matching_amounts = F.filter(
                sorted_entries, lambda entry: entry["index"] == index
            )["amount"]
            return aggregate(
                matching_amounts, lit(0.0), lambda acc, amount: acc + amount
            )

        indices = array_distinct(sorted_entries["index"])
        amounts = when(
            F.size(indices) == F.size(sorted_entries), sorted_entries["amount"]
        )
        values = amounts.otherwise(transform(indices, sum_at_index))
        fields = named(
            type=lit(SPARSE_VECTOR_TYPE), size=lit(size), indices=indices, values=values
        )
        return to_json(array(struct(*fields)))

    # No built-in function creates a sparse vector, but Spark can parse a VectorUDT from JSON.
    return from_json(bind(sort_array(entries), to_vector_json), ArrayType(VectorUDT()))[
        0
    ]
