"""Column expressions for scalar values: empty strings, version numbers and finite numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    transform,
    trim,
    when,
)

ColumnOrName = Column | str

INTEGER_PATTERN = r"\A *([+-]?[0-9]{1,18}) *\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def named(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [column(value).alias(name) for name, value in columns.items()]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return transform(array(value), func)[0]


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = column(text)
    return when(text != "", text)


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return empty_if_null(text) != ""


def normalize_account_name(text: ColumnOrName) -> Column:
    """Trim and lowercase an account name, returning null if the result is empty."""
    return null_if_empty(lower(trim(text)))


def version_number(version: ColumnOrName) -> Column:
    """Parse an integer version such as ``7``, ``007`` or ``+7``; null for ``v7`` or ``7.0``."""
    return regexp_extract(version, INTEGER_PATTERN, 1).try_cast("long")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = column(number)
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string such as ``1e-3`` as a finite double; null for ``auto`` or ``nan``."""
    text = column(text)
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
