"""Fault injection helpers for simulating failures partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql.functions import assert_true, isnull, spark_partition_id

from modelcensus.sources.tables import StoredTable


class Outage(Exception):
    """Simulated failure that aborts a job."""


@contextmanager
def stopping_at_write(number: int) -> Iterator[None]:
    """Raise ``Outage`` right after the nth write across all tables, before the job records it."""
    original_publish = StoredTable.publish
    write_counter = count(1)

    def publish_then_raise(*args):
        result = original_publish(*args)
        if next(write_counter) == number:
            raise Outage
        return result

    with patch.object(StoredTable, "publish", publish_then_raise):
        yield


@contextmanager
def failing_during_write(number: int) -> Iterator[None]:
    """Fail the Spark tasks of the nth write across all tables, leaving that write incomplete."""
    original_publish = StoredTable.publish
    write_counter = count(1)

    def publish_or_fail(table, df, *args):
        if next(write_counter) == number:
            df = df.filter(isnull(assert_true(spark_partition_id() < 0, "Outage")))
        return original_publish(table, df, *args)

    with patch.object(StoredTable, "publish", publish_or_fail):
        yield
