"""Measure an operator's cost by counting the intermediate rows it materializes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType

import pytest
from pyspark.sql import DataFrame

from modelcensus.sources.scratch import materialize


@contextmanager
def stored_rows(
    monkeypatch: pytest.MonkeyPatch,
    module: ModuleType,
    counts: Callable[[list[str]], bool] = bool,
) -> Iterator[list[int]]:
    """Record row counts of DataFrames that ``module`` materializes, if ``counts(columns)`` is true."""
    row_counts = []

    def materialize_and_count(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        if counts(df.columns):
            row_counts.append(materialized_df.count())
        return materialized_df

    with monkeypatch.context() as patch:
        patch.setattr(module, "materialize", materialize_and_count)
        yield row_counts
