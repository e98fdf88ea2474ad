"""Test every job with an exact result against a DuckDB or pure Python reference."""

from functools import partial

import pytest

from modelcensus import defaults, extraction_summary
from modelcensus.jobs import discover_jobs, load_equivalent_sql
from tests.support.brute_force import BruteForce
from tests.support.compare import assert_same_rows, collect
from tests.support.exports import run_sql

JOBS = discover_jobs()
SQL_JOBS = [name for name, job in JOBS.items() if load_equivalent_sql(job)]
JOBS["report_snapshot_archive"] = partial(
    JOBS["report_snapshot_archive"],
    host=defaults.HOST,
    exported_at=defaults.EXPORTED_AT,
    refreshed_at=defaults.REFRESHED_AT,
)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_equivalent_sql(spark, export, name):
    assert_same_rows(
        JOBS[name](spark, export), run_sql(export, load_equivalent_sql(JOBS[name]))
    )


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(BruteForce, name)])
def test_job_matches_brute_force(spark, export, brute_force, name):
    result_df = JOBS[name](spark, export)
    expected = [
        row if isinstance(row, dict) else dict(zip(result_df.columns, row, strict=True))
        for row in getattr(brute_force, name)()
    ]
    assert_same_rows(result_df, expected)


def test_summary_counts_match_report(spark, export, brute_force):
    report = brute_force.registry_report()
    (summary,) = collect(extraction_summary(spark, export))
    assert summary.pop("run_by")
    assert summary == {
        "total_models": len(brute_force.models),
        "total_rows": len(report),
        "errors": sum(bool(row["extraction_error"]) for row in report),
        "column_count": 47,
    }
