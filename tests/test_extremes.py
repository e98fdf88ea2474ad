"""Edge case tests for values at the limits of their data types and formats."""

import pytest

from modelcensus.plans.catalog.documents import signature_columns
from modelcensus.plans.training.scores import param_metric_correlation
from tests.support.compare import values
from tests.support.exports import MANIFEST, make_artifact


def test_signature_columns_handles_non_json_yaml_values(spark, make_export):
    manifest_yaml = "signature: {inputs: [{name: a, type: t, default: .nan}, .inf, {name: 2024-01-01}, {}]}"
    result_df = signature_columns(
        spark, make_export(run_artifacts=[make_artifact("r", MANIFEST, manifest_yaml)])
    )
    expected = [(1, "a", "t"), (3, None, None), (4, None, None)]
    assert values(result_df, "column_pos", "column_name", "column_type") == expected


@pytest.mark.parametrize("power", [160, -170])
def test_correlation_avoids_double_overflow_and_underflow(spark, make_export, power):
    runs = [
        {"run_id": str(n), "experiment_id": "e", "status": "FINISHED"}
        | {
            "params": {"p": f"{n}e{power}"},
            "metrics": {"val_score": 3 * n * 10.0**power},
        }
        for n in range(12)
    ]
    result_df = param_metric_correlation(spark, make_export(runs=runs))
    assert values(result_df, "correlation", "slope") == [pytest.approx((1, 3))]
