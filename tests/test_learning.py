"""Tests for ML jobs: accuracy on held-out runs and recovery of known patterns in synthetic data."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from modelcensus import defaults
from modelcensus.functions.times import epoch_ms
from modelcensus.plans.learning.run_outcomes import (
    run_duration_model,
    run_failure_model,
)
from modelcensus.plans.learning.topics import model_topic_clusters
from modelcensus.plans.learning.tuning import next_params_suggestion
from tests.support.compare import collect, values
from tests.support.exports import (
    MANIFEST,
    make_artifact,
    read_export_tables,
    run_sql,
    version,
)

TRAINING_CUTOFF_MS = epoch_ms(defaults.TRAINING_CUTOFF)
EDGE_CASE_PARAMS = [
    None,
    {},
    {"size": "auto"},
    {"size": None},
    {"new": "x"},
    {"size": "1e300"},
]
PREDICTORS = [run_failure_model, run_duration_model]


def run(
    run_id: object, start_ms: int, params: dict | None, **overrides: object
) -> dict:
    timestamps = {"start_time": start_ms, "end_time": start_ms + 1000}
    return (
        {"run_id": str(run_id), "status": "FINISHED", "params": params}
        | timestamps
        | overrides
    )


def make_training_runs() -> list[dict]:
    """Generate runs whose duration and failure rate increase with the ``size`` param."""
    rng = random.Random(0)
    return [
        run(
            i,
            0,
            {"size": str(size), "kind": rng.choice("ab")},
            end_time=size * rng.randint(900, 1100),
            status="FAILED" if rng.random() < size / 100 else "FINISHED",
        )
        for i, size in enumerate(rng.choices([1, 4, 16, 64], k=200))
    ]


def area_under_curve(predictions_df) -> float:
    predictions = values(predictions_df, "failure_probability", "failed")
    negative_scores = [score for score, failed in predictions if not failed]
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score, failed in predictions
        if failed
    ]
    assert len(predictions) > 1000
    return fmean(doubled_ranks) / (2 * len(negative_scores))


def test_failure_model_meets_auc_threshold_on_held_out_runs(spark, samples):
    assert area_under_curve(run_failure_model(spark, samples / "sf0.1")) >= 0.75


@pytest.mark.parametrize("settings", [("safe", "risky"), ("1", "64")])
def test_failure_model_learns_sparse_team_specific_params(spark, make_export, settings):
    def make_team_run(i: int) -> dict:
        failed = i // 300 % 2
        start_ms = 0 if i < 27_000 else TRAINING_CUTOFF_MS
        params = {f"team{i % 300}": settings[failed]}
        return run(i, start_ms, params, status="FAILED" if failed else "FINISHED")

    export_dir = make_export(runs=list(map(make_team_run, range(30_000))))
    assert area_under_curve(run_failure_model(spark, export_dir)) > 0.99


def test_duration_model_beats_constant_baseline_on_held_out_runs(spark, samples):
    export_dir = samples / "sf0.1"
    (training_stats,) = run_sql(
        export_dir,
        "SELECT geomean(end_time - start_time) AS typical FROM runs WHERE fetch_error IS NULL"
        f" AND status = 'FINISHED' AND end_time > start_time AND start_time < {TRAINING_CUTOFF_MS}",
    )
    predictions = values(
        run_duration_model(spark, export_dir), "duration_ms", "predicted_ms"
    )
    model_error = math.hypot(
        *(math.log(predicted / actual) for actual, predicted in predictions)
    )
    baseline_error = math.hypot(
        *(math.log(training_stats["typical"] / actual) for actual, _ in predictions)
    )
    assert model_error <= 0.7 * baseline_error


@pytest.mark.parametrize("predictor", PREDICTORS)
def test_prediction_depends_only_on_params_and_training_runs(
    spark, make_export, predictor
):
    same_param_runs = [
        run("a", TRAINING_CUTOFF_MS, {"size": "16", "kind": "a"}),
        run(
            "b",
            TRAINING_CUTOFF_MS + 5,
            {"kind": "a", "size": "16"},
            end_time=2 * TRAINING_CUTOFF_MS,
        ),
    ]
    edge_case_runs = [
        run(f"odd {i}", TRAINING_CUTOFF_MS, params)
        for i, params in enumerate(EDGE_CASE_PARAMS * 5)
    ]
    base_rows = values(
        predictor(spark, make_export(runs=make_training_runs() + same_param_runs))
    )
    extended_rows = values(
        predictor(
            spark,
            make_export(runs=make_training_runs() + same_param_runs + edge_case_runs),
        )
    )
    assert base_rows[0][2] == base_rows[1][2] == extended_rows[0][2]
    assert len(extended_rows) == len(same_param_runs + edge_case_runs)
    assert all(0 < prediction < math.inf for _, _, prediction in extended_rows)


@pytest.mark.parametrize("predictor", PREDICTORS)
@pytest.mark.parametrize("earlier", [0, 8])
def test_scores_runs_with_empty_or_constant_training_data(
    spark, make_export, predictor, earlier
):
    training_runs = [run(i, 0, {"size": "1"}) for i in range(earlier)]
    ((_, _, prediction),) = values(
        predictor(
            spark, make_export(runs=[*training_runs, run("x", TRAINING_CUTOFF_MS, {})])
        )
    )
    assert 0 <= prediction < math.inf


def test_models_with_common_traits_share_a_topic(spark, make_export):
    rng = random.Random(0)
    names = [f"{topic} {i}" for topic in ("churn", "fraud", "stock") for i in range(8)]

    def make_manifest(topic: str) -> str:
        columns = [{"name": f"{topic}_{i}"} for i in rng.sample(range(8), 6)]
        return json.dumps({"signature": {"inputs": columns}, "flavors": {"common": {}}})

    export_dir = make_export(
        model_versions=[version(name, 1, name) for name in [*names, "loner"]],
        run_artifacts=[
            make_artifact(name, MANIFEST, make_manifest(name[:5])) for name in names
        ],
    )
    rows_by_name = {
        row.pop("name"): row for row in collect(model_topic_clusters(spark, export_dir))
    }
    assert set(rows_by_name.pop("loner").values()) == {None}
    assert len({(name[:5], row["topic"]) for name, row in rows_by_name.items()}) == 3
    for name, row in rows_by_name.items():
        assert row["topic_size"] == 8
        assert 0.8 < row["topic_cohesion"] < 1
        assert all(
            trait.startswith(f"column:{name[:5]}") for trait in row["topic_traits"]
        )


def test_clustering_returns_requested_topic_count_or_raises(
    spark, samples, monkeypatch
):
    def cluster_models(num_topics: int) -> list[tuple]:
        topics_df = model_topic_clusters(spark, samples / "sf0.1", topics=num_topics)
        return values(topics_df.dropna(), "topic", "topic_cohesion")

    coarse_rows = cluster_models(1)
    fine_rows = cluster_models(250)
    assert len({topic for topic, _ in fine_rows}) == 250
    assert fmean(cohesion for _, cohesion in fine_rows) > 2 * coarse_rows[0][1]
    monkeypatch.setattr("modelcensus.plans.learning.topics.CENTER_VALUES", 1000)
    assignments = values(
        model_topic_clusters(spark, samples / "sf0.01").dropna(), "topic"
    )
    assert len(set(assignments)) == math.isqrt(len(assignments) // 2)
    with pytest.raises(ValueError, match="fewer topics"):
        model_topic_clusters(spark, samples / "sf0.01", topics=16)


def test_clustering_recovers_topics_when_traits_exceed_dense_center_limit(
    spark, make_export, monkeypatch
):
    rng = random.Random(0)
    names = [f"{topic} {i}" for topic in "abcde" for i in range(10)]

    def make_manifest(topic: str) -> str:
        columns = [{"name": f"{topic}_{i}"} for i in rng.sample(range(8), 6)]
        return json.dumps({"signature": {"inputs": columns}})

    export_dir = make_export(
        model_versions=[version(name, 1, name) for name in names],
        run_artifacts=[
            make_artifact(name, MANIFEST, make_manifest(name[0])) for name in names
        ],
    )
    monkeypatch.setattr("modelcensus.plans.learning.topics.DENSE_VALUES", 100)
    monkeypatch.delattr("modelcensus.plans.learning.topics.KMeans")
    rows = values(
        model_topic_clusters(spark, export_dir), "name", "topic", "topic_size"
    )
    assert [(name, size) for name, _, size in rows] == [(name, 10) for name in names]
    assert len({(name[0], topic) for name, topic, _ in rows}) == 5


def test_clustering_returns_one_row_per_model(spark, export, brute_force):
    rows = values(model_topic_clusters(spark, export), "name", "topic", "topic_size")
    topic_sizes = Counter(topic for _, topic, _ in rows if topic is not None)
    assert [name for name, _, _ in rows] == sorted(brute_force.names)
    assert all(size == topic_sizes.get(topic) for _, topic, size in rows)


def test_largest_topic_has_under_20_percent_of_models(spark, samples):
    topic_sizes = [
        size or 0
        for (size,) in values(
            model_topic_clusters(spark, samples / "sf0.1"), "topic_size"
        )
    ]
    assert max(topic_sizes) < len(topic_sizes) / 5


def true_score(params: dict) -> float:
    return 0.02 * int(params["depth"]) - 0.05 * abs(
        math.log10(float(params["rate"])) + 2
    )


def test_suggested_params_improve_score_without_changing_seed(spark, make_export):
    rng = random.Random(0)
    runs = {}
    for i in range(600):
        rate = rng.choice(["1e-4", "1e-3", "0.01", "0.1", "1"])
        depth = rng.choice("1234")
        params = {"rate": rate, "depth": depth, "seed": str(rng.randrange(20))}
        experiment_id = i // 6
        metrics = {
            "val_score": experiment_id + true_score(params) + rng.gauss(0, 0.005)
        }
        runs[str(i)] = run(
            i, 0, params, experiment_id=str(experiment_id), metrics=metrics
        )
    suggestions = collect(
        next_params_suggestion(spark, make_export(runs=list(runs.values())))
    )

    assert len({row["experiment_id"] for row in suggestions}) > 50
    for row in suggestions:
        suggested, baseline = (
            json.loads(row["params_json"]),
            runs[row["based_on_run_id"]]["params"],
        )
        assert row["changed_params"] == sorted(
            key for key in baseline if baseline[key] != suggested[key]
        )
        assert "seed" not in row["changed_params"]
        assert true_score(suggested) > true_score(baseline)
    top_suggestions = [
        json.loads(row["params_json"]) for row in suggestions if row["place"] == 1
    ]
    assert (
        fmean((top["rate"], top["depth"]) == ("0.01", "4") for top in top_suggestions)
        > 0.9
    )


@pytest.mark.parametrize("experiments", [1, 300])
def test_suggestions_from_random_search_are_near_optimum(
    spark, make_export, experiments
):
    rng = random.Random(0)

    def make_trial(i: int) -> dict:
        log_rate = rng.uniform(-5, 0)
        params = {"rate": repr(10**log_rate), "noise": repr(rng.random())}
        metrics = {"val_score": -((log_rate + 2.3) ** 2)}
        return run(i, 0, params, experiment_id=str(i % experiments), metrics=metrics)

    export_dir = make_export(runs=list(map(make_trial, range(3000))))
    suggestions = collect(next_params_suggestion(spark, export_dir))
    assert len(suggestions) > 0.9 * experiments
    for row in suggestions:
        assert row["changed_params"] == ["rate"]
        assert row["explained_share"] > 0.8
        rate = float(json.loads(row["params_json"])["rate"])
        assert math.log10(rate) == pytest.approx(-2.3, abs=0.4)


def test_suggested_params_are_untried_and_ranked_by_gain(spark, export):
    runs = [
        row for row in read_export_tables(export)["runs"] if row["fetch_error"] is None
    ]
    tried_params = {
        (row["experiment_id"], frozenset((row["params"] or {}).items())) for row in runs
    }
    suggestions_df = next_params_suggestion(spark, export)
    rows = values(
        suggestions_df, "experiment_id", "place", "expected_gain", "params_json"
    )
    gains = {(experiment_id, rank): gain for experiment_id, rank, gain, _ in rows}
    for experiment_id, rank, gain, params_json in rows:
        assert (
            experiment_id,
            frozenset(json.loads(params_json).items()),
        ) not in tried_params
        assert 0 < gain <= (gains[experiment_id, rank - 1] if rank > 1 else math.inf)
