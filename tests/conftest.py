"""Shared fixtures for the Spark session and registry exports.

``TEST_DATA_DIR`` must point to the directory with the sample exports sf0.001, sf0.01 and sf0.1.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from modelcensus import build_session
from modelcensus.jobs import load_equivalent_sql
from modelcensus.plans.extraction.runs import run_context
from tests.support.awkward import generate_edge_case_tables
from tests.support.brute_force import BruteForce
from tests.support.exports import read_export_tables, run_sql, write_export

DEFAULT_EXPORTS = ["sf0.01", "awkward-1"]

# Make Spark plan small inputs like large ones: no auto broadcast joins or partition coalescing.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--export",
        action="append",
        help="check all jobs on this export: a folder in TEST_DATA_DIR, awkward-<seed> or empty",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "export_name" in metafunc.fixturenames:
        names = metafunc.config.getoption("export", None) or DEFAULT_EXPORTS
        metafunc.parametrize("export_name", names, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def make_export(tmp_path: Path) -> Callable[..., Path]:
    """Return a factory that writes an export from the given rows for each table."""
    return partial(write_export, tmp_path / "export")


@pytest.fixture(scope="session")
def export_folder(
    export_name: str, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    kind, _, seed = export_name.partition("-")
    if kind not in ("awkward", "empty"):
        return samples / export_name
    tables = generate_edge_case_tables(int(seed)) if kind == "awkward" else {}
    return write_export(tmp_path_factory.mktemp(kind), **tables)


@pytest.fixture
def export(
    export_name: str, export_folder: Path, request: pytest.FixtureRequest
) -> Path:
    """Return each export's path, applying cluster-like settings for the edge-case exports."""
    if export_name.startswith("awkward"):
        request.getfixturevalue("as_on_a_cluster")
    return export_folder


@pytest.fixture(scope="session")
def brute_force(export_folder: Path) -> BruteForce:
    contexts = run_sql(export_folder, load_equivalent_sql(run_context))
    return BruteForce(read_export_tables(export_folder), contexts)
