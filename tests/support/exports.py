"""Helpers for building registry export rows and reading and writing them as Parquet files."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from modelcensus.sources.schemas import TABLES

Rows = list[dict]

JULY = datetime(2025, 7, 1, tzinfo=UTC)
MANIFEST = "model/MLmodel"
FEATURE_SPEC = "model/data/feature_store/feature_spec.yaml"
HISTORY = "mlflow.log-model.history"


def to_rows(table: pa.Table) -> Rows:
    return table.to_pylist(maps_as_pydicts="strict")


def write_table(path: Path, table: str, rows: Rows) -> None:
    """Write rows to Parquet using the table's schema. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_export(folder: Path, **tables: Rows) -> Path:
    """Write a complete export. Omitted tables are written with no rows."""
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return folder


def read_export_tables(folder: Path) -> dict[str, Rows]:
    return {
        table: to_rows(pq.read_table(folder / f"{table}.parquet")) for table in TABLES
    }


def run_sql(folder: Path, query: str) -> Rows:
    """Run a query in an in-process DuckDB with the export's tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder / table}.parquet'"
            )
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [
            dict(zip(column_names, values, strict=True)) for values in result.fetchall()
        ]


def version(
    name: str, number: object, run_id: str | None = None, **overrides: object
) -> dict:
    position = number if isinstance(number, int) else 0
    return {
        "name": name,
        "version": str(number),
        "listing_pos": position,
        "run_id": run_id,
    } | overrides


def update(
    update_id: int,
    offset_minutes: float,
    name: str,
    number: object,
    **overrides: object,
) -> dict:
    """Build a version update record timestamped ``offset_minutes`` after the export."""
    timestamp = JULY + timedelta(minutes=offset_minutes)
    metadata = {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "deleted": False,
    }
    return metadata | version(name, number, **overrides)


def make_artifact(run_id: str, path: str, content: str | bytes | None) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {"run_id": run_id, "path": path, "content": data}
