"""Extract multiple workspaces into one folder and record each export in a ledger."""

import hashlib
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, json_object_keys, lit
from pyspark.sql.types import IntegerType

from modelcensus.functions.times import (
    format_file_timestamp_micros,
    format_iso_timestamp,
)
from modelcensus.functions.values import named, empty_if_null, zero_if_null
from modelcensus.plans.extraction.report import (
    build_report,
    report_task_sizing,
    summarize,
    prune_unreferenced_runs,
)
from modelcensus.sources.files import join_path
from modelcensus.sources.registry import Source, open_registry
from modelcensus.sources.report_csv import read_report_csv, write_report_csv
from modelcensus.sources.schemas import LONG, STRING, struct_type
from modelcensus.sources.scratch import Folder, resolve_output_folder
from modelcensus.sources.tables import StoredTable

LEDGER_SCHEMA = struct_type(
    workspace_host=STRING,
    extracted_at=STRING,
    csv_path=STRING,
    run_by=STRING,
    total_models=LONG,
    total_rows=LONG,
    errors=LONG,
    column_count=IntegerType(),
    version_tag_count=LONG,
)


class Workspace(NamedTuple):
    """A registry export, its source host and an optional extraction time (defaults to now)."""

    source: Source
    host: str
    extracted_at: datetime | None = None


def extract_workspaces(
    spark: SparkSession, workspaces: Iterable[Workspace], *, out: Folder = None
) -> DataFrame:
    """Export each workspace's report as CSV, and return the ledger of all exports in ``out``.

    Each host has its own folder, and ``csv_path`` is relative to ``out``. A row is written to
    ``extraction_ledger`` once the CSV is complete, with totals computed from the written files.
    Rerunning with the same host and extraction time overwrites only that row.
    """
    output_folder = resolve_output_folder(spark, out)
    ledger = StoredTable(
        spark, join_path(output_folder, "extraction_ledger"), LEDGER_SCHEMA
    )
    for source, host, extracted_at in workspaces:
        if not host:
            raise ValueError(f"the export {source} needs a host")
        extracted_at = extracted_at or datetime.now(UTC)
        host_folder = f"workspace-{hashlib.sha256(host.encode()).hexdigest()[:16]}"
        registry = open_registry(spark, source)
        report = build_report(
            prune_unreferenced_runs(registry), host=host, extracted_at=extracted_at
        )
        with report_task_sizing(registry):
            path = write_report_csv(
                report, join_path(output_folder, host_folder), extracted_at
            )
        # Every row has a model name, but empty strings are read back from CSV as null.
        written_report = read_report_csv(spark, path).withColumn(
            "model_name", empty_if_null("model_name")
        )
        ledger_cols = named(
            workspace_host=lit(host),
            extracted_at=lit(format_iso_timestamp(extracted_at)),
            csv_path=lit(join_path(host_folder, path.rpartition("/")[2])),
            version_tag_count=zero_if_null(
                F.sum(array_size(json_object_keys("version_tags")))
            ),
        )
        ledger_entry = summarize(written_report, *ledger_cols).select(
            LEDGER_SCHEMA.names
        )
        ledger.publish(
            ledger_entry, f"{host_folder}-{format_file_timestamp_micros(extracted_at)}"
        )
    return ledger.read()
