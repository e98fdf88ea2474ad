"""Read and write the report as CSV compatible with spreadsheets and RFC 4180 parsers."""

from datetime import datetime
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from modelcensus.functions.times import format_file_timestamp
from modelcensus.sources.files import exists, join_path, escape_glob
from modelcensus.sources.schemas import REPORT

# Escape quotes by doubling, preserve whitespace, and write nulls and empty strings as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files aren't splittable on read, so keep them small.
ROWS_PER_FILE = 100_000


def write_report_csv(report: DataFrame, folder: str, extracted_at: datetime) -> str:
    """Write a new folder of CSV files, named for the extraction time, and return its path.

    Existing exports are never overwritten: a numeric suffix is added if the path already exists.
    """
    stem = join_path(folder, f"registry_metadata_{format_file_timestamp(extracted_at)}")
    candidates = chain([f"{stem}.csv"], (f"{stem}-{suffix}.csv" for suffix in count(2)))
    path = next(
        candidate
        for candidate in candidates
        if not exists(report.sparkSession, candidate)
    )
    report.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report using the report schema. Empty fields are read as null."""
    reader = spark.read.schema(REPORT).options(
        **CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(escape_glob(path))
