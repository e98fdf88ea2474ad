"""DataFrame access to the tables of a registry export."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries
from pyspark.sql.types import MapType, StructType

from modelcensus.sources.files import join_path
from modelcensus.sources.schemas import TABLES, TABLES_WITH_TAG_MAPS


@dataclass(frozen=True)
class Registry:
    """The tables of a single registry export.

    DataFrames in ``tables`` take precedence. Other tables are read with their declared schema
    from the file or folder ``<folder>/<table>.<file_format>``, in Parquet, ORC or JSON. Parquet
    and ORC may store version tags as a map instead of an array.
    """

    spark: SparkSession
    folder: str | None = None
    file_format: str = "parquet"
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    _footers: dict[str, StructType] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.tables) - set(TABLES)):
            raise ValueError(f"unknown tables {unknown}; an export has {list(TABLES)}")

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        if self.folder is None:
            raise ValueError(
                f"the table {name} was not given, and there is no folder to read"
            )
        return join_path(self.folder, f"{name}.{self.file_format}")

    def table(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""
        if name in self.tables:
            return with_tag_lists(self.tables[name], name)
        df = self.spark.read.load(
            self.path(name), self.file_format, self.declared_schema(name)
        )
        return with_tag_lists(df, name)

    def declared_schema(self, name: str) -> StructType:
        """Return a table's read schema, matching the stored type of version tags (map or array)."""
        try:
            has_map = name in TABLES_WITH_TAG_MAPS and _has_tag_map(
                self.stored_schema(name)
            )
        except AnalysisException as error:
            # A feed may have no files yet.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            has_map = False
        return (TABLES_WITH_TAG_MAPS if has_map else TABLES)[name]

    def stored_schema(self, name: str) -> StructType:
        """Return a table's actual schema, or the declared one for JSON, which embeds no schema."""
        if name in self.tables:
            return self.tables[name].schema
        if self.file_format == "json":
            return TABLES[name]
        if (path := self.path(name)) not in self._footers:
            self._footers[path] = self.spark.read.load(path, self.file_format).schema
        return self._footers[path]

    def with_tables(self, **tables: DataFrame) -> "Registry":
        """Return a copy of this registry with the given tables replaced."""
        return replace(self, tables={**self.tables, **tables})

    @property
    def models(self) -> DataFrame:
        return self.table("registered_models")

    @property
    def versions(self) -> DataFrame:
        return self.table("model_versions")

    @property
    def runs(self) -> DataFrame:
        return self.table("runs")

    @property
    def experiments(self) -> DataFrame:
        return self.table("experiments")

    @property
    def artifacts(self) -> DataFrame:
        return self.table("run_artifacts")

    @property
    def updates(self) -> DataFrame:
        return self.table("version_updates")

    @property
    def fetches(self) -> DataFrame:
        return self.table("run_fetches")

    @property
    def pages(self) -> DataFrame:
        return self.table("model_pages")

    @property
    def readable_runs(self) -> DataFrame:
        """Successfully fetched runs. Failed fetches contain only nulls and residual values."""
        return self.runs.filter("fetch_error IS NULL")

    @property
    def versions_with_run(self) -> DataFrame:
        """Versions that reference a training run, whether or not that run exists."""
        return self.versions.filter("run_id != ''")

    @property
    def registered_run_ids(self) -> DataFrame:
        """Distinct run ids referenced by model versions."""
        return self.versions_with_run.select("run_id").distinct()


def _has_tag_map(schema: StructType) -> bool:
    return "tags" in schema.names and isinstance(schema["tags"].dataType, MapType)


def with_tag_lists(df: DataFrame, table_name: str) -> DataFrame:
    """Convert version tags to an array of key-value structs if they are stored as a map."""
    if table_name in TABLES_WITH_TAG_MAPS and _has_tag_map(df.schema):
        return df.withColumn("tags", map_entries("tags"))
    return df


Source = Registry | str | os.PathLike


def open_registry(spark: SparkSession, source: Source) -> Registry:
    """Return ``source`` if it is a ``Registry``, or open it as a folder of Parquet tables."""
    return (
        source if isinstance(source, Registry) else Registry(spark, os.fspath(source))
    )
