"""Parse the manifests and feature specs in a registry's artifacts into typed tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    struct,
    transform,
    when,
)

from modelcensus import vocabulary as words
from modelcensus.functions.strict_json import json_string, parse_strict_json
from modelcensus.functions.values import ColumnOrName, bind, column, named
from modelcensus.functions.yaml_documents import read_feature_spec, read_manifest

SIGNATURE_SCHEMA = "array<struct<name:variant, type:variant>>"


@dataclass(frozen=True)
class DocumentKind:
    """A type of run document, defined by its column name, artifact path and parser."""

    name: str
    path: str
    read: Callable[[ColumnOrName], Column]

    def files(self, artifacts: DataFrame) -> DataFrame:
        """Filter the artifacts to documents of this kind."""
        return artifacts.filter(col("path") == self.path)

    def only_if(self, condition: Column) -> "DocumentKind":
        """Return a copy that parses only rows matching ``condition`` and treats other content as null."""
        return replace(
            self, read=lambda content: self.read(when(condition, column(content)))
        )


MANIFEST = DocumentKind("manifest", words.MANIFEST_PATH, read_manifest)
FEATURE_SPEC = DocumentKind("spec", words.FEATURE_SPEC_PATH, read_feature_spec)


def _deduplicate_files(
    files: DataFrame, keys: list[str], key_filter: DataFrame | None
) -> DataFrame:
    """Drop duplicate and unrequested files before parsing, which costs far more than the shuffle."""
    deduplicated = files.select(*keys, "content").dropDuplicates(keys)
    return (
        deduplicated
        if key_filter is None
        else deduplicated.join(key_filter, keys, "semi")
    )


def decode_files(
    files: DataFrame, keys: list[str], kind: DocumentKind, key_filter: DataFrame | None
) -> DataFrame:
    """Return each distinct file's ``keys`` and parsed fields, optionally limited by ``key_filter``."""
    deduplicated = _deduplicate_files(files, keys, key_filter)
    return deduplicated.withColumn("document", kind.read("content")).select(
        *keys, "document.*"
    )


def manifests(artifacts: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per run with a manifest, optionally limited to the distinct ``run_ids``."""
    return decode_files(MANIFEST.files(artifacts), ["run_id"], MANIFEST, run_ids)


def feature_specs(artifacts: DataFrame, run_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per run with a feature spec, optionally limited to the distinct ``run_ids``."""
    return decode_files(
        FEATURE_SPEC.files(artifacts), ["run_id"], FEATURE_SPEC, run_ids
    )


def with_documents(
    runs: DataFrame,
    artifacts: DataFrame,
    *kinds: DocumentKind,
    run_ids: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column per document kind to rows with distinct run ids; null for a missing file.

    The files are joined as bytes and parsed afterwards, because Spark loses partitioning across
    Python UDFs. This way each input is shuffled once, and one worker parses all kinds.
    """
    for kind in kinds:
        files = _deduplicate_files(kind.files(artifacts), ["run_id"], run_ids)
        files = files.select("run_id", struct("content").alias(kind.name))
        runs = runs.join(files, "run_id", "left")
    parsed = {
        kind.name: when(col(kind.name).isNotNull(), kind.read(f"{kind.name}.content"))
        for kind in kinds
    }
    return runs.withColumns(parsed)


def signature_entries(signature_col: str) -> Column:
    """Parse a manifest's input or output signature into an array of ``{name, type}``.

    The result is null unless the signature is a YAML list or a JSON array. Elements that are not
    objects are null.
    """
    json_entries = transform(
        parse_strict_json(signature_col, SIGNATURE_SCHEMA),
        lambda entry: when(
            entry.isNotNull(),
            struct(
                *named(name=json_string(entry["name"]), type=json_string(entry["type"]))
            ),
        ),
    )
    return coalesce(f"{signature_col}_listed", json_entries)


def column_names(signature_col: str) -> Column:
    """Return the distinct column names in a manifest's input or output signature."""
    return array_distinct(array_compact(signature_entries(signature_col)["name"]))


def stored_feature_columns() -> Column:
    """Return the input columns of a feature spec that are looked up in the feature store."""
    return F.filter(
        "input_columns", lambda entry: entry["source"] == words.FEATURE_STORE
    )


def feature_tables() -> Column:
    """Return the tables declared in a feature spec, each with its features and lookup keys.

    If a table is declared twice, only the first occurrence gets its features. Features from
    undeclared tables are excluded. The result is null if the spec is unreadable, its input columns
    are null, or an included column has null lookup keys.
    """
    tables = col("tables")

    def build_table_struct(table: Column, index: Column) -> Column:
        is_duplicate = exists(
            F.slice(tables, 1, index), lambda previous: previous.eqNullSafe(table)
        )
        table_columns = F.filter(
            stored_feature_columns(),
            lambda entry: entry["table_name"].eqNullSafe(table) & ~is_duplicate,
        )
        return bind(
            table_columns,
            lambda columns: struct(
                *named(
                    table_name=table,
                    features=columns["feature_name"],
                    lookup_keys=array_distinct(flatten(columns["lookup_keys"])),
                )
            ),
        )

    return bind(
        transform(tables, build_table_struct),
        lambda table_structs: when(
            forall(table_structs, lambda table: table["lookup_keys"].isNotNull()),
            table_structs,
        ),
    )
