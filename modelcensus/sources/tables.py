"""Versioned Parquet tables that can be overwritten safely without deleting files.

Every write goes to a new folder, ``<table>/part=<name>/edition=<number>``, and is committed only
when Spark writes its ``_SUCCESS`` marker. Partial writes are therefore never visible, and a rerun
replaces only its own part. Concurrent writers to the same table are not supported.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from modelcensus.operators.joins import lookup_join
from modelcensus.sources.files import join_path, escape_glob, glob_paths
from modelcensus.sources.schemas import STRING, struct_type

DEFAULT_PART = "all"
FULL_LAYER_SUFFIX = "-full"

# A keyed table is compacted when it reaches this many layers.
MAX_LAYERS = 32

# Writes are partitioned by this column when it is present, enabling partition pruning.
PARTITION_COLUMN = "section"


class StoredTable:
    """A table made of named parts, each of which is written atomically."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def publish(self, df: DataFrame, part: str = DEFAULT_PART) -> DataFrame:
        """Replace the contents of ``part`` with ``df`` and read the result back."""
        editions = glob_paths(
            self.spark, join_path(self.path, f"part={part}"), "edition=*"
        )
        next_edition = int(editions[-1].removeprefix("edition=")) + 1 if editions else 1
        writer = df.write
        if PARTITION_COLUMN in df.columns:
            writer = df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            )
        folder = join_path(self.path, f"part={part}", f"edition={next_edition:09d}")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, compression="zstd")
        self.schema = df.schema
        stored = self.spark.read.schema(self.schema).parquet(escape_glob(folder))
        return stored.select(df.columns)

    def parts(self, pattern: str = "*") -> dict[str, str]:
        """Map each matching part to the folder of its latest committed edition, sorted by name."""
        folders = {}
        for marker in glob_paths(
            self.spark, self.path, f"part={pattern}/edition=*/_SUCCESS"
        ):
            part, edition, _ = marker.split("/")
            folders[part.removeprefix("part=")] = join_path(self.path, part, edition)
        return dict(sorted(folders.items()))

    def read(self) -> DataFrame:
        """Read the latest committed edition of every part."""
        return self.read_parts(self.parts().values()).drop("part")

    def read_parts(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders from ``parts()``, with the part name in a ``part`` column."""
        paths = [escape_glob(folder) for folder in folders]
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(f"nothing has been published in {self.path}")
            self.schema = self.spark.read.parquet(paths[-1]).schema
        schema = StructType([*self.schema, *struct_type(part=STRING, edition=STRING)])
        options = {"basePath": self.path} if paths else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .drop("edition")
        )


class KeyedTable:
    """A merge-on-read table whose upsert cost is proportional to the size of the change.

    Each upsert writes a numbered layer, and reads return each key's rows from the latest layer
    containing it. Without ``keys``, the table is append-only. A full (compacted) layer supersedes
    all earlier layers, which limits read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        self.keys = list(keys)
        self._table = StoredTable(spark, path, schema)

    def layers(self, before: float = math.inf) -> dict[str, str]:
        """Return the name and folder of each layer not superseded by compaction, oldest first."""
        table = self._table
        names = [
            name.removeprefix("part=")
            for name in glob_paths(table.spark, table.path, "part=*")
        ]
        names = [name for name in names if _parse_layer_number(name) < before]
        full_layers_desc = (
            name for name in reversed(names) if name.endswith(FULL_LAYER_SUFFIX)
        )
        base_layer = next(filter(table.parts, full_layers_desc), "")
        active_names = ",".join(name for name in names if name >= base_layer)
        return table.parts(f"{{{active_names}}}") if active_names else {}

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the initial layer if the table has no layers yet."""
        if not self.layers():
            self.replace_keys(df, layer=0)

    def replace_keys(self, df: DataFrame, layer: int | None = None) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and read the new rows back.

        Reusing a ``layer`` number overwrites that layer, so replays are idempotent.
        """
        layers = self.layers()
        layer = (
            max(map(_parse_layer_number, layers), default=0) + 1
            if layer is None
            else layer
        )
        stored = self._table.publish(df, f"{layer:012d}")
        if len(layers) + 1 >= MAX_LAYERS:
            self.compact()
        return stored

    def compact(self) -> None:
        """Compact all active layers into a single full layer."""
        if len(layers := self.layers()) > 1:
            self._table.publish(
                self.read(),
                f"{_parse_layer_number(max(layers)):012d}{FULL_LAYER_SUFFIX}",
            )

    def read(
        self, sections: Iterable[int] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to layer ``before``.

        If ``sections`` is provided, only those partitions are read.
        """
        layers = self.layers(before)
        df = self._table.read_parts(layers.values())
        if sections is not None:
            df = df.filter(col(PARTITION_COLUMN).isin(list(sections)))
        if self.keys and len(layers) > 1:
            changes = df.filter(col("part") > min(layers))
            latest_layer_by_key = changes.groupBy(*self.keys).agg(
                F.max("part").alias("newest_part")
            )
            # Rows in the last layer can't be superseded, so they skip the join.
            is_last_layer = col("part") == max(layers)
            older = lookup_join(
                df.filter(~is_last_layer), latest_layer_by_key, self.keys
            )
            current = older.filter("part = coalesce(newest_part, part)").drop(
                "newest_part"
            )
            df = current.unionByName(df.filter(is_last_layer))
        return df.select(self._table.schema.names)


def _parse_layer_number(layer: str) -> int:
    return int(layer.removesuffix(FULL_LAYER_SUFFIX))


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the contents of table ``<folder>/<name>`` with ``df`` and read the result back."""
    return StoredTable(df.sparkSession, join_path(folder, name)).publish(df)
