"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from panelcast.sources import files
from panelcast.sources.versions import (
    find_latest_version,
    new_version,
    list_version_numbers,
    version_path,
)

_PARTITION = "part"
_WHOLE = "0"

# A partition is compacted when it would exceed this many layers (versions that hold its rows).
MOST_LAYERS = 16

# Maps each partition to the versions that hold its rows.
_PartitionVersions = Mapping[str, list[int]]


class StoredTable:
    """A versioned Parquet table whose properties are committed atomically with its rows.

    ``partition_by`` is a low-cardinality SQL expression whose values are integers or plain words.
    Each version stores only the rows it wrote; its manifest maps each partition to the versions
    that hold its data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: str = _WHOLE
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.partition_by = partition_by
        self._version = find_latest_version(spark, folder)
        self._own_folders: dict[int, files.NewFolder] = {}

    @property
    def exists(self) -> bool:
        return self._version is not None

    @property
    def properties(self) -> dict[str, Any]:
        return self._manifest["properties"] if self.exists else {}

    def read(
        self,
        partitions: Iterable[int | str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions or columns."""
        selected = self._homes if partitions is None else set(map(str, partitions))
        return self._scan(
            {partition: self._homes.get(partition, []) for partition in selected},
            columns,
        )

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the current version."""
        latest = self._version.number
        return self._scan(
            {
                partition: [latest]
                for partition, versions in self._homes.items()
                if latest in versions
            }
        )

    def replace(self, df: DataFrame, **properties: Any) -> Self:
        """Overwrite the table's rows and properties."""
        return self._write(df, properties, {})

    def append(self, df: DataFrame, **properties: Any) -> Self:
        """Append the rows as a new layer.

        Any compaction runs first, so that the appended rows remain the last write.
        """
        self._fold_beyond(MOST_LAYERS - 1)
        return self._write(df, self.properties | properties, self._homes)

    def compact(self) -> Self:
        """Compact every partition into a single layer."""
        return self._fold(
            {
                partition: versions
                for partition, versions in self._homes.items()
                if len(versions) > 1
            }
        )

    def superseded(self) -> list[str]:
        """Return the paths of the versions that the table no longer references."""
        return [version_path(self.folder, number) for number in self._unused()]

    def clear_superseded(self) -> None:
        """Delete superseded versions this instance wrote, invalidating DataFrames that use them."""
        for number in self._own_folders.keys() & self._unused():
            self._own_folders.pop(number).remove()

    def partitions_of(self, df: DataFrame) -> set[int | str]:
        """Return the distinct partition values of ``df``."""
        return {
            partition
            for (partition,) in df.selectExpr(self.partition_by).distinct().collect()
        }

    @property
    def _manifest(self) -> dict[str, Any]:
        if self._version is None:
            raise FileNotFoundError(f"{self.folder} holds no complete table")
        return self._version.manifest

    @property
    def _homes(self) -> _PartitionVersions:
        return self._manifest["partitions"] if self.exists else {}

    def _unused(self) -> list[int]:
        referenced = {
            number for versions in self._homes.values() for number in versions
        }
        latest = self._version.number if self.exists else 0
        return [
            n
            for n in list_version_numbers(self.spark, self.folder)
            if n < latest and n not in referenced
        ]

    def _path(self, number: int, partition: str) -> str:
        return f"{version_path(self.folder, number)}/{_PARTITION}={partition}"

    def _scan(
        self,
        partition_versions: _PartitionVersions,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schema"])
        if columns is not None:
            schema = StructType([schema[name] for name in columns])
        paths = [
            self._path(n, partition)
            for partition, versions in sorted(partition_versions.items())
            for n in versions
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _fold_beyond(self, max_layers: int) -> Self:
        to_compact = [
            partition
            for partition, versions in self._homes.items()
            if len(versions) > max_layers
        ]
        return self._fold(
            {partition: self._light_layers(partition) for partition in to_compact}
        )

    def _light_layers(self, partition: str) -> list[int]:
        """Select the newest layers to compact, stopping at one larger than all of them combined.

        This limits write amplification: a row is rewritten only when its layer at least doubles
        in size.
        """
        layers = self._homes[partition]
        sizes = [
            files.size(self.spark, self._path(number, partition)) for number in layers
        ]
        start_indexes = (
            i for i in range(len(layers)) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return layers[next(start_indexes, len(layers) - 2) :]

    def _fold(self, layers: _PartitionVersions) -> Self:
        if not layers:
            return self
        retained_versions = {
            partition: [
                number for number in versions if number not in layers.get(partition, [])
            ]
            for partition, versions in self._homes.items()
        }
        rebalanced_df = self._marked(self._scan(layers)).hint("rebalance", _PARTITION)
        return self._write(
            rebalanced_df.drop(_PARTITION), self.properties, retained_versions
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PARTITION, expr(self.partition_by))

    def _write(
        self, df: DataFrame, properties: dict[str, Any], kept: _PartitionVersions
    ) -> Self:
        with new_version(self.spark, self.folder) as version:
            self._own_folders[version.number] = files.NewFolder(
                self.spark, version.path
            )
            self._marked(df).write.partitionBy(_PARTITION).parquet(
                version.path, mode="append"
            )
            written = [
                name.removeprefix(f"{_PARTITION}=")
                for name in files.list_names(self.spark, version.path)
                if name.startswith(f"{_PARTITION}=")
            ]
            partition_versions = dict(kept)
            partition_versions |= {
                partition: [*partition_versions.get(partition, []), version.number]
                for partition in written
            }
            version.manifest.update(
                properties=properties,
                partitions=partition_versions,
                schema=df.schema.jsonValue(),
            )
        self._version = version
        return self


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changes.

    ``resolve`` reduces rows to one per key, and must give the same result whether applied in one
    pass or incrementally. Reads apply it to partitions that have more than one layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        resolve: Callable[[DataFrame], DataFrame],
        partition_by: str = _WHOLE,
    ) -> None:
        super().__init__(spark, folder, partition_by)
        self.resolve = resolve

    def merge(self, changes_df: DataFrame, **properties: Any) -> Self:
        """Upsert the changes by writing them as a new layer."""
        self._write(self.resolve(changes_df), self.properties | properties, self._homes)
        return self._fold_beyond(MOST_LAYERS)

    def _scan(
        self,
        partition_versions: _PartitionVersions,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        multi_layer = {
            partition: versions
            for partition, versions in partition_versions.items()
            if len(versions) > 1
        }
        df = super()._scan(
            {
                partition: partition_versions[partition]
                for partition in partition_versions.keys() - multi_layer.keys()
            }
        )
        if multi_layer:
            df = df.unionByName(self.resolve(super()._scan(multi_layer)))
        return df.select(*columns or df.columns)
