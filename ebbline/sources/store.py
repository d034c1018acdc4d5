"""Partitioned Parquet tables with atomic updates that are safe to interrupt.

Overwriting partitions in place is not atomic, cannot empty a partition, and would delete files
still being read by the query that computes their replacement. So every update writes new files,
then commits a small JSON manifest listing the loads that make up the table::

    <root>/data/load=<id>/<partition>=<value>/part-*.parquet
    <root>/commits/<number>.json

An interrupted update is never visible. Nothing is deleted. Concurrent writers are not supported.

An append writes only its own rows. Once a partition has several loads of one generation, they are
compacted into one load of the next, so write amplification is only logarithmic.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from ebbline.sources import files

LOADS_PER_MERGE = 8
# Parquet v2 uses delta encoding, which suits increasing ids and timestamps.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class StoredTable:
    """A partitioned Parquet table stored under ``root``.

    Attributes:
        schema: The table schema as DDL, including the partition column.
        partition: The partition column, a date or integer with bounded cardinality.
        sort_by: Sort order within each file, so Parquet statistics prune on these columns too.
        resolve: For upsert tables, a function that reduces rows to one per key. It is applied on
            read and during compaction, so it must also accept its own output.
    """

    spark: SparkSession
    root: str
    schema: str
    partition: str = "trade_date"
    sort_by: Sequence[str] = ()
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._head()["number"] > 0

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later updates."""
        loads = self._head()["loads"]
        selected = (
            loads.keys() if partitions is None else {str(value) for value in partitions}
        )
        return self._scan({value: loads.get(value, []) for value in sorted(selected)})

    def progress(self) -> dict:
        """Return the job progress recorded in the latest commit."""
        return self._head()["progress"]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        values = (
            df.select(self.partition)
            .distinct()
            .select(col(self.partition).cast("string"))
        )
        return [value for (value,) in values.collect()]

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object],
        progress: dict | None = None,
        grouped: bool = False,
    ) -> None:
        """Atomically truncate the given partitions, add the rows and record ``progress``.

        Set ``grouped`` to skip the shuffle when each task already holds only a few partitions.
        """
        head = self._head()
        truncated = {str(value) for value in partitions}
        replaced = {
            value: loads for value, loads in head["loads"].items() if value in truncated
        }
        self._commit(
            head, replaced, df if grouped else self._grouped(df), 0, progress or {}
        )

    def append(
        self, df: DataFrame, progress: dict | None = None, grouped: bool = False
    ) -> None:
        """Atomically append the rows and record ``progress``, then compact any eligible loads."""
        df = df if grouped else self._grouped(df)
        head = self._commit(self._head(), {}, df, 0, progress or {})
        for generation in count():
            candidates = {
                value: [load for load in loads if _parse_generation(load) == generation]
                for value, loads in head["loads"].items()
            }
            to_compact = {
                value: loads
                for value, loads in candidates.items()
                if len(loads) >= LOADS_PER_MERGE
            }
            if not to_compact:
                return
            head = self._commit(
                head,
                to_compact,
                self._grouped(self._scan(to_compact)),
                generation + 1,
                {},
            )

    def merge(
        self, keys: DataFrame, df: DataFrame, progress: dict | None = None
    ) -> None:
        """Atomically replace the stored rows that match ``keys`` with ``df``.

        Supports inserts, updates and deletes. The key columns must include the partition column.
        """
        partitions = self.partitions_of(keys)
        unmatched_df = self.read(partitions).join(keys, keys.columns, "left_anti")
        self.replace(unmatched_df.unionByName(df), partitions, progress)

    def attach(self, df: DataFrame) -> str:
        """Write a metadata attachment and return its name. Record it in ``progress`` to commit."""
        name = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/attachments/{name}")
        return name

    def attachment(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the attachment that :meth:`attach` wrote under this name."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/attachments/{name}")

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders, safe to delete while no job is running."""
        loads = self._head()["loads"]
        data_dir = f"{self.root}/data"
        return [
            f"{data_dir}/{load}/{folder}"
            for load in files.list_names(self.spark, data_dir)
            for folder in files.list_names(self.spark, f"{data_dir}/{load}")
            if _parse_partition_value(load)
            not in loads.get(_parse_partition_value(folder), [])
        ]

    def _scan(self, loads: dict[str, list[str]]) -> DataFrame:
        folders = [
            f"{self.root}/data/load={load}/{self.partition}={value}"
            for value in loads
            for load in loads[value]
        ]
        schema = StructType.fromDDL(self.schema)
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", f"{self.root}/data")
        df = reader.parquet(*folders).select(*schema.names)
        return self.resolve(df).select(*schema.names) if self.resolve else df

    def _commit(
        self, head: dict, replaced: dict, df: DataFrame, generation: int, progress: dict
    ) -> dict:
        """Write the rows as a new load, and commit it in place of the ``replaced`` loads."""
        new_load = f"l{uuid.uuid4().hex}-{generation}"
        folder = f"{self.root}/data/load={new_load}"
        (
            self._typed(df)
            .sortWithinPartitions(self.partition, *self.sort_by)
            .write.partitionBy(self.partition)
            .options(**COMPACT_PARQUET)
            .parquet(folder)
        )
        loads = {
            value: retained
            for value, existing in head["loads"].items()
            if (
                retained := [
                    load for load in existing if load not in replaced.get(value, [])
                ]
            )
        }
        for name in files.list_names(self.spark, folder):
            loads.setdefault(_parse_partition_value(name), []).append(new_load)
        number = head["number"] + 1
        commit = {
            "number": number,
            "progress": head["progress"] | progress,
            "loads": loads,
        }
        files.write_json(self.spark, self._commit_file(number), commit)
        return commit

    def _grouped(self, df: DataFrame) -> DataFrame:
        return self._typed(df).hint("rebalance", self.partition)

    def _typed(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*[col(field.name).cast(field.dataType) for field in fields])

    def _commit_file(self, number: int) -> str:
        return f"{self.root}/commits/{number:012d}.json"

    def _head(self) -> dict:
        """Find the latest commit by exponential search, relying on consecutive commit numbers."""
        number, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._commit_file(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        if number == 0:
            return {"number": 0, "progress": {}, "loads": {}}
        return files.read_json(self.spark, self._commit_file(number))


def keep_latest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Build a ``resolve`` function that deduplicates by key, keeping the highest ``batch``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *[max_by(name, "batch").alias(name) for name in value_cols]
        )

    return deduplicate


def _parse_generation(load: str) -> int:
    return int(load.partition("-")[2] or 0)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]
