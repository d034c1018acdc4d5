"""Spark session setup, shared directory resolution, and checkpoint and broadcast helpers."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

SHARED_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS_SETTING = "spark.ebbline.maxBroadcastRows"
# Lookup rows hold a key and a few numeric columns, so this limits a broadcast to about 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_BYTE_LIMIT = str(2**31 - 1)

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Local mode: use all cores on small inputs, and list directories without launching Spark tasks.
_LOCAL_DEFAULTS = {
    "spark.driver.memory": "6g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("ebbline").config(map=_SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_DEFAULTS if is_local(master) else {}
        )
    return builder.config(map=settings or {}).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ebbline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path under the shared directory."""
    return (
        str(out_dir)
        if out_dir
        else f"{shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def batches_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count alone. Use only for rows of bounded size.

    A byte limit makes Spark measure the batch after every row, which for narrow rows costs about as
    much as the transfer itself. The byte limit is kept if the user set it or there is no row limit.
    """
    if (
        spark.conf.get(_BATCH_BYTES_SETTING, None)
        or int(spark.conf.get(_BATCH_ROWS_SETTING)) <= 0
    ):
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, _NO_BYTE_LIMIT)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table's row count is within ``spark.ebbline.maxBroadcastRows``."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_within_limit(rows: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if its row count upper bound fits the limit.

    Larger tables use a regular shuffle join. Deciding before the join avoids the shuffle of the
    large side that adaptive query execution would start before it knows the lookup table's size.
    """
    return (
        broadcast(rows) if fits_broadcast(rows.sparkSession, row_count_bound) else rows
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, and add a broadcast hint if it is small."""
    checkpointed_df = materialize(rows)
    return broadcast_if_within_limit(checkpointed_df, checkpointed_df.count())


def ship_modules_with_tasks(*module_names: str) -> None:
    """Register modules to be pickled by value so executors do not need the library installed."""
    for name in (*module_names, "ebbline.settings"):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def is_local(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return master.partition("[")[0] == "local"
