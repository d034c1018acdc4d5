"""Start checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbline.session import is_local

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
# A query copies the session config on startup, so serialize starts to keep their overrides isolated.
_START_LOCK = threading.Lock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    root: str,
    trigger: dict,
    timers: bool = False,
) -> StreamingQuery:
    """Start a query with its checkpoint under ``root``. The trigger defaults to ``availableNow``.

    Adaptive query execution does not coalesce the partitions of a stateful query, and every partition
    commits in every micro-batch. In local mode, shuffle partitions are therefore capped at the core
    count. No-data micro-batches run on watermark advances only if ``timers`` is true.
    """
    with _START_LOCK:
        sc = spark.sparkContext
        original_conf = {
            name: spark.conf.get(name)
            for name in (_SHUFFLE_PARTITIONS_SETTING, _NO_DATA_BATCHES_SETTING)
        }
        spark.conf.set(_NO_DATA_BATCHES_SETTING, timers)
        if is_local(sc.master):
            num_partitions = min(
                int(original_conf[_SHUFFLE_PARTITIONS_SETTING]), sc.defaultParallelism
            )
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, num_partitions)
        try:
            writer = writer.option("checkpointLocation", f"{root}/checkpoint")
            return writer.trigger(**(trigger or {"availableNow": True})).start()
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)
