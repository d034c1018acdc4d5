"""Replay recorded rows as a file stream to backfill a streaming job or test it on historical data."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ebbline.session import materialize
from ebbline.sources import files
from ebbline.sources.store import COMPACT_PARQUET

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame,
    root: str,
    order_by: Sequence[str],
    start_job: Callable[[DataFrame], StreamingQuery],
    takes_late_rows: bool = True,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay ``df`` through a job in about ``num_batches`` micro-batches and return the stream.

    Rows are range-partitioned on ``order_by`` and written to staging files, which are moved into the
    stream's source directory one batch at a time. Reusing ``root`` resumes the previous replay, then
    delivers any rows added since. Rows updated or deleted since then raise ``ValueError``.

    Args:
        start_job: Starts the job on a stream. The query must stop after processing all available data.
        takes_late_rows: If false, new rows must sort after all existing rows on the first column of
            ``order_by``; otherwise ``ValueError`` is raised.
    """
    spark = df.sparkSession
    source_dir = f"{root}/released"
    files.make_folder(spark, source_dir)
    manifests = files.list_names(spark, f"{root}/deliveries")
    delivery_names = [
        files.read_json(spark, f"{root}/deliveries/{manifest}")["name"]
        for manifest in manifests
    ]
    staging_dirs = [f"{root}/waiting/{name}" for name in delivery_names]

    new_df = df
    if staging_dirs:
        existing_df = spark.read.schema(df.schema).parquet(source_dir, *staging_dirs)
        new_df = _added_rows(df, existing_df, None if takes_late_rows else order_by[0])
    if not staging_dirs or not new_df.isEmpty():
        name, num_partitions = (
            uuid.uuid4().hex,
            num_batches * spark.sparkContext.defaultParallelism,
        )
        writer = new_df.repartitionByRange(num_partitions, *order_by).write.options(
            **COMPACT_PARQUET
        )
        writer.parquet(f"{root}/waiting/{name}")
        files.write_json(
            spark, f"{root}/deliveries/{len(staging_dirs):09d}.json", {"name": name}
        )
        staging_dirs.append(f"{root}/waiting/{name}")

    stream_df = spark.readStream.schema(df.schema).parquet(source_dir)
    pending_files = [
        (folder, name)
        for folder in staging_dirs
        for name in files.list_names(spark, folder)
    ]
    files_per_batch = max(1, math.ceil(len(pending_files) / num_batches))
    for offset in range(0, max(1, len(pending_files)), files_per_batch):
        for folder, name in pending_files[offset : offset + files_per_batch]:
            files.move(spark, f"{folder}/{name}", f"{source_dir}/{name}")
        start_job(stream_df).awaitTermination()
    return stream_df


def _added_rows(
    df: DataFrame, existing_df: DataFrame, increasing_col: str | None
) -> DataFrame:
    new_df = materialize(df.exceptAll(existing_df))
    if existing_df.count() + new_df.count() != df.count():
        raise ValueError(
            "rows that were replayed have changed or gone; replay into a new folder"
        )
    if (
        increasing_col
        and not new_df.filter(
            col(increasing_col) <= existing_df.select(F.max(increasing_col)).scalar()
        ).isEmpty()
    ):
        raise ValueError(
            f"added rows must have a later {increasing_col}; replay into a new folder"
        )
    return new_df
