"""Read a folder tree of vendor day files: ``<root>/<symbol>/<name containing yyyyMMdd>``.

The files differ in format and schema, and any of them may be corrupt. Spark's file sources assume
one schema, list the tree in one process, and skip corrupt files without reporting which. Instead,
tasks list the symbol folders, Spark selects files by name, and tasks decode only the selected
files, each independently, into one declared schema.

``root`` is a path that all executors share or a URI that ``pyarrow.fs`` supports.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from ebbline.operators.daily import daily_bars
from ebbline.operators.sessions import SESSION_KEY
from ebbline.session import materialize, ship_modules_with_tasks
from ebbline.settings import FULL_YEAR, Period
from ebbline.sources import day_files
from ebbline.sources.formats import decode_file
from ebbline.sources.tables import OHLCV_SCHEMA

ship_modules_with_tasks(__name__)

FILES_PER_TASK = 2_000
LINES_PER_BATCH = 10_000
_LINE_SCHEMA = (
    "symbol string, trade_date date, damaged_file boolean, row_id bigint, reason string, "
    f"text string, date string, ms_of_day double, timestamp string, {OHLCV_SCHEMA}"
)


class FolderTree:
    """Reads the selected (``chosen``) file for each symbol in the universe and each weekday.

    An unreadable file yields no data, with no fallback to another file. An integer ``timestamp``
    column is read as Unix epoch time in ``epoch_unit``: s, ms, us or ns.
    """

    def __init__(
        self,
        universe: DataFrame,
        root: str,
        period: Period = FULL_YEAR,
        epoch_unit: str = "ms",
    ) -> None:
        self._root = root if ":/" in root else os.path.abspath(root)
        self._epoch_unit = epoch_unit
        self._slots = universe.sparkSession.sparkContext.defaultParallelism
        listing = (
            universe.select("symbol")
            .repartition(self._slots, "symbol")
            .mapInArrow(
                partial(_list_folders, self._root), "symbol string, file_name string"
            )
        )
        self.chosen = materialize(day_files.choose_files(listing, universe, period))

    def bars(self) -> DataFrame:
        """Return the canonical bars, with ``damaged_file`` set if their file has rejected lines."""
        lines = self._lines(self.chosen).filter(col("reason").isNull())
        bars = day_files.to_bars(day_files.with_day_text(lines))
        return bars.select(*day_files.BAR_COLUMNS, "damaged_file")

    def set_aside(self, bars: DataFrame) -> DataFrame:
        """Return the unreadable files and lines with extra fields, each with its ``reason``.

        ``bars`` is the stored result of :meth:`bars`. Only files that produced no bars or are
        flagged as damaged are read again.
        """
        valid_sessions = (
            bars.filter(~col("damaged_file")).select(*SESSION_KEY).distinct()
        )
        suspect_files = materialize(
            self.chosen.join(valid_sessions, SESSION_KEY, "left_anti")
        )
        line_no = when(col("text").isNotNull(), col("row_id") + 2).alias("line_no")
        return (
            self._lines(suspect_files)
            .filter(col("reason").isNotNull())
            .join(suspect_files, SESSION_KEY)
            .select(*SESSION_KEY, "file_name", line_no, "reason", "text")
        )

    def report(self, bars: DataFrame, quarantined: DataFrame) -> DataFrame:
        """Return each selected file's ``status`` (loaded, empty or unreadable) and bar metrics."""
        unreadable = quarantined.filter(col("line_no").isNull()).select(
            *SESSION_KEY, "reason"
        )
        status = (
            when(col("reason").isNotNull(), "unreadable")
            .when(col("bars").isNull(), "empty")
            .otherwise("loaded")
        )
        metric_columns = ("bars", "first_ts", "last_ts", "last_close", "total_volume")
        return (
            self.chosen.join(daily_bars(bars), SESSION_KEY, "left")
            .join(unreadable, SESSION_KEY, "left")
            .withColumns({"status": status, "bars": zeroifnull("bars")})
            .withColumnRenamed("daily_close", "last_close")
            .select(*SESSION_KEY, "file_name", "status", *metric_columns)
        )

    def _lines(self, files: DataFrame) -> DataFrame:
        tasks_per_slot = max(1, files.count() // (FILES_PER_TASK * self._slots))
        return (
            files.repartition(tasks_per_slot * self._slots, *SESSION_KEY)
            .mapInArrow(
                partial(_read_files, self._root, self._epoch_unit), _LINE_SCHEMA
            )
            .withColumn("ms_of_day", col("ms_of_day").try_cast("bigint"))
            .withColumnsRenamed({"date": "bar_date", "timestamp": "ts_text"})
        )


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for ``root``, accepting Hadoop's ``s3a://`` scheme."""
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        for symbol in batch["symbol"].to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{base}/{symbol}", allow_not_found=True)
            )
            paths = [
                entry.path.rsplit("/", 2)[1:] for entry in entries if entry.is_file
            ]
            if paths:
                yield pa.record_batch(list(zip(*paths)), names=["symbol", "file_name"])


def _read_files(
    root: str, epoch_unit: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the files' lines, combining many files per batch to amortize per-batch overhead."""
    buffer, row_count = [], 0
    for lines in _read_each_file(root, epoch_unit, batches):
        buffer.append(lines)
        row_count += len(lines)
        if row_count >= LINES_PER_BATCH:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, row_count = [], 0
    if row_count:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _read_each_file(
    root: str, epoch_unit: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch of lines per file.

    A failure to fetch a file does not mean it is corrupt. It fails the task, which Spark retries.
    """
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        for index, file in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(
                f"{base}/{file['symbol']}/{file['file_name']}"
            ) as source:
                columns = decode_file(file["file_name"], source.read(), epoch_unit)
            row_count = len(columns["reason"])
            keys = {
                name: pa.repeat(batch[name][index], row_count) for name in SESSION_KEY
            }
            is_damaged = np.full(row_count, columns["reason"].null_count < row_count)
            metadata = {"damaged_file": is_damaged, "row_id": np.arange(row_count)}
            yield pa.record_batch(keys | metadata | columns)
