"""One-off exports. Each needs a new folder; an existing one raises an error and is left intact."""

from __future__ import annotations

from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from ebbline.operators.scans import BlockedSeries
from ebbline.session import ship_modules_with_tasks
from ebbline.sources import catalog, files
from ebbline.sources.folder import resolve_filesystem

ship_modules_with_tasks(__name__)

EQUITY_FILE_SCHEMA = "ts timestamp_ntz, equity double"

# RFC 4180 quoting with whitespace preserved, so that every value round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# The latest export to each folder, per Spark session.
_OWN_EXPORTS: WeakKeyDictionary[SparkSession, dict[str, files.OwnedFolder]] = (
    WeakKeyDictionary()
)


def save_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write the rows as Parquet and read them back."""
    writer = _grouped(rows, partition_by).write.partitionBy(*partition_by)
    writer.parquet(folder, compression="zstd")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def save_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as CSV with a header and read them back with the same schema."""
    rows.write.options(timestampNTZFormat=_CSV_TIME_FORMAT, **_CSV_DIALECT).csv(folder)
    return read_csv(rows.sparkSession, folder, rows.schema)


def save_csv_by_run(
    rows: DataFrame, folder: str, sort_by: str, multiline: bool
) -> DataFrame:
    """Write the rows as CSV, partitioned by ``bucket`` and sorted by run, and read them back.

    A run's bucket is ``run_id % RUN_BUCKETS``. Set ``multiline`` if any value contains line breaks;
    this prevents Spark from splitting the files on read.
    """
    bucketed = _grouped(rows.withColumn("bucket", catalog.run_bucket()), ("bucket",))
    writer = bucketed.sortWithinPartitions(
        "bucket", "run_id", sort_by
    ).write.partitionBy("bucket")
    writer.options(timestampNTZFormat=_CSV_TIME_FORMAT, **_CSV_DIALECT).csv(folder)
    return read_csv(rows.sparkSession, folder, rows.schema, multiline).select(
        *rows.columns
    )


def save_pages(pages: DataFrame, folder: str) -> None:
    """Write each row's ``page`` to ``<run_id>.html``. Task retries are idempotent."""
    files.make_folder(pages.sparkSession, folder)
    root = files.qualify_path(pages.sparkSession, folder).removeprefix("file:")

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, base_path = resolve_filesystem(root)
        for row in rows:
            with filesystem.open_output_stream(
                f"{base_path}/{row.run_id}.html"
            ) as file:
                file.write(row.page.encode())

    pages.select("run_id", "page").foreachPartition(write_partition)


def export_bars(bars: DataFrame, folder: str, grouped: bool = False) -> DataFrame:
    """Publish the bars to the folder as a plain Parquet dataset and read them back.

    The layout is ``export=<id>/day=<date>``. This session's previous export to the folder is
    deleted once the new one is complete. Any other content is not owned by this run and raises an
    error. Bars already ``grouped`` by day, such as a store's, are written without a shuffle.
    """
    spark = bars.sparkSession
    folder = files.qualify_path(spark, folder)
    exports = _OWN_EXPORTS.setdefault(spark, {})
    if folder not in exports:
        files.require_unused_paths(spark, folder)
    export = files.OwnedFolder(spark, folder, "export=e")
    by_day = _grouped(
        bars.withColumn("day", col("trade_date")), () if grouped else ("day",)
    )
    sorted_bars = by_day.sortWithinPartitions("day", "symbol", "bar_idx")
    sorted_bars.write.partitionBy("day").parquet(export.draft, compression="zstd")
    if folder in exports:
        exports[folder].remove()
    export.reveal()
    exports[folder] = export
    return spark.read.schema(bars.schema).parquet(folder).select(*bars.columns)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True
) -> DataFrame:
    """Read CSV with a header, mapping columns to the schema by position."""
    return (
        spark.read.schema(schema).options(multiLine=multiline, **_CSV_DIALECT).csv(path)
    )


def read_equity_export(spark: SparkSession, path: str, run_id: int = 0) -> DataFrame:
    """Read one run's exported (timestamp, equity) CSV into the ``equity_curves`` schema.

    Every line is kept, and unparseable values become null. Lines are numbered in order of file
    name, if there are several files, then by position within the file.
    """
    lines = read_csv(spark, path, EQUITY_FILE_SCHEMA).withColumns(
        {
            "run_id": lit(run_id).cast("bigint"),
            "file": col("_metadata.file_path"),
            "place": monotonically_increasing_id(),
            "lines": lit(1),
        }
    )
    series = BlockedSeries(["run_id"], ["file", "place"])
    numbered = series.with_total(series.with_even_blocks(lines), "lines", "line_no")
    return numbered.select("run_id", "line_no", "ts", "equity")


def _grouped(rows: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits large partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows
