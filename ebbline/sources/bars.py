"""Load a data directory's symbol universe and canonical bars, and maintain its bar store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbline.operators.corrections import as_uncorrected
from ebbline.session import materialize
from ebbline.settings import FULL_YEAR, Period
from ebbline.sources import catalog, files
from ebbline.sources.day_files import BAR_COLUMNS, canonical_bars
from ebbline.sources.folder import FolderTree
from ebbline.sources.store import StoredTable
from ebbline.sources.tables import SCHEMAS, read_table

DAY_FILES = "day_files"
# Key of the progress metadata that maps each ingested date to the attachment listing its symbols.
_INGESTED_KEY = "ingested"


def load_bars(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Load a period's bars from the bar store, falling back to vendor files for missing data.

    The store is created by ingesting into the data directory. It lets jobs prune date partitions,
    pick up corrections, and skip file selection and timestamp parsing. Dates and symbols that were
    never ingested are read from the vendor files; an error is raised if the directory has none.
    """
    store = catalog.bar_table(spark, data_dir)
    universe_df = load_universe(spark, data_dir, universe)
    if not store.exists():
        return delivered_bars(spark, data_dir, period, universe_df)
    ingested = store.progress().get(_INGESTED_KEY, {})
    stored_bars = store.read(day for day in period.weekdays() if str(day) in ingested)
    fallback_dfs = [
        bars for *_, bars in _find_missing_bars(store, data_dir, period, universe_df)
    ]
    stored_bars = stored_bars.join(universe_df, "symbol", "left_semi").select(
        *BAR_COLUMNS
    )
    return reduce(DataFrame.union, fallback_dfs, stored_bars)


def store_bars(
    store: StoredTable, bars: DataFrame, period: Period, universe: DataFrame
) -> None:
    """Overwrite the period's date partitions with ``bars`` and record the symbols they cover.

    The bars are written without repartitioning, so they should already be grouped by date.
    """
    days = period.weekdays()
    attachment_name = store.attach(universe.select("symbol"))
    store.replace(
        _to_store_schema(bars),
        days,
        _build_ingest_progress(store, days, attachment_name),
        grouped=True,
    )


def backfill_store(
    store: StoredTable, data_dir: str, period: Period, universe: DataFrame
) -> None:
    """Ingest the requested dates and symbols missing from the store, preserving existing data."""
    for days, ingested_symbols, bars in _find_missing_bars(
        store, data_dir, period, universe, by_day=True
    ):
        symbols = universe.select("symbol")
        days_to_overwrite = days
        if ingested_symbols is not None:
            symbols = symbols.union(ingested_symbols).distinct()
            days_to_overwrite = []
        progress = _build_ingest_progress(store, days, store.attach(symbols))
        store.replace(_to_store_schema(bars), days_to_overwrite, progress, grouped=True)


def has_day_files_tree(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the data directory contains a ``day_files`` tree."""
    return files.exists(spark, f"{data_dir}/{DAY_FILES}")


def delivered_bars(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Load vendor bars from the ``day_files`` tree if it exists, otherwise from ``minute_bars``.

    If ``by_day`` is set, the bars are grouped by date for a partitioned write.
    """
    universe_df = load_universe(spark, data_dir, universe)
    if has_day_files_tree(spark, data_dir):
        tree = FolderTree(universe_df, f"{data_dir}/{DAY_FILES}", period)
        bars = materialize(tree.bars().select(*BAR_COLUMNS))
        return bars.hint("rebalance", "trade_date") if by_day else bars
    return canonical_bars(
        read_table(spark, data_dir, "minute_bars"), universe_df, period, by_day
    )


def load_universe(
    spark: SparkSession, data_dir: str, override: DataFrame | None = None
) -> DataFrame:
    """Return ``override`` if provided, otherwise load the universe from the data directory.

    Reads ``universe.txt`` (manually maintained, one symbol per line) if it exists, and falls back
    to the ``universe`` table.
    """
    if override is not None:
        return override
    if files.exists(spark, f"{data_dir}/universe.txt"):
        return create_universe(
            spark, files.read_text(spark, f"{data_dir}/universe.txt").split()
        )
    return read_table(spark, data_dir, "universe")


def create_universe(spark: SparkSession, symbols: Iterable[str]) -> DataFrame:
    """Create a universe of deduplicated symbols, prioritized in input order."""
    rows = [
        (symbol, priority) for priority, symbol in enumerate(dict.fromkeys(symbols))
    ]
    return spark.createDataFrame(rows, SCHEMAS["universe"])


def _find_missing_bars(
    store: StoredTable,
    data_dir: str,
    period: Period,
    universe: DataFrame,
    by_day: bool = False,
) -> Iterator[tuple[list[date], DataFrame | None, DataFrame]]:
    """Yield (dates, ingested symbols, missing bars) for each group of dates that lacks symbols."""
    spark = store.spark
    ingested = store.progress().get(_INGESTED_KEY, {})
    days_by_attachment = {}
    for day in period.weekdays():
        days_by_attachment.setdefault(ingested.get(str(day)), []).append(day)
    for attachment_name, days in days_by_attachment.items():
        ingested_symbols = (
            store.attachment(attachment_name, "symbol string")
            if attachment_name
            else None
        )
        missing_symbols = (
            universe.join(ingested_symbols, "symbol", "left_anti")
            if attachment_name
            else universe
        )
        if missing_symbols.isEmpty():
            continue
        if not {DAY_FILES, "minute_bars.parquet"} & set(
            files.list_names(spark, data_dir)
        ):
            raise FileNotFoundError(
                f"the bar store lacks symbols on {len(days)} days from {days[0]} to {days[-1]}, "
                f"and {data_dir} has no day files; ingest them, or narrow the dates or symbols"
            )
        bars = delivered_bars(
            spark, data_dir, Period(days[0], days[-1]), missing_symbols, by_day
        )
        yield days, ingested_symbols, bars.filter(col("trade_date").isin(days))


def _build_ingest_progress(
    store: StoredTable, days: list[date], attachment_name: str
) -> dict:
    return {
        _INGESTED_KEY: store.progress().get(_INGESTED_KEY, {})
        | dict.fromkeys(map(str, days), attachment_name)
    }


def _to_store_schema(bars: DataFrame) -> DataFrame:
    if "damaged_file" not in bars.columns:
        bars = bars.withColumn("damaged_file", lit(None))
    return as_uncorrected(bars)
