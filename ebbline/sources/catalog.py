"""Definitions of the tables that batch jobs maintain in an output directory."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod

from ebbline.sources.store import StoredTable
from ebbline.sources.tables import OHLCV_SCHEMA

# Partition count for tables keyed by run. With one partition per run, the count would be unbounded.
RUN_BUCKETS = 16
DELIVERY_TYPE = "struct<received_at: timestamp_ntz, drop_id: bigint, line_no: int>"
_BAR_SCHEMA = (
    f"symbol string, trade_date date, bar_idx int, ts timestamp_ntz, {OHLCV_SCHEMA}"
)


def bar_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the canonical bar table. ``delivery`` records the source of a corrected bar.

    ``damaged_file`` flags bars from a day file that had some of its lines quarantined.
    """
    schema = (
        f"{_BAR_SCHEMA}, ms_of_day bigint, row_id bigint, origin string, delivery {DELIVERY_TYPE}, "
        "damaged_file boolean"
    )
    return StoredTable(spark, f"{out_dir}/bars", schema, sort_by=("symbol", "bar_idx"))


def quarantine_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table of unreadable day files and lines that do not match their file's header."""
    schema = (
        "symbol string, trade_date date, file_name string, line_no bigint, reason string, "
        "text string"
    )
    return StoredTable(
        spark, f"{out_dir}/set_aside", schema, sort_by=("symbol", "line_no")
    )


def indicator_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table of bars enriched with intraday indicators and the daily trend."""
    schema = (
        f"{_BAR_SCHEMA}, ret double, roll_mean double, roll_std double, z double, vol15 double, "
        "atr double, volatility double, daily_close double, daily_sma double"
    )
    return StoredTable(
        spark, f"{out_dir}/indicators", schema, sort_by=("symbol", "bar_idx")
    )


def trade_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the trade table, which has at most one row per symbol and day."""
    schema = (
        "symbol string, trade_date date, entry_idx int, entry_time timestamp_ntz, "
        "entry_price double, z_score double, shares bigint, exit_idx int, exit_time timestamp_ntz, "
        "exit_price double, exit_reason string, pnl double, pnl_pct double, pnl_net double"
    )
    return StoredTable(spark, f"{out_dir}/trades", schema, sort_by=("symbol",))


def ledger_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the backtest ledger, partitioned by year as it has one row per completed weekday."""
    schema = "trade_date date, trades bigint, pnl double, closing_cash double, year int"
    return StoredTable(
        spark, f"{out_dir}/ledger", schema, "year", sort_by=("trade_date",)
    )


def curve_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the minute equity curve table, partitioned by ``run_id % RUN_BUCKETS``.

    Each run is stored in a single partition, and partitions are sorted by run.
    """
    schema = "run_id bigint, ts timestamp_ntz, equity double, bucket int"
    return StoredTable(
        spark, f"{out_dir}/curves", schema, "bucket", sort_by=("run_id", "ts")
    )


def run_bucket() -> Column:
    """Return an expression that maps ``run_id`` to its partition bucket."""
    return pmod("run_id", lit(RUN_BUCKETS)).cast("int")
