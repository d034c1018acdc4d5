"""Read the input tables of a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")
OHLCV_SCHEMA = ", ".join(f"{name} double" for name in OHLCV)

SCHEMAS = {
    "minute_bars": (
        "row_id bigint, symbol string, file_name string, bar_date string, ms_of_day bigint, "
        f"ts_text string, {OHLCV_SCHEMA}"
    ),
    "bar_drops": "drop_id bigint, path string, received_at timestamp_ntz, content string",
    "ticks": (
        "tick_id bigint, symbol string, ts timestamp_ntz, price double, quantity bigint, "
        "received_at timestamp_ntz"
    ),
    "trade_log": (
        "trade_id bigint, run_id bigint, symbol string, entry_time timestamp_ntz, "
        "exit_time timestamp_ntz, entry_price double, exit_price double, shares bigint, "
        "z_score double"
    ),
    "run_snapshots": "run_id bigint, seq bigint, ts timestamp_ntz, equity double",
    "equity_curves": "run_id bigint, line_no bigint, ts timestamp_ntz, equity double",
    "universe": "symbol string, list_pos bigint",
    "run_configs": "config_id bigint, config_json string",
    "benchmark_prices": "trade_date date, close double, fetched_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
