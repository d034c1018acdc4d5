"""Jobs that analyze the archived trade logs of previous runs.

Where a job accepts ``period`` and ``universe``, they filter the bars joined to the trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.operators import (
    allocation,
    charts,
    daily,
    equity,
    execution,
    positions,
    risk_parity,
    trade_logs,
)
from ebbline.session import materialize, output_dir
from ebbline.settings import FULL_YEAR, Period
from ebbline.sources import files
from ebbline.sources.bars import load_bars
from ebbline.sources.exports import save_csv_by_run, save_table
from ebbline.sources.tables import read_table

__all__ = [
    "trade_report_export",
    "archived_run_report",
    "trade_log_audit",
    "trade_costs",
    "trade_stats",
    "symbol_attribution",
    "pnl_histogram",
    "chart_frames",
    "trade_charts",
    "first_trades",
    "cash_ledger",
    "concurrent_positions",
    "exposure_marks",
    "execution_benchmarks",
    "participation_fills",
    "spread_costs",
    "tick_fill_slippage",
    "rolling_sharpe_allocation",
    "drawdown_adjusted_allocation",
    "risk_budget_weights",
]

_PNL_INPUT_COLUMNS = ("entry_price", "exit_price", "shares")


def trade_report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Export each run's trades as a CSV report with stop loss, target price and daily trend.

    Files are sorted by run, and each run is written to partition ``bucket=<run_id modulo 16>``.
    """
    output_path = f"{output_dir(spark, out_dir, 'trade-reports')}/trade_reports"
    files.require_unused_paths(spark, output_path)
    trend = daily.with_trend(
        daily.session_closes(load_bars(spark, data_dir, period, universe))
    )
    trades = load_trades(
        spark, data_dir, "symbol", "entry_time", "z_score", *_PNL_INPUT_COLUMNS
    )
    has_line_breaks = not trades.filter(col("symbol").rlike(r"[\r\n]")).isEmpty()
    report = trade_logs.trade_report(trades, trend)
    return save_csv_by_run(report, output_path, "trade_id", has_line_breaks).fillna(
        "", "Ticker"
    )


def archived_run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Rebuild each run's equity curve from trades and bars, and report trade and equity metrics.

    Writes ``summary``, ``trades`` and ``history``, which share the join key ``run_id``. Trades that
    cannot be valued are quarantined in ``set_aside`` with the rejection reason.
    """
    report_dir = f"{output_dir(spark, out_dir, 'archive')}/run_reports"
    files.require_unused_paths(spark, report_dir)
    trade_log = load_trades(
        spark, data_dir, "symbol", "entry_time", "exit_time", *_PNL_INPUT_COLUMNS
    )
    trade_log = materialize(trade_logs.with_invalid_reason(trade_log))
    save_table(trade_log.filter("reason IS NOT NULL"), f"{report_dir}/set_aside")
    valid_trades = save_table(
        trade_log.filter("reason IS NULL").drop("reason"), f"{report_dir}/trades"
    )
    history = positions.rebuild_equity_history(
        valid_trades, load_bars(spark, data_dir, period, universe)
    )
    history = save_table(history, f"{report_dir}/history")
    performance = equity.compute_performance(
        equity.flat_spans(history, one_per_minute=True)
    )
    metric_columns = (
        "minutes",
        "total_return",
        "annualized_return",
        "max_drawdown",
        "sharpe",
    )
    performance = performance.select("run_id", "final_capital", *metric_columns)
    return save_table(
        trade_logs.summarize_valid_trades(trade_log).join(performance, "run_id"),
        f"{report_dir}/summary",
    )


def trade_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trades for invalid prices, overnight positions and repeated same-day entries."""
    return trade_logs.find_rule_violations(read_table(spark, data_dir, "trade_log"))


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's gross PnL and its net PnL under both cost models."""
    return trade_logs.trade_costs(load_trades(spark, data_dir, *_PNL_INPUT_COLUMNS))


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's trades: win rate, average win and loss, profit factor and skew."""
    return trade_logs.trade_statistics(
        load_trades(spark, data_dir, *_PNL_INPUT_COLUMNS)
    )


def symbol_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count and PnL by run and symbol."""
    return trade_logs.symbol_attribution(
        load_trades(spark, data_dir, "symbol", *_PNL_INPUT_COLUMNS)
    )


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's 50-bin histogram of trade PnL for each run."""
    return trade_logs.pnl_histogram(load_trades(spark, data_dir, *_PNL_INPUT_COLUMNS))


def chart_frames(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
    symbols: int | None = trade_logs.MAX_CHARTED_SYMBOLS,
) -> DataFrame:
    """Build chart data (closes, entries and exits) for each run's first 32 symbols by default."""
    closes = daily.session_closes(load_bars(spark, data_dir, period, universe))
    trades = load_trades(
        spark, data_dir, "symbol", "entry_time", "exit_time", *_PNL_INPUT_COLUMNS
    )
    return trade_logs.chart_frames(trades, closes, symbols)


def trade_charts(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Render an SVG chart with entry and exit markers for each run and traded symbol."""
    return charts.trade_charts(
        chart_frames(spark, data_dir, period, universe, symbols=None)
    )


def first_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 40 trades of each run for the report's table page."""
    trades = load_trades(spark, data_dir, "symbol", "entry_time", *_PNL_INPUT_COLUMNS)
    return trade_logs.with_exit_levels(trade_logs.first_trades(trades)).select(
        "run_id",
        "place",
        "trade_id",
        "symbol",
        "entry_time",
        "entry_price",
        "stop_loss",
        "target_price",
        "pnl",
    )


def cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each run's cash balance from its buys and sells, including trading costs."""
    return positions.cash_ledger(
        load_trades(spark, data_dir, "entry_time", "exit_time", *_PNL_INPUT_COLUMNS)
    )


def concurrent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's concurrent positions and flag position limit breaches."""
    return positions.concurrent_positions(
        load_trades(spark, data_dir, "entry_time", "exit_time")
    )


def exposure_marks(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Mark positions to market every minute and report each day's peak exposure and worst loss."""
    columns = "symbol", "entry_time", "exit_time", "entry_price", "shares"
    trades = load_trades(spark, data_dir, *columns)
    return positions.exposure_marks(
        trades, load_bars(spark, data_dir, period, universe)
    )


def execution_benchmarks(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compare each entry price with the TWAP and VWAP over the next 30 minutes."""
    trades = load_trades(spark, data_dir, "symbol", "entry_time", "entry_price")
    return execution.price_benchmarks(
        trades, load_bars(spark, data_dir, period, universe)
    )


def participation_fills(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Estimate how much of each buy order would fill in 30 minutes at a 10% participation rate."""
    trades = load_trades(spark, data_dir, "symbol", "entry_time", "shares")
    return execution.participation_fills(
        trades, load_bars(spark, data_dir, period, universe)
    )


def spread_costs(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compare each trade's slippage at the day's estimated spread with the flat-rate assumption."""
    trades = load_trades(spark, data_dir, "symbol", "entry_time", *_PNL_INPUT_COLUMNS)
    bars = load_bars(spark, data_dir, period, universe)
    return execution.spread_costs(trades, execution.session_spreads(bars))


def tick_fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the slippage assumption by matching each entry to the next tick."""
    trades = load_trades(
        spark, data_dir, "symbol", "entry_time", "entry_price", "shares"
    )
    return execution.next_print_slippage(trades, read_table(spark, data_dir, "ticks"))


def rolling_sharpe_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each run's capital across symbols in proportion to their rolling Sharpe ratio."""
    return allocation.sharpe_weights(
        load_trades(spark, data_dir, "symbol", "entry_time", *_PNL_INPUT_COLUMNS)
    )


def drawdown_adjusted_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each run's capital across symbols by the ratio of recent PnL to maximum drawdown."""
    return allocation.drawdown_weights(
        load_trades(spark, data_dir, "symbol", "entry_time", *_PNL_INPUT_COLUMNS)
    )


def risk_budget_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk parity (equal risk contribution) weights for each run's symbols."""
    trades = load_trades(spark, data_dir, "symbol", "entry_time", *_PNL_INPUT_COLUMNS)
    return risk_parity.equal_risk_weights(trades)


def load_trades(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated archived trades with ``trade_id``, ``run_id`` and the given columns.

    Columns are selected first because deduplication compares entire rows, which prevents Catalyst
    from pruning them.
    """
    trade_log = read_table(spark, data_dir, "trade_log").select(
        "trade_id", "run_id", *columns
    )
    return trade_logs.clean_trades(trade_log)
