"""Portfolio-level backtest jobs, in which all symbols share one cash balance."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, max_by, min_by, when, year

from ebbline.operators import daily
from ebbline.operators.backtest import Backtest
from ebbline.operators.sessions import BAR_KEY
from ebbline.plans.market import liquid_symbols
from ebbline.session import materialize, output_dir
from ebbline.settings import (
    DEFAULT_STRATEGY,
    LOW_CASH_LEVELS,
    RUN_MODES,
    Period,
    Strategy,
    period_of,
)
from ebbline.sources import catalog, configs, files
from ebbline.sources.bars import load_bars, load_universe
from ebbline.sources.exports import save_csv, save_table
from ebbline.sources.tables import read_table

__all__ = [
    "backtest_run",
    "watchlist_backtest",
    "low_cash_warnings",
    "portfolio_snapshots",
    "backtest_diagnostics",
    "backtest_summary",
    "backtest_run_modes",
    "backtest_resume",
    "daily_admission",
    "compounded_equity",
    "scenario_sweep",
]

# Number of scenarios batched into a single pass over the bars.
SCENARIOS_PER_PASS = 64
# First checkpoint of an incremental backtest: just after the warm-up, to catch bad settings early.
DEFAULT_STOP = date(2024, 1, 9)

_PERFORMANCE = [
    "final_capital",
    "total_return",
    "annualized_return",
    "max_drawdown",
    "sharpe",
]
SUMMARY_COLUMNS = [
    "initial_capital",
    *_PERFORMANCE,
    "trades",
    "win_rate",
    "avg_win",
    "avg_loss",
]
_RUN_TABLE_NAMES = ("trade_log", "history", "diagnostics", "daily_trend")
_SNAPSHOT_COLUMNS = [
    "seq",
    "kind",
    "ts",
    "cash",
    "open_positions",
    "gross_exposure",
    "equity",
    "capacity",
]
_SWEEP_SCHEMA = (
    "config_id bigint, trade_date date, trades bigint, pnl_net double, equity double"
)

_log = logging.getLogger(__name__)


def backtest_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Run an end-to-end backtest with compounding, from raw daily files to the trade log.

    Also writes the portfolio history, the diagnostic counters and the daily trend. The date range
    is ``strategy.period``; ``universe`` defaults to the universe in ``data_dir``.
    """
    out_dir = output_dir(spark, out_dir, "backtest")
    files.require_unused_paths(
        spark, *[f"{out_dir}/{name}" for name in _RUN_TABLE_NAMES]
    )
    return save_run(load_backtest(spark, data_dir, strategy, universe), out_dir)


def watchlist_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Screen the universe for liquid symbols over the period, and backtest only that watchlist.

    Writes the watchlist in addition to the outputs of ``backtest_run``.
    """
    out_dir = output_dir(spark, out_dir, "backtest")
    files.require_unused_paths(
        spark, *[f"{out_dir}/{name}" for name in ("watchlist", *_RUN_TABLE_NAMES)]
    )
    liquid_universe = liquid_symbols(
        spark, data_dir, period=strategy.period, universe=universe
    )
    watchlist = save_table(liquid_universe, f"{out_dir}/watchlist").select(
        "symbol", "list_pos"
    )
    return backtest_run(spark, data_dir, out_dir, strategy, watchlist)


def low_cash_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
    levels: Sequence[float] = LOW_CASH_LEVELS,
) -> DataFrame:
    """Flag steps that leave cash below a threshold, and return daily minimums and warning counts.

    The default ``levels`` are 1% and 10% of capital. Writes each warning with its level, date,
    step and cash balance. Warnings do not affect trading.
    """
    output_path = f"{output_dir(spark, out_dir, 'backtest')}/cash_warnings"
    files.require_unused_paths(spark, output_path)
    checks = load_backtest(spark, data_dir, strategy, universe).cash_checks(levels)
    if warning_count := save_table(
        checks.filter("warns").drop("run_id", "warns"), output_path
    ).count():
        _log.warning(
            "cash ran low; see the %d warnings in %s", warning_count, output_path
        )
    warning_step = when(col("warns"), col("bar_idx"))
    return checks.groupBy("level", "trade_date").agg(
        F.min("cash").alias("least_cash"),
        count(warning_step).alias("warnings"),
        F.min(warning_step).alias("first_step"),
        min_by("ts", warning_step).alias("first_ts"),
    )


def portfolio_snapshots(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Mark the portfolio to market after every step: cash, positions, exposure and equity."""
    return load_backtest(spark, data_dir, strategy, universe).snapshots.select(
        *_SNAPSHOT_COLUMNS
    )


def backtest_diagnostics(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Count the backtest's entries, exits, entry filter failures and rejections by reason."""
    return load_backtest(spark, data_dir, strategy, universe).diagnostics()


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Return summary metrics: capital, return, drawdown, Sharpe ratio and trade statistics."""
    return (
        load_backtest(spark, data_dir, strategy, universe)
        .summary()
        .select(*SUMMARY_COLUMNS)
    )


def backtest_run_modes(
    spark: SparkSession,
    data_dir: str,
    run_modes: str | Sequence[str] | Mapping[str, Period] = tuple(RUN_MODES),
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compare backtests across named date presets. Unknown names fall back to the full year.

    Pass a mapping of names to periods to use custom date ranges in any year.
    """
    names = [run_modes] if isinstance(run_modes, str) else list(run_modes)
    periods = list(
        run_modes.values() if isinstance(run_modes, Mapping) else map(period_of, names)
    )
    backtest = Backtest(
        load_bars(spark, data_dir, Period.covering(periods), universe),
        load_universe(spark, data_dir, universe),
        {run_id: strategy.over(period) for run_id, period in enumerate(periods)},
    )
    run_mode = get(lit(names), col("run_id").cast("int")).alias("run_mode")
    return (
        backtest.summary()
        .join(backtest.runs, "run_id")
        .select(run_mode, "start_date", "end_date", "trades", *_PERFORMANCE)
    )


def backtest_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    stops: Sequence[date] = (DEFAULT_STOP,),
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest incrementally, checkpointing at each stop date, and return the daily ledger.

    Resumes from the saved state if ``out_dir`` already contains one.
    """
    out_dir = output_dir(spark, out_dir, "backtest")
    for stop_date in (*stops, strategy.period.end):
        run_incremental_backtest(
            spark, data_dir, out_dir, stop_date, strategy, universe
        )
    return catalog.ledger_table(spark, out_dir).read().drop("year")


def daily_admission(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Accept or reject each signal for a cash-constrained portfolio whose capital resets daily."""
    backtest = load_backtest(spark, data_dir, strategy, universe, compounding=False)
    attempts = backtest.accounts.attempts()
    return attempts.select(*BAR_KEY, "shares", "cost", "cash_before", "outcome")


def compounded_equity(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compound the returns of independent, cash-constrained days into an equity curve."""
    daily_results = load_backtest(
        spark, data_dir, strategy, universe, compounding=False
    ).days
    return daily_results.select(
        "trade_date", "trades", "pnl_net", "day_return", "equity"
    )


def scenario_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period | None = None,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest all saved scenarios, each with its own dates, windows, filters, costs and limits.

    Days are simulated independently and then compounded. Writes each scenario's trades. Invalid
    scenarios are skipped and written to CSV with their validation error. If given, ``period``
    overrides every scenario's date range.
    """
    out_dir = output_dir(spark, out_dir, "scenarios")
    files.require_unused_paths(
        spark, f"{out_dir}/invalid_scenarios", f"{out_dir}/trade_log"
    )
    resolved_configs = materialize(
        configs.resolve_configs(read_table(spark, data_dir, "run_configs"))
    )
    invalid_configs = resolved_configs.filter(~col("valid")).select(
        "config_id", "problem"
    )
    if skipped_count := save_csv(
        invalid_configs, f"{out_dir}/invalid_scenarios"
    ).count():
        _log.warning(
            "skipped %d invalid scenarios; see %s/invalid_scenarios",
            skipped_count,
            out_dir,
        )

    universe = load_universe(spark, data_dir, universe)
    results = []
    for batch in configs.strategy_batches(resolved_configs, SCENARIOS_PER_PASS):
        batch = {
            run_id: strategy.over(period or strategy.period)
            for run_id, strategy in batch.items()
        }
        batch_period = Period.covering([strategy.period for strategy in batch.values()])
        bars = load_bars(spark, data_dir, batch_period, universe)
        backtest = Backtest(bars, universe, batch, compounding=False)
        trade_log = backtest.trades.withColumnRenamed("run_id", "config_id").hint(
            "rebalance", "config_id"
        )
        trade_log.write.partitionBy("config_id").parquet(
            f"{out_dir}/trade_log", mode="append"
        )
        results.append(backtest.days.withColumnRenamed("run_id", "config_id"))
    if not results:
        return spark.createDataFrame([], _SWEEP_SCHEMA)
    daily_results = reduce(DataFrame.union, results)
    return daily_results.select(
        "config_id", "trade_date", "trades", "pnl_net", "equity"
    )


def load_backtest(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
    compounding: bool = True,
) -> Backtest:
    """Build a single-strategy backtest from the daily files in ``data_dir``."""
    universe = load_universe(spark, data_dir, universe)
    bars = load_bars(spark, data_dir, strategy.period, universe)
    return Backtest(bars, universe, strategy, compounding=compounding)


def save_run(backtest: Backtest, out_dir: str) -> DataFrame:
    """Write a single run's trade log, history, counters and daily trend; return the trade log."""
    trend = daily.calendar_trend(backtest.closes, backtest.strategies[0])
    tables = backtest.trades, backtest.snapshots, backtest.diagnostics(), trend
    trade_log, *_ = [
        save_table(df, f"{out_dir}/{name}")
        for name, df in zip(_RUN_TABLE_NAMES, tables)
    ]
    return trade_log.drop("run_id", "trade_id", "pnl_net")


def run_incremental_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    through: date,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> None:
    """Backtest the weekdays after the checkpoint in ``out_dir``, up to and including ``through``.

    Each increment is a regular backtest that starts from the saved cash balance. Its period is
    extended backward to warm up the trend; warm-up days only supply closes and produce no trades.

    Trades are written first, overwriting any output that an interrupted attempt left for pending
    dates. A single commit then appends the ledger rows and saves the new state.
    """
    ledger = catalog.ledger_table(spark, out_dir)
    settings = {"start": str(strategy.period.start), **strategy.parameters()}
    state = {"last_day": "", "cash": strategy.initial_capital, "settings": settings}
    state |= ledger.progress()
    if state["settings"] != settings:
        raise ValueError(f"{out_dir} holds a backtest with other settings")

    calendar = strategy.period.weekdays()
    pending_dates = [day for day in calendar if str(day) > state["last_day"]]
    batch_dates = [day for day in pending_dates if day <= through]
    if not batch_dates:
        return
    warmup_start = calendar[
        max(0, calendar.index(batch_dates[0]) - strategy.daily_trend_window + 1)
    ]
    batch_strategy = replace(
        strategy,
        period=Period(warmup_start, batch_dates[-1]),
        initial_capital=state["cash"],
    )
    backtest = load_backtest(spark, data_dir, batch_strategy, universe)

    catalog.trade_table(spark, out_dir).replace(backtest.trades, pending_dates)
    daily_results = materialize(
        backtest.days.filter(col("trade_date") >= batch_dates[0])
    )
    (closing_cash,) = daily_results.select(max_by("closing_cash", "trade_date")).first()
    ledger.append(
        daily_results.withColumn("year", year("trade_date")),
        {"last_day": str(batch_dates[-1]), "cash": closing_cash, "settings": settings},
    )
