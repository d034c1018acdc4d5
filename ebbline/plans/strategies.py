"""Jobs that generate signals and backtest each strategy variant independently per symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions import clock
from ebbline.operators import admission, corrections, pairs, passage, signals, trades
from ebbline.operators.sessions import BAR_KEY, SESSION_KEY
from ebbline.plans.ingest import load_corrections
from ebbline.plans.market import synchronized_prices
from ebbline.session import materialize, output_dir
from ebbline.settings import DEFAULT_STRATEGY, FULL_YEAR, Period, Strategy
from ebbline.sources import catalog, files
from ebbline.sources.bars import delivered_bars, load_bars, load_universe
from ebbline.sources.exports import save_table
from ebbline.sources.store import StoredTable

__all__ = [
    "signal_gates",
    "confirmed_signals",
    "causal_signals",
    "position_sizes",
    "candidate_exits",
    "independent_trades",
    "causal_trades",
    "short_trades",
    "reversion_exit_trades",
    "limit_order_trades",
    "five_minute_trades",
    "position_limit_admission",
    "trades_refresh",
    "correlated_pairs",
    "pair_trades",
]

CONFIRMED_STRATEGY = Strategy(confirm_bars=3)
_VARIANT_COLUMNS = [
    *SESSION_KEY,
    "entry_time",
    "entry_price",
    "shares",
    "exit_time",
    "exit_price",
    "exit_reason",
    "pnl",
    "pnl_net",
]


def signal_gates(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the long entry filters on each tradable bar and report the first one that fails."""
    steps = signals.build_gated_steps(
        load_bars(spark, data_dir, strategy.period, universe), strategy
    )
    return steps.select(*BAR_KEY, "z", "fill_time", "fill_price", "reason")


def confirmed_signals(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = CONFIRMED_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Report which signals pass or fail when a dip must persist for several consecutive bars."""
    return (
        uptrend_steps(spark, data_dir, strategy, universe)
        .filter(col("reason").isin(signals.PASS, "confirm_fail"))
        .select(*BAR_KEY, "streak", "reason")
    )


def causal_signals(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Generate entry signals without look-ahead bias, using only data available at fill time."""
    return (
        signals.evaluate_causal_bars(
            load_bars(spark, data_dir, strategy.period, universe), strategy
        )
        .filter((col("reason") == signals.PASS) & signals.fills_before_cutoff(strategy))
        .select(*BAR_KEY, "z", "fill_time", "fill_price")
    )


def position_sizes(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Size each entry by volatility and the position cap, and price it including trading costs."""
    return (
        uptrend_steps(spark, data_dir, strategy, universe)
        .filter(col("reason") == signals.PASS)
        .select(
            *BAR_KEY, "fill_price", "risk_per_share", "planned_shares", "shares", "cost"
        )
    )


def candidate_exits(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compute the exit for each entry signal: stop loss, take profit or session close."""
    return passage.compute_signal_exits(
        uptrend_steps(spark, data_dir, strategy, universe), strategy
    )


def independent_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest each symbol and day independently at fixed equity, and write the trade log."""
    output_path = f"{output_dir(spark, out_dir, 'trades')}/trade_log"
    files.require_unused_paths(spark, output_path)
    trade_log = trades.long_trades(
        uptrend_steps(spark, data_dir, strategy, universe), strategy
    )
    return save_table(trade_log, output_path)


def causal_trades(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest without look-ahead bias to show what could have been traded live."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    return trades.causal_trades(bars, strategy).select(*_VARIANT_COLUMNS)


def short_trades(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest shorting upward spikes, covering at the stop loss, take profit or session close."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    return trades.short_trades(bars, strategy).select(*_VARIANT_COLUMNS)


def reversion_exit_trades(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest with two additional exit rules: mean reversion and a one-hour time stop."""
    exit_rule = trades.ExitRule.of(strategy).with_early_exits()
    steps = uptrend_steps(spark, data_dir, strategy, universe)
    return trades.long_trades(steps, strategy, exit_rule).select(*_VARIANT_COLUMNS)


def limit_order_trades(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest entries using a limit order at the signal bar's close instead of a market order."""
    steps = uptrend_steps(spark, data_dir, strategy, universe)
    return trades.limit_order_trades(steps, strategy).select(*_VARIANT_COLUMNS)


def five_minute_trades(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Backtest five-minute bars with a 20-bar z-score, 2% stop and target, and per-share costs."""
    bars = load_bars(spark, data_dir, period, universe)
    return trades.five_minute_trades(bars).select(*_VARIANT_COLUMNS)


def position_limit_admission(
    spark: SparkSession,
    data_dir: str,
    limit: int = trades.FIVE_MINUTE_STRATEGY.max_open_positions,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Apply a concurrent position limit (ten by default) to the five-minute strategy's trades."""
    trade_log = five_minute_trades(spark, data_dir, period, universe)
    trade_log = trade_log.select(*SESSION_KEY, "entry_time", "exit_time", "pnl_net")
    return admission.limit_positions(
        trade_log, load_universe(spark, data_dir, universe), limit
    )


def trades_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Incrementally refresh the stored trades after bar corrections and return the diff.

    A new table is first populated from the uncorrected bars. The table tracks each trade's inputs,
    so only sessions whose bars, trend or last step have changed are recomputed, and only their
    date partitions are rewritten.
    """
    table = catalog.trade_table(spark, output_dir(spark, out_dir, "trades"))
    universe_df = load_universe(spark, data_dir, universe)
    bars = delivered_bars(spark, data_dir, strategy.period, universe_df)
    if not table.exists():
        update_trades(table, bars, universe_df, strategy)
    previous_trades = table.read()
    latest_corrections = load_corrections(spark, data_dir, strategy.period, universe_df)
    update_trades(
        table,
        corrections.corrected_bars(bars, latest_corrections),
        universe_df,
        strategy,
    )
    return corrections.compare_trades(previous_trades, table.read())


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most correlated symbols for each symbol and day, using tick data."""
    return pairs.find_most_correlated_partners(
        pairs.price_paths(synchronized_prices(spark, data_dir))
    )


def pair_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair-trade each symbol with its most correlated peer from the prior day and write the log."""
    output_path = f"{output_dir(spark, out_dir, 'pairs')}/pair_trades"
    files.require_unused_paths(spark, output_path)
    price_paths = pairs.price_paths(synchronized_prices(spark, data_dir))
    return save_table(pairs.pair_trades(price_paths), output_path)


def update_trades(
    table: StoredTable, bars: DataFrame, universe: DataFrame, strategy: Strategy
) -> None:
    """Sync the stored trades with ``bars`` for the strategy's period and the given universe."""
    basis = materialize(corrections.trade_basis(bars, strategy))
    if attachment_name := table.progress().get("basis"):
        stored_basis = table.attachment(attachment_name, basis.schema)
    else:
        stored_basis = basis.limit(0).unionByName(
            table.read().select(*SESSION_KEY), allowMissingColumns=True
        )
    in_period = clock.is_weekday_in_period("trade_date", strategy.period)
    previous_basis = stored_basis.filter(in_period).join(
        universe, "symbol", "left_semi"
    )
    affected_sessions, new_trades = corrections.retrade(
        bars, basis, previous_basis, strategy
    )
    merged_basis = stored_basis.join(
        previous_basis, SESSION_KEY, "left_anti"
    ).unionByName(basis)
    table.merge(affected_sessions, new_trades, {"basis": table.attach(merged_basis)})


def uptrend_steps(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Return steps with entry filter results for uptrend sessions, which allow long entries."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    return signals.build_gated_steps(bars, strategy, uptrend_only=True)
