"""Simulates trades per session, with one entry each, fixed equity and no cash limit.

Sessions share no cash, so they are independent. A window function finds the entry (the first
qualifying step) and an aggregation finds the exit (the first later step that meets an exit rule).
Both reuse the partitioning of the indicators.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    first,
    inline,
    last,
    least,
    lit,
    min_by,
    struct,
    when,
)

from ebbline.functions import clock, rules
from ebbline.functions.numbers import as_column, is_positive, positive_or_null
from ebbline.operators import daily, indicators, signals
from ebbline.operators.resample import resample_bars
from ebbline.operators.sessions import (
    SESSION_KEY,
    expanding_window,
    full_session_window,
    with_bar_index,
)
from ebbline.session import broadcast_if_small
from ebbline.settings import DEFAULT_STRATEGY, TOLERANCE, Strategy

MAX_HOLDING_MINUTES = 60
# The five-minute strategy and the minute of the day at which it closes its positions.
FIVE_MINUTE_STRATEGY = Strategy(
    intraday_lookback=20,
    z_threshold=1.5,
    risk_per_trade=0.0025,
    stop_loss_pct=0.02,
    take_profit_pct=0.02,
    max_open_positions=10,
)
FIVE_MINUTE_CLOSE = 15 * 60 + 45

ENTRY_COLUMNS = ["entry_idx", "entry_time", "entry_price", "z_score", "shares"]
EXIT_COLUMNS = ["exit_idx", "exit_time", "exit_price", "exit_reason"]
TRADE_COLUMNS = [
    *SESSION_KEY,
    *ENTRY_COLUMNS,
    *EXIT_COLUMNS,
    "pnl",
    "pnl_pct",
    "pnl_net",
]


@dataclass(frozen=True)
class ExitRule:
    """Conditions for closing a position. The levels may be numbers or column names.

    Attributes:
        stop: Stop-loss level, as a fraction of the entry price.
        target: Take-profit level, as a fraction of the entry price.
        side: 1 for a long position, -1 for a short one.
        on_reversion: Also close once the z-score reverts to 0.
        max_minutes: Also close after holding for this many minutes.
        close_minute: Minute of the day at which to close if no other condition has triggered.
    """

    stop: rules.Value
    target: rules.Value
    side: int = 1
    on_reversion: bool = False
    max_minutes: int | None = None
    close_minute: int = clock.CLOSE_MINUTE

    @classmethod
    def of(cls, strategy: Strategy) -> ExitRule:
        """Create a long-position rule from the strategy's stop-loss and take-profit levels."""
        return cls(strategy.stop_loss_pct, strategy.take_profit_pct)

    def with_early_exits(self) -> ExitRule:
        """Return a copy that also exits on mean reversion or after an hour."""
        return replace(self, on_reversion=True, max_minutes=MAX_HOLDING_MINUTES)

    def reason(self, price_col: str, time_col: str, z_col: str) -> Column:
        """Return the first exit reason that applies to a fill, or null if none does."""
        gain = rules.return_since_entry(price_col) * self.side
        stop = as_column(self.stop)
        target = as_column(self.target)
        reason = when(gain <= -stop, "stop").when(gain >= target, "target")
        if self.on_reversion:
            reason = reason.when(col(z_col) * self.side >= 0, "reverted")
        if self.max_minutes is not None:
            deadline = col("entry_time") + clock.minute_interval(self.max_minutes)
            reason = reason.when(col(time_col) >= deadline, "timeout")
        return reason


def first_entry(signal: Column, price_col: str = "fill_price") -> Column:
    """Return the session's first order so far with a signal and a positive size, as a struct."""
    source_columns = ["bar_idx", "fill_time", price_col, "z", "shares"]
    order = struct(
        *[
            col(source).alias(alias)
            for source, alias in zip(source_columns, ENTRY_COLUMNS)
        ]
    )
    return first(when(signal & (col("shares") > 0), order), ignorenulls=True).over(
        expanding_window()
    )


def close_positions(
    steps: DataFrame,
    rule: ExitRule,
    closing_price: Column,
    variant_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate steps that have an ``entry`` (see :func:`first_entry`) into one trade per entry.

    Args:
        steps: Steps with ``bar_idx``, ``z``, ``fill_time``, ``fill_price`` and ``entry``.
        rule: The exit conditions.
        closing_price: The exit price of a position that is still open at the end of the day.
        variant_keys: Additional grouping columns, for simulating several variants per session.
    """
    candidate_exit_idx = when(
        (col("bar_idx") > col("entry_idx"))
        & rule.reason("fill_price", "fill_time", "z").isNotNull(),
        col("bar_idx"),
    )
    trades = (
        steps.filter(col("entry").isNotNull() & is_positive("fill_price"))
        .drop("shares")
        .select("*", "entry.*")
        .withColumn("ends_at", candidate_exit_idx)
        .groupBy(*SESSION_KEY, *variant_keys)
        .agg(
            *[any_value(name).alias(name) for name in ENTRY_COLUMNS],
            any_value(closing_price).alias("closing_price"),
            F.min("ends_at").alias("exit_idx"),
            min_by("fill_time", "ends_at").alias("exit_time"),
            min_by("fill_price", "ends_at").alias("exit_price"),
            min_by("z", "ends_at").alias("exit_z"),
        )
    )
    return with_exit_reason(trades, rule).drop("closing_price", "exit_z")


def with_exit_reason(trades: DataFrame, rule: ExitRule) -> DataFrame:
    """Add ``exit_reason``. Trades with no ``exit_idx`` exit at end of day, at ``closing_price``."""
    is_early_exit = col("exit_idx").isNotNull()
    reason = rule.reason("exit_price", "exit_time", "exit_z")
    return trades.withColumns(
        {
            "exit_reason": when(is_early_exit, reason).otherwise("eod"),
            "exit_time": coalesce(
                "exit_time", clock.at_minute("trade_date", rule.close_minute)
            ),
            "exit_price": coalesce("exit_price", "closing_price"),
        }
    )


def with_profit(trades: DataFrame, cost_rate: rules.Value, side: int = 1) -> DataFrame:
    """Add ``pnl`` and ``pnl_pct`` before costs, and ``pnl_net`` after costs."""
    return trades.withColumns(
        {
            "pnl": rules.gross_pnl(side),
            "pnl_pct": rules.return_since_entry("exit_price") * side,
            "pnl_net": rules.net_pnl(cost_rate, side),
        }
    )


def with_long_entry(steps: DataFrame) -> DataFrame:
    """Add the ``entry`` from the first step that passes the entry filters with a positive size."""
    return steps.withColumn("entry", first_entry(col("reason") == signals.PASS))


def long_trades(
    steps: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    rule: ExitRule | None = None,
) -> DataFrame:
    """Buy on each session's first passing step; by default exit at stop, target or last close."""
    rule = rule or ExitRule.of(strategy)
    trades = close_positions(with_long_entry(steps), rule, col("daily_close"))
    return with_profit(trades, strategy.cost_rate).select(*TRADE_COLUMNS)


def limit_order_trades(
    steps: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Simulate long trades entered with a limit order at the signal bar's close, good for one bar.

    The order fills at the next open if that is at or below the limit, or else at the limit if the
    bar trades below it. Touching the limit is not enough. If unfilled, the next signal retries.
    """
    limit_price = positive_or_null("close")
    is_filled = (col("fill_price") <= limit_price) | (
        positive_or_null("fill_low") < limit_price
    )
    orders = (
        steps.withColumn("paid", least("fill_price", limit_price))
        .transform(signals.with_order_size, strategy, "paid")
        .withColumn(
            "entry", first_entry((col("reason") == signals.PASS) & is_filled, "paid")
        )
    )
    trades = close_positions(orders, ExitRule.of(strategy), col("daily_close"))
    return with_profit(trades, strategy.cost_rate).select(*TRADE_COLUMNS)


def threshold_trades(
    steps: DataFrame, thresholds: Sequence[float], strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Simulate long trades for each entry ``threshold`` in one pass over the evaluated steps."""
    passes_filters = col("trend_up") & rules.has_sufficient_volume(
        "vol15", "median_volume", strategy.volume_min_factor
    )
    entries = [
        struct(
            lit(float(threshold)).alias("threshold"),
            first_entry(passes_filters & rules.is_dip("weakest_z", threshold)).alias(
                "entry"
            ),
        )
        for threshold in thresholds
    ]
    exploded_steps = steps.withColumn("entries", array(*entries)).select(
        "*", inline("entries")
    )
    trades = close_positions(
        exploded_steps, ExitRule.of(strategy), col("daily_close"), ["threshold"]
    )
    return with_profit(trades, strategy.cost_rate).select("threshold", *TRADE_COLUMNS)


def causal_trades(bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Simulate long trades without look-ahead bias, using only data available at fill time."""
    evaluated_bars = _with_last_quote(signals.evaluate_causal_bars(bars, strategy))
    steps = with_long_entry(
        evaluated_bars.filter(signals.fills_before_cutoff(strategy))
    )
    trades = close_positions(steps, ExitRule.of(strategy), _last_quote_since_entry())
    return with_profit(trades, strategy.cost_rate).select(*TRADE_COLUMNS)


def short_trades(bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Short each session's first upward spike with enough volume, ignoring trend, then cover."""
    last_steps = broadcast_if_small(
        signals.last_steps(daily.session_closes(bars), strategy)
    )
    sessions = _with_last_quote(with_bar_index(bars.join(last_steps, "trade_date")))
    steps = signals.evaluate_steps(sessions.withColumn("trend_up", lit(True)), strategy)
    is_spike = (
        col("z") > strategy.z_threshold + TOLERANCE
    ) & rules.has_sufficient_volume(
        "vol15", "median_volume", strategy.volume_min_factor
    )
    trades = close_positions(
        steps.withColumn("entry", first_entry(is_spike)),
        replace(ExitRule.of(strategy), side=-1),
        _last_quote_since_entry(),
    )
    return with_profit(trades, strategy.cost_rate, side=-1).select(*TRADE_COLUMNS)


def five_minute_trades(
    bars: DataFrame, strategy: Strategy = FIVE_MINUTE_STRATEGY
) -> DataFrame:
    """Trade five-minute bars until 15:45, with per-share costs and no volume or trend filter."""
    resampled_bars = (
        resample_bars(bars.filter(clock.minute_of_day("ts") < FIVE_MINUTE_CLOSE), 5)
        .withColumns({"ts": col("bar_start"), "row_id": lit(0)})
        .transform(with_bar_index)
        .transform(indicators.with_fill)
        .withColumn(
            "last_close", last("close", ignorenulls=True).over(full_session_window())
        )
        .transform(indicators.with_zscore, strategy.intraday_lookback)
        .transform(indicators.with_volatility, strategy.atr_window)
        .transform(signals.with_order_size, strategy)
        .withColumn("entry", first_entry(col("z") < -strategy.z_threshold - TOLERANCE))
    )
    rule = replace(
        ExitRule.of(strategy).with_early_exits(), close_minute=FIVE_MINUTE_CLOSE
    )
    return (
        with_profit(
            close_positions(resampled_bars, rule, col("last_close")), cost_rate=0.0
        )
        .withColumn("pnl_net", col("pnl") - rules.per_share_cost())
        .select(*TRADE_COLUMNS)
    )


def _with_last_quote(bars: DataFrame) -> DataFrame:
    """Add the session's last positive close and its bar index."""
    quote_idx = when(is_positive("close"), col("bar_idx"))
    return bars.withColumns(
        {
            "last_quote": last(positive_or_null("close"), ignorenulls=True).over(
                full_session_window()
            ),
            "last_quote_idx": F.max(quote_idx).over(full_session_window()),
        }
    )


def _last_quote_since_entry() -> Column:
    has_quote_after_entry = col("last_quote_idx") > col("entry_idx")
    return when(has_quote_after_entry, col("last_quote")).otherwise(col("entry_price"))
