"""Entry signals: identify tradable bars and the first entry filter that each one fails.

A *step* is a bar on which the strategy may act. Its order fills at the open of the next bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, weekday, when

from ebbline.functions import clock, rules
from ebbline.functions.numbers import is_positive
from ebbline.operators import daily, indicators
from ebbline.operators.sessions import SESSION_KEY, join_sessions, with_bar_index
from ebbline.session import broadcast_if_small, broadcast_if_within_limit, materialize
from ebbline.settings import DEFAULT_STRATEGY, Strategy

PASS = "pass"


def last_steps(closes: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Return the ``last_step`` per ``trade_date``. Symbols are aligned by bar index, not time."""
    last_step = rules.last_step("longest", strategy.skip_last_minutes)
    return daily.max_bars_per_day(closes).select(
        "trade_date", last_step.alias("last_step")
    )


def compute_daily_context(
    closes: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return ``daily_close``, ``trend_up`` and ``last_step`` for each session."""
    return (
        daily.with_trend(closes, strategy.daily_trend_window)
        .join(last_steps(closes, strategy), "trade_date")
        .select(*SESSION_KEY, "daily_close", "trend_up", "last_step")
    )


def build_gated_steps(
    bars: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    *,
    closes: DataFrame | None = None,
    uptrend_only: bool = False,
) -> DataFrame:
    """Return every step with its indicators, fill, order size and entry filter ``reason``.

    Args:
        bars: Canonical bars.
        strategy: Window, entry filter and position sizing settings.
        closes: Materialized session closes for ``bars``, if already computed.
        uptrend_only: Exclude sessions that fail the trend filter. They cannot produce entries, and
            dropping them before the shuffle saves about half of the work.
    """
    if closes is None:
        closes = materialize(daily.session_closes(bars))
    context = compute_daily_context(closes, strategy)
    if uptrend_only:
        context = context.filter("trend_up")
    return evaluate_steps(
        join_sessions(bars, broadcast_if_within_limit(context, closes.count())),
        strategy,
    )


def evaluate_steps(bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Return the evaluated steps of bars that already have ``trend_up`` and ``last_step``."""
    in_range = col("bar_idx").between(strategy.skip_first_minutes, col("last_step"))
    evaluated_bars = _evaluate_bars(bars, strategy, indicators.median_volume())
    return evaluated_bars.filter(in_range & col("fill_time").isNotNull())


def compute_prior_day_context(
    bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return sessions that follow an uptrend weekday, with that prior day's ``median_volume``."""
    days_to_next_weekday = when(weekday("trade_date") == 4, 3).otherwise(1)
    return (
        daily.with_trend(daily.daily_bars(bars), strategy.daily_trend_window)
        .filter(col("trend_up") & (col("median_volume") > 0))
        .withColumn("trade_date", date_add("trade_date", days_to_next_weekday))
        .select(*SESSION_KEY, "trend_up", "median_volume")
    )


def evaluate_causal_bars(
    bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Evaluate bars without look-ahead; filter by :func:`fills_before_cutoff` to get the steps.

    Trend and median volume come from the previous weekday instead of the current day.
    """
    context = broadcast_if_small(compute_prior_day_context(bars, strategy))
    return _evaluate_bars(join_sessions(bars, context), strategy, col("median_volume"))


def fills_before_cutoff(strategy: Strategy = DEFAULT_STRATEGY) -> Column:
    """Check whether a bar fills before the end-of-day cutoff, by time of day, not bar count."""
    return clock.time_between(
        "fill_time", 0, clock.CLOSE_MINUTE - strategy.skip_last_minutes
    )


def with_order_size(
    steps: DataFrame, strategy: Strategy = DEFAULT_STRATEGY, price: str = "fill_price"
) -> DataFrame:
    """Add ``risk_per_share``, ``planned_shares``, ``shares`` and ``cost`` using initial capital."""
    planned_shares = rules.position_size(
        strategy.initial_capital,
        price,
        "risk_per_share",
        strategy.risk_per_trade,
        strategy.max_position_fraction,
    )
    return (
        steps.withColumn(
            "risk_per_share", rules.risk_per_share(price, "atr", "volatility")
        )
        .withColumn("planned_shares", planned_shares)
        .withColumn("shares", rules.order_shares("planned_shares", price))
        .withColumn("cost", col("shares") * col(price) * (1 + strategy.cost_rate))
    )


def _evaluate_bars(
    bars: DataFrame, strategy: Strategy, median_volume: Column
) -> DataFrame:
    """Add indicators, order size and filter results, ordered so Catalyst can merge most windows."""
    bars = with_bar_index(indicators.with_zscore(bars, strategy.intraday_lookback))
    bars = indicators.with_fill(indicators.with_recent_volume(bars))
    bars = bars.withColumn("median_volume", median_volume)
    bars = indicators.with_volatility(bars, strategy.atr_window)
    bars = indicators.with_dip_streak(bars, strategy.z_threshold)
    bars = bars.withColumn(
        "weakest_z", indicators.rolling_max_zscore("z", strategy.confirm_bars)
    )
    reason = (
        when(~is_positive("fill_price"), "price_fail")
        .when(~rules.is_dip("z", strategy.z_threshold), "z_fail")
        .when(
            ~rules.has_sufficient_volume(
                "vol15", "median_volume", strategy.volume_min_factor
            ),
            "vol_fail",
        )
        .when(~col("trend_up"), "trend_fail")
        .when(~rules.is_dip("weakest_z", strategy.z_threshold), "confirm_fail")
        .otherwise(PASS)
    )
    return with_order_size(bars, strategy).withColumn("reason", reason)
