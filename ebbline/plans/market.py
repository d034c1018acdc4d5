"""Market data jobs: daily aggregates, coverage checks, resampling and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import daily, indicators, quality, resample
from ebbline.operators.sessions import (
    BAR_KEY,
    SESSION_KEY,
    in_day_ranges,
    join_sessions,
    with_bar_index,
)
from ebbline.session import broadcast_if_small, output_dir
from ebbline.settings import DEFAULT_STRATEGY, FULL_YEAR, RUN_MODES, Period, Strategy
from ebbline.sources import catalog
from ebbline.sources.bars import load_bars, load_universe
from ebbline.sources.tables import read_table

__all__ = [
    "daily_bars",
    "daily_trend",
    "session_windows",
    "calendar_coverage",
    "bar_gaps",
    "liquid_symbols",
    "five_minute_bars",
    "synchronized_prices",
    "bar_zscores",
    "bar_volatility",
    "bar_returns_volume",
    "indicator_store",
]

LIQUID_DAILY_VOLUME = 1_000_000


def daily_bars(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Aggregate minute bars to one row per symbol and day, with the close and median volume."""
    bars = load_bars(spark, data_dir, period, universe)
    return daily.daily_bars(bars).drop("first_ts", "last_ts")


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compute each symbol's moving average for every weekday, and flag closes above it."""
    closes = daily.session_closes(load_bars(spark, data_dir, strategy.period, universe))
    return daily.calendar_trend(closes, strategy)


def session_windows(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Find each day's tradable bar indices and count the slots that have no next bar."""
    closes = daily.session_closes(load_bars(spark, data_dir, strategy.period, universe))
    return daily.session_windows(
        closes, load_universe(spark, data_dir, universe), strategy
    )


def calendar_coverage(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Report data coverage and the end of the trend warm-up for each symbol and date preset.

    Includes the presets contained in ``period``. If ``period`` does not match a preset, it is
    also reported as ``CUSTOM``.
    """
    presets = {
        name: preset
        for name, preset in RUN_MODES.items()
        if Period.covering([preset, period]) == period
    }
    if period not in presets.values():
        presets["CUSTOM"] = period
    closes = daily.session_closes(load_bars(spark, data_dir, period, universe))
    return daily.calendar_coverage(closes, presets)


def bar_gaps(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Find ranges of consecutive session minutes in which a symbol has no valid price."""
    return quality.find_price_gaps(load_bars(spark, data_dir, period, universe))


def liquid_symbols(
    spark: SparkSession,
    data_dir: str,
    min_volume: float = LIQUID_DAILY_VOLUME,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Return a universe of the symbols that trade more than ``min_volume`` shares a day."""
    daily_stats = daily.daily_bars(load_bars(spark, data_dir, period, universe))
    return daily.liquid_symbols(
        daily_stats, load_universe(spark, data_dir, universe), min_volume
    )


def five_minute_bars(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Resample minute bars to five minutes, ignoring zero and missing prices."""
    return resample.resample_bars(load_bars(spark, data_dir, period, universe), 5)


def synchronized_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols' ticks to a common one-minute grid for cross-asset comparison."""
    return resample.synchronized_prices(read_table(spark, data_dir, "ticks"))


def bar_zscores(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compute the rolling mean, standard deviation and z-score of each bar's close."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    bars_with_zscore = indicators.with_zscore(bars, strategy.intraday_lookback)
    return bars_with_zscore.select(*BAR_KEY, "roll_mean", "roll_std", "z")


def bar_volatility(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compute each bar's true range, average true range (ATR) and relative volatility."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    bars_with_volatility = indicators.with_volatility(bars, strategy.atr_window)
    return bars_with_volatility.select(*BAR_KEY, "true_range", "atr", "volatility")


def bar_returns_volume(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compute each bar's return and its rolling average volume."""
    bars = load_bars(spark, data_dir, period, universe)
    bars = indicators.with_return(indicators.with_recent_volume(bars))
    return bars.select(*BAR_KEY, "ret", "vol15")


def indicator_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Write bars with all indicators and the daily trend. Reruns overwrite the dates they cover."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    trend = daily.with_trend(daily.session_closes(bars), strategy.daily_trend_window)
    enriched = (
        join_sessions(
            bars,
            broadcast_if_small(trend.select(*SESSION_KEY, "daily_close", "daily_sma")),
        )
        .transform(in_day_ranges)
        .transform(with_bar_index)
        .transform(indicators.with_recent_volume)
        .transform(indicators.with_return)
        .transform(indicators.with_zscore, strategy.intraday_lookback)
        .transform(indicators.with_volatility, strategy.atr_window)
    )
    table = catalog.indicator_table(spark, output_dir(spark, out_dir, "indicators"))
    table.replace(enriched, strategy.period.weekdays(), grouped=True)
    return table.read(strategy.period.weekdays())
