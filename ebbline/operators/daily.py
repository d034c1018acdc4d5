"""Session-level aggregates: closes, daily trend, tradable steps and data coverage.

Bars are first aggregated map-side. The result has at most one row per symbol and calendar day,
which bounds the size of every window partition and group keyed by symbol alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    max_by,
    median,
    struct,
    try_element_at,
    when,
)

from ebbline.functions import clock, rules
from ebbline.functions.numbers import sum_or_zero
from ebbline.operators.sessions import BAR_ORDER, SESSION_KEY
from ebbline.settings import DEFAULT_STRATEGY, Period, Strategy


def daily_bars(bars: DataFrame) -> DataFrame:
    """Return each session's bar count, time span, last close (even if null) and volume stats."""
    return bars.groupBy(*SESSION_KEY).agg(
        count("*").alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        max_by("close", struct(*BAR_ORDER)).alias("daily_close"),
        median("volume").alias("median_volume"),
        F.sum("volume").alias("total_volume"),
    )


def session_closes(bars: DataFrame) -> DataFrame:
    """Return each session's ``bars`` and ``daily_close``, the only values used across sessions."""
    return daily_bars(bars).select(*SESSION_KEY, "bars", "daily_close")


def weekday_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-symbol window from weekday offset ``start`` to ``end``, counting holidays."""
    window = Window.partitionBy("symbol").orderBy(clock.weekday_number("trade_date"))
    return window.rangeBetween(start, end)


def moving_average(weekdays: int) -> Column:
    """Average ``daily_close`` over the last ``weekdays`` weekdays; null if any close is missing."""
    window = weekday_range_window(1 - weekdays, 0)
    is_complete = count("daily_close").over(window) == weekdays
    return when(is_complete, avg("daily_close").over(window))


def with_trend(
    closes: DataFrame, weekdays: int = DEFAULT_STRATEGY.daily_trend_window
) -> DataFrame:
    """Add ``daily_sma`` and ``trend_up``. The average is null for any window with a missing day."""
    return closes.withColumn("daily_sma", moving_average(weekdays)).withColumn(
        "trend_up", rules.is_uptrend("daily_close", "daily_sma")
    )


def calendar_trend(
    closes: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return each symbol's close and trend for all weekdays in the period, with or without bars."""
    closes_by_date = map_from_entries(collect_list(struct("trade_date", "daily_close")))
    return (
        closes.groupBy("symbol")
        .agg(closes_by_date.alias("closes"))
        .withColumn("trade_date", explode(clock.weekdays_in_period(strategy.period)))
        .select(
            *SESSION_KEY, try_element_at("closes", "trade_date").alias("daily_close")
        )
        .transform(with_trend, strategy.daily_trend_window)
    )


def max_bars_per_day(closes: DataFrame) -> DataFrame:
    """Return the maximum bar count per ``trade_date``, which determines the last tradable step."""
    return closes.groupBy("trade_date").agg(F.max("bars").cast("int").alias("longest"))


def session_windows(
    closes: DataFrame, universe: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return each day's tradable step range and count of (step, symbol) slots with no next bar.

    Slot counts are derived from session lengths, which avoids generating a row per slot.
    """
    first_step = col("first_step")
    last_step = col("last_step")
    max_bars = F.max("bars").over(Window.partitionBy("trade_date")).cast("int")
    filled_slots = greatest(least(last_step, col("bars") - 2) - first_step + 1, lit(0))
    num_steps = greatest(last_step.cast("bigint") - first_step + 1, lit(0)).cast("int")
    universe_size = universe.select(count("*")).scalar()
    return (
        closes.groupBy("trade_date", "bars")
        .agg(count("*").alias("symbols"))
        .withColumns(
            {"longest": max_bars, "first_step": lit(strategy.skip_first_minutes)}
        )
        .withColumn("last_step", rules.last_step("longest", strategy.skip_last_minutes))
        .groupBy("trade_date", "longest", "first_step", "last_step")
        .agg(
            F.sum("symbols").alias("symbols"),
            F.sum(col("symbols") * filled_slots).alias("filled"),
        )
        .select(
            "trade_date",
            "symbols",
            "longest",
            "first_step",
            "last_step",
            num_steps.alias("steps"),
            (num_steps * universe_size - col("filled")).alias("missing_slots"),
        )
    )


def calendar_coverage(
    closes: DataFrame,
    periods: Mapping[str, Period],
    weekdays: int = DEFAULT_STRATEGY.daily_trend_window,
) -> DataFrame:
    """Return day and bar counts and the first date with a known trend, per period and symbol."""
    period_structs = array(
        *[
            struct(
                lit(name).alias("run_mode"),
                lit(len(period.weekdays())).alias("weekdays"),
                lit(period.start).alias("start"),
                lit(period.end).alias("end"),
            )
            for name, period in periods.items()
        ]
    )
    window_start = F.min("trade_date").over(weekday_range_window(1 - weekdays, 0))
    in_period = col("trade_date").between(col("start"), col("end"))
    is_warmed_up = in_period & (col("averaged_from") >= col("start"))
    return (
        with_trend(closes, weekdays)
        .withColumn("averaged_from", when(col("daily_sma").isNotNull(), window_start))
        .select("*", inline(period_structs))
        .groupBy("run_mode", "symbol", "weekdays")
        .agg(
            count_if(in_period).cast("int").alias("days_with_bars"),
            sum_or_zero(when(in_period, col("bars"))).alias("bars"),
            F.min(when(is_warmed_up, col("trade_date"))).alias("first_trend_date"),
        )
    )


def liquid_symbols(
    sessions: DataFrame, universe: DataFrame, min_volume: float
) -> DataFrame:
    """Return universe symbols whose mean non-null daily ``total_volume`` exceeds ``min_volume``."""
    return (
        sessions.groupBy("symbol")
        .agg(
            count("total_volume").cast("int").alias("days"),
            avg("total_volume").alias("avg_daily_volume"),
        )
        .filter(col("avg_daily_volume") > min_volume)
        .join(universe, "symbol")
        .select("symbol", "list_pos", "days", "avg_daily_volume")
    )
