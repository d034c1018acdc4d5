"""Rolling intraday indicators, computed over windows partitioned by session."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnan,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    nullifzero,
    percentile,
    row_number,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions.numbers import pct_change, is_positive
from ebbline.functions.rules import is_dip
from ebbline.operators.sessions import (
    ordered_session_window,
    fill_forward_backward,
    expanding_window,
    trailing_window,
    full_session_window,
)
from ebbline.settings import DEFAULT_STRATEGY, INDICATOR_FLOOR, TOLERANCE, VOLUME_WINDOW


def with_zscore(
    bars: DataFrame, lookback: int = DEFAULT_STRATEGY.intraday_lookback
) -> DataFrame:
    """Add ``roll_mean``, ``roll_std`` and ``z``, the rolling z-score of the close.

    All three require a full window of closes, except that ``roll_std`` (population stddev) is
    forward- and backfilled where its window is constant or incomplete. ``z`` is 0 or null on those
    rows anyway, so selecting only ``z`` avoids the cost of the fill.

    Null closes are replaced with NaN, which propagates through the window aggregates. This is twice
    as fast as counting non-null closes, and sliding frames dominate the cost of processing bars.
    """
    close = coalesce("close", lit(math.nan))
    window = trailing_window(lookback)
    mean = col("roll_mean")
    stddev = col("roll_std")
    is_complete = mean.isNotNull() & ~isnan(mean)
    deviation = col("close") - mean
    is_at_mean = (F.abs(deviation) < TOLERANCE) | (stddev == 0)
    z = when(is_at_mean, 0.0).otherwise(deviation / _clip_to_floor(stddev))
    is_warmed_up = row_number().over(ordered_session_window()) >= lookback
    rolling_stats = {
        "roll_mean": when(is_warmed_up, F.sum(close).over(window) / lookback),
        "roll_std": stddev_pop(close).over(window),
    }
    return bars.withColumns(rolling_stats).withColumns(
        {
            "roll_mean": when(is_complete, mean),
            "roll_std": _clip_to_floor(
                fill_forward_backward(when(is_complete & (stddev > 0), stddev))
            ),
            "z": when(is_complete, z),
        }
    )


def with_volatility(
    bars: DataFrame, atr_window: int = DEFAULT_STRATEGY.atr_window
) -> DataFrame:
    """Add ``true_range``, its rolling mean ``atr``, and ``volatility`` (ATR divided by the close)."""
    high = col("high")
    low = col("low")
    prev_close = col("close_before")
    atr = avg("true_range").over(trailing_window(atr_window))
    return (
        bars.withColumn(
            "close_before",
            coalesce(lag("close").over(ordered_session_window()), "close"),
        )
        .withColumn(
            "true_range",
            greatest(
                F.abs(high - low), F.abs(high - prev_close), F.abs(low - prev_close)
            ),
        )
        .withColumn("atr", coalesce(atr, lit(INDICATOR_FLOOR)))
        .withColumn(
            "volatility",
            _clip_to_floor(F.abs(fill_forward_backward(try_divide("atr", "close")))),
        )
        .drop("close_before")
    )


def with_return(bars: DataFrame) -> DataFrame:
    """Add ``ret``, the bar-to-bar return of the forward-filled close, or 0 if undefined."""
    bar_return = pct_change(
        "known_close", lag("known_close").over(ordered_session_window())
    )
    return (
        bars.withColumn(
            "known_close", last("close", ignorenulls=True).over(expanding_window())
        )
        .withColumn("ret", coalesce(bar_return, lit(0.0)))
        .drop("known_close")
    )


def with_log_returns(bars: DataFrame, spike_multiplier: float = 10.0) -> DataFrame:
    """Filter to bars with a positive close and add ``move``, the log return since the previous one.

    No returns are dropped, and persistent jumps are preserved. Only isolated spikes, which indicate
    bad prints, are clipped: the log close may differ from the median of the three nearest log closes
    by at most ``spike_multiplier`` times the session's median nonzero absolute return.
    """
    window = ordered_session_window()
    log_close = col("level")
    prev_log = coalesce(
        lag(log_close).over(window), lead(log_close, 2).over(window), log_close
    )
    next_log = coalesce(
        lead(log_close).over(window), lag(log_close, 2).over(window), log_close
    )
    local_median = greatest(
        least(prev_log, next_log), least(greatest(prev_log, next_log), log_close)
    )
    log_return = log_close - lag(log_close).over(window)
    median_abs_return = percentile(nullifzero(F.abs("move")), 0.5).over(
        full_session_window()
    )
    lower_bound = col("middle") - col("leeway")
    upper_bound = col("middle") + col("leeway")
    return (
        bars.filter(is_positive("close"))
        .withColumn("level", log("close"))
        .withColumns({"middle": local_median, "move": log_return})
        .withColumn("leeway", spike_multiplier * zeroifnull(median_abs_return))
        .withColumn("level", least(greatest(log_close, lower_bound), upper_bound))
        .withColumn("move", log_return)
        .drop("level", "middle", "leeway")
    )


def with_recent_volume(bars: DataFrame) -> DataFrame:
    """Add ``vol15``, the mean volume over the last 15 bars, ignoring nulls."""
    return bars.withColumn("vol15", avg("volume").over(trailing_window(VOLUME_WINDOW)))


def median_volume() -> Column:
    """Return the exact median volume of the full session. This introduces look-ahead bias."""
    return percentile("volume", 0.5).over(full_session_window())


def with_dip_streak(
    bars: DataFrame, threshold: float = DEFAULT_STRATEGY.z_threshold
) -> DataFrame:
    """Add ``streak``, the number of consecutive dip bars ending at the current bar. Requires ``z``."""
    last_non_dip_idx = F.max(when(~is_dip("z", threshold), col("bar_idx"))).over(
        expanding_window()
    )
    return bars.withColumn(
        "streak", col("bar_idx") - coalesce(last_non_dip_idx, lit(-1))
    )


def rolling_max_zscore(z_col: str, bars: int) -> Column:
    """Return the maximum z-score over the last ``bars`` bars, or null if any is missing.

    For any threshold, the maximum is a dip if and only if every bar in the window is a dip.
    """
    if bars <= 1:
        return col(z_col)
    return when(
        count(z_col).over(trailing_window(bars)) == bars,
        F.max(z_col).over(trailing_window(bars)),
    )


def with_fill(bars: DataFrame) -> DataFrame:
    """Add the next bar's timestamp, open and low, since orders fill one bar after they are placed."""
    column_map = {"fill_time": "ts", "fill_price": "open", "fill_low": "low"}
    return bars.withColumns(
        {
            dst: lead(src).over(ordered_session_window())
            for dst, src in column_map.items()
        }
    )


def _clip_to_floor(value: Column) -> Column:
    return greatest(value, lit(INDICATOR_FLOOR))
