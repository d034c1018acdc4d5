"""Resampling: ticks to bars, bars to coarser bars, and ticks onto a common minute grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from ebbline.functions import clock
from ebbline.functions.numbers import (
    first_non_null,
    is_positive,
    last_non_null,
    positive_or_null,
)
from ebbline.operators.sessions import BAR_ORDER, SESSION_KEY


def resample_bars(bars: DataFrame, bar_minutes: int) -> DataFrame:
    """Resample bars to ``bar_minutes`` intervals, ignoring non-positive prices column by column."""
    sort_key = struct(*BAR_ORDER)
    return bars.groupBy(
        *SESSION_KEY, clock.floor_time("ts", bar_minutes).alias("bar_start")
    ).agg(
        first_non_null(positive_or_null("open"), sort_key).alias("open"),
        F.max(positive_or_null("high")).alias("high"),
        F.min(positive_or_null("low")).alias("low"),
        last_non_null(positive_or_null("close"), sort_key).alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bars"),
    )


def is_market_hours_trade() -> Column:
    """Return whether a tick has a positive price and quantity and falls within market hours."""
    return is_positive("price") & (col("quantity") > 0) & clock.in_market_hours("ts")


def ticks_to_bars(ticks: DataFrame, bar_minutes: int = 1) -> DataFrame:
    """Deduplicate trade ticks and aggregate them into ``bar_minutes`` OHLCV bars with VWAP."""
    sort_key = struct("ts", "tick_id")
    return (
        ticks.filter(is_market_hours_trade())
        .select("tick_id", "symbol", "ts", "price", "quantity")
        .distinct()
        .groupBy("symbol", clock.floor_time("ts", bar_minutes).alias("bar_start"))
        .agg(
            min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", sort_key).alias("close"),
            F.sum("quantity").alias("volume"),
            count("*").alias("prints"),
            (F.sum(col("price") * col("quantity")) / F.sum("quantity")).alias("vwap"),
        )
    )


def synchronized_prices(ticks: DataFrame) -> DataFrame:
    """Forward-fill each symbol's latest same-day price onto a minute grid from 09:30 to 16:00.

    Ticks are first reduced to the last one per grid minute, so the forward-fill window processes
    at most 392 rows per symbol and day, regardless of tick volume.
    """
    tick_minute = (
        clock.ceil_minute("ts")
        - unix_date("day").cast("bigint") * clock.MINUTES_PER_DAY
    )
    after_close = clock.CLOSE_MINUTE + 1
    slot = least(greatest(tick_minute, lit(clock.OPEN_MINUTE)), lit(after_close))
    window = Window.partitionBy("symbol", "day").orderBy("slot")
    start = when(row_number().over(window) == 1, clock.OPEN_MINUTE).otherwise(
        col("slot")
    )
    as_of_tick = when(col("minute") >= col("slot"), col("tick"))
    return (
        ticks.filter(is_positive("price"))
        .withColumn("day", to_date("ts"))
        .groupBy("symbol", "day", slot.alias("slot"))
        .agg(F.max(struct("ts", "tick_id", "price")).alias("tick"))
        .withColumns(
            {"start": start, "end": lead("slot", 1, after_close).over(window) - 1}
        )
        .filter(col("start") <= col("end"))
        .withColumn("minute", explode(sequence("start", "end")))
        .select(
            "symbol",
            clock.at_minute("day", "minute").alias("grid_ts"),
            as_of_tick["price"].alias("price"),
            as_of_tick["ts"].alias("price_ts"),
        )
    )
