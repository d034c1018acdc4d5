"""Execution quality metrics that compare logged entry prices with later bars and trade prints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_samp,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions import clock
from ebbline.functions.numbers import floor_div, is_positive, positive_or_null
from ebbline.operators.indicators import with_log_returns
from ebbline.operators.joins import join_lookup
from ebbline.operators.scans import BlockedSeries
from ebbline.operators.sessions import SESSION_KEY, ordered_session_window
from ebbline.session import broadcast_if_small
from ebbline.settings import DEFAULT_STRATEGY, Strategy

# Length of the execution window that starts at each entry.
HORIZON_MINUTES = 30
_ENTRY_KEY = ["symbol", "entry_time"]


def price_benchmarks(
    trades: DataFrame, bars: DataFrame, horizon: int = HORIZON_MINUTES
) -> DataFrame:
    """Compare each entry price with the TWAP and VWAP over ``horizon`` minutes from the entry."""
    weight = positive_or_null("volume")
    benchmarks = (
        _bars_after_entries(trades, bars, horizon)
        .groupBy(*_ENTRY_KEY)
        .agg(
            count("*").alias("bars"),
            avg("close").alias("twap"),
            (F.sum(col("close") * weight) / F.sum(weight)).alias("vwap"),
        )
    )
    return join_lookup(trades, benchmarks, _ENTRY_KEY, "left").select(
        "trade_id",
        zeroifnull("bars").alias("bars"),
        "twap",
        "vwap",
        try_divide("entry_price", "twap").alias("entry_to_twap"),
        try_divide("entry_price", "vwap").alias("entry_to_vwap"),
    )


def participation_fills(
    trades: DataFrame,
    bars: DataFrame,
    participation_rate: float = 0.1,
    horizon: int = HORIZON_MINUTES,
) -> DataFrame:
    """Simulate fills for each buy order, capped at ``participation_rate`` of each bar's volume.

    The order buys whole shares at each close within ``horizon`` minutes of its entry. Returns the
    ``filled`` quantity, the average ``fill_price`` and ``bars_used``.
    """

    def build_state(filled: Column, paid: Column, bars_used: Column) -> Column:
        return struct(
            filled.alias("filled"), paid.alias("paid"), bars_used.alias("bars_used")
        )

    def apply_fill(order: Column, bar: Column) -> Column:
        fill_qty = least(col("shares") - order["filled"], bar["offered"])
        bars_used = order["bars_used"] + (fill_qty > 0).cast("int")
        return build_state(
            order["filled"] + fill_qty,
            order["paid"] + fill_qty * bar["close"],
            bars_used,
        )

    liquidity = struct(
        "at",
        "row_id",
        "close",
        floor(participation_rate * col("volume")).alias("offered"),
    )
    liquidity_by_entry = (
        _bars_after_entries(trades, bars.filter(is_positive("volume")), horizon)
        .groupBy(*_ENTRY_KEY)
        .agg(sort_array(collect_list(liquidity)).alias("offers"))
    )
    initial_state = build_state(lit(0).cast("bigint"), lit(0.0), lit(0))
    return (
        join_lookup(
            trades.filter(col("shares") > 0),
            liquidity_by_entry,
            _ENTRY_KEY,
            "left",
            width=horizon,
        )
        .withColumn(
            "order",
            coalesce(aggregate("offers", initial_state, apply_fill), initial_state),
        )
        .select(
            "trade_id",
            "run_id",
            "shares",
            "order.filled",
            "order.bars_used",
            try_divide("order.paid", "order.filled").alias("fill_price"),
        )
    )


def session_spreads(bars: DataFrame) -> DataFrame:
    """Estimate each session's bid-ask ``spread`` as a fraction of price, using Roll (1984).

    Bid-ask bounce makes consecutive returns negatively correlated. The spread is
    ``2 * sqrt(-covariance)``, or 0 if the covariance is non-negative. At least two ``return_pairs``
    are required, and their count indicates how reliable the estimate is.
    """
    neg_covariance = greatest(-covar_samp("move", "earlier_move"), lit(0.0))
    pair_count = count("earlier_move")
    return (
        with_log_returns(bars)
        .withColumn("earlier_move", lag("move").over(ordered_session_window()))
        .groupBy(*SESSION_KEY)
        .agg(
            when(pair_count > 1, 2 * sqrt(neg_covariance)).alias("spread"),
            pair_count.alias("return_pairs"),
        )
    )


def spread_costs(
    trades: DataFrame, spreads: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compare each trade's round-trip cost (half the entry-day spread per side) with flat slippage."""
    turnover = col("shares") * (col("entry_price") + col("exit_price"))
    dated_trades = trades.withColumn("trade_date", to_date("entry_time"))
    return join_lookup(dated_trades, spreads, SESSION_KEY, "left").select(
        "trade_id",
        "run_id",
        "spread",
        (turnover * col("spread") / 2).alias("spread_cost"),
        (turnover * strategy.slippage_pct).alias("assumed_cost"),
        zeroifnull("return_pairs").alias("return_pairs"),
    )


def next_print_slippage(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute slippage against the symbol's first same-day print at or after each entry.

    Only the first print of a minute can match, unless an entry falls inside that minute, so nearly
    all ticks are dropped before any shuffle. The forward as-of join then runs as a scan instead of a
    pairwise join: entries and prints are unioned, and each entry is backfilled from the next print.
    """
    minute = clock.epoch_minute("ts").alias("minute")
    priced_trades = trades.filter(is_positive("entry_price"))
    entries = priced_trades.select("symbol", col("entry_time").alias("ts")).distinct()
    split_minutes = broadcast_if_small(
        entries.filter(col("ts") > clock.floor_time("ts", 1))
        .select("symbol", minute, lit(True).alias("split"))
        .distinct()
    )
    candidate_prints = (
        ticks.filter(is_positive("price"))
        .select("*", minute)
        .join(split_minutes, ["symbol", "minute"], "left")
        .groupBy("symbol", "minute", when(col("split"), col("ts")))
        .agg(F.min(struct("ts", "tick_id", "price")).alias("tick"))
        .select("symbol", "tick.ts", "tick")
    )
    timeline = candidate_prints.unionByName(
        entries, allowMissingColumns=True
    ).withColumns(
        {
            "day": to_date("ts"),
            "rewind": -clock.epoch_micros("ts"),
            "is_entry": col("tick").isNull(),
        }
    )
    reverse_series = BlockedSeries(["symbol", "day"], ["rewind", "is_entry"])
    matches = (
        reverse_series.with_previous(
            reverse_series.with_even_blocks(timeline), "tick", "match"
        )
        .filter(col("is_entry") & col("match").isNotNull())
        .select("symbol", col("ts").alias("entry_time"), "match")
    )
    slippage = col("match.price") - col("entry_price")
    return join_lookup(priced_trades, matches, _ENTRY_KEY).select(
        "trade_id",
        "match.tick_id",
        col("match.ts").alias("tick_time"),
        col("match.price").alias("tick_price"),
        slippage.alias("slippage"),
        (slippage * col("shares")).alias("slippage_cost"),
    )


def _bars_after_entries(trades: DataFrame, bars: DataFrame, horizon: int) -> DataFrame:
    """Join each distinct entry to its symbol's positive closes in the next ``horizon`` minutes.

    Bucketing timestamps by the horizon length turns the range join into an equi-join on two buckets
    per entry.
    """
    horizon_micros = horizon * clock.MICROS_PER_MINUTE
    entry_micros = col("start")
    bar_micros = col("at")
    bucket = floor_div(entry_micros, horizon_micros)
    bucketed_bars = (
        bars.select(
            "symbol", clock.epoch_micros("ts").alias("at"), "row_id", "close", "volume"
        )
        .filter(is_positive("close"))
        .withColumn("bucket", floor_div(bar_micros, horizon_micros))
    )
    return (
        trades.select(*_ENTRY_KEY)
        .distinct()
        .withColumn("start", clock.epoch_micros("entry_time"))
        .withColumn("bucket", explode(array(bucket, bucket + 1)))
        .join(bucketed_bars, ["symbol", "bucket"])
        .filter(
            (bar_micros >= entry_micros) & (bar_micros < entry_micros + horizon_micros)
        )
    )
