"""Capital allocation across a run's symbols, based on their trailing daily PnL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    to_date,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from ebbline.functions.numbers import sum_or_zero
from ebbline.operators.joins import join_lookup
from ebbline.operators.risk import ANNUALIZATION_FACTOR
from ebbline.session import materialize

RUN_SYMBOL_KEY = ["run_id", "symbol"]
# Dollar amounts below this are rounding noise.
EPSILON = 1e-6
MIN_DATES = 5
SCORE_LOOKBACK_DATES = 20


def profit_series(trades: DataFrame) -> DataFrame:
    """Return the daily PnL series for each run and symbol.

    ``dates`` holds the run's entry dates, ``profits`` the symbol's PnL on each, and ``first_date``
    the symbol's first entry date. Both arrays have at most one element per calendar day.
    """
    pnl_by_symbol = materialize(
        trades.groupBy(*RUN_SYMBOL_KEY, to_date("entry_time").alias("day"))
        .agg(sum_or_zero("pnl").alias("pnl"))
        .groupBy(*RUN_SYMBOL_KEY)
        .agg(
            map_from_entries(collect_list(struct("day", "pnl"))).alias("by_day"),
            F.min("day").alias("first_date"),
        )
    )
    run_dates = (
        pnl_by_symbol.select("run_id", explode(map_keys("by_day")).alias("day"))
        .groupBy("run_id")
        .agg(sort_array(collect_set("day")).alias("dates"))
    )
    profits = transform("dates", lambda day: zeroifnull(try_element_at("by_day", day)))
    return join_lookup(pnl_by_symbol, run_dates, ["run_id"], width=10).select(
        *RUN_SYMBOL_KEY, "first_date", "dates", profits.alias("profits")
    )


def sharpe_weights(
    trades: DataFrame, lookback: int = SCORE_LOOKBACK_DATES
) -> DataFrame:
    """Weight symbols on each run date in proportion to their Sharpe ratio over preceding dates."""
    window = _lookback_window(lookback)
    mean = avg("pnl").over(window)
    stddev = stddev_samp("pnl").over(window)
    above_epsilon = (stddev >= EPSILON) & (F.abs(mean) >= EPSILON)
    score = when(
        above_epsilon, try_divide(mean, stddev) * ANNUALIZATION_FACTOR
    ).otherwise(0.0)
    return _weights_by_score(_daily_profits(trades), score)


def drawdown_weights(
    trades: DataFrame, lookback: int = SCORE_LOOKBACK_DATES
) -> DataFrame:
    """Weight symbols on each run date by the ratio of trailing PnL to maximum drawdown.

    The drawdown is measured on cumulative PnL and floored at the mean absolute daily PnL, so that
    a symbol with no losses yet does not get an infinite score.
    """

    def make_state(drawdown: Column, max_drawdown: Column) -> Column:
        return struct(
            drawdown.alias("now"), greatest(drawdown, max_drawdown).alias("deepest")
        )

    def update_state(acc: Column, pnl: Column) -> Column:
        return make_state(greatest(acc["now"] - pnl, lit(0.0)), acc["deepest"])

    window = _lookback_window(lookback)
    daily_pnl = _daily_profits(trades).withColumns(
        {
            "recent": collect_list("pnl").over(window),
            "profit": F.sum("pnl").over(window),
            "swing": avg(F.abs("pnl")).over(window),
        }
    )
    max_drawdown = aggregate("recent", make_state(lit(0.0), lit(0.0)), update_state)[
        "deepest"
    ]
    ratio = try_divide("profit", greatest(max_drawdown, "swing"))
    return _weights_by_score(
        daily_pnl, when(F.abs("profit") >= EPSILON, ratio).otherwise(0.0)
    )


def with_normalized_weight(
    df: DataFrame, score: Column, keys: Sequence[str]
) -> DataFrame:
    """Set ``weight`` to ``score`` divided by its total per key, or 0 if that ratio is undefined."""
    df = materialize(df)
    totals = df.groupBy(*keys).agg(F.sum(score).alias("total"))
    weight = zeroifnull(try_divide(score, "total"))
    return join_lookup(df, totals, keys).withColumn("weight", weight).drop("total")


def _lookback_window(lookback: int) -> WindowSpec:
    return (
        Window.partitionBy(*RUN_SYMBOL_KEY)
        .orderBy("trade_date")
        .rowsBetween(-lookback, -1)
    )


def _daily_profits(trades: DataFrame) -> DataFrame:
    """Return PnL per run, symbol and date, exploding after the shuffle to keep it small."""
    return (
        profit_series(trades)
        .repartition(*RUN_SYMBOL_KEY)
        .select("*", posexplode("dates").alias("earlier_dates", "trade_date"))
        .withColumn("pnl", get("profits", "earlier_dates"))
    )


def _weights_by_score(daily_pnl: DataFrame, score: Column) -> DataFrame:
    """Score the symbols a run has already traded and normalize the positive scores to sum to 1."""
    run_date_key = ["run_id", "trade_date"]
    scores = (
        daily_pnl.withColumn("score", score)
        .filter(
            (col("earlier_dates") >= MIN_DATES)
            & (col("trade_date") > col("first_date"))
        )
        .select(*run_date_key, "symbol", "score")
    )
    return with_normalized_weight(scores, greatest("score", lit(0.0)), run_date_key)
