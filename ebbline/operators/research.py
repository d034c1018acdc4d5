"""Signal research: parameter sensitivity and mean-reversion analysis."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    floor,
    inline,
    lead,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions import rules
from ebbline.functions.numbers import (
    pct_change,
    positive_or_null,
    sample_stddev,
    sum_or_zero,
)
from ebbline.operators import daily, trades
from ebbline.operators.sessions import SESSION_KEY, ordered_session_window
from ebbline.settings import DEFAULT_STRATEGY, TOLERANCE, Strategy

# Default parameter grids.
THRESHOLDS = (0.65, 1.0, 1.5, 2.0, 2.5)
STOPS = (0.005, 0.01, 0.02, 0.022)
TARGETS = (0.005, 0.01, 0.02, 0.1)
HORIZONS = (1, 5, 15, 30, 60)
# PnL values within this tolerance are treated as tied.
PROFIT_TIE_TOLERANCE = 1e-6


def summarize_thresholds(sweep_trades: DataFrame) -> DataFrame:
    """Aggregate trade count, win count and PnL by entry threshold and symbol."""
    return sweep_trades.groupBy("threshold", "symbol").agg(
        count("*").alias("trades"),
        count_if(col("pnl") > 0).alias("wins"),
        F.sum("pnl").alias("pnl"),
        F.sum("pnl_net").alias("pnl_net"),
    )


def stop_target_grid(
    steps: DataFrame,
    stops: Sequence[float] = STOPS,
    targets: Sequence[float] = TARGETS,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Summarize exit reasons, wins and net PnL of the same entries for each stop/target pair."""
    grid_cols = ["stop_pct", "target_pct"]
    grid_values = zip(grid_cols, zip(*product(stops, targets)))
    grid = inline(
        arrays_zip(*[lit(list(values)).alias(name) for name, values in grid_values])
    )
    positions = trades.with_long_entry(steps).select("*", grid)
    closed = trades.close_positions(
        positions, trades.ExitRule(*grid_cols), col("daily_close"), grid_cols
    )
    exit_reason = col("exit_reason")
    return (
        closed.unionByName(
            steps.sparkSession.range(1).select(grid), allowMissingColumns=True
        )
        .groupBy(*grid_cols)
        .agg(
            count_if(exit_reason == "stop").alias("stops"),
            count_if(exit_reason == "target").alias("targets"),
            count_if(exit_reason == "eod").alias("eods"),
            count_if(col("exit_price") > col("entry_price")).alias("wins"),
            sum_or_zero(rules.net_pnl(strategy.cost_rate)).alias("pnl_net"),
        )
    )


def walk_forward(
    sweep_trades: DataFrame,
    sessions: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    train_weekdays: int = 20,
) -> DataFrame:
    """Select a threshold for each session and return its out-of-sample result.

    The threshold with the highest net PnL over the previous ``train_weekdays`` is selected.
    Ties go to the smallest threshold, which is therefore the default when there is no history.
    """
    pnl_cols = {threshold: f"pnl_{i}" for i, threshold in enumerate(sorted(thresholds))}
    session_pnl = sweep_trades.groupBy(*SESSION_KEY).agg(
        *[
            F.sum(when(col("threshold") == threshold, col("pnl_net"))).alias(name)
            for threshold, name in pnl_cols.items()
        ]
    )
    train_window = daily.weekday_range_window(-train_weekdays, -1)
    options = [
        struct(
            lit(float(threshold)).alias("threshold"),
            coalesce(F.sum(name).over(train_window), lit(0.0)).alias("train_pnl_net"),
            col(name).isNotNull().alias("traded"),
            zeroifnull(name).alias("test_pnl_net"),
        )
        for threshold, name in pnl_cols.items()
    ]
    pnl_cutoff = array_max("options.train_pnl_net") - PROFIT_TIE_TOLERANCE
    best_option = F.filter(
        "options", lambda option: option["train_pnl_net"] >= pnl_cutoff
    )[0]
    return (
        sessions.join(session_pnl, SESSION_KEY, "left")
        .withColumn("options", array(*options))
        .withColumn("choice", best_option)
        .select(*SESSION_KEY, "choice.*")
    )


def lookahead_bias(hindsight_trades: DataFrame, causal_trades: DataFrame) -> DataFrame:
    """Compare trade counts and net PnL with and without look-ahead, by symbol and month."""
    trade_logs = {"hindsight": hindsight_trades, "causal": causal_trades}
    hindsight_pnl, causal_pnl = (
        df.select(*SESSION_KEY, col("pnl_net").alias(name))
        for name, df in trade_logs.items()
    )
    return (
        hindsight_pnl.unionByName(causal_pnl, allowMissingColumns=True)
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            *[count(name).alias(f"{name}_trades") for name in trade_logs],
            *[sum_or_zero(name).alias(f"{name}_pnl_net") for name in trade_logs],
        )
        .withColumn("bias", col("hindsight_pnl_net") - col("causal_pnl_net"))
    )


def forward_returns(
    scored_bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Aggregate open-to-open returns after each fill by ``z`` bucket (width 0.5) and horizon."""

    def lead_open(offset: int) -> Column:
        return lead("quote", offset).over(ordered_session_window())

    forward_prices = [
        struct(lit(horizon).alias("horizon"), lead_open(1 + horizon).alias("later"))
        for horizon in horizons
    ]
    z_band = floor(2 * col("z") + TOLERANCE).cast("int")
    return (
        scored_bars.withColumn("quote", positive_or_null("open"))
        .select(
            "z", lead_open(1).alias("fill"), array(*forward_prices).alias("outcomes")
        )
        .select("z", "fill", inline("outcomes"))
        .dropna()
        .groupBy(z_band.alias("z_band"), "horizon")
        .agg(
            count("*").alias("observations"),
            avg(pct_change("later", "fill")).alias("mean_return"),
            avg((col("later") > col("fill")).cast("double")).alias("up_share"),
        )
    )


def half_lives(scored_bars: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit a least-squares AR(1) model to each symbol's ``z`` and compute its half-life."""
    x_stddev = sample_stddev("z")
    y_stddev = sample_stddev("next_z")
    covariance = when(y_stddev > 0, covar_samp("z", "next_z")).otherwise(0.0)
    slope = try_divide(covariance, x_stddev * x_stddev)
    is_mean_reverting = (col("slope") > 0) & (col("slope") < 1)
    return (
        scored_bars.select(
            "symbol", "z", lead("z").over(ordered_session_window()).alias("next_z")
        )
        .dropna()
        .groupBy("symbol")
        .agg(
            count("*").alias("pairs"),
            slope.alias("slope"),
            (avg("next_z") - slope * avg("z")).alias("intercept"),
            (try_divide(covariance, x_stddev * y_stddev) ** 2).alias("r_squared"),
        )
        .filter(col("pairs") >= min_pairs)
        .withColumn("half_life", when(is_mean_reverting, -math.log(2) / log("slope")))
    )


def approx_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles of ``value_col`` per ``key_col``, accurate to within ``rank_error``.

    Sketches are built map-side and then merged, so skewed keys are safe. They are sized for a
    quarter of the allowed error, which leaves room for the error introduced by merging.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(value_col, quantiles, math.ceil(4 / rank_error))
    return (
        df.select(key_col, value_col)
        .filter(col(value_col).isNotNull())
        .groupBy(key_col)
        .agg(
            count("*").alias("observations"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            key_col, "observations", explode("estimates").alias("percentile", value_col)
        )
        .select(key_col, "percentile", "observations", value_col)
    )
