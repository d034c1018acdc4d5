"""Risk metrics for daily equity curves with ``run_id``, ``trade_date``, ``equity`` and ``ret``.

The risk-free rate is 0 throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    covar_samp,
    datediff,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from ebbline.functions.numbers import (
    pct_change,
    is_positive,
    sample_stddev,
    sharpe_ratio,
)
from ebbline.operators.curves import run_date_window
from ebbline.settings import TRADING_DAYS_PER_YEAR

ANNUALIZATION_FACTOR = math.sqrt(TRADING_DAYS_PER_YEAR)
TRADING_DAYS_PER_MONTH = 21
# The initial bounds differ by a factor of at most the day count; this narrows them to about 1e-9.
_BISECTION_ITERATIONS = 32


def with_drawdown(daily_curves: DataFrame) -> DataFrame:
    """Add the running ``peak`` and the ``drawdown`` from it."""
    return daily_curves.withColumn(
        "peak", F.max("equity").over(run_date_window())
    ).withColumn("drawdown", pct_change("equity", "peak"))


def risk_aggregates() -> dict[str, Column]:
    """Return aggregate expressions by metric name, for one curve's :func:`with_drawdown` rows."""
    ret = col("ret")
    downside_deviation = sqrt(avg(when(ret > 0, 0.0).otherwise(ret * ret)))
    return {
        "days": count(ret),
        "total_return": pct_change(
            max_by("equity", "trade_date"), min_by("equity", "trade_date")
        ),
        "volatility": sample_stddev(ret) * ANNUALIZATION_FACTOR,
        "sharpe": sharpe_ratio(ret, TRADING_DAYS_PER_YEAR),
        "sortino": try_divide(avg(ret), downside_deviation) * ANNUALIZATION_FACTOR,
        "max_drawdown": F.min("drawdown"),
        "best_day": F.max(ret),
        "worst_day": F.min(ret),
    }


def risk_metrics(daily_curves: DataFrame) -> DataFrame:
    """Compute total return, volatility, Sharpe, Sortino, drawdown and best/worst day per run."""
    agg_exprs = [expr.alias(name) for name, expr in risk_aggregates().items()]
    return with_drawdown(daily_curves).groupBy("run_id").agg(*agg_exprs)


def drawdown_periods(daily_curves: DataFrame) -> DataFrame:
    """Return each run's drawdown periods. Equity equal to the prior peak counts as recovery."""
    in_drawdown = col("equity") < col("peak")
    trade_date = col("trade_date")
    return (
        with_drawdown(daily_curves)
        .withColumn("next_date", lead(trade_date).over(run_date_window()))
        .withColumn(
            "peak_date", F.max(when(~in_drawdown, trade_date)).over(run_date_window())
        )
        .filter(in_drawdown)
        .groupBy("run_id", "peak_date")
        .agg(
            F.min(trade_date).alias("start_date"),
            F.max(trade_date).alias("end_date"),
            min_by(trade_date, struct("equity", trade_date)).alias("trough_date"),
            max_by("next_date", trade_date).alias("recovery_date"),
            F.min("drawdown").alias("depth"),
            (datediff(F.max(trade_date), F.min(trade_date)) + 1).alias("days"),
        )
        .drop("peak_date")
    )


def rolling_performance(
    daily_curves: DataFrame, window_size: int = TRADING_DAYS_PER_MONTH
) -> DataFrame:
    """Compute each run's rolling return, volatility and Sharpe over ``window_size`` returns."""
    window = run_date_window().rowsBetween(1 - window_size, 0)
    stddev = stddev_samp("ret").over(window)
    return daily_curves.select(
        "run_id",
        "trade_date",
        pct_change("equity", lag("equity", window_size).over(run_date_window())).alias(
            "rolling_return"
        ),
        (stddev * ANNUALIZATION_FACTOR).alias("rolling_volatility"),
        (try_divide(avg("ret").over(window), stddev) * ANNUALIZATION_FACTOR).alias(
            "rolling_sharpe"
        ),
    ).filter(col("rolling_return").isNotNull())


def benchmark_closes(prices: DataFrame) -> DataFrame:
    """Return the most recently fetched positive benchmark ``close`` for each ``trade_date``."""
    return (
        prices.filter(is_positive("close"))
        .groupBy("trade_date")
        .agg(max_by("close", "fetched_at").alias("close"))
    )


def relative_curve(daily_curves: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute returns and cumulative growth of each run and the benchmark on their common dates."""

    def period_return(value_col: str) -> Column:
        return pct_change(value_col, lag(value_col).over(run_date_window()))

    def cumulative_growth(value_col: str) -> Column:
        return col(value_col) / first(value_col).over(run_date_window())

    return daily_curves.join(closes, "trade_date").select(
        "run_id",
        "trade_date",
        period_return("equity").alias("strategy_ret"),
        period_return("close").alias("benchmark_ret"),
        (period_return("equity") - period_return("close")).alias("excess_ret"),
        cumulative_growth("equity").alias("strategy_growth"),
        cumulative_growth("close").alias("benchmark_growth"),
    )


def benchmark_statistics(relative_curves: DataFrame) -> DataFrame:
    """Compute annualized excess return, beta, alpha and correlation per run.

    Expects the output of :func:`relative_curve`.
    """
    strategy_ret = col("strategy_ret")
    benchmark_ret = col("benchmark_ret")
    strategy_stddev = sample_stddev(strategy_ret)
    benchmark_stddev = sample_stddev(benchmark_ret)
    covariance = when(
        strategy_stddev > 0, covar_samp(strategy_ret, benchmark_ret)
    ).otherwise(0.0)
    beta = try_divide(covariance, benchmark_stddev * benchmark_stddev)
    return (
        relative_curves.filter(strategy_ret.isNotNull())
        .groupBy("run_id")
        .agg(
            count("*").alias("days"),
            (avg("excess_ret") * TRADING_DAYS_PER_YEAR).alias("excess_return"),
            beta.alias("beta"),
            (
                (avg(strategy_ret) - beta * avg(benchmark_ret)) * TRADING_DAYS_PER_YEAR
            ).alias("alpha"),
            try_divide(covariance, strategy_stddev * benchmark_stddev).alias(
                "correlation"
            ),
        )
    )


def drawdown_budget_scale(daily_curves: DataFrame, budget: float = 0.02) -> DataFrame:
    """Find the scale factor for each run's daily returns that makes its max drawdown ``budget``.

    Drawdown grows with the factor. It is at least the worst daily loss and at most the sum of all
    daily losses, which brackets the solution. Bisection runs as a column expression, one row per run.
    """

    def max_drawdown(factor: Column) -> Column:
        def apply_return(state: Column, ret: Column) -> Column:
            level = state["level"] * greatest(1 + factor * ret, lit(0.0))
            return _named_struct(
                level=least(level, lit(1.0)), low=least(level, state["low"])
            )

        initial_state = _named_struct(level=lit(1.0), low=lit(1.0))
        return aggregate(
            "returns", initial_state, apply_return, lambda state: state["low"] - 1
        )

    def geometric_midpoint(bracket: Column) -> Column:
        return sqrt(bracket["low"] * bracket["high"])

    def bisect(bracket: Column, _: Column) -> Column:
        mid = geometric_midpoint(bracket)
        lower = _named_struct(low=bracket["low"], high=mid)
        upper = _named_struct(low=mid, high=bracket["high"])
        return when(max_drawdown(mid) < -budget, lower).otherwise(upper)

    loss = when(col("ret") < 0, -col("ret"))
    scale = aggregate(
        array_repeat(lit(0), _BISECTION_ITERATIONS),
        "bracket",
        bisect,
        geometric_midpoint,
    )
    return (
        daily_curves.filter(col("ret").isNotNull())
        .groupBy("run_id")
        .agg(
            count("*").alias("days"),
            sort_array(collect_list(struct("trade_date", "ret")))["ret"].alias(
                "returns"
            ),
            _named_struct(low=budget / F.sum(loss), high=budget / F.max(loss)).alias(
                "bracket"
            ),
        )
        .select(
            "run_id",
            "days",
            max_drawdown(lit(1.0)).alias("max_drawdown"),
            when(col("bracket.low").isNotNull(), scale).alias("scale"),
        )
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
