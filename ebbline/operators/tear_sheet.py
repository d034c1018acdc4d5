"""Builds performance tear sheet tables that compare multiple runs with a benchmark.

The benchmark is sampled on each run's dates and treated as an additional equity curve, so the same
code computes the strategy and benchmark values in every table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    covar_samp,
    date_sub,
    datediff,
    explode,
    first,
    kurtosis,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile,
    power,
    row_number,
    skewness,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_samp,
    when,
)

from ebbline.functions.numbers import (
    finite_or_null,
    pct_change,
    sample_stddev,
    sharpe_ratio,
    sum_or_zero,
)
from ebbline.operators import curves, risk
from ebbline.session import materialize
from ebbline.settings import TRADING_DAYS_PER_YEAR

SHEET_KEY = ["run_id", "section", "period_start", "metric"]
# Fraction of days in each tail of the return distribution.
TAIL_PROBABILITY = 0.05
# Each daily row expands to about 15 values, so tasks are sized by row count, not shuffle bytes.
DAYS_PER_TASK = 50_000
_DAYS_PER_CALENDAR_YEAR = 365.25
_QUANTILES = {
    "min": 0.0,
    "lower_quartile": 0.25,
    "median": 0.5,
    "upper_quartile": 0.75,
    "max": 1.0,
}


def build_sheet_tables(days: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Build all tear sheet tables as one long-format DataFrame keyed by ``SHEET_KEY``.

    ``strategy`` and ``benchmark`` hold a ``metric``'s value for the run and the benchmark, or null
    where it is undefined. ``section`` identifies the table:

    - ``metrics``: return, risk, tail, win and drawdown metrics for the whole run.
    - ``trailing_returns``: month to date, three and six months, year to date and one year.
    - ``versus_benchmark``: beta, alpha, correlation, tracking error and information ratio.
    - ``return_quantiles``: the distribution of daily, weekly, monthly and yearly returns.
    - ``weekly_returns``, ``monthly_returns``, ``yearly_returns``: by ``period_start``.
    - ``drawdowns``: depth and duration of each drawdown, by start date.
    - ``daily``: return, cumulative return and drawdown for each date.
    - ``rolling``: return, volatility, Sharpe ratio and beta over a trailing one-month window.

    Args:
        days: Daily equity curves, as returned by :func:`ebbline.operators.curves.daily_returns`.
        benchmark: Closing prices, as returned by :func:`ebbline.operators.risk.benchmark_closes`.
    """
    joined = materialize(days.drop("ret").join(benchmark, "trade_date", "left"))
    num_partitions = sheet_task_count(joined)

    def repartition_by_run(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "run_id")

    all_curves = joined.unpivot(
        ["run_id", "trade_date"], ["equity", "close"], "series", "value"
    ).select(
        _curve_id(col("series") == "close"), "trade_date", col("value").alias("equity")
    )
    all_curves = curves.with_daily_return(
        repartition_by_run(all_curves.dropna(subset="equity"))
    )
    all_curves = repartition_by_run(materialize(risk.with_drawdown(all_curves)))
    relative_curves = risk.relative_curve(
        repartition_by_run(joined.drop("close")), benchmark
    )
    relative_curves = repartition_by_run(
        materialize(relative_curves.withColumn("run_id", _curve_id(lit(False))))
    )
    period_returns = materialize(
        reduce(
            DataFrame.union,
            [
                curves.period_returns(all_curves, unit).withColumn(
                    "grain", lit(f"{unit}ly")
                )
                for unit in ("week", "month", "year")
            ],
        )
    )

    cumulative_return = pct_change(
        "equity", first("equity").over(curves.run_date_window())
    )
    daily_metrics = all_curves.select(
        "run_id",
        "trade_date",
        "ret",
        cumulative_return.alias("cumulative_return"),
        "drawdown",
    )
    period_metrics = period_returns.select(
        "run_id",
        concat("grain", lit("_returns")).alias("section"),
        "period_start",
        lit("ret").alias("metric"),
        col("ret").alias("value"),
    )
    sections = [
        _unpivot_metrics("metrics", _compute_metrics(all_curves)),
        _unpivot_metrics("metrics", _month_metrics(period_returns)),
        _unpivot_metrics("trailing_returns", _trailing_returns(all_curves)),
        _unpivot_metrics("versus_benchmark", _benchmark_metrics(relative_curves)),
        _return_quantiles(all_curves, period_returns),
        period_metrics,
        _unpivot_metrics("drawdowns", _drawdowns(all_curves)),
        _unpivot_metrics("daily", daily_metrics),
        _unpivot_metrics("rolling", risk.rolling_performance(all_curves)),
        _unpivot_metrics("rolling", _rolling_beta(relative_curves)),
    ]
    is_benchmark = col("run_id.is_benchmark")
    value = finite_or_null("value")
    return (
        reduce(DataFrame.unionByName, sections)
        .withColumn("id", col("run_id.id"))
        .repartition(num_partitions, "id", "section")
        .groupBy("id", *SHEET_KEY[1:])
        .agg(
            F.max(when(~is_benchmark, value)).alias("strategy"),
            F.max(when(is_benchmark, value)).alias("benchmark"),
        )
        .withColumnRenamed("id", "run_id")
    )


def sheet_task_count(days: DataFrame) -> int:
    """Return a task count that bounds the daily rows per task. ``days`` should be materialized."""
    row_count = days.count()
    cores = days.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / DAYS_PER_TASK),
        min(cores, 1 + cores * row_count // DAYS_PER_TASK),
    )


def _curve_id(is_benchmark: Column) -> Column:
    """Build a composite ``run_id`` that distinguishes a run from its copy of the benchmark."""
    return struct(col("run_id").alias("id"), is_benchmark.alias("is_benchmark")).alias(
        "run_id"
    )


def _unpivot_metrics(section: str, df: DataFrame) -> DataFrame:
    """Unpivot a table keyed by run, and optionally by ``trade_date``, to one row per metric."""
    metrics = [name for name in df.columns if name not in ("run_id", "trade_date")]
    period_start = (
        col("trade_date") if "trade_date" in df.columns else lit(None).cast("date")
    )
    return df.select(
        "run_id",
        lit(section).alias("section"),
        period_start.alias("period_start"),
        *[col(name).cast("double") for name in metrics],
    ).unpivot(SHEET_KEY[:-1], metrics, "metric", "value")


def _compute_metrics(days: DataFrame) -> DataFrame:
    ret = col("ret")
    trade_date = col("trade_date")
    drawdown = col("drawdown")
    gain = when(ret > 0, ret)
    loss = when(ret < 0, ret)
    run_window = Window.partitionBy("run_id")
    date_window = curves.run_date_window()

    def streak_length(value: Column) -> Column:
        return col("row") - F.max(when(value.isNull(), col("row"))).over(date_window)

    days = days.withColumn("row", row_number().over(date_window)).withColumns(
        {
            "low_tail": percentile(ret, TAIL_PROBABILITY).over(run_window),
            "high_tail": percentile(ret, 1 - TAIL_PROBABILITY).over(run_window),
            "win_streak": streak_length(gain),
            "loss_streak": streak_length(loss),
            "days_under": datediff(
                trade_date, F.max(when(drawdown == 0, trade_date)).over(date_window)
            ),
        }
    )
    metrics = risk.risk_aggregates()
    total_return = metrics["total_return"]
    drawdown_depth = -metrics["max_drawdown"]
    years = datediff(F.max(trade_date), F.min(trade_date)) / _DAYS_PER_CALENDAR_YEAR
    cagr = power(1 + total_return, try_divide(lit(1), years)) - 1
    win_rate = try_divide(count(gain), count(gain) + count(loss))
    payoff_ratio = try_divide(avg(gain), -avg(loss))
    has_variance = sample_stddev(ret) > 0
    metrics |= {
        "cagr": cagr,
        "calmar": try_divide(cagr, drawdown_depth),
        "recovery_factor": try_divide(total_return, drawdown_depth),
        "ulcer_index": sqrt(avg(drawdown * drawdown)),
        "longest_drawdown_days": F.max("days_under"),
        "mean_day": avg(ret),
        "skew": when(has_variance, skewness(ret)),
        "kurtosis": when(has_variance, kurtosis(ret)),
        "value_at_risk": F.max("low_tail"),
        "expected_shortfall": avg(when(ret <= col("low_tail"), ret)),
        "tail_ratio": F.abs(try_divide(F.max("high_tail"), F.max("low_tail"))),
        "time_in_market": try_divide(count(gain) + count(loss), count(ret)),
        "win_day_share": win_rate,
        "avg_up_day": avg(gain),
        "avg_down_day": avg(loss),
        "payoff_ratio": payoff_ratio,
        "profit_factor": try_divide(sum_or_zero(gain), -F.sum(loss)),
        "gain_to_pain": try_divide(F.sum(ret), -F.sum(loss)),
        "kelly_fraction": win_rate - try_divide(1 - win_rate, payoff_ratio),
        "max_consecutive_wins": F.max("win_streak"),
        "max_consecutive_losses": F.max("loss_streak"),
    }
    return days.groupBy("run_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def _month_metrics(period_returns: DataFrame) -> DataFrame:
    ret = col("ret")
    return (
        period_returns.filter(col("grain") == "monthly")
        .groupBy("run_id")
        .agg(
            F.max(ret).alias("best_month"),
            F.min(ret).alias("worst_month"),
            avg(when(ret > 0, ret)).alias("avg_up_month"),
            avg(when(ret < 0, ret)).alias("avg_down_month"),
            F.max("profitable_share").alias("win_month_share"),
        )
    )


def _trailing_returns(days: DataFrame) -> DataFrame:
    """Compute trailing returns as of each curve's last date, capping horizons at its length."""
    trade_date = col("trade_date")
    end_date = col("end")
    base_dates = {
        "month_to_date": date_sub(trunc(end_date, "month"), 1),
        "three_months": add_months(end_date, -3),
        "six_months": add_months(end_date, -6),
        "year_to_date": date_sub(trunc(end_date, "year"), 1),
        "one_year": add_months(end_date, -12),
    }

    def return_since(base_date: Column) -> Column:
        base_equity = max_by("equity", when(trade_date <= base_date, trade_date))
        return pct_change(
            max_by("equity", trade_date),
            coalesce(base_equity, min_by("equity", trade_date)),
        )

    return (
        days.withColumn("end", F.max(trade_date).over(Window.partitionBy("run_id")))
        .groupBy("run_id")
        .agg(
            *[
                return_since(base_date).alias(name)
                for name, base_date in base_dates.items()
            ]
        )
    )


def _benchmark_metrics(relative_curves: DataFrame) -> DataFrame:
    tracking_metrics = relative_curves.groupBy("run_id").agg(
        (sample_stddev("excess_ret") * risk.ANNUALIZATION_FACTOR).alias(
            "tracking_error"
        ),
        sharpe_ratio("excess_ret", TRADING_DAYS_PER_YEAR).alias("information_ratio"),
    )
    return (
        risk.benchmark_statistics(relative_curves)
        .withColumn("r_squared", col("correlation") ** 2)
        .join(tracking_metrics, "run_id")
    )


def _return_quantiles(days: DataFrame, period_returns: DataFrame) -> DataFrame:
    returns = period_returns.select("run_id", "grain", "ret").union(
        days.select("run_id", lit("daily"), "ret")
    )
    quantiles = percentile("ret", list(_QUANTILES.values()))
    return (
        returns.groupBy("run_id", "grain")
        .agg(map_from_arrays(lit(list(_QUANTILES)), quantiles).alias("quantiles"))
        .select("run_id", "grain", explode("quantiles").alias("name", "value"))
        .select(
            "run_id",
            lit("return_quantiles").alias("section"),
            lit(None).cast("date").alias("period_start"),
            concat_ws("_", "grain", "name").alias("metric"),
            "value",
        )
    )


def _drawdowns(days: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("run_id").orderBy("depth", "start_date")
    return risk.drawdown_periods(days).select(
        "run_id",
        col("start_date").alias("trade_date"),
        "depth",
        "days",
        row_number().over(rank_window).alias("rank"),
        datediff("trough_date", "start_date").alias("days_to_trough"),
        datediff("recovery_date", "start_date").alias("days_to_recovery"),
    )


def _rolling_beta(relative_curves: DataFrame) -> DataFrame:
    window = curves.run_date_window().rowsBetween(1 - risk.TRADING_DAYS_PER_MONTH, 0)
    covariance = covar_samp("strategy_ret", "benchmark_ret").over(window)
    beta = try_divide(covariance, var_samp("benchmark_ret").over(window))
    is_full_window = count("benchmark_ret").over(window) == risk.TRADING_DAYS_PER_MONTH
    return relative_curves.select(
        "run_id", "trade_date", when(is_full_window, beta).alias("rolling_beta")
    ).filter(col("rolling_beta").isNotNull())
