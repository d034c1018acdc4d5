"""Volatility regimes: cluster sessions by volatility and select a threshold for each cluster.

Optimal one-dimensional k-means clusters are intervals, which dynamic programming finds exactly
without random initialization. The solver runs on a Spark-built histogram, not on the session rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    get,
    last,
    lit,
    log,
    median,
    unix_date,
    var_pop,
    when,
)

from ebbline.functions.numbers import sum_or_zero
from ebbline.operators import indicators
from ebbline.operators.research import PROFIT_TIE_TOLERANCE, THRESHOLDS
from ebbline.operators.sessions import SESSION_KEY
from ebbline.settings import DEFAULT_STRATEGY

NUM_REGIMES = 3
# Each refinement splits the histogram bins with the largest sum of squared errors (SSE) into this
# many new bins in total.
_NEW_BINS_PER_PASS = 1024
_BINS_TO_SPLIT = 16
_MAX_REFINEMENTS = 16
# If the within-bin SSE is below this fraction of the within-cluster SSE, the clustering is within
# about 3% of optimal.
_WITHIN_BIN_TOLERANCE = 2e-4
_MAX_POLISHES = 100
_CENTER_TOLERANCE = 1e-3


def session_volatility(
    bars: DataFrame, min_bars: int = DEFAULT_STRATEGY.intraday_lookback
) -> DataFrame:
    """Compute ``log_volatility`` (log of median bar volatility) for sessions with enough bars."""
    return (
        indicators.with_volatility(bars)
        .groupBy(*SESSION_KEY)
        .agg(
            log(median("volatility")).alias("log_volatility"),
            F.count("*").alias("bars"),
        )
        .where(col("bars") >= min_bars)
        .drop("bars")
    )


def fit_kmeans_centers(df: DataFrame, value: str, k: int = NUM_REGIMES) -> list[float]:
    """Return a column's ``k`` k-means centers, ascending; fewer if it has fewer distinct values.

    ``df`` is scanned several times, so it should be materialized.
    """
    low, high = df.select(F.min(value), F.max(value)).first()
    if low == high:
        return [] if low is None else [low]

    edges = np.linspace(low, high, _NEW_BINS_PER_PASS)
    for _ in range(_MAX_REFINEMENTS):
        bins = _histogram(df, value, edges)
        centers, cluster_sse = _find_optimal_intervals(bins, k)
        bin_sse = bins["spread"].sum()
        if bin_sse <= _WITHIN_BIN_TOLERANCE * cluster_sse and (
            bin_sse == 0 or len(centers) == k
        ):
            break
        worst_bins = bins.nlargest(_BINS_TO_SPLIT, "spread")
        new_edges = np.linspace(
            worst_bins["low"], worst_bins["high"], _NEW_BINS_PER_PASS // _BINS_TO_SPLIT
        )
        edges = np.append(edges, new_edges)
    else:
        raise ArithmeticError(
            f"{_MAX_REFINEMENTS} refinements left the histogram too coarse"
        )

    for _ in range(_MAX_POLISHES):
        means = df.groupBy(nearest_center(value, centers)).agg(avg(value)).collect()
        means = sorted(mean for _, mean in means)
        if len(means) == len(centers) and np.allclose(
            means, centers, 0, _CENTER_TOLERANCE
        ):
            return centers
        centers = means
    raise ArithmeticError(f"the centers still move after {_MAX_POLISHES} passes")


def nearest_center(value: Column | str, centers: Sequence[float]) -> Column:
    """Return the index of the center nearest to ``value``. Ties go to the lower center."""
    value = col(value) if isinstance(value, str) else value
    center_idx = when(value.isNotNull(), 0)
    for lower, upper in zip(centers, centers[1:]):
        center_idx += (F.abs(value - upper) < F.abs(value - lower)).cast("int")
    return center_idx


def with_regime(volatility: DataFrame, centers: Sequence[float]) -> DataFrame:
    """Add each session's ``regime`` and that regime's ``center``."""
    return volatility.withColumn(
        "regime", nearest_center("log_volatility", centers)
    ).withColumn("center", get(_as_array(centers), "regime"))


def regime_thresholds(
    sweep_trades: DataFrame,
    volatility: DataFrame,
    centers: Sequence[float],
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Aggregate trades and P&L by regime and threshold, flagging each regime's best as ``chosen``.

    To avoid look-ahead bias, a trade takes the regime of its symbol's latest *earlier* measured
    session, which is known before the open. Ties go to the smallest threshold.
    """
    prior_sessions = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    trades = (
        sweep_trades.select(*SESSION_KEY, "threshold", "pnl_net")
        .unionByName(volatility, allowMissingColumns=True)
        .withColumn(
            "known", last("log_volatility", ignorenulls=True).over(prior_sessions)
        )
        .dropna(subset=["threshold", "known"])
        .select(
            nearest_center("known", centers).alias("regime"), "threshold", "pnl_net"
        )
    )
    grid = (
        sweep_trades.sparkSession.range(len(centers))
        .select(col("id").cast("int").alias("regime"))
        .withColumn("threshold", explode(_as_array(thresholds)))
    )
    regime_window = Window.partitionBy("regime")
    best_threshold = when(
        col("pnl_net") >= col("best") - PROFIT_TIE_TOLERANCE, col("threshold")
    )
    return (
        trades.unionByName(grid, allowMissingColumns=True)
        .groupBy("regime", "threshold")
        .agg(
            F.count("pnl_net").alias("trades"), sum_or_zero("pnl_net").alias("pnl_net")
        )
        .withColumn("best", F.max("pnl_net").over(regime_window))
        .withColumn(
            "chosen", col("threshold") == F.min(best_threshold).over(regime_window)
        )
        .withColumn("center", get(_as_array(centers), "regime"))
        .select("regime", "threshold", "center", "trades", "pnl_net", "chosen")
    )


def _as_array(numbers: Sequence[float]) -> Column:
    return lit([float(number) for number in numbers]).cast("array<double>")


def _histogram(df: DataFrame, value: str, edges: np.ndarray) -> pd.DataFrame:
    """Collect statistics for the non-empty bins, in order. ``edges`` bounds the result size."""
    splits = [-np.inf, *np.unique(edges).tolist(), np.inf]
    sse = when(F.min(value) < F.max(value), var_pop(value) * F.count("*")).otherwise(
        0.0
    )
    bins = (
        Bucketizer(splits=splits, inputCol=value, outputCol="cell")
        .transform(df)
        .groupBy("cell")
        .agg(
            F.count("*").alias("rows"),
            avg(value).alias("mean"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            sse.alias("spread"),
        )
    )
    return bins.toPandas().sort_values("cell")


def _find_optimal_intervals(bins: pd.DataFrame, k: int) -> tuple[list[float], float]:
    """Return the centers and total SSE of the optimal split of the bins into intervals."""
    weights = bins["rows"].to_numpy(float)
    means = bins["mean"].to_numpy()
    centered = means - np.average(means, weights=weights)
    count, total, squares = (
        np.cumsum(np.r_[0.0, weights * centered**power]) for power in range(3)
    )

    cost = np.r_[0.0, np.full(len(bins), np.inf)]
    splits: list[list[int]] = [[] for _ in cost]
    for _ in range(min(k, len(bins))):
        for end in range(len(bins), 0, -1):
            mean_correction = (total[end] - total[:end]) ** 2 / (
                count[end] - count[:end]
            )
            candidate_costs = (
                cost[:end] + squares[end] - squares[:end] - mean_correction
            )
            start = int(candidate_costs.argmin())
            cost[end], splits[end] = candidate_costs[start], [*splits[start], start]
        cost[0] = np.inf

    centers = np.add.reduceat(weights * means, splits[-1]) / np.add.reduceat(
        weights, splits[-1]
    )
    return centers.tolist(), max(cost[-1], 0.0) + bins["spread"].sum()
