"""Bootstrap confidence intervals for performance metrics, from each run's daily returns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from ebbline.session import ship_modules_with_tasks
from ebbline.settings import TRADING_DAYS_PER_YEAR

ship_modules_with_tasks(__name__)

METRICS = ("total_return", "sharpe", "max_drawdown")
# Enough resamples to estimate a 5% tail probability with a standard error of 0.3 percentage points.
NUM_RESAMPLES = 5000
_RESAMPLE_BATCH_SIZE = 250


def performance_intervals(
    daily_returns: DataFrame, tail: float = 0.05, histories: int = NUM_RESAMPLES
) -> DataFrame:
    """Return the ``observed`` value and bootstrap confidence interval for each run and metric.

    Runs with fewer than two returns are excluded. Each resample draws as many returns as the run
    has, with replacement. Sampling is seeded by ``run_id``, so results are reproducible. A run's
    returns are collected into one row, whose size is bounded by the number of calendar days.

    Args:
        daily_returns: Output of :func:`ebbline.operators.curves.daily_returns`.
        tail: Fraction of resamples in each tail, below ``low`` and above ``high``.
        histories: Number of bootstrap resamples.
    """
    sorted_returns = sort_array(collect_list(struct("trade_date", "ret")))
    # Rows are small but expensive to process, so fix the partition count to prevent AQE coalescing.
    num_partitions = 4 * daily_returns.sparkSession.sparkContext.defaultParallelism
    return (
        daily_returns.filter(col("ret").isNotNull())
        .groupBy("run_id")
        .agg(sorted_returns["ret"].alias("returns"))
        .filter(F.size("returns") > 1)
        .repartition(num_partitions, "run_id")
        .mapInArrow(
            partial(_compute_confidence_intervals, tail, histories),
            "run_id bigint, metric string, days bigint, observed double, low double, high double",
        )
    )


def _compute_confidence_intervals(
    tail: float, histories: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_sizes = np.diff([*range(0, histories, _RESAMPLE_BATCH_SIZE), histories])
    for batch in batches:
        for run_id, returns in zip(batch["run_id"].to_pylist(), batch["returns"]):
            returns, rng = returns.values.to_numpy(), np.random.default_rng(
                run_id % 2**64
            )
            metrics = [
                _compute_metrics(rng.choice(returns, (size, len(returns))))
                for size in batch_sizes
            ]
            low, high = np.quantile(
                np.hstack(metrics), [tail, 1 - tail], 1, method="inverted_cdf"
            )
            yield pa.record_batch(
                {
                    "run_id": [run_id] * len(METRICS),
                    "metric": METRICS,
                    "days": [len(returns)] * len(METRICS),
                    "observed": _compute_metrics(returns[None]).ravel(),
                    "low": low,
                    "high": high,
                }
            )


def _compute_metrics(histories: np.ndarray) -> np.ndarray:
    """Compute ``METRICS`` for each row of returns, as an array of shape (metrics, histories)."""
    curves = np.cumprod(1 + histories, axis=1)
    peaks = np.maximum(np.maximum.accumulate(curves, axis=1), 1)
    has_variance = histories.min(axis=1) < histories.max(axis=1)
    stddevs = np.where(has_variance, histories.std(axis=1, ddof=1), 1)
    sharpe = np.where(has_variance, histories.mean(axis=1) / stddevs, 0)
    annualized_sharpe = sharpe * math.sqrt(TRADING_DAYS_PER_YEAR)
    return np.stack(
        (curves[:, -1] - 1, annualized_sharpe, (curves / peaks).min(axis=1) - 1)
    )
