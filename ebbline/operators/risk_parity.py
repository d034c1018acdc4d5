"""Risk parity (equal risk contribution) weights for the symbols in each run.

The risk model is the covariance matrix of daily PnL with its off-diagonal entries halved. It has an
entry per *pair* of symbols and is never materialized. Let ``u[i]`` be a symbol's centered PnL scaled
to unit norm, and ``v[i]`` its weight times its standard deviation. Equal contributions then mean

    v[i] * (v[i] + u[i] . y) = 1,  where  y = sum of v[i] * u[i].

Given the portfolio series ``y``, each ``v[i]`` is the root of an independent quadratic. ``y`` has
only one entry per date and minimizes a strictly convex function whose value, gradient and Hessian
are sums over symbols. Newton's method therefore needs only sums: a small run is solved in a single
task, and a large run is split into shards whose partial sums are aggregated at every iteration.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from ebbline.operators.allocation import (
    MIN_DATES,
    EPSILON,
    RUN_SYMBOL_KEY,
    profit_series,
    with_normalized_weight,
)
from ebbline.operators.joins import join_lookup
from ebbline.session import materialize, ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# Number of PnL values that one task holds in memory at a time: 16 MB of doubles.
SHARD_CELLS = 2_000_000
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-8
_SHARD_KEY = ["run_id", "shard"]
_NEWTON_STATE_SCHEMA = (
    "run_id bigint, y array<double>, base array<double>, best double, done boolean"
)


class _NewtonState(NamedTuple):
    """Newton solver state: the next iterate, and the best point and objective value so far."""

    y: np.ndarray
    base: np.ndarray
    best: float = np.inf
    done: bool = False


def equal_risk_weights(trades: DataFrame, shard_cells: int = SHARD_CELLS) -> DataFrame:
    """Compute ``pnl_std`` and the risk parity ``weight`` for each run and symbol.

    Symbols with constant PnL and runs with fewer than ``MIN_DATES`` dates are excluded.
    """

    def array_sum(values):
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    num_dates = F.size("profits")
    sum_of_squares = array_sum(
        transform("profits", lambda pnl: (pnl - col("mean")) ** 2)
    )
    series = materialize(
        profit_series(trades)
        .where(F.size("dates") >= MIN_DATES)
        .withColumn("mean", array_sum("profits") / num_dates)
        .select(
            *RUN_SYMBOL_KEY,
            "profits",
            "mean",
            sqrt(sum_of_squares / (num_dates - 1)).alias("pnl_std"),
        )
    ).where(col("pnl_std") > EPSILON)
    runs = series.groupBy("run_id").agg(
        ceil(F.sum(num_dates) / shard_cells).alias("shards"),
        F.max(num_dates).alias("dates"),
    )
    shard_id = pmod(xxhash64("symbol"), "shards")
    series = join_lookup(series, runs, ["run_id"]).withColumn("shard", shard_id)

    schema = "run_id bigint, symbol string, pnl_std double, weight double"
    is_large = col("shards") > 1
    weights = (
        series.where(~is_large).groupBy("run_id").applyInPandas(_solve_run, schema)
    )
    if runs.where(is_large).isEmpty():
        return weights
    return weights.union(
        _solve_in_shards(series.where(is_large), runs.where(is_large), schema)
    )


def _solve_in_shards(series: DataFrame, runs: DataFrame, schema: str) -> DataFrame:
    series, runs = materialize(series), materialize(runs)

    def apply_per_shard(states: DataFrame, func, output_schema: str) -> DataFrame:
        shards = explode(sequence(lit(0), col("shards") - 1))
        shard_states = states.join(runs, "run_id").select(*states.columns, shards)
        # Re-alias the columns so the analyzer does not treat the cogroup as a self-join.
        shard_states = shard_states.toDF(*states.columns, "shard")
        cogrouped = series.groupBy(*_SHARD_KEY).cogroup(
            shard_states.groupBy(*_SHARD_KEY)
        )
        return cogrouped.applyInPandas(func, output_schema)

    initial_y = array_repeat(lit(0.0), "dates")
    states = runs.select(
        "run_id",
        initial_y.alias("y"),
        initial_y.alias("base"),
        lit(float("inf")).alias("best"),
        lit(False).alias("done"),
    )
    for _ in range(_MAX_ITERATIONS):
        pending = states.where(~col("done"))
        if pending.isEmpty():
            raw_weights = apply_per_shard(states, _compute_shard_weights, schema)
            return with_normalized_weight(raw_weights, col("weight"), ["run_id"])
        partial_sums = apply_per_shard(
            pending,
            _shard_objective_terms,
            f"{_NEWTON_STATE_SCHEMA}, sums array<double>",
        )
        next_states = partial_sums.groupBy("run_id").applyInPandas(
            _newton_step_for_run, _NEWTON_STATE_SCHEMA
        )
        states = materialize(
            states.where("done").union(next_states).repartition("run_id")
        )
    raise ArithmeticError("the risk weights did not converge")


def _normalize_series(series: pd.DataFrame) -> np.ndarray:
    centered = np.stack(series["profits"]) - series["mean"].to_numpy()[:, None]
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def _scaled_weights(unit_vectors: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the positive roots of ``v * (v + b) = 1``, avoiding catastrophic cancellation."""
    return np.exp(-np.arcsinh(unit_vectors @ y / 2))


def _objective_terms(unit_vectors: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return these symbols' objective, gradient and Hessian partial sums as one flat array."""
    v = _scaled_weights(unit_vectors, y)
    partial_hessian = (unit_vectors.T * (v * v / (1 + v * v))) @ unit_vectors
    return np.concatenate(
        [[np.sum(v * v / 2 + np.log(v))], v @ unit_vectors, partial_hessian.ravel()]
    )


def _newton_step(state: _NewtonState, sums: np.ndarray) -> _NewtonState:
    """Take a Newton step from the current iterate, or backtrack halfway if the objective rose."""
    y, size = state.y, len(state.y)
    objective = y @ y / 2 + sums[0]
    if objective > state.best + _CONVERGENCE_TOLERANCE * (1 + abs(state.best)):
        return state._replace(y=(y + state.base) / 2)
    hessian = np.eye(size) + sums[1 + size :].reshape(size, size)
    step = np.linalg.solve(hessian, sums[1 : 1 + size] - y)
    return _NewtonState(
        y + step, y, objective, bool(np.linalg.norm(step) < _CONVERGENCE_TOLERANCE)
    )


def _raw_weights(series: pd.DataFrame, y: np.ndarray) -> pd.DataFrame:
    weight = _scaled_weights(_normalize_series(series), y) / series["pnl_std"]
    return series[[*RUN_SYMBOL_KEY, "pnl_std"]].assign(weight=weight)


def _solve_run(series: pd.DataFrame) -> pd.DataFrame:
    unit_vectors = _normalize_series(series)
    initial_y = np.zeros(unit_vectors.shape[1])
    state = _NewtonState(initial_y, initial_y)
    for _ in range(_MAX_ITERATIONS):
        state = _newton_step(state, _objective_terms(unit_vectors, state.y))
        if state.done:
            weights = _raw_weights(series, state.y)
            return weights.assign(weight=weights["weight"] / weights["weight"].sum())
    raise ArithmeticError("the risk weights did not converge")


def _shard_objective_terms(series: pd.DataFrame, point: pd.DataFrame) -> pd.DataFrame:
    if series.empty or point.empty:
        return pd.DataFrame()
    return point.drop(columns="shard").assign(
        sums=[_objective_terms(_normalize_series(series), point["y"].iloc[0])]
    )


def _compute_shard_weights(series: pd.DataFrame, point: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame() if series.empty else _raw_weights(series, point["y"].iloc[0])


def _newton_step_for_run(shards: pd.DataFrame) -> pd.DataFrame:
    state = _newton_step(
        _NewtonState(*shards[list(_NewtonState._fields)].iloc[0]), sum(shards["sums"])
    )
    return pd.DataFrame([state]).assign(run_id=shards["run_id"].iloc[0])
