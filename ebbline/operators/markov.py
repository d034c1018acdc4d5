"""Market regime detection with a Gaussian hidden Markov model, fitted with Baum-Welch.

A single model is fitted across all symbols, with one sequence of daily observations per symbol.
Spark runs the expectation step on batches of sequences and sums the sufficient statistics. The
maximization step runs on the driver and needs only those few dozen sums.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lag,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from ebbline.functions import clock
from ebbline.operators.indicators import with_log_returns
from ebbline.operators.sessions import SESSION_KEY, ordered_session_window
from ebbline.session import materialize, ship_modules_with_tasks
from ebbline.settings import INDICATOR_FLOOR

ship_modules_with_tasks(__name__)

FEATURES = ("day_return", "log_volatility")
_DAY_FIELDS = ("trade_date", *FEATURES, "returns")
# Minimum variance per state, as a fraction of the overall variance.
_VARIANCE_FLOOR = 0.01
_EPSILON = 1e-12

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarkovModel:
    """Fitted HMM parameters. ``means`` and ``variances`` have shape (states, features).

    ``converged`` is True if fitting met its tolerance within the iteration limit.
    """

    initial: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    converged: bool = False

    def calmest_first(self) -> MarkovModel:
        """Return an equivalent model with states sorted by ascending volatility."""
        order = np.argsort(
            self.means[:, FEATURES.index("log_volatility")], kind="stable"
        )
        state_params = {
            name: getattr(self, name)[order]
            for name in ("initial", "means", "variances")
        }
        return replace(
            self, transitions=self.transitions[np.ix_(order, order)], **state_params
        )

    def as_document(self) -> dict:
        """Return the parameters as a JSON-serializable dict."""
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        return {"features": list(FEATURES)} | fields


def session_features(bars: DataFrame) -> DataFrame:
    """Compute each session's total log return and the log of its per-minute realized volatility.

    Both use every return in the session (counted in ``returns``) and are null if there are none.
    """
    minute = clock.epoch_minute("ts")
    elapsed_minutes = greatest(
        minute - lag(minute).over(ordered_session_window()), lit(1)
    )
    volatility = sqrt(F.sum(col("move") ** 2) / F.sum("elapsed"))
    features = (
        with_log_returns(bars)
        .withColumn("elapsed", elapsed_minutes)
        .where(col("move").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("move").alias("day_return"),
            log(greatest(volatility, lit(INDICATOR_FLOOR))).alias("log_volatility"),
            count("*").alias("returns"),
        )
    )
    return (
        bars.select(*SESSION_KEY)
        .distinct()
        .join(features, SESSION_KEY, "left")
        .fillna(0, "returns")
    )


def symbol_sequences(features: DataFrame) -> DataFrame:
    """Materialize one row per symbol with sorted ``days``. Row size is bounded by the date range."""
    days = sort_array(collect_list(struct(*_DAY_FIELDS)))
    return materialize(features.groupBy("symbol").agg(days.alias("days")))


def fit(
    sequences: DataFrame,
    num_states: int = 3,
    max_iter: int = 100,
    tolerance: float = 1e-3,
) -> MarkovModel:
    """Fit the HMM, stopping once the log-likelihood per day improves by less than ``tolerance``."""
    moment_exprs = [agg_fn(name) for agg_fn in (avg, var_pop) for name in FEATURES]
    global_moments = sequences.select(inline("days")).select(*moment_exprs).first()
    mean, variance = np.nan_to_num(np.array(global_moments, dtype=float)).reshape(2, -1)
    variance = np.maximum(variance, _EPSILON)

    mean_offset = np.sqrt(variance) * (np.array(FEATURES) == "log_volatility")
    model = MarkovModel(
        initial=np.full(num_states, 1 / num_states),
        transitions=0.8 * np.eye(num_states) + 0.2 / num_states,
        means=mean + np.outer(np.linspace(-1, 1, num_states), mean_offset),
        variances=np.tile(variance, (num_states, 1)),
    )
    prev_avg_log_likelihood = -np.inf
    for _ in range(max_iter):
        batch_stats = sequences.mapInArrow(
            partial(_expectation_step, model), "name string, at int, sum double"
        )
        sums = (
            batch_stats.groupBy("name", "at").agg(F.sum("sum").alias("sum")).toPandas()
        )
        if sums.empty:
            return model
        totals = {
            name: group.sort_values("at")["sum"].to_numpy()
            for name, group in sums.groupby("name")
        }
        model = _maximization_step(model, totals, _VARIANCE_FLOOR * variance)
        avg_log_likelihood = totals["log_likelihood"][0] / max(
            totals["weight"].sum(), 1
        )
        if avg_log_likelihood - prev_avg_log_likelihood < tolerance:
            return replace(model.calmest_first(), converged=True)
        prev_avg_log_likelihood = avg_log_likelihood
    _log.warning("the Markov model has not converged after %d passes", max_iter)
    return model.calmest_first()


def predict_states(sequences: DataFrame, model: MarkovModel) -> DataFrame:
    """Predict the hidden state of each session.

    ``state`` is the most likely state given the symbol's full history, with its ``probability``.
    ``forecast_state`` uses only earlier days, so it can drive a threshold without look-ahead bias.
    """
    schema = (
        "symbol string, trade_date date, day_return double, log_volatility double, "
        "returns bigint, state int, probability double, forecast_state int"
    )
    return sequences.mapInArrow(partial(_predict_batches, model), schema)


class _ForwardBackward:
    """The forward-backward algorithm, vectorized over a batch of sequences.

    Arrays have one row per day, in flattened batch order, and one column per state.
    """

    def __init__(self, model: MarkovModel, sequences: pa.ListArray) -> None:
        days = sequences.flatten()
        lengths = sequences.value_lengths().to_numpy()
        self.starts = np.cumsum(lengths) - lengths
        values = np.column_stack(
            [days.field(name).to_numpy(False) for name in FEATURES]
        )
        self.observed = ~np.isnan(values).any(axis=1)
        self.values = np.nan_to_num(values)

        sq_distance = (self.values[:, None, :] - model.means) ** 2 / model.variances
        log_density = (
            -(sq_distance + np.log(2 * np.pi * model.variances)).sum(axis=2) / 2
        )
        log_density[~self.observed] = 0.0
        offset = log_density.max(axis=1, keepdims=True)
        density = np.exp(log_density - offset)

        step_indices = [
            self.starts[lengths > t] + t for t in range(lengths.max(initial=0))
        ]
        self.forecast = np.empty_like(density)
        forward = np.empty_like(density)
        scale = np.empty_like(offset)
        for t, idx in enumerate(step_indices):
            self.forecast[idx] = (
                forward[idx - 1] @ model.transitions if t else model.initial
            )
            joint = self.forecast[idx] * density[idx]
            scale[idx] = joint.sum(axis=1, keepdims=True)
            forward[idx] = joint / scale[idx]

        backward = np.ones_like(density)
        self.moves = np.zeros_like(model.transitions)
        for idx in reversed(step_indices[1:]):
            weighted_backward = density[idx] * backward[idx] / scale[idx]
            backward[idx - 1] = weighted_backward @ model.transitions.T
            self.moves += model.transitions * (forward[idx - 1].T @ weighted_backward)
        self.posterior = forward * backward
        self.log_likelihood = np.sum(np.log(scale) + offset)


def _expectation_step(
    model: MarkovModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inference = _ForwardBackward(model, batch["days"])
        weights = inference.posterior * inference.observed[:, None]
        statistics = {
            "log_likelihood": inference.log_likelihood,
            "initial": inference.posterior[inference.starts].sum(axis=0),
            "moves": inference.moves,
            "weight": weights.sum(axis=0),
            "values": weights.T @ inference.values,
            "squares": weights.T @ inference.values**2,
        }
        for name, values in statistics.items():
            idx = np.arange(np.size(values), dtype=np.int32)
            yield pa.record_batch(
                {"name": [name] * len(idx), "at": idx, "sum": np.ravel(values)}
            )


def _maximization_step(
    model: MarkovModel, totals: dict[str, np.ndarray], min_variance: np.ndarray
) -> MarkovModel:
    """Re-estimate the model. Laplace smoothing keeps initial and transition probabilities nonzero."""
    initial_counts = totals["initial"] + 1
    transition_counts = totals["moves"].reshape(model.transitions.shape) + 1
    weight = totals["weight"][:, None] + _EPSILON
    means = (
        totals["values"].reshape(model.means.shape) + _EPSILON * model.means
    ) / weight
    variances = totals["squares"].reshape(model.means.shape) / weight - means**2
    transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    return MarkovModel(
        initial_counts / initial_counts.sum(),
        transitions,
        means,
        np.maximum(variances, min_variance),
    )


def _predict_batches(
    model: MarkovModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequences = batch["days"]
        inference, days = _ForwardBackward(model, sequences), sequences.flatten()
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(sequences.value_parent_indices()),
                **{name: days.field(name) for name in _DAY_FIELDS},
                "state": inference.posterior.argmax(axis=1).astype(np.int32),
                "probability": np.minimum(inference.posterior.max(axis=1), 1.0),
                "forecast_state": inference.forecast.argmax(axis=1).astype(np.int32),
            }
        )
