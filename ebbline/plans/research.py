"""Signal research jobs: parameter sweeps, distributions and market regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions import clock
from ebbline.functions.numbers import floor_div
from ebbline.operators import (
    daily,
    indicators,
    markov,
    regimes,
    research,
    signals,
    trades,
)
from ebbline.operators.sessions import SESSION_KEY
from ebbline.plans.strategies import uptrend_steps
from ebbline.session import materialize, output_dir
from ebbline.settings import DEFAULT_STRATEGY, FULL_YEAR, Period, Strategy
from ebbline.sources import files
from ebbline.sources.bars import load_bars

__all__ = [
    "threshold_sweep",
    "stop_target_grid",
    "walk_forward_threshold",
    "lookahead_bias",
    "signal_forward_returns",
    "reversion_half_life",
    "approx_volume_quantiles",
    "approx_zscore_quantiles",
    "volatility_regimes",
    "regime_thresholds",
    "hidden_markov_regimes",
]


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Measure the sensitivity of each symbol's results to the entry threshold."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    return research.summarize_thresholds(_sweep_thresholds(bars, strategy))


def stop_target_grid(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compare stop-loss and profit-target levels on the same entries."""
    steps = uptrend_steps(spark, data_dir, strategy, universe)
    return research.stop_target_grid(steps, strategy=strategy)


def walk_forward_threshold(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Select each symbol's threshold from its recent results, and evaluate it on the next day."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    closes = materialize(daily.session_closes(bars))
    return research.walk_forward(
        _sweep_thresholds(bars, strategy, closes), closes.select(*SESSION_KEY)
    )


def lookahead_bias(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Measure the P&L due to look-ahead bias in filters that use the same-day close and volume."""
    bars = load_bars(spark, data_dir, strategy.period, universe)
    lookahead_trades = trades.long_trades(
        signals.build_gated_steps(bars, strategy, uptrend_only=True), strategy
    )
    return research.lookahead_bias(
        lookahead_trades, trades.causal_trades(bars, strategy)
    )


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Compute forward returns by z-score bucket and holding period to test for mean reversion."""
    bars = load_bars(spark, data_dir, period, universe)
    return research.forward_returns(indicators.with_zscore(bars))


def reversion_half_life(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Estimate the half-life of each symbol's z-score, as a guide for the holding period."""
    return research.half_lives(
        indicators.with_zscore(load_bars(spark, data_dir, period, universe))
    )


def approx_volume_quantiles(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Estimate each symbol's minute volume quantiles, for tuning the volume filters."""
    bars = load_bars(spark, data_dir, period, universe)
    return research.approx_quantiles(
        bars, "symbol", "volume", (10, 50, 90, 99), rank_error=0.005
    )


def approx_zscore_quantiles(
    spark: SparkSession,
    data_dir: str,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Estimate z-score quantiles for each half hour of the session, for setting thresholds."""
    half_hour = floor_div(clock.minute_of_day("ts") - clock.OPEN_MINUTE, 30).cast("int")
    bars = load_bars(spark, data_dir, period, universe)
    bars_with_zscore = indicators.with_zscore(bars).withColumn("half_hour", half_hour)
    return research.approx_quantiles(
        bars_with_zscore, "half_hour", "z", (1, 5, 25, 50, 95), rank_error=0.002
    )


def volatility_regimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Cluster sessions into low, normal and high volatility regimes, and save the centers."""
    model_file = _model_file(spark, out_dir, "volatility_regimes")
    bars = load_bars(spark, data_dir, period, universe)
    volatility = materialize(regimes.session_volatility(bars))
    centers = regimes.fit_kmeans_centers(volatility, "log_volatility")
    files.write_json(spark, model_file, {"centers": centers})
    return regimes.with_regime(volatility, centers)


def regime_thresholds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Fit an entry threshold for each volatility regime, and save it with the cluster centers."""
    model_file = _model_file(spark, out_dir, "regime_thresholds")
    bars = load_bars(spark, data_dir, strategy.period, universe)
    volatility = materialize(regimes.session_volatility(bars))
    centers = regimes.fit_kmeans_centers(volatility, "log_volatility")
    results = materialize(
        regimes.regime_thresholds(
            _sweep_thresholds(bars, strategy), volatility, centers
        )
    )
    selected_thresholds = sorted(
        results.filter(col("chosen")).select("regime", "threshold").collect()
    )
    model = {
        "centers": centers,
        "thresholds": [threshold for _, threshold in selected_thresholds],
    }
    files.write_json(spark, model_file, model)
    return results


def hidden_markov_regimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = FULL_YEAR,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Fit and save a hidden Markov model of market regimes, and predict each session's state."""
    model_file = _model_file(spark, out_dir, "markov_model")
    bars = load_bars(spark, data_dir, period, universe)
    sequences = markov.symbol_sequences(markov.session_features(bars))
    model = markov.fit(sequences)
    files.write_json(spark, model_file, model.as_document())
    return markov.predict_states(sequences, model)


def _model_file(spark: SparkSession, out_dir: str | None, name: str) -> str:
    output_path = f"{output_dir(spark, out_dir, 'regimes')}/{name}.json"
    files.require_unused_paths(spark, output_path)
    return output_path


def _sweep_thresholds(
    bars: DataFrame, strategy: Strategy, closes: DataFrame | None = None
) -> DataFrame:
    steps = signals.build_gated_steps(bars, strategy, closes=closes, uptrend_only=True)
    return trades.threshold_trades(steps, research.THRESHOLDS, strategy)
