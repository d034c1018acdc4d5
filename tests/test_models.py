"""Validate estimates and fitted models against their invariants or brute-force results."""

import json
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from ebbline.operators import bootstrap, markov, regimes, risk_parity
from ebbline.operators.research import THRESHOLDS
from ebbline.operators.trade_logs import clean_trades
from ebbline.plans import equity_archive, research, trade_archive
from ebbline.sources.tables import read_table
from tests.support import assert_results_equal, definitions, create_df, collect_rows

SESSION_VOLATILITY_SQL = """
    SELECT symbol, trade_date, ln(median(volatility)) AS log_volatility
    FROM bar_volatility GROUP BY ALL HAVING count(*) >= 15
"""


def table(data_dir, name):
    return pd.DataFrame(definitions(data_dir).rows(name))


def session_volatility(data_dir):
    definitions(data_dir).rows("bar_volatility")
    return definitions(data_dir).query(SESSION_VOLATILITY_SQL)


def assert_ranks(estimates, observations, key_col, value_col, rank_error, percentiles):
    groups = dict(
        list(observations.dropna(subset=value_col).groupby(key_col)[value_col])
    )
    estimates = pd.DataFrame(collect_rows(estimates)).sort_values("percentile")
    assert set(estimates[key_col]) == groups.keys()
    for key, group in estimates.groupby(key_col):
        values = groups[key]
        assert (
            list(group["percentile"]) == percentiles
            and group[value_col].is_monotonic_increasing
        )
        assert set(group["observations"]) == {len(values)}
        for quantile, estimate in zip(group["percentile"] / 100, group[value_col]):
            assert (values < estimate - 1e-6).sum() <= (quantile + rank_error) * len(
                values
            ) + 1
            assert (values <= estimate + 1e-6).sum() >= (quantile - rank_error) * len(
                values
            ) - 1


def min_within_cluster_sse(values):
    """Return the minimum within-cluster sum of squares over all splits into three intervals."""
    values = np.sort(values) - np.median(values)
    cum_sums, cum_squares = (
        np.r_[0, np.cumsum(values.astype(np.longdouble) ** n)] for n in (1, 2)
    )

    def sse(start, end):
        return (
            cum_squares[end]
            - cum_squares[start]
            - (cum_sums[end] - cum_sums[start]) ** 2 / (end - start)
        )

    first_split, second_split = np.add(np.triu_indices(len(values) - 1, 1), 1)
    return (
        sse(0, first_split)
        + sse(first_split, second_split)
        + sse(second_split, len(values))
    ).min()


def test_zscore_quantiles_stay_within_rank_error(spark, data_dir):
    bars_pdf = table(data_dir, "indicator_store")
    bars_pdf["half_hour"] = (
        bars_pdf["ts"].dt.hour * 60 + bars_pdf["ts"].dt.minute - 570
    ) // 30
    estimates_df = research.approx_zscore_quantiles(spark, data_dir)
    assert_ranks(estimates_df, bars_pdf, "half_hour", "z", 0.002, [1, 5, 25, 50, 95])


def test_weights_equalize_risk_contributions(spark, data_dir):
    weights_pdf = pd.DataFrame(
        collect_rows(trade_archive.risk_budget_weights(spark, data_dir))
    )
    for run_id, group in table(data_dir, "daily_profits").groupby("run_id"):
        pnl_pdf = group.pivot(index="trade_date", columns="symbol", values="pnl")
        pnl_pdf = pnl_pdf.loc[:, (pnl_pdf.std() > 1e-6) & (len(pnl_pdf) >= 5)]
        actual = (
            weights_pdf[weights_pdf["run_id"] == run_id]
            .set_index("symbol")
            .sort_index()
        )
        assert list(actual.index) == list(pnl_pdf.columns)
        if len(actual):
            covariance = (pnl_pdf.cov() + np.diag(pnl_pdf.var())) / 2
            contributions = actual["weight"] * (covariance @ actual["weight"])
            assert np.allclose(contributions / contributions.mean(), 1, rtol=1e-7)
            assert actual["weight"].min() > 0 and actual[
                "weight"
            ].sum() == pytest.approx(1)
            assert np.allclose(actual["pnl_std"], pnl_pdf.std())


def test_sharded_weights_match_unsharded_weights(spark, awkward):
    trades_df = clean_trades(read_table(spark, awkward, "trade_log"))
    sharded_df = risk_parity.equal_risk_weights(trades_df, shard_cells=100)
    assert_results_equal(sharded_df, risk_parity.equal_risk_weights(trades_df))


def test_max_drawdown_of_scaled_returns_equals_budget(spark, data_dir):
    def compute_max_drawdown(returns, factor):
        equity = np.r_[1, np.cumprod(np.maximum(0, 1 + factor * returns))]
        return (equity / np.maximum.accumulate(equity)).min() - 1

    returns_pdf = table(data_dir, "daily_returns").dropna().sort_values("trade_date")
    returns_by_run = {
        run_id: group.to_numpy()
        for run_id, group in returns_pdf.groupby("run_id")["ret"]
    }
    actual = equity_archive.drawdown_budget_scale(spark, data_dir).collect()
    assert {row.run_id: row.days for row in actual} == {
        key: len(r) for key, r in returns_by_run.items()
    }
    for run_id, _, max_drawdown, scale in actual:
        assert max_drawdown == pytest.approx(
            compute_max_drawdown(returns_by_run[run_id], 1)
        )
        assert (scale is None) == (returns_by_run[run_id].min() >= 0)
        assert scale is None or compute_max_drawdown(
            returns_by_run[run_id], scale
        ) == pytest.approx(-0.02, rel=1e-7)


def test_volatility_regimes_are_near_optimal_clusters(spark, data_dir, tmp_path):
    actual = pd.DataFrame(
        collect_rows(research.volatility_regimes(spark, data_dir, tmp_path))
    )
    assert_results_equal(
        actual.iloc[:, :3].to_dict("records"), session_volatility(data_dir)
    )
    centers = np.array(
        json.loads((tmp_path / "volatility_regimes.json").read_text())["centers"]
    )
    values = actual["log_volatility"].to_numpy()
    assert len(centers) == 3 and all(np.diff(centers) > 0)
    assert list(actual["regime"]) == list(abs(values[:, None] - centers).argmin(axis=1))
    assert list(actual["center"]) == list(centers[actual["regime"]])
    assert np.allclose(
        actual.groupby("regime")["log_volatility"].mean(), centers, 0, 0.01
    )
    assert ((values - actual["center"]) ** 2).sum() <= 1.05 * min_within_cluster_sse(
        values
    )


@pytest.mark.parametrize(
    ("values", "centers"),
    [
        ([], []),
        ([2.0, 2.0], [2]),
        ([1.0, 5.0, 1.0], [1, 5]),
        ([0.0, 1e-7, 500.0], [0, 1e-7, 500]),
        ([0.0, 1e-5, 1e-3, 1.01e-3, 500.0], [5e-6, 1.005e-3, 500]),
    ],
)
def test_kmeans_handles_few_or_closely_spaced_values(spark, values, centers):
    df = create_df(spark, [(value,) for value in values], "x double")
    assert regimes.fit_kmeans_centers(df, "x") == pytest.approx(centers)


def test_kmeans_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regimes, "_MAX_REFINEMENTS", 1)
    with pytest.raises(ArithmeticError):
        regimes.fit_kmeans_centers(
            create_df(spark, [(0.0,), (1e-7,), (500.0,)], "x double"), "x"
        )


def test_regime_thresholds_are_consistent_with_saved_centers(spark, awkward, tmp_path):
    actual = research.regime_thresholds(spark, awkward, tmp_path)
    model = json.loads((tmp_path / "regime_thresholds.json").read_text())
    sessions = sorted(session_volatility(awkward), key=lambda row: row["trade_date"])
    trade_pnls = {
        (regime, threshold): [] for regime in range(3) for threshold in THRESHOLDS
    }
    for trade in definitions(awkward).rows("threshold_trades"):
        symbol_sessions = [row for row in sessions if row["symbol"] == trade["symbol"]]
        if prior_sessions := [
            row for row in symbol_sessions if row["trade_date"] < trade["trade_date"]
        ]:
            regime = abs(
                np.array(model["centers"]) - prior_sessions[-1]["log_volatility"]
            ).argmin()
            trade_pnls[regime, trade["threshold"]].append(trade["pnl_net"])
    totals = {key: float(sum(pnl)) for key, pnl in trade_pnls.items()}
    best_thresholds = [
        THRESHOLDS[np.argmax([totals[regime, t] for t in THRESHOLDS])]
        for regime in range(3)
    ]
    expected = [
        {"regime": regime, "threshold": threshold, "center": model["centers"][regime]}
        | {
            "trades": len(pnl),
            "pnl_net": float(sum(pnl)),
            "chosen": threshold == best_thresholds[regime],
        }
        for (regime, threshold), pnl in trade_pnls.items()
    ]
    assert_results_equal(actual, expected)
    assert model["thresholds"] == best_thresholds


def test_markov_model_recovers_true_states_of_holdout_symbols(spark):
    rng, rows = np.random.default_rng(3), []
    for symbol in range(60):
        state = rng.integers(3)
        for day in range(rng.integers(1, 150)):
            state = state if rng.random() < 0.9 else rng.integers(3)
            features = rng.normal(
                [0, -8 + 0.6 * state], [0.01 * (1 + state), 0.3]
            ).tolist()
            features = [None, None] if rng.random() < 0.03 else features
            rows.append(
                (str(symbol), date(2024, 1, 1) + timedelta(day), *features, int(state))
            )
    schema = "symbol string, trade_date date, day_return double, log_volatility double, truth int"
    sessions_df = create_df(spark, rows, schema).withColumn(
        "returns", lit(390).cast("bigint")
    )
    holdout_df = sessions_df.where("symbol >= '4'")

    model = markov.fit(markov.symbol_sequences(sessions_df.where("symbol < '4'")))
    assert (
        model.converged
        and not markov.fit(markov.symbol_sequences(holdout_df), 3, 1).converged
    )
    assert np.allclose(model.means[:, 1], [-8, -7.4, -6.8], atol=0.06)
    assert np.allclose(np.diag(model.transitions), 0.93, atol=0.03)
    labels = markov.predict_states(markov.symbol_sequences(holdout_df), model).drop(
        *markov.FEATURES, "returns"
    )
    labels = pd.DataFrame(
        collect_rows(labels.join(holdout_df, ["symbol", "trade_date"]))
    )
    baseline_correct = (
        np.digitize(labels["log_volatility"], [-7.7, -7.1]) == labels["truth"]
    )
    assert (labels["state"] == labels["truth"]).mean() > max(
        0.92, baseline_correct.mean() + 0.1
    )

    truncated_df = markov.symbol_sequences(
        holdout_df.where("trade_date < '2024-02-01'")
    )
    forecasts_df = markov.predict_states(truncated_df, model).select(
        "symbol", "trade_date", "forecast_state"
    )
    january_pdf = labels.loc[
        labels["trade_date"] < date(2024, 2, 1), forecasts_df.columns
    ]
    assert_results_equal(forecasts_df, january_pdf.to_dict("records"))


def test_assigns_markov_state_to_every_session(spark, data_dir, tmp_path):
    labels = pd.DataFrame(
        collect_rows(research.hidden_markov_regimes(spark, data_dir, tmp_path))
    )
    frames = labels, table(data_dir, "daily_bars")
    assert_results_equal(
        *[pdf[["symbol", "trade_date"]].to_dict("records") for pdf in frames]
    )
    assert (
        labels["probability"].between(1 / 3, 1).all() and labels["state"].nunique() > 1
    )
    model = json.loads((tmp_path / "markov_model.json").read_text())
    assert np.allclose(np.sum(model["transitions"], axis=1), 1)
    assert all(np.diff(np.array(model["means"])[:, 1]) > 0)


def test_bootstrap_intervals_match_exhaustive_resampling(spark):
    def compute_metrics(sample):
        equity = np.cumprod([1, *np.add(sample, 1)])
        has_variance = len(set(sample)) > 1
        return {
            "total_return": equity[-1] - 1,
            "sharpe": (
                np.mean(sample) / np.std(sample, ddof=1) * 252**0.5
                if has_variance
                else 0.0
            ),
            "max_drawdown": min(
                equity[i] / max(equity[: i + 1]) for i in range(len(equity))
            )
            - 1,
        }

    returns_by_run = {
        -1: [-0.02, 0.013, 0.04, -0.007, 0.001],
        2: [0.1, -0.1],
        3: [0.01] * 3,
        4: [0.5],
    }
    rows = [
        (run_id, date(2024, 1, 1) + timedelta(day), ret)
        for run_id, returns in returns_by_run.items()
        for day, ret in enumerate([None, *returns])
    ]
    schema = "run_id bigint, trade_date date, ret double"
    intervals = collect_rows(
        bootstrap.performance_intervals(create_df(spark, rows, schema))
    )
    assert_results_equal(
        bootstrap.performance_intervals(create_df(spark, rows[::-1], schema)),
        intervals,
        0,
    )
    assert len(intervals) == 9
    for row in intervals:
        returns = returns_by_run[row["run_id"]]
        resamples = product(returns, repeat=len(returns))
        distribution = np.array(
            [compute_metrics(sample)[row["metric"]] for sample in resamples]
        )
        assert row["observed"] == pytest.approx(compute_metrics(returns)[row["metric"]])
        for quantile, bound in ((0.05, row["low"]), (0.95, row["high"])):
            assert np.mean(distribution < bound - 1e-9) <= quantile + 0.02
            assert np.mean(distribution <= bound + 1e-9) >= quantile - 0.02
