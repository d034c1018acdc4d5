"""Tear sheet metrics match reference values computed per run with pandas."""

import numpy as np
import pandas as pd
import pytest

from ebbline.operators.tear_sheet import SHEET_KEY
from ebbline.plans.equity_archive import tear_sheet
from tests.support import definitions, collect_rows

RUN_IDS = (1, 2, 3, 4, 5, 11)
BENCHMARK_CLOSES_SQL = """
    SELECT trade_date, arg_max(close, fetched_at) AS close FROM benchmark_prices
    WHERE isfinite(close) AND close > 0 GROUP BY ALL
"""


@pytest.fixture(scope="module")
def sheet(spark, awkward):
    return pd.DataFrame(collect_rows(tear_sheet(spark, awkward)))


def curve(data_dir, run_id, side):
    daily_df = pd.DataFrame(definitions(data_dir).rows("daily_returns")).query(
        f"run_id == {run_id}"
    )
    daily_df = daily_df.merge(
        pd.DataFrame(definitions(data_dir).query(BENCHMARK_CLOSES_SQL)), how="left"
    )
    daily_df = daily_df.set_index(pd.to_datetime(daily_df["trade_date"])).sort_index()
    return daily_df["equity" if side == "strategy" else "close"].dropna()


def section(sheet, run_id, name):
    return sheet[(sheet["run_id"] == run_id) & (sheet["section"] == name)]


def test_covers_all_runs_without_duplicate_keys(sheet, awkward):
    assert not sheet.duplicated(SHEET_KEY).any()
    assert set(sheet["run_id"]) == {
        r["run_id"] for r in definitions(awkward).rows("daily_returns")
    }
    assert sheet["section"].nunique() == 10


@pytest.mark.filterwarnings("ignore:divide by zero")
@pytest.mark.parametrize("side", ["strategy", "benchmark"])
@pytest.mark.parametrize("run_id", RUN_IDS)
def test_metrics_match_pandas_and_are_null_when_undefined(sheet, awkward, run_id, side):
    equity = curve(awkward, run_id, side)
    ret = equity.pct_change().dropna()
    drawdown = equity / equity.cummax() - 1
    wins = ret[ret > 0]
    losses = ret[ret < 0]
    z_scores = (ret - ret.mean()) / ret.std(ddof=0)
    monthly_ret = (1 + equity.pct_change()).groupby(
        equity.index.to_period("M")
    ).prod() - 1
    growth_factor = equity.iloc[-1] / equity.iloc[0]
    end_date = equity.index[-1]
    cagr = growth_factor ** (365.25 / (end_date - equity.index[0]).days) - 1
    win_rate = len(wins) / (len(wins) + len(losses))
    payoff_ratio = wins.mean() / -losses.mean()
    last_peak_date = equity.index.to_series().where(drawdown == 0).ffill()
    expected = {
        "total_return": growth_factor - 1,
        "cagr": cagr,
        "calmar": cagr / -drawdown.min(),
        "recovery_factor": (growth_factor - 1) / -drawdown.min(),
        "sharpe": ret.mean() / ret.std() * 252**0.5,
        "ulcer_index": (drawdown**2).mean() ** 0.5,
        "longest_drawdown_days": (equity.index - last_peak_date).max().days,
        "skew": (z_scores**3).mean(),
        "kurtosis": (z_scores**4).mean() - 3,
        "value_at_risk": ret.quantile(0.05),
        "expected_shortfall": ret[ret <= ret.quantile(0.05)].mean(),
        "tail_ratio": abs(ret.quantile(0.95) / ret.quantile(0.05)),
        "time_in_market": (ret != 0).mean(),
        "profit_factor": wins.sum() / -losses.sum(),
        "kelly_fraction": win_rate - (1 - win_rate) / payoff_ratio,
        "max_consecutive_wins": (ret > 0).groupby((ret <= 0).cumsum()).sum().max(),
        "max_consecutive_losses": (ret < 0).groupby((ret >= 0).cumsum()).sum().max(),
        "best_month": monthly_ret.max(),
        "month_to_date": monthly_ret.iloc[-1],
        "year_to_date": (1 + ret[ret.index.year == end_date.year]).prod() - 1,
        "three_months": (1 + ret[ret.index > end_date - pd.DateOffset(months=3)]).prod()
        - 1,
        "daily_lower_quartile": ret.quantile(0.25),
        "monthly_median": monthly_ret.median(),
    }
    section_names = "metrics", "trailing_returns", "return_quantiles"
    actual = pd.concat(
        [section(sheet, run_id, name) for name in section_names]
    ).set_index("metric")[side]
    finite_expected = {
        name: value for name, value in expected.items() if np.isfinite(value)
    }
    assert actual[list(expected)].dropna().to_dict() == pytest.approx(finite_expected)
    monthly_df = section(sheet, run_id, "monthly_returns").sort_values("period_start")
    assert np.allclose(monthly_df[side].dropna(), monthly_ret)


@pytest.mark.parametrize(
    ("name", "definition", "date", "metric"),
    [
        ("drawdowns", "drawdown_periods", "start_date", "depth"),
        ("rolling", "rolling_performance", "trade_date", "rolling_volatility"),
        ("daily", "daily_returns", "trade_date", "ret"),
        ("versus_benchmark", "benchmark_stats", None, "beta"),
    ],
)
def test_sections_match_standalone_jobs(sheet, awkward, name, definition, date, metric):
    rows = sheet[(sheet["section"] == name) & (sheet["metric"] == metric)].dropna(
        subset="strategy"
    )
    expected = [
        row for row in definitions(awkward).rows(definition) if row[metric] is not None
    ]
    actual = {(row.run_id, row.period_start): row.strategy for row in rows.itertuples()}
    assert actual == pytest.approx(
        {(row["run_id"], row.get(date)): row[metric] for row in expected}
    )


def test_rolling_beta(sheet, awkward):
    relative_df = pd.DataFrame(
        definitions(awkward).rows("benchmark_relative_curve")
    ).dropna()
    expected = {}
    for run_id, daily_df in (
        relative_df.set_index("trade_date").sort_index().groupby("run_id")
    ):
        benchmark_window = daily_df["benchmark_ret"].rolling(21)
        betas = (
            benchmark_window.cov(daily_df["strategy_ret"]) / benchmark_window.var()
        ).dropna()
        expected |= {(run_id, day): beta for day, beta in betas.items()}
    actual = sheet[sheet["metric"] == "rolling_beta"].set_index(
        ["run_id", "period_start"]
    )
    assert expected and actual["strategy"].to_dict() == pytest.approx(expected)
