"""Check blockwise pair search against brute force, and a pair trade against hand-computed values."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from ebbline.operators import pairs
from tests.support import assert_results_equal, create_df

PRICE_PATH_SCHEMA = "symbol string, trade_date date, prices array<double>"
FRIDAY = date(2024, 1, 5)
MONDAY = date(2024, 1, 8)


def test_blockwise_search_matches_full_correlation_matrix(spark):
    rng, prices = np.random.default_rng(4), {}
    market_returns = rng.normal(0, 0.001, 391)
    for i in range(24):
        path = 50 * np.cumprod(
            1 + market_returns * rng.uniform(-1, 2) + rng.normal(0, 0.001, 391)
        )
        path[: rng.choice([0, 0, 100, 360, 361, 391])] = np.nan
        prices[f"S{i}"] = path
    prices["flat late"] = np.r_[np.linspace(1, 2, 90), np.full(301, 2.0)]
    prices |= dict.fromkeys(
        ["Z", "a", "é", "B", "C", "D", "E"], np.cumprod(1 + market_returns)
    )

    prices_pdf = pd.DataFrame(prices)
    returns_pdf = prices_pdf / prices_pdf.shift() - 1
    expected = []
    for symbol, correlations in returns_pdf.corr(min_periods=30).items():
        ranked = sorted(
            (-round(r, 9), name)
            for name, r in correlations.drop(symbol).items()
            if r > 1e-9
        )
        expected += [
            {"trade_date": FRIDAY, "symbol": symbol, "place": rank, "partner": name}
            | {
                "minutes": len(returns_pdf[[symbol, name]].dropna()),
                "correlation": correlations[name],
            }
            for rank, (_, name) in enumerate(ranked[:5], start=1)
        ]
    rows = [
        (name, FRIDAY, [p if p > 0 else None for p in path])
        for name, path in prices.items()
    ]
    assert_results_equal(
        pairs.find_most_correlated_partners(
            create_df(spark, rows, PRICE_PATH_SCHEMA), block_symbols=2
        ),
        expected,
    )


def test_pair_selected_on_friday_is_traded_on_monday(spark):
    correlated_prices = [10.0 + minute % 2 for minute in range(391)]
    # A underperforms B at 10:00 and 10:01, then outperforms it from 10:02 onward.
    diverging_prices = [100.0] * 30 + [98.0, 98.0, 101.0] + [102.0] * 358
    rows = [("A", FRIDAY, correlated_prices), ("B", FRIDAY, correlated_prices)]
    rows += [("A", MONDAY, diverging_prices), ("B", MONDAY, [50.0] * 391)]
    (trade,) = pairs.pair_trades(create_df(spark, rows, PRICE_PATH_SCHEMA)).collect()
    assert trade[:5] == (MONDAY, "A", "B", 1, datetime(2024, 1, 8, 10, 1))
    assert trade.entry_z == pytest.approx(-(19**0.5))
    assert trade[6:8] == (datetime(2024, 1, 8, 10, 3), "reverted")
    assert trade[8:] == pytest.approx((4 / 98, 4 / 98 - 0.0007 * (3 + 102 / 98)))
