"""Check indicators, entry filters, position sizing and exits against hand-computed results."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ebbline import Strategy
from ebbline.functions import clock, rules
from ebbline.operators import daily, indicators, markov, signals, trades
from ebbline.operators.passage import first_passage_indices
from ebbline.operators.sessions import with_bar_index
from ebbline.settings import DEFAULT_STRATEGY
from ebbline.sources.tables import OHLCV_SCHEMA
from tests.support import create_df, collect_rows

MARKET_OPEN = datetime(2024, 1, 8, 9, 30)
SHORT_LOOKBACK_STRATEGY = Strategy(
    intraday_lookback=2, skip_first_minutes=0, stop_loss_pct=0.25, take_profit_pct=0.5
)


def create_sessions(spark, **prices):
    """Create one session per symbol, with bars that open and close at the given prices."""
    rows = [
        (
            symbol,
            MARKET_OPEN.date(),
            MARKET_OPEN + timedelta(minutes=n),
            n,
            price,
            price,
            price,
            price,
            100.0,
        )
        for symbol, price_path in prices.items()
        for n, price in enumerate(price_path)
    ]
    schema = f"symbol string, trade_date date, ts timestamp_ntz, row_id bigint, {OHLCV_SCHEMA}"
    return with_bar_index(create_df(spark, rows, schema))


def column(df, name):
    return [row[name] for row in collect_rows(df.orderBy("bar_idx"))]


def test_fills_flat_and_incomplete_windows_with_nearest_stddev(spark):
    scored_df = indicators.with_zscore(
        create_sessions(spark, A=[5, 5, 9, 9, None, 3, 4]), lookback=2
    )
    assert column(scored_df, "roll_mean") == [None, 5, 7, 9, None, None, 3.5]
    assert column(scored_df, "roll_std") == [2, 2, 2, 2, 2, 2, 0.5]
    assert column(scored_df, "z") == [None, 0, 1, 0, None, None, 1]


def test_forward_fills_volatility_for_zero_and_null_closes(spark):
    volatility_df = indicators.with_volatility(
        create_sessions(spark, A=[None, 10, 8, 0, None]), atr_window=2
    )
    assert column(volatility_df, "true_range") == [None, 0, 2, 8, None]
    assert column(volatility_df, "atr") == [1e-4, 0, 1, 5, 8]
    assert column(volatility_df, "volatility") == [1e-4, 1e-4, 0.125, 0.125, 0.125]


def test_session_features_span_gaps_and_clip_outliers(spark):
    prices = [100 * math.exp(0.01 * minute) for minute in range(16)]
    prices[3], prices[8] = None, 10 * prices[8]
    features_df = markov.session_features(
        create_sessions(spark, A=prices, THIN=prices[:5])
    )
    actual = {
        row.symbol: (row.day_return, row.log_volatility)
        for row in features_df.collect()
    }
    # One return spans 2 of the 15 minutes. The outlier is clipped at 10 times the typical move.
    variance_per_minute = (11 * 0.01**2 + 0.02**2 + 0.12**2 + 0.10**2) / 15
    assert actual["A"] == pytest.approx((0.15, math.log(variance_per_minute) / 2))
    assert actual["THIN"] == pytest.approx(
        (0.04, math.log((2 * 0.01**2 + 0.02**2) / 4) / 2)
    )


def test_daily_sma_is_null_after_missing_weekday_but_not_weekend(spark):
    closes = [("A", date(2024, 1, day), float(day)) for day in (4, 5, 8, 10, 11)]
    closes = create_df(
        spark, closes, "symbol string, trade_date date, daily_close double"
    )
    trend_df = daily.with_trend(closes, weekdays=2).orderBy("trade_date")
    assert [row.daily_sma for row in trend_df.collect()] == [None, 4.5, 6.5, None, 10.5]


def test_exits_trigger_at_exact_levels_without_reentry(spark):
    bars_df = create_sessions(
        spark,
        STOP=[10, 9, 8, 6.01, 6, 5, 4],
        TARGET=[10, 9, 8, 11.99, 12, 5, 4],
        BAD_OPENS=[10, 9, 8, 0, -1, None, 7],
        LATE_DROP=[10, 9, 8, 8, 8, 8, 8, 1],
        NO_DIP=[1, 2, 3, 4, 5, 6, 7],
    )
    literals = {"trend_up": lit(True), "last_step": lit(5), "daily_close": lit(7.5)}
    trade_log = trades.long_trades(
        signals.evaluate_steps(bars_df.withColumns(literals), SHORT_LOOKBACK_STRATEGY),
        SHORT_LOOKBACK_STRATEGY,
    )
    trade_log = trade_log.collect()
    assert {
        t.symbol: (t.entry_idx, t.exit_idx, t.exit_price, t.exit_reason)
        for t in trade_log
    } == {
        "STOP": (1, 3, 6, "stop"),
        "TARGET": (1, 3, 12, "target"),
        "BAD_OPENS": (1, None, 7.5, "eod"),
        "LATE_DROP": (1, None, 7.5, "eod"),
    }


def test_order_size_drops_one_share_when_notional_rounds_down(spark):
    rng = Random(1)
    orders = [
        (rng.randint(1, 99_999) / 100, rng.uniform(0.01, 300)) for _ in range(3000)
    ]
    planned_shares = rules.position_size(1e6, "price", "risk", 0.035, 0.05)
    sized_orders = create_df(spark, orders, "price double, risk double").withColumn(
        "planned", planned_shares
    )
    sized_orders = sized_orders.withColumn(
        "shares", rules.order_shares("planned", "price")
    ).collect()
    assert {row.planned - row.shares for row in sized_orders} == {0, 1}
    for price, risk, planned_shares, shares in sized_orders:
        assert shares == math.floor(Fraction(planned_shares * price) / Fraction(price))
        assert shares == DEFAULT_STRATEGY.order_shares(1e6, price, risk)


@settings(database=None, deadline=None)
@given(
    cents=st.lists(st.integers(90, 115), min_size=1, max_size=70),
    stop=st.sampled_from([0.0, 0.02, 0.1]),
    target=st.sampled_from([0.0, 0.05, 0.2]),
)
def test_first_passage_search_matches_linear_search(cents, stop, target):
    prices = np.array(cents) / 100

    def linear_search(entry_idx):
        returns = (prices - prices[entry_idx]) / prices[entry_idx]
        exit_indices = (
            n
            for n in range(entry_idx + 1, len(prices))
            if returns[n] <= -stop or returns[n] >= target
        )
        return next(exit_indices, len(prices))

    assert first_passage_indices(prices, stop, target).tolist() == [
        linear_search(n) for n in range(len(prices))
    ]


@pytest.mark.parametrize(
    ("text", "inside"),
    [
        ("2024-01-08 09:29:59.999999", False),
        ("2024-01-08T09:30:00", True),
        ("1969-12-31 16:00:00", True),
        ("2024-01-08 16:00:00.000001", False),
        ("2024-02-30 10:00:00", None),
        ("2024-01-08 10:00", None),
        ("2024-01-08 10:00:00Z", None),
    ],
)
def test_market_hours_bounds_are_inclusive(spark, text, inside):
    predicate = clock.in_market_hours(clock.parse_iso_time(lit(text)))
    assert spark.range(1).select(predicate).first()[0] is inside


def test_out_of_range_offset_returns_null_instead_of_raising(spark):
    offsets_df = create_df(spark, [(2**63 - 1,), (-(2**63),)], "ms bigint")
    timestamp = clock.at_millis(lit(MARKET_OPEN.date()), "ms")
    assert (
        offsets_df.select(timestamp, clock.millis_in_market_hours("ms")).collect()
        == [(None, False)] * 2
    )
