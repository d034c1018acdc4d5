"""Small cases whose results are worked out by hand, or by a plain loop."""

import inspect
import math
from datetime import date, datetime, timedelta
from itertools import product

import pandas as pd
import pytest

from ebbline import Period
from ebbline.cli import get_jobs
from ebbline.operators import allocation, equity, execution, markov
from ebbline.plans import backtests, market, research, strategies
from ebbline.settings import DEFAULT_STRATEGY
from ebbline.sources.bars import create_universe
from ebbline.sources.tables import SCHEMAS
from tests.awkward_data import make_dip_sessions, write_tables
from tests.support import assert_results_equal, create_df

DAY = date(2024, 1, 8)
TEN_AM = datetime(2024, 1, 8, 10)
FIRST_DAYS = Period(date(2024, 1, 2), date(2024, 1, 9))
BAR_SCHEMA = "symbol string, trade_date date, ts timestamp_ntz, row_id long, close double, volume double"


def create_bars_df(spark, sessions, volumes=()):
    rows = [
        (
            symbol,
            DAY,
            TEN_AM + timedelta(minutes=at),
            at,
            float(close),
            *volumes[at : at + 1],
        )
        for symbol, closes in sessions.items()
        for at, close in enumerate(closes)
    ]
    return create_df(spark, rows, BAR_SCHEMA)


def test_a_lasting_jump_counts_in_full_and_a_bad_print_does_not(spark):
    calm = [100, 100.1] * 10
    sessions = {
        "jump": [*calm, *(1.15 * close for close in calm)],
        "slip": [*calm, 1000, *calm],
        "thin": [100, 0, 104],
        "lone": [100],
    }
    found = {
        row.symbol: row
        for row in markov.session_features(create_bars_df(spark, sessions)).collect()
    }
    tick = math.log(1.001)
    squares = 38 * tick**2 + (math.log(1.15) - tick) ** 2
    assert found["jump"].day_return == pytest.approx(math.log(1.15) + tick)
    assert found["jump"].log_volatility == pytest.approx(math.log(squares / 39) / 2)
    assert found["slip"].returns == 40 and found["slip"].day_return == pytest.approx(
        tick
    )
    # The spike is pulled in to 10 ticks above 100.1, and then falls 11 ticks to 100.
    pulled_in = (38 + 10**2 + 11**2) * tick**2
    assert found["slip"].log_volatility == pytest.approx(math.log(pulled_in / 40) / 2)
    rise = math.log(1.04)
    assert found["thin"][2:] == pytest.approx((rise, math.log(rise / 2**0.5), 1))
    assert found["lone"][2:] == (None, None, 0)


def test_spread_of_a_bounce_and_its_cost(spark):
    # The returns +t, -t, +t form two pairs with a covariance of -2 t^2.
    spreads = execution.session_spreads(
        create_bars_df(spark, {"A": [100, 101] * 2, "B": [100, 101, 100]})
    )
    trades = [
        (number, 1, symbol, TEN_AM, TEN_AM, 100.0, 102.0, 10)
        for number, symbol in enumerate("AB")
    ]
    costs = execution.spread_costs(
        create_df(spark, trades, SCHEMAS["trade_log"]), spreads
    )
    spread = 2 * math.sqrt(2) * math.log(1.01)
    assert [tuple(row) for row in sorted(costs.collect())] == [
        pytest.approx((0, 1, spread, 2020 * spread / 2, 1.01, 2)),
        (1, 1, None, None, pytest.approx(1.01), 1),
    ]


def test_an_order_takes_a_tenth_of_each_bar_until_it_is_filled(spark):
    bars = create_bars_df(
        spark, {"A": [9, 10, 11, 12, 13]}, volumes=[9000.0, 409.0, 5.0, 500.0, 1000.0]
    )
    entry = TEN_AM + timedelta(minutes=1)
    trades = [
        (shares, 1, "A", entry, entry, 10.0, 10.0, shares) for shares in (100, 999)
    ]
    fills = execution.participation_fills(
        create_df(spark, trades, SCHEMAS["trade_log"]), bars
    )
    assert [row[2:] for row in sorted(fills.collect())] == [
        (100, 100, 3, (40 * 10 + 50 * 12 + 10 * 13) / 100),
        (999, 190, 3, (40 * 10 + 50 * 12 + 100 * 13) / 190),
    ]


def test_capital_follows_profit_over_the_worst_setback(spark):
    profits = {
        "A": [10, -4, -6, 20, 0, 1],
        "B": [2, 2, 2, 2, 2, 1],
        "C": [1, -9, 1, 1, 1, 1],
    }
    rows = [
        (1, symbol, TEN_AM + timedelta(day), float(pnl))
        for symbol, series in profits.items()
        for day, pnl in enumerate(series)
    ]
    trades = create_df(
        spark, rows, "run_id long, symbol string, entry_time timestamp_ntz, pnl double"
    )
    weights = sorted(row[2:] for row in allocation.drawdown_weights(trades).collect())
    # A made 20 with a fall of 10; B made 10 without one, so its mean day of 2 stands in.
    assert weights == [("A", 2.0, 2 / 7), ("B", 5.0, 5 / 7), ("C", -5 / 9, 0.0)]


def test_a_limit_order_fills_only_if_the_next_bar_trades_below_it(spark, tmp_path):
    lines = make_dip_sessions({"A": 20}, FIRST_DAYS)
    lines[4 * 40 + 21]["low"] = 103.4
    lines[5 * 40 + 21]["low"] = 104.5
    data_dir = write_tables(tmp_path, {"minute_bars": lines, "universe": [("A", 0)]})
    (trade,) = strategies.limit_order_trades(spark, data_dir).collect()
    # The dip of 8 January closed at 103.50; 5% of the capital buys 483 shares there.
    assert trade[1:5] == (DAY, datetime(2024, 1, 8, 9, 51), 103.5, 483)
    assert (trade.exit_price, trade.exit_reason, trade.pnl) == (104.0, "eod", 241.5)


def test_look_ahead_trades_one_day_sooner(spark, tmp_path):
    tables = {
        "minute_bars": make_dip_sessions({"A": 20}, FIRST_DAYS),
        "universe": [("A", 0)],
    }
    (month,) = research.lookahead_bias(spark, write_tables(tmp_path, tables)).collect()
    # Both trades are flat and lose their costs: 480 shares at 104, then 476 at 105.
    first = -0.0014 * 480 * 104
    second = -0.0014 * 476 * 105
    assert month[2:] == pytest.approx((2, 1, first + second, second, first))


def test_runs_that_start_or_end_around_midnight_match_a_plain_minute_grid(spark):
    midnight = datetime(2024, 1, 6)
    minute = timedelta(minutes=1)
    runs = [
        {midnight + start * minute: level, midnight + end * minute: 1.02 * level}
        for start, end, level in product(
            (-2, -1, 0), (5, 1438, 1439, 1440), (500.0, 2e6)
        )
    ]
    rows = [
        (run, seq, ts, own[ts])
        for run, own in enumerate(runs)
        for seq, ts in enumerate(own)
    ]
    spans = equity.flat_spans(create_df(spark, rows, SCHEMAS["run_snapshots"]))
    grids = [pd.Series(points).asfreq("min", method="ffill") for points in runs]
    peaks = equity.minute_grid(spans).orderBy("run_id", "ts").toArrow()
    assert peaks["peak"].to_pylist() == [
        peak for grid in grids for peak in grid.cummax()
    ]

    returns = [grid.pct_change().dropna() for grid in grids]
    expected = [
        {
            "run_id": run,
            "max_drawdown": 0.0,
            "sharpe": own.mean() / own.std() * 98_280**0.5,
        }
        for run, own in enumerate(returns)
    ]
    assert_results_equal(
        equity.compute_performance(spans).select(*expected[0]), expected
    )
    ratios = sorted(equity.sharpe_by_frequency(spans).collect())
    counted = [row.observations for row in ratios if row.basis == "clock_minute"]
    assert len(ratios) == 3 * len(runs) and counted == list(map(len, returns))


def test_a_watchlist_is_traded_across_new_year(spark, tmp_path):
    winter = Period(date(2031, 12, 24), date(2032, 1, 2))
    lines = make_dip_sessions(
        {"BUSY": 20, "QUIET": 18, "UNWANTED": 19}, winter, volume=30_000.0
    )
    lines = [
        line | {"volume": 1.0} if line["symbol"] == "QUIET" else line for line in lines
    ]
    data_dir = write_tables(tmp_path, {"minute_bars": lines})
    chosen = create_universe(spark, ["QUIET", "BUSY"])
    assert market.daily_bars(spark, data_dir, winter, chosen).count() == 2 * 8
    trades = backtests.watchlist_backtest(
        spark, data_dir, tmp_path, DEFAULT_STRATEGY.over(winter), chosen
    )
    sessions = sorted(row[:2] for row in trades.collect())
    assert sessions == [("BUSY", day) for day in winter.weekdays()[4:]]
    assert spark.read.parquet(f"{tmp_path}/watchlist").collect() == [
        ("BUSY", 1, 8, 1_200_000)
    ]
    with pytest.raises(FileExistsError):
        backtests.backtest_run(spark, "no data are read", tmp_path)


def test_every_job_on_bars_takes_dates_and_symbols():
    readers = {
        "load_bars",
        "delivered_bars",
        "load_universe",
        "load_backtest",
        "uptrend_steps",
    }
    on_bars = [
        job for job in get_jobs().values() if readers & set(job.__code__.co_names)
    ]
    assert len(on_bars) > 50
    for job in on_bars:
        takes = inspect.signature(job).parameters
        assert "universe" in takes and ("period" in takes or "strategy" in takes)
