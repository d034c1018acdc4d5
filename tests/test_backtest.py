"""Test portfolio backtests against a brute-force simulation of every step and symbol."""

import os
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from ebbline import Strategy
from ebbline.operators.backtest import COUNTERS, Backtest
from ebbline.operators.trade_logs import REPORT_LAYOUT
from ebbline.plans import backtests, reports, strategies
from ebbline.sources.store import StoredTable
from tests.awkward_data import CONFIGS
from tests.support import assert_results_equal, definitions

SCENARIOS = {
    key: Strategy.from_json(text) for key, text in CONFIGS.items() if key < 100
}
LEDGER_COLUMNS = ("trade_date", "trades", "pnl", "closing_cash")


def select_columns(rows, *columns, **constants):
    return [constants | {name: row[name] for name in columns} for row in rows]


def counters(result):
    return [{"reason": reason, "n": result.counters[reason]} for reason in COUNTERS]


def test_report_without_trades_preserves_columns(spark, empty, tmp_path):
    report = reports.backtest_report(spark, empty, tmp_path)
    assert report.columns == list(REPORT_LAYOUT) and report.isEmpty()
    (part_file,) = (tmp_path / "report" / "trades").glob("part-*")
    assert part_file.read_text().strip() == ",".join(REPORT_LAYOUT)


@pytest.mark.parametrize("limit", [2, 10])
def test_position_limit(spark, data_dir, limit):
    reference = definitions(data_dir)
    symbol_order = {
        row["symbol"]: row["list_pos"] for row in reference.rows("universe")
    }
    columns = "symbol", "trade_date", "entry_time", "exit_time", "pnl_net"
    candidates = select_columns(reference.rows("five_minute_trades"), *columns)
    expected = []
    for trade in sorted(
        candidates,
        key=lambda trade: (trade["entry_time"], symbol_order[trade["symbol"]]),
    ):
        same_day_trades = [
            prior for prior in expected if prior["trade_date"] == trade["trade_date"]
        ]
        open_positions = sum(
            t["accepted"] and t["exit_time"] > trade["entry_time"]
            for t in same_day_trades
        )
        expected.append(
            trade | {"open_before": open_positions, "accepted": open_positions < limit}
        )
    assert not all(trade["accepted"] for trade in expected)
    assert_results_equal(
        strategies.position_limit_admission(spark, data_dir, limit), expected
    )
