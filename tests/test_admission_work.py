"""Test that settlement and verification stay cheap per rejected signal on days with many signals."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import inline, lit

from ebbline import Strategy
from ebbline.operators import admission, settlement
from tests.support import create_df, get_physical_plan

STEPS = 200
RUNS = {0: Strategy(max_position_fraction=0.5, transaction_cost_pct=0, slippage_pct=0)}
OFFER_SCHEMA = """
    run_id bigint, trade_date date, symbol string, list_pos bigint, last_step int,
    daily_close double, prices array<double>,
    signals array<struct<bar_idx: int, fill_price: double, z: double, risk_per_share: double>>
"""


@pytest.fixture
def offers(spark):
    """Create offers for three symbols when cash covers one position. B is stopped out at step 100."""
    rows = []
    for list_pos, (symbol, first_step, final_price) in enumerate(
        [("A", 1, 10.0), ("B", 0, 9.0), ("C", 0, 10.0)]
    ):
        prices = [10.0] * 100 + [final_price] * (STEPS - 100)
        signals = [
            (step, prices[step], -1.0, 0.01) for step in range(first_step, STEPS)
        ]
        rows.append(
            (
                0,
                date(2024, 3, 11),
                symbol,
                list_pos,
                STEPS - 1,
                final_price,
                prices,
                signals,
            )
        )
    return create_df(spark, rows, OFFER_SCHEMA)


def test_signals_are_evaluated_from_ledger_only(offers):
    accounts = replace(
        admission.settle_offers(offers, RUNS, compounding=True), offers=None
    )
    outcomes_df = accounts.judge(offers.select("*", inline("signals")))
    assert "lambda" not in get_physical_plan(outcomes_df)
    near_exit_df = outcomes_df.where("bar_idx IN (100, 101)").orderBy(
        "bar_idx", "list_pos"
    )
    assert near_exit_df.select("symbol", "shares", "cash_before", "outcome").take(
        4
    ) == [
        ("A", 47_500, 500_000, "size_fail"),
        ("B", 52_777, 500_000, "size_fail"),
        ("C", 47_500, 950_000, "bought"),
        ("A", 47_500, 475_000, "size_fail"),
    ]


def test_skips_order_sizing_for_clearly_unaffordable_signals(offers, monkeypatch):
    def spy_order_shares(strategy, *args):
        sizing_calls.append(args)
        return original_order_shares(strategy, *args)

    orders = settlement.build_orders(
        offers.withColumn("opening_cash", lit(1e6)), RUNS, True
    )
    orders = list(orders.toArrow().to_pandas().itertuples(index=False))
    sizing_calls = []
    original_order_shares = Strategy.order_shares
    monkeypatch.setattr(Strategy, "order_shares", spy_order_shares)
    cash, _, purchases, *_ = settlement._settle_day(
        orders, 1e6, RUNS[0], compounding=True
    )
    assert (cash, purchases) == (
        950_000,
        [("B", 0, 100, 50_000), ("C", 100, None, 47_500)],
    )
    assert len(sizing_calls) == len(purchases)
