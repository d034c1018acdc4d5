"""Cash settlement: determine which candidate orders a shared balance can fund, and at what size.

This is the only part of a backtest that has to be sequential. Exits are computed upstream, and
trades and exposure are derived downstream, both in parallel. Settlement processes a few dozen
offers per day; :mod:`ebbline.operators.admission` proves that the others cannot affect the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, transform, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.operators.offers import OFFER_KEY, RUN_DAY_KEY, with_settings
from ebbline.operators.passage import find_exit_steps
from ebbline.session import ship_modules_with_tasks
from ebbline.settings import MAX_CASH_SHARE, PRICE_FLOOR, TOLERANCE, Strategy

ship_modules_with_tasks(__name__)

# One row per run and day. ``balances`` holds the opening balance and the balance after each entry or
# intraday exit. ``purchases`` is in exit order. ``equities`` is the equity for sizing at each step.
LEDGER_SCHEMA = """
    run_id bigint, trade_date date, last_step int, closing_cash double,
    balances array<struct<bar_idx: int, list_pos: bigint, cash: double, open_positions: int>>,
    purchases array<struct<symbol: string, entry_idx: int, exit_idx: int, shares: bigint>>,
    equities array<double>
"""
# Keep blocks small because one block is rescanned after every entry or exit.
_SIGNALS_PER_BLOCK = 1024


def build_orders(
    offers: DataFrame, strategies: Mapping[int, Strategy], compounding: bool
) -> DataFrame:
    """Build the settlement input for each offer: entry and exit steps and prices per signal.

    An exit at the close uses step ``last_step + 1``. With ``compounding``, orders are sized on
    mark-to-market equity, so ``marks`` holds the offer's prices after its first signal.
    """
    close_step = col("last_step") + 1
    first_step = col("signals")[0]["bar_idx"]
    exits = find_exit_steps(
        "prices", "signals.bar_idx", "stop_loss_pct", "take_profit_pct"
    )
    columns = {
        "opening_cash": coalesce("opening_cash", "initial_capital"),
        "steps": col("signals.bar_idx"),
        "entry_prices": col("signals.fill_price"),
        "risks": col("signals.risk_per_share"),
        "sale_steps": transform(
            "exits", lambda step: when(step < 0, close_step).otherwise(step)
        ),
        "sale_prices": transform(
            "exits", lambda step: coalesce(get("prices", step), "daily_close")
        ),
        "marks": F.slice("prices", first_step + 2, close_step if compounding else 0),
    }
    return (
        with_settings(offers, strategies)
        .withColumn("exits", exits)
        .withColumns(columns)
        .select(*OFFER_KEY, "list_pos", "last_step", *columns)
    )


def settle(
    offers: DataFrame, strategies: Mapping[int, Strategy], compounding: bool
) -> DataFrame:
    """Settle the given offers, assuming no others exist, and return a ``LEDGER_SCHEMA`` ledger.

    Each day starts with its offers' ``opening_cash``, or the initial capital if that is null.
    With ``compounding``, this applies only to a run's first day and cash then carries forward, so
    one task processes the run day by day. Otherwise the days are distributed across tasks.
    """
    schema = StructType.fromDDL(LEDGER_SCHEMA)
    settle_partition = partial(
        _settle_days, dict(strategies), compounding, to_arrow_schema(schema)
    )
    return (
        build_orders(offers, strategies, compounding)
        .repartition(*(["run_id"] if compounding else RUN_DAY_KEY))
        .sortWithinPartitions(*RUN_DAY_KEY)
        .mapInArrow(settle_partition, schema)
    )


def _settle_days(
    strategies: Mapping[int, Strategy],
    compounding: bool,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    orders = chain.from_iterable(
        batch.to_pandas().itertuples(index=False) for batch in batches
    )
    for run_id, run_orders in groupby(orders, attrgetter("run_id")):
        cash = None
        for trade_date, day_group in groupby(run_orders, attrgetter("trade_date")):
            day_orders = list(day_group)
            if cash is None or not compounding:
                cash = day_orders[0].opening_cash
            cash, *ledger_arrays = _settle_day(
                day_orders, cash, strategies[run_id], compounding
            )
            row = run_id, trade_date, day_orders[0].last_step, cash, *ledger_arrays
            yield pa.RecordBatch.from_struct_array(pa.array([row], pa.struct(schema)))


def _settle_day(
    orders: list[Any], cash: float, strategy: Strategy, compounding: bool
) -> tuple[float, list[tuple], list[tuple], np.ndarray]:
    """Process one day's entries and exits in sequence, skipping unaffordable signals."""
    close_step = orders[0].last_step + 1
    signals = _SignalQueue(orders)
    exit_heap = []
    holdings_value = np.zeros(close_step + 1)
    balances, purchases = [(-1, 0, cash, 0)], []
    equities = np.full(close_step, cash if compounding else strategy.initial_capital)
    while True:
        end_seq = exit_heap[0][0] if exit_heap else signals.turn(close_step, 0)
        budget = (
            MAX_CASH_SHARE * cash
            if len(exit_heap) != strategy.max_open_positions
            else -np.inf
        )
        if purchase := signals.next_purchase(end_seq, budget, equities, strategy):
            rank, signal_idx, shares = purchase
            order = signals.orders[rank]
            step = int(order.steps[signal_idx])
            exit_step = int(order.sale_steps[signal_idx])
            price = float(order.entry_prices[signal_idx])
            cash -= shares * price * (1 + strategy.cost_rate)
            heapq.heappush(
                exit_heap,
                (signals.turn(exit_step, rank), exit_step, order, signal_idx, shares),
            )
            if compounding:
                holdings_value[step + 1 : exit_step + 1] += shares * _mark_prices(
                    order, step, exit_step, price
                )
        elif exit_heap:
            _, step, order, signal_idx, shares = heapq.heappop(exit_heap)
            cash += (
                shares * float(order.sale_prices[signal_idx]) * (1 - strategy.cost_rate)
            )
            exit_idx = step if step < close_step else None
            purchases.append((order.symbol, order.steps[signal_idx], exit_idx, shares))
        else:
            return cash, balances, purchases, equities
        if step < close_step:
            balances.append((step, order.list_pos, cash, len(exit_heap)))
        if compounding:
            equities[step + 1 :] = cash + holdings_value[step + 1 : close_step]


class _SignalQueue:
    """Queue of one day's signals in processing order. Each signal is consumed once."""

    def __init__(self, orders: list[Any]) -> None:
        self.orders = sorted(orders, key=attrgetter("list_pos", "symbol"))
        steps, prices, risks = (
            np.concatenate([getattr(order, name) for order in self.orders])
            for name in ("steps", "entry_prices", "risks")
        )
        ranks = np.repeat(
            np.arange(len(orders)), [len(order.steps) for order in self.orders]
        )
        sort_idx = np.argsort(steps, kind="stable")
        self.steps = steps[sort_idx].astype(np.int64)
        self.ranks = ranks[sort_idx]
        self.prices = prices[sort_idx]
        self.risks = risks[sort_idx]
        self.turns = self.turn(self.steps, self.ranks)
        self.bought = np.zeros(len(orders), bool)
        self.served = 0

    def turn(self, step: Any, rank: Any) -> Any:
        """Return a sequence number that sorts events by step, then by order rank."""
        return step * len(self.orders) + rank

    def next_purchase(
        self, end_seq: int, budget: float, equities: np.ndarray, strategy: Strategy
    ) -> tuple[int, int, int] | None:
        """Consume signals before sequence number ``end_seq``, stopping at the first within budget.

        Returns the order's rank, the signal's index within that order and the share count, or None.
        A vectorized prefilter rejects signals clearly over budget; only the rest are sized exactly.
        """
        end = int(self.turns.searchsorted(end_seq))
        for start in range(self.served, end, _SIGNALS_PER_BLOCK):
            block = slice(start, min(start + _SIGNALS_PER_BLOCK, end))
            equity = equities[self.steps[block]]
            price = self.prices[block]
            risk = self.risks[block]
            over_budget = _cost_lower_bound(equity, price, risk, strategy) > budget
            for i in np.flatnonzero(~over_budget & ~self.bought[self.ranks[block]]):
                shares = strategy.order_shares(
                    float(equity[i]), float(price[i]), float(risk[i])
                )
                if (
                    not shares
                    or shares * float(price[i]) * (1 + strategy.cost_rate) > budget
                ):
                    continue
                rank = int(self.ranks[start + i])
                step = self.steps[start + i]
                self.bought[rank], self.served = True, start + i + 1
                return rank, int(self.orders[rank].steps.searchsorted(step)), shares
        self.served = end
        return None


def _cost_lower_bound(
    equity: np.ndarray, price: np.ndarray, risk: np.ndarray, strategy: Strategy
) -> np.ndarray:
    """Return a lower bound on each order's cost. Rounding removes fewer than two shares."""
    with np.errstate(all="ignore"):
        shares_by_risk = equity * strategy.risk_per_trade / risk
        shares_by_cap = (
            equity * strategy.max_position_fraction / np.maximum(price, PRICE_FLOOR)
        )
        return (np.minimum(shares_by_risk, shares_by_cap) * (1 - TOLERANCE) - 2) * price


def _mark_prices(
    order: Any, entry_step: int, exit_step: int, entry_price: float
) -> np.ndarray:
    """Return mark prices for steps in ``(entry_step, exit_step]``, defaulting to the entry price."""
    marks = np.full(exit_step - entry_step, entry_price)
    known_marks = order.marks[entry_step - order.steps[0] :][: len(marks)]
    np.copyto(marks[: len(known_marks)], known_marks, where=known_marks > 0)
    return marks
