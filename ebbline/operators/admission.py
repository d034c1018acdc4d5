"""Determine exactly which signals a cash-constrained portfolio buys, without a single-task scan.

Signals are processed by step, then by position in the universe, and each purchase changes the cash
available to the next. However, a *rejected* signal changes no state, and the cash funds only a few
positions, so almost all signals in a large universe have no effect. The algorithm relies on this:

1. Shortlist the offers with the earliest signals on each day.
2. Settle the shortlist sequentially to get the account balance at every point in time.
3. Check each remaining signal against the balance as of that signal. The checks are independent,
   so they run as a distributed join.
4. If all of a day's remaining signals are rejected, its result equals that of settling every offer
   and is final (with compounding, only once all earlier days are final). For the other days, add
   the earliest offers that would have been bought to the shortlist and repeat from step 2.

The shortlist grows on every pass, so the loop terminates. Its initial size is a multiple of the
number of positions the run can fund, and each pass may double it. The size affects only the number
of passes, never the result.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    unix_date,
    when,
)

from ebbline.functions import rules
from ebbline.functions.numbers import sum_or_zero
from ebbline.operators.joins import join_lookup
from ebbline.operators.offers import OFFER_KEY, RUN_DAY_KEY, with_settings
from ebbline.operators.settlement import settle
from ebbline.operators.trades import (
    TRADE_COLUMNS,
    ExitRule,
    with_exit_reason,
    with_profit,
)
from ebbline.session import broadcast_if_within_limit, materialize
from ebbline.settings import MAX_CASH_SHARE, Strategy

BOUGHT = "bought"
# Initial number of offers shortlisted per day for each full-size position a run can fund.
OFFERS_PER_POSITION = 2.4
# Settling this many offers is cheaper than running an extra pass.
_MIN_SHORTLIST_SIZE = 48
_MAX_SHORTLIST_SIZE = 1 << 30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Accounts:
    """The settled accounts of one or more runs.

    Attributes:
        strategies: Strategy settings keyed by ``run_id``.
        offers: All offers for these runs.
        ledger: One row per run and day with an offer; see ``settlement.LEDGER_SCHEMA``.
        steps: Total number of steps on those days, across all runs.
        listed: Number of shortlisted offers, an upper bound on the number of purchases.
        compounding: Whether cash carries over and orders are sized on current equity.
    """

    strategies: Mapping[int, Strategy]
    offers: DataFrame
    ledger: DataFrame
    steps: int
    listed: int
    compounding: bool

    @cached_property
    def positions(self) -> DataFrame:
        """Purchased offers with their purchase details and ``place`` in the day's exit order."""
        purchases = self.ledger.select(
            *RUN_DAY_KEY, posexplode("purchases").alias("place", "purchase")
        ).select(*RUN_DAY_KEY, "place", "purchase.*")
        entry_signal = F.filter(
            "signals", lambda signal: signal["bar_idx"] == col("entry_idx")
        )[0]
        return materialize(
            self.offers.join(
                broadcast_if_within_limit(purchases, self.listed), OFFER_KEY
            )
            .withColumns(
                {
                    "entry_price": entry_signal["fill_price"],
                    "z_score": entry_signal["z"],
                }
            )
            .drop("signals")
        )

    def trades(self) -> DataFrame:
        """Return the closed trades. Within a run, ``trade_id`` increases in exit order."""
        epoch_day = unix_date("trade_date").cast("bigint")
        trades = with_settings(self.positions, self.strategies).withColumns(
            {
                "trade_id": shiftleft(epoch_day, 32) + col("place"),
                "entry_time": get("times", "entry_idx"),
                "exit_time": get("times", "exit_idx"),
                "exit_price": get("prices", "exit_idx"),
                "closing_price": col("daily_close"),
            }
        )
        labeled_trades = with_exit_reason(
            trades, ExitRule("stop_loss_pct", "take_profit_pct")
        )
        return with_profit(labeled_trades, "cost_rate").select(
            "run_id", "trade_id", *TRADE_COLUMNS
        )

    def step_values(self) -> DataFrame:
        """Return the end-of-step ``exposure`` for each step with a position."""
        step = col("bar_idx")
        holding_steps = sequence("entry_idx", coalesce("exit_idx", "last_step"))
        market_value = col("shares") * coalesce(get("prices", step), "entry_price")
        return (
            self.positions.withColumn("bar_idx", explode(holding_steps))
            .groupBy(*RUN_DAY_KEY, step)
            .agg(
                F.sum(when(~step.eqNullSafe(col("exit_idx")), market_value)).alias(
                    "exposure"
                )
            )
        )

    def entries(self) -> DataFrame:
        """Return the key and ``entry_idx`` of each purchased offer."""
        purchases = self.ledger.select(*RUN_DAY_KEY, inline("purchases"))
        return broadcast_if_within_limit(
            purchases.select(*OFFER_KEY, "entry_idx"), self.listed
        )

    def attempts(self) -> DataFrame:
        """Return the order and ``outcome`` of each signal through its symbol's entry that day."""
        signals = _explode_signals(self.offers.join(self.entries(), OFFER_KEY, "left"))
        return self.judge(
            signals.filter(~rules.null_as_false(col("bar_idx") > col("entry_idx")))
        )

    def judge(self, signals: DataFrame) -> DataFrame:
        """Evaluate each signal, adding ``shares``, ``cost``, ``cash_before`` and ``outcome``."""
        planned_shares = rules.position_size(
            "equity",
            "fill_price",
            "risk_per_share",
            "risk_per_trade",
            "max_position_fraction",
        )
        list_pos = col("list_pos")
        cost = col("cost")
        cash = col("cash")
        is_out_of_range = rules.null_as_false(
            (list_pos <= col("after_pos")) | (list_pos > col("until_pos"))
        )
        balances = broadcast_if_within_limit(
            self._step_balances(), self.steps + 2 * self.listed
        )
        outcome = (
            when(col("open_positions") >= col("max_open_positions"), "limit_fail")
            .when(col("shares") == 0, "size_fail")
            .when(cost > cash, "cash_fail")
            .when(cost > MAX_CASH_SHARE * cash, "size_fail")
            .otherwise(BOUGHT)
        )
        return (
            signals.join(balances, [*RUN_DAY_KEY, "bar_idx"])
            .filter(~is_out_of_range)
            .transform(with_settings, self.strategies)
            .withColumn("planned_shares", planned_shares)
            .withColumn("shares", rules.order_shares("planned_shares", "fill_price"))
            .withColumn(
                "cost", col("shares") * col("fill_price") * (1 + col("cost_rate"))
            )
            .withColumns({"cash_before": cash, "outcome": outcome})
            .select(
                *OFFER_KEY,
                "list_pos",
                "bar_idx",
                "shares",
                "cost",
                "cash_before",
                "outcome",
            )
        )

    def _step_balances(self) -> DataFrame:
        """Explode each balance into one row per step in which it is valid, adding ``equity``.

        It requires ``list_pos > after_pos`` in its first step and ``<= until_pos`` in its last.
        """
        step = col("bar_idx")
        balance = col("own")
        next_balance = col("following")
        start_step = greatest(balance["bar_idx"], lit(0))
        end_step = coalesce(next_balance["bar_idx"], "last_step")
        return (
            self.ledger.select("*", posexplode("balances").alias("turn", "own"))
            .withColumn("following", get("balances", col("turn") + 1))
            .withColumn("bar_idx", explode(sequence(start_step, end_step)))
            .select(
                *RUN_DAY_KEY,
                step,
                when(step == balance["bar_idx"], balance["list_pos"]).alias(
                    "after_pos"
                ),
                when(step == next_balance["bar_idx"], next_balance["list_pos"]).alias(
                    "until_pos"
                ),
                "own.cash",
                "own.open_positions",
                get("equities", step).alias("equity"),
            )
        )


def balance_after(step: Column) -> Column:
    """Return a ledger row's balance as of the end of ``step``."""
    return element_at(
        F.filter("balances", lambda balance: balance["bar_idx"] <= step), -1
    )


def settle_offers(
    offers: DataFrame,
    strategies: Mapping[int, Strategy],
    compounding: bool,
    shortlist_size: int | None = None,
) -> Accounts:
    """Settle each run's offers against its cash. See the module docstring for the algorithm."""
    if shortlist_size is not None and shortlist_size < 1:
        raise ValueError("shortlist_size must be at least 1")
    sizes = {
        run_id: shortlist_size or _initial_shortlist_size(strategy)
        for run_id, strategy in strategies.items()
    }
    offers = materialize(offers)
    n_days, n_shortlisted, exceeds_shortlist, n_steps = (
        offers.groupBy(*RUN_DAY_KEY, "last_step")
        .count()
        .select(
            F.count("*"),
            sum_or_zero(least("count", _lookup_by_run(sizes))),
            bool_or(col("count") > _lookup_by_run(sizes)),
            sum_or_zero(col("last_step") + 1),
        )
        .first()
    )
    pending = offers.withColumn("opening_cash", lit(None).cast("double"))
    final_ledgers = []
    if not exceeds_shortlist:
        ledger = materialize(settle(pending, strategies, compounding))
        return Accounts(strategies, offers, ledger, n_steps, n_shortlisted, compounding)

    first_signals = offers.withColumn("bar_idx", col("signals")[0]["bar_idx"])
    shortlist = materialize(_get_earliest_keys(first_signals, sizes))
    for n_passes in count(1):
        keys = broadcast_if_within_limit(shortlist, n_shortlisted)
        ledger = settle(
            pending.join(keys, OFFER_KEY, "left_semi"), strategies, compounding
        )
        accounts = Accounts(
            strategies, offers, materialize(ledger), n_steps, n_shortlisted, compounding
        )
        affordable = (
            accounts.judge(_explode_signals(pending.join(keys, OFFER_KEY, "left_anti")))
            .filter(col("outcome") == BOUGHT)
            .groupBy(*OFFER_KEY, "list_pos")
            .agg(F.min("bar_idx").alias("bar_idx"))
        )
        missed_offers = materialize(_get_earliest_keys(affordable, sizes))
        if not (n_missed := missed_offers.count()):
            _log.info(
                "settled %d run days in %d passes, from %d offers",
                n_days,
                n_passes,
                n_shortlisted,
            )
            return replace(
                accounts, ledger=reduce(DataFrame.union, final_ledgers, accounts.ledger)
            )

        days_to_recompute = broadcast_if_within_limit(
            _find_days_to_recompute(accounts.ledger, missed_offers, compounding), n_days
        )
        final_ledgers.append(
            accounts.ledger.join(days_to_recompute, RUN_DAY_KEY, "left_anti")
        )
        pending = offers.join(days_to_recompute, RUN_DAY_KEY)
        shortlist = shortlist.union(missed_offers)
        n_shortlisted = n_shortlisted + n_missed
        sizes = {
            run_id: min(2 * size, _MAX_SHORTLIST_SIZE) for run_id, size in sizes.items()
        }


def limit_positions(trades: DataFrame, universe: DataFrame, limit: int) -> DataFrame:
    """Flag the trades that fit an open position limit, adding ``open_before`` and ``accepted``.

    Trades are processed by ``entry_time``, then by position in the universe, and are not retried.
    Only the first ``limit`` trades with the same entry time can be accepted, so the daily fold
    processes at most that many per bar. All other trades are checked against its result by a join.
    """

    def count_open_before(trade: Column, accepted: Column) -> Column:
        def sort_key(row: Column) -> Column:
            return struct(row["entry_time"].alias("at"), row["list_pos"].alias("place"))

        def is_open_at_entry(position: Column) -> Column:
            return (sort_key(position) < sort_key(trade)) & (
                position["exit_time"] > trade["entry_time"]
            )

        return F.size(F.filter(accepted, is_open_at_entry))

    def accept_if_under_limit(accepted: Column, trade: Column) -> Column:
        is_under_limit = count_open_before(trade, accepted) < limit
        return when(is_under_limit, array_append(accepted, trade)).otherwise(accepted)

    holding_period = struct("entry_time", "list_pos", "exit_time")
    candidates = materialize(trades.join(universe, "symbol"))
    entry_time_window = Window.partitionBy("trade_date", "entry_time").orderBy(
        "list_pos"
    )
    accepted_by_day = (
        candidates.filter(col("exit_time") > col("entry_time"))
        .withColumn("turn", F.row_number().over(entry_time_window))
        .filter(col("turn") <= limit)
        .groupBy("trade_date")
        .agg(sort_array(collect_list(holding_period)).alias("queue"))
        .select(
            "trade_date",
            aggregate("queue", F.slice("queue", 1, 0), accept_if_under_limit).alias(
                "holders"
            ),
        )
    )
    n_open = when(
        col("holders").isNotNull(), count_open_before(holding_period, col("holders"))
    ).otherwise(0)
    return (
        join_lookup(
            candidates, accepted_by_day, ["trade_date"], "left", width=20 * limit
        )
        .withColumn("open_before", n_open)
        .select(
            *trades.columns,
            "open_before",
            (col("open_before") < limit).alias("accepted"),
        )
    )


def _explode_signals(offers: DataFrame) -> DataFrame:
    return offers.select("*", inline("signals")).drop("signals", "prices", "times")


def _initial_shortlist_size(strategy: Strategy) -> int:
    fundable_positions = 1 / max(
        strategy.max_position_fraction, OFFERS_PER_POSITION / _MAX_SHORTLIST_SIZE
    )
    return max(_MIN_SHORTLIST_SIZE, round(OFFERS_PER_POSITION * fundable_positions))


def _lookup_by_run(sizes: Mapping[int, int]) -> Column:
    run_ids = lit(list(sizes)).cast("array<bigint>")
    return map_from_arrays(run_ids, lit(list(sizes.values())))[col("run_id")]


def _get_earliest_keys(signals: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
    """Return each run day's earliest offer keys. The constant limit enables pre-shuffle pruning."""
    row_number = F.row_number().over(
        Window.partitionBy(*RUN_DAY_KEY).orderBy("bar_idx", "list_pos")
    )
    return (
        signals.withColumn("turn", row_number)
        .filter(
            (col("turn") <= max(sizes.values()))
            & (col("turn") <= _lookup_by_run(sizes))
        )
        .select(*OFFER_KEY)
    )


def _find_days_to_recompute(
    ledger: DataFrame, missed_offers: DataFrame, compounding: bool
) -> DataFrame:
    """Return the run days that a missed offer could affect, with their opening cash."""
    missed_by_day = missed_offers.groupBy(*RUN_DAY_KEY).count()
    n_missed = col("count")
    if compounding:
        n_missed = F.sum(n_missed).over(
            Window.partitionBy("run_id").orderBy("trade_date")
        )
    return materialize(
        ledger.select(*RUN_DAY_KEY, col("balances")[0]["cash"].alias("opening_cash"))
        .join(missed_by_day, RUN_DAY_KEY, "left")
        .withColumn("count", n_missed)
        .filter(col("count") > 0)
        .drop("count")
    )
