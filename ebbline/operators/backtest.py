"""Portfolio backtests: symbols share one cash balance, and the results are tables keyed by run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    last,
    lit,
    min_by,
    posexplode,
    product,
    sequence,
    try_divide,
    when,
)

from ebbline.functions import clock, rules
from ebbline.functions.numbers import sum_or_zero
from ebbline.operators import admission, daily, equity, offers, signals, trade_logs
from ebbline.operators.offers import RUN_DAY_KEY, explode_run_days
from ebbline.operators.sessions import SESSION_KEY, join_sessions
from ebbline.session import (
    batches_by_row_count,
    broadcast_if_small,
    broadcast_if_within_limit,
    materialize,
)
from ebbline.settings import (
    DEFAULT_STRATEGY,
    LOW_CASH_LEVELS,
    MAX_GROSS_EXPOSURE,
    Strategy,
)

# The diagnostic counters, in the order that reports list them.
COUNTERS = (
    "entries",
    "intraday_exits",
    "eod_closes",
    "z_fail",
    "vol_fail",
    "trend_fail",
    "confirm_fail",
    "size_fail",
    "cash_fail",
    "price_fail",
    "missing_data",
)


class Backtest:
    """One or more runs of the long-only strategy over the same bars.

    Results are computed lazily, and shared intermediate results are cached. With compounding, all
    results come from a single scan of the bars. Without it, callers usually need only trades and
    days, so the closes are read first and only sessions eligible for an entry are scored.

    Args:
        bars: Bars in the canonical schema.
        universe: ``symbol`` and ``list_pos``; a lower position has higher priority.
        strategies: A single strategy, which becomes run 0, or a mapping of ``run_id`` to strategy.
        compounding: Carry cash from day to day and size orders on current equity. Otherwise every
            day starts with the initial capital and orders are sized on that.
        shortlist_size: See :mod:`ebbline.operators.admission`. It does not affect results.
    """

    def __init__(
        self,
        bars: DataFrame,
        universe: DataFrame,
        strategies: Strategy | Mapping[int, Strategy] = DEFAULT_STRATEGY,
        *,
        compounding: bool = True,
        shortlist_size: int | None = None,
    ) -> None:
        self.strategies = (
            {0: strategies} if isinstance(strategies, Strategy) else dict(strategies)
        )
        if not self.strategies:
            raise ValueError("a backtest needs at least one strategy")
        self.bars, self.universe = bars, universe
        self.compounding = compounding
        self.shortlist_size = shortlist_size

    @cached_property
    def runs(self) -> DataFrame:
        """Dates and settings, one row per run."""
        return offers.build_run_table(self.bars.sparkSession, self.strategies)

    @cached_property
    def tapes(self) -> DataFrame:
        """Fills and dip signals for each session, computed in a single scan of the bars."""
        with batches_by_row_count(self.bars.sparkSession):
            return materialize(offers.build_session_tapes(self.bars, self.strategies))

    @cached_property
    def closes(self) -> DataFrame:
        """Each session's bar count and last close."""
        if self.compounding:
            return materialize(self.tapes.select(*SESSION_KEY, "bars", "daily_close"))
        return materialize(daily.session_closes(self.bars))

    @cached_property
    def accounts(self) -> admission.Accounts:
        """The settled accounts."""
        uptrend_sessions = offers.uptrend_sessions(
            self.closes, self.universe, self.strategies
        )
        uptrend_sessions = broadcast_if_small(uptrend_sessions)
        if self.compounding:
            tapes = self.tapes
        else:
            bars = join_sessions(self.bars, uptrend_sessions, "left_semi")
            tapes = offers.build_session_tapes(bars, self.strategies)
        offers_df = offers.build_offers(tapes, uptrend_sessions, self.strategies)
        return admission.settle_offers(
            offers_df, self.strategies, self.compounding, self.shortlist_size
        )

    @cached_property
    def trades(self) -> DataFrame:
        """The trade log."""
        return self.accounts.trades()

    @cached_property
    def days(self) -> DataFrame:
        """Trade count, gross and net PnL, return, closing cash and equity per run and weekday.

        Without compounding, ``equity`` geometrically links each independent ``day_return``.
        """
        daily_totals = self.trades.groupBy(*RUN_DAY_KEY).agg(
            count("*").alias("trades"),
            F.sum("pnl").alias("pnl"),
            F.sum("pnl_net").alias("pnl_net"),
        )
        linked_equity = col("initial_capital") * product(1 + col("day_return")).over(
            _expanding_window()
        )
        return (
            self._calendar.drop("trades")
            .join(daily_totals, RUN_DAY_KEY, "left")
            .fillna(0, ["trades", "pnl", "pnl_net"])
            .withColumn("day_return", try_divide("pnl_net", "opening_cash"))
            .withColumn(
                "equity", col("closing_cash") if self.compounding else linked_equity
            )
            .select(
                *RUN_DAY_KEY,
                "trades",
                "pnl",
                "pnl_net",
                "day_return",
                "closing_cash",
                "equity",
            )
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        """The portfolio's state at its start, after every step and at 16:00 on every weekday."""
        first_step = col("skip_first_minutes")
        last_step = col("last_step")
        days = (
            self._calendar.join(
                daily.max_bars_per_day(self.closes), "trade_date", "left"
            )
            .withColumn("last_step", rules.last_step("longest", "skip_last_minutes"))
            .withColumn(
                "steps", greatest(last_step.cast("bigint") - first_step + 1, lit(0))
            )
            .withColumn("close_seq", F.sum(col("steps") + 1).over(_expanding_window()))
        )
        timestamps = step_times(self.tapes, self.closes, self.universe)
        step_snapshots = (
            days.filter(col("steps") > 0)
            .withColumn("bar_idx", explode(sequence(first_step, last_step)))
            .withColumn("balance", admission.balance_after(col("bar_idx")))
            .select(
                *RUN_DAY_KEY,
                "bar_idx",
                (col("close_seq") - 1 - last_step + col("bar_idx")).alias("seq"),
                lit("step").alias("kind"),
                coalesce("balance.cash", "opening_cash").alias("cash"),
                "balance.open_positions",
            )
            .join(self.accounts.step_values(), [*RUN_DAY_KEY, "bar_idx"], "left")
            .withColumnRenamed("exposure", "gross_exposure")
            .join(timestamps, ["trade_date", "bar_idx"])
        )
        start_snapshots = self.runs.select(
            *_flat_snapshot_columns(
                "start", lit(0), clock.at_minute("start_date", 0), "initial_capital"
            )
        )
        closing_time = clock.at_minute("trade_date", clock.CLOSE_MINUTE)
        close_snapshots = days.select(
            *_flat_snapshot_columns(
                "close", col("close_seq"), closing_time, "closing_cash"
            )
        )
        headroom = MAX_GROSS_EXPOSURE * col("equity") - col("gross_exposure")
        return materialize(
            close_snapshots.unionByName(start_snapshots)
            .unionByName(step_snapshots, allowMissingColumns=True)
            .fillna(0, ["open_positions", "gross_exposure"])
            .withColumn("equity", col("cash") + col("gross_exposure"))
            .withColumn("capacity", greatest(headroom, lit(0.0)))
        )

    def equity_curve(self) -> DataFrame:
        """Return each run's equity at one-minute intervals, including nights and weekends."""
        grid = equity.minute_grid(equity.flat_spans(self.snapshots))
        return grid.select("run_id", "ts", "equity")

    def summary(self) -> DataFrame:
        """Summarize each run's capital, return, drawdown, Sharpe ratio and trade statistics."""
        return (
            equity.compute_performance(equity.flat_spans(self.snapshots))
            .join(trade_logs.trade_statistics(self.trades), "run_id", "left")
            .fillna(0, ["trades", "unpriced"])
        )

    def diagnostics(self, run_id: int = 0) -> DataFrame:
        """Return the ``COUNTERS`` for one run as rows of ``reason`` and ``n``.

        Once a symbol is bought, its entry filters are no longer evaluated or counted that day.
        Invalid prices and missing bars are counted for the whole day.
        """
        strategy = self.strategies[run_id]
        reason = col("reason")
        in_run = col("run_id") == run_id
        in_period = col("trade_date").between(
            strategy.period.start, strategy.period.end
        )
        closes = self.closes.filter(in_period)
        daily_context = signals.compute_daily_context(closes, strategy).drop(
            "daily_close"
        )
        tapes = (
            self.tapes.join(
                broadcast_if_within_limit(daily_context, closes.count()), SESSION_KEY
            )
            .withColumn("run_id", lit(run_id).cast("bigint"))
            .join(self.accounts.entries(), offers.OFFER_KEY, "left")
            .transform(offers.with_settings, self.strategies)
        )
        exit_kind = when(col("exit_idx").isNull(), "eod_closes").otherwise(
            "intraday_exits"
        )
        entry_and_exit = explode(array(lit("entries"), exit_kind))
        windows = daily.session_windows(closes, self.universe, strategy)
        counts = [
            offers.count_filter_failures(tapes),
            self.accounts.attempts().filter(in_run).select("outcome", lit(1)),
            self.accounts.positions.filter(in_run).select(entry_and_exit, lit(1)),
            windows.select(lit("missing_data"), "missing_slots"),
            self.runs.filter(in_run).select(explode(lit(list(COUNTERS))), lit(0)),
        ]
        return (
            reduce(DataFrame.union, counts)
            .filter(reason.isin(*COUNTERS))
            .groupBy(reason)
            .agg(sum_or_zero("n").alias("n"))
        )

    def cash_checks(self, levels: Sequence[float] = LOW_CASH_LEVELS) -> DataFrame:
        """Check the cash balance at each step against each low-cash ``level``.

        ``warns`` is true when cash is below that fraction of the initial capital.
        """
        step_snapshots = self.snapshots.filter(col("kind") == "step")
        thresholds = lit(sorted({float(level) for level in levels})).cast(
            "array<double>"
        )
        is_low_cash = col("cash") < col("level") * col("initial_capital")
        return (
            offers.with_settings(step_snapshots, self.strategies)
            .withColumn("level", explode(thresholds))
            .select(
                *RUN_DAY_KEY,
                "level",
                "bar_idx",
                "ts",
                "cash",
                is_low_cash.alias("warns"),
            )
        )

    @cached_property
    def _calendar(self) -> DataFrame:
        """Every run's weekdays with their ledger row, ``opening_cash`` and ``closing_cash``."""
        opening_cash = col("initial_capital")
        if self.compounding:
            prior_days = _expanding_window().rowsBetween(Window.unboundedPreceding, -1)
            opening_cash = coalesce(
                last("closing_cash", ignorenulls=True).over(prior_days), opening_cash
            )
        return (
            explode_run_days(self.runs)
            .join(self.accounts.ledger, RUN_DAY_KEY, "left")
            .withColumn("opening_cash", opening_cash)
            .withColumn("closing_cash", coalesce("closing_cash", "opening_cash"))
        )


def step_times(tapes: DataFrame, closes: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each step's timestamp: the fill time of the first listed symbol that has one.

    A symbol supplies timestamps only for steps past the end of all earlier-listed symbols'
    sessions. Those few source sessions are identified by their bar counts.
    """
    preceding_symbols = (
        Window.partitionBy("trade_date")
        .orderBy("list_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    source_sessions = (
        closes.join(universe, "symbol")
        .groupBy("trade_date", "bars")
        .agg(
            F.min("list_pos").alias("list_pos"),
            min_by("symbol", "list_pos").alias("symbol"),
        )
        .withColumn("from_idx", coalesce(F.max("bars").over(preceding_symbols), lit(1)))
        .filter(col("bars") > col("from_idx"))
        .select(*SESSION_KEY, "from_idx")
    )
    return (
        tapes.join(broadcast_if_small(source_sessions), SESSION_KEY)
        .select("trade_date", "from_idx", posexplode("times").alias("bar_idx", "ts"))
        .filter(col("bar_idx") + 1 >= col("from_idx"))
        .drop("from_idx")
    )


def _expanding_window() -> WindowSpec:
    """Return an expanding window per run. Partition size is bounded by the number of days."""
    return Window.partitionBy("run_id").orderBy("trade_date")


def _flat_snapshot_columns(
    kind: str, seq: Column, ts: Column, cash_col: str
) -> list[Column]:
    """Return the columns of a snapshot with no open positions."""
    return [
        col("run_id"),
        seq.cast("bigint").alias("seq"),
        lit(kind).alias("kind"),
        ts.alias("ts"),
        col(cash_col).alias("cash"),
    ]
