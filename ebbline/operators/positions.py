"""Time series derived from a trade log: cash balance, open position count and exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_from_unix_date,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    unix_date,
)

from ebbline.functions import clock
from ebbline.functions.clock import MINUTES_PER_DAY
from ebbline.functions.numbers import (
    floor_div,
    is_positive,
    positive_or_null,
    sum_or_zero,
)
from ebbline.operators.joins import salted_join
from ebbline.operators.scans import BLOCK_COLUMN, BlockedSeries
from ebbline.session import fits_broadcast, materialize
from ebbline.settings import DEFAULT_STRATEGY, Strategy

# The open position limit declared by runs. The default strategy does not enforce it.
DECLARED_POSITION_LIMIT = 14
# For broadcast size estimates, one day's array of marks counts as this many narrow rows.
_MARKS_WIDTH = 40
_RUN_DATE_KEY = ("run_id", "mark_date")


def cash_ledger(trades: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Return a ``buy`` and a ``sell`` row per priced trade with ``amount`` and running ``cash``."""
    cash_flows = _cash_flows(trades, strategy)
    series = BlockedSeries(["run_id"], ["ts", "trade_id", "side"])
    return (
        series.with_total(series.with_even_blocks(cash_flows), "amount", "cash")
        .withColumn("cash", strategy.initial_capital + col("cash"))
        .select("trade_id", "side", "run_id", "ts", "amount", "cash")
    )


def concurrent_positions(
    trades: DataFrame, limit: int = DECLARED_POSITION_LIMIT
) -> DataFrame:
    """Count each run's open positions at every entry or exit timestamp."""
    changes = (
        trades.filter(col("exit_time") > col("entry_time"))
        .select(
            "run_id", posexplode(array("entry_time", "exit_time")).alias("leg", "ts")
        )
        .groupBy("run_id", "ts")
        .agg(
            count_if(col("leg") == 0).alias("opened"),
            count_if(col("leg") == 1).alias("closed"),
        )
        .withColumn("change", col("opened") - col("closed"))
    )
    series = BlockedSeries(["run_id"], ["ts"])
    return (
        series.with_total(series.with_even_blocks(changes), "change", "open_positions")
        .withColumn("over_limit", col("open_positions") > limit)
        .select("run_id", "ts", "opened", "closed", "open_positions", "over_limit")
    )


def exposure_marks(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate minute marks to peak and mean exposure and worst unrealized P&L per run and day."""
    return (
        mark_to_market_by_minute(trades, bars)
        .groupBy("run_id", "mark_date")
        .agg(
            count("*").cast("int").alias("minutes"),
            F.max("exposure").alias("peak_exposure"),
            avg("exposure").alias("mean_exposure"),
            F.min("unrealized").alias("worst_unrealized"),
        )
    )


def rebuild_equity_history(
    trades: DataFrame, bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Rebuild each run's ``cash`` and ``equity`` from its trades as minute-aligned snapshots.

    Emits one snapshot at midnight before the first entry and one for every minute with a cash flow
    or an open position. Values are constant between snapshots.
    """
    cash_flows = _cash_flows(trades, strategy).select(
        "run_id", clock.ceil_minute("ts").alias("seq"), "amount"
    )
    midnight = unix_date("mark_date").cast("bigint") * MINUTES_PER_DAY
    position_values = mark_to_market_by_minute(trades, bars).select(
        "run_id", (midnight + col("minute")).alias("seq"), "value"
    )
    run_starts = (
        trades.groupBy("run_id")
        .agg(to_date(F.min("entry_time")).alias("mark_date"))
        .select("run_id", midnight.alias("seq"))
    )
    day = floor_div("seq", MINUTES_PER_DAY)
    events = cash_flows.unionByName(run_starts, allowMissingColumns=True)
    holding_days = _daily_holdings(trades).select("run_id", midnight.alias("seq"))
    block_amounts = events.unionByName(
        holding_days, allowMissingColumns=True
    ).withColumn(BLOCK_COLUMN, day)
    minute_totals = (
        events.unionByName(position_values, allowMissingColumns=True)
        .withColumn(BLOCK_COLUMN, day)
        .repartition("run_id", BLOCK_COLUMN)
        .groupBy("run_id", BLOCK_COLUMN, "seq")
        .agg(F.sum("amount").alias("amount"), sum_or_zero("value").alias("value"))
    )
    cash = strategy.initial_capital + col("paid")
    return (
        BlockedSeries(["run_id"], ["seq"])
        .with_total(minute_totals, "amount", "paid", block_amounts)
        .withColumns({"ts": clock.minute_start("seq"), "cash": cash})
        .select(
            "run_id", "seq", "ts", "cash", (col("cash") + col("value")).alias("equity")
        )
    )


def mark_to_market_by_minute(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute position ``value``, ``exposure`` and ``unrealized`` P&L per run and minute.

    A position is marked at the open of its symbol's bar for that exact minute, falling back to its
    entry price. Holdings are partitioned by run and date before being exploded into minutes, so the
    minute rows are aggregated before any shuffle. The marks are broadcast if they are small enough;
    otherwise a salted join attaches them first, and they are sliced to each holding's minutes.
    """
    holdings = _daily_holdings(trades)
    first_minute = col("first")
    last_minute = col("last")
    marks = materialize(_marks_by_minute(bars))
    join_key = ["symbol", "mark_date"]
    if fits_broadcast(trades.sparkSession, marks.count() * _MARKS_WIDTH):
        marks_start = lit(clock.OPEN_MINUTE)
        joined = holdings.hint("rebalance", *_RUN_DATE_KEY).join(
            broadcast(marks), join_key, "left"
        )
    else:
        marks_start = greatest(first_minute, lit(clock.OPEN_MINUTE))
        length = greatest(last_minute - marks_start + 1, lit(0))
        joined = (
            salted_join(holdings, marks, join_key, "left")
            .withColumn(
                "marks", F.slice("marks", marks_start - clock.OPEN_MINUTE + 1, length)
            )
            .hint("rebalance", *_RUN_DATE_KEY)
        )
    mark_price = coalesce(get("marks", col("minute") - marks_start), "entry_price")
    return (
        joined.withColumn("minute", explode(sequence(first_minute, last_minute)))
        .groupBy(*_RUN_DATE_KEY, "minute")
        .agg(
            F.sum(col("shares") * mark_price).alias("value"),
            F.sum(F.abs("shares") * mark_price).alias("exposure"),
            F.sum(col("shares") * (mark_price - col("entry_price"))).alias(
                "unrealized"
            ),
        )
    )


def _daily_holdings(trades: DataFrame) -> DataFrame:
    """Explode each trade into one row per date held, with its ``first`` and ``last`` minute."""
    first = col("first")
    last = col("last")
    midnight = col("day") * MINUTES_PER_DAY
    days = sequence(floor_div(first, MINUTES_PER_DAY), floor_div(last, MINUTES_PER_DAY))
    return (
        trades.filter(is_positive("entry_price"))
        .withColumn("first", clock.ceil_minute("entry_time"))
        .withColumn("last", clock.ceil_minute("exit_time") - 1)
        .filter(first <= last)
        .withColumn("day", explode(days))
        .select(
            "run_id",
            "symbol",
            "shares",
            "entry_price",
            date_from_unix_date(col("day").cast("int")).alias("mark_date"),
            greatest(first - midnight, lit(0)).cast("int").alias("first"),
            least(last - midnight, lit(MINUTES_PER_DAY - 1)).cast("int").alias("last"),
        )
    )


def _cash_flows(trades: DataFrame, strategy: Strategy) -> DataFrame:
    def build_leg(side: str, leg: str, factor: float) -> Column:
        amount = col("shares") * col(f"{leg}_price") * factor
        return struct(
            lit(side).alias("side"),
            col(f"{leg}_time").alias("ts"),
            amount.alias("amount"),
        )

    rate = strategy.cost_rate
    legs = array(
        build_leg("buy", "entry", -(1 + rate)), build_leg("sell", "exit", 1 - rate)
    )
    priced_trades = trades.dropna(subset=["entry_price", "exit_price"])
    return priced_trades.select("trade_id", "run_id", inline(legs))


def _marks_by_minute(bars: DataFrame) -> DataFrame:
    """Collect positive opens per symbol and date into an array indexed by minutes since 09:30."""

    def pad_quote(quote: Column, idx: Column) -> Column:
        prev_minute = coalesce(
            get("quotes", idx - 1)["minute"], lit(clock.OPEN_MINUTE - 1)
        )
        elapsed_minutes = quote["minute"] - prev_minute
        null_padding = array_repeat(lit(None).cast("double"), elapsed_minutes - 1)
        return F.slice(concat(null_padding, array(quote["mark"])), 1, elapsed_minutes)

    sortable_quote = struct(
        clock.minute_of_day("ts").alias("minute"),
        bitwise_not("row_id").alias("age"),
        positive_or_null("open").alias("mark"),
    )
    return (
        bars.filter(pmod(clock.epoch_micros("ts"), lit(clock.MICROS_PER_MINUTE)) == 0)
        .groupBy("symbol", to_date("ts").alias("mark_date"))
        .agg(sort_array(collect_list(sortable_quote)).alias("quotes"))
        .select(
            "symbol",
            "mark_date",
            flatten(transform("quotes", pad_quote)).alias("marks"),
        )
    )
