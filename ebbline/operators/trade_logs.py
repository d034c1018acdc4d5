"""Reports on logs of closed long trades, either archived or produced by a backtest.

Run-level metrics are aggregated first and joined back, so the work stays distributed across the
cluster regardless of run size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    skewness,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from ebbline.functions import clock, rules
from ebbline.functions.numbers import finite_or_null, is_positive, sum_or_zero
from ebbline.operators.joins import join_lookup
from ebbline.operators.sessions import SESSION_KEY
from ebbline.session import materialize
from ebbline.settings import DEFAULT_STRATEGY, Strategy

# Maps each trade report column, in output order, to its source column.
REPORT_LAYOUT = {
    "TimeOfSignal": "entry_time",
    "Ticker": "symbol",
    "EntryPrice": "entry_price",
    "StopLoss": "stop_loss",
    "TargetPrice": "target_price",
    "RealizedPnL": "pnl",
    "DailySMAValue": "daily_sma",
    "ZScore": "z_score",
}
# Column mapping for the detailed log, which adds the exit price and position size.
DETAIL_LAYOUT = {
    "TimeOfSignal": "entry_time",
    "Ticker": "symbol",
    "EntryPrice": "entry_price",
    "ExitPrice": "exit_price",
    "RealizedPnL": "pnl",
    "ZScore": "z_score",
    "PositionSize": "shares",
}
HISTOGRAM_BINS = 50
MAX_CHARTED_SYMBOLS = 32
MAX_LISTED_TRADES = 40
# Replaces an entry price of 0 in a denominator to avoid division by zero.
_ZERO_PRICE_TOLERANCE = 1e-8


def clean_trades(trade_log: DataFrame) -> DataFrame:
    """Deduplicate trades and replace non-finite numbers with null.

    If the log has exit prices, also compute each trade's ``pnl`` before costs.
    """
    finite_columns = {
        name: finite_or_null(name)
        for name, dtype in trade_log.dtypes
        if dtype == "double"
    }
    trades = trade_log.distinct().withColumns(finite_columns)
    if "exit_price" in finite_columns:
        trades = trades.withColumn("pnl", finite_or_null(rules.gross_pnl()))
    return trades


def find_rule_violations(trade_log: DataFrame) -> DataFrame:
    """Return one row per trade and violated strategy ``rule``."""
    sort_key = struct("entry_time", "trade_id")
    run_session_key = ["run_id", *SESSION_KEY]
    trades = (
        trade_log.groupBy(*[name for name in trade_log.columns if name != "z_score"])
        .count()
        .withColumn("trade_date", to_date("entry_time"))
    )
    first_entries = (
        trade_log.withColumn("trade_date", to_date("entry_time"))
        .groupBy(*run_session_key)
        .agg(
            min_by("trade_id", sort_key).alias("first_id"), count("*").alias("entries")
        )
        .filter(col("entries") > 1)
    )
    violations = {
        "repeated": col("count") > 1,
        "bad_entry_price": ~is_positive("entry_price"),
        "bad_exit_price": ~is_positive("exit_price"),
        "exit_not_after_entry": col("exit_time") <= col("entry_time"),
        "overnight": to_date("exit_time") > col("trade_date"),
        "second_entry": col("trade_id") != col("first_id"),
    }
    violated_rules = array_compact(
        array(*[when(condition, rule) for rule, condition in violations.items()])
    )
    return join_lookup(trades, first_entries, run_session_key, "left").select(
        "trade_id", explode(violated_rules).alias("rule"), "run_id", "symbol"
    )


def with_invalid_reason(trades: DataFrame) -> DataFrame:
    """Add the first ``reason`` a trade cannot be marked to market, or null if it is valid."""
    reason = (
        when(~is_positive("entry_price"), "bad_entry_price")
        .when(~is_positive("exit_price"), "bad_exit_price")
        .when(col("exit_time") <= col("entry_time"), "exit_not_after_entry")
    )
    return trades.withColumn("reason", reason)


def summarize_valid_trades(
    trades: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Summarize valid :func:`with_invalid_reason` rows per run; count the rest as ``set_aside``."""
    is_valid = col("reason").isNull()
    turnover = col("shares") * (col("entry_price") + col("exit_price"))
    return trades.groupBy("run_id").agg(
        count_if(is_valid).alias("trades"),
        count("reason").alias("set_aside"),
        F.sum(when(is_valid, col("pnl"))).alias("pnl"),
        F.sum(when(is_valid, strategy.cost_rate * turnover)).alias("costs"),
        try_divide(count_if(is_valid & (col("pnl") > 0)), count_if(is_valid)).alias(
            "win_rate"
        ),
    )


def trade_costs(trades: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
    """Return each trade's gross PnL, and its net PnL under the rate and per-share cost models."""
    entry_price = col("entry_price")
    exit_price = col("exit_price")
    rate_cost = strategy.cost_rate * col("shares") * (entry_price + exit_price)
    return trades.select(
        "trade_id",
        "run_id",
        "pnl",
        (
            (exit_price - entry_price)
            / when(entry_price == 0, _ZERO_PRICE_TOLERANCE).otherwise(entry_price)
        ).alias("pnl_pct"),
        rate_cost.alias("rate_cost"),
        rules.per_share_cost().alias("share_cost"),
        (col("pnl") - rate_cost).alias("net_by_rate"),
        (col("pnl") - rules.per_share_cost()).alias("net_by_share"),
    )


def trade_statistics(trades: DataFrame) -> DataFrame:
    """Compute win rate, mean win and loss, profit factor and skew per run. Zero PnL is a loss."""
    pnl = col("pnl")
    win = when(pnl > 0, pnl)
    loss = when(pnl <= 0, pnl)
    is_skew_defined = (count(pnl) >= 3) & (F.min(pnl) < F.max(pnl))
    return trades.groupBy("run_id").agg(
        count("*").alias("trades"),
        count_if(pnl.isNull()).alias("unpriced"),
        (count(win) / count("*")).alias("win_rate"),
        avg(win).alias("avg_win"),
        avg(loss).alias("avg_loss"),
        F.sum(pnl).alias("total_pnl"),
        try_divide(sum_or_zero(win), F.abs(F.sum(loss))).alias("profit_factor"),
        when(is_skew_defined, skewness(pnl)).alias("pnl_skew"),
    )


def symbol_attribution(trades: DataFrame) -> DataFrame:
    """Aggregate trade count, wins, PnL and share of the run's trades by run and symbol."""
    by_symbol = trades.groupBy("run_id", "symbol").agg(
        count("*").alias("trades"),
        count_if(col("pnl") > 0).alias("wins"),
        F.sum("pnl").alias("total_pnl"),
        F.max("pnl").alias("best_pnl"),
        F.min("pnl").alias("worst_pnl"),
    )
    by_symbol = materialize(by_symbol)
    totals = by_symbol.groupBy("run_id").agg(F.sum("trades").alias("total"))
    return (
        join_lookup(by_symbol, totals, ["run_id"])
        .withColumn("trade_share", col("trades") / col("total"))
        .drop("total")
    )


def pnl_histogram(trades: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bucket each run's PnL into equal-width bins from min to max, including empty bins."""
    pnl = col("pnl")
    low = col("low")
    high = col("high")
    bin_idx = col("bin")
    priced_trades = materialize(trades.select("run_id", pnl).dropna())
    padding = when(F.min(pnl) == F.max(pnl), 0.5).otherwise(0.0)
    ranges = priced_trades.groupBy("run_id").agg(
        (F.min(pnl) - padding).alias("low"), (F.max(pnl) + padding).alias("high")
    )
    assigned_bin = least(floor(try_divide(pnl - low, high - low) * bins), lit(bins - 1))
    return (
        join_lookup(priced_trades, ranges, ["run_id"])
        .groupBy(*ranges.columns, assigned_bin.cast("int").alias("bin"))
        .count()
        .groupBy(*ranges.columns)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            "run_id",
            "bin",
            (low + bin_idx * (high - low) / bins).alias("bin_low"),
            (low + (bin_idx + 1) * (high - low) / bins).alias("bin_high"),
            zeroifnull(try_element_at("counts", bin_idx)).alias("trades"),
        )
    )


def with_exit_levels(
    trades: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Add the ``stop_loss`` and ``target_price`` levels."""
    return trades.withColumns(
        {
            "stop_loss": col("entry_price") * (1 - strategy.stop_loss_pct),
            "target_price": col("entry_price") * (1 + strategy.take_profit_pct),
        }
    )


def first_trades(trades: DataFrame, limit: int = MAX_LISTED_TRADES) -> DataFrame:
    """Return each run's first ``limit`` trades in log order, numbered from 1 in ``place``."""
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("trade_id"))
    return trades.withColumn("place", row_number).filter(col("place") <= limit)


def trade_report(
    trades: DataFrame, trend: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Select ``trade_id``, ``run_id`` and the report columns, using the entry date's daily SMA."""
    dated_trades = with_exit_levels(trades, strategy).withColumn(
        "trade_date", to_date("entry_time")
    )
    return join_lookup(
        dated_trades, trend.select(*SESSION_KEY, "daily_sma"), SESSION_KEY, "left"
    ).select(
        "trade_id",
        "run_id",
        *[col(source).alias(alias) for alias, source in REPORT_LAYOUT.items()],
    )


def trade_details(trades: DataFrame) -> DataFrame:
    """Select ``trade_id``, ``run_id`` and the detailed log columns."""
    detail_columns = [
        col(source).alias(alias) for alias, source in DETAIL_LAYOUT.items()
    ]
    return trades.select("trade_id", "run_id", *detail_columns)


def chart_frames(
    trades: DataFrame, closes: DataFrame, symbols: int | None = None
) -> DataFrame:
    """Build each run's chart data: the daily ``close`` line plus ``entry`` and ``exit`` markers.

    Charts cover all of a run's symbols, or the first ``symbols`` in alphabetical order, from its
    first entry date to its last. Missing or non-positive prices are filtered out because they would
    appear as spikes.
    """
    chart_key = ["run_id", "symbol"]
    entry_date = to_date("entry_time")
    trades = materialize(trades)
    date_ranges = trades.groupBy("run_id").agg(
        F.min(entry_date).alias("from"), F.max(entry_date).alias("to")
    )
    chart_symbols = trades.select(*chart_key).distinct()
    if symbols is not None:
        row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("symbol"))
        chart_symbols = chart_symbols.withColumn("place", row_number).filter(
            col("place") <= symbols
        )
    chart_dates = chart_symbols.join(date_ranges, "run_id").select(
        *chart_key, explode(sequence("from", "to")).alias("trade_date")
    )
    lines = materialize(
        join_lookup(
            chart_dates, closes.filter(is_positive("daily_close")), SESSION_KEY
        ).select(
            *chart_key,
            lit("close").alias("kind"),
            clock.at_minute("trade_date", 0).alias("ts"),
            col("daily_close").alias("price"),
        )
    )
    marker_structs = [
        struct(
            lit(kind).alias("kind"),
            col(f"{kind}_time").alias("ts"),
            col(f"{kind}_price").alias("price"),
        )
        for kind in ("entry", "exit")
    ]
    markers = (
        join_lookup(trades, lines.select(*chart_key).distinct(), chart_key, "left_semi")
        .select(*chart_key, inline(array(*marker_structs)), "trade_id")
        .filter(is_positive("price"))
    )
    return markers.unionByName(lines, allowMissingColumns=True)
