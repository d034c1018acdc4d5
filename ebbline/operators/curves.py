"""Per-line and daily returns computed from exported equity files.

Files can be arbitrarily long, so their lines are scanned in blocks. Once a curve is aggregated to
one row per date, its size is bounded by the number of days, so windows over a whole run are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    lag,
    max_by,
    min_by,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from ebbline.functions.numbers import (
    finite_or_null,
    first_non_null,
    floor_div,
    pct_change,
    is_positive,
    last_non_null,
    sharpe_ratio,
)
from ebbline.operators.joins import join_lookup
from ebbline.operators.scans import BLOCK_COLUMN, BlockedSeries
from ebbline.session import materialize
from ebbline.settings import TRADING_DAYS_PER_YEAR

BLOCK_LINES = 65_536
_LINE_SERIES = BlockedSeries(["run_id"], ["line_no"])


def run_date_window() -> WindowSpec:
    """Return a window partitioned by run and ordered by date. Aggregates over it are cumulative."""
    return Window.partitionBy("run_id").orderBy("trade_date")


def with_line_returns(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add the forward-filled equity ``value``, the ``previous`` value and the return ``ret``."""
    blocked_lines = lines.withColumns(
        {
            "equity": finite_or_null("equity"),
            BLOCK_COLUMN: floor_div("line_no", block_lines),
        }
    )
    return (
        _LINE_SERIES.with_previous(blocked_lines, "equity", "previous")
        .withColumn("value", coalesce("equity", "previous"))
        .withColumn("ret", pct_change("value", "previous"))
    )


def file_summaries(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Compute each run's coverage, total return, max drawdown and Sharpe ratio at the file's grain.

    Drawdown is measured on compounded returns. Their cumulative product simplifies to the current
    value divided by the first return's base value. Once the value reaches 0, the product stays 0.
    """
    line_no = col("line_no")
    has_return = col("ret").isNotNull()
    returns = materialize(with_line_returns(lines, block_lines))
    run_stats = returns.groupBy("run_id").agg(
        count("*").alias("records"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        pct_change(
            last_non_null("equity", line_no), first_non_null("equity", line_no)
        ).alias("total_return"),
        sharpe_ratio("ret", TRADING_DAYS_PER_YEAR).alias("sharpe"),
        min_by("previous", when(has_return, line_no)).alias("base"),
        F.min(when(has_return & (col("value") == 0), line_no)).alias("wiped_out_at"),
    )
    run_stats = materialize(run_stats)
    compounded = (
        join_lookup(
            returns, run_stats.select("run_id", "base", "wiped_out_at"), ["run_id"]
        )
        .filter(has_return & (line_no <= coalesce("wiped_out_at", line_no)))
        .withColumn("wealth", try_divide("value", "base"))
    )
    drawdowns = (
        _LINE_SERIES.with_peak(compounded, "wealth", "peak")
        .groupBy("run_id")
        .agg(F.min(pct_change("wealth", "peak")).alias("max_drawdown"))
    )
    return run_stats.join(drawdowns, "run_id", "left").select(
        "run_id",
        "records",
        "start_time",
        "end_time",
        bround(100 * col("total_return"), 2).alias("total_return_pct"),
        bround(100 * col("max_drawdown"), 2).alias("max_drawdown_pct"),
        bround("sharpe", 3).alias("sharpe"),
    )


def with_daily_return(daily_equity: DataFrame) -> DataFrame:
    """Add ``ret``, the relative change in ``equity`` from the prior row; null on a run's first."""
    return daily_equity.withColumn(
        "ret", pct_change("equity", lag("equity").over(run_date_window()))
    )


def daily_returns(lines: DataFrame) -> DataFrame:
    """Return the last positive ``equity`` and its daily return ``ret`` for each run and date.

    Duplicate timestamps are resolved by taking the highest line number.
    """
    return with_daily_return(
        lines.filter(col("ts").isNotNull() & is_positive("equity"))
        .groupBy("run_id", to_date("ts").alias("trade_date"))
        .agg(max_by("equity", struct("ts", "line_no")).alias("equity"))
    )


def period_returns(daily_equity: DataFrame, unit: str) -> DataFrame:
    """Compute each run's return per calendar ``unit``: week, month, quarter or year.

    Each period is measured from the end of the previous one, and the first from the run's start.
    """
    run_window = Window.partitionBy("run_id")
    base = coalesce(
        lag("end_equity").over(run_window.orderBy("period_start")), "start_equity"
    )
    return (
        daily_equity.groupBy("run_id", trunc("trade_date", unit).alias("period_start"))
        .agg(
            min_by("equity", "trade_date").alias("start_equity"),
            max_by("equity", "trade_date").alias("end_equity"),
        )
        .withColumns(
            {
                "ret": pct_change("end_equity", base),
                "profitable": col("end_equity") > base,
            }
        )
        .withColumn(
            "profitable_share", avg(col("profitable").cast("double")).over(run_window)
        )
        .drop("start_equity")
    )
