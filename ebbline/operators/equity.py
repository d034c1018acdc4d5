"""Build minute-level equity curves from irregular snapshots and compute performance metrics.

Most clock minutes fall on nights and weekends, when equity is constant. Curves are therefore
run-length encoded as *flat spans*, each holding a value and a duration in minutes. Metrics are
computed directly from the spans, which are exploded to one row per minute only on request.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    create_map,
    date_from_unix_date,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    power,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions import clock
from ebbline.functions.clock import MINUTES_PER_DAY
from ebbline.functions.numbers import (
    finite_or_null,
    floor_div,
    pct_change,
    last_non_null,
    sample_stddev,
    sum_or_zero,
)
from ebbline.operators.scans import BLOCK_COLUMN, BlockedSeries
from ebbline.session import materialize
from ebbline.settings import (
    DEFAULT_STRATEGY,
    TRADING_DAYS_PER_YEAR,
    TRADING_MINUTES_PER_YEAR,
)

# Periods per year used to annualize the Sharpe ratio at each sampling frequency.
SHARPE_BASES = {
    "clock_minute": TRADING_MINUTES_PER_YEAR,
    "session_minute": TRADING_MINUTES_PER_YEAR,
    "daily": TRADING_DAYS_PER_YEAR,
}


def flat_spans(
    snapshots: DataFrame,
    initial_capital: float = DEFAULT_STRATEGY.initial_capital,
    one_per_minute: bool = False,
) -> DataFrame:
    """Encode each run's equity curve, from first to last snapshot, as spans split at midnight.

    Equity is forward-filled from the latest finite snapshot in or before each minute and defaults to
    the initial capital. Each span has a start ``minute`` and ``day`` (both since the Unix epoch), a
    duration in ``minutes``, its ``equity``, the ``previous`` minute's equity and the running ``peak``.
    Set ``one_per_minute`` to skip the deduplication shuffle if snapshots are unique per run and minute.
    """
    day = floor_div("minute", MINUTES_PER_DAY)
    minute = clock.epoch_minute("ts").alias("minute")
    if one_per_minute:
        points = snapshots.select(
            "run_id", minute, finite_or_null("equity").alias("value")
        )
    else:
        value = last_non_null(finite_or_null("equity"), struct("ts", "seq"))
        points = snapshots.groupBy("run_id", minute).agg(value.alias("value"))
    points = points.withColumns({"day": day, "observed": lit(True)})
    boundary_rows = _day_boundary_rows(points, initial_capital).withColumn("day", day)
    day_window = Window.partitionBy("run_id", "day").orderBy("minute", "observed")
    filled_equity = coalesce(
        last("value", ignorenulls=True).over(day_window), lit(initial_capital)
    )
    duration = coalesce(lead("minute").over(day_window) - col("minute"), lit(1))
    return (
        points.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("value", coalesce("value", "carried"))
        .withColumns({"equity": filled_equity, "minutes": duration})
        .select(
            "run_id",
            "day",
            "minute",
            "minutes",
            "equity",
            coalesce(lag("equity").over(day_window), "carried").alias("previous"),
            F.max(greatest("equity", "carried_peak")).over(day_window).alias("peak"),
        )
        .filter(col("minutes") > 0)
    )


def minute_grid(spans: DataFrame) -> DataFrame:
    """Return one row per run and clock minute ``ts``, with ``equity``, ``peak`` and ``drawdown``."""
    span_minutes = sequence("minute", col("minute") + col("minutes") - 1)
    return spans.withColumn("at", explode(span_minutes)).select(
        "run_id",
        clock.minute_start("at").alias("ts"),
        "equity",
        "peak",
        _drawdown().alias("drawdown"),
    )


def span_endpoints(spans: DataFrame) -> DataFrame:
    """Return the first and last minute of each span, which is enough to plot the full curve.

    ``weight`` is the number of minutes each point represents.
    """
    offsets = array_distinct(array(lit(0), col("minutes") - 1))
    return spans.withColumn("offset", explode(offsets)).select(
        "run_id",
        clock.minute_start(col("minute") + col("offset")).alias("ts"),
        "equity",
        greatest("offset", lit(1)).alias("weight"),
    )


def compute_performance(spans: DataFrame) -> DataFrame:
    """Compute each run's capital, total and annualized return, maximum drawdown and Sharpe ratio.

    The return is annualized using 252 divided by the *calendar* days covered. The Sharpe ratio samples
    every clock minute but is annualized by trading minutes; see :func:`sharpe_by_frequency` for the effect.
    """
    annualized_return = (
        power(1 + col("total_return"), TRADING_DAYS_PER_YEAR / col("days")) - 1
    )
    return (
        spans.groupBy("run_id")
        .agg(
            F.sum("minutes").alias("minutes"),
            greatest(F.max("day") - F.min("day"), lit(1)).alias("days"),
            min_by("equity", "minute").alias("initial_capital"),
            max_by("equity", "minute").alias("final_capital"),
            finite_or_null(F.min(_drawdown())).alias("max_drawdown"),
            (_unannualized_sharpe() * math.sqrt(TRADING_MINUTES_PER_YEAR)).alias(
                "sharpe"
            ),
        )
        .withColumn(
            "total_return",
            finite_or_null(pct_change("final_capital", "initial_capital")),
        )
        .withColumn("annualized_return", finite_or_null(annualized_return))
        .drop("days")
    )


def sharpe_by_frequency(spans: DataFrame) -> DataFrame:
    """Compute each run's Sharpe ratio sampled by clock minute, session minute and weekday."""
    spans = materialize(spans).withColumnRenamed("day", BLOCK_COLUMN)
    start = col("minute")
    midnight = col(BLOCK_COLUMN) * MINUTES_PER_DAY
    end = start + col("minutes")
    is_weekday = clock.is_weekday(date_from_unix_date(col(BLOCK_COLUMN).cast("int")))
    is_run_start = col("previous").isNull()

    session_minutes = least(end, midnight + clock.CLOSE_MINUTE + 1) - greatest(
        start, midnight + clock.OPEN_MINUTE
    )
    session_spans = spans.withColumn("minutes", session_minutes).filter(
        is_weekday & (col("minutes") > 0)
    )

    is_day_end = (
        lead(start)
        .over(Window.partitionBy("run_id", BLOCK_COLUMN).orderBy(start))
        .isNull()
    )
    daily_sample_count = least(
        is_run_start.cast("int") + (is_day_end & is_weekday).cast("int"), "minutes"
    )
    daily_spans = spans.withColumn("minutes", daily_sample_count).filter(
        col("minutes") > 0
    )

    resampled = BlockedSeries(["run_id", "basis"], ["minute"]).with_previous(
        session_spans.withColumn("basis", lit("session_minute")).unionByName(
            daily_spans.withColumn("basis", lit("daily"))
        ),
        "equity",
        "previous",
    )
    basis_placeholders = spans.filter(is_run_start).select(
        "run_id", explode(lit(list(SHARPE_BASES))).alias("basis")
    )
    periods_per_year = create_map(
        *[lit(part) for item in SHARPE_BASES.items() for part in item]
    )
    return (
        spans.withColumn("basis", lit("clock_minute"))
        .unionByName(resampled)
        .unionByName(basis_placeholders, allowMissingColumns=True)
        .groupBy("run_id", "basis")
        .agg(
            (count(_span_start_return()) + _count_zero_returns()).alias("observations"),
            (_unannualized_sharpe() * sqrt(periods_per_year[col("basis")])).alias(
                "sharpe"
            ),
        )
    )


def _day_boundary_rows(points: DataFrame, initial_capital: float) -> DataFrame:
    """Build two boundary rows per midnight in a run, so each day can be processed independently.

    The 23:59 row extends the curve to the end of the day and is omitted if that minute already has
    a point. The 00:00 row carries the equity and running peak forward.
    """
    cumulative_window = Window.partitionBy("run_id").orderBy("day")
    capital = lit(initial_capital)
    opening_equity = coalesce(first("first_value").over(cumulative_window), capital)
    midnight = col("entered") * MINUTES_PER_DAY
    is_midnight = col("minute") == midnight
    return (
        points.groupBy("run_id", "day")
        .agg(
            min_by("value", "minute").alias("first_value"),
            last_non_null("value", "minute").alias("last_value"),
            F.max("value").alias("high"),
            F.max("minute").alias("last_minute"),
        )
        .withColumns(
            {
                "next_day": lead("day").over(cumulative_window),
                "value": coalesce(
                    last("last_value", ignorenulls=True).over(cumulative_window),
                    capital,
                ),
                "peak": greatest(F.max("high").over(cumulative_window), opening_equity),
            }
        )
        .withColumn("entered", explode(sequence(col("day") + 1, "next_day")))
        .withColumn("minute", explode(array(midnight - 1, midnight)))
        .filter(col("minute") > col("last_minute"))
        .select(
            "run_id",
            "minute",
            lit(False).alias("observed"),
            when(is_midnight, col("value")).alias("carried"),
            when(is_midnight, col("peak")).alias("carried_peak"),
        )
    )


def _drawdown() -> Column:
    return try_divide(col("equity") - col("peak"), "peak")


def _span_start_return() -> Column:
    """Compute the return from the previous minute to the first minute of a span."""
    return pct_change("equity", "previous")


def _count_zero_returns() -> Column:
    """Build an aggregate that counts the zero returns within the spans."""
    return sum_or_zero(when(col("equity") != 0, col("minutes") - 1))


def _unannualized_sharpe() -> Column:
    """Aggregate the pooled span-start and zero returns to mean / sample stddev, or 0 if undefined."""
    start_return = _span_start_return()
    start_count = count(start_return)
    zero_count = _count_zero_returns()
    start_mean = avg(start_return)
    mean = try_divide(start_mean * start_count, start_count + zero_count)
    within_sum_sq = zeroifnull(sample_stddev(start_return)) ** 2 * (start_count - 1)
    variance = try_divide(
        within_sum_sq + start_mean * mean * zero_count, start_count + zero_count - 1
    )
    return coalesce(finite_or_null(try_divide(mean, sqrt(variance))), lit(0.0))
