"""Data quality checks: source file selection status, per-file defect counts and gaps in bars."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    to_date,
    when,
)

from ebbline.functions import clock
from ebbline.functions.numbers import (
    finite_or_null,
    floor_div,
    is_positive,
    sum_or_zero,
)
from ebbline.operators.sessions import SESSION_KEY
from ebbline.settings import FULL_YEAR, Period
from ebbline.sources import day_files
from ebbline.sources.day_files import FILE_KEY
from ebbline.sources.tables import PRICE_COLUMNS


def classify_files(
    lines: DataFrame, universe: DataFrame, period: Period = FULL_YEAR
) -> DataFrame:
    """Assign each source file a ``status``: unlisted, no_day, chosen or superseded."""
    files = lines.groupBy(*FILE_KEY).agg(count("*").alias("lines"))
    listed_symbols = universe.select("symbol", lit(True).alias("listed"))
    chosen_files = (
        day_files.choose_files(files, universe, period).groupBy(*FILE_KEY).count()
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("count").isNotNull(), "chosen")
        .when(size(day_files.dates_in_file_name(period)) == 0, "no_day")
        .otherwise("superseded")
    )
    return (
        files.join(chosen_files, FILE_KEY, "left")
        .join(listed_symbols, "symbol", "left")
        .withColumns({"format_rank": day_files.format_rank(), "status": status})
        .select(*FILE_KEY, "lines", "format_rank", "status")
    )


def count_file_defects(lines: DataFrame) -> DataFrame:
    """Count each file's lines with missing, off-hours or duplicate timestamps, or invalid values.

    A distinct count of timestamps would shuffle every line. Instead, timestamps that are whole
    minutes apart are packed into 64-bit bitmaps, one bit each. The count is still exact.
    """
    has_valid_prices = reduce(and_, [is_positive(name) for name in PRICE_COLUMNS])
    bit_idx = pmod(floor_div("micros", clock.MICROS_PER_MINUTE), lit(64)).cast("int")
    bitmap_key = col("micros") - bit_idx.cast("bigint") * clock.MICROS_PER_MINUTE
    bitmaps = (
        lines.withColumn("ts", day_files.parse_line_timestamp())
        .withColumn("micros", clock.epoch_micros("ts"))
        .groupBy(*FILE_KEY, clock.in_market_hours("ts").alias("inside"), bitmap_key)
        .agg(
            count("*").alias("lines"),
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_idx)).alias(
                "times"
            ),
            count_if(~has_valid_prices).alias("bad_prices"),
            count_if(finite_or_null("volume").isNull()).alias("missing_volume"),
        )
    )
    in_hours = col("inside")
    line_count = col("lines")
    counts = {
        "lines": line_count,
        "untimed": when(in_hours.isNull(), line_count),
        "in_hours": when(in_hours, line_count),
        "off_hours": when(~in_hours, line_count),
        "repeated_times": when(in_hours, line_count - bit_count("times")),
        "bad_prices": when(in_hours, col("bad_prices")),
        "missing_volume": when(in_hours, col("missing_volume")),
    }
    return bitmaps.groupBy(*FILE_KEY).agg(
        *[sum_or_zero(n).alias(name) for name, n in counts.items()]
    )


def find_price_gaps(bars: DataFrame) -> DataFrame:
    """Return one row per gap: a maximal run of session minutes with no positive close."""
    is_valid_bar = is_positive("close") & (to_date("ts") == col("trade_date"))
    covered_minutes = sort_array(
        collect_set(when(is_valid_bar, clock.minute_of_day("ts")))
    )
    adjacent_pairs = arrays_zip(
        array_prepend("covered", clock.OPEN_MINUTE - 1).alias("before"),
        array_append("covered", clock.CLOSE_MINUTE + 1).alias("after"),
    )
    prev_minute = col("before")
    next_minute = col("after")
    return (
        bars.groupBy(*SESSION_KEY)
        .agg(covered_minutes.alias("covered"))
        .select(*SESSION_KEY, inline(adjacent_pairs))
        .filter(next_minute - prev_minute > 1)
        .select(
            *SESSION_KEY,
            clock.at_minute("trade_date", prev_minute + 1).alias("gap_start"),
            clock.at_minute("trade_date", next_minute - 1).alias("gap_end"),
            (next_minute - prev_minute - 1).alias("minutes"),
        )
    )
