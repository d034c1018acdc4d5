"""Convert the lines of vendor day files to canonical minute bars.

Vendors deliver several files for the same symbol and day. Deduplication needs only the file names,
so it runs on the file listing. However often a symbol is redelivered, only one file per symbol and
day reaches bar-level processing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from ebbline.functions import clock
from ebbline.functions.numbers import finite_or_null
from ebbline.operators.joins import join_by_hash
from ebbline.operators.sessions import SESSION_KEY, in_day_ranges, with_bar_index
from ebbline.settings import FULL_YEAR, Period
from ebbline.sources.tables import OHLCV

FILE_KEY = ["symbol", "file_name"]
BAR_COLUMNS = [*SESSION_KEY, "bar_idx", "ts", *OHLCV, "ms_of_day", "row_id"]

# File extensions from most to least preferred. Any other extension ranks last.
PREFERRED_EXTENSIONS = (".parquet", ".parq", ".csv", ".pkl")


def format_rank() -> Column:
    """Rank ``file_name`` by extension, starting at 1 for the most preferred."""
    ranks = [
        when(col("file_name").endswith(extension), rank)
        for rank, extension in enumerate(PREFERRED_EXTENSIONS, start=1)
    ]
    return coalesce(*ranks, lit(len(ranks) + 1))


def parse_line_timestamp(day: Column | None = None) -> Column:
    """Parse a line's timestamp from its date and milliseconds, or its ISO text if either is null.

    ``day`` is the parsed ``bar_date`` or its midnight, for callers that can derive it more cheaply.
    """
    from_parts = clock.at_millis(
        clock.parse_day("bar_date") if day is None else day, "ms_of_day"
    )
    return when(_has_time_parts(), from_parts).otherwise(
        clock.parse_iso_time("ts_text")
    )


def dates_in_file_name(period: Period) -> Column:
    """Return an array of the period's weekdays that appear in ``file_name`` as ``yyyyMMdd``."""
    date_strings = regexp_extract_all("file_name", lit("(?=([0-9]{8}))"), 1)
    days = transform(date_strings, clock.parse_day)
    return array_distinct(
        F.filter(days, lambda day: clock.is_weekday_in_period(day, period))
    )


def preferred_files(candidates: DataFrame) -> DataFrame:
    """Select the first ``file_name`` per session, ordered by format rank and then by name."""
    top_ranked = F.min(struct(format_rank(), "file_name"))
    return candidates.groupBy(*SESSION_KEY).agg(
        top_ranked["file_name"].alias("file_name")
    )


def choose_files(files: DataFrame, universe: DataFrame, period: Period) -> DataFrame:
    """Select the source ``file_name`` for each ``symbol`` in the universe and ``trade_date``."""
    # Spark would push a semi join below the distinct and look up the symbol of every line.
    return preferred_files(
        files.select(*FILE_KEY)
        .distinct()
        .withColumn("trade_date", explode(dates_in_file_name(period)))
        .join(universe.select("symbol").distinct(), "symbol")
    )


def with_day_text(files: DataFrame) -> DataFrame:
    """Add ``trade_date`` as a ``yyyyMMdd`` string (``day_text``) and a timestamp (``midnight``)."""
    day = col("trade_date")
    day_text = translate(day.cast("string"), "-", "")
    return files.withColumns(
        {"day_text": day_text, "midnight": day.cast("timestamp_ntz")}
    )


def to_bars(lines: DataFrame) -> DataFrame:
    """Parse timestamps for the selected files' lines, filter to market hours and index the bars.

    NaN and infinities become null. Nearly every line has the same date as its file, so comparing
    with ``day_text`` (see :func:`with_day_text`) avoids parsing that date repeatedly.
    """
    is_file_date = col("bar_date") == col("day_text")
    parsed_date = clock.parse_day("bar_date")
    day = when(is_file_date, col("trade_date")).otherwise(parsed_date)
    ts = parse_line_timestamp(
        when(is_file_date, col("midnight")).otherwise(parsed_date.cast("timestamp_ntz"))
    )
    in_market_hours = when(
        _has_time_parts(), clock.millis_in_market_hours("ms_of_day") & day.isNotNull()
    ).otherwise(clock.in_market_hours(clock.parse_iso_time("ts_text")))
    finite_ohlcv = {name: finite_or_null(name) for name in OHLCV}
    return with_bar_index(
        lines.filter(in_market_hours).withColumns({"ts": ts, **finite_ohlcv})
    )


def canonical_bars(
    lines: DataFrame,
    universe: DataFrame,
    period: Period = FULL_YEAR,
    by_day: bool = False,
) -> DataFrame:
    """Return one bar per market-hours line of each selected file, indexed within its session.

    With ``by_day``, the shuffle that indexes the bars also clusters them for a write by day.
    """
    lines = join_by_hash(
        lines, with_day_text(choose_files(lines, universe, period)), FILE_KEY
    )
    return to_bars(in_day_ranges(lines) if by_day else lines).select(*BAR_COLUMNS)


def _has_time_parts() -> Column:
    return col("bar_date").isNotNull() & col("ms_of_day").isNotNull()
