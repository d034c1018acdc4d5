"""Windows and partitioning by session (one symbol on one day), used for all bar-level processing.

A session comes from a single daily file and holds about 391 bars, so partitioning by it distributes
even the busiest symbol across the cluster. All windows below share the same partition keys and
ordering, so a whole chain of indicators, entry filters and trades needs one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, first, last, row_number

SESSION_KEY = ["symbol", "trade_date"]
BAR_ORDER = ["ts", "row_id"]
BAR_KEY = [*SESSION_KEY, "bar_idx"]


def ordered_session_window() -> WindowSpec:
    """Return a per-session window ordered by timestamp, with ties broken by source row order."""
    return Window.partitionBy(*SESSION_KEY).orderBy(*BAR_ORDER)


def trailing_window(bars: int) -> WindowSpec:
    """Return a window over the last ``bars`` bars, including the current bar."""
    return ordered_session_window().rowsBetween(1 - bars, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window from the start of the session through the current bar."""
    return ordered_session_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_session_window() -> WindowSpec:
    """Return a window over all bars in the session."""
    return ordered_session_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def fill_forward_backward(column: Column | str) -> Column:
    """Forward-fill nulls within the session, then backfill any leading nulls.

    Leading nulls take the session's first non-null value. This avoids a forward-looking frame,
    which Spark would re-evaluate for every row.
    """
    forward_filled = last(column, ignorenulls=True).over(expanding_window())
    return coalesce(
        forward_filled, first(column, ignorenulls=True).over(full_session_window())
    )


def in_day_ranges(rows: DataFrame) -> DataFrame:
    """Range-partition by date and symbol; sessions stay whole, but a large day may be split.

    One shuffle serves both the session windows and a date-partitioned write with few output files.
    """
    return rows.repartitionByRange("trade_date", "symbol")


def with_bar_index(bars: DataFrame) -> DataFrame:
    """Set ``bar_idx``, the bar's zero-based position in its session."""
    return bars.withColumn("bar_idx", row_number().over(ordered_session_window()) - 1)


def join_sessions(
    bars: DataFrame, sessions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join bars to ``sessions`` on the session key and recompute ``bar_idx``.

    Reindexing after the join yields the same values. It lets Catalyst prune the upstream index
    computation, so unmatched bars are dropped before the shuffle instead of after it.
    """
    return with_bar_index(bars.join(sessions, SESSION_KEY, how))
