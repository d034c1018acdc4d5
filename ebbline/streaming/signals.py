"""Incrementally update price-dip signals as rows from raw day files arrive."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from ebbline.functions import clock, rules
from ebbline.functions.numbers import finite_or_null
from ebbline.operators import indicators
from ebbline.operators.sessions import (
    BAR_KEY,
    BAR_ORDER,
    SESSION_KEY,
    in_day_ranges,
    ordered_session_window,
    expanding_window,
    with_bar_index,
)
from ebbline.session import broadcast_if_small, broadcast_if_within_limit, materialize
from ebbline.settings import DEFAULT_STRATEGY, Strategy
from ebbline.sources import day_files
from ebbline.sources.day_files import FILE_KEY
from ebbline.sources.store import StoredTable, keep_latest
from ebbline.streaming.upsert import UpsertJob, is_batch_committed

_FILE_SCHEMA = "symbol string, trade_date date, file_name string, month date"
_BAR_SCHEMA = (
    f"{_FILE_SCHEMA}, row_id bigint, ts timestamp_ntz, close double, bar_idx int, z double, "
    "batch bigint, revises boolean"
)
_TAIL_SCHEMA = (
    f"{_FILE_SCHEMA}, bars bigint, "
    "tail array<struct<ts: timestamp_ntz, row_id: bigint, close: double>>"
)
_SESSION_FILE_KEY = [*SESSION_KEY, "file_name"]
_DAY_SORT_ORDER = ("trade_date", "symbol")
_BAR_FIELDS = [*BAR_ORDER, "close"]


class DipSignals(UpsertJob):
    """Maintains the z-score of every bar in each session's preferred file.

    At any time, a late row can reindex a session or a higher-priority file can replace it, so no
    watermark can finalize one. Instead, one table stores the scored bars and another stores each
    file's bar count and tail (its last few bars). In-order rows are scored from the tail alone.
    Only a late row forces a batch to reload the session and rewrite the bars from that row onward.
    """

    def __init__(
        self, universe: DataFrame, root: str, strategy: Strategy = DEFAULT_STRATEGY
    ) -> None:
        super().__init__(root)
        self.universe, self.strategy = universe, strategy
        make_table = partial(
            StoredTable,
            universe.sparkSession,
            partition="month",
            sort_by=_DAY_SORT_ORDER,
        )
        deduplicate = keep_latest("month", *_SESSION_FILE_KEY, "row_id")
        self.table = make_table(f"{root}/scored_bars", _BAR_SCHEMA, resolve=deduplicate)
        self.tails = make_table(
            f"{root}/tails", _TAIL_SCHEMA, resolve=self._joined_tails
        )

    def signals(self) -> DataFrame:
        """Return the bars that are dips as of the latest micro-batch.

        Only dips and rows that may supersede them are shuffled to find each bar's latest score.
        """
        is_dip = rules.is_dip("z", self.strategy.z_threshold)
        score_versions = replace(self.table, resolve=None).read()
        candidates = score_versions.filter(is_dip | coalesce("revises", lit(True)))
        dips = self.table.resolve(candidates).filter(is_dip)
        preferred_files = broadcast_if_small(
            day_files.preferred_files(self.tails.read())
        )
        return dips.join(preferred_files, _SESSION_FILE_KEY, "left_semi").select(
            *BAR_KEY, "ts", "close", "z"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *FILE_KEY,
            "row_id",
            day_files.parse_line_timestamp().alias("ts"),
            finite_or_null("close").alias("close"),
        )

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.tails, batch_id):
            return
        batch_files = broadcast_if_small(
            day_files.choose_files(batch_df, self.universe, self.strategy.period)
        )
        # Null out unusable bars instead of filtering: a file with no usable bars must still be ranked.
        bar = when(clock.in_market_hours("ts"), struct(*_BAR_FIELDS))
        new_bars_by_file = materialize(
            batch_df.join(batch_files, FILE_KEY)
            .groupBy(*_SESSION_FILE_KEY)
            .agg(collect_list(bar).alias("added"))
        )
        if not is_batch_committed(self.table, batch_id):
            scored_bars = self._scored(new_bars_by_file).withColumn(
                "batch", lit(batch_id)
            )
            self.table.append(
                _with_month(scored_bars), {"batch": batch_id}, grouped=True
            )
        tails = new_bars_by_file.withColumns(
            {"bars": size("added"), "tail": self._tail_of("added")}
        )
        self.tails.append(_with_month(tails), {"batch": batch_id})

    def _scored(self, new_bars_by_file: DataFrame) -> DataFrame:
        """Index and score each preferred file's bars, starting from its earliest new bar."""
        stored_tails = _read_session_days(new_bars_by_file, self.tails)
        file_keys = stored_tails.select(*_SESSION_FILE_KEY).union(
            new_bars_by_file.select(*_SESSION_FILE_KEY)
        )
        updated_files = materialize(
            new_bars_by_file.select(
                *_SESSION_FILE_KEY, array_min("added").alias("earliest")
            )
            .join(day_files.preferred_files(file_keys), _SESSION_FILE_KEY, "left_semi")
            .join(stored_tails, _SESSION_FILE_KEY, "left")
            .withColumn(
                "late", rules.null_as_false(col("earliest") < array_max("tail"))
            )
        )
        preferred_files = broadcast_if_within_limit(
            updated_files.select(*_SESSION_FILE_KEY, "late"), updated_files.count()
        )

        def explode_bars(
            df: DataFrame, array_col: str, index_offset: Column
        ) -> DataFrame:
            is_added = lit(array_col == "added").alias("is_added")
            metadata_cols = is_added, index_offset.alias("skipped"), "late"
            return df.select(*_SESSION_FILE_KEY, inline(array_col), *metadata_cols)

        late_files = updated_files.filter("late").select(*_SESSION_FILE_KEY)
        reloaded_bars = (
            _read_session_days(late_files, self.table)
            .join(
                broadcast_if_within_limit(late_files, late_files.count()),
                _SESSION_FILE_KEY,
                "left_semi",
            )
            .select(*_SESSION_FILE_KEY, *_BAR_FIELDS, lit(False), lit(0), lit(True))
        )
        adjacent_row_ids = [
            window_fn("row_id").over(ordered_session_window())
            for window_fn in (lag, lead)
        ]
        return (
            explode_bars(
                new_bars_by_file.join(preferred_files, _SESSION_FILE_KEY),
                "added",
                lit(0),
            )
            .union(
                explode_bars(
                    updated_files.filter("NOT late"), "tail", col("bars") - size("tail")
                )
            )
            .union(reloaded_bars)
            .transform(in_day_ranges)
            .transform(with_bar_index)
            .transform(indicators.with_zscore, self.strategy.intraday_lookback)
            .withColumn(
                "bar_idx", col("bar_idx") + F.max("skipped").over(expanding_window())
            )
            .withColumn("changed", F.max("is_added").over(expanding_window()))
            .withColumn(
                "revises",
                col("late")
                | rules.null_as_false(col("row_id").isin(*adjacent_row_ids)),
            )
            .filter("changed")
        )

    def _joined_tails(self, partial_tails: DataFrame) -> DataFrame:
        tail = self._tail_of(flatten(collect_list("tail")))
        by_file = partial_tails.groupBy("month", *_SESSION_FILE_KEY)
        return by_file.agg(F.sum("bars").alias("bars"), tail.alias("tail"))

    def _tail_of(self, bars: Column | str) -> Column:
        return F.slice(sort_array(bars, asc=False), 1, self.strategy.intraday_lookback)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", trunc("trade_date", "month"))


def _read_session_days(sessions: DataFrame, table: StoredTable) -> DataFrame:
    """Read the rows for the sessions' trade dates. Files are sorted by date, enabling data skipping."""
    days = [day for (day,) in sessions.select("trade_date").distinct().collect()]
    return table.read({day.replace(day=1) for day in days}).filter(
        col("trade_date").isin(days)
    )
