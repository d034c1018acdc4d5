"""Track the equity, peak and drawdown of many running portfolios from their snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    least,
    lit,
    struct,
    to_date,
    trunc,
)

from ebbline.functions import rules
from ebbline.functions.numbers import pct_change, is_positive
from ebbline.operators.scans import BlockedSeries
from ebbline.session import broadcast_if_small, broadcast_if_within_limit, materialize
from ebbline.sources.catalog import run_bucket
from ebbline.sources.store import StoredTable, keep_latest
from ebbline.streaming.upsert import UpsertJob, is_batch_committed

_RUN_DAY_KEY = ["run_id", "day"]
_DAY_FIELDS = ["day", "snapshots", "last", "high", "low", "max_drawdown"]
_POINT_TYPE = "struct<ts: timestamp_ntz, seq: bigint, equity: double>"
_HISTORY_SCHEMA = (
    "run_id bigint, seq bigint, ts timestamp_ntz, equity double, day date, month date"
)
_RUN_SCHEMA = f"""
    run_id bigint, snapshots bigint, last {_POINT_TYPE}, peak double, max_drawdown double, bucket int,
    batch bigint, days array<struct<
        day: date, snapshots: bigint, last: {_POINT_TYPE}, high: double, low: double,
        max_drawdown: double
    >>
"""


class DrawdownMonitor(UpsertJob):
    """Maintains one row per run, regardless of the order in which its snapshots arrive.

    A late snapshot can change the peak that every later one is measured against, but other days
    depend only on a day's high, low and intraday maximum drawdown. Each batch therefore merges its
    snapshots into the stored summaries, rereads history only for the run days that receive a late
    or duplicate snapshot, and writes rows only for the affected runs.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self.history = StoredTable(
            spark,
            f"{root}/history",
            _HISTORY_SCHEMA,
            "month",
            sort_by=("day", "run_id"),
        )
        self.table = StoredTable(
            spark,
            f"{root}/runs",
            _RUN_SCHEMA,
            "bucket",
            ("run_id",),
            keep_latest("run_id"),
        )

    def runs(self) -> DataFrame:
        """Return each run's latest equity, peak, current drawdown and maximum drawdown."""
        return self.table.read().select(
            "run_id",
            "snapshots",
            col("last.ts").alias("last_ts"),
            col("last.equity").alias("last_equity"),
            "peak",
            pct_change("last.equity", "peak").alias("drawdown"),
            "max_drawdown",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(is_positive("equity"))
            .withColumn("day", to_date("ts"))
            .withColumns({"month": trunc("day", "month"), "bucket": run_bucket()})
        )

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.history, batch_id):
            self.history.append(batch, {"batch": batch_id})
        if is_batch_committed(self.table, batch_id):
            return
        affected_days = broadcast_if_small(
            batch.groupBy(*_RUN_DAY_KEY, "month", "bucket").agg(
                F.min(_point_struct()).alias("first")
            )
        )
        stored_runs = self.table.read(self.table.partitions_of(affected_days))
        stored_days = materialize(
            stored_runs.join(affected_days, "run_id", "left_semi")
            .select("run_id", inline("days"))
            .join(affected_days, _RUN_DAY_KEY, "left")
            .withColumn("reopened", rules.null_as_false(col("first") <= col("last")))
        )
        reopened_days = stored_days.filter("reopened").select(*_RUN_DAY_KEY, "month")
        count, first_day, last_day, months = reopened_days.select(
            F.count("*"), F.min("day"), F.max("day"), collect_set("month")
        ).first()
        reopened_history = (
            self.history.read(months)
            .filter(col("day").between(first_day, last_day))
            .join(
                broadcast_if_within_limit(reopened_days, count),
                _RUN_DAY_KEY,
                "left_semi",
            )
        )
        snapshots = reopened_history.union(
            batch.select(*reopened_history.columns)
        ).distinct()
        retained_days = stored_days.filter("NOT reopened").select(
            "run_id", *_DAY_FIELDS
        )
        days = _merge_interval_summaries(
            retained_days.union(_summarize_days(snapshots)).repartition("run_id"),
            _RUN_DAY_KEY,
        )
        runs = _merge_interval_summaries(
            days, ["run_id"], collect_list(struct(*_DAY_FIELDS)).alias("days")
        )
        extra_columns = {
            "peak": col("high"),
            "bucket": run_bucket(),
            "batch": lit(batch_id),
        }
        self.table.append(runs.withColumns(extra_columns), {"batch": batch_id})


def _point_struct() -> Column:
    return struct("ts", "seq", "equity")


def _summarize_days(snapshots: DataFrame) -> DataFrame:
    series = BlockedSeries(_RUN_DAY_KEY, ["ts", "seq"])
    return (
        series.with_peak(series.with_even_blocks(snapshots), "equity", "peak")
        .groupBy(*_RUN_DAY_KEY)
        .agg(
            F.count("*").alias("snapshots"),
            F.max(_point_struct()).alias("last"),
            F.max("equity").alias("high"),
            F.min("equity").alias("low"),
            F.min(pct_change("equity", "peak")).alias("max_drawdown"),
        )
    )


def _merge_interval_summaries(
    summaries: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge the summaries of non-overlapping time intervals into one summary per key."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumn(
            "from_earlier_peak", pct_change("low", F.max("high").over(preceding))
        )
        .groupBy(*keys)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.max("last").alias("last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.min(least("max_drawdown", "from_earlier_peak")).alias("max_drawdown"),
            *extra_aggs,
        )
    )
