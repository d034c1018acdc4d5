"""Aggregate a stream of trade ticks into bars, handling duplicate and late-arriving ticks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, to_date

from ebbline.functions import clock
from ebbline.operators.resample import is_market_hours_trade
from ebbline.sources.store import StoredTable
from ebbline.streaming.upsert import UpsertJob, is_batch_committed

_TICK_TYPE = "struct<ts: timestamp_ntz, tick_id: bigint, price: double>"
_SCHEMA = (
    f"symbol string, trade_date date, bar_start timestamp_ntz, first {_TICK_TYPE}, last {_TICK_TYPE}, "
    "high double, low double, volume bigint, prints bigint"
)

_log = logging.getLogger(__name__)


class TickBars(UpsertJob):
    """Maintains bars of ``width`` minutes from ticks that arrive in ``received_at`` order.

    A tick is dropped as late if it arrives more than ``max_delay`` minutes after its trade time.
    This is checked per tick, so unlike a watermark on trade time it is independent of batch
    boundaries. The watermark is on arrival time and only bounds the deduplication state. Each bar
    stores its first and last tick, so a micro-batch only needs to append partial aggregates.
    """

    def __init__(
        self, spark: SparkSession, root: str, width: int = 5, max_delay: int = 2
    ) -> None:
        super().__init__(root)
        self.width, self.max_delay = width, max_delay
        self.table = StoredTable(
            spark,
            f"{root}/bars",
            _SCHEMA,
            sort_by=("symbol", "bar_start"),
            resolve=_merge_partial_bars,
        )

    def bars(self) -> DataFrame:
        """Return all bars built so far, including incomplete ones."""
        return self.table.read().select(
            "symbol",
            "bar_start",
            col("first.price").alias("open"),
            "high",
            "low",
            col("last.price").alias("close"),
            "volume",
            "prints",
        )

    def late_ticks(self) -> int:
        """Return the number of distinct ticks dropped as late."""
        return self.table.progress().get("late_ticks", 0)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.withColumn(
                "arrival", timestamp_micros(clock.epoch_micros("received_at"))
            )
            .withWatermark("arrival", f"{self.max_delay + 1} minutes")
            .dropDuplicatesWithinWatermark(["tick_id"])
            .withColumn(
                "late",
                col("received_at") > col("ts") + clock.minute_interval(self.max_delay),
            )
            .drop("arrival")
        )

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        tick = struct("ts", "tick_id", "price")
        single_tick_bars = batch_df.filter(
            ~col("late") & is_market_hours_trade()
        ).withColumns(
            {
                "trade_date": to_date("ts"),
                "bar_start": clock.floor_time("ts", self.width),
                **dict.fromkeys(("first", "last"), tick),
                **dict.fromkeys(("high", "low"), col("price")),
                "volume": col("quantity"),
                "prints": lit(1),
            }
        )
        late_count = self.late_ticks() + batch_df.filter("late").count()
        self.table.append(
            _merge_partial_bars(single_tick_bars),
            {"batch": batch_id, "late_ticks": late_count},
        )
        _log.info("batch %d stored; %d late ticks so far", batch_id, late_count)


def _merge_partial_bars(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "trade_date", "bar_start").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("prints").alias("prints"),
    )
