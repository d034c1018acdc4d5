"""Maintain a table of corrected bars as CSV correction files are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_date, trunc

from ebbline.operators.corrections import delivery
from ebbline.operators.sessions import SESSION_KEY
from ebbline.sources import csv_drops
from ebbline.sources.catalog import DELIVERY_TYPE
from ebbline.sources.store import StoredTable
from ebbline.sources.tables import OHLCV, OHLCV_SCHEMA
from ebbline.streaming.upsert import UpsertJob, is_batch_committed

_SCHEMA = (
    f"symbol string, trade_date date, ts timestamp_ntz, delivery {DELIVERY_TYPE}, {OHLCV_SCHEMA}, "
    "versions bigint"
)


class BarCorrections(UpsertJob):
    """Upserts delivered bars, keeping the latest delivery regardless of file processing order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self.table = StoredTable(
            spark,
            f"{root}/bars",
            _SCHEMA,
            sort_by=("symbol", "ts"),
            resolve=_keep_latest_deliveries,
        )
        self.quarantine = StoredTable(
            spark,
            f"{root}/quarantine",
            f"{csv_drops.QUARANTINE_SCHEMA}, month date",
            "month",
        )

    def bars(self) -> DataFrame:
        """Return each corrected bar with its source ``drop_id`` and its count of ``versions``."""
        return self.table.read().select(
            "symbol", "ts", *OHLCV, "delivery.drop_id", "versions"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return csv_drops.parse_drops(stream)

    def fold(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.quarantine, batch_id):
            month = trunc(to_date("received_at"), "month")
            rejected = csv_drops.quarantined_rows(batch).withColumn("month", month)
            self.quarantine.append(rejected, {"batch": batch_id})
        if is_batch_committed(self.table, batch_id):
            return
        lines = csv_drops.accepted_bars(batch).select(
            *SESSION_KEY,
            "ts",
            delivery().alias("delivery"),
            *OHLCV,
            lit(1).alias("versions"),
        )
        self.table.append(_keep_latest_deliveries(lines), {"batch": batch_id})


def _keep_latest_deliveries(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(*SESSION_KEY, "ts")
        .agg(
            F.max(struct("delivery", *OHLCV)).alias("winner"),
            F.sum("versions").alias("versions"),
        )
        .select(*SESSION_KEY, "ts", "winner.*", "versions")
    )
