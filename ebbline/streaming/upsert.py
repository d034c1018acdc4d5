"""Base class for streaming jobs that upsert each micro-batch into stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbline.session import materialize
from ebbline.sources.store import StoredTable
from ebbline.streaming.launch import start_query


class UpsertJob(ABC):
    """Incrementally updates the tables under ``root`` from a stream.

    Spark may reprocess the last micro-batch after a restart. For exactly-once semantics, every
    table commit records its batch ID, and the write is skipped for any table where
    :func:`is_batch_committed` is true.
    """

    def __init__(self, root: str) -> None:
        self.root = root

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. The trigger defaults to ``availableNow``."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(
            lambda batch_df, batch_id: self.fold(materialize(batch_df), batch_id)
        )
        return start_query(stream_df.sparkSession, writer, self.root, trigger)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that do not depend on stored rows."""

    @abstractmethod
    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one prepared and materialized micro-batch into the tables."""


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table has already committed this micro-batch."""
    return table.progress().get("batch", -1) >= batch_id
