"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so each document change is applied as a signed delta without rescanning
previously counted documents. Each batch of deltas is aggregated by group and committed atomically
with its batch id, which makes redelivery idempotent.

A null source or language forms its own group. A null text has no tokens, and a null count is 0.
Every row counts as a document, including duplicates and regardless of id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from ebbline.llm.tokenizer import SharedTokenizer
from ebbline.sources.store import StoredTable

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")

_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint, "
    "batch_no int"
)


def count_tokens(documents: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each document's ``doc_id``, ``GROUP_COLUMNS`` and ``n_tokens``."""
    version = lit(tokenizer.version).alias("tokenizer_version")
    n_tokens = tokenizer.count("text").alias("n_tokens")
    return documents.select("doc_id", "source", "lang", version, n_tokens)


def insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas that add the given per-document counts to the totals."""
    return _build_deltas(counts_df, 1, zeroifnull("n_tokens"))


def delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas that subtract the given per-document counts from the totals."""
    return _build_deltas(counts_df, -1, -zeroifnull("n_tokens"))


def update_deltas(counts_df: DataFrame) -> DataFrame:
    """Return deltas for documents whose count changed from ``previous_tokens`` to ``n_tokens``.

    A document that moves to another group must be expressed as a delete and an insert.
    """
    return _build_deltas(
        counts_df, 0, zeroifnull("n_tokens") - zeroifnull("previous_tokens")
    )


class TokenRollup:
    """Token totals persisted under ``root``. Concurrent writers are not supported.

    Args:
        compact_every: Number of batches after which the stored sums are compacted into totals.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 32) -> None:
        self._table = StoredTable(
            spark, root, _SCHEMA, partition="batch_no", sort_by=GROUP_COLUMNS
        )
        self._compact_every = compact_every

    def apply(self, deltas_df: DataFrame, batch_id: str | int) -> bool:
        """Commit the deltas and return True, or return False if ``batch_id`` is already committed.

        Batches may arrive in any order. The signature is compatible with ``foreachBatch``.
        """
        batch_log = _BatchLog(**self._table.progress())
        if str(batch_id) in batch_log:
            return False
        batch_log = batch_log.with_batch(str(batch_id))
        compacted_partitions = []
        if len(batch_log) % self._compact_every == 0:
            deltas_df = deltas_df.unionByName(self.totals())
            compacted_partitions = self._table.partitions_of(self._table.read())
        aggregated_df = _sum_by_group(deltas_df).withColumn(
            "batch_no", lit(len(batch_log))
        )
        self._table.replace(aggregated_df, compacted_partitions, asdict(batch_log))
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each group where either is nonzero.

        An out-of-order delete shows as a negative total until the matching insert arrives.
        """
        return _sum_by_group(self._table.read())


@dataclass(frozen=True)
class _BatchLog:
    """Committed batch ids. Consecutive streaming ids (0, 1, 2, ...) are stored only as a count."""

    numbered: int = 0
    others: Sequence[str] = ()

    def __len__(self) -> int:
        return self.numbered + len(self.others)

    def __contains__(self, name: str) -> bool:
        is_number = name.isdecimal() and name == str(int(name))
        return name in self.others or (is_number and int(name) < self.numbered)

    def with_batch(self, name: str) -> _BatchLog:
        n_consecutive = self.numbered
        other_ids = {*self.others, name}
        while str(n_consecutive) in other_ids:
            other_ids.remove(str(n_consecutive))
            n_consecutive += 1
        return _BatchLog(n_consecutive, sorted(other_ids))


def _build_deltas(
    counts_df: DataFrame, document_delta: int, token_delta: Column
) -> DataFrame:
    return counts_df.select(
        *GROUP_COLUMNS,
        lit(document_delta).alias("n_documents"),
        token_delta.alias("n_tokens"),
    )


def _sum_by_group(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return (
        deltas_df.groupBy(*GROUP_COLUMNS)
        .agg(*sum_exprs)
        .filter("n_documents != 0 OR n_tokens != 0")
    )
