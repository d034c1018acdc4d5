"""Distributed prefix scans: cumulative sum, running maximum and previous non-null value.

A plain window would process a whole series in one task, and one run may hold a large part of an
archive. To avoid that skew, each series is split into blocks that are scanned independently. Each
block's carry-in value comes from a second, much smaller scan over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ebbline.functions.numbers import last_non_null
from ebbline.session import materialize

BLOCK_COLUMN = "block"


@dataclass(frozen=True)
class BlockedSeries:
    """Describes ordered series whose rows have a non-decreasing ``block`` number.

    Attributes:
        keys: Non-null columns that identify a series.
        order: Columns that order a series.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def with_even_blocks(self, df: DataFrame) -> DataFrame:
        """Assign rows to blocks of roughly equal size, regardless of skew.

        Range boundaries are sampled, so the result is materialized to keep them stable across reads.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))

    def with_total(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        outline: DataFrame | None = None,
    ) -> DataFrame:
        """Add the cumulative sum of ``value_col``, including the current row.

        Pass ``outline``, a smaller DataFrame with the same per-block sums, to read ``df`` only once.
        """

        def add(local: Column, carry_in: Column) -> Column:
            return zeroifnull(local) + zeroifnull(carry_in)

        return self._scan(
            df, value_col, output_col, F.sum(value_col), F.sum, add, outline=outline
        )

    def with_peak(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the running maximum of ``value_col``, including the current row."""
        return self._scan(df, value_col, output_col, F.max(value_col), F.max, greatest)

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value_col`` strictly before each row."""
        block_agg = last_non_null(value_col, struct(*self.order))
        last_value = partial(last, ignorenulls=True)
        return self._scan(
            df, value_col, output_col, block_agg, last_value, coalesce, up_to=-1
        )

    def _scan(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        block_agg: Column,
        window_func: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        up_to: int = Window.currentRow,
        outline: DataFrame | None = None,
    ) -> DataFrame:
        block_key = [*self.keys, BLOCK_COLUMN]
        start = Window.unboundedPreceding
        prior_blocks_window = (
            Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN).rowsBetween(start, -1)
        )
        block_window = (
            Window.partitionBy(*block_key)
            .orderBy(*self.order)
            .rowsBetween(start, up_to)
        )
        carry_in = (
            (df if outline is None else outline)
            .groupBy(*block_key)
            .agg(block_agg.alias("inherited"))
            .withColumn("inherited", window_func("inherited").over(prior_blocks_window))
        )
        return (
            df.join(carry_in, block_key)
            .withColumn(
                output_col,
                combine(window_func(value_col).over(block_window), col("inherited")),
            )
            .drop("inherited")
        )
