"""First-passage search: find the first fill after each signal that hits its stop or target.

Exit levels differ per signal, so a single window frame cannot express the search, and joining
signals to later bars would be quadratic in session length. Instead, each session's fills are
collected into an array, and each exit is found by binary search over range minima and maxima.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    get,
    inline_outer,
    pandas_udf,
    sort_array,
    struct,
    zip_with,
)

from ebbline.functions.numbers import is_positive
from ebbline.operators.sessions import BAR_KEY, SESSION_KEY
from ebbline.operators.signals import PASS
from ebbline.operators.trades import EXIT_COLUMNS, ExitRule, with_exit_reason
from ebbline.session import ship_modules_with_tasks
from ebbline.settings import DEFAULT_STRATEGY, Strategy

ship_modules_with_tasks(__name__)


def first_passage_indices(prices: np.ndarray, stop: float, target: float) -> np.ndarray:
    """For each price, return the index of the first later price that hits its stop or target.

    The index is ``len(prices)`` if neither is hit. Uses a sparse table and runs in O(n log n) time.
    """
    sparse_table, width = [(1, prices, prices)], 1
    while 2 * width <= len(prices):
        _, low, high = sparse_table[-1]
        low = np.minimum(low[:-width], low[width:])
        high = np.maximum(high[:-width], high[width:])
        width *= 2
        sparse_table.append((width, low, high))

    exit_indices = np.arange(1, len(prices) + 1, dtype=np.int32)
    for width, low, high in reversed(sparse_table):
        idx = np.minimum(exit_indices, len(low) - 1)
        no_exit = ((low[idx] - prices) / prices > -stop) & (
            (high[idx] - prices) / prices < target
        )
        exit_indices[no_exit & (exit_indices < len(low))] += width
    return exit_indices


def find_exit_steps(
    prices_col: str, entries_col: str, stop_col: str, target_col: str
) -> Column:
    """For each entry, return the first later step that hits the stop or target, or -1 if none does.

    All arguments are column names. The price array is indexed by step, with nulls where there is
    no fill.
    """

    def search_path(
        path: np.ndarray, entries: np.ndarray, *levels: float
    ) -> np.ndarray:
        fill_idx = np.flatnonzero(path > 0)
        exits = first_passage_indices(path[fill_idx], *levels)[
            np.searchsorted(fill_idx, entries)
        ]
        return np.append(fill_idx, -1)[exits].astype(np.int32)

    @pandas_udf("array<int>")
    def exit_steps_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(map(search_path, *columns)), dtype=object)

    return exit_steps_udf(prices_col, entries_col, stop_col, target_col)


def compute_signal_exits(
    steps: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute the exit and exit reason of each ``PASS`` step, as an independent long entry."""

    @pandas_udf("array<int>")
    def first_passage_udf(paths: pd.Series) -> pd.Series:
        levels = strategy.stop_loss_pct, strategy.take_profit_pct
        return pd.Series(
            [first_passage_indices(prices, *levels) for prices in paths], dtype=object
        )

    fill = struct(
        "bar_idx", "fill_time", "fill_price", (col("reason") == PASS).alias("buys")
    )
    entry_exit_pairs = zip_with(
        "fills",
        "passages",
        lambda entry, idx: struct(
            entry.alias("entry"), get("fills", idx).alias("exit")
        ),
    )
    exits = (
        steps.where(is_positive("fill_price"))
        .groupBy(*SESSION_KEY)
        .agg(
            sort_array(collect_list(fill)).alias("fills"),
            any_value("daily_close").alias("closing_price"),
        )
        .withColumn("passages", first_passage_udf("fills.fill_price"))
        .select(*SESSION_KEY, "closing_price", inline_outer(entry_exit_pairs))
        .where(col("entry.buys"))
        .select(
            *SESSION_KEY,
            "closing_price",
            "entry.bar_idx",
            col("entry.fill_price").alias("entry_price"),
            col("exit.bar_idx").alias("exit_idx"),
            col("exit.fill_time").alias("exit_time"),
            col("exit.fill_price").alias("exit_price"),
        )
    )
    exits_with_reason = with_exit_reason(exits, ExitRule.of(strategy))
    return exits_with_reason.select(*BAR_KEY, "entry_price", *EXIT_COLUMNS)
