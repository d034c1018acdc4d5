"""Cross-asset mean reversion: find each symbol's most correlated partners and trade the spread."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    weekday,
    when,
    xxhash64,
)

from ebbline.functions import clock
from ebbline.operators import indicators
from ebbline.operators.sessions import SESSION_KEY, expanding_window
from ebbline.session import materialize, ship_modules_with_tasks
from ebbline.settings import TOLERANCE, Strategy

ship_modules_with_tasks(__name__)

NUM_PARTNERS = 5
MIN_SHARED_MINUTES = 30
PAIR_STRATEGY = Strategy(intraday_lookback=20, z_threshold=1.5)
PAIR_CLOSE_MINUTE = 15 * 60 + 45
# Approximate block size. Each task correlates two blocks, using about 60 MB of memory.
SYMBOLS_PER_BLOCK = 1024
# Correlations that are equal when rounded to this many decimals rank as ties.
_DECIMALS = 9
_GRID_MINUTES = clock.CLOSE_MINUTE - clock.OPEN_MINUTE + 1


def price_paths(grid_prices: DataFrame) -> DataFrame:
    """Collect each session's minute grid into a ``prices`` array and materialize the result."""
    sorted_prices = sort_array(collect_list(struct("grid_ts", "price")))
    sessions = grid_prices.groupBy("symbol", to_date("grid_ts").alias("trade_date"))
    return materialize(sessions.agg(sorted_prices["price"].alias("prices")))


def find_most_correlated_partners(
    paths: DataFrame, count: int = NUM_PARTNERS, block_symbols: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Return each session's top ``count`` same-day partners by positive return correlation.

    Each day's symbols are hashed into blocks, and each pair of blocks is correlated with one matrix
    product. Tasks emit only the top partners per symbol, so the full cross join is never built.
    """
    max_daily_symbols = (
        paths.groupBy("trade_date").count().agg(F.max("count")).first()[0] or 1
    )
    num_blocks = math.ceil(max_daily_symbols / block_symbols)
    block_id = pmod(xxhash64("symbol"), lit(num_blocks)).cast("int")
    all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    # Re-alias each side of the cogroup, or Spark prunes the columns that the two sides share.
    symbols, partners = (
        paths.toDF(*paths.columns)
        .withColumn(hashed_axis, block_id)
        .withColumn(replicated_axis, all_block_ids)
        .groupBy("trade_date", "row", "column")
        for hashed_axis, replicated_axis in (("row", "column"), ("column", "row"))
    )
    candidates = symbols.cogroup(partners).applyInArrow(
        lambda left, right: _best_pairs_in_tile(count, left, right),
        "trade_date date, symbol string, partner string, minutes int, correlation double",
    )
    rank_window = Window.partitionBy(*SESSION_KEY).orderBy(
        rint(col("correlation") * 10**_DECIMALS).desc(), "partner"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("trade_date", "symbol", "place", "partner", "minutes", "correlation")
    )


def pair_trades(paths: DataFrame, strategy: Strategy = PAIR_STRATEGY) -> DataFrame:
    """Trade the log spread of each symbol and its most correlated partner of the previous weekday.

    The first time the spread's absolute z-score exceeds the threshold, buy the underpriced leg and
    sell the overpriced one at the next minute's prices. Close both legs when the spread reverts to
    its mean, or at 15:45. ``ret`` is the profit per dollar of one leg's notional.
    """
    # Friday's pairs apply to the next three dates (Saturday through Monday).
    day_offsets = sequence(lit(1), when(weekday("trade_date") == 4, 3).otherwise(1))
    pairs = (
        find_most_correlated_partners(
            paths.filter(clock.is_weekday("trade_date")), count=1
        )
        .withColumn("days_later", explode(day_offsets))
        .select(
            date_add("trade_date", "days_later").alias("trade_date"),
            least("symbol", "partner").alias("symbol_a"),
            greatest("symbol", "partner").alias("symbol_b"),
        )
        .distinct()
    )
    for leg in "ab":
        prices = paths.withColumnsRenamed({"symbol": f"symbol_{leg}", "prices": leg})
        pairs = pairs.join(prices, ["trade_date", f"symbol_{leg}"])

    idx = col("row_id")
    last_idx = PAIR_CLOSE_MINUTE - clock.OPEN_MINUTE - 1
    z = col("z")
    fill_time = clock.at_minute("trade_date", clock.OPEN_MINUTE + 1 + idx).alias("time")
    fill = struct(fill_time, *[get(leg, idx + 1).alias(leg) for leg in "ab"])
    is_entry_signal = (F.abs(z) > strategy.z_threshold + TOLERANCE) & (idx < last_idx)
    entry = struct(idx, "fill", z, when(z < 0, 1).otherwise(-1).alias("side"))
    has_reverted = (idx > col("entry.row_id")) & (col("entry.side") * z >= 0)
    trades = (
        # Reuse the single-symbol indicators with the pair as `symbol` and its spread as `close`.
        pairs.withColumn("symbol", struct("symbol_a", "symbol_b"))
        .repartition(*SESSION_KEY)
        .withColumn("row_id", explode(sequence(lit(0), lit(last_idx))))
        .withColumns(
            {"ts": idx, "close": log(get("a", idx) / get("b", idx)), "fill": fill}
        )
        .transform(indicators.with_zscore, strategy.intraday_lookback)
        .withColumn(
            "entry",
            first(when(is_entry_signal, entry), ignorenulls=True).over(
                expanding_window()
            ),
        )
        .filter(col("entry").isNotNull())
        .groupBy(*SESSION_KEY, "entry")
        .agg(
            F.min(when(has_reverted, col("fill"))).alias("early"),
            F.max("fill").alias("late"),
        )
        .withColumn("exit", coalesce("early", "late"))
    )
    growth_a, growth_b = (col(f"exit.{leg}") / col(f"entry.fill.{leg}") for leg in "ab")
    gross_return = col("entry.side") * (growth_a - growth_b)
    return trades.select(
        "trade_date",
        "symbol.*",
        "entry.side",
        col("entry.fill.time").alias("entry_time"),
        col("entry.z").alias("entry_z"),
        col("exit.time").alias("exit_time"),
        when(col("early").isNull(), "eod").otherwise("reverted").alias("exit_reason"),
        gross_return.alias("ret"),
        (gross_return - strategy.cost_rate * (2 + growth_a + growth_b)).alias(
            "ret_net"
        ),
    )


class _BlockReturns:
    """Minute returns for a block of sessions. Returns are missing only before the first trade.

    Any two sessions therefore overlap from the later start to the close, so the same suffix sums
    can be reused for every partner.
    """

    def __init__(self, sessions: pa.Table) -> None:
        prices = (
            sessions["prices"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        prices = prices.reshape(-1, _GRID_MINUTES)
        returns = prices[:, 1:] / prices[:, :-1] - 1
        self.start = np.isnan(returns).sum(axis=1)
        self.values = np.nan_to_num(returns)
        constant_tail_length = np.cumprod(
            returns[:, ::-1] == returns[:, -1:], axis=1
        ).sum(axis=1)
        self.flat_from = returns.shape[1] - constant_tail_length

    def sums_from(self, starts: np.ndarray, power: int) -> np.ndarray:
        """Sum ``returns ** power`` from each index in ``starts`` onward, one row per session."""
        suffix_sums = np.cumsum(self.values[:, ::-1] ** power, axis=1)[:, ::-1]
        return np.take_along_axis(np.pad(suffix_sums, ((0, 0), (0, 1))), starts, axis=1)


def _best_pairs_in_tile(count: int, symbols: pa.Table, partners: pa.Table) -> pa.Table:
    partners = partners.sort_by("symbol")
    left = _BlockReturns(symbols)
    right = _BlockReturns(partners)
    starts = np.maximum.outer(left.start, right.start)
    shared_minutes = left.values.shape[1] - starts
    left_sums = left.sums_from(starts, 1)
    right_sums = right.sums_from(starts.T, 1).T
    with np.errstate(all="ignore"):
        left_sum_squares = left.sums_from(starts, 2) - left_sums**2 / shared_minutes
        right_sum_squares = (
            right.sums_from(starts.T, 2).T - right_sums**2 / shared_minutes
        )
        comoment = (
            left.values @ right.values.T - left_sums * right_sums / shared_minutes
        )
        correlations = np.minimum(
            comoment / np.sqrt(left_sum_squares * right_sum_squares), 1.0
        )

    is_eligible = (shared_minutes >= MIN_SHARED_MINUTES) & (correlations > TOLERANCE)
    is_eligible &= starts < np.minimum.outer(left.flat_from, right.flat_from)
    is_eligible &= (
        symbols["symbol"].to_numpy()[:, None] != partners["symbol"].to_numpy()
    )
    sort_keys = np.where(is_eligible, -np.rint(correlations * 10**_DECIMALS), np.inf)
    top_indices = np.argsort(sort_keys, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(np.take_along_axis(is_eligible, top_indices, axis=1))
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "trade_date": symbols["trade_date"].take(rows),
            "symbol": symbols["symbol"].take(rows),
            "partner": partners["symbol"].take(columns),
            "minutes": shared_minutes[rows, columns].astype(np.int32),
            "correlation": correlations[rows, columns],
        }
    )
