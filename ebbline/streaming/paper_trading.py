"""Paper trading: run the look-ahead-free strategy on a live bar feed and log its orders.

The state for each symbol holds its recent bars and daily closes, the current day's volumes and its
position. No rule looks ahead, so a micro-batch scores only its own bars and orders are never revised.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, field
from datetime import date, datetime, time, timedelta
from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ebbline.functions.clock import CLOSE_MINUTE
from ebbline.session import ship_modules_with_tasks
from ebbline.settings import (
    DEFAULT_STRATEGY,
    INDICATOR_FLOOR,
    TOLERANCE,
    VOLUME_WINDOW,
    Strategy,
)
from ebbline.sources import files
from ebbline.sources.tables import OHLCV
from ebbline.streaming.launch import start_query

ship_modules_with_tasks(__name__)

ORDER_SCHEMA = (
    "symbol string, trade_date date, side string, ts timestamp_ntz, price double, shares bigint, "
    "reason string"
)
_ORDER_COLUMNS = [column.split()[0] for column in ORDER_SCHEMA.split(",")]
_STATE_SCHEMA = (
    "day int, closes array<double>, median_volume double, recent binary, volumes binary, "
    "volatility double, entry_price double, shares bigint, last_quote double"
)
_BAR_DTYPE = np.dtype(
    [("ts", "datetime64[us]"), *[(name, "float64") for name in OHLCV]]
)
_SECONDS_PER_DAY = 24 * 60 * 60
_EPOCH = date(1970, 1, 1)


class PaperTrader:
    """Logs ``buy`` and ``sell`` orders for a stream of canonical bars ordered by day, then time.

    An open position is closed as soon as any bar from a later day arrives, or when
    :meth:`end_day` marks its trading day as complete.
    """

    def __init__(
        self, spark: SparkSession, root: str, strategy: Strategy = DEFAULT_STRATEGY
    ) -> None:
        self.spark = spark
        self.root = root
        self.strategy = strategy

    def start(self, bars: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the trading query. The trigger defaults to ``availableNow``."""
        files.make_folder(self.spark, f"{self.root}/clock")
        eod_markers = self.spark.readStream.schema("trade_date date").json(
            f"{self.root}/clock"
        )
        midnight = timestamp_seconds(
            unix_date("trade_date").cast("bigint") * _SECONDS_PER_DAY
        )
        orders = (
            bars.select("symbol", "trade_date", "bar_idx", "ts", *OHLCV)
            .unionByName(eod_markers, allowMissingColumns=True)
            .withColumn("midnight", midnight)
            .withWatermark("midnight", "1 hour")
            .groupBy("symbol")
            .applyInPandasWithState(
                partial(_trade_symbol, self.strategy),
                ORDER_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        writer = orders.writeStream.format("parquet").option(
            "path", f"{self.root}/orders"
        )
        return start_query(self.spark, writer, self.root, trigger, timers=True)

    def end_day(self, day: date) -> None:
        """Write a marker that ``day`` has no more bars. The next micro-batch closes open positions."""
        if f"{day}.json" not in files.list_names(self.spark, f"{self.root}/clock"):
            eod_marker = {"trade_date": str(day + timedelta(1))}
            files.write_json(self.spark, f"{self.root}/clock/{day}.json", eod_marker)

    def orders(self) -> DataFrame:
        """Return the orders logged so far."""
        return self.spark.read.schema(ORDER_SCHEMA).parquet(f"{self.root}/orders")


@dataclass
class _SymbolState:
    """Streaming state for one symbol.

    Attributes:
        day: Current trading day, as a date ordinal.
        closes: Closing prices of the consecutive weekdays immediately before ``day``.
        median_volume: Median bar volume of the previous weekday.
        recent: The day's latest bars, enough for the longest indicator lookback, serialized as bytes.
        volumes: All of the day's bar volumes, serialized as bytes, for the next day's ``median_volume``.
        volatility: The day's latest known ratio of average true range (ATR) to price.
        entry_price: The day's entry price, or 0 before entry.
        shares: Number of shares held.
        last_quote: Latest positive price since entry.
    """

    day: int = 1
    closes: list[float] = field(default_factory=list)
    median_volume: float = math.nan
    recent: bytes = b""
    volumes: bytes = b""
    volatility: float = math.nan
    entry_price: float = 0.0
    shares: int = 0
    last_quote: float = 0.0

    def on_day(self, day: int, strategy: Strategy) -> _SymbolState:
        """Return the initial state for a later day. A weekday without bars resets the trend history."""
        bars = np.frombuffer(self.recent, _BAR_DTYPE)
        if (
            not len(bars)
            or np.busday_count(*map(date.fromordinal, (self.day, day))) != 1
        ):
            return _SymbolState(day)
        closes = [*self.closes, float(bars["close"][-1])][
            -strategy.daily_trend_window :
        ]
        return _SymbolState(
            day, closes, float(pd.Series(np.frombuffer(self.volumes)).dropna().median())
        )

    def take(self, new_bars: np.ndarray, strategy: Strategy) -> list[tuple]:
        """Update the state with the day's next bars and return the resulting orders."""
        bars = np.concatenate((np.frombuffer(self.recent, _BAR_DTYPE), new_bars))
        signal_lookback = strategy.intraday_lookback + strategy.confirm_bars
        self.recent = bars[
            -max(signal_lookback, VOLUME_WINDOW, strategy.atr_window + 1) :
        ].tobytes()
        self.volumes += new_bars["volume"].tobytes()
        if len(self.closes) < strategy.daily_trend_window:
            return []
        if not (
            self.closes[-1] - np.mean(self.closes) > TOLERANCE
            and self.median_volume > 0
        ):
            return []

        timestamps = bars["ts"]
        first_new_idx = len(bars) - len(new_bars)
        cutoff = np.timedelta64(CLOSE_MINUTE - strategy.skip_last_minutes, "m")
        can_fill = (bars["open"] > 0) & (
            timestamps - timestamps.astype("datetime64[D]") <= cutoff
        )
        can_fill[:first_new_idx] = False
        if self.entry_price:
            return (
                self._hold(new_bars, can_fill[first_new_idx:], strategy)
                if self.shares
                else []
            )

        risk_per_share, self.volatility = _compute_risk_per_share(
            bars, first_new_idx, self.volatility, strategy
        )
        fill_indices = (
            np.flatnonzero(
                _compute_signals(bars, self.median_volume, strategy)[:-1] & can_fill[1:]
            )
            + 1
        )
        for idx in fill_indices:
            price = float(bars["open"][idx])
            self.shares = strategy.order_shares(
                strategy.initial_capital, price, risk_per_share[idx - 1]
            )
            if self.shares:
                self.entry_price, self.last_quote, can_fill[idx] = price, price, False
                buy_order = self._order("buy", timestamps[idx].item(), price, "signal")
                return [buy_order, *self._hold(bars[idx:], can_fill[idx:], strategy)]
        return []

    def close_day(self) -> list[tuple]:
        """Sell any open position at market close, using its last quote."""
        close_ts = datetime.combine(
            date.fromordinal(self.day), time(*divmod(CLOSE_MINUTE, 60))
        )
        return self._sell(close_ts, self.last_quote, "eod") if self.shares else []

    def _hold(
        self, bars: np.ndarray, can_fill: np.ndarray, strategy: Strategy
    ) -> list[tuple]:
        self.last_quote = float(
            np.r_[self.last_quote, bars["close"][bars["close"] > 0]][-1]
        )
        returns = (bars["open"] - self.entry_price) / self.entry_price
        hit_stop_loss = returns <= -strategy.stop_loss_pct
        should_exit = can_fill & (hit_stop_loss | (returns >= strategy.take_profit_pct))
        if not should_exit.any():
            return []
        exit_idx = should_exit.argmax()
        reason = "stop" if hit_stop_loss[exit_idx] else "target"
        return self._sell(bars["ts"][exit_idx].item(), bars["open"][exit_idx], reason)

    def _sell(self, ts: datetime, price: float, reason: str) -> list[tuple]:
        sell_order, self.shares = self._order("sell", ts, price, reason), 0
        return [sell_order]

    def _order(self, side: str, ts: datetime, price: float, reason: str) -> tuple:
        return date.fromordinal(self.day), side, ts, price, self.shares, reason


def _trade_symbol(
    strategy: Strategy, key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one symbol's state from a micro-batch and yield its orders.

    A symbol has one session per day, so the number of days in the batch bounds memory use.
    """
    batch_pdf = pd.concat(chunks)
    if key[0] is None:
        return
    symbol_state, orders = (
        _SymbolState(*state.get) if state.exists else _SymbolState()
    ), []
    for day, bars in batch_pdf.sort_values("bar_idx").groupby("trade_date"):
        if day.toordinal() > symbol_state.day:
            orders += symbol_state.close_day()
            symbol_state = symbol_state.on_day(day.toordinal(), strategy)
        if day.toordinal() == symbol_state.day:
            new_bars = np.rec.fromarrays(
                [bars[name] for name in _BAR_DTYPE.names], _BAR_DTYPE
            )
            orders += symbol_state.take(new_bars, strategy)
    if state.hasTimedOut:
        orders += symbol_state.close_day()

    state.update(astuple(symbol_state))
    if symbol_state.shares:
        noon_epoch_seconds = (
            symbol_state.day - _EPOCH.toordinal() + 0.5
        ) * _SECONDS_PER_DAY
        state.setTimeoutTimestamp(
            max(int(noon_epoch_seconds) * 1000, state.getCurrentWatermarkMs())
        )
    if orders:
        yield pd.DataFrame([(*key, *order) for order in orders], columns=_ORDER_COLUMNS)


def _compute_signals(
    bars: np.ndarray, median_volume: float, strategy: Strategy
) -> np.ndarray:
    close_windows = _trailing_windows(bars["close"], strategy.intraday_lookback)
    deviation = bars["close"] - close_windows.mean(axis=1)
    z = np.where(
        abs(deviation) < TOLERANCE,
        0.0,
        deviation / np.maximum(close_windows.std(axis=1), INDICATOR_FLOOR),
    )
    rolling_max_z = _trailing_windows(z, max(strategy.confirm_bars, 1)).max(axis=1)
    is_dip = rolling_max_z <= TOLERANCE - strategy.z_threshold
    min_volume = strategy.volume_min_factor * median_volume - TOLERANCE
    return is_dip & (_trailing_mean(bars["volume"], VOLUME_WINDOW) >= min_volume)


def _compute_risk_per_share(
    bars: np.ndarray, first_new_idx: int, prev_volatility: float, strategy: Strategy
) -> tuple[np.ndarray, float]:
    """Return the risk per share for an order on each bar except the last, and the latest volatility.

    ``prev_volatility`` is the last known volatility before the bar at ``first_new_idx``.
    """
    high = bars["high"]
    low = bars["low"]
    close = bars["close"]
    prev_close = np.r_[np.nan, close[:-1]]
    prev_close = np.where(np.isnan(prev_close), close, prev_close)
    true_range = np.fmax.reduce(
        np.abs([high - low, high - prev_close, low - prev_close])
    )
    atr = np.nan_to_num(
        _trailing_mean(true_range, strategy.atr_window), nan=INDICATOR_FLOOR
    )
    volatility = abs(atr / np.where(close == 0, np.nan, close))
    volatility[:first_new_idx] = prev_volatility
    volatility = pd.Series(volatility).ffill().to_numpy()
    volatility_risk = bars["open"][1:] * np.fmax(volatility[:-1], INDICATOR_FLOOR)
    return np.fmax(np.fmax(atr[:-1], volatility_risk), INDICATOR_FLOOR), float(
        volatility[-1]
    )


def _trailing_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the trailing window of ``window_size`` values at each position, left-padded with NaN."""
    return sliding_window_view(
        np.r_[np.full(window_size - 1, np.nan), values], window_size
    )


def _trailing_mean(values: np.ndarray, window_size: int) -> np.ndarray:
    windows = _trailing_windows(values, window_size)
    valid_counts = (~np.isnan(windows)).sum(axis=1)
    return np.nansum(windows, axis=1) / np.where(valid_counts > 0, valid_counts, np.nan)
