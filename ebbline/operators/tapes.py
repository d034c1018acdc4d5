"""Aggregates bars into one row (a tape) per session, processing sessions in batches.

Shuffle and sort costs scale with row count, so bars are packed into per-session binary chunks and
sorted by time only after the shuffle has brought a session's chunks together.

Spark recomputes a sliding window frame for every row, which dominates the cost of a backtest. Here
each lag in the frame is one vectorized operation. The definitions and order of operations match
:mod:`ebbline.operators.indicators`, so the results are identical. NaN represents null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ebbline.operators.sessions import BAR_ORDER, SESSION_KEY
from ebbline.session import ship_modules_with_tasks
from ebbline.settings import INDICATOR_FLOOR, TOLERANCE, VOLUME_WINDOW
from ebbline.sources.tables import OHLCV

ship_modules_with_tasks(__name__)

CHUNK_SCHEMA = "symbol string, trade_date date, piece binary"
TAPE_SCHEMA = (
    "symbol string, trade_date date, bars bigint, daily_close double, median_volume double, "
    "dips array<array<struct<bar_idx: int, fill_price: double, vol15: double, z: double, "
    "weakest_z: double, risk_per_share: double>>>, prices array<double>, "
    "times array<timestamp_ntz>, unpriced array<int>"
)
# Parameters for one list of dips: (lookback, ATR window, confirmation bars, threshold).
DipRule = tuple[int, int, int, float]

# Binary layout of a bar. A null timestamp or row ID is stored as the minimum int64 to sort first.
_BAR_DTYPE = np.dtype(
    [("ts", "<i8"), ("row_id", "<i8"), *((name, "<f8") for name in OHLCV)]
)
_NULL_SENTINEL = np.iinfo(np.int64).min
# Keeps an Arrow batch of 10,000 chunks below 40 MB.
_BARS_PER_CHUNK = 64
# Approximate number of chunks aggregated at a time, sized to fit in the CPU cache.
_CHUNKS_PER_MERGE = 256


def pack_bars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack unordered bars into ``CHUNK_SCHEMA`` rows. Each chunk holds bars from one session."""
    for batch in filter(len, batches):
        bars = np.empty(len(batch), _BAR_DTYPE)
        codes = _session_codes(batch)
        for name in BAR_ORDER:
            bars[name] = (
                batch[name].cast(pa.int64()).fill_null(_NULL_SENTINEL).to_numpy()
            )
        for name in OHLCV:
            bars[name] = batch[name].to_numpy(zero_copy_only=False)
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(
            _group_offsets(_bounds(codes[order])) % _BARS_PER_CHUNK == 0
        )
        offsets = np.append(starts, len(batch)) * _BAR_DTYPE.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(bars.take(order).view(np.uint8)),
        ]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )
        yield batch.select(SESSION_KEY).take(order[starts]).append_column(
            "piece", chunks
        )


def fold_sessions(
    dip_rules: Sequence[DipRule], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one tape per session. A session's chunks must be contiguous but may span batches."""
    pending = []
    for batch in filter(len, batches):
        starts = _bounds(_session_codes(batch))[:-1]
        split_points = starts[_bounds(starts // _CHUNKS_PER_MERGE)[:-1]]
        for start, end in pairwise(np.union1d(split_points, [starts[-1], len(batch)])):
            chunks = batch.slice(start, end - start)
            if pending and not pending[-1].select(SESSION_KEY)[-1:].equals(
                chunks.select(SESSION_KEY)[:1]
            ):
                yield _build_tapes(pa.Table.from_batches(pending), dip_rules)
                pending = []
            pending.append(chunks)
    if pending:
        yield _build_tapes(pa.Table.from_batches(pending), dip_rules)


def _session_codes(keys: pa.RecordBatch | dict[str, pa.Array]) -> np.ndarray:
    """Encode each row's session key as an integer unique to that session."""
    symbol_codes, date_codes = (
        keys[name].dictionary_encode("encode").indices.to_numpy()
        for name in SESSION_KEY
    )
    return symbol_codes.astype(np.int64) << 32 | date_codes


def _bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _group_offsets(bounds: np.ndarray) -> np.ndarray:
    """Return each row's zero-based offset within its group."""
    return (np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))).astype(
        np.int32
    )


def _unpack_chunks(
    chunks: pa.Table,
) -> tuple[dict[str, pa.Array], np.ndarray, dict[str, np.ndarray]]:
    """Unpack complete sessions into their keys, row boundaries and time-ordered bar columns."""
    keys = {name: chunks[name].combine_chunks() for name in SESSION_KEY}
    chunk_bounds = _bounds(_session_codes(keys))
    packed = chunks["piece"].to_numpy()
    bounds = np.cumsum([0, *map(len, packed)])[chunk_bounds] // _BAR_DTYPE.itemsize
    bars = np.frombuffer(b"".join(packed), _BAR_DTYPE)
    times = bars["ts"].copy()
    row_ids = bars["row_id"].copy()
    order = np.concatenate(
        [
            start + np.lexsort((row_ids[start:end], times[start:end]))
            for start, end in pairwise(bounds)
        ]
    )
    columns = {name: bars[name][order] for name in ("ts", *OHLCV)} | {
        "bar_idx": _group_offsets(bounds)
    }
    return (
        {name: keys[name].take(chunk_bounds[:-1]) for name in SESSION_KEY},
        bounds,
        columns,
    )


def _build_tapes(chunks: pa.Table, dip_rules: Sequence[DipRule]) -> pa.RecordBatch:
    keys, bounds, bars = _unpack_chunks(chunks)
    starts = bounds[:-1]
    fill_indices = np.flatnonzero(bars["bar_idx"])
    times = pa.array(bars["ts"][fill_indices].view("datetime64[us]"))
    prices = np.where((bars["open"] > 0) & (bars["bar_idx"] > 0), bars["open"], np.nan)
    unpriced_indices = fill_indices[np.isnan(prices[fill_indices])]
    with np.errstate(all="ignore"):
        bars["fill_price"] = np.append(prices[1:], np.nan)
        bars["vol15"] = _rolling_mean(bars["volume"], bars["bar_idx"], VOLUME_WINDOW)
        dips = pa.concat_arrays(
            [_group_by_session(*_find_dips(bars, *rule), bounds) for rule in dip_rules]
        )
    dips = dips.take(np.arange(len(dips)).reshape(len(dip_rules), -1).T.ravel())
    columns = {
        "bars": np.diff(bounds),
        "daily_close": _to_double_array(bars["close"][bounds[1:] - 1]),
        "median_volume": _to_double_array(
            [_median(volumes) for volumes in np.split(bars["volume"], starts[1:])]
        ),
        "dips": pa.ListArray.from_arrays(np.arange(len(bounds)) * len(dip_rules), dips),
        "prices": _group_by_session(
            fill_indices, _to_double_array(prices[fill_indices]), bounds
        ),
        "times": _group_by_session(fill_indices, times, bounds),
        "unpriced": _group_by_session(
            unpriced_indices, pa.array(bars["bar_idx"][unpriced_indices] - 1), bounds
        ),
    }
    return pa.record_batch(keys | columns)


def _find_dips(
    bars: dict[str, np.ndarray],
    lookback: int,
    atr_window: int,
    confirm_bars: int,
    threshold: float,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the row indices of dips with a valid fill price, and a candidate signal for each."""
    bar_idx = bars["bar_idx"]
    price = bars["fill_price"]
    weakest_z = z = _zscores(bars["close"], bar_idx, lookback)
    for lagged_z in _iter_window_lags(z, bar_idx, confirm_bars):
        weakest_z = np.maximum(weakest_z, lagged_z)
    atr, volatility = _volatility(bars, atr_window)
    columns = {
        "fill_price": price,
        "vol15": bars["vol15"],
        "z": z,
        "weakest_z": weakest_z,
        "risk_per_share": np.maximum(
            np.maximum(atr, price * volatility), INDICATOR_FLOOR
        ),
    }
    dip_indices = np.flatnonzero((price > 0) & (z <= TOLERANCE - threshold))
    fields = [
        pa.array(bar_idx[dip_indices]),
        *(_to_double_array(values[dip_indices]) for values in columns.values()),
    ]
    return dip_indices, pa.StructArray.from_arrays(fields, ["bar_idx", *columns])


def _iter_window_lags(
    values: np.ndarray, bar_idx: np.ndarray, window_size: int, outside: float = np.nan
) -> Iterator[np.ndarray]:
    """Yield each lag of a trailing window, oldest first, using ``outside`` before a session starts.

    Lags that reach before the start of even the longest session are collapsed into one.
    """
    window_size = min(window_size, int(bar_idx.max()) + 2)
    warmup_indices = np.flatnonzero(bar_idx < window_size)
    for lag in reversed(range(window_size)):
        shifted = np.empty_like(values)
        shifted[lag:] = values[: len(values) - lag]
        shifted[warmup_indices[bar_idx[warmup_indices] < lag]] = outside
        yield shifted


def _rolling_mean(
    values: np.ndarray, bar_idx: np.ndarray, window_size: int
) -> np.ndarray:
    not_null = ~np.isnan(values)
    total = np.zeros(len(values))
    for value in _iter_window_lags(
        np.where(not_null, values, 0.0), bar_idx, window_size, outside=0.0
    ):
        total += value
    cum_count = np.append(0, np.cumsum(not_null))
    return total / (
        cum_count[1:]
        - cum_count[np.arange(len(values)) - np.minimum(bar_idx, window_size - 1)]
    )


def _zscores(close: np.ndarray, bar_idx: np.ndarray, lookback: int) -> np.ndarray:
    total, mean, sum_sq_dev = np.zeros((3, len(close)))
    for count, value in enumerate(_iter_window_lags(close, bar_idx, lookback), start=1):
        delta = value - mean
        mean_delta = delta / count
        total += value
        mean += mean_delta
        sum_sq_dev += delta * (delta - mean_delta)
    deviation = close - total / lookback
    stddev = np.sqrt(sum_sq_dev / lookback)
    at_mean = (np.abs(deviation) < TOLERANCE) | (stddev == 0)
    return np.where(at_mean, 0.0, deviation / np.maximum(stddev, INDICATOR_FLOOR))


def _volatility(
    bars: dict[str, np.ndarray], atr_window: int
) -> tuple[np.ndarray, np.ndarray]:
    bar_idx, high, low, close = (
        bars[name] for name in ("bar_idx", "high", "low", "close")
    )
    prev_close = next(_iter_window_lags(close, bar_idx, 2))
    prev_close = np.where(np.isnan(prev_close), close, prev_close)
    true_range = np.fmax.reduce(
        np.abs([high - low, high - prev_close, low - prev_close])
    )
    atr = _rolling_mean(true_range, bar_idx, atr_window)
    atr[np.isnan(atr)] = INDICATOR_FLOOR
    relative_atr = _fill_forward_backward(
        np.where(close == 0, np.nan, atr / close), bar_idx
    )
    return atr, np.fmax(np.abs(relative_atr), INDICATOR_FLOOR)


def _fill_forward_backward(values: np.ndarray, bar_idx: np.ndarray) -> np.ndarray:
    """Forward-fill, then backward-fill, missing values within each session."""
    indices = np.arange(len(values))
    not_null = ~np.isnan(values)
    session_ids = np.cumsum(bar_idx == 0)
    prev_idx = np.maximum.accumulate(np.where(not_null, indices, 0))
    next_idx = np.minimum.accumulate(np.where(not_null, indices, indices[-1])[::-1])[
        ::-1
    ]
    source_idx = np.where(
        not_null[prev_idx] & (session_ids[prev_idx] == session_ids), prev_idx, next_idx
    )
    return np.where(session_ids[source_idx] == session_ids, values[source_idx], np.nan)


def _median(values: np.ndarray) -> float:
    ordered = np.sort(values[~np.isnan(values)])
    return (
        ordered[(len(ordered) - 1) // 2] / 2 + ordered[len(ordered) // 2] / 2
        if len(ordered)
        else np.nan
    )


def _to_double_array(values: Sequence[float]) -> pa.Array:
    return pa.array(np.asarray(values), pa.float64(), from_pandas=True)


def _group_by_session(
    row_indices: np.ndarray, values: pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Group values into one list per session. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(np.searchsorted(row_indices, bounds), values)
