"""Small input tables that cover many edge cases.

All symbols, prices and files are synthetic, and much of the data is deliberately corrupted.
The dates span a month end, a holiday and the start of daylight saving time in New York.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from pyarrow import parquet

from ebbline import Period
from ebbline.sources.tables import OHLCV, SCHEMAS
from tests.support import arrow_table

HOLIDAY = date(2024, 2, 6)
# All symbols dip at the same time on this day, so that position limits are reached.
SELL_OFF = date(2024, 2, 8)
DAYS = [
    day
    for day in Period(date(2024, 1, 22), date(2024, 2, 16)).weekdays()
    if day != HOLIDAY
]
SYMBOLS = [f"S{number:02d}" for number in range(34)] + ["A,B", 'Q"T', " PAD ", "É.B"]
DST_START = datetime(2024, 3, 10, 2, 0)
BAD_NUMBERS = (None, nan, inf, -inf, 0.0, -3.5)

# Scenario configs by ID. IDs of 100 and above are invalid configs.
CONFIGS = {
    1: "{}",
    2: json.dumps(
        {"run_mode": "JAN", "z_threshold": 1.2, "intraday_lookback": 6, "atr_window": 3}
    ),
    3: '{"max_position_fraction": 0.16, "stop_loss_pct": 0.004, "take_profit_pct": 0.007}',
    4: json.dumps(
        {"run_mode": "FEB", "daily_trend_window": 2, "confirm_bars": 3}, indent=2
    ),
    5: json.dumps({"max_open_positions": 2, "stop_loss_pct": 0.006, "slippage_pct": 0}),
    6: json.dumps(
        {"run_mode": "jan", "initial_capital": 1800.5, "Z_THRESHOLD": 9, "note": "ü"}
    ),
    7: json.dumps(
        {"skip_first_minutes": 20, "skip_last_minutes": 30, "volume_min_factor": 1}
    ),
    8: json.dumps({"risk_per_trade": 2e-4, "z_threshold": None, "run_mode": ["JAN"]}),
    9: json.dumps({"run_mode": "OCT_DEC", "max_open_positions": 0}),
    100: None,
    101: '{"z_threshold": 0.',
    102: "{} trailing",
    103: "[]",
    104: '{"z_threshold": "1.5"}',
    105: '{"atr_window": 2.5}',
    106: '{"confirm_bars": true}',
    107: '{"intraday_lookback": 0}',
    108: '{"stop_loss_pct": -0.1}',
    109: '{"confirm_bars": 2147483648}',
    110: '{"slippage_pct": NaN}',
    111: '{"initial_capital": 1e999}',
}


def generate_tables() -> dict[str, list]:
    """Generate deterministic rows for every input table."""
    rng = Random(7)
    universe_symbols = [*SYMBOLS, "NOFILES"]
    rows_by_table = {
        "minute_bars": [row | {"row_id": n} for n, row in enumerate(_lines(rng))],
        "bar_drops": list(_generate_drops(rng)),
        "ticks": _with_duplicates(rng, list(_generate_ticks(rng))),
        "trade_log": _with_duplicates(rng, list(_generate_trades(rng))),
        "run_snapshots": _with_duplicates(rng, list(_generate_snapshots(rng))),
        "equity_curves": list(_generate_curves(rng)),
        "universe": list(
            zip(universe_symbols, rng.sample(range(-50, 500), len(universe_symbols)))
        ),
        "run_configs": list(CONFIGS.items()),
        "benchmark_prices": _with_duplicates(rng, list(_generate_benchmark(rng))),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_dip_sessions(
    dip_idx_by_symbol: dict[str, int], period: Period, volume: float = 100.0
) -> list[dict]:
    """Build flat 40-bar sessions with one dip each. Prices start at $100 and rise by $1 per day."""
    rows = [
        {
            "symbol": symbol,
            "file_name": f"{day:%Y%m%d}.csv",
            "bar_date": f"{day:%Y%m%d}",
        }
        | dict.fromkeys(OHLCV, 100.0 + day_idx - 0.5 * (bar_idx == dip_idx))
        | {"ms_of_day": (570 + bar_idx) * 60_000, "volume": volume}
        for symbol, dip_idx in dip_idx_by_symbol.items()
        for day_idx, day in enumerate(period.weekdays())
        for bar_idx in range(40)
    ]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def _maybe_corrupt(rng: Random, value: float, probability: float) -> float | None:
    return rng.choice(BAD_NUMBERS) if rng.random() < probability else value


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _timestamp_at(day: date, minutes: float) -> datetime:
    return datetime.combine(day, time()) + timedelta(minutes=minutes)


def _lines(rng: Random) -> Iterator[dict]:
    for symbol_idx, symbol in enumerate([*SYMBOLS, "s00", "S01 "]):
        price = (
            rng.choice([0.8, 12.0, 95.0, 410.0, 9_000.0])
            if symbol_idx != 5
            else 48_000.0
        )
        for day in [*DAYS, date(2024, 1, 27), date(2023, 12, 29)]:
            price *= 1 + rng.gauss(0.012, 0.01)
            if rng.random() < 0.02:
                continue
            for name in _generate_file_names(rng, day):
                yield from _generate_file_lines(
                    rng, {"symbol": symbol, "file_name": name}, day, price
                )
    yield from _generate_file_lines(
        rng, {"symbol": "S00", "file_name": "undated.csv"}, DAYS[0], 10.0
    )
    yield {"symbol": "S01", "file_name": f" {DAYS[-1]:%Y%m%d}.parquet", "close": 1.0}
    short_session = _generate_file_lines(
        rng, {"symbol": "S02", "file_name": "20240301.csv"}, date(2024, 3, 1), 9.0
    )
    yield from list(short_session)[:7]


def _generate_file_names(rng: Random, day: date) -> list[str]:
    date_str = f"{day:%Y%m%d}"
    names = [
        f"x_{date_str}.parquet",
        f"X_{date_str}.parquet",
        f"{date_str}.parq",
        f"9{date_str}9.csv",
    ]
    names += [
        f"{date_str}_é.csv",
        f"{date_str}.pkl",
        f"{date_str}.PARQUET",
        f"_{date_str}.csv.bak",
    ]
    if rng.random() < 0.02:
        return [f"{date_str}-{day + timedelta(1):%Y%m%d}.parquet"]
    return rng.sample(names, rng.choice([1] * 8 + [2, 3]))


def _generate_file_lines(
    rng: Random, file_key: dict, day: date, price: float
) -> Iterator[dict]:
    step_minutes = 5 if day == SELL_OFF else rng.choice([1, 5, 9, 9])
    minutes = [569.999, *range(570, 961, step_minutes)][
        : rng.choice([4, 30, 45, 45, 45, 52, 60])
    ]
    minutes += rng.sample([960, 960.001, 600, 600.5, 600 - 1440, 955, 955.5], 3)
    use_text_ts = rng.random() < 0.2
    has_volume = rng.random() > 0.04
    flat_indices = (
        range(0) if rng.random() > 0.15 else rng.choice([range(18), range(20, 38)])
    )
    for bar_idx, minute in enumerate(minutes):
        prev_price = price
        price = price if bar_idx in flat_indices else price * (1 + rng.gauss(0, 0.004))
        if rng.random() < 0.002:
            price *= 1.12
        if day == SELL_OFF and bar_idx == 22:
            price *= 0.96
        ohlcv_values = [
            prev_price,
            max(prev_price, price) * 1.001,
            min(prev_price, price) * 0.999,
            price,
        ]
        ohlcv_values.append(rng.choice([0, 100, 300, 90_000]) * (1 + bar_idx // 20))
        row = file_key | {
            name: _maybe_corrupt(rng, round(v, 2), 0.006)
            for name, v in zip(OHLCV, ohlcv_values)
        }
        ts = _timestamp_at(day, minute)
        if use_text_ts or rng.random() < 0.05:
            row["ts_text"] = ts.isoformat(rng.choice(" T"))
        if not use_text_ts:
            row |= {
                "bar_date": f"{ts:%Y%m%d}",
                "ms_of_day": round(minute % 1440 * 60_000),
            }
        if rng.random() < 0.02:
            bad_timestamps = ["n/a", f"{day} 10:00", f"{ts}Z", f"{ts}\n"]
            row |= rng.choice(
                [
                    {
                        "bar_date": rng.choice(
                            ["", "20240230", "2024-01-22", "2024012", None]
                        )
                    },
                    {"ms_of_day": rng.choice([None, -50_400_000, 122_400_000])},
                    {"ts_text": rng.choice(bad_timestamps)},
                ]
            )
        yield row if has_volume else row | {"volume": None}


def _generate_drops(rng: Random) -> Iterator[tuple]:
    base_header = ["date", "ms_of_day", *OHLCV]
    headers = [
        base_header,
        base_header[::-1],
        ["timestamp", *OHLCV],
        [*base_header[:-1], "Volume", "close"],
    ]
    headers += [
        ["timestamp", *base_header],
        ["date", "timestamp", "close"],
        list(OHLCV),
    ]
    edge_case_values = [
        "",
        " 1",
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1d",
        "1e2",
        "-.5",
        "7.",
        '"1"',
    ]
    for drop_id in range(150):
        day = rng.choice([*DAYS[4:10], HOLIDAY, date(2024, 1, 27), date(2025, 1, 2)])
        header = rng.choice(headers)
        lines = [",".join(header)]
        for minute in rng.choices([569, 570, 575, 600, 600.5, 601, 960, 961], k=6):
            row = {name: f"{rng.uniform(5, 500):.2f}" for name in header}
            row |= {"date": f"{day:%Y%m%d}", "ms_of_day": str(round(minute * 60_000))}
            row["timestamp"] = _timestamp_at(day, minute).isoformat(rng.choice(" T"))
            fields = [
                rng.choice(edge_case_values) if rng.random() < 0.06 else row[name]
                for name in header
            ]
            line = ",".join(fields)
            lines.append(rng.choice([line] * 12 + ["", line + ",", line[:9], lines[0]]))
        line_ending = rng.choice(["\n", "\r\n"])
        content = line_ending.join(lines) + rng.choice(["", line_ending])
        content = rng.choice([content] * 20 + [None, "", "<html>\n</html>"])
        symbol = rng.choice([*SYMBOLS[:6], "UNLISTED"])
        yield drop_id, f"{symbol}/a/fix.csv", _timestamp_at(
            DAYS[-1], rng.randrange(4)
        ), content
    long_file_lines = [
        f"{_timestamp_at(DAYS[8], 700 + n / 4)},5,5,5,5,5" for n in range(30)
    ]
    yield 999, "S07/long.csv", _timestamp_at(DAYS[-1], 0), "\n".join(
        [",".join(headers[2]), *long_file_lines]
    )


def _generate_ticks(rng: Random) -> Iterator[tuple]:
    minutes = [
        560,
        569.999,
        570,
        570,
        570.5,
        571,
        574.99,
        575,
        600,
        959.5,
        960,
        960.001,
        990,
    ]
    for tick_id in range(900):
        minute = rng.choice(minutes) if rng.random() < 0.6 else rng.uniform(565, 640)
        ts = _timestamp_at(rng.choice(DAYS[:2]), minute)
        delay = timedelta(seconds=rng.choice([0, 1, 30, 119, 120, 120.001, 7200, -900]))
        price = _maybe_corrupt(rng, round(rng.uniform(9, 11), 2), 0.1)
        quantity = rng.choice([None, 0, -1, 1, 100, 250, 300, 700])
        yield tick_id, rng.choice(
            ["S00", "S00", "S01", "s00"]
        ), ts, price, quantity, ts + delay
    yield 1000, "AFTERHOURS", _timestamp_at(DAYS[0], 1000), 5.0, 1, _timestamp_at(
        DAYS[0], 1000
    )


def _generate_trades(rng: Random) -> Iterator[tuple]:
    for trade_id in range(700):
        run_id = rng.choice([1, 1, 1, 2, 3, -4])
        symbol = rng.choice([*SYMBOLS, "NOFILES", ""] if run_id == 1 else SYMBOLS[:3])
        day = rng.choice([*DAYS, *DAYS[:2], *[date(2024, 3, n) for n in range(4, 10)]])
        entry_ts = _timestamp_at(
            day, rng.choice([560, 570, 570.5, 575, 600, 600, 700.25, 959.5, 995])
        )
        exit_ts = entry_ts + timedelta(
            minutes=rng.choice([-5, 0, 0.25, 1, 30, 45.5, 360, 1500])
        )
        price = round(rng.uniform(9, 11), 2)
        entry_price = rng.choice([price] * 30 + [0.0, nan, inf, -1.0])
        exit_price = _maybe_corrupt(
            rng, rng.choice([price, round(rng.uniform(9, 11), 2)]), 0.06
        )
        shares = rng.choice([0, -20, 1, 100, 250, 4000])
        z = _maybe_corrupt(rng, -rng.random(), 0.1)
        yield trade_id, run_id, symbol, entry_ts, exit_ts, entry_price, exit_price, shares, z
    entry_ts, exit_ts = _timestamp_at(DAYS[0], 600), _timestamp_at(DAYS[0], 960)
    yield from (
        (800 + n, 5, "S00", entry_ts, exit_ts, 10.0, 10.1, 3, -1.0) for n in range(7)
    )
    yield 900, 6, "S00", entry_ts, exit_ts, 10.0, None, 5, None


def _generate_snapshots(rng: Random) -> Iterator[tuple]:
    for run_id in range(1, 7):
        equity = 1e6
        for seq in range(rng.choice([20, 150])):
            minute = rng.choice(
                [0, 0.5, 569, 570, 960, 961, 1439, rng.uniform(560, 970)]
            )
            equity = rng.choice([equity, round(equity * (1 + rng.gauss(0, 0.002)), 2)])
            value = rng.choice([equity] * 10 + [None, nan, inf] + [0.0] * (run_id == 6))
            yield run_id, seq, _timestamp_at(
                date(2024, 3, rng.choice([7, 8, 11, 13])), minute
            ), value
    hour = timedelta(hours=1)
    edge_case_runs = {
        7: [5.0],
        8: [None, nan],
        9: [nan, 900_000.0, 950_000.0],
        10: [7.0, 7.0, 7.0],
        11: [0.0, 0.0, 4.0, -2.0],
        -12: [10.0, 12.0, -3.0, 5.0],
    }
    for run_id, values in edge_case_runs.items():
        yield from (
            (run_id, n, DST_START + 13 * n * hour, v) for n, v in enumerate(values)
        )


def _generate_curves(rng: Random) -> Iterator[tuple]:
    for run_id in range(1, 6):
        equity, ts = 1e6, datetime(2023, 12, 20, 16)
        for line_no in range(1, rng.choice([12, 90, 160])):
            equity = rng.choice(
                [equity] + [round(equity * (1 + rng.gauss(0, 0.01)), 2)] * 5
            )
            ts += timedelta(hours=rng.choice([0, 1, 24, 24, 72, -24]))
            value = rng.choice([equity] * 20 + [None, nan, inf] + [0.0] * (run_id == 5))
            yield run_id, 3 * line_no, rng.choice([ts] * 20 + [None]), value
    edge_case_runs = {
        6: [5.0],
        7: [None, nan],
        8: [3.0] * 30,
        9: [2.0**n for n in range(30)],
        10: [0.0, 0.0, 4.0, 5.0, 4.0, 0.0, 3.0],
        11: [nan, 10.0, 9.0, 9.0, 10.0, 8.0, 11.0, 7.0],
        12: [4.0, 0.0, 2.0, 1.0],
        13: [4.0, -2.0, -1.0, -3.0, 2.0, 1.0],
    }
    for run_id, values in edge_case_runs.items():
        start_ts = datetime(2024, 1, 22, 16)
        yield from (
            (run_id, n + 1, start_ts + timedelta(n), v) for n, v in enumerate(values)
        )


def _generate_benchmark(rng: Random) -> Iterator[tuple]:
    close = 400.0
    for day in Period(date(2023, 12, 27), date(2024, 4, 30)).weekdays():
        close *= 1 + rng.gauss(0, 0.01)
        for fetch_idx in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
            yield day, _maybe_corrupt(
                rng, round(close + fetch_idx, 2), 0.1
            ), _timestamp_at(day, 1200 + fetch_idx)
