"""Naive row-by-row reference implementation of the portfolio rules, used to verify the backtest."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, datetime, time
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from statistics import fmean, median

import pandas as pd

from ebbline import Strategy
from tests.support import definitions


@dataclass
class RunResult:
    """Trades, entry attempts, snapshots, daily results and counters from one backtest run."""

    trades: list[dict] = field(default_factory=list)
    attempts: list[dict] = field(default_factory=list)
    snapshots: list[dict] = field(default_factory=list)
    days: list[dict] = field(default_factory=list)
    counters: Counter = field(default_factory=Counter)

    def curve(self) -> pd.Series:
        """Return the equity curve, forward-filled at one-minute intervals."""
        history = pd.DataFrame(self.snapshots).sort_values(["ts", "seq"])
        by_minute = history.groupby(history["ts"].dt.floor("min"))["equity"].last()
        return by_minute.asfreq("min", method="ffill")

    def summary(self) -> dict:
        """Return the summary performance metrics."""
        curve = self.curve()
        pnl = [trade["pnl"] for trade in self.trades]
        returns = (curve / curve.shift() - 1).iloc[1:]
        ratio = curve.iloc[-1] / curve.iloc[0]
        duration = curve.index[-1].normalize() - curve.index[0].normalize()
        wins = [p for p in pnl if p > 0]
        losses = [p for p in pnl if p <= 0]
        return {
            "initial_capital": curve.iloc[0],
            "final_capital": curve.iloc[-1],
            "total_return": ratio - 1,
            "annualized_return": ratio ** (252 / max(duration.days, 1)) - 1,
            "max_drawdown": (curve / curve.cummax()).min() - 1,
            "sharpe": (
                returns.mean() / returns.std() * 98_280**0.5 if returns.any() else 0.0
            ),
            "trades": len(pnl),
            "win_rate": len(wins) / len(pnl) if pnl else None,
            "avg_win": fmean(wins) if wins else None,
            "avg_loss": fmean(losses) if losses else None,
        }


def _non_null_values(bars: list[dict], column: str = "close") -> list[float]:
    return [bar[column] for bar in bars if bar[column] is not None]


def _apply_gates(
    bars: list[dict], steps: range, uptrend: bool, strategy: Strategy
) -> list[dict]:
    median_volume = median(_non_null_values(bars, "volume") or [0])
    streak = 0
    rows = []
    for i, (bar, next_bar) in enumerate(zip(bars, bars[1:])):
        closes, z = _non_null_values(bars[: i + 1][-strategy.intraday_lookback :]), None
        if len(closes) == strategy.intraday_lookback:
            mean = fmean(closes)
            z = (bar["close"] - mean) / max(
                fmean((c - mean) ** 2 for c in closes) ** 0.5, 1e-4
            )
        streak = streak + 1 if z is not None and z <= 1e-9 - strategy.z_threshold else 0
        recent_volume = fmean(
            _non_null_values(bars[: i + 1][-15:], "volume") or [-math.inf]
        )
        checks = {
            "price_fail": (next_bar["open"] or 0) > 0,
            "z_fail": streak > 0,
            "vol_fail": median_volume > 0
            and recent_volume >= strategy.volume_min_factor * median_volume - 1e-9,
            "trend_fail": uptrend,
            "confirm_fail": streak >= strategy.confirm_bars,
        }
        reason = next((name for name, passed in checks.items() if not passed), "pass")
        if i in steps:
            fill = {"time": next_bar["ts"], "price": next_bar["open"]}
            rows.append(bar | fill | {"z": z, "reason": reason})
    return rows


def _order_size(
    bars: list[dict], price: float, equity: float, strategy: Strategy
) -> int:
    """Return the number of shares to order for a signal on the last bar."""
    true_ranges, volatility = [], 1e-4
    for prev_bar, bar in zip([bars[0], *bars], bars):
        prev_close = _non_null_values([prev_bar, bar])[:1]
        levels = (
            _non_null_values([bar], "high")
            + _non_null_values([bar], "low")
            + prev_close
        )
        true_ranges.append(
            {"range": max(levels) - min(levels) if len(levels) > 1 else None}
        )
        atr = fmean(
            _non_null_values(true_ranges[-strategy.atr_window :], "range") or [1e-4]
        )
        volatility = max(abs(atr / bar["close"]), 1e-4) if bar["close"] else volatility
    risk_shares = equity * strategy.risk_per_trade / max(atr, price * volatility, 1e-4)
    shares = max(
        0, math.floor(min(risk_shares, equity * strategy.max_position_fraction / price))
    )
    return math.floor(Fraction(shares * price) / Fraction(price))


class _Portfolio:
    def __init__(self, strategy: Strategy, compounding: bool) -> None:
        self.strategy = strategy
        self.compounding = compounding
        self.outcome = RunResult()
        self.cash = self.chained = strategy.initial_capital
        self.held: dict[str, dict] = {}
        self._snapshot("start", datetime.combine(strategy.period.start, time()), {})

    def trade_day(
        self, day: date, rows: list[dict], bars: dict[str, list[dict]]
    ) -> None:
        capital = self.strategy.initial_capital
        prior_trade_count = len(self.outcome.trades)
        traded_symbols = set()
        self.cash = opening_cash = self.cash if self.compounding else capital
        for _, group in groupby(rows, itemgetter("bar_idx")):
            step_rows = list(group)
            marks = {
                row["symbol"]: row["price"]
                for row in step_rows
                if row["reason"] != "price_fail"
            }
            equity = self.cash + self._exposure(marks) if self.compounding else capital
            for row in step_rows:
                if row["symbol"] in self.held and row["symbol"] in marks:
                    self._test_levels(row)
                elif row["reason"] == "pass" and row["symbol"] not in traded_symbols:
                    self._attempt(
                        row, bars[row["symbol"]][: row["bar_idx"] + 1], equity
                    )
                    traded_symbols |= self.held.keys()
                elif (
                    row["reason"] == "price_fail" or row["symbol"] not in traded_symbols
                ):
                    self.outcome.counters[row["reason"]] += 1
            self._snapshot("step", step_rows[0]["time"], marks)

        market_close = datetime.combine(day, time(16))
        for symbol in list(self.held):
            self._sell(symbol, None, market_close, bars[symbol][-1]["close"], "eod")
        self._snapshot("close", market_close, {})
        self.chained *= self.cash / opening_cash
        pnl = [trade["pnl"] for trade in self.outcome.trades[prior_trade_count:]]
        self.outcome.days.append(
            {
                "trade_date": day,
                "trades": len(pnl),
                "pnl": math.fsum(pnl),
                "pnl_net": self.cash - opening_cash,
                "day_return": self.cash / opening_cash - 1,
                "closing_cash": self.cash,
                "equity": self.chained,
            }
        )

    def _attempt(self, row: dict, bars: list[dict], equity: float) -> None:
        shares = _order_size(bars, row["price"], equity, self.strategy)
        cost = shares * row["price"] * (1 + self.strategy.cost_rate)
        rejections = {
            "limit_fail": len(self.held) == self.strategy.max_open_positions,
            "cash_fail": shares > 0 and cost > self.cash,
            "size_fail": shares == 0 or cost > 0.75 * self.cash,
        }
        outcome = next(
            (name for name, applies in rejections.items() if applies), "bought"
        )
        session_key = {"symbol": row["symbol"], "trade_date": row["trade_date"]}
        self.outcome.attempts.append(
            session_key
            | {"bar_idx": row["bar_idx"], "shares": shares, "cost": cost}
            | {"cash_before": self.cash, "outcome": outcome}
        )
        self.outcome.counters["entries" if outcome == "bought" else outcome] += 1
        if outcome == "bought":
            self.cash -= cost
            self.held[row["symbol"]] = (
                session_key
                | {"entry_idx": row["bar_idx"], "entry_time": row["time"]}
                | {"entry_price": row["price"], "z_score": row["z"], "shares": shares}
            )

    def _test_levels(self, row: dict) -> None:
        entry_price = self.held[row["symbol"]]["entry_price"]
        pnl_pct = (row["price"] - entry_price) / entry_price
        if not -self.strategy.stop_loss_pct < pnl_pct < self.strategy.take_profit_pct:
            reason = "stop" if pnl_pct < 0 else "target"
            self._sell(row["symbol"], row["bar_idx"], row["time"], row["price"], reason)

    def _sell(
        self, symbol: str, bar_idx: int | None, ts: datetime, price: float, reason: str
    ) -> None:
        trade = self.held.pop(symbol)
        pnl_per_share = price - trade["entry_price"]
        self.cash += trade["shares"] * price * (1 - self.strategy.cost_rate)
        self.outcome.counters[
            "eod_closes" if reason == "eod" else "intraday_exits"
        ] += 1
        self.outcome.trades.append(
            trade
            | {
                "exit_idx": bar_idx,
                "exit_time": ts,
                "exit_price": price,
                "exit_reason": reason,
            }
            | {
                "pnl": pnl_per_share * trade["shares"],
                "pnl_pct": pnl_per_share / trade["entry_price"],
            }
        )

    def _exposure(self, marks: dict[str, float]) -> float:
        return math.fsum(
            t["shares"] * marks.get(s, t["entry_price"]) for s, t in self.held.items()
        )

    def _snapshot(self, kind: str, ts: datetime, marks: dict[str, float]) -> None:
        exposure = self._exposure(marks)
        self.outcome.snapshots.append(
            {
                "seq": len(self.outcome.snapshots),
                "kind": kind,
                "ts": ts,
                "cash": self.cash,
            }
            | {"open_positions": len(self.held), "gross_exposure": exposure}
            | {"equity": self.cash + exposure}
            | {"capacity": max(0.0, 2.2 * self.cash + 1.2 * exposure)}
        )
