"""Strategy parameters and preset date ranges for backtests."""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

TRADING_DAYS_PER_YEAR = 252
TRADING_MINUTES_PER_YEAR = TRADING_DAYS_PER_YEAR * 390

# Lower bound for rolling standard deviation, relative volatility and risk per share.
INDICATOR_FLOOR = 1e-4
# Lower bound for the price used as the divisor when converting the position cap to shares.
PRICE_FLOOR = 1e-6
# Indicators this close to a threshold count as equal, so summation order cannot flip a filter.
TOLERANCE = 1e-9
# Window size of the rolling volume average, in bars.
VOLUME_WINDOW = 15
# Maximum fraction of available cash that a single buy order may use.
MAX_CASH_SHARE = 0.75
# Low-cash thresholds as fractions of initial capital: (warning, early warning).
LOW_CASH_LEVELS = (0.01, 0.1)
# Maximum gross exposure as a multiple of equity.
MAX_GROSS_EXPOSURE = 2.2


@dataclass(frozen=True)
class Period:
    """An inclusive range of dates."""

    start: date
    end: date

    @classmethod
    def covering(cls, periods: Sequence[Period]) -> Period:
        """Return the shortest period that contains all the given periods."""
        return cls(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    def weekdays(self) -> list[date]:
        """Return all Monday-to-Friday dates in the period, including holidays."""
        days = (
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        )
        return [day for day in days if day.weekday() < 5]


# Preset date ranges, keyed by run mode.
RUN_MODES = {
    "JAN": Period(date(2024, 1, 2), date(2024, 1, 31)),
    "FEB": Period(date(2024, 2, 1), date(2024, 2, 29)),
    "JAN_FEB": Period(date(2024, 1, 2), date(2024, 2, 29)),
    "JAN_JUN": Period(date(2024, 1, 2), date(2024, 6, 28)),
    "JUL_SEP": Period(date(2024, 7, 1), date(2024, 9, 30)),
    "OCT_DEC": Period(date(2024, 10, 1), date(2024, 12, 31)),
    "FULL_YEAR": Period(date(2024, 1, 2), date(2024, 12, 31)),
}
FULL_YEAR = RUN_MODES["FULL_YEAR"]

INTEGER_PARAMETERS = (
    "daily_trend_window",
    "intraday_lookback",
    "atr_window",
    "confirm_bars",
    "skip_first_minutes",
    "skip_last_minutes",
    "max_open_positions",
)
REAL_PARAMETERS = (
    "z_threshold",
    "volume_min_factor",
    "risk_per_trade",
    "max_position_fraction",
    "stop_loss_pct",
    "take_profit_pct",
    "transaction_cost_pct",
    "slippage_pct",
    "initial_capital",
)
PARAMETERS = INTEGER_PARAMETERS + REAL_PARAMETERS
_NONZERO_PARAMETERS = (
    "daily_trend_window",
    "intraday_lookback",
    "atr_window",
    "initial_capital",
)
_MAX_INT32 = 2**31 - 1


def period_of(run_mode: object) -> Period:
    """Return the preset period for ``run_mode``, or the full year if there is no exact match."""
    return (
        RUN_MODES.get(run_mode, FULL_YEAR) if isinstance(run_mode, str) else FULL_YEAR
    )


@dataclass(frozen=True)
class Strategy:
    """Configuration for the dip-buying strategy. Invalid values raise ``ValueError``.

    Attributes:
        period: Date range of the input data, including the daily trend's warm-up.
        daily_trend_window: Window size of the daily close moving average, in weekdays.
        intraday_lookback: Window size of the z-score's mean and standard deviation, in bars.
        atr_window: Window size of the average true range, in bars.
        confirm_bars: Consecutive dip bars required for an entry; 0 disables confirmation.
        skip_first_minutes: Number of bars excluded from trading after the open.
        skip_last_minutes: Number of bars excluded from trading before the close.
        max_open_positions: Maximum concurrent positions; if ``None``, cash is the only limit.
        z_threshold: A bar is a dip when its z-score is at or below ``-z_threshold``.
        volume_min_factor: Minimum recent volume, as a fraction of the day's median volume.
        risk_per_trade: Fraction of equity risked on a price move of one average bar range.
        max_position_fraction: Maximum position size, as a fraction of equity.
        stop_loss_pct: Loss that triggers an exit, as a fraction of the entry price.
        take_profit_pct: Gain that triggers an exit, as a fraction of the entry price.
        transaction_cost_pct: Fee per side, as a fraction of notional value.
        slippage_pct: Slippage per side, as a fraction of notional value.
        initial_capital: Starting cash balance.
    """

    period: Period = FULL_YEAR
    daily_trend_window: int = 5
    intraday_lookback: int = 15
    atr_window: int = 14
    confirm_bars: int = 0
    skip_first_minutes: int = 3
    skip_last_minutes: int = 5
    max_open_positions: int | None = None
    z_threshold: float = 0.65
    volume_min_factor: float = 0.35
    risk_per_trade: float = 0.035
    max_position_fraction: float = 0.05
    stop_loss_pct: float = 0.022
    take_profit_pct: float = 0.10
    transaction_cost_pct: float = 0.0002
    slippage_pct: float = 0.0005
    initial_capital: float = 1_000_000.0

    def __post_init__(self) -> None:
        for name, value in self.parameters().items():
            if value is not None or name != "max_open_positions":
                _check_parameter(name, value)
        for name in REAL_PARAMETERS:
            object.__setattr__(self, name, float(getattr(self, name)))

    @classmethod
    def from_json(cls, text: str | None) -> Strategy:
        """Parse a JSON config, ignoring unknown keys and defaulting missing or null values."""
        try:
            config = json.loads(text or "", parse_constant=_reject_json_constant)
        except (ValueError, RecursionError) as error:
            raise ValueError(
                "the settings are not one complete JSON document"
            ) from error
        if not isinstance(config, dict):
            raise ValueError("the settings are not a JSON object")
        overrides = {
            name: config[name] for name in PARAMETERS if config.get(name) is not None
        }
        return cls(period_of(config.get("run_mode")), **overrides)

    @property
    def cost_rate(self) -> float:
        """Combined fee and slippage per side, as a fraction of notional value."""
        return self.transaction_cost_pct + self.slippage_pct

    def order_shares(self, equity: float, price: float, risk_per_share: float) -> int:
        """Return the order size. See :mod:`ebbline.functions.rules` for the Column equivalent."""
        shares_by_risk = equity * self.risk_per_trade / risk_per_share
        shares_by_cap = equity * self.max_position_fraction / max(price, PRICE_FLOOR)
        target_notional = max(int(min(shares_by_risk, shares_by_cap)), 0) * price
        return int(target_notional // price)

    def parameters(self) -> dict[str, float | None]:
        """Return the numeric parameters, keyed by name."""
        return {name: getattr(self, name) for name in PARAMETERS}

    def over(self, period: Period) -> Strategy:
        """Return a copy of this strategy with the given period."""
        return replace(self, period=period)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")


def _check_parameter(name: str, value: object) -> None:
    expects_int = name in INTEGER_PARAMETERS
    if isinstance(value, bool) or not isinstance(
        value, int if expects_int else (int, float)
    ):
        raise ValueError(
            f"{name} must be {'an integer' if expects_int else 'a number'}"
        )
    if not 0 <= value <= (_MAX_INT32 if expects_int else sys.float_info.max):
        raise ValueError(f"{name} is negative or too large")
    if value == 0 and name in _NONZERO_PARAMETERS:
        raise ValueError(f"{name} must be above 0")


DEFAULT_STRATEGY = Strategy()
