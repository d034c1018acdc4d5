"""Row-level expressions for the strategy's entry conditions, position sizing and PnL.

Parameters may be numbers or columns, so the same rules work for one scenario or a scenario table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, rint, when

from ebbline.functions.numbers import as_column
from ebbline.settings import INDICATOR_FLOOR, PRICE_FLOOR, TOLERANCE

Value = Column | str | float

# Slippage and commission in dollars per share, on each side of a trade.
SLIPPAGE_PER_SHARE = 0.01
COMMISSION_PER_SHARE = 0.001


def null_as_false(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return coalesce(condition, lit(False))


def is_dip(z_score: Value, threshold: Value) -> Column:
    """Check whether price is at least ``threshold`` standard deviations below its rolling mean."""
    return null_as_false(as_column(z_score) <= TOLERANCE - as_column(threshold))


def has_sufficient_volume(
    recent_volume: Value, median_volume: Value, factor: Value
) -> Column:
    """Check whether recent volume is at least ``factor`` times a positive median volume."""
    median_volume = as_column(median_volume)
    return null_as_false(
        (median_volume > 0)
        & (as_column(recent_volume) >= as_column(factor) * median_volume - TOLERANCE)
    )


def is_uptrend(close: Value, moving_average: Value) -> Column:
    """Check whether the daily close is above its moving average."""
    return null_as_false(as_column(close) - as_column(moving_average) > TOLERANCE)


def last_step(max_bars: Value, skip_last: Value) -> Column:
    """Return the last bar index eligible for a signal, reserving one extra bar for the fill."""
    return as_column(max_bars) - as_column(skip_last) - 2


def risk_per_share(price: Value, atr: Value, volatility: Value) -> Column:
    """Estimate the typical price move per bar, in dollars per share."""
    dollar_volatility = as_column(price) * as_column(volatility)
    return greatest(as_column(atr), dollar_volatility, lit(INDICATOR_FLOOR))


def position_size(
    equity: Value,
    price: Value,
    per_share_risk: Value,
    risk_fraction: Value,
    position_fraction: Value,
) -> Column:
    """Return the maximum share count allowed by both the risk budget and the position cap."""
    equity = as_column(equity)
    shares_by_risk = equity * as_column(risk_fraction) / as_column(per_share_risk)
    shares_by_cap = (
        equity
        * as_column(position_fraction)
        / greatest(as_column(price), lit(PRICE_FLOOR))
    )
    return greatest(floor(least(shares_by_risk, shares_by_cap)), lit(0))


def order_shares(planned_shares: Value, price: Value) -> Column:
    """Return the number of whole shares that the planned notional value can buy.

    The notional is a double. If it rounds just below the exact product, the order is one share
    short. Subtracting the exact remainder first stops the division from rounding it back up.
    """
    price = as_column(price)
    notional = as_column(planned_shares) * price
    return when(price > 0, rint((notional - notional % price) / price).cast("bigint"))


def gross_pnl(side: int = 1) -> Column:
    """Compute a trade's PnL before costs; ``side`` is 1 for long and -1 for short."""
    buy_price, sell_price = _buy_sell_legs(side)
    return (sell_price - buy_price) * col("shares")


def net_pnl(cost_rate: Value, side: int = 1) -> Column:
    """Compute a trade's PnL after deducting ``cost_rate`` of the notional on each side."""
    buy_price, sell_price = _buy_sell_legs(side)
    rate = as_column(cost_rate)
    return col("shares") * (sell_price * (1 - rate) - buy_price * (1 + rate))


def per_share_cost() -> Column:
    """Compute a trade's round-trip cost under the per-share cost model."""
    return col("shares") * (2 * (SLIPPAGE_PER_SHARE + COMMISSION_PER_SHARE))


def return_since_entry(price: Value) -> Column:
    """Compute the return from a trade's entry price to ``price``."""
    return (as_column(price) - col("entry_price")) / col("entry_price")


def _buy_sell_legs(side: int) -> tuple[Column, Column]:
    entry_price = col("entry_price")
    exit_price = col("exit_price")
    return (entry_price, exit_price) if side > 0 else (exit_price, entry_price)
