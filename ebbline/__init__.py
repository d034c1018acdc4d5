"""Intraday bar analytics and mean-reversion backtesting on Spark."""

from ebbline.session import build_session
from ebbline.settings import RUN_MODES, Period, Strategy

__all__ = ["RUN_MODES", "Period", "Strategy", "build_session"]
