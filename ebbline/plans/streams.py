"""Jobs that replay recorded data through the streaming jobs and return their final tables.

When restarted with the same ``out_dir``, each job resumes from its checkpoint and processes newly
appended rows. It rejects rows that were modified or that it would have to drop. For a live feed,
pass any streaming DataFrame to the classes in :mod:`ebbline.streaming` instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.session import output_dir
from ebbline.settings import DEFAULT_STRATEGY, Strategy
from ebbline.sources.bars import load_bars, load_universe
from ebbline.sources.tables import read_table
from ebbline.streaming.corrections import BarCorrections
from ebbline.streaming.drawdowns import DrawdownMonitor
from ebbline.streaming.paper_trading import PaperTrader
from ebbline.streaming.replay import replay
from ebbline.streaming.signals import DipSignals
from ebbline.streaming.tick_bars import TickBars

__all__ = [
    "stream_tick_bars",
    "stream_signals",
    "stream_paper_trades",
    "stream_bar_corrections",
    "stream_drawdown_monitor",
]

_log = logging.getLogger(__name__)


def stream_tick_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build five-minute bars from a trade feed containing duplicate and late ticks.

    The late tick count is logged, and is saved with every commit to the bar table.
    """
    out_dir = output_dir(spark, out_dir, "tick-stream")
    ticks = read_table(spark, data_dir, "ticks")
    job = TickBars(spark, out_dir)
    replay(
        ticks,
        f"{out_dir}/feed",
        ["received_at", "tick_id"],
        job.start,
        takes_late_rows=False,
    )
    if late_count := job.late_ticks():
        _log.warning("left out %d ticks that arrived too late", late_count)
    return job.bars()


def stream_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Update price-dip signals as raw bars, late rows and replacement files arrive."""
    out_dir = output_dir(spark, out_dir, "signal-stream")
    job = DipSignals(load_universe(spark, data_dir, universe), out_dir, strategy)
    replay(
        read_table(spark, data_dir, "minute_bars"),
        f"{out_dir}/feed",
        ["row_id"],
        job.start,
    )
    return job.signals()


def stream_paper_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Paper trade the look-ahead-free strategy on a bar feed and log its buy and sell orders."""
    out_dir = output_dir(spark, out_dir, "paper-trading")
    bars = load_bars(spark, data_dir, strategy.period, universe).drop(
        "ms_of_day", "row_id"
    )
    trader = PaperTrader(spark, out_dir, strategy)
    sort_columns = ["trade_date", "ts", "bar_idx"]
    feed = replay(
        bars, f"{out_dir}/feed", sort_columns, trader.start, takes_late_rows=False
    )
    if last_day := bars.select(F.max("trade_date")).first()[0]:
        trader.end_day(last_day)
        trader.start(feed).awaitTermination()
    return trader.orders()


def stream_bar_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert bars from CSV correction files as they arrive, quarantining invalid input."""
    out_dir = output_dir(spark, out_dir, "correction-stream")
    correction_files = read_table(spark, data_dir, "bar_drops")
    job = BarCorrections(spark, out_dir)
    replay(correction_files, f"{out_dir}/feed", ["received_at", "drop_id"], job.start)
    return job.bars()


def stream_drawdown_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each portfolio's equity, peak equity and drawdown from a snapshot feed."""
    out_dir = output_dir(spark, out_dir, "drawdown-stream")
    snapshots = read_table(spark, data_dir, "run_snapshots")
    job = DrawdownMonitor(spark, out_dir)
    replay(snapshots, f"{out_dir}/feed", ["seq", "run_id"], job.start)
    return job.runs()
