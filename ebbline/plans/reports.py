"""Jobs that run the backtest and export its results as human-readable reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, to_date

from ebbline.functions import clock
from ebbline.operators import charts, daily, equity, pages, trade_logs
from ebbline.operators.backtest import COUNTERS, Backtest
from ebbline.plans import equity_archive
from ebbline.plans.backtests import SUMMARY_COLUMNS, load_backtest
from ebbline.session import materialize, output_dir
from ebbline.settings import DEFAULT_STRATEGY, Strategy
from ebbline.sources import files
from ebbline.sources.exports import read_equity_export, save_csv

__all__ = [
    "backtest_equity_curve",
    "backtest_report",
    "backtest_trade_details",
    "backtest_page",
    "backtest_tear_sheet",
]


def backtest_equity_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Export the backtest's minute-level equity curve as CSV input for the analysis jobs."""
    output_path = _new_output_path(spark, out_dir, "equity_curve")
    curve = (
        load_backtest(spark, data_dir, strategy, universe).equity_curve().drop("run_id")
    )
    return save_csv(materialize(curve).orderBy("ts"), output_path)


def backtest_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Run the backtest and write the trade report and its supporting tables as CSV.

    The supporting tables are the trade details, summary, counters, P&L histogram, chart data and
    first 40 trades. Returns the eight-column trade report, read back from the written CSV.
    """
    report_dir = _new_output_path(spark, out_dir, "report")
    tables = report_tables(load_backtest(spark, data_dir, strategy, universe))
    for name, df in tables.items():
        tables[name] = save_csv(df.drop("run_id"), f"{report_dir}/{name}")
    return tables["trades"]


def backtest_trade_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Run the backtest and export its trades as CSV with exit price and position size.

    Also writes the eight-column trade report for the same run to the report directory.
    """
    report_dir = _new_output_path(spark, out_dir, "report")
    tables = trade_tables(load_backtest(spark, data_dir, strategy, universe))
    saved = {
        name: save_csv(_format_trade_listing(df), f"{report_dir}/{name}")
        for name, df in tables.items()
    }
    return saved["trade_details"]


def backtest_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Run the backtest and write ``report.html``, a printable page of its tables and charts.

    Returns the page's sections: at most 37, each bounded in size. Only the first 32 traded symbols
    are charted, and the page reports the total number of traded symbols.
    """
    output_path = _new_output_path(spark, out_dir, "report.html")
    backtest = load_backtest(spark, data_dir, strategy, universe)
    tables = report_tables(backtest)
    curve = materialize(equity.span_endpoints(equity.flat_spans(backtest.snapshots)))
    counter_order = array_position(lit(list(COUNTERS)), col("reason"))
    fragments = {
        "summary": charts.html_tables(tables["summary"], col("run_id")),
        "counters": charts.html_tables(tables["counters"], counter_order),
        "equity": charts.equity_charts(curve),
        "pnl_histogram": charts.histogram_charts(tables["pnl_histogram"]),
        "charts": charts.trade_charts(tables["charts"]),
        "first_trades": charts.html_tables(tables["first_trades"], col("place")),
    }
    sections = [
        df.withColumnRenamed("svg", "html").select(
            lit(position).alias("place"),
            lit(name).alias("section"),
            "symbol" if "symbol" in df.columns else lit(None).alias("symbol"),
            "html",
        )
        for position, (name, df) in enumerate(fragments.items(), start=1)
    ]
    page = materialize(reduce(DataFrame.union, sections))
    section_rows = page.orderBy("place", "symbol").collect()
    charted_symbol_count = sum(row.section == "charts" for row in section_rows)
    traded_symbol_count = backtest.trades.select("symbol").distinct().count()
    body = [
        f"<p>Charts show {charted_symbol_count} of {traded_symbol_count} traded symbols.</p>"
    ]
    body += [f"<section>{row.html}</section>" for row in section_rows]
    title = f"Backtest, {strategy.period.start} to {strategy.period.end}"
    files.write_text(
        spark, output_path, pages.PAGE_TEMPLATE % (title, title, "\n".join(body))
    )
    return page


def backtest_tear_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
    universe: DataFrame | None = None,
) -> DataFrame:
    """Run the backtest, export its curve, and write a summary and tear sheet from that export.

    The tear sheet excludes weekends because it annualizes by trading days.
    """
    out_dir = output_dir(spark, out_dir, "backtest")
    files.require_unused_paths(
        spark, f"{out_dir}/performance_summary", f"{out_dir}/tear_sheet"
    )
    backtest_equity_curve(spark, data_dir, out_dir, strategy, universe)
    curve = materialize(read_equity_export(spark, f"{out_dir}/equity_curve"))
    equity_archive.save_summaries(curve, out_dir)
    weekday_curve = curve.filter(clock.is_weekday(to_date("ts")))
    benchmark = equity_archive.load_benchmark(spark, data_dir)
    return equity_archive.save_tear_sheet(weekday_curve, benchmark, out_dir)


def trade_tables(backtest: Backtest) -> dict[str, DataFrame]:
    """Build one run's trade report and details, keyed by name, with ``trade_id`` and ``run_id``."""
    strategy = backtest.strategies[0]
    trades = backtest.trades
    trend = daily.with_trend(backtest.closes, strategy.daily_trend_window)
    return {
        "trades": materialize(trade_logs.trade_report(trades, trend, strategy)),
        "trade_details": trade_logs.trade_details(trades),
    }


def report_tables(backtest: Backtest) -> dict[str, DataFrame]:
    """Build the report tables for a single run, keyed by name."""
    trades = backtest.trades
    trade_dfs = trade_tables(backtest)
    first_trades = trade_logs.first_trades(trade_dfs["trades"])
    return {name: _format_trade_listing(df) for name, df in trade_dfs.items()} | {
        "summary": backtest.summary().select("run_id", *SUMMARY_COLUMNS),
        "counters": backtest.diagnostics().withColumn("run_id", lit(0)),
        "pnl_histogram": trade_logs.pnl_histogram(trades),
        "charts": trade_logs.chart_frames(
            trades, backtest.closes, trade_logs.MAX_CHARTED_SYMBOLS
        ),
        "first_trades": first_trades.select(
            "place", "run_id", *trade_logs.REPORT_LAYOUT
        ),
    }


def _format_trade_listing(trades: DataFrame) -> DataFrame:
    return trades.orderBy("trade_id").drop("trade_id", "run_id")


def _new_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    output_path = f"{output_dir(spark, out_dir, 'backtest')}/{name}"
    files.require_unused_paths(spark, output_path)
    return output_path
