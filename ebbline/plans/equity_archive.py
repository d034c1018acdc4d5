"""Jobs that analyze archived portfolio histories and exported equity curves from earlier runs.

Jobs on exported curves read the ``equity_curves`` table by default. If ``curve_file`` is given,
they load it as run 0 instead. It must be a CSV file, or a directory of CSV files, with the
timestamp in the first column and the equity in the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions import clock
from ebbline.operators import bootstrap, charts, curves, equity, pages, risk
from ebbline.operators.tear_sheet import build_sheet_tables
from ebbline.session import materialize, output_dir
from ebbline.sources import catalog, files
from ebbline.sources.exports import read_equity_export, save_csv, save_pages, save_table
from ebbline.sources.tables import read_table

__all__ = [
    "equity_minute_grid",
    "performance_summary",
    "sharpe_by_frequency",
    "drawdown_series",
    "equity_charts",
    "equity_returns",
    "analysis_summary",
    "daily_returns",
    "risk_metrics",
    "monthly_returns",
    "drawdown_periods",
    "rolling_performance",
    "benchmark_relative_curve",
    "benchmark_stats",
    "drawdown_budget_scale",
    "performance_intervals",
    "tear_sheet",
    "tear_sheet_pages",
]

# Maps metric columns to their display names in the summary file.
SUMMARY_NAMES = {
    "start_time": "Start Date",
    "end_time": "End Date",
    "total_return_pct": "Total Return (%)",
    "max_drawdown_pct": "Max Drawdown (%)",
    "sharpe": "Sharpe Ratio",
}


def equity_minute_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resample each run's history to a gap-filled one-minute curve, stored by run bucket."""
    table = catalog.curve_table(spark, output_dir(spark, out_dir, "equity-curves"))
    grid = equity.minute_grid(_load_flat_spans(spark, data_dir)).withColumn(
        "bucket", catalog.run_bucket()
    )
    table.replace(grid, range(catalog.RUN_BUCKETS))
    return table.read().drop("bucket")


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's total and annualized return, maximum drawdown and Sharpe ratio."""
    return equity.compute_performance(_load_flat_spans(spark, data_dir)).select(
        "run_id",
        "minutes",
        "total_return",
        "annualized_return",
        "max_drawdown",
        "sharpe",
    )


def sharpe_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's Sharpe ratio across three sampling frequencies."""
    return equity.sharpe_by_frequency(_load_flat_spans(spark, data_dir))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's running peak and drawdown for every minute."""
    return equity.minute_grid(_load_flat_spans(spark, data_dir))


def equity_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each run's minute-level equity curve as SVG."""
    return charts.equity_charts(
        materialize(equity.span_endpoints(_load_flat_spans(spark, data_dir)))
    )


def equity_returns(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Compute returns between consecutive rows of exported curves, dropping null returns."""
    returns = curves.with_line_returns(load_curves(spark, data_dir, curve_file))
    return returns.filter(col("ret").isNotNull()).select(
        "run_id", "line_no", "ts", "ret"
    )


def analysis_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    curve_file: str | None = None,
) -> DataFrame:
    """Summarize each exported equity curve and write the metrics as name-value rows."""
    out_dir = output_dir(spark, out_dir, "analysis")
    files.require_unused_paths(spark, f"{out_dir}/performance_summary")
    return save_summaries(load_curves(spark, data_dir, curve_file), out_dir)


def daily_returns(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Resample exported equity curves to one cleaned value and return per day."""
    return curves.daily_returns(load_curves(spark, data_dir, curve_file))


def risk_metrics(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Compute each run's volatility, Sharpe, Sortino and drawdown from its daily returns."""
    return risk.risk_metrics(daily_returns(spark, data_dir, curve_file))


def monthly_returns(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Compute each run's monthly returns and its fraction of profitable months."""
    returns = curves.period_returns(daily_returns(spark, data_dir, curve_file), "month")
    return returns.withColumnRenamed("period_start", "month_start")


def drawdown_periods(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """List every drawdown of each run with its start, trough, recovery, depth and duration."""
    return risk.drawdown_periods(daily_returns(spark, data_dir, curve_file))


def rolling_performance(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Compute each run's return, volatility and Sharpe ratio over a rolling 21-day window."""
    return risk.rolling_performance(daily_returns(spark, data_dir, curve_file))


def benchmark_relative_curve(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Align each run's daily returns and growth with the market benchmark."""
    returns = daily_returns(spark, data_dir, curve_file)
    return risk.relative_curve(returns, load_benchmark(spark, data_dir))


def benchmark_stats(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Measure each run's excess return, correlation, beta and alpha against the benchmark."""
    return risk.benchmark_statistics(
        benchmark_relative_curve(spark, data_dir, curve_file)
    )


def drawdown_budget_scale(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Find the position scaling factor that gives each run a maximum drawdown of exactly 2%."""
    return risk.drawdown_budget_scale(daily_returns(spark, data_dir, curve_file))


def performance_intervals(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Estimate 90% bootstrap confidence intervals for return, Sharpe ratio and drawdown."""
    return bootstrap.performance_intervals(daily_returns(spark, data_dir, curve_file))


def tear_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    curve_file: str | None = None,
) -> DataFrame:
    """Write every table of each run's performance tear sheet, set against the benchmark."""
    equity_curves = load_curves(spark, data_dir, curve_file)
    out_dir = output_dir(spark, out_dir, "analysis")
    files.require_unused_paths(spark, f"{out_dir}/tear_sheet")
    return save_tear_sheet(equity_curves, load_benchmark(spark, data_dir), out_dir)


def tear_sheet_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    curve_file: str | None = None,
) -> DataFrame:
    """Write each run's tear sheet as ``pages/<run_id>.html``, with tables and benchmark plots."""
    equity_curves = load_curves(spark, data_dir, curve_file)
    out_dir = output_dir(spark, out_dir, "analysis")
    return save_sheet_pages(equity_curves, load_benchmark(spark, data_dir), out_dir)


def save_summaries(lines: DataFrame, out_dir: str) -> DataFrame:
    """Summarize curves with the ``equity_curves`` schema and write the metrics as CSV."""
    summaries = materialize(curves.file_summaries(lines))
    formatted = summaries.withColumns(
        {c: clock.format_time(c) for c in ("start_time", "end_time")}
    )
    metric_cols = [
        col(column).cast("string").alias(label)
        for column, label in SUMMARY_NAMES.items()
    ]
    unpivoted = formatted.select("run_id", *metric_cols).unpivot(
        "run_id", None, "name", "value"
    )
    save_csv(unpivoted, f"{out_dir}/performance_summary")
    return summaries


def save_tear_sheet(lines: DataFrame, benchmark: DataFrame, out_dir: str) -> DataFrame:
    """Write tear sheets for curves with the ``equity_curves`` schema, partitioned by section."""
    sheet_tables = build_sheet_tables(curves.daily_returns(lines), benchmark)
    return save_table(sheet_tables, f"{out_dir}/tear_sheet", "section")


def save_sheet_pages(lines: DataFrame, benchmark: DataFrame, out_dir: str) -> DataFrame:
    """Write and return one HTML page per curve. ``lines`` has the ``equity_curves`` schema."""
    files.require_unused_paths(lines.sparkSession, f"{out_dir}/pages")
    returns = materialize(curves.daily_returns(lines))
    tables = build_sheet_tables(returns, benchmark), risk.relative_curve(
        returns, benchmark
    )
    rendered_pages = materialize(pages.render_tear_sheets(*map(materialize, tables)))
    save_pages(rendered_pages, f"{out_dir}/pages")
    return rendered_pages


def load_curves(
    spark: SparkSession, data_dir: str, curve_file: str | None = None
) -> DataFrame:
    """Load equity curves from ``curve_file`` if given, otherwise from ``equity_curves``."""
    if curve_file:
        return read_equity_export(spark, str(curve_file))
    return read_table(spark, data_dir, "equity_curves")


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark's daily closing prices."""
    return risk.benchmark_closes(read_table(spark, data_dir, "benchmark_prices"))


def _load_flat_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.flat_spans(read_table(spark, data_dir, "run_snapshots"))
