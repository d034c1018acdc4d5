"""Render tear sheets as self-contained HTML, one row per run. The date range bounds page size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_number,
    format_string,
    lit,
    map_from_arrays,
    map_from_entries,
    replace,
    rint,
    struct,
    try_element_at,
    when,
)

from ebbline.operators import charts
from ebbline.operators.tear_sheet import sheet_task_count

# Placeholders, in order: document title, heading, body content.
PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"/><title>%s</title><style>
body { font: 14px sans-serif; color: #333; max-width: 1020px; margin: 2em auto }
section { margin: 2em 0; break-inside: avoid }
table { border-collapse: collapse }
th, td { padding: 2px 8px; text-align: right; border-bottom: 1px solid #ddd }
</style></head><body><h1>%s</h1>
%s
</body></html>
"""
UNAVAILABLE = "unavailable"

_GROWTH = "Growth against the benchmark"
_DRAWDOWNS = "Drawdown periods"
# Plot titles are keyed by metric, table titles by tear sheet section.
_PLOT_TITLES = {
    "cumulative_return": "Cumulative return",
    "drawdown": "Drawdown",
    "rolling_return": "Rolling return",
    "rolling_volatility": "Rolling volatility",
    "rolling_sharpe": "Rolling Sharpe ratio",
    "rolling_beta": "Rolling beta",
}
_TABLE_TITLES = {
    "metrics": "Return and risk",
    "trailing_returns": "Trailing returns",
    "versus_benchmark": "Against the benchmark",
    "return_quantiles": "Return quantiles",
    "monthly_returns": "Monthly returns",
    "yearly_returns": "Yearly returns",
}
_DRAWDOWN_METRICS = ("rank", "depth", "days", "days_to_trough", "days_to_recovery")


def render_tear_sheets(sheet: DataFrame, relative_curve: DataFrame) -> DataFrame:
    """Render each run's HTML ``page``, with its date range, headline metrics and data point counts.

    Args:
        sheet: Materialized output of :func:`ebbline.operators.tear_sheet.build_sheet_tables`.
        relative_curve: Materialized output of :func:`ebbline.operators.risk.relative_curve`.
    """
    section = col("section")
    metric = col("metric")
    day = col("period_start")
    plot_data = sheet.filter(
        section.isin("daily", "rolling") & metric.isin(*_PLOT_TITLES)
    ).select(
        "run_id",
        _lookup_title(_PLOT_TITLES, metric),
        day.alias("day"),
        "strategy",
        "benchmark",
    )
    growth = relative_curve.select(
        "run_id", lit(_GROWTH), "trade_date", "strategy_growth", "benchmark_growth"
    )
    label = coalesce(day.cast("string"), replace(metric, lit("_"), lit(" ")))
    tables = (
        sheet.filter(section.isin(*_TABLE_TITLES))
        .groupBy("run_id", _lookup_title(_TABLE_TITLES, section))
        .agg(_table("", label, ("strategy", "benchmark")))
    )
    drawdowns = (
        sheet.filter((section == "drawdowns") & col("strategy").isNotNull())
        .groupBy("run_id", day)
        .pivot("metric", _DRAWDOWN_METRICS)
        .max("strategy")
        .groupBy("run_id", lit(_DRAWDOWNS))
        .agg(_table("start", day.cast("string"), _DRAWDOWN_METRICS))
    )
    num_tasks = sheet_task_count(sheet.filter((section == "daily") & (metric == "ret")))
    fragments = (
        charts.daily_charts(
            plot_data.union(growth).repartition(num_tasks, "run_id", "title")
        )
        .union(tables)
        .union(drawdowns)
        .groupBy("run_id")
        .agg(map_from_entries(collect_list(struct("title", "svg"))).alias("parts"))
    )

    def render_section(title: str) -> Column:
        content = coalesce(try_element_at("parts", lit(title)), lit(UNAVAILABLE))
        return format_string(f"<section><h2>{title}</h2>%s</section>", content)

    titles = (_GROWTH, *_PLOT_TITLES.values(), *_TABLE_TITLES.values(), _DRAWDOWNS)
    note = lit("<p>Returns and drawdowns are fractions: 0.0100 is one percent.</p>")
    dates = [col(name).cast("string") for name in ("start_date", "end_date")]
    heading = format_string("Run %d, %s to %s", "run_id", *dates)
    page = format_string(
        PAGE_TEMPLATE,
        heading,
        heading,
        concat_ws("\n", note, *map(render_section, titles)),
    )
    point_counts = relative_curve.groupBy("run_id").agg(
        count("*").alias("benchmark_points")
    )
    return (
        _headline_metrics(sheet)
        .join(point_counts, "run_id", "left")
        .fillna(0, "benchmark_points")
        .join(fragments, "run_id")
        .withColumn("page", page)
        .drop("parts")
    )


def _headline_metrics(sheet: DataFrame) -> DataFrame:
    def select_metric(section: str, metric: str, column: str = "strategy") -> Column:
        is_match = (col("section") == section) & (col("metric") == metric)
        return when(is_match & col("strategy").isNotNull(), col(column))

    strategy_date = select_metric("daily", "drawdown", "period_start")
    metric_names = ("total_return", "max_drawdown", "sharpe")
    return sheet.groupBy("run_id").agg(
        F.min(strategy_date).alias("start_date"),
        F.max(strategy_date).alias("end_date"),
        *[F.max(select_metric("metrics", name)).alias(name) for name in metric_names],
        count(select_metric("monthly_returns", "ret")).alias("months"),
        count(select_metric("drawdowns", "depth")).alias("drawdowns"),
    )


def _lookup_title(titles: Mapping[str, str], key: Column) -> Column:
    title_map = map_from_arrays(lit(list(titles)), lit(list(titles.values())))
    return title_map[key].alias("title")


def _table(label_header: str, label: Column, value_cols: Sequence[str]) -> Column:
    """Aggregate rows into an HTML table with one row of values per label, sorted by label."""

    def render_cell(name: str) -> Column:
        is_integer = col(name) == rint(name)
        text = when(is_integer, format_number(name, 0)).otherwise(
            format_number(name, 4)
        )
        return format_string("<td>%s</td>", coalesce(text, lit(UNAVAILABLE)))

    header = "".join(
        f"<th>{name.replace('_', ' ')}</th>" for name in (label_header, *value_cols)
    )
    row = format_string(
        "<tr><th>%s</th>%s</tr>", label, concat(*map(render_cell, value_cols))
    )
    return format_string(
        f"<table><tr>{header}</tr>%s</table>", charts.concat_ordered(row, label)
    )
