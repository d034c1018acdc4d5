"""Charts as SVG text and tables as HTML, built with Spark expressions, one row per figure.

Points are snapped to pixels and downsampled before rendering, so the size of a figure is bounded
by the canvas size regardless of the number of input points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    format_number,
    format_string,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    replace,
    rint,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from ebbline.functions import clock
from ebbline.operators.joins import join_lookup

WIDTH, HEIGHT = 900, 300

# Placeholders: the title, the top, bottom, left and right axis labels, and the chart body.
_FRAME_TEMPLATE = (
    f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="-100 -30 {WIDTH + 120} {HEIGHT + 60}" '
    'font-family="sans-serif" font-size="12" fill="#333">'
    '<text y="-12" font-size="15">%s</text>'
    '<text x="-8" y="10" text-anchor="end">%s</text>'
    f'<text x="-8" y="{HEIGHT}" text-anchor="end">%s</text>'
    f'<text y="{HEIGHT + 20}">%s</text>'
    f'<text x="{WIDTH}" y="{HEIGHT + 20}" text-anchor="end">%s</text>'
    f'<path d="M0 0V{HEIGHT}H{WIDTH}" fill="none" stroke="#bbb"/>%s</svg>'
)
_LINE_TEMPLATE = '<polyline points="%s" fill="none" stroke="#2a6fb0" stroke-width="1.5" stroke-linecap="round"/>'
_BENCHMARK_LINE_TEMPLATE = (
    '<polyline points="%s" fill="none" stroke="#777" stroke-dasharray="5 3"/>'
)
_MARKER_TEMPLATES = {
    "entry": '<path d="M%d %dm0-5l5 9h-10z" fill="#1a7f4b"/>',
    "exit": '<path d="M%d %dm0 5l5-9h-10z" fill="#c2402f"/>',
}
_BAR_TEMPLATE = '<rect x="%d" y="%d" width="%d" height="%d" fill="#2a6fb0"/>'
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def price_charts(points: DataFrame, keys: Sequence[str], title: Column) -> DataFrame:
    """Render one ``svg`` per key from points with ``kind``, ``ts`` and ``price`` columns.

    ``entry`` and ``exit`` points are drawn as triangles, and all others form the line. Each pixel
    column keeps its first, lowest, highest and last point (M4 downsampling), which renders the same
    as the full series. The ``points`` count is weighted by the ``weight`` column, if present.
    """
    weight = col("weight") if "weight" in points.columns else lit(1)
    axis_ranges = points.groupBy(*keys).agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    chart_cols = axis_ranges.columns
    x = col("x")
    y = col("y")
    x_pixel = _scale_to_pixel(
        *(clock.epoch_micros(name) for name in ("ts", "start", "end")), WIDTH
    )
    y_pixel = HEIGHT - _scale_to_pixel(col("price"), col("low"), col("high"), HEIGHT)
    marker = coalesce(
        *[
            when(col("kind") == kind, format_string(fmt, x, y))
            for kind, fmt in _MARKER_TEMPLATES.items()
        ]
    )
    y_values = (
        min_by(y, struct("ts", y)),
        F.max(y),
        F.min(y),
        max_by(y, struct("ts", y)),
    )
    vertices = concat(*[format_string("%d,%d ", x, y_value) for y_value in y_values])
    line = concat_ordered(when(col("marker").isNull(), col("stroke")), x)
    svg_body = concat(
        format_string(_LINE_TEMPLATE, line), concat_ordered(col("marker"), x)
    )
    labels = [format_number(name, 2) for name in ("high", "low")]
    labels += [clock.format_time(name) for name in ("start", "end")]
    return (
        join_lookup(points, axis_ranges, keys)
        .withColumns({"x": x_pixel, "y": y_pixel})
        .groupBy(*chart_cols, x, marker.alias("marker"))
        .agg(vertices.alias("stroke"), F.sum(weight).alias("points"))
        .groupBy(*chart_cols)
        .agg(F.sum("points").alias("points"), svg_body.alias("drawing"))
        .select(*keys, "points", _render_svg(title, labels))
    )


def equity_charts(curves: DataFrame) -> DataFrame:
    """Render an ``svg`` of each run's ``equity`` over ``ts``."""
    points = curves.withColumns({"price": col("equity"), "kind": lit("")})
    return price_charts(points, ["run_id"], lit("Portfolio value ($)"))


def trade_charts(points: DataFrame) -> DataFrame:
    """Render an ``svg`` per run and symbol from :func:`ebbline.operators.trade_logs.chart_frames`."""
    title = concat("symbol", lit(": daily close, ▲ entries, ▼ exits"))
    return price_charts(points, ["run_id", "symbol"], title)


def daily_charts(daily_values: DataFrame) -> DataFrame:
    """Render daily ``strategy`` and ``benchmark`` series as an ``svg`` per ``run_id`` and ``title``.

    The benchmark is dashed. Charts with no values are omitted. Chart size is bounded by the number
    of calendar days.
    """

    def render_line(series: str, template: str) -> Column:
        def format_vertex(point: Column) -> Column:
            x_pixel = _scale_to_pixel(
                *map(unix_date, (point["day"], "start", "end")), WIDTH
            )
            y_pixel = HEIGHT - _scale_to_pixel(
                point[series], col("low"), col("high"), HEIGHT
            )
            return when(
                point[series].isNotNull(), format_string("%d,%d ", x_pixel, y_pixel)
            )

        vertices = array_compact(transform("points", format_vertex))
        # Repeat the first vertex so that a single-point series is still visible.
        return format_string(template, concat_ws("", F.slice(vertices, 1, 1), vertices))

    labels = [format_number(name, 4) for name in ("high", "low")]
    labels += [col(name).cast("string") for name in ("start", "end")]
    svg_body = concat(
        render_line("benchmark", _BENCHMARK_LINE_TEMPLATE),
        render_line("strategy", _LINE_TEMPLATE),
    )
    legend = [
        when(F.count(series) > 0, f"{series} {style}").otherwise(
            f"{series} unavailable"
        )
        for series, style in (("strategy", "solid"), ("benchmark", "dashed"))
    ]
    return (
        daily_values.dropna(how="all", subset=["strategy", "benchmark"])
        .groupBy("run_id", "title")
        .agg(
            F.min("day").alias("start"),
            F.max("day").alias("end"),
            F.min(least("strategy", "benchmark")).alias("low"),
            F.max(greatest("strategy", "benchmark")).alias("high"),
            sort_array(collect_list(struct("day", "strategy", "benchmark"))).alias(
                "points"
            ),
            concat_ws(", ", *legend).alias("legend"),
        )
        .withColumn("drawing", svg_body)
        .select("run_id", "title", _render_svg(col("legend"), labels))
    )


def histogram_charts(bins: DataFrame) -> DataFrame:
    """Render an ``svg`` per run from :func:`ebbline.operators.trade_logs.pnl_histogram`."""

    def render_bar(count: Column, index: Column) -> Column:
        bin_width = floor(WIDTH / F.size("counts"))
        height = ceil(HEIGHT * count / array_max("counts"))
        return format_string(
            _BAR_TEMPLATE, index * bin_width + 1, HEIGHT - height, bin_width - 2, height
        )

    labels = [
        array_max("counts"),
        lit(0),
        *[format_number(n, 2) for n in ("low", "high")],
    ]
    return (
        bins.groupBy("run_id")
        .agg(
            F.min("bin_low").alias("low"),
            F.max("bin_high").alias("high"),
            sort_array(collect_list(struct("bin", "trades")))["trades"].alias("counts"),
        )
        .withColumn("drawing", array_join(transform("counts", render_bar), ""))
        .select("run_id", _render_svg(lit("Trades by profit ($)"), labels))
    )


def html_tables(df: DataFrame, sort_key: Column) -> DataFrame:
    """Render an ``html`` table per run. Each run must have only a small number of rows."""

    def render_cell(name: str, dtype: str) -> Column:
        text = format_number(name, 4) if dtype == "double" else col(name).cast("string")
        return format_string("<td>%s</td>", _escape_xml(coalesce(text, lit(""))))

    columns = df.drop("run_id").dtypes
    header = "".join(f"<th>{name}</th>" for name, _ in columns)
    body = concat_ordered(
        format_string("<tr>%s</tr>", concat(*[render_cell(*c) for c in columns])),
        sort_key,
    )
    table = concat(lit(f"<table><tr>{header}</tr>"), body, lit("</table>"))
    return df.groupBy("run_id").agg(table.alias("html"))


def _scale_to_pixel(value: Column, low: Column, high: Column, size: int) -> Column:
    """Scale ``value`` from [low, high] to [0, size], using the midpoint if the bounds are equal."""
    return rint(coalesce(try_divide(value - low, high - low), lit(0.5)) * size).cast(
        "int"
    )


def concat_ordered(text: Column, sort_key: Column) -> Column:
    """Concatenate a group's non-null ``text`` values, ordered by ``sort_key``."""
    parts = sort_array(collect_list(struct(sort_key, text.alias("text"))))
    return array_join(parts["text"], "")


def _render_svg(title: Column, labels: Sequence[Column]) -> Column:
    return format_string(_FRAME_TEMPLATE, _escape_xml(title), *labels, "drawing").alias(
        "svg"
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in _XML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
