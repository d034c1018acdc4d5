"""Test that charts are well-formed SVG, plot the expected points and are embedded in reports."""

from collections import Counter
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pytest

from ebbline import RUN_MODES
from ebbline.operators import charts
from ebbline.plans import equity_archive, reports, trade_archive
from ebbline.settings import DEFAULT_STRATEGY
from tests.awkward_data import SYMBOLS
from tests.support import assert_results_equal, definitions, create_df

POINT_SCHEMA = (
    "run_id bigint, symbol string, kind string, ts timestamp_ntz, price double"
)
START = datetime(2024, 1, 2)
JAN_FEB_STRATEGY = DEFAULT_STRATEGY.over(RUN_MODES["JAN_FEB"])


def parse_line_points(svg):
    pairs = ElementTree.fromstring(svg).find("{*}polyline").get("points").split()
    return [tuple(map(int, pair.split(","))) for pair in pairs]


def test_maps_points_to_pixels_and_escapes_titles(spark):
    points = [
        ("close", 0, 10.0),
        ("close", 2, 20.0),
        ("entry", 1, 15.0),
        ("exit", 2, 10.0),
    ]
    rows = [
        (1, "A<&>", kind, START + timedelta(day), price) for kind, day, price in points
    ]
    (chart,) = charts.trade_charts(create_df(spark, rows, POINT_SCHEMA)).collect()
    assert list(dict.fromkeys(parse_line_points(chart.svg))) == [(0, 300), (900, 0)]
    assert "M450 150m0-5" in chart.svg and "M900 300m0 5" in chart.svg
    assert ElementTree.fromstring(chart.svg).find("{*}text").text.startswith("A<&>")


def test_downsamples_long_series_to_chart_width_and_preserves_spikes(spark):
    spikes = {7_001: 9.0, 7_002: 1.0}
    rows = [
        (1, "A", "close", START + timedelta(0, n), spikes.get(n, 5.0))
        for n in range(30_000)
    ]
    (chart,) = charts.trade_charts(create_df(spark, rows, POINT_SCHEMA)).collect()
    points = parse_line_points(chart.svg)
    assert len(points) == 4 * (charts.WIDTH + 1) and {y for _, y in points} == {
        0,
        150,
        300,
    }
    assert [x for x, _ in points] == sorted(x for x, _ in points)


def test_equity_chart_point_counts_match_minute_grid(spark, awkward):
    definitions(awkward).rows("equity_minute_grid")
    chart_rows = [
        row.asDict() for row in equity_archive.equity_charts(spark, awkward).collect()
    ]
    assert all(parse_line_points(chart.pop("svg")) for chart in chart_rows)
    counts_sql = (
        "SELECT run_id, count(*) AS points FROM equity_minute_grid GROUP BY ALL"
    )
    assert_results_equal(chart_rows, definitions(awkward).query(counts_sql))


def test_charts_include_all_points_for_each_traded_symbol_with_closes(spark, awkward):
    chart_rows = trade_archive.trade_charts(spark, awkward).collect()
    assert all(parse_line_points(chart.svg) for chart in chart_rows)
    assert {chart.symbol for chart in chart_rows if chart.run_id == 1} == set(SYMBOLS)
    reference_points = definitions(awkward).rows("chart_frames")
    expected_counts = Counter(
        (point["run_id"], point["symbol"]) for point in reference_points
    )
    assert expected_counts.items() < {(chart[:2], chart.points) for chart in chart_rows}


def test_tear_sheet_pages_show_metrics_for_each_run(spark, awkward, tmp_path):
    def get_run_rows(name, run_id):
        return [
            row for row in definitions(awkward).rows(name) if row["run_id"] == run_id
        ]

    actual = equity_archive.tear_sheet_pages(spark, awkward, tmp_path)
    expected = []
    for metrics in definitions(awkward).rows("risk_metrics"):
        run_id = metrics["run_id"]
        days = [day["trade_date"] for day in get_run_rows("daily_returns", run_id)]
        n_months, n_drawdowns, n_points = (
            len(get_run_rows(name, run_id))
            for name in (
                "monthly_returns",
                "drawdown_periods",
                "benchmark_relative_curve",
            )
        )
        expected.append(
            {"run_id": run_id, "start_date": min(days), "end_date": max(days)}
            | {
                name: metrics[name]
                for name in ("total_return", "max_drawdown", "sharpe")
            }
            | {
                "months": n_months,
                "drawdowns": n_drawdowns,
                "benchmark_points": n_points,
            }
            | {"page": (tmp_path / "pages" / f"{run_id}.html").read_text()}
        )
        page = ElementTree.fromstring(expected[-1]["page"])
        sections = {section[0].text: section for section in page.iter("section")}
        assert page.find(".//h1").text == f"Run {run_id}, {min(days)} to {max(days)}"
        assert len(sections["Monthly returns"].findall(".//tr/td/..")) == n_months
        assert len(sections["Drawdown periods"].findall(".//tr/td/..")) == n_drawdowns
        assert (sections["Growth against the benchmark"].find("{*}svg") is None) == (
            n_points == 0
        )
        sharpe_text = {
            row[0].text: row[1].text for row in sections["Return and risk"].iter("tr")
        }["sharpe"]
        sharpe = None if sharpe_text == "unavailable" else float(sharpe_text)
        assert sharpe == pytest.approx(metrics["sharpe"], abs=5e-5)
    assert_results_equal(actual, expected)
