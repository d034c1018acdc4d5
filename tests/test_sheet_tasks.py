"""Tear sheet partition counts scale with the number of days in the input."""

import math
import re
from datetime import date, timedelta

import pytest

from ebbline.operators import curves, pages, risk, tear_sheet
from tests.support import assert_results_equal, create_df, get_physical_plan

DAYS = [date(2024, 1, 1) + timedelta(n) for n in range(30)]


@pytest.fixture
def tables(spark):
    rows = [
        (run_id, day, 100.0 + n % (run_id + 2))
        for run_id in range(3)
        for n, day in enumerate(DAYS)
    ]
    equity_df = create_df(spark, rows, "run_id bigint, trade_date date, equity double")
    closes = [(day, 50.0 + day.day % 7) for day in DAYS]
    return curves.with_daily_return(equity_df), create_df(
        spark, closes, "trade_date date, close double"
    )


def test_partition_count_scales_with_days_without_changing_results(tables, monkeypatch):
    expected = tear_sheet.build_sheet_tables(*tables)
    monkeypatch.setattr(tear_sheet, "DAYS_PER_TASK", 8)
    sheet_df = tear_sheet.build_sheet_tables(*tables)
    assert_results_equal(sheet_df, expected)
    assert sheet_df.rdd.getNumPartitions() >= math.ceil(3 * len(DAYS) / 8)


def test_plot_rendering_uses_explicit_partition_count(spark, tables):
    schema = "run_id bigint, section string, period_start date, metric string, strategy double"
    rows = [(0, "daily", day, "ret", 0.0, 0.0) for day in DAYS]
    sheet_df = create_df(spark, rows, f"{schema}, benchmark double")
    plan = get_physical_plan(
        pages.render_tear_sheets(sheet_df, risk.relative_curve(*tables))
    )
    assert re.search(
        r"title#\d+, \d+\), REPARTITION_BY_NUM|SinglePartition, REPARTITION_BY", plan
    )
