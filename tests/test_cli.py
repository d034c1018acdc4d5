"""Test running jobs from the command line."""

import shutil

import pytest
from ebbline.cli import get_jobs, main
from tests.support import assert_results_equal, definitions


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert get_jobs().keys() <= set(capsys.readouterr().out.split())


def test_start_and_end_options_filter_dates(spark, awkward, tmp_path):
    date_options = ["--start", "2024-02-02", "--end", "2024-02-04"]
    main(
        ["bar_zscores", "--data", awkward, "--save", f"{tmp_path}/z", *date_options],
        spark,
    )
    zscores = definitions(awkward).rows("bar_zscores")
    expected = [row for row in zscores if str(row["trade_date"]) == "2024-02-02"]
    assert_results_equal(spark.read.parquet(f"{tmp_path}/z"), expected)


def test_reads_universe_from_text_file(spark, awkward, tmp_path):
    shutil.copy(f"{awkward}/minute_bars.parquet", tmp_path)
    (tmp_path / "universe.txt").write_text("S03\r\n\nS01\nS03\n")
    main(["daily_bars", "--data", str(tmp_path), "--save", f"{tmp_path}/days"], spark)
    daily_bars = definitions(awkward).rows("daily_bars")
    expected = [row for row in daily_bars if row["symbol"] in ("S01", "S03")]
    assert_results_equal(spark.read.parquet(f"{tmp_path}/days"), expected)


def test_analyzes_single_equity_curve_file(spark, tmp_path):
    (tmp_path / "equity_curve.csv").write_text(
        "time,value\n2024-01-02,100\n2024-01-03,110\n"
    )
    options = ["--curve-file", f"{tmp_path}/equity_curve.csv", "--out", str(tmp_path)]
    main(["analysis_summary", "--data", str(tmp_path), *options], spark)
    summary_rows = spark.read.csv(
        f"{tmp_path}/performance_summary", header=True
    ).collect()
    assert {row.name: row.value for row in summary_rows} == {
        "Start Date": "2024-01-02 00:00:00",
        "End Date": "2024-01-03 00:00:00",
        "Total Return (%)": "10.0",
        "Max Drawdown (%)": "0.0",
        "Sharpe Ratio": None,
    }
