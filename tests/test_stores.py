"""Tests for stored tables and the jobs that update them when bars are corrected."""

import shutil
from datetime import date, datetime

import duckdb
import pytest
from ebbline.plans import equity_archive, sql, strategies
from ebbline.sources import csv_drops, files, store
from ebbline.sources.exports import read_equity_export, save_csv
from ebbline.sources.tables import SCHEMAS
from tests.awkward_data import write_tables
from tests.support import assert_results_equal, definitions, create_df

SCHEMA = "name string, part int"


@pytest.fixture
def table(spark, tmp_path):
    stored_table = store.StoredTable(spark, str(tmp_path), SCHEMA, "part")
    stored_table.append(
        create_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA), {"step": 1}
    )
    return stored_table


def names(df):
    return sorted(row.name for row in df.collect())


def test_replace_can_empty_partition_and_preserves_reader_snapshots(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, [("x", 1)], SCHEMA), [1, 2])
    assert names(table.read()) == ["c", "x"]
    assert names(table.read([2])) == []
    assert names(snapshot_df) == ["a", "b", "c"]
    assert names(spark.read.parquet(*table.unused_folders())) == ["a", "b"]
    assert table.progress() == {"step": 1}


def test_repeated_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(store, "LOADS_PER_MERGE", 3)
    for name in "uvwxyz":
        table.append(create_df(spark, [(name, 1)], SCHEMA))
    assert names(table.read()) == list("abcuvwxyz")
    assert len(table.read([1]).inputFiles()) <= 3


def test_uncommitted_update_is_not_visible(spark, table, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(files, "write_json", fail_commit)
    with pytest.raises(InterruptedError):
        table.replace(create_df(spark, [("x", 1)], SCHEMA), [1], {"step": 2})
    assert names(table.read()) == ["a", "b", "c"]
    assert table.progress() == {"step": 1}


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/state.json", {"n": 1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{tmp_path}/state.json", {"n": 2})
    assert files.read_json(spark, f"{tmp_path}/state.json") == {"n": 1}


def test_csv_round_trip_is_lossless(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (text, timestamp, 0.1 + 0.2)
        for text in (" a ", 'q"', "x,y", "two\nlines", "\\", None)
    ]
    df = create_df(spark, rows, "text string, ts timestamp_ntz, number double")
    assert_results_equal(save_csv(df, f"{tmp_path}/out"), df, tolerance=0)


def test_read_equity_export_preserves_all_rows_in_file_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",0\n2024-01-03 16:00:00,7\n2024-01-02,5\nsoon,1")
    (tmp_path / "b.csv").write_text(",0\n2024-01-03T16:00:00,8\n2024-01-04,n/a")
    curve_df = read_equity_export(spark, str(tmp_path), run_id=4).orderBy("line_no")
    assert curve_df.collect() == [
        (4, 1, datetime(2024, 1, 3, 16), 7),
        (4, 2, datetime(2024, 1, 2), 5),
        (4, 3, None, 1),
        (4, 4, datetime(2024, 1, 3, 16), 8),
        (4, 5, datetime(2024, 1, 4), None),
    ]


def test_equity_csv_matches_archived_run_without_shadowing_archive(
    spark, awkward, tmp_path
):
    reference = definitions(awkward)
    csv_path = f"{tmp_path}/equity_curve.csv"
    query = "SELECT ts, equity FROM equity_curves WHERE run_id = 5 ORDER BY line_no"
    reference.connection.sql(f"COPY ({query}) TO '{csv_path}'")
    shutil.copy(f"{awkward}/equity_curves.parquet", tmp_path)
    expected = reference.rows("analysis_summary")
    assert_results_equal(equity_archive.analysis_summary(spark, tmp_path), expected)
    expected_from_csv = [row | {"run_id": 0} for row in expected if row["run_id"] == 5]
    assert_results_equal(
        equity_archive.analysis_summary(spark, tmp_path, curve_file=csv_path),
        expected_from_csv,
    )


def test_malformed_files_and_rows_are_quarantined_with_reason(spark):
    # Synthetic file drops, deliberately malformed.
    lines = ["timestamp,close", "2024-01-08 10:00:00,x", "", "1,2,3", "noon,1"]
    lines.append("2024-01-08 08:00:00,1")
    contents = [None, "", "open,close\n1,2", "\r\n".join(lines)]
    file_drops = [
        (n, "A/fix.csv", datetime(2024, 1, 9), text) for n, text in enumerate(contents)
    ]
    parsed_df = csv_drops.parse_drops(
        create_df(spark, file_drops, SCHEMAS["bar_drops"])
    )
    assert {
        (r.drop_id, r.line_no, r.reason)
        for r in csv_drops.quarantined_rows(parsed_df).collect()
    } == {
        (0, None, "no_content"),
        (1, None, "no_content"),
        (2, None, "no_time_columns"),
        (3, 4, "field_count"),
        (3, 5, "unreadable_time"),
        (3, 6, "off_hours"),
    }
    assert csv_drops.accepted_bars(parsed_df).select("line_no", "close").collect() == [
        (2, None)
    ]
