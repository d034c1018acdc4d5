"""Tests for reading a vendor directory tree, using synthetic files, some deliberately malformed."""

import bz2
import gzip
import lzma
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyarrow import parquet

from ebbline.cli import main

TEN_AM_MS = 36_000_000
HEADER = "date,ms_of_day,close\n"
SOURCE_FILES = {
    "A/20240102.parquet": {
        "date": [20240102] * 2,
        "ms_of_day": [TEN_AM_MS + 1, TEN_AM_MS],
        "close": [2, 1],
    },
    "A/20240102.csv": f"{HEADER}20240102,{TEN_AM_MS},99\n",
    "A/20240103.csv": "volume,close,timestamp\n5,n/a,2024-01-03T16:00:00\ncut\n",
    "A/20240104.parquet": "PAR1 but cut off",
    "A/20240104.csv": f"{HEADER}20240104,{TEN_AM_MS},99\n",
    "A/20240105.pkl": "never loaded",
    "A/20240108.parquet": "",
    "A/20240109.csv": "open,close\n1,2\n",
    "A/_20240110.dat": f"{HEADER}20240110,{TEN_AM_MS},3\n2024011,{TEN_AM_MS},4\n20240110,1,5\n",
    "A/20240111.dat": {"timestamp": [1_704_967_200_000], "close": [6.0]},
    "A/20240112 é (1).parq": {
        "timestamp": pa.array(
            [datetime(2024, 1, 12, 15, tzinfo=timezone.utc)],
            pa.timestamp("ns", "-05:00"),
        ),
        "close": ["7.5"],
    },
    "A/20240113.csv": f"{HEADER}20240113,{TEN_AM_MS},99\n",
    "A/20240115.csv": f"{HEADER[:-1]},volume\n20240115,{TEN_AM_MS},1,5\n20240115,{TEN_AM_MS + 1},2\n",
    "A/20240116.csv": f"{HEADER}20240116,{TEN_AM_MS},1\n20240116,{TEN_AM_MS + 1},2,3\n",
    "A/20240117.csv.gz": gzip.compress(f"{HEADER}20240117,{TEN_AM_MS},8\n".encode()),
    "A/20240118.csv.bz2": bz2.compress(f"{HEADER}20240118,{TEN_AM_MS},9\n".encode()),
    "A/20240119.csv.xz": lzma.compress(f"{HEADER}20240119,{TEN_AM_MS},9\n".encode())[
        :-20
    ],
    "A/20240122.csv.gz": b"",
    "a/20240102.csv": f"{HEADER}20240102,{TEN_AM_MS},99\n",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("data") / "day_files"
    for name, content in SOURCE_FILES.items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, dict):
            parquet.write_table(pa.table(content), source_dir / name)
        else:
            (source_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    return str(source_dir.parent)


def test_backtest_requires_only_source_directory_and_symbols(spark, root, tmp_path):
    options = ["--symbols", "A", "B", "--run-mode", "JAN", "--out", str(tmp_path)]
    main(["backtest_run", "--data", root, *options], spark)
    trend_rows = (
        spark.read.parquet(f"{tmp_path}/daily_trend")
        .dropna(subset="daily_close")
        .collect()
    )
    expected_closes = {2: 2, 10: 3, 11: 6, 12: 7.5, 15: 2, 16: 1, 17: 8, 18: 9}
    assert {
        row.trade_date.day: row.daily_close for row in trend_rows
    } == expected_closes
