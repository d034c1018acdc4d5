"""Test that small daily files are decoded with low per-file overhead."""

from datetime import date

import pyarrow as pa
import pytest

from ebbline.sources import folder, formats


def test_parses_plain_numbers_without_regex(monkeypatch):
    monkeypatch.delattr(formats.compute, "match_substring_regex")
    columns = formats.decode_file("a.csv", b"open,close\n1.5,2e1\n-.5\n", "ms")
    assert columns["open"].to_pylist() == [1.5, -0.5]
    assert columns["close"].to_pylist() == [20.0, None]


# Synthetic examples of invalid numeric values.
@pytest.mark.parametrize(
    "text", ["nan", "inf", "-Infinity", "0x10", "1e", "1_0", "+-1", "1f", "."]
)
def test_invalid_numbers_parse_as_null(text):
    columns = formats.decode_file("a.csv", f"close\n1\n{text}\n".encode(), "ms")
    assert columns["close"].to_pylist() == [1.0, None]


def test_combines_small_files_into_one_batch(tmp_path):
    (tmp_path / "A").mkdir()
    file_entries = []
    for day in (2, 3, 4):
        (tmp_path / "A" / f"{day}.csv").write_text(f"close\n{day}\n9\n")
        file_entries.append(
            {"symbol": "A", "trade_date": date(2024, 1, day), "file_name": f"{day}.csv"}
        )
    (batch,) = folder._read_files(
        str(tmp_path), "ms", [pa.RecordBatch.from_pylist(file_entries)]
    )
    assert batch["close"].to_pylist() == [2, 9, 3, 9, 4, 9]
    assert batch["row_id"].to_pylist() == [0, 1] * 3
