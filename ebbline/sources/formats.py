"""Decode a single vendor day file: Parquet or CSV, optionally compressed."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import lzma
import zipfile
import zlib
from contextlib import suppress
from itertools import zip_longest

import pyarrow as pa
from pyarrow import compute, parquet
from pyarrow import csv as arrow_csv

from ebbline.session import ship_modules_with_tasks
from ebbline.sources.csv_drops import DECIMAL_PATTERN
from ebbline.sources.tables import OHLCV

ship_modules_with_tasks(__name__)

# The columns that a day file may have, and their target types.
FILE_COLUMNS = {
    "date": pa.string(),
    "ms_of_day": pa.float64(),
    "timestamp": pa.string(),
    **dict.fromkeys(OHLCV, pa.float64()),
}
_PARQUET_MAGIC = b"PAR1"
_PICKLE_MAGIC = b"\x80"
_ARCHIVE_ERRORS = (
    EOFError,
    RuntimeError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def decode_file(file_name: str, content: bytes, epoch_unit: str) -> dict[str, pa.Array]:
    """Decode a file into arrays for ``reason``, ``text`` and the ``FILE_COLUMNS``.

    A short CSV line is padded with nulls. One with more fields than the header gets the reason
    ``overlong_line`` and its text. An unreadable file yields one row of nulls with the reason
    ``empty_file``, ``damaged_archive``, ``undecodable`` or ``pickle``. Pickle files are rejected
    because loading them can execute arbitrary code.
    """
    codecs = {
        "gz": gzip.decompress,
        "bz2": bz2.decompress,
        "xz": lzma.decompress,
        "zip": _unzip,
    }
    extension = file_name.rpartition(".")[2]
    if extension in codecs:
        if not content:
            return _unreadable_file_record("empty_file")
        try:
            content = codecs[extension](content)
        except (OSError, ValueError, *_ARCHIVE_ERRORS):
            return _unreadable_file_record("damaged_archive")

    file_format = "csv" if ".csv" in file_name else extension
    if file_format == "pkl" or content.startswith(_PICKLE_MAGIC):
        return _unreadable_file_record("pickle")
    try:
        if file_format in ("parquet", "parq") or content.startswith(_PARQUET_MAGIC):
            table = parquet.ParquetFile(pa.BufferReader(content)).read(
                use_threads=False
            )
            overlong_lines = pa.nulls(table.num_rows, pa.string())
        else:
            table, overlong_lines = _read_csv(content)
        columns = {
            name: _coerce_column(table, name, epoch_unit) for name in FILE_COLUMNS
        }
    except (pa.ArrowException, csv.Error, OSError, ValueError):
        return _unreadable_file_record("undecodable" if content else "empty_file")
    reason = overlong_lines
    if overlong_lines.null_count < len(overlong_lines):
        reason = compute.if_else(overlong_lines.is_valid(), "overlong_line", None)
    return {"reason": reason, "text": overlong_lines} | columns


def _unreadable_file_record(reason: str) -> dict[str, pa.Array]:
    dtypes = {"text": pa.string()} | FILE_COLUMNS
    return {"reason": pa.array([reason])} | {
        name: pa.nulls(1, dtypes[name]) for name in dtypes
    }


def _unzip(content: bytes) -> bytes:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (member,) = archive.namelist()
        return archive.read(member)


def _read_csv(content: bytes) -> tuple[pa.Table, pa.Array]:
    """Return the fields as strings, along with the text of each line that has extra fields."""
    if not content.strip():
        return pa.table({}), pa.nulls(0, pa.string())
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(FILE_COLUMNS, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(use_threads=False),
            arrow_csv.ParseOptions(newlines_in_values=True),
            convert_options,
        )
    except pa.ArrowInvalid:
        return _read_ragged_csv(content)
    return table, pa.nulls(table.num_rows, pa.string())


def _read_ragged_csv(content: bytes) -> tuple[pa.Table, pa.Array]:
    """Parse CSV with ragged lines, which Arrow's faster reader can only reject or skip."""
    header, *lines = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    num_columns = len(header)
    columns = zip_longest(header, *(line[:num_columns] for line in lines))
    arrays = [
        pa.array([field or None for field in fields], pa.string())
        for _, *fields in columns
    ]
    overlong_lines = [
        ",".join(line) if any(line[num_columns:]) else None for line in lines
    ]
    return pa.table(arrays, header), pa.array(overlong_lines, pa.string())


def _coerce_column(table: pa.Table, name: str, epoch_unit: str) -> pa.Array:
    """Cast a column to its declared type. Missing columns and unparseable numbers become null."""
    dtype = FILE_COLUMNS[name]
    if name not in table.column_names:
        return pa.nulls(table.num_rows, dtype)
    values = table.column(table.column_names.index(name)).combine_chunks()
    if name == "timestamp" and pa.types.is_integer(values.type):
        values = values.cast(pa.int64()).cast(pa.timestamp(epoch_unit))
    elif pa.types.is_timestamp(values.type):
        values = compute.local_timestamp(values)
    elif dtype == pa.float64() and values.type in (pa.string(), pa.large_string()):
        return _parse_numbers(values)
    return values if values.type == dtype else values.cast(dtype, safe=False)


def _parse_numbers(strings: pa.Array) -> pa.Array:
    """Parse decimal strings as doubles, returning null for invalid values.

    Regex validation runs only if a direct cast fails or produces non-finite values.
    """
    with suppress(pa.ArrowInvalid):
        numbers = strings.cast(pa.float64())
        if not compute.is_finite(numbers).false_count:
            return numbers
    strings = compute.utf8_trim_whitespace(strings)
    is_number = compute.match_substring_regex(strings, DECIMAL_PATTERN)
    return compute.if_else(is_number, strings, pa.scalar(None, strings.type)).cast(
        pa.float64()
    )
