"""Parse delivered CSV bar files by column name, using each file's own header.

Spark's CSV reader maps columns by position and applies one header to all files, so the files are
split with string expressions instead. Quoting is not supported and fields are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    to_date,
    when,
)

from ebbline.functions import clock
from ebbline.functions.numbers import finite_or_null
from ebbline.sources.tables import OHLCV

DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
QUARANTINE_SCHEMA = (
    "drop_id bigint, path string, received_at timestamp_ntz, line_no int, reason string, "
    "text string"
)
_KNOWN_COLUMNS = ("date", "ms_of_day", "timestamp", *OHLCV)


def parse_drops(drops: DataFrame) -> DataFrame:
    """Parse CSV drops into one row per non-empty data line and one per rejected file.

    ``reason`` is null for an accepted line. Otherwise it is ``no_content`` or ``no_time_columns``
    for a file, and ``field_count``, ``unreadable_time`` or ``off_hours`` for a line.
    """

    def has_column(name: str) -> Column:
        return col(f"at.{name}") >= 0

    def get_field(name: str) -> Column:
        return get("fields", col(f"at.{name}"))

    def parse_number(name: str, pattern: str, data_type: str) -> Column:
        return when(get_field(name).rlike(pattern), get_field(name).try_cast(data_type))

    indices = [
        (array_position("header", n) - 1).cast("int").alias(n) for n in _KNOWN_COLUMNS
    ]
    has_time_parts = has_column("date") & has_column("ms_of_day")
    file_error = when(
        col("content").isNull() | (col("content") == ""), "no_content"
    ).when(~has_time_parts & ~has_column("timestamp"), "no_time_columns")
    is_valid_file = col("file_problem").isNull()
    millis = parse_number("ms_of_day", INTEGER_PATTERN, "bigint")
    ts = when(
        has_time_parts, clock.at_millis(clock.parse_day(get_field("date")), millis)
    ).otherwise(clock.parse_iso_time(get_field("timestamp")))
    line_error = (
        when(size("fields") != col("width"), "field_count")
        .when(col("ts").isNull(), "unreadable_time")
        .when(~clock.in_market_hours("ts"), "off_hours")
    )
    return (
        drops.withColumn("lines", split("content", r"\r?\n"))
        .withColumn("header", split(col("lines")[0], ","))
        .withColumns({"at": struct(*indices), "width": size("header")})
        .withColumn("file_problem", file_error)
        .select(
            "*", posexplode_outer(when(is_valid_file, col("lines"))).alias("n", "text")
        )
        .filter(~is_valid_file | ((col("n") > 0) & (col("text") != "")))
        .withColumn("fields", split("text", ","))
        .withColumn("ts", ts)
        .select(
            "drop_id",
            "path",
            "received_at",
            "text",
            "ts",
            (col("n") + 1).alias("line_no"),
            substring_index("path", "/", 1).alias("symbol"),
            to_date("ts").alias("trade_date"),
            *[
                finite_or_null(parse_number(name, DECIMAL_PATTERN, "double")).alias(
                    name
                )
                for name in OHLCV
            ],
            coalesce("file_problem", line_error).alias("reason"),
        )
    )


def accepted_bars(parsed: DataFrame) -> DataFrame:
    """Return the valid bars from the output of :func:`parse_drops`."""
    return parsed.filter(col("reason").isNull()).select(
        "drop_id", "line_no", "symbol", "trade_date", "ts", *OHLCV, "received_at"
    )


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Return the rejected files and lines, each with its ``reason``."""
    return parsed.filter(col("reason").isNotNull()).select(
        "drop_id", "path", "received_at", "line_no", "reason", "text"
    )
