"""File selection uses individual rows only to build the list of files."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import xxhash64

from ebbline.operators.joins import join_by_hash
from ebbline.session import BROADCAST_ROWS_SETTING, materialize
from ebbline.settings import FULL_YEAR
from ebbline.sources.day_files import choose_files
from tests.support import (
    assert_results_equal,
    definitions,
    create_df,
    get_physical_plan,
)


def test_universe_is_joined_per_file_not_per_row(spark):
    files = [
        ("A", "20240102.csv"),
        ("A", "20240102.parquet"),
        ("UNLISTED", "20240102.csv"),
    ]
    lines_df = materialize(
        create_df(spark, files * 3, "symbol string, file_name string")
    )
    universe_df = create_df(
        spark, [("A", 0), ("A", 1), (None, 2)], "symbol string, list_pos bigint"
    )
    selected_df = choose_files(lines_df, universe_df, FULL_YEAR)
    plan = get_physical_plan(selected_df)
    assert plan.index("Join") < plan.index("Generate")
    assert selected_df.collect() == [("A", date(2024, 1, 2), "20240102.parquet")]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_join_by_hash_handles_hash_collisions(spark, configure, broadcast_rows):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    df = create_df(spark, [("x", None), (None, "x")] * 2, "a string, b string")
    lookup_df = create_df(
        spark, [("x", None, 1), ("x", None, 2)], "a string, b string, value int"
    )
    assert df.select(xxhash64("a", "b")).distinct().count() == 1
    assert_results_equal(
        join_by_hash(df, lookup_df, ["a", "b"]), lookup_df.union(lookup_df)
    )
