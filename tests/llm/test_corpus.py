"""Tests for row keys, Arrow batch helpers and file helpers."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_distinct, create_map, desc, lit

from ebbline.llm import blobs
from ebbline.llm.arrays import Words, binary_array, flatten, runs, slices_from_offsets
from ebbline.llm.corpus import hash_bucket, with_row_key
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edge_case_documents,
    split_words,
)
from tests.support import assert_results_equal, collect_rows


def test_row_keys_are_unique_and_independent_of_partitioning(spark):
    df = create_documents_df(spark, edge_case_documents())
    rows = collect_rows(with_row_key(df))
    assert len({str(row["key"]) for row in rows}) == len(rows)
    assert_results_equal([row["row"] for row in rows], df)
    assert_results_equal(with_row_key(df.orderBy(desc("text")).repartition(5)), rows)


def test_row_keys_distribute_duplicate_rows_evenly(spark):
    duplicates_df = spark.range(25_000).select(
        lit(1).alias("doc_id"), create_map().alias("extra")
    )
    bucket_sizes = (
        with_row_key(duplicates_df)
        .groupBy(hash_bucket(10, "key"))
        .agg(count_distinct("key"))
        .collect()
    )
    assert sum(size for _, size in bucket_sizes) == 25_000
    assert max(size for _, size in bucket_sizes) < 3_000


def test_words_are_split_on_ascii_whitespace():
    words = Words(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    actual = [
        word.decode()[:-1] for word in binary_array(*words.single_spaced()).to_pylist()
    ]
    assert actual == [word for text in EDGE_CASE_TEXTS for word in split_words(text)]
    assert np.diff(words.bounds).tolist() == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_flatten_round_trip():
    values = pa.array([b"abcd", None, b"", b"efghijkl"])[1:]
    assert binary_array(*flatten(values, "<u4")).to_pylist() == [b"", b"", b"efghijkl"]


def test_oversized_item_gets_separate_slice():
    parts = slices_from_offsets(np.array([0, 2, 4, 30, 30, 33]), most=5)
    assert [(part.start, part.stop) for part in parts] == [(0, 2), (2, 3), (3, 5)]


def test_runs_continue_across_batches():
    batches = [pa.record_batch({"pool": pools}) for pools in ([1, 1, 4], [4], [4, 9])]
    sizes = [(pool, sum(map(len, parts))) for pool, parts in runs(batches, "pool")]
    assert sizes == [(1, 2), (4, 3), (9, 1)]


def test_blob_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), blobs.create(
        f"file:{tmp_path}/shard"
    ) as file:
        file.write(b"ha")
        raise InterruptedError
    assert not list(tmp_path.glob("[!_]*"))
    for _ in range(2):
        with blobs.create(f"file:{tmp_path}/shard") as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!_]*")] == [b"whole"]
