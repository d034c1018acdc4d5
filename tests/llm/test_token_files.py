"""Round-trip tests for Elias-Fano sequences and token datasets."""

import io
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import jobs
from ebbline.llm.elias_fano import EliasFano
from ebbline.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.support import (
    checksum,
    create_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
    generate_text,
)


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([0, 3, 1000, 2**40, 2**64 - 1]))
def test_sorted_sequences_round_trip(data, max_value):
    values = sorted(data.draw(st.lists(st.integers(0, max_value), max_size=60)))
    stream = io.BytesIO(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes() + b"next"
    )
    assert EliasFano.read(stream).take(np.arange(len(values))).tolist() == values
    assert stream.read() == b"next"


def test_offsets_use_near_minimal_space_and_support_random_access():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 2000, 50_000)
    lengths[777] = 20_000_000
    offsets = np.cumsum(lengths)
    sequence = EliasFano.encode(offsets)
    indices = rng.permutation(len(offsets))
    assert np.array_equal(sequence.take(indices), offsets[indices])
    assert 8 * len(sequence.to_bytes()) / len(offsets) < np.log2(lengths.mean()) + 2.3


def test_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).take([2])


def test_job_round_trips_edge_case_documents_in_order(spark, odd_corpus, tmp_path):
    actual = (
        jobs.token_dataset(spark, odd_corpus, str(tmp_path)).orderBy("start").collect()
    )
    expected = [
        (row["doc_id"], [*reference_token_ids("word_bpe_49k.json", row["text"]), 2])
        for row in edge_case_documents()
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter((doc_id, len(ids), checksum(ids)) for doc_id, ids in expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    *starts, total_tokens = accumulate((row.n_tokens for row in actual), initial=0)
    assert [row.start for row in actual] == starts

    ids = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(tmp_path.glob("*.ids"))]
    )
    assert len(ids) == total_tokens
    assert all(
        checksum(ids[row.start :][: row.n_tokens]) == row.ids_crc32 for row in actual
    )


def test_small_shards_wide_ids_and_random_access(
    spark, configure, byte_tokenizer, tmp_path
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    texts = [generate_text(seed, 30) for seed in range(20)]
    output_dir = str(tmp_path / "with space")
    expected = [
        [*reference_token_ids("byte_bpe_50k.json", text), 70_000] for text in texts
    ]
    df = create_documents_df(spark, list(enumerate(texts))[::-1])
    manifest = write_token_files(
        df, output_dir, byte_tokenizer, 70_000, shard_documents=8
    )
    shards = manifest.orderBy("number").collect()
    assert [shard.n_documents for shard in shards] == [8, 8, 4]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.ids for row in actual] == [packed(ids) for ids in expected]
    assert actual[-1].start == sum(map(len, expected[:-1]))
    assert (
        TokenShard(f"file:{output_dir}/{shards[1].shard}")[3].tolist() == expected[11]
    )
    with pytest.raises(FileExistsError):
        write_token_files(df, output_dir, byte_tokenizer, 1)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_documents(spark, byte_tokenizer, tmp_path, rows):
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), byte_tokenizer, end_id=2
    )
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert list(map(tuple, actual)) == [(None, 0, 1, packed([2]))] * len(rows)
