"""Tests comparing best-fit packing with a linear search, and sequences with source documents."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc

from ebbline.llm import jobs
from ebbline.llm.packing import best_fit_decreasing, pack_documents
from tests.llm.support import (
    checksum,
    create_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
)
from tests.support import assert_results_equal, collect_rows


def expected_pieces(length: int) -> list[tuple]:
    pieces = []
    for row in edge_case_documents():
        ids = [*reference_token_ids("byte_bpe_50k.json", row["text"]), 1]
        starts = range(0, len(ids), length)
        pieces += [
            (row["doc_id"], start, len(ids), ids[start : start + length])
            for start in starts
        ]
    return pieces


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 70))
def test_best_fit_decreasing_matches_linear_search(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )


def test_packs_each_token_once_regardless_of_partitioning(
    spark, configure, byte_tokenizer
):
    def collect_sequences(df):
        options = {"length": 100, "pad_id": 9, "pool_documents": 15}
        return collect_rows(pack_documents(df, byte_tokenizer, end_id=1, **options))

    df = create_documents_df(spark, edge_case_documents())
    sequences = collect_sequences(df)
    piece_counts = Counter()
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = sequence["ids"]
        num_tokens = sequence["n_tokens"]
        offsets = list(
            accumulate((piece["length"] for piece in sequence["pieces"]), initial=0)
        )
        assert offsets == [piece["offset"] for piece in sequence["pieces"]] + [
            num_tokens
        ]
        assert ids[4 * num_tokens :] == packed([9] * (100 - num_tokens))
        for piece, start, stop in zip(sequence["pieces"], offsets, offsets[1:]):
            piece_key = piece["doc_id"], piece["start"], piece["doc_tokens"]
            piece_counts[piece_key, ids[4 * start : 4 * stop]] += 1
    assert piece_counts == Counter(
        (piece[:3], packed(piece[3])) for piece in expected_pieces(100)
    )

    configure("spark.sql.shuffle.partitions", 1)
    assert_results_equal(collect_sequences(df.orderBy(desc("text"))), sequences)


def test_job_lists_every_piece(spark, odd_corpus):
    pieces = jobs.packed_pieces(spark, odd_corpus).collect()
    positions_by_sequence = defaultdict(list)
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (doc_id, start, len(ids), checksum(ids), doc_tokens)
        for doc_id, start, doc_tokens, ids in expected_pieces(2048)
    )
    for piece in pieces:
        positions_by_sequence[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    for positions in positions_by_sequence.values():
        assert (
            sorted(positions) == list(range(len(positions))) and len(positions) <= 2048
        )


def test_handles_empty_input(spark, byte_tokenizer):
    assert (
        pack_documents(
            create_documents_df(spark, []), byte_tokenizer, end_id=1
        ).collect()
        == []
    )


@pytest.mark.sample
def test_packing_efficiency_on_sample_data(spark, sample):
    fill_ratio = F.sum("length") / count_distinct("sequence_id") / 2048
    assert jobs.packed_pieces(spark, sample).agg(fill_ratio).first()[0] > 0.99
