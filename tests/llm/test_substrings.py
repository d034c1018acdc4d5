"""Removal of repeated passages against counting every window."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from ebbline.llm import jobs, packets, substrings
from ebbline.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_results_equal, get_physical_plan, collect_rows


def brute_force_dedup(rows: list[dict], window: int) -> list[dict]:
    texts = [split_words(row["text"]) for row in rows]
    windows = [list(zip(*(words[step:] for step in range(window)))) for words in texts]
    counts = Counter(one for own in windows for one in own)
    result = []
    for row, words, own in zip(rows, texts, windows):
        starts = [at for at, one in enumerate(own) if counts[one] > 1]
        removed = {at + step for at in starts for step in range(window)}
        kept = [word for at, word in enumerate(words) if at not in removed]
        sizes = {"n_words": len(words), "n_removed": len(removed)}
        result.append(
            {"doc_id": row["doc_id"], "kept": kept, "removed": sorted(removed)} | sizes
        )
    return result


def run_substring_dedup(spark, rows: list[dict], window: int, **options) -> list[dict]:
    return [
        {
            "doc_id": row["doc_id"],
            "kept": split_words(row["text"]),
            "removed": [
                at for span in row["spans"] for at in range(span["start"], span["stop"])
            ],
            "n_words": row["n_words"],
            "n_removed": row["n_removed"],
        }
        for row in collect_rows(
            remove_duplicate_substrings(
                create_documents_df(spark, rows), window, **options
            )
        )
    ]


def random_rows(seed: int) -> list[dict]:
    chance = random.Random(seed)
    words = ["a ", "A\n", "é\t ", "samehead-1-sametail ", "samehead-2-sametail "]
    texts = ["".join(chance.choices(words, k=chance.randrange(40))) for _ in range(40)]
    return [{"doc_id": at, "text": text} for at, text in enumerate([*texts, "once"])]


def test_passages_at_the_threshold_in_every_alignment(spark):
    rows = edge_case_documents()
    for lead in range(19):
        for length in (34, 35):
            passage = generate_text((lead, length), length)
            for side, before in enumerate((lead, 5)):
                mark = f"{lead}/{length}/{side}"
                text = " ".join(
                    [*(f"{mark}/{at}" for at in range(before)), passage, mark]
                )
                rows.append({"doc_id": len(rows) + 1000, "text": text})
    rows.append({"doc_id": 5000, "text": "ha " * 36})
    rows.append({"doc_id": 5001, "text": "ho " * 35})
    expected = brute_force_dedup(rows, 35)
    assert sum(row["n_removed"] == 35 for row in expected) == 2 * 19
    assert_results_equal(
        run_substring_dedup(spark, rows, 35, shard_bytes=20_000), expected
    )


@pytest.mark.parametrize("window", [1, 4, 5])
def test_dense_repeats_of_any_window(spark, window):
    rows = random_rows(window)
    assert_results_equal(
        run_substring_dedup(spark, rows, window, shard_bytes=1500),
        brute_force_dedup(rows, window),
    )


def test_relays_between_many_shards_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(packets, "MAX_DIRECT_GROUPS", 4)
    assert_results_equal(
        run_substring_dedup(spark, random_rows(8), 5, shard_bytes=400),
        brute_force_dedup(random_rows(8), 5),
    )


def test_false_hits_of_the_rolling_hash_change_nothing(spark, monkeypatch):
    def always_equal(words, length):
        return np.zeros(len(words), np.uint64)

    always_equal.__module__ = substrings.__name__
    monkeypatch.setattr(substrings, "_rolling_hashes", always_equal)
    assert_results_equal(
        run_substring_dedup(spark, random_rows(9), 6, shard_bytes=1500),
        brute_force_dedup(random_rows(9), 6),
    )


def test_what_stays_keeps_its_spacing_and_columns(spark):
    texts = {
        "a\n\nb x y z\tc  d\n": "a\n\nb c  d\n",
        "x y z e": "e",
        " f\nx\ny\nz\n": " f\n",
        "x y z": "",
        " g  h ": " g  h ",
        None: None,
    }
    table = create_documents_df(
        spark, [(at, text, "en") for at, text in enumerate(texts)]
    )
    result = collect_rows(
        remove_duplicate_substrings(table, 3, carry=["lang", "shard", "spans"]).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in result] == list(texts.values())
    assert {(row["lang"], row["shard"]) for row in result} == {("en", "extra")}


def test_texts_are_shuffled_once(spark):
    rows = [(at, f"{generate_text(at % 9, 99)} {at}") for at in range(12)]
    result = remove_duplicate_substrings(create_documents_df(spark, rows))
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("TableScan") == 1 and final_plan.count("ReusedExchange") == 3
    )


def test_tables_without_words(spark):
    assert run_substring_dedup(spark, [], 35) == []
    assert run_substring_dedup(spark, [{"doc_id": 1}], 35) == brute_force_dedup(
        [{"doc_id": 1, "text": None}], 35
    )


@pytest.mark.parametrize(
    "data", ["odd_corpus", pytest.param("sample", marks=pytest.mark.sample)]
)
def test_job_matches_its_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    connection = duckdb.connect()
    connection.register(
        "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    )
    expected = connection.sql(jobs.REPEATED_PASSAGES_SQL).to_arrow_table().to_pylist()
    assert_results_equal(jobs.repeated_passages(spark, data_dir), expected)
