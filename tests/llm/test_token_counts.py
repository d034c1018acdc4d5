"""Test that token totals maintained from signed deltas match a full recount."""

import random
from collections import Counter

import pytest

from ebbline.cli import main
from ebbline.llm import jobs
from ebbline.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from ebbline.sources import files
from tests.llm.support import (
    create_documents_df,
    reference_token_ids,
    edge_case_documents,
)
from tests.support import create_df

COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_tokens long, previous_tokens long"


def expected_token_counts(rows) -> dict:
    doc_counts, token_counts = Counter(), Counter()
    for *group, n_tokens in rows:
        doc_counts[tuple(group)] += 1
        token_counts[tuple(group)] += n_tokens or 0
    return {group: (doc_counts[group], token_counts[group]) for group in doc_counts}


def totals(rollup: TokenRollup) -> dict:
    return {row[:3]: row[3:] for row in rollup.totals().collect()}


def test_counts_all_edge_case_documents(spark, tmp_path, byte_tokenizer):
    rollup = TokenRollup(spark, str(tmp_path))
    rows = edge_case_documents()
    assert totals(rollup) == {}
    rollup.apply(
        insert_deltas(count_tokens(create_documents_df(spark, []), byte_tokenizer)),
        "nothing",
    )
    rollup.apply(
        insert_deltas(count_tokens(create_documents_df(spark, rows), byte_tokenizer)),
        "all",
    )
    token_counts = [
        len(reference_token_ids("byte_bpe_50k.json", row["text"])) for row in rows
    ]
    assert totals(rollup) == expected_token_counts(
        (row["source"], row["lang"], byte_tokenizer.version, count)
        for row, count in zip(rows, token_counts)
    )


def test_totals_match_recount_after_random_deltas_and_compaction(spark, tmp_path):
    rng, current_rows = random.Random(1), []
    for batch_id in (0, 2, "01", 1, 3):
        rng.shuffle(current_rows)
        deleted, to_update, current_rows = (
            current_rows[:8],
            current_rows[8:14],
            current_rows[14:],
        )
        updated = [(*row[:3], rng.randrange(99), row[3]) for row in to_update]
        choices = (["a", "b", None], ["en", None], ["v1", "v2"], [None, 0, 7, 2**40])
        inserted = [tuple(map(rng.choice, choices)) for _ in range(15)]
        current_rows += inserted + [row[:4] for row in updated]
        deltas = (
            insert_deltas(create_df(spark, inserted, COUNTS_SCHEMA))
            .union(delete_deltas(create_df(spark, deleted, COUNTS_SCHEMA)))
            .union(update_deltas(create_df(spark, updated, COUNTS_SCHEMA)))
        )
        rollup = TokenRollup(spark, str(tmp_path), compact_every=2)
        assert rollup.apply(deltas, batch_id)
        assert not rollup.apply(deltas, batch_id) and not rollup.apply(deltas, 0)
        assert totals(rollup) == expected_token_counts(current_rows)
    rollup.apply(
        delete_deltas(create_df(spark, current_rows, COUNTS_SCHEMA)), "everything"
    )
    assert totals(rollup) == {}


def test_batch_interrupted_before_commit_is_counted_once_on_retry(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    rollup = TokenRollup(spark, str(tmp_path))
    deltas = insert_deltas(create_df(spark, [("a", "en", "v1", 5)], COUNTS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", raise_interrupted)
        rollup.apply(deltas, "only")
    assert totals(rollup) == {}
    assert rollup.apply(deltas, "only")
    assert totals(rollup) == {("a", "en", "v1"): (1, 5)}


def test_add_token_totals_cli_is_idempotent(spark, odd_corpus, tmp_path):
    for data_dir in (odd_corpus, f"{odd_corpus}/"):
        main(
            ["add_token_totals", "--data", data_dir, "--out", str(tmp_path)],
            spark,
            [jobs],
        )
    actual = totals(TokenRollup(spark, str(tmp_path)))
    assert sum(n_documents for n_documents, _ in actual.values()) == len(
        edge_case_documents()
    )
