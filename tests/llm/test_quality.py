"""Tests for quality metrics against a reference implementation, and for host classification."""

import random
from collections import Counter

import numpy as np
import pytest

from ebbline.llm import quality
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_results_equal, create_df, collect_rows


def expected_quality_metrics(row: dict) -> dict:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(2), [
        "a",
        "b",
        "é#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    numbers = [str(number) for number in range(100)]
    texts += [" ".join(words) for words in (numbers[:49], numbers[:50])]
    texts += [
        " ".join(numbers[:45] + numbers[:num_repeated]) for num_repeated in (15, 16)
    ]
    rows = edge_case_documents() + [
        {"doc_id": 1000 + i, "text": text} for i, text in enumerate(texts)
    ]
    quality_df = quality.evaluate_quality(create_documents_df(spark, rows))
    expected = [expected_quality_metrics(row) for row in rows]
    assert [row["base_failed"] for row in expected[-4:]] == [True, False, False, True]
    assert_results_equal(quality_df.select(*expected[0]), expected)
    assert quality_df.filter("base_failed AND kept").isEmpty()
    assert quality_df.filter("doc_id < 1000 AND NOT base_failed AND NOT kept").isEmpty()


def test_filters_documents_by_host_classification(spark):
    texts = {
        "good": generate_text(1, 60),
        "short": "too short",
        "noisy": generate_text(2, 60) + " ###" * 3,
    }
    texts["junk"] = generate_text(3, 60) + " ###" * 9
    hosts = {
        f"fine{n}": {"good": 38, "short": 1, "noisy": 1, "junk": 1} for n in range(20)
    }
    hosts["https://www.Spam.example/page"] = {"good": 5, "short": 50}
    hosts["spam.example"] = {"noisy": 45}
    hosts["mixed"] = {"good": 50, "noisy": 50}
    hosts["tiny"] = {"noisy": 1}
    hosts[None] = {"good": 1, "noisy": 1, "short": 90}
    rows = [
        {"doc_id": doc_id, "text": texts[category], "lang": category, "source": source}
        for source, category_counts in hosts.items()
        for category, count in category_counts.items()
        for doc_id in range(count)
    ]
    df = create_documents_df(spark, rows)
    verdicts = dict(quality.evaluate_quality(df).select("host", "verdict").collect())
    flagged_hosts = {
        host: verdict for host, verdict in verdicts.items() if verdict != "trusted"
    }
    assert flagged_hosts == {"spam.example": "blocked", "mixed": "suspect"}

    filtered_df = quality.drop_low_quality(df)
    assert filtered_df.columns == df.columns
    retained_counts = Counter(
        (str(row["source"])[:4], row["lang"]) for row in collect_rows(filtered_df)
    )
    assert retained_counts == {
        ("fine", "good"): 760,
        ("fine", "noisy"): 20,
        ("mixe", "good"): 50,
        ("tiny", "noisy"): 1,
        ("None", "good"): 1,
        ("None", "noisy"): 1,
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 200, 4000)
    failures = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    prior = quality.fit_prior(
        create_df(spark, zip(doc_counts, failures), "n_documents long, n_failed long")
    )
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(20, rel=0.15)


@pytest.mark.parametrize(
    "hosts", [[], [(9, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(4, 2)] * 3]
)
def test_prior_is_strong_without_measurable_host_variance(spark, hosts):
    prior = quality.fit_prior(
        create_df(spark, hosts, "n_documents long, n_failed long")
    )
    assert prior.strength == 1000


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(create_documents_df(spark, [])).collect() == []
    assert quality.drop_low_quality(create_documents_df(spark, [])).collect() == []
