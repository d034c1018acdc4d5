"""Tests comparing SimHash groups and connected components with brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from ebbline.llm import components, jobs
from ebbline.llm.simhash import (
    SimHash,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from ebbline.operators.joins import MAX_ROWS_PER_KEY_CONF
from ebbline.session import BROADCAST_ROWS_SETTING
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    save,
    split_words,
)
from tests.support import assert_results_equal, create_df, collect_rows


def fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups |= dict.fromkeys(merged, merged)
    return groups


@pytest.fixture(scope="module")
def corpus() -> list[dict]:
    """Return edge-case documents and chained near-duplicates with expected fingerprints and groups."""
    words = generate_text("chain", 600).split()
    rows = edge_case_documents()
    for step in range(40):
        words[step * 13] = f"edit{step}"
        rows.append({"doc_id": 1040 - step, "text": " ".join(words)})
    rows.append({"doc_id": None, "text": "\n".join(words).upper()})
    fingerprints = [fingerprint(row["text"]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    groups = connected_components(range(len(rows)), edges)
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for a in groups
        for b in groups[a]
    )
    return [
        row
        | {
            "fingerprint": f"{fingerprints[i]:016x}",
            "component_id": min(
                {rows[j]["doc_id"] for j in groups[i]} - {None}, default=None
            ),
            "group": min(groups[i]),
        }
        for i, row in enumerate(rows)
    ]


def test_groups_match_all_pairs_comparison(spark, tmp_path, corpus):
    result_df = jobs.near_duplicate_groups(spark, save(spark, tmp_path, corpus))
    assert_results_equal(
        result_df, [{name: row[name] for name in result_df.columns} for row in corpus]
    )


def test_deduplication_keeps_one_row_per_group_without_broadcast(
    spark, configure, corpus
):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure(MAX_ROWS_PER_KEY_CONF, 2)
    df = create_documents_df(spark, corpus)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    canonical_ids = {row["group"]: row["component_id"] for row in corpus}
    assert Counter(row["doc_id"] for row in collect_rows(deduped_df)) == Counter(
        canonical_ids.values()
    )


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, distance):
    rng = random.Random(distance)
    variable_bits = [0, 5, 10, 15, 20, 25, 30, 35, 41, 63, 17]
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4)
        for _ in range(500)
    }
    fingerprints = sorted(value - (value >> 63 << 64) for value in variants)
    simhash = SimHash(
        max_distance=distance, shared_blocks=5 - distance, bucket_limit=32
    )
    pairs_df = find_near_duplicate_pairs(
        create_df(spark, zip(fingerprints), "fingerprint long"), simhash
    )
    expected = {
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(map(tuple, pairs_df.distinct().collect())) == expected


def test_connected_components_of_path_and_star_graphs_across_tasks_and_chunks(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(components, "_CHUNK_EDGES", 10)
    nodes = random.Random(5).sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:120]), *((nodes[120], leaf) for leaf in nodes[121:300])]
    edges += [*pairwise(sorted(nodes[300:])), *edges[:9]]
    components_df = components.connected_components(
        create_df(spark, [*edges, (777, 777)], "a long, b long")
    )
    assert dict(components_df.collect()) == {
        node: min(members)
        for node, members in connected_components(nodes, edges).items()
    }


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
