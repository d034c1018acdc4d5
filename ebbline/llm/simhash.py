"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Rows are first deduplicated by fingerprint. If fingerprints are split into ``b`` blocks, any two
within Hamming distance ``d`` match on at least ``b - d`` blocks. Joining on every combination of
that many blocks therefore finds all candidate pairs, which are then verified by Hamming distance.

A text that is null or has no words has fingerprint zero and is matched like any other. Every row
gets a result, including duplicates. ``component_id`` is null only if every ``doc_id`` in the
component is null. Texts are never truncated. Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
)

from ebbline.llm.arrays import to_bytes_list, map_slices
from ebbline.llm.components import connected_components
from ebbline.llm.corpus import with_row_key, exclude_keys
from ebbline.operators.joins import join_lookup
from ebbline.session import broadcast_if_within_limit, materialize

_ALL_BITS_MASK = -1
_VOTE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SimHash:
    """Parameters for computing and comparing SimHash fingerprints.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance at which two fingerprints match.
        seed: Seed for each shingle's XXH64 hash.
        shared_blocks: Blocks per join key. The default gives ten 38-bit keys, so unrelated
            documents rarely collide in corpora of up to 10^11 documents.
        bucket_limit: Buckets with more fingerprints than this are split on their remaining bits.
            Neither this nor ``shared_blocks`` affects the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shared_blocks: int = 3
    bucket_limit: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.shared_blocks) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles and keys cannot be empty, nor a distance negative"
            )
        if self.bucket_limit < 2 ** (self.max_distance + self.shared_blocks):
            raise ValueError("bucket_limit is too small to leave a bit for each block")

    def fingerprint(self, text_col: Column | str) -> Column:
        """Return the bitwise majority of each text's shingle hashes, after ASCII lowercasing."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            fingerprint_bytes = b"".join(map(self._majority, to_bytes_list(texts)))
            return pa.array(np.frombuffer(fingerprint_bytes, "<i8"))

        return map_slices(compute_fingerprints, text_col, "long")

    def _majority(self, text: bytes) -> bytes:
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bit_counts = np.zeros(64, np.uint32)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            hash_bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += hash_bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def group_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id) per row."""
    fingerprints_df = documents.select(
        col("doc_id").alias("key"), simhash.fingerprint("text").alias("fingerprint")
    )
    return _with_canonical_key(fingerprints_df, simhash).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row per component, with the smallest ``doc_id``, preserving all columns."""
    keyed_df = with_row_key(documents)
    fingerprints_df = keyed_df.select(
        "key", simhash.fingerprint("row.text").alias("fingerprint")
    )
    return exclude_keys(
        keyed_df, _with_canonical_key(fingerprints_df, simhash).filter("key != leader")
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return all matching (``fingerprint``, ``other``) pairs among distinct ``fingerprint`` values.

    A pair is emitted once per shared join key. Fingerprints in an oversized bucket can differ only
    in the free bits (those outside its key), so the bucket is split on those bits in the same way.
    This terminates quickly, because n free bits allow only 2^n distinct fingerprints.
    """
    pending_df = fingerprints_df.select(
        "fingerprint", lit(_ALL_BITS_MASK).cast("long").alias("free")
    )
    masks, join_keys, pair_dfs = {_ALL_BITS_MASK}, ["free", "blocks"], []
    while True:
        submasks_by_mask = {mask: _build_block_masks(mask, simhash) for mask in masks}
        map_args = [
            x
            for mask, submasks in submasks_by_mask.items()
            for x in (lit(mask), lit(np.array(submasks)))
        ]
        entries_df = pending_df.select(
            "fingerprint", explode(create_map(*map_args)[col("free")]).alias("free")
        ).withColumn("blocks", expr("fingerprint & ~free"))
        hot_keys_df = materialize(
            entries_df.groupBy(*join_keys)
            .count()
            .filter(col("count") > simhash.bucket_limit)
        )
        n_hot_keys = hot_keys_df.count()
        if n_hot_keys == 0:
            return reduce(
                DataFrame.union,
                pair_dfs,
                _find_verified_pairs(entries_df, join_keys, simhash),
            )
        hot_keys_df = broadcast_if_within_limit(hot_keys_df, n_hot_keys)
        pair_dfs.append(
            _find_verified_pairs(
                entries_df.join(hot_keys_df, join_keys, "left_anti"), join_keys, simhash
            )
        )
        pending_df = materialize(
            entries_df.join(hot_keys_df, join_keys, "left_semi").distinct()
        )
        masks = {mask for (mask,) in hot_keys_df.select("free").distinct().collect()}


def _build_block_masks(free_mask: int, simhash: SimHash) -> list[int]:
    """Split the free bits into blocks and return a mask per combination of ``max_distance`` blocks."""
    bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if free_mask >> bit & 1
    ]
    n_blocks = simhash.max_distance + simhash.shared_blocks
    block_masks = [sum(bits[block_index::n_blocks]) for block_index in range(n_blocks)]
    return [
        sum(combination)
        for combination in combinations(block_masks, simhash.max_distance)
    ]


def _find_verified_pairs(
    entries_df: DataFrame, join_keys: list[str], simhash: SimHash
) -> DataFrame:
    return (
        entries_df.join(
            entries_df.withColumnRenamed("fingerprint", "other").hint("merge"),
            join_keys,
        )
        .filter("fingerprint > other")
        .filter(bit_count(expr("fingerprint ^ other")) <= simhash.max_distance)
        .select("fingerprint", "other")
    )


def _with_canonical_key(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``leader``, the minimum key in the row's component."""
    fingerprints_df = materialize(fingerprints_df)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        )
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, simhash)
    )
    duplicates_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_keys_df = duplicates_df.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_keys_df = join_lookup(duplicates_df, min_keys_df, ["component"]).select(
        "fingerprint", "leader"
    )
    return join_lookup(
        fingerprints_df, canonical_keys_df, ["fingerprint"], "left"
    ).select("key", "fingerprint", coalesce("leader", "key").alias("leader"))
