"""Exact substring deduplication using fixed-block anchors.

Each document is split into anchors: non-overlapping blocks of half a window. Every window contains
a complete anchor, so a window can be a duplicate only if that anchor's words also occur elsewhere.

1. **Index and probe.** Index the anchors by rolling hash, and probe the index with the block at
   every word position in the corpus. Most anchors match only themselves and are pruned.
2. **Extend.** Extend each matched anchor to a full window, for every split of the added words
   between left and right. Windows are grouped by a 128-bit digest of their words rather than
   compared pairwise, so the cost is linear in the number of occurrences. This also eliminates the
   false positives from step 1.
3. **Merge and remove.** Merge duplicate windows into maximal spans and remove them.

Texts are shuffled once, into shards of bounded size that all three steps read. Between steps only
hashes are shuffled, packed into arrays and deduplicated within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from ebbline.llm.arrays import (
    Words,
    binary_array,
    lengths_to_offsets,
    offsets_to_item_indices,
)
from ebbline.llm.corpus import (
    repartition_by_group,
    hash_bucket,
    with_row_key,
    get_shuffle_partitions,
)
from ebbline.llm.packets import ShuffleRouter, unpack_field

# 32-bit record fields. A hash's top 32 bits determine its bucket and need not be shuffled.
_ORIGIN_FIELDS = ("shard", "position")
_WINDOW_KEY = ("low", "middle", "high")
_BLOCK_KEY = _WINDOW_KEY[:1]
_NO_RESULT_SENTINEL = 2**32 - 1
_RESULT_COLUMNS = ("text", "n_words", "n_removed", "spans")
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, spans array<struct<start:int,stop:int>>"
)
_MIN_SHARD_BYTES = 1 << 20
_DIGEST_CHUNK_SIZE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 35,
    carry: Sequence[str] = (),
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including those within a single document, and duplicates are
    detected on the original input. Each input row produces one output row regardless of id, so
    duplicate rows all have their text removed. A null text has no words and stays null; a text
    without duplicates is returned unchanged; texts of any length are searched in full. Empty input
    returns no rows.

    Args:
        documents: Input with ``doc_id`` and ``text``. Words are delimited by ASCII whitespace.
        window: Minimum length of a duplicate, in words.
        carry: Additional columns to pass through. All others are ignored.
        shard_bytes: Bytes of text a task processes at once; it needs about 30 times as much memory.

    Returns:
        ``doc_id``, the passthrough columns, the remaining ``text`` with its original whitespace,
        ``n_words``, ``n_removed``, and the removed ``spans`` as ``[start, stop)`` word indices.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    passthrough_cols = [
        "doc_id",
        *(name for name in carry if name not in ("doc_id", *_RESULT_COLUMNS)),
    ]
    documents = documents.select(*passthrough_cols, "text")
    router = ShuffleRouter.between(_shard_count(documents, shard_bytes))
    sharded_df = with_row_key(documents).select(
        hash_bucket(router.groups, "key").alias("group"),
        col("row").dropFields("text").alias("carried"),
        "row.text",
    )
    processor = _ShardProcessor(window, router)
    shards = repartition_by_group(sharded_df, "group", router.groups).groupBy("group")

    block_hashes_df = shards.applyInArrow(
        lambda texts: processor.index_and_probe(texts),
        router.schema(*_ORIGIN_FIELDS, *_BLOCK_KEY),
    )
    unique_anchors_df = _find_unique_key_positions(block_hashes_df, router, _BLOCK_KEY)
    window_hashes_df = shards.cogroup(unique_anchors_df.groupBy("group")).applyInArrow(
        lambda texts, unique_anchors: processor.extend(texts, unique_anchors),
        router.schema(*_ORIGIN_FIELDS, *_WINDOW_KEY),
    )
    unique_positions_df = unique_anchors_df.withColumn("extended", lit(False)).union(
        _find_unique_key_positions(window_hashes_df, router, _WINDOW_KEY).withColumn(
            "extended", lit(True)
        )
    )
    passthrough_ddl = sharded_df.select("carried").schema.toDDL()
    return (
        shards.cogroup(
            repartition_by_group(unique_positions_df, "group", router.groups).groupBy(
                "group"
            )
        )
        .applyInArrow(
            lambda texts, unique_positions: processor.cut(texts, unique_positions),
            f"{passthrough_ddl}, {_RESULT_SCHEMA}",
        )
        .select("carried.*", *_RESULT_COLUMNS)
    )


def _shard_count(documents: DataFrame, shard_bytes: int) -> int:
    """Return a shard count that bounds the shard size and divides evenly across tasks."""
    total_bytes = documents.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_tasks = min(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(total_bytes / _MIN_SHARD_BYTES),
    )
    return n_tasks * math.ceil(total_bytes / shard_bytes / n_tasks)


def _find_unique_key_positions(
    packets_df: DataFrame, router: ShuffleRouter, key: Sequence[str]
) -> DataFrame:
    """Route the ``position`` of each globally unique indexed key back to its source shard."""

    def probe_bucket(bucket: pa.Table) -> pa.Table:
        shard_ids, positions = (unpack_field(bucket, name) for name in _ORIGIN_FIELDS)
        key_buffer = pa.py_buffer(
            np.column_stack([unpack_field(bucket, name) for name in key])
        )
        keys = pa.Array.from_buffers(
            pa.binary(4 * len(key)), len(shard_ids), [None, key_buffer]
        )
        indexed_rows = np.flatnonzero(shard_ids != _NO_RESULT_SENTINEL)
        match_indices = (
            pc.index_in(keys, keys.take(indexed_rows))
            .fill_null(len(indexed_rows))
            .to_numpy()
        )
        unique_rows = indexed_rows[
            np.bincount(match_indices)[match_indices[indexed_rows]] == 1
        ]
        bucket_id = bucket["group"][0].as_py()
        return router.pack(
            bucket_id, shard_ids[unique_rows], {"position": positions[unique_rows]}
        )

    buckets = router.deliver(packets_df).groupBy("group")
    return router.deliver(buckets.applyInArrow(probe_bucket, router.schema("position")))


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard logic for the three steps. A position is a word index within the shard."""

    window: int
    routes: ShuffleRouter

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, texts: pa.Table) -> pa.Table:
        texts, words = _sort_shard(texts)
        starts = words.window_starts(self.block)
        is_anchor = self._anchor_of(words, starts) == starts
        hashes = _rolling_hashes(words, self.block)[starts, None]
        return self._packets(texts, hashes, starts, is_anchor)

    def extend(self, texts: pa.Table, unique_anchors: pa.Table) -> pa.Table:
        texts, words = _sort_shard(texts)
        starts = self._extensions(words, unique_anchors)
        digests = _hash_windows(words, starts, self.window)
        return self._packets(texts, digests, starts, np.ones(len(starts), bool))

    def cut(self, texts: pa.Table, unique_positions: pa.Table) -> pa.Table:
        texts, words = _sort_shard(texts)
        starts = self._extensions(
            words, unique_positions.filter(pc.invert(unique_positions["extended"]))
        )
        starts = starts[
            ~_build_position_mask(
                words, unique_positions.filter(unique_positions["extended"])
            )[starts]
        ]

        doc_indices = offsets_to_item_indices(words.bounds)[starts]
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window) | (np.diff(doc_indices) > 0)
        span_starts = starts[is_span_start]
        span_stops = starts[np.roll(is_span_start, -1)] + self.window
        doc_indices = doc_indices[is_span_start]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        relative_bounds = [
            (bound - words.bounds[doc_indices]).astype(np.int32)
            for bound in (span_starts, span_stops)
        ]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "stop"])
        deduplicated_texts = _remove_spans(words, doc_indices, span_starts, span_stops)
        return pa.table(
            {
                "carried": texts["carried"],
                "text": pc.if_else(texts["text"].is_null(), None, deduplicated_texts),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(
                    lengths_to_offsets(span_stops - span_starts)[span_offsets]
                ),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )

    def _anchor_of(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return the start of the first anchor at or after each position."""
        doc_starts = np.repeat(words.bounds[:-1], np.diff(words.bounds))[starts]
        return starts + (doc_starts - starts) % self.block

    def _extensions(self, words: Words, unique_anchors: pa.Table) -> np.ndarray:
        """Return the start positions of the candidate windows around matched anchors."""
        starts = words.window_starts(self.window)
        return starts[
            ~_build_position_mask(words, unique_anchors)[self._anchor_of(words, starts)]
        ]

    def _packets(
        self,
        texts: pa.Table,
        hashes: np.ndarray,
        positions: np.ndarray,
        needs_result: np.ndarray,
    ) -> pa.Table:
        """Route each distinct hash to the bucket determined by its top 32 bits.

        A hash is indexed if ``needs_result`` is set for its position; otherwise it only probes. A
        hash that repeats within the shard is a known duplicate and needs no result.
        """
        sort_order = np.argsort(hashes[:, -1])
        shard_id = texts["group"][0].as_py()
        hashes = hashes[sort_order]
        is_new = np.ones(len(sort_order), bool)
        is_new[1:] = (hashes[1:] != hashes[:-1]).any(axis=1)
        is_indexed = (np.roll(is_new, -1) & needs_result[sort_order])[is_new]

        *key_fields, top_bits = hashes[is_new].view("<u4").T
        origin_fields = (
            np.where(is_indexed, value, _NO_RESULT_SENTINEL)
            for value in (shard_id, positions[sort_order[is_new]])
        )
        fields = dict(
            zip((*_ORIGIN_FIELDS, *_WINDOW_KEY), (*origin_fields, *key_fields))
        )
        return self.routes.pack(
            shard_id, top_bits.astype(np.int64) * self.routes.groups >> 32, fields
        )


def _sort_shard(texts: pa.Table) -> tuple[pa.Table, Words]:
    """Sort a shard so word positions are consistent across steps, regardless of row order."""
    texts = texts.sort_by("text")
    return texts, Words(texts["text"].combine_chunks())


def _build_position_mask(words: Words, position_packets: pa.Table) -> np.ndarray:
    mask = np.zeros(len(words), bool)
    mask[unpack_field(position_packets, "position")] = True
    return mask


def _rolling_hashes(words: Words, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of the ``length`` words starting at each position.

    Only each word's length and first and last eight bytes are hashed, which suffices for a prefilter.
    """
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=1)
    word_lengths = (words.ends - words.starts).astype(np.uint64)
    unused_bits = 64 - 8 * np.minimum(word_lengths, 8)
    word_hashes = _mix_hash_bits(
        (uint64_view[words.starts] << unused_bits) ^ word_lengths
    )
    word_hashes = _mix_hash_bits(
        word_hashes
        + (uint64_view[np.maximum(words.starts, words.ends - 8)] << unused_bits)
    )

    word_hashes *= np.cumprod(np.full(len(words), _BASE, np.uint64))
    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    block_sums = prefix_sums[length:] - prefix_sums[:-length]
    return block_sums * np.cumprod(
        np.full(len(block_sums), pow(_BASE, -1, 1 << 64), np.uint64)
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 32
    values *= np.uint64(_MIXER)
    values ^= values >> 29
    return values


def _hash_windows(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the 128-bit digest of each window's words as two 64-bit integers."""
    content, offsets = words.single_spaced()
    content, digests = content.tobytes(), bytearray()
    for chunk in np.array_split(starts, len(starts) // _DIGEST_CHUNK_SIZE + 1):
        byte_ranges = zip(offsets[chunk].tolist(), offsets[chunk + length].tolist())
        digests += b"".join(
            [xxhash.xxh3_128_digest(content[start:stop]) for start, stop in byte_ranges]
        )
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _remove_spans(
    words: Words, documents: np.ndarray, span_starts: np.ndarray, span_stops: np.ndarray
) -> pa.Array:
    """Remove each span and its trailing whitespace, or its leading whitespace if it ends the text."""
    at_start = span_starts == words.bounds[documents]
    at_end = span_stops == words.bounds[documents + 1]
    byte_starts = np.where(
        at_end & ~at_start, words.ends[span_starts - 1], words.starts[span_starts]
    )
    byte_stops = np.where(
        at_end, words.ends[span_stops - 1], words.starts.take(span_stops, mode="clip")
    )
    boundaries = np.concatenate(
        ([0], np.column_stack((byte_starts, byte_stops)).ravel(), [len(words.data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[words.text_bounds[1:] - 1] = False

    lengths = np.diff(words.text_bounds) - 1
    np.subtract.at(lengths, documents, byte_stops - byte_starts)
    return binary_array(words.data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )
