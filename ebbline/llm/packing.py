"""Pack documents into fixed-length training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length, into full sequences and one remainder.
Remainders are placed longest first, each into the open sequence with the tightest fit. Documents
are hash-partitioned into pools of bounded size, which are packed independently; a pool of a few
thousand documents has enough short pieces to keep padding negligible.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from ebbline.llm.arrays import binary_array, runs, iter_slices
from ebbline.llm.corpus import repartition_by_group, hash_bucket, with_row_key
from ebbline.llm.tokenizer import ID_TYPE, SharedTokenizer

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
    }
)
_BATCH_TOKENS = 1 << 20


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
    pool_documents: int = 8192,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the token ids into sequences.

    Every row is treated as a document, including duplicates and regardless of ``doc_id``. A null
    text is treated as empty and produces only ``end_id``. Texts are never truncated. Pieces of
    equal length are placed in ``doc_id`` order, so the result does not depend on input order or
    partitioning. Other columns are ignored, and empty input returns no rows.

    Args:
        length: Sequence length in tokens.
        pad_id: Token id used for padding.
        pool_documents: Number of documents packed together. A task buffers up to ``length`` token
            ids per document.

    Returns:
        One row per sequence: a unique ``sequence_id``; ``n_tokens``, excluding padding; its
        ``pieces``, each with ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and
        ``offset`` in the sequence; and the padded ``ids``.
    """
    if min(length, pool_documents) < 1:
        raise ValueError("sequences and pools cannot be empty")
    n_pools = max(1, math.ceil(documents.count() / pool_documents))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in runs(batches, "pool"):
            sequences = _pack_pieces(
                _tokenize_and_split(pool_batches, tokenizer, end_id, length), length
            )
            keyed_sequences = (
                (index * n_pools + pool_id, sequence)
                for index, sequence in enumerate(sequences)
            )
            while sequences_by_id := dict(
                islice(keyed_sequences, math.ceil(_BATCH_TOKENS / length))
            ):
                yield _to_batch(sequences_by_id, length, pad_id)

    keyed_df = with_row_key(documents.select("doc_id", "text"))
    keyed_df = keyed_df.select(
        hash_bucket(n_pools, "key").alias("pool"), "key.*", "row.text"
    )
    sorted_df = repartition_by_group(keyed_df, "pool", n_pools).sortWithinPartitions(
        "pool", "doc_id", "serial"
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its ``sequence_id``, its fields and its slice of ``ids``."""
    bytes_per_token = ID_TYPE.itemsize
    byte_start = (bytes_per_token * col("offset") + 1).cast("int")
    byte_length = (bytes_per_token * col("length")).cast("int")
    pieces_df = sequences.select("sequence_id", inline("pieces"), "ids")
    return pieces_df.withColumn("ids", substring("ids", byte_start, byte_length))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items to bins and return each bin's item indices in placement order."""
    bins, open_bins = [], CapacityTree(capacity)
    for item_index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        remaining_capacity, bin_index = open_bins.take_tightest(
            lengths[item_index]
        ) or (capacity, len(bins))
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item_index)
        if remaining_capacity > lengths[item_index]:
            open_bins.add(remaining_capacity - lengths[item_index], bin_index)
    return bins


class CapacityTree:
    """A segment tree of open bins, indexed by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so an operation takes
    log2(capacity) steps regardless of the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, remaining_capacity: int, bin_index: int) -> None:
        """Insert an open bin with the given remaining capacity."""
        self._bins.setdefault(remaining_capacity, []).append(bin_index)
        self._refresh(remaining_capacity)

    def take_tightest(self, required_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its remaining capacity and index, or None if none fits."""
        if self._most[1] < required_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required_capacity)
        remaining_capacity = node - self._leaves
        bin_index = self._bins[remaining_capacity].pop()
        self._refresh(remaining_capacity)
        return remaining_capacity, bin_index

    def _refresh(self, remaining_capacity: int) -> None:
        node = self._leaves + remaining_capacity
        max_capacity = remaining_capacity if self._bins[remaining_capacity] else 0
        while node and self._most[node] != max_capacity:
            self._most[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most[node ^ 1])


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    end_id: int,
    length: int,
) -> Iterator[_Piece]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            flat_ids, offsets = tokenizer.encode_batch(batch["text"][row_slice], end_id)
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            for doc_id, token_ids in zip(doc_ids, np.split(flat_ids, offsets[1:-1])):
                for start in range(0, len(token_ids), length):
                    yield _Piece(
                        doc_id,
                        start,
                        len(token_ids),
                        token_ids[start : start + length].copy(),
                    )


def _pack_pieces(pieces: Iterable[_Piece], length: int) -> Iterator[list[_Piece]]:
    """Yield full-length pieces immediately, then bin-pack the remainders."""
    remainders = []
    for piece in pieces:
        if len(piece.ids) == length:
            yield [piece]
        else:
            remainders.append(piece)
    for piece_indices in best_fit_decreasing(
        [len(piece.ids) for piece in remainders], length
    ):
        yield [remainders[index] for index in piece_indices]


def _to_batch(
    sequences_by_id: dict[int, list[_Piece]], length: int, pad_id: int
) -> pa.RecordBatch:
    token_ids = np.full((len(sequences_by_id), length), pad_id, ID_TYPE)
    token_counts = []
    piece_metadata = []
    for row, pieces in zip(token_ids, sequences_by_id.values()):
        offset, row_metadata = 0, []
        for piece in pieces:
            row[offset : offset + len(piece.ids)] = piece.ids
            row_metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        token_counts.append(offset)
        piece_metadata.append(row_metadata)
    packed_ids = binary_array(token_ids, np.arange(len(token_ids) + 1))
    return pa.record_batch(
        [list(sequences_by_id), token_counts, piece_metadata, packed_ids],
        schema=_SEQUENCE_SCHEMA,
    )
