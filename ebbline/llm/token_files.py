"""Binary token ID files with Elias-Fano encoded document offsets.

A dataset is a directory of shards that store documents in ascending ``doc_id`` order::

    <shard>.ids     concatenated token IDs, little-endian, 16-bit if they fit, otherwise 32-bit
    <shard>.index   a header, then the offsets and doc IDs as two Elias-Fano sequences
    manifest/       Parquet, one row per shard; written last to mark the dataset as complete

Each offset takes about 2 + log2(mean document length) bits instead of 64, while still allowing
random access to any document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number

from ebbline.llm import blobs
from ebbline.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    iter_slices,
    slices_from_offsets,
)
from ebbline.llm.corpus import repartition_by_group, with_row_key
from ebbline.llm.elias_fano import EliasFano
from ebbline.llm.tokenizer import ID_TYPE, Encoder, SharedTokenizer
from ebbline.sources import files

_MAGIC = b"EBTOKEN1"
# Magic bytes, bytes per token ID, and the first doc ID. Other doc IDs are stored relative to it.
_HEADER_FORMAT = "<8sBq"
_SHARD_SCHEMA = "shard string, n_documents long, n_tokens long, index_bytes long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, number int, first_token long"
_READ_DOCUMENTS, _READ_TOKENS = 8192, 1 << 20

# Doc IDs, concatenated token IDs, and the token count of each document.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    shard_tokens: int = 1 << 28,
    shard_documents: int = 1 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write the dataset to a new directory.

    Each row is one document. Rows with the same ``doc_id`` are stored consecutively in a
    deterministic, content-based order, and null doc IDs sort last. Null text is treated as empty
    and encodes to just ``end_id``. Documents are never split, regardless of length. Other columns
    are ignored, and empty input produces a dataset with no shards.

    Args:
        shard_tokens, shard_documents: A task rolls over to a new shard on reaching either limit.

    Returns:
        The manifest: ``shard``, ``n_documents``, ``n_tokens``, ``index_bytes``, ``number`` and
        ``first_token``, the total token count of all preceding shards.
    """
    spark = documents.sparkSession
    files.require_unused_paths(spark, folder)
    files.make_folder(spark, folder)
    root = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(batches, tokenizer, end_id)
        for shard_idx, first_batch in zip(count(), encoded):
            shard = f"tokens-{TaskContext.get().partitionId():08d}-{shard_idx:06d}"
            vocab_size = tokenizer.per_worker(Encoder).tokenizer.get_vocab_size()
            id_bytes = 2 if max(vocab_size - 1, end_id) < 1 << 16 else 4
            shard_batches = _take_until_limit(
                chain([first_batch], encoded), shard_tokens, shard_documents
            )
            stats = _write_shard(f"{root}/{shard}", shard_batches, id_bytes)
            yield pa.RecordBatch.from_pylist([{"shard": shard} | stats])

    sort_keys = (asc_nulls_last("doc_id"), "serial")
    rows = with_row_key(documents.select("doc_id", "text")).select(
        "key.doc_id", "key.serial", "row.text"
    )
    shards = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # There is only one row per shard, so an unpartitioned window is safe.
    shard_window = Window.orderBy("shard")
    first_token = F.sum("n_tokens").over(shard_window) - col("n_tokens")
    position_columns = {
        "number": row_number().over(shard_window) - 1,
        "first_token": first_token,
    }
    shards.withColumns(position_columns).write.parquet(f"{root}/manifest")
    return _read_manifest(spark, root)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and 32-bit ``ids``."""
    root = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(f"{root}/{entry['shard']}").batches(
                entry["first_token"]
            )

    manifest = _read_manifest(spark, root)
    shards = repartition_by_group(manifest, "number", manifest.count())
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for one shard, given its URI with a scheme and no file extension."""

    def __init__(self, location: str) -> None:
        self._ids_file = f"{location}.ids"
        with blobs.open_stream(f"{location}.index") as index:
            header = index.read(struct.calcsize(_HEADER_FORMAT))
            magic, self._id_bytes, self._first_doc_id = struct.unpack(
                _HEADER_FORMAT, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{location}.index is not a token index")
            self._bounds = EliasFano.read(index)
            self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token IDs of the document at index ``number`` in this shard."""
        return self._read(*self._bounds.take([number, number + 1]).tolist())

    def batches(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of bounded size."""
        for start_idx in range(0, len(self), _READ_DOCUMENTS):
            indices = np.arange(
                start_idx, min(start_idx + _READ_DOCUMENTS, len(self)) + 1
            )
            chunk_offsets = self._bounds.take(indices).astype(np.int64)
            for row_slice in slices_from_offsets(chunk_offsets, _READ_TOKENS):
                offsets = chunk_offsets[row_slice.start : row_slice.stop + 1]
                ids = self._read(int(offsets[0]), int(offsets[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": self._doc_ids_at(indices[row_slice]),
                        "start": first_token + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids, offsets - offsets[0]),
                    }
                )

    def _doc_ids_at(self, indices: np.ndarray) -> pa.Array:
        relative_ids = self._doc_ids.take(indices[indices < self._doc_ids.count])
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_doc_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(len(indices) - len(non_null_ids), pa.int64())]
        )

    def _read(self, start: int, stop: int) -> np.ndarray:
        with blobs.open_seekable(self._ids_file) as file:
            content = file.read_at(
                (stop - start) * self._id_bytes, start * self._id_bytes
            )
        return np.frombuffer(content, f"<u{self._id_bytes}", stop - start).astype(
            ID_TYPE
        )


def _read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer: SharedTokenizer, end_id: int
) -> Iterator[_EncodedBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids, offsets = tokenizer.encode_batch(batch["text"][row_slice], end_id)
            yield batch["doc_id"][row_slice], ids, np.diff(offsets)


def _take_until_limit(
    batches: Iterable[_EncodedBatch], token_budget: int, doc_budget: int
) -> Iterator[_EncodedBatch]:
    for doc_ids, ids, lengths in batches:
        yield doc_ids, ids, lengths
        token_budget = token_budget - len(ids)
        doc_budget = doc_budget - len(lengths)
        if min(token_budget, doc_budget) <= 0:
            return


def _write_shard(
    location: str, batches: Iterable[_EncodedBatch], id_bytes: int
) -> dict[str, int]:
    all_doc_ids, all_lengths = [], []
    with blobs.create(f"{location}.ids") as file:
        for doc_ids, ids, lengths in batches:
            if int(ids.max()) >> 8 * id_bytes:
                raise ValueError(
                    "the tokenizer gave an id beyond the size of its vocabulary"
                )
            file.write(ids.astype(f"<u{id_bytes}").tobytes())
            all_doc_ids.append(doc_ids.drop_null().to_numpy().copy())
            all_lengths.append(lengths)

    doc_ids = np.concatenate(all_doc_ids)
    offsets = lengths_to_offsets(np.concatenate(all_lengths))
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    index = (
        struct.pack(_HEADER_FORMAT, _MAGIC, id_bytes, first_doc_id)
        + EliasFano.encode(offsets).to_bytes()
        + EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes()
    )
    with blobs.create(f"{location}.index") as file:
        file.write(index)
    return {
        "n_documents": len(offsets) - 1,
        "n_tokens": int(offsets[-1]),
        "index_bytes": len(index),
    }
