"""Tokenize Arrow batches with the ``tokenizers`` library.

In Spark, each text's token IDs are stored as one binary value of little-endian unsigned 32-bit
integers, the format that a training data loader memory-maps.

Words repeat often in natural language, so texts are split at boundaries where the tokenizer would
split anyway, and each distinct fragment is encoded only once per worker. The IDs match those from
encoding the full text. If the pre-tokenization config is not recognized, texts are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable
from pathlib import Path, PurePosixPath
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ebbline.llm.arrays import (
    binary_array,
    to_bytes_list,
    flatten,
    is_space,
    map_slices,
)
from ebbline.sources import files

T = TypeVar("T")

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_CHARS = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)

# The two pre-tokenization configs for which no token crosses a ``_fragment_offsets`` boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PREFIXED_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True},
}
_LOWERCASE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}
# Latin and Cyrillic words, which neither config splits. Excludes U+0130 (lowercases to two chars).
_PLAIN_WORD_PATTERN = re.compile(
    " ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f\u0400-\u0481]+"
)

# Together, these limits cap each worker's cache at about 50 MB.
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_FRAGMENT_BYTES = 32


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{folder}/{name}"


def read_vocabulary(spark: SparkSession, location: str) -> str:
    """Read a vocabulary file from local disk, falling back to a Spark-accessible file system."""
    local_path = Path(location)
    return (
        local_path.read_text("utf-8")
        if local_path.is_file()
        else files.read_text(spark, location)
    )


def to_byte_level_string(data: bytes) -> str:
    """Convert bytes to their representation in a byte-level vocabulary."""
    return data.decode("latin-1").translate(BYTE_CHARS)


class SharedTokenizer:
    """A tokenizer that is broadcast once, so executors do not need a copy of its file.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    Null text is treated as empty. Texts are never truncated or padded.

    Attributes:
        version: The name plus a hash of the definition, so any change produces a new version.
    """

    def __init__(self, spark: SparkSession, definition: str, name: str) -> None:
        self.version = f"{name}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        self._shared = spark.sparkContext.broadcast((definition, {}))

    @classmethod
    def from_file(cls, spark: SparkSession, location: str) -> SharedTokenizer:
        """Load a ``tokenizer.json`` file."""
        return cls(
            spark, read_vocabulary(spark, location), PurePosixPath(location).stem
        )

    def per_worker(self, factory: Callable[[str], T]) -> T:
        """Return ``factory(definition)``, cached per worker for the lifetime of the broadcast."""
        definition, cache = self._shared.value
        if factory.__name__ not in cache:
            cache[factory.__name__] = factory(definition)
        return cache[factory.__name__]

    def encode_batch(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts to flat IDs and offsets in a task, appending ``end_id`` to each if given."""
        ids, offsets = self.per_worker(Encoder).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def ids(self, text: Column | str, end_id: int | None = None) -> Column:
        """Return a column of each text's token IDs, with ``end_id`` appended if given."""

        def encode(texts: pa.Array) -> pa.Array:
            return binary_array(*self.encode_batch(texts, end_id))

        return map_slices(encode, text, "binary")

    def count(self, text: Column | str) -> Column:
        """Return a column of each text's token count."""
        return map_slices(
            lambda texts: pa.array(np.diff(self.encode_batch(texts)[1])), text, "long"
        )


class Encoder:
    """A per-worker tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        self._memo = {}

        config = json.loads(definition)
        split_config = {key: config.get(key) for key in _SPACE_PREFIXED_CONFIG}
        self._lowers = split_config == _LOWERCASE_CONFIG
        self._cuts = (
            split_config in (_SPACE_PREFIXED_CONFIG, _LOWERCASE_CONFIG)
            and all(token["special"] for token in config["added_tokens"])
            and not config["model"].get("dropout")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        data, text_offsets = flatten(texts)
        split_offsets = (
            _fragment_offsets(data, text_offsets)
            if self._cuts
            else np.unique(text_offsets)
        )
        fragments = binary_array(data, split_offsets).dictionary_encode()
        unique_fragments = to_bytes_list(fragments.dictionary)
        packed = [
            self._encode_new(fragment) if cached is None else cached
            for fragment, cached in zip(
                unique_fragments, map(self._memo.get, unique_fragments)
            )
        ]
        ids, offsets = flatten(
            pa.array(packed, pa.large_binary()).take(fragments.indices), ID_TYPE
        )
        return ids, offsets[np.searchsorted(split_offsets, text_offsets)]

    def _encode_new(self, fragment: bytes) -> bytes:
        text = fragment.decode(errors="replace")
        if self._cuts and _PLAIN_WORD_PATTERN.fullmatch(text):
            word = text.lstrip().lower().encode() if self._lowers else fragment
            ids = [token.id for token in self._merge(to_byte_level_string(word))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if (
            self._cuts
            and len(self._memo) < _MAX_CACHE_ENTRIES
            and len(fragment) <= _MAX_CACHED_FRAGMENT_BYTES
        ):
            self._memo[fragment] = packed
        return packed


def _fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split offsets between texts, before a word's leading whitespace, and after its letters."""
    is_whitespace = is_space(data)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    # In UTF-8, non-ASCII whitespace starts with one of these bytes.
    maybe_whitespace = (
        is_whitespace | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    )
    precedes_word = is_whitespace[:-1] & ~maybe_whitespace[1:]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(precedes_word)] = precedes_word
    is_boundary[1:-1] |= precedes_word & (data[:-1] == ord("\n"))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
