"""Byte-level BPE: encode text to token ids with character offsets, and decode to bytes or text.

All functions are row-wise, require no shuffle and leave other columns unchanged. Null text and null
id lists are treated as empty. Text is never truncated.
"""

from __future__ import annotations

import base64
import codecs
import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from ebbline.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_bytes_list,
    flatten,
    map_slices,
)
from ebbline.llm.tokenizer import (
    BYTE_CHARS,
    ID_TYPE,
    SharedTokenizer,
    read_vocabulary,
    to_byte_level_string,
)

# The built-in split pattern of the ``tokenizers`` byte-level pre-tokenizer.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ENCODING_SCHEMA = "ids binary, starts array<int>, ends array<int>"
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def tokenizer_json_from_ranks(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> str:
    """Build a ``tokenizer.json`` definition equivalent to rank-based BPE with ``ranks``.

    Rank-based BPE merges the adjacent pair whose concatenation has the lowest rank, so every split
    of a token into two tokens becomes a merge rule, in rank order. Pattern matches that are already
    in the vocabulary skip merging.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    vocabulary = {
        to_byte_level_string(token): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in vocabulary
        for split_index in range(1, len(token))
        if token[:split_index] in vocabulary and token[split_index:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    is_default_pattern = pattern == SPLIT_PATTERN
    byte_level = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=is_default_pattern
    )
    splitter = pre_tokenizers.Split(Regex(pattern), "isolated")
    tokenizer.pre_tokenizer = (
        byte_level
        if is_default_pattern
        else pre_tokenizers.Sequence([splitter, byte_level])
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


@dataclass(frozen=True)
class ByteLevelCodec:
    """Column functions for a byte-level tokenizer that does not normalize its input."""

    tokenizer: SharedTokenizer

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, location: str, pattern: str = SPLIT_PATTERN
    ) -> ByteLevelCodec:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(str.split, read_vocabulary(spark, location).strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        definition = tokenizer_json_from_ranks(ranks, pattern)
        return cls(SharedTokenizer(spark, definition, PurePosixPath(location).stem))

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of token ``ids`` and code point offsets ``starts`` and ``ends``.

        If a character is split across tokens, each token's span includes that character.
        """
        return map_slices(
            lambda texts: _to_struct_array(self._encode(texts)), text, _ENCODING_SCHEMA
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to their exact bytes. Out-of-vocabulary ids decode to U+FFFD."""
        return map_slices(self._decode, ids, "binary")

    def decode_text(self, ids: Column | str) -> Column:
        """Decode token ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return make_valid_utf8(self.decode(ids).cast("string"))

    def decode_tokens(self, ids: Column | str) -> Column:
        """Decode each id to a string. A multi-token character is emitted with its last token."""
        return map_slices(self._decode_tokens, ids, "array<string>")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning the ``encode`` struct plus ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            fields = self._encode(texts)
            return _to_struct_array(fields | {"decoded": self._decode(fields["ids"])})

        return map_slices(
            encode_and_decode, text, f"{_ENCODING_SCHEMA}, decoded binary"
        )

    def _encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        ids, row_offsets = self.tokenizer.encode_batch(texts)
        token_lengths = pc.binary_length(
            self.tokenizer.per_worker(_token_bytes)
        ).to_numpy()
        byte_offsets = lengths_to_offsets(token_lengths[ids])
        data, text_offsets = flatten(texts)
        if not np.array_equal(byte_offsets[row_offsets], text_offsets):
            raise ValueError(
                "offsets need valid UTF-8 and a tokenizer that keeps every byte"
            )

        chars_before = lengths_to_offsets((data & 0xC0) != 0x80)
        text_char_starts = np.repeat(
            chars_before[text_offsets[:-1]], np.diff(row_offsets)
        )
        starts = chars_before[byte_offsets[:-1] + 1] - 1 - text_char_starts
        ends = chars_before[byte_offsets[1:]] - text_char_starts
        return {
            "ids": binary_array(ids, row_offsets),
            "starts": pa.ListArray.from_arrays(row_offsets, starts.astype(np.int32)),
            "ends": pa.ListArray.from_arrays(row_offsets, ends.astype(np.int32)),
        }

    def _tokens(self, packed_ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
        id_to_bytes = self.tokenizer.per_worker(_token_bytes)
        ids, row_offsets = flatten(packed_ids, ID_TYPE)
        return id_to_bytes.take(np.minimum(ids, len(id_to_bytes) - 1)), row_offsets

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        tokens, row_offsets = self._tokens(packed_ids)
        data, byte_offsets = flatten(tokens)
        return binary_array(data, byte_offsets[row_offsets])

    def _decode_tokens(self, packed_ids: pa.Array) -> pa.Array:
        tokens, row_offsets = self._tokens(packed_ids)
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        token_bytes = to_bytes_list(tokens)
        token_strings = [
            decoder.decode(token_bytes[index], final=index == stop - 1)
            for start, stop in pairwise(row_offsets.tolist())
            for index in range(start, stop)
        ]
        return pa.ListArray.from_arrays(
            row_offsets, pa.array(token_strings, pa.string())
        )


def _token_bytes(definition: str) -> pa.Array:
    """Build an id-to-bytes table by inverting ``BYTE_CHARS``; the last entry is for unknown ids."""
    config = json.loads(definition)
    char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_CHARS)}
    vocabulary = config["model"]["vocab"]
    id_to_bytes = {
        vocabulary[token]: token.translate(char_to_byte).encode("latin-1")
        for token in vocabulary
    }
    id_to_bytes |= {
        added_token["id"]: added_token["content"].encode()
        for added_token in config["added_tokens"]
    }
    return pa.array(
        [
            id_to_bytes.get(token_id, _REPLACEMENT_CHAR_BYTES)
            for token_id in range(max(id_to_bytes) + 2)
        ]
    )


def _to_struct_array(fields: dict[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
