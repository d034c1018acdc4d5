"""Test that fragment-based encoding matches whole-text library encoding and round-trips."""

import base64
import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbline.llm import jobs
from ebbline.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteLevelCodec,
    tokenizer_json_from_ranks,
)
from ebbline.llm.tokenizer import Encoder, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
)
from tests.support import (
    assert_results_equal,
    create_df,
    get_physical_plan,
    collect_rows,
)

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0'''stdSabÉİßΣ漢🙂12.,<=\x00",
    *"\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}\N{OGHAM SPACE MARK}",
    *"\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{EM DASH}",
    *["ll", "re", "the", "<|endoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    max_size=12,
)


@cache
def encoder(vocabulary: str) -> Encoder:
    return Encoder(Path(resolve_vocabulary_path(vocabulary)).read_text())


@cache
def ranks() -> dict[bytes, int]:
    lines = Path(resolve_vocabulary_path(RANK_FILE)).read_text().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@cache
def rank_encoders(pattern: str = SPLIT_PATTERN) -> tuple[Encoder, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )
    return Encoder(tokenizer_json_from_ranks(ranks(), pattern)), reference


def encode(text_encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS)
def test_fragment_encoding_matches_whole_text_encoding(vocabulary, texts):
    assert encode(encoder(vocabulary), texts) == [
        reference_token_ids(vocabulary, text) for text in texts
    ]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_european_character_encoding_matches_reference(vocabulary):
    texts = [f"{char} a{char}\n{char}b {char}{char}" for char in map(chr, range(0x530))]
    assert encode(encoder(vocabulary), texts) == [
        reference_token_ids(vocabulary, text) for text in texts
    ]


def test_unknown_pre_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(Path(resolve_vocabulary_path(VOCABULARIES[0])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(config))
    texts = ["one, two.\nthree", "", "four"]
    expected = [reference.encode(text).ids for text in texts]
    assert encode(Encoder(json.dumps(config)), texts) == expected


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\p{L}+ ?|\p{N}{1,3}|[^\p{L}\p{N}]+"]
)
@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS)
def test_rank_encoding_matches_tiktoken(pattern, texts):
    text_encoder, reference = rank_encoders(pattern)
    assert encode(text_encoder, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_ranks_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        tokenizer_json_from_ranks({b"a": 0})


def test_round_trip_job(spark, odd_corpus):
    def build_expected_row(row: dict) -> dict:
        text = row["text"] or ""
        ids = rank_encoders()[1].encode_ordinary(text)
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
            "covered_chars": len(text),
        }

    result = jobs.byte_bpe_round_trip(spark, odd_corpus)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert_results_equal(
        result, [build_expected_row(row) for row in edge_case_documents()]
    )


def test_offsets_match_reference_tokenizer(spark, byte_tokenizer):
    codec = ByteLevelCodec(byte_tokenizer)
    reference = encoder(VOCABULARIES[0]).tokenizer
    encoded_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "own", codec.encode("text")
    )
    for row in collect_rows(
        encoded_df.withColumn("back", codec.decode_text("own.ids"))
    ):
        encoding = reference.encode(row["text"] or "")
        assert list(zip(row["own"]["starts"], row["own"]["ends"])) == encoding.offsets
        assert row["back"] == (row["text"] or "") and row["ids"] == "extra"
    assert (
        create_documents_df(spark, []).select(codec.round_trip("text")).collect() == []
    )


def test_decodes_split_characters_and_unknown_ids(spark, byte_tokenizer):
    codec = ByteLevelCodec(byte_tokenizer)
    ids = reference_token_ids(VOCABULARIES[0], "a漢")
    assert len(ids) == 4
    cases = [ids, ids[:-1], [ids[0], 2**32 - 1], [50256], []]
    df = create_df(
        spark, enumerate([*map(packed, cases), None]), "case int, ids binary"
    )
    decoded_df = df.coalesce(1).select(
        "case",
        codec.decode("ids"),
        codec.decode_text("ids"),
        codec.decode_tokens("ids"),
    )
    replacement = "\N{REPLACEMENT CHARACTER}"
    assert [tuple(row[1:]) for row in sorted(decoded_df.collect())] == [
        ("a漢".encode(), "a漢", ["a", "", "", "漢"]),
        ("a漢".encode()[:-1], f"a{replacement}", ["a", "", replacement]),
        (f"a{replacement}".encode(), f"a{replacement}", ["a", replacement]),
        (b"<|endoftext|>", "<|endoftext|>", ["<|endoftext|>"]),
        (b"", "", []),
        (b"", "", []),
    ]
