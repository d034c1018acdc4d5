"""Small synthetic test corpora; none of the texts, hosts or addresses are real."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ebbline.llm.corpus import SCHEMAS
from ebbline.llm.tokenizer import resolve_vocabulary_path
from tests.support import create_df

SYLLABLES = {
    "en": "th he in er an re on at ing tion wh ly sh ea ou".split(),
    "de": "sch ein ich un en er ge be keit ung tz pf ü ö ach".split(),
    "nl": "aa oe ij sch en de ge ui van lijk oo ee tje heid er".split(),
    "fr": "eau ou ai é è le que ment eux oi on an ch ç ier".split(),
    "es": "ción os as el ñ que ado ía ll rr de la ó es ar".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щ ж ие ль".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  spaced \n\n out\r\n\ttext  ",
    "12 345 -- 6.7",
    "it's 'quoted', isn't it?\n'll've",
    "no\xa0break\N{EM SPACE}\N{IDEOGRAPHIC SPACE} wide \x85 \x1c gaps \N{EM SPACE}",
    "É É e\N{COMBINING ACUTE ACCENT} İstanbul ΟΔΟΣ Straße 漢字かな 🙂👍🏽",
    "nul\x00inside <|endoftext|> <|startoftext|>",
    "x" * 3000,
]
# Column names that the operators use internally.
CLASHING_NAMES = """
    key row id count serial step copy shard pool host kept verdict measures n_words fingerprint
    leader prediction score digest place machine carried spans n_removed ids n_tokens start payload
    position cell group rank tokenizer_version n_documents
""".split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words from a language's syllables, deterministically for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[dict]:
    """Return documents with unusual and long texts, nulls in every column, and duplicate IDs and rows."""
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        {
            "doc_id": 100 + seed,
            "text": generate_text(seed, 20 + 9 * seed, lang),
            "lang": lang,
        }
        for seed, lang in enumerate(["en", "de", "fr", "es"] * 6)
    ]
    rows += [{"doc_id": 200, "text": generate_text("long", 30_000), "lang": "en"}]
    rows += [
        {"doc_id": doc_id, "text": generate_text(doc_id, 70)}
        for doc_id in (-(2**63), -5, 2**63 - 1)
    ]
    rows += [
        {"doc_id": doc_id, "text": generate_text(seed, 60)}
        for doc_id, seed in [(7, "a"), (7, "b")]
    ]
    rows += [{"doc_id": None, "text": generate_text(seed, 60)} for seed in "cd"]
    rows = [
        {"lang": None, "source": [None, "a", "b"][i % 3], "n_chars": None} | row
        for i, row in enumerate(rows)
    ]
    duplicate = {
        "doc_id": 300,
        "text": generate_text("e", 80),
        "lang": "en",
        "source": "a",
        "n_chars": 1,
    }
    return [
        *rows,
        duplicate,
        duplicate,
        duplicate,
        dict.fromkeys(duplicate),
        dict.fromkeys(duplicate),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return add_clashing_columns(
        create_df(spark, rows, SCHEMAS["documents"]).coalesce(2)
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_NAMES``."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def save(
    spark: SparkSession, data_dir: object, rows: Iterable, table: str = "documents"
) -> str:
    """Write rows as a Parquet table under ``data_dir`` and return that directory."""
    create_df(spark, rows, SCHEMAS[table]).repartition(2).write.parquet(
        f"{data_dir}/{table}.parquet"
    )
    return str(data_dir)


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text with the tokenizers library."""
    return (
        _load_reference_tokenizer(vocabulary)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def packed(ids: Iterable[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(list(ids), "<u4").tobytes()


def checksum(ids: Iterable[int]) -> int:
    """Return the CRC-32 of the serialized token IDs."""
    return zlib.crc32(packed(ids))


@cache
def _load_reference_tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return tokenizer
