"""Shared fixtures for the corpus tests."""

import pytest

from ebbline.llm.tokenizer import SharedTokenizer, resolve_vocabulary_path
from tests.llm.support import edge_case_documents, save


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write the edge-case documents and return their data directory."""
    return save(spark, tmp_path_factory.mktemp("odd-corpus"), edge_case_documents())


@pytest.fixture(scope="session")
def byte_tokenizer(spark) -> SharedTokenizer:
    """Load the byte-level BPE tokenizer."""
    return SharedTokenizer.from_file(
        spark, resolve_vocabulary_path("byte_bpe_50k.json")
    )
