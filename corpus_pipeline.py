"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes only ``docs``. All but the last return the
documents table schema, dropping any extra columns. Null and duplicate ids are allowed, every row is
treated as a document, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ebbline.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from ebbline.llm.language import fit_language_model, filter_by_language
from ebbline.llm.packing import pack_documents
from ebbline.llm.quality import drop_low_quality
from ebbline.llm.simhash import SimHash, drop_near_duplicates
from ebbline.llm.substrings import remove_duplicate_substrings
from ebbline.llm.tokenizer import SharedTokenizer, resolve_vocabulary_path
from ebbline.session import output_dir
from ebbline.sources import files


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by the host-level quality check."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that clearly match none of the languages learned from the input labels.

    Unlabeled documents are classified the same way as labeled ones.
    """
    return filter_by_language(docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each cluster."""
    simhash = SimHash(shingle_words=3, max_distance=2)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), simhash)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 35 words and drop any document this leaves empty."""
    has_removed_words = col("n_removed") > 0
    return (
        remove_duplicate_substrings(docs, window=35, carry=DOCUMENT_COLUMNS)
        .filter(~has_removed_words | (col("n_removed") < col("n_words")))
        .withColumn(
            "n_chars", when(has_removed_words, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, each with its ``doc_ids`` and ``pieces``."""
    tokenizer = SharedTokenizer.from_file(
        spark, resolve_vocabulary_path("byte_bpe_50k.json")
    )
    sequences = pack_documents(docs, tokenizer, end_id=1, length=2048)
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet`` and return the packed sequences.

    Each stage's result is written as Parquet to ``<out_dir>/<stage>`` and read back by the next.
    ``out_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    out_dir = output_dir(spark, out_dir, "corpus_pipeline")
    files.require_unused_paths(spark, *(f"{out_dir}/{name}" for name, _ in STAGES))
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
