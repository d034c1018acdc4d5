"""Runnable jobs that each apply one operator to a full table and return a result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    try_element_at,
    zeroifnull,
)

from ebbline.llm import (
    knn,
    language,
    packing,
    quality,
    simhash,
    substrings,
    token_files,
    warc,
)
from ebbline.llm.byte_bpe import ByteLevelCodec
from ebbline.llm.corpus import read_corpus
from ebbline.llm.token_counts import TokenRollup, count_tokens, insert_deltas
from ebbline.llm.tokenizer import SharedTokenizer, resolve_vocabulary_path
from ebbline.session import output_dir
from ebbline.sources import files

__all__ = [
    "add_token_totals",
    "warc_revisits",
    "nearest_embeddings",
    "document_languages",
    "near_duplicate_groups",
    "token_dataset",
    "document_quality",
    "packed_pieces",
    "byte_bpe_round_trip",
    "repeated_passages",
]


def add_token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Idempotently add a batch of documents to the stored token totals.

    A batch is identified by its data directory and the tokenizer version.
    """
    vocab_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = SharedTokenizer.from_file(spark, vocab_path)
    rollup = TokenRollup(spark, output_dir(spark, out_dir, "token_totals"))
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer)
    rollup.apply(
        insert_deltas(counts),
        f"{files.qualify_path(spark, data_dir)} {tokenizer.version}",
    )
    return rollup.totals()


def warc_revisits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicate them, and read back each page's record.

    Writes the ``captured`` and ``deduplicated`` directories.
    """
    out_dir = output_dir(spark, out_dir, "warc_revisits")
    captured_dir = f"{out_dir}/captured"
    deduplicated_dir = f"{out_dir}/deduplicated"
    warc.write_archives(read_corpus(spark, data_dir, "pages"), captured_dir)
    warc.deduplicate_archives(
        spark, captured_dir, deduplicated_dir, min_payload_bytes=0
    )
    records = warc.resolve_revisits(warc.read_records(spark, deduplicated_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantized to 1/256."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", knn.quantize("embedding", 256).alias("vector")
    )
    return knn.top_k_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    documents = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.fit_language_model(documents.filter("NOT held_out"))
    predictions = documents.select(
        "doc_id", "held_out", model.predict("text").alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 2)."""
    hasher = simhash.SimHash(shingle_words=3, max_distance=2)
    groups = simhash.group_near_duplicates(read_corpus(spark, data_dir), hasher)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back their offsets and token id checksums."""
    out_dir = output_dir(spark, out_dir, "token_dataset")
    vocab_path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    tokenizer = SharedTokenizer.from_file(spark, vocab_path)
    token_files.write_token_files(
        read_corpus(spark, data_dir), out_dir, tokenizer, end_id=2
    )
    stored = token_files.read_token_files(spark, out_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its host- and document-level filter results."""
    return quality.evaluate_quality(read_corpus(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with its checksum."""
    vocab_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = SharedTokenizer.from_file(spark, vocab_path)
    sequences = packing.pack_documents(
        read_corpus(spark, data_dir), tokenizer, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with a BPE rank file, then hash its ids and decoded bytes.

    ``covered_chars`` is the end offset of the last token.
    """
    ranks_path = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    round_trip = ByteLevelCodec.from_rank_file(spark, ranks_path).round_trip("text")
    encoded = read_corpus(spark, data_dir).select("doc_id", round_trip.alias("trip"))
    return encoded.select(
        "doc_id",
        size("trip.ends").cast("long").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("trip.ends", lit(-1))).alias("covered_chars"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of duplicated passages of 35 or more words and hash the remaining text."""
    cleaned = substrings.remove_duplicate_substrings(
        read_corpus(spark, data_dir), window=35
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (
        FROM repeats
        QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""
