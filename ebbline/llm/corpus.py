"""Corpus table schemas and helpers to read, key, filter and repartition their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from ebbline.session import broadcast_if_small
from ebbline.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_ROW_GROUP_BYTES = 128 << 20
_COPIES_PER_STEP = 10_000


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``.

    A single small file usually has one row group and would use one core, so it is repartitioned.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if (
        len(df.inputFiles()) == 1
        and files.size_in_bytes(spark, path) < _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def with_row_key(documents: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a unique, non-null ``key``.

    Keys sort by ``doc_id``, nulls last. Rows with duplicate ids are distinguished by a content
    hash, and identical rows by a copy index. Keys are therefore deterministic when a partition is
    recomputed, and hashing them avoids skew even if copies of one row make up a third of the table.
    """
    df = documents.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    )
    duplicate_ids = df.groupBy(col("id").alias("shared_id")).count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return _with_key(df, lit(0))

    duplicate_ids = broadcast_if_small(duplicate_ids)
    join_condition = expr("id <=> shared_id")
    last_index = col("count") - 1
    chunk_starts = sequence(lit(0), last_index, lit(_COPIES_PER_STEP))
    copy_indices = sequence(
        "step", least(last_index, col("step") + _COPIES_PER_STEP - 1)
    )
    numbered_duplicates_df = (
        df.join(duplicate_ids, join_condition, "left_semi")
        .groupBy("id", "row")
        .count()
        .withColumn("step", explode(chunk_starts))
        .repartition(to_json("row"), "step")
        .withColumn("copy", explode(copy_indices))
    )
    unique_df = _with_key(df.join(duplicate_ids, join_condition, "left_anti"), lit(0))
    return unique_df.union(
        _with_key(numbered_duplicates_df, xxhash64(to_json("row"), "copy"))
    )


def exclude_keys(keyed_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``with_row_key`` output with ``rejected_df`` on ``key`` and unwrap the rows."""
    rejected_keys = broadcast_if_small(rejected_df.select("key"))
    return keyed_df.join(rejected_keys, "key", "left_anti").select("row.*")


def hash_bucket(num_buckets: int, *columns: str) -> Column:
    """Hash the columns to a uniformly distributed bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_group(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin, avoiding hash partitioning skew."""
    return df.repartitionById(
        max(1, min(num_groups, get_shuffle_partitions(df.sparkSession))), group_col
    )


def _with_key(df: DataFrame, tiebreaker: Column) -> DataFrame:
    is_null_id = isnull("id").alias("no_id")
    doc_id = col("id").alias("doc_id")
    key = struct(is_null_id, doc_id, tiebreaker.cast("long").alias("serial"))
    return df.select(key.alias("key"), "row")
