"""Lookup joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle.
That excludes the most common case here, where a per-key aggregate is joined back to its source rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ebbline.session import fits_broadcast, materialize

MAX_ROWS_PER_KEY_CONF = "spark.ebbline.maxRowsPerKey"
DEFAULT_MAX_ROWS_PER_KEY = 2_000_000
# Any key beyond the top N accounts for less than 1/N of all rows.
_MAX_HOT_KEYS = 100_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Join to a lookup table without sending all rows of a hot key to a single task.

    The lookup is broadcast if its row count is small enough; otherwise :func:`salted_join` is used.

    Args:
        df: The large side of the join.
        lookup: The lookup table, with one row per key.
        keys: The join columns.
        how: ``inner``, ``left`` or ``left_semi``.
        width: The size of a lookup row relative to a narrow row, for lookups with array columns.
    """
    lookup = materialize(lookup)
    if fits_broadcast(df.sparkSession, lookup.count() * width):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def join_by_hash(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe join to a much smaller lookup on wide keys. Key types must match.

    Spark looks up a single integer faster than strings, so the join key is a hash of the key
    columns. The original keys are compared on each match to rule out hash collisions.

    A lookup that is too large to broadcast uses a shuffle hash join, which streams the large side
    without sorting it. AQE splits any skewed partitions.
    """
    lookup = materialize(lookup)
    lookup_keys = [f"lookup_{key}" for key in keys]
    join_hint = (
        "broadcast"
        if fits_broadcast(df.sparkSession, lookup.count())
        else "shuffle_hash"
    )
    lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys))).hint(join_hint)
    # Avoid a plain equality, which Spark would add back to the join key.
    key_conditions = [
        coalesce(col(left_key) == col(right_key), isnull(left_key) & isnull(right_key))
        for left_key, right_key in zip(keys, lookup_keys)
    ]
    return df.join(
        lookup, [xxhash64(*keys) == xxhash64(*lookup_keys), *key_conditions]
    ).drop(*lookup_keys)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join, salting keys with more than ``spark.ebbline.maxRowsPerKey`` rows.

    Each hot key gets as many salt buckets as it needs, and only hot keys' lookup rows are
    replicated. The salt is a hash of the row, so it is deterministic across task retries.
    """
    spark, keys = df.sparkSession, list(keys)
    max_rows_per_key = int(
        spark.conf.get(MAX_ROWS_PER_KEY_CONF, str(DEFAULT_MAX_ROWS_PER_KEY))
    )
    hot_keys = materialize(
        df.groupBy(*keys)
        .agg(ceil(count("*") / max_rows_per_key).alias("parts"))
        .filter(col("parts") > 1)
        .orderBy(desc("parts"))
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = coalesce("parts", lit(1))
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    row_salt = pmod(xxhash64(*hashable_cols), num_salts)
    all_salts = sequence(lit(0), num_salts - 1)
    salted_df, replicated_lookup = (
        side.join(broadcast(hot_keys), keys, "left")
        .withColumn("salt", salt)
        .drop("parts")
        for side, salt in ((df, row_salt), (lookup, explode(all_salts)))
    )
    return salted_df.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
