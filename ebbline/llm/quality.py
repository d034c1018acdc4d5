"""Rule-based document quality filtering and host classification.

Documents that are too short or mostly repetitive are always dropped. The soft rules (symbols,
duplicate lines, unusual word lengths) also flag valid tables, code and poetry, so their strictness
depends on the host. Each host's failure rate is shrunk towards the corpus rate using a beta prior
fitted across all hosts, so a few bad documents do not penalize a small host. By verdict:

* ``blocked``: drop all documents;
* ``suspect``: drop documents that fail any rule;
* ``trusted``: drop documents that fail a base rule, or fail a soft rule by a wide margin.

A null text has no words and fails. A null or blank source has no host: it is excluded from the
prior, and its documents are treated as trusted. Every row is evaluated and counted, including
duplicates and regardless of id. Texts are never truncated. Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sqrt,
    trim,
    when,
)

from ebbline.llm.arrays import (
    Words,
    binary_array,
    to_bytes_list,
    map_slices,
    offsets_to_item_indices,
)
from ebbline.llm.corpus import with_row_key, exclude_keys
from ebbline.operators.joins import join_lookup
from ebbline.session import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Lower and upper bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules and host verdicts.

    Attributes:
        min_words, max_repeat_percent: Base rule thresholds.
        max_symbols_per_word, max_dup_lines_per_word, word_length: Soft rule thresholds.
        trusted_leeway: Factor by which the soft thresholds are relaxed for trusted hosts.
        suspect_rate, blocked_rate: Shrunk failure rates above which a host gets that verdict.
        min_deviations: A host remains trusted unless its shrunk rate also exceeds the corpus rate
            by more than this many posterior standard deviations.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    word_length: tuple[float, float] = (3.0, 10.0)
    trusted_leeway: float = 2.0
    suspect_rate: float = 0.25
    blocked_rate: float = 0.6
    min_deviations: float = 2.0

    def base_failed(self) -> Column:
        """Return whether a row's ``QUALITY_METRICS`` fail a base rule."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def any_failed(self, tolerance: float = 1.0) -> Column:
        """Return whether a row fails a base rule or a soft rule relaxed by the given factor."""
        n_words, (min_word_length, max_word_length) = col("n_words"), self.word_length
        return (
            self.base_failed()
            | (col("n_symbols") > tolerance * self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > tolerance * self.max_dup_lines_per_word * n_words)
            | ~col("word_chars").between(
                min_word_length / tolerance * n_words,
                max_word_length * tolerance * n_words,
            )
        )


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate."""

    mean: float
    strength: float


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on documents with ``doc_id``, ``text`` and ``source`` columns.

    Returns:
        One row per document: ``doc_id``, the ``QUALITY_METRICS``, ``base_failed``, ``kept``,
        ``rule_failed``, ``host``, ``shrunk_rate`` and ``verdict``.
    """
    return _apply_quality_rules(documents, "doc_id", "text", "source", rules)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality filter, preserving all columns."""
    keyed_df = with_row_key(documents)
    return exclude_keys(
        keyed_df,
        _apply_quality_rules(keyed_df, "key", "row.text", "row.source", rules).filter(
            "NOT kept"
        ),
    )


def compute_quality_metrics(text_col: Column | str) -> Column:
    """Return a struct column with the ``QUALITY_METRICS`` of each text.

    The metrics count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, and words covered by a three-word window that occurs more than once in the text.
    """
    return map_slices(
        _compute_metrics_batch,
        text_col,
        ", ".join(f"{name} long" for name in QUALITY_METRICS),
    )


def extract_host(source_col: Column | str) -> Column:
    """Return the URL's domain, falling back to the source name, lowercased and without ``www.``."""
    normalized_source = lower(trim(source_col))
    domain = regexp_extract(
        normalized_source, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    host = regexp_replace(
        when(domain != "", domain).otherwise(normalized_source), r"^www\.|\.$", ""
    )
    return nullif(host, lit(""))


def fit_prior(host_counts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to per-host ``n_documents`` and ``n_failed`` by the method of moments.

    The within-host correlation is estimated from the overdispersion of the failure rates.
    """
    n_documents = col("n_documents").cast("double")
    n_failed = col("n_failed").cast("double")
    n_hosts, total_documents, total_failed, size_sum_sq, weighted_rate_sum_sq = (
        host_counts_df.agg(
            count("*"),
            F.sum(n_documents),
            F.sum(n_failed),
            F.sum(n_documents * n_documents),
            F.sum(n_failed * n_failed / n_documents),
        ).first()
    )
    mean = total_failed / total_documents if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == total_documents or mean in (0.0, 1.0):
        return BetaPrior(mean, _STRONGEST_PRIOR)
    dispersion = (weighted_rate_sum_sq - total_documents * mean**2) / (
        mean * (1 - mean)
    )
    correlation = (dispersion - (n_hosts - 1)) / (
        total_documents - size_sum_sq / total_documents - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def evaluate_hosts(
    rule_results_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``rule_failed`` by ``host`` into counts, a ``shrunk_rate`` and a ``verdict``."""
    host_counts_df = materialize(
        rule_results_df.filter(isnotnull("host"))
        .groupBy("host")
        .agg(count("*").alias("n_documents"), count_if("rule_failed").alias("n_failed"))
    )
    prior = fit_prior(host_counts_df)
    posterior_strength = col("n_documents") + prior.strength
    shrunk_rate = (col("n_failed") + prior.mean * prior.strength) / posterior_strength
    posterior_stddev = sqrt(shrunk_rate * (1 - shrunk_rate) / (posterior_strength + 1))
    is_outlier = shrunk_rate - rules.min_deviations * posterior_stddev > prior.mean
    verdict = (
        when(is_outlier & (shrunk_rate > rules.blocked_rate), "blocked")
        .when(is_outlier & (shrunk_rate > rules.suspect_rate), "suspect")
        .otherwise("trusted")
    )
    return host_counts_df.withColumns({"shrunk_rate": shrunk_rate, "verdict": verdict})


def _apply_quality_rules(
    df: DataFrame, key_col: str, text_col: str, source_col: str, rules: QualityRules
) -> DataFrame:
    metrics_df = materialize(
        df.select(
            key_col,
            extract_host(source_col).alias("host"),
            compute_quality_metrics(text_col).alias("measures"),
        )
        .select(key_col, "host", "measures.*")
        .withColumns(
            {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
        )
    )
    verdicts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "shrunk_rate", "verdict"
    )
    verdict = coalesce("verdict", lit("trusted"))
    passes_filter = (
        when(verdict == "trusted", ~rules.any_failed(rules.trusted_leeway))
        .when(verdict == "suspect", ~col("rule_failed"))
        .otherwise(False)
    )
    diagnostic_cols = ("rule_failed", "host", "shrunk_rate", verdict.alias("verdict"))
    return join_lookup(metrics_df, verdicts_df, ["host"], "left").select(
        key_col,
        *QUALITY_METRICS,
        "base_failed",
        passes_filter.alias("kept"),
        *diagnostic_cols,
    )


def _compute_metrics_batch(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    encoded_texts = to_bytes_list(texts)
    nonblank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    )
    columns = (
        np.diff(words.bounds),
        [len(text.translate(None, _UNCOUNTED_BYTES)) for text in encoded_texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts],
        [len(lines) - len(set(lines)) for lines in nonblank_lines],
        words.count_by_text(_flag_repeated_words(words)),
    )
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], QUALITY_METRICS
    )


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in their text."""
    encoded_words = binary_array(*words.single_spaced()).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    radix = len(encoded_words.dictionary)
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    # Encode each window's text index and word ids as digits; re-index the codes to avoid overflow.
    window_codes = offsets_to_item_indices(words.bounds)[starts]
    for offset in range(REPEAT_WINDOW_WORDS):
        if (int(window_codes.max(initial=0)) + 1) * radix >= 2**63:
            window_codes = np.unique(window_codes, return_inverse=True)[1]
        window_codes = window_codes * radix + word_ids[starts + offset]

    sort_order = np.argsort(window_codes)
    duplicate_indices = np.flatnonzero(np.diff(window_codes[sort_order]) == 0)
    duplicate_starts = starts[
        sort_order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    mask = np.zeros(len(words), bool)
    mask[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return mask
