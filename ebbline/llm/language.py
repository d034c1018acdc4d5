"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one linear SVMs on hashed character n-grams of the full text. A classifier
for two related languages is trained on only those two, so its weights focus on the features that
distinguish them. Families are predefined, and regional variants such as ``pt-BR`` belong to the
family of their primary language. If this would require too many pairwise classifiers, the
families with the most similar n-gram features are merged.

Text that is null or has no letters is labelled ``und`` with score 0, as is all text if there was
no training data. Training ignores rows without a label or any letters and deduplicates texts.
Tied votes are broken by the larger margin, then alphabetically. Prediction returns one output row
per input row and depends only on the text.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from ebbline.llm.arrays import to_bytes_list, map_slices
from ebbline.llm.corpus import repartition_by_group

UNDETERMINED = "und"
# Related languages by ISO 639-1 code. Any other label is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each classifier's weights take 64 KB, so this caps the model size at 128 MB.
_MAX_CLASSIFIERS = 2048
# With more languages, every possible grouping exceeds _MAX_CLASSIFIERS.
_MAX_LANGUAGES = 339
# Maps the training target margin of 1 to a score of 0.98.
_SCORE_SLOPE = 4.0
_MAX_EPOCHS = 200
_TOLERANCE = 0.05

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Attributes:
        families: The languages seen in training, grouped by family.
        weights: One column per classifier, in the order of ``_one_vs_one_pairs``.
        converged: Whether every classifier converged within the tolerance.
    """

    families: tuple[tuple[str, ...], ...]
    weights: Broadcast
    converged: bool = True

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with ``lang_pred`` and a ``score`` from 0 to 1.

        The score increases with the predicted class's minimum margin at each level. It is not a
        probability.
        """
        return map_slices(self._predict, text, "lang_pred string, score double")

    def _predict(self, texts: pa.Array) -> pa.Array:
        weights = self.weights.value
        margins = np.zeros((len(texts), weights.shape[1]))
        has_letter = np.zeros(len(texts), bool)
        for row, (features, values) in enumerate(
            map(_extract_ngram_features, to_bytes_list(texts))
        ):
            margins[row], has_letter[row] = (
                values @ weights.take(features, 0),
                len(features) > 0,
            )

        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            margin_iter = iter(margins.T)
            family_pred, family_score = _vote_one_vs_one(
                margin_iter, len(self.families), len(texts)
            )
            for family_idx, languages in enumerate(self.families):
                lang_pred, lang_score = _vote_one_vs_one(
                    margin_iter, len(languages), len(texts)
                )
                mask = has_letter & (family_pred == family_idx)
                labels[mask] = np.array(languages, object)[lang_pred[mask]]
                scores[mask] = family_score[mask] * lang_score[mask]
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    cost: float = 1.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, training each classifier in its own task.

    Args:
        texts_per_language: Maximum sample size per language. The distinct texts with the smallest
            hashes are used, untruncated, so the model does not depend on row order.
        cost: The penalty on margin violations (the SVM ``C`` parameter).
        families: Mapping from family name to language labels.

    Raises:
        ValueError: If there are too many labels for one model; the practical limit is about 250.
    """
    spark = labelled_df.sparkSession
    examples = (
        labelled_df.select("lang", "text", xxhash64("text").alias("digest"))
        .filter(isnotnull("lang"))
        .filter(has_letter("text"))
    )
    counts_df = examples.groupBy("lang").agg(approx_count_distinct("digest"))
    counts = dict(counts_df.limit(_MAX_LANGUAGES + 1).collect())
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"one model cannot learn over {_MAX_LANGUAGES} labels")
    hierarchy = _group_by_family(sorted(counts), families)
    if _count_classifiers(hierarchy) > _MAX_CLASSIFIERS:
        hierarchy = _merge_closest_families(
            hierarchy,
            _compute_centroids(
                _sample_per_language(examples, counts, texts_per_language)
            ),
        )
    class_pairs = _one_vs_one_pairs(hierarchy)
    weights = np.zeros((_NUM_FEATURES, len(class_pairs)), np.float32)
    if not class_pairs:
        return LanguageModel(hierarchy, spark.sparkContext.broadcast(weights))

    binary_labels = [
        {"lang": language, "machine": classifier_id, "sign": sign}
        for classifier_id, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1.0, -1.0), pair)
        for language in class_languages
    ]
    binary_labels = spark.createDataFrame(
        pa.Table.from_pylist(binary_labels), "lang string, machine int, sign double"
    )
    training_df = (
        _sample_per_language(examples, counts, texts_per_language)
        .join(broadcast(binary_labels), "lang")
        .select("machine", "sign", "digest", "features", "values")
    )
    classifiers = (
        repartition_by_group(training_df, "machine", len(class_pairs))
        .groupBy("machine")
        .applyInArrow(
            lambda rows: _train_svm(rows, cost),
            "machine int, weights binary, converged boolean",
        )
        .collect()
    )
    for classifier in classifiers:
        weights[:, classifier.machine] = np.frombuffer(classifier.weights, np.float32)
    converged = all(classifier.converged for classifier in classifiers)
    if not converged:
        _log.warning(
            "the language model has not converged after %d epochs", _MAX_EPOCHS
        )
    return LanguageModel(hierarchy, spark.sparkContext.broadcast(weights), converged)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents scoring at least ``min_score`` in one of ``languages``, with all columns.

    Text that is ambiguous at both levels scores about 0.25, and a mix of two known languages about
    0.45. The default threshold separates these cases, and any known language is accepted by
    default. A model with no known languages can only reject text without letters.
    """
    if not model.families and languages is None:
        return documents.filter(has_letter("text"))
    language = col("prediction.lang_pred")
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return (
        documents.select(
            struct("*").alias("row"), model.predict("text").alias("prediction")
        )
        .filter(is_allowed & (col("prediction.score") >= min_score))
        .select("row.*")
    )


def has_letter(text: str) -> Column:
    """Return whether the text contains a letter in any script."""
    return col(text).rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    family_map = {
        language: tuple(family) for family in families.values() for language in family
    }
    grouped: dict[tuple[str, ...], list[str]] = {}
    for language in languages:
        primary_subtag = re.split("[-_]", language.lower())[0]
        family = family_map.get(language) or family_map.get(
            primary_subtag, (primary_subtag,)
        )
        grouped.setdefault(family, []).append(language)
    return tuple(map(tuple, grouped.values()))


def _count_classifiers(families: Sequence[Sequence[str]]) -> int:
    return sum(math.comb(len(classes), 2) for classes in (families, *families))


def _compute_centroids(sample: DataFrame) -> dict[str, np.ndarray]:
    """Return the mean feature vector of each language."""

    def compute_mean(rows: pa.Table) -> pa.Table:
        features, values = (
            pc.list_flatten(rows[name]) for name in ("features", "values")
        )
        mean = np.bincount(features, values, _NUM_FEATURES) / len(rows)
        return pa.table(
            {"lang": rows["lang"][:1], "centre": [mean.astype(np.float32).tobytes()]}
        )

    centroids = (
        sample.groupBy("lang")
        .applyInArrow(compute_mean, "lang string, centre binary")
        .collect()
    )
    return {
        language: np.frombuffer(centroid, np.float32)
        for language, centroid in centroids
    }


def _merge_closest_families(
    families: tuple[tuple[str, ...], ...], centroids: Mapping[str, np.ndarray]
) -> tuple[tuple[str, ...], ...]:
    """Merge the closest families to meet the classifier limit. Ward linkage keeps them balanced."""
    families = list(families)
    means = np.array(
        [np.mean([centroids[lang] for lang in family], axis=0) for family in families]
    )
    gram = means.astype(float) @ means.T
    while _count_classifiers(families) > _MAX_CLASSIFIERS:
        sizes = np.array([len(family) for family in families])
        sq_norms = np.diag(gram)
        n_pairs = np.outer(sizes, sizes)
        # A merge adds one classifier per new within-family pair and removes one per other family.
        reduces_count = np.triu(n_pairs < len(families) - 1, 1)
        if not reduces_count.any():
            raise ValueError(
                f"the labels need over {_MAX_CLASSIFIERS} machines in any grouping found"
            )
        costs = (
            n_pairs
            / np.add.outer(sizes, sizes)
            * (np.add.outer(sq_norms, sq_norms) - 2 * gram)
        )
        dst, src = np.unravel_index(
            np.where(reduces_count, costs, np.inf).argmin(), costs.shape
        )
        src_weight = sizes[src] / (sizes[dst] + sizes[src])
        gram[dst] += src_weight * (gram[src] - gram[dst])
        gram[:, dst] += src_weight * (gram[:, src] - gram[:, dst])
        gram = np.delete(np.delete(gram, src, 0), src, 1)
        families[dst] = tuple(sorted(families[dst] + families.pop(src)))
    return tuple(families)


def _one_vs_one_pairs(
    families: tuple[tuple[str, ...], ...],
) -> list[tuple[tuple[str, ...], ...]]:
    """Return each classifier's class pair: family pairs, then language pairs within each family."""
    class_sets = [
        families,
        *([(language,) for language in family] for family in families),
    ]
    return [pair for classes in class_sets for pair in combinations(classes, 2)]


def _sample_per_language(
    examples: DataFrame, counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language and extract their features.

    Each language is downsampled to about twice the limit during the scan to avoid partition skew.
    """
    features = map_slices(
        _extract_features_batch, "text", "features array<int>, values array<float>"
    )
    fractions = create_map(
        *[lit(x) for lang in counts for x in (lang, 2 * limit / counts[lang])]
    )
    uniform_hash = col("digest") / 2.0**64 + 0.5
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    return (
        examples.filter(uniform_hash <= fractions[col("lang")])
        .distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= limit)
        .select("lang", "digest", features.alias("profile"))
        .select("lang", "digest", "profile.*")
    )


def _extract_ngram_features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of a text's letters and word boundaries.

    Returns the feature indices and the square roots of their relative frequencies.
    """
    text = f" {content.decode(errors='replace').lower()} "
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.float32)
    keep_mask = is_letter | np.concatenate(([True], is_letter[:-1]))
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]

    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER)
    counts = np.bincount(np.concatenate(hashes) >> (32 - _FEATURE_BITS))
    features = np.flatnonzero(counts > 0)
    counts = counts[features]
    return features, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _extract_features_batch(texts: pa.Array) -> pa.Array:
    features, values = zip(*map(_extract_ngram_features, to_bytes_list(texts)))
    columns = [pa.array([row.astype(np.int32) for row in features]), pa.array(values)]
    return pa.StructArray.from_arrays(columns, ["features", "values"])


def _train_svm(rows: pa.Table, cost: float) -> pa.Table:
    """Train a class-balanced linear SVM with squared hinge loss by dual coordinate descent."""
    rows = rows.sort_by([("digest", "ascending"), ("sign", "ascending")])
    labels = rows["sign"].to_numpy()
    features, values = (rows[name].to_numpy() for name in ("features", "values"))
    class_fraction = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    ridge = class_fraction / cost

    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            gradient = (
                labels[i] * (weights.take(features[i]) @ values[i])
                - 1
                + ridge[i] * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + ridge[i]))
            if step:
                duals[i] += step
                weights[features[i]] += step * labels[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {
            "machine": rows["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
            "converged": [bool(max_step < _TOLERANCE)],
        }
    )


def _vote_one_vs_one(
    margin_iter, n_classes: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Consume one margin array per class pair and return each row's predicted class and score."""
    votes = np.zeros((n_classes, n_rows))
    min_margins = np.full((n_classes, n_rows), np.inf)
    for pair, margins in zip(combinations(range(n_classes), 2), margin_iter):
        for class_idx, class_margins in zip(pair, (margins, -margins)):
            votes[class_idx] += class_margins > 0
            min_margins[class_idx] = np.minimum(min_margins[class_idx], class_margins)
    scores = (1 + np.tanh(_SCORE_SLOPE / 2 * min_margins)) / 2
    predictions = np.argmax(2 * votes + scores, axis=0)
    return predictions, scores[predictions, np.arange(n_rows)]
