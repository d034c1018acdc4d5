"""Tests for language identification, covering held-out accuracy and edge cases."""

import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from ebbline.llm import jobs, language
from ebbline.llm.corpus import read_corpus
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    edge_case_documents,
    generate_text,
    save,
)
from tests.support import collect_rows


def make_labelled_rows(seeds: range, words: int = 60) -> list[tuple]:
    return [
        (seed, generate_text(seed, words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


def collect_predictions(spark, model, texts) -> list[tuple]:
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        create_documents_df(spark, make_labelled_rows(range(60))), texts_per_language=25
    )


def test_distinguishes_languages_within_family(spark, model):
    assert model.converged and model.families == (
        ("de", "en", "nl"),
        ("es", "fr"),
        ("ru",),
    )
    assert model.weights.value.shape[1] == 3 + 3 + 1
    held_out_rows = make_labelled_rows(range(100, 140), words=25)
    predictions = collect_predictions(
        spark, model, [text for _, text, _ in held_out_rows]
    )
    assert [lang for lang, _ in predictions] == [lang for _, _, lang in held_out_rows]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_regional_variants_use_base_language_family(spark):
    labels = {
        "de": "de-CH",
        "nl": "NL_be",
        "fr": "fr",
        "es": "xx-Latn",
        "ru": "xx-Cyrl",
    }
    rows = [
        (seed, generate_text(seed, 60, lang), labels[lang])
        for seed in range(5)
        for lang in labels
    ]
    model = language.fit_language_model(create_documents_df(spark, rows))
    assert model.families == (("NL_be", "de-CH"), ("fr",), ("xx-Cyrl", "xx-Latn"))
    predictions = collect_predictions(
        spark, model, [generate_text(9, 60, lang) for lang in labels]
    )
    assert [lang for lang, _ in predictions] == list(labels.values())


def make_dialect_sample(lang_id: int, seed: int) -> tuple:
    """Return a row in a synthetic language; each family of five shares 2/3 of its syllables."""
    syllables = [
        "".join(
            random.Random(f"{seed_prefix} {i}").choices(string.ascii_lowercase, k=3)
        )
        for i, seed_prefix in enumerate([f"family {lang_id // 5}"] * 8 + [lang_id] * 4)
    ]
    words = random.Random(f"{lang_id} {seed}").choices(syllables, k=120)
    return seed, " ".join(words), f"l{lang_id:03d}"


def test_learns_families_when_too_many_languages_are_unlisted(spark):
    lang_ids = range(90)
    rows = [
        make_dialect_sample(lang_id, seed) for lang_id in lang_ids for seed in range(2)
    ]
    model = language.fit_language_model(create_documents_df(spark, rows))
    assert model.weights.value.shape[1] <= 2048
    assert all(
        len({int(label[1:]) // 5 for label in family}) == 1 for family in model.families
    )
    held_out_rows = [make_dialect_sample(lang_id, 7) for lang_id in lang_ids]
    predictions = collect_predictions(
        spark, model, [text for _, text, _ in held_out_rows]
    )
    assert [lang for lang, _ in predictions] == [lang for _, _, lang in held_out_rows]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, 'de')} {generate_text(2, 30_000, 'fr')}"
    assert collect_predictions(spark, model, [text])[0][0] == "fr"


def test_model_is_independent_of_row_order_and_duplicates(spark, model):
    rows = make_labelled_rows(range(60))
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, generate_text(3, 60), None)]
    shuffled_df = create_documents_df(
        spark, rows[::-1] + rows[:6] * 50 + invalid_rows
    ).repartition(3)
    retrained_model = language.fit_language_model(shuffled_df, texts_per_language=25)
    assert np.array_equal(retrained_model.weights.value, model.weights.value)


def test_filter_keeps_confident_predictions_and_preserves_columns(spark, model):
    mixed_text = f"{generate_text(500, 60, 'de')} {generate_text(500, 60, 'fr')}"
    texts = [
        generate_text(500, 60, "nl"),
        generate_text(500, 60, "es"),
        mixed_text,
        None,
        "1 + 1",
        "漢字かな交じり文",
    ]
    df = create_documents_df(spark, enumerate(texts))
    filtered_df = language.filter_by_language(df, model)
    assert collect_rows(filtered_df) == collect_rows(df.filter("doc_id < 3"))
    spanish_df = language.filter_by_language(df, model, languages=["es"])
    assert [row.doc_id for row in spanish_df.collect()] == [1]


def test_handles_single_language_and_empty_training_data(spark):
    texts = ["words", "42", None]
    english_model = language.fit_language_model(
        create_documents_df(spark, [(1, "words", "en")])
    )
    assert collect_predictions(spark, english_model, texts) == [
        ("en", 1.0),
        ("und", 0.0),
        ("und", 0.0),
    ]
    empty_model = language.fit_language_model(create_documents_df(spark, []))
    assert collect_predictions(spark, empty_model, texts) == [("und", 0.0)] * 3
    assert (
        language.filter_by_language(
            create_documents_df(spark, enumerate(texts)), empty_model
        ).count()
        == 1
    )


def test_job_returns_prediction_for_every_edge_case_row(spark, odd_corpus):
    result = collect_rows(jobs.document_languages(spark, odd_corpus))
    non_alpha_rows = [
        row
        for row in edge_case_documents()
        if not any(map(str.isalpha, row["text"] or ""))
    ]
    assert len(result) == len(edge_case_documents())
    assert sum(row["lang_pred"] == "und" for row in result) == len(non_alpha_rows)
    for row in result:
        fold = None if row["doc_id"] is None else zlib.crc32(b"%d" % row["doc_id"]) % 4
        assert row["held_out"] == (fold == 2) and 0 <= row["score"] <= 1


def test_job_excludes_held_out_rows_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40),
            "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "en",
        )
        for doc_id in range(20)
    ]
    result_df = jobs.document_languages(spark, save(spark, tmp_path, rows))
    assert {row.lang_pred for row in result_df.collect()} == {"en"}


@pytest.mark.sample
def test_held_out_accuracy_on_sample_data(spark, sample):
    labels_df = read_corpus(spark, sample).select("doc_id", "lang")
    held_out_df = (
        jobs.document_languages(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.97
