"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from ebbline.llm.corpus import DOCUMENT_COLUMNS
from ebbline.llm.packing import explode_pieces
from tests.llm.support import (
    create_documents_df,
    reference_token_ids,
    edge_case_documents,
    packed,
    generate_text,
    save,
)


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    languages = ["en", "de", "fr", "es"] * 8
    texts = {
        doc_id: generate_text(doc_id, 150, lang)
        for doc_id, lang in enumerate(languages)
    }
    clean_ids = set(texts)
    passage = generate_text("shared", 60)
    long_text = generate_text("close", 3000)
    texts |= {
        100: "too short",
        101: "ha " * 80,
        102: " ".join(map(str, range(1000, 1080))),
    }
    # The appended word flips one bit of this text's SimHash fingerprint.
    texts |= {103: texts[0], 104: long_text, 105: f"{long_text} edited"}
    unique_texts = {106: generate_text("a", 90), 107: generate_text("b", 90)}
    texts |= {
        106: f"{unique_texts[106]}\n{passage}",
        107: f"{passage} {unique_texts[107]}",
        108: passage,
    }
    labels = dict(enumerate(languages))
    rows = [
        (doc_id, text, labels.get(doc_id), "host", len(text))
        for doc_id, text in texts.items()
    ]

    out_dir = str(tmp_path / "stages")
    sequences_df = corpus_pipeline.run(spark, save(spark, tmp_path, rows), out_dir)
    remaining_ids, dropped_by_stage = set(texts), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{out_dir}/{name}")
        assert tuple(stage_df.columns) == DOCUMENT_COLUMNS
        rows_by_id = {row.doc_id: row for row in stage_df.collect()}
        dropped_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert dropped_by_stage == [{100, 101}, {102}, {103, 105}, {108}]

    expected_texts = {
        doc_id: texts[doc_id] for doc_id in (*clean_ids, 104)
    } | unique_texts
    assert {doc_id: (row.text, row.n_chars) for doc_id, row in rows_by_id.items()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    token_bytes = dict.fromkeys(expected_texts, b"")
    for piece in explode_pieces(sequences_df).orderBy("start").collect():
        token_bytes[piece.doc_id] += piece.ids
    assert token_bytes == {
        doc_id: packed(
            [*reference_token_ids("byte_bpe_50k.json", expected_texts[doc_id]), 1]
        )
        for doc_id in expected_texts
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark, create_documents_df(spark, edge_case_documents()), "unused"
    )
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    if name != "packing":
        expected_copies = {"simhash_near_dedup": 1, "substring_dedup": 0}.get(name, 3)
        doc_ids = [row.doc_id for row in result_df.collect()]
        assert (doc_ids.count(200), doc_ids.count(300)) == (
            1,
            expected_copies,
        ) and None in doc_ids
    else:
        assert sum(row.doc_ids.count(300) for row in result_df.collect()) == 3
    assert stage(spark, create_documents_df(spark, []), "unused").collect() == []
