import zlib

import numpy as np
import pytest

from tallyline.llm import jobs
from tallyline.llm.corpus import DOCUMENTS
from tallyline.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df_from_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table

# Synthetic languages; the first is written in two scripts.
SYLLABLES = [
    ("aa", "ka to mi re su na"),
    ("aa", "ка то ми ре су на"),
    ("bb", "schw erg ung lich bau tz"),
]


def make_training_rows() -> list[tuple]:
    labelled = [
        (generate_text(seed, 20 + 3 * seed, syllables), lang)
        for lang, syllables in SYLLABLES
        for seed in range(40)
    ]
    edge_cases = [
        (None, "aa"),
        ("123", "cc"),
        (generate_text(1, 50, "ox ul yp"), None),
        labelled[0],
        labelled[0],
    ]
    return [
        (i or None, text, lang, None)
        for i, (text, lang) in enumerate(labelled + edge_cases)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            make_documents_df_from_rows(spark, make_training_rows())
        ),
        sample_per_language=60,
    )


def test_multi_script_language_gets_centroid_per_script(spark, model):
    assert model.languages == ["aa", "bb"]
    assert np.allclose(np.linalg.norm(model.centroids, axis=1), 1)
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(
                spark,
                [generate_text("new", 80, syllables) for _, syllables in SYLLABLES],
                "bb",
            ),
            model,
        )
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(3)] == ["aa", "aa", "bb"]
    assert all(row.score > 0.85 and not row.rejected for row in predictions.values())


def test_outliers_are_rejected_but_keep_nearest_language(spark, model):
    # The key is fake test data.
    text_with_key = (
        generate_text("key", 15, SYLLABLES[0][1])
        + " 0b96a8c8d79c4a5085c919698889f59b72ab7bb6 +1 555-5254"
    )
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(
                spark, [generate_text(1, 80, "ox ul yp"), "#%& a " * 50, text_with_key]
            ),
            model,
        )
    )
    assert [predictions[doc_id].rejected for doc_id in range(3)] == [True, True, False]
    assert {row.lang_pred for row in predictions.values()} <= {"aa", "bb"}


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 300, SYLLABLES[0][1])
        + " "
        + generate_text(2, 100_000, SYLLABLES[2][1])
    )
    assert (
        identify_languages(make_documents_df(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_edge_case_predictions_are_independent_of_row_order(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, None).union(
            make_documents_df(spark, EDGE_CASE_TEXTS[::-1])
        )
    )
    rows = identify_languages(docs_df.coalesce(1), model).collect()
    assert len(rows) == 2 * len(
        {(row.text, row.lang_pred, row.score, row.rejected) for row in rows}
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred == "und") == (not has_letter)
            and 0 <= row.score <= 1
            and row.draw == "clash"
        )
        assert has_letter or (row.rejected and row.score == 0)


def test_model_is_independent_of_partitioning(spark, model):
    refit_model = fit_language_model(
        make_documents_df_from_rows(spark, make_training_rows()[::-1]).repartition(3),
        sample_per_language=60,
    )
    assert np.array_equal(refit_model.centroids, model.centroids) and np.array_equal(
        refit_model.idf, model.idf
    )


def test_untrained_model_does_not_reject_text_with_letters(spark):
    untrained_model = fit_language_model(make_documents_df(spark, []))
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, ["some text", None]), untrained_model
        )
    )
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].rejected)
        for doc_id in range(2)
    ] == [("und", False), ("und", True)]
    assert (
        identify_languages(make_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = collect_by_id(jobs.document_languages(spark, sample_dir))
    docs = read_table(sample_dir, DOCUMENTS)
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert len(predictions) == len(docs) and sum(
        row.held_out for row in predictions.values()
    ) == len(held_out)
    assert all(predictions[doc["doc_id"]].held_out for doc in held_out)
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
