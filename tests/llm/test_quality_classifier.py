import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import jobs
from tallyline.llm.byte_network import (
    CHUNK_BYTES,
    chunk_texts,
    compute_gradients,
    init_weights,
    predict_proba,
)
from tallyline.llm.corpus import LABELS
from tallyline.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from tallyline.scratch import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table

TRAINING_CONFIG = TrainingConfig(sample_size=100, shards=2, averagings=2)


def generate_corrupted_text(seed: object) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, 30).replace(" ", "### ")


def fit(spark, n_partitions: int):
    texts = [
        (
            generate_text(seed, 60)
            if seed % 3
            else f"{generate_text(-seed, seed)} {generate_corrupted_text(seed)}"
        )
        for seed in range(120)
    ]
    labels = [(seed, int(seed % 3 > 0), None) for seed in range(120)]
    labels = create_small_df(
        spark,
        [*labels, (0, 1, 0), (1, None, 0), (2, 7, 0), (None, 0, 0)],
        LABELS.schema,
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts).union(
            make_documents_df(spark, {1: None, 2: texts[2], None: "x"})
        )
    )
    return fit_quality_model(
        docs_df.repartition(n_partitions), labels, "quality", TRAINING_CONFIG
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, 1)


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_chunks_overlap_and_cover_every_four_byte_window(length):
    text = np.random.default_rng(length).integers(33, 127, length, np.uint8).tobytes()
    chunks = chunk_texts(pa.array(["before", text.decode(), "after"]))
    rows = [
        bytes(row[row < 256].tolist())
        for row in chunks.rows[chunks.offsets[1] : chunks.offsets[2]]
    ]
    assert rows and all(row in text for row in rows)
    assert all(any(text[i : i + 4] in row for row in rows) for i in range(length))


def test_gradients_match_finite_differences():
    weights = {name: values.astype(float) for name, values in init_weights(3).items()}
    chunks = chunk_texts(
        pa.array([generate_text(1, 70), generate_corrupted_text(2), "é", ""])
    )
    labels = np.array([1, 0, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = predict_proba({**weights, name: weights[name] + delta}, chunks)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in compute_gradients(weights, chunks, labels).items():
        delta = 1e-7 * np.random.default_rng(1).normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_corrupted_suffix_lowers_score_of_long_text(spark, model):
    long_text = generate_text("long", 50_000)
    predictions = collect_by_id(
        score_quality(
            make_documents_df(
                spark,
                [
                    generate_text("new", 60),
                    generate_corrupted_text("new"),
                    long_text,
                    long_text + generate_corrupted_text(1),
                ],
            ),
            model,
        )
    )
    assert [predictions[doc_id].predicted for doc_id in range(3)] == [1, 0, 1]
    assert predictions[3].score < predictions[2].score - 0.1


def test_identical_edge_case_texts_get_identical_scores(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS).union(
            make_documents_df(spark, EDGE_CASE_TEXTS[::-1], None)
        )
    )
    rows = score_quality(docs_df, model).collect()
    scores_by_text = {}
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert scores_by_text.setdefault(row.text or "", row.score) == row.score
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_training_is_independent_of_partitioning(spark, model):
    assert all(
        np.array_equal(values, model[name]) for name, values in fit(spark, 5).items()
    )


def test_untrained_model_scores_every_text_one_half(spark):
    docs_df = make_documents_df(spark, ["some text", None])
    untrained_model = fit_quality_model(
        docs_df, create_small_df(spark, [], LABELS.schema), "quality", TRAINING_CONFIG
    )
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }


def test_held_out_recall_on_sample_data(spark, sample_dir):
    predictions = collect_by_id(jobs.quality_scores(spark, sample_dir))
    held_out = [
        row
        for row in read_table(sample_dir, LABELS)
        if predictions[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        is_correct = [
            predictions[row["doc_id"]].predicted == label
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(is_correct) >= min_recall
