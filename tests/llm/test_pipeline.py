from collections import Counter

import pytest

import corpus_pipeline
from tallyline.llm.corpus import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    apply_random_edits,
)
from tests.llm.test_bpe import encode_with_reference
from tests.support import collect_sorted_rows, write_table

# The credential and the junk text are fake test data.
LEAK, JUNK = "password=k3Jq9Zt7Lm2X", "#%& q " * 60


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    rows = [
        (doc_id, generate_text(doc_id, 120), "aa", "web" if doc_id % 10 else None)
        for doc_id in range(200)
    ]
    rows += [
        (200, rows[0][1], "aa", "web"),
        (201, apply_random_edits(rows[1][1], 1, 1), "aa", "web"),
        rows[2],
    ]
    rows += [
        (202, JUNK, "aa", "web"),
        (203, f"{generate_text(203, 120)} {LEAK}", None, "web"),
    ]
    rows += [
        (204, generate_text("long", 20_000), "aa", "web"),
        (None, generate_text("no id", 120), "aa", "web"),
    ]
    rows += [
        (doc_id, text, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:3], 300)
    ]
    records = [dict(zip(DOCUMENTS.columns, row)) for row in rows]
    return write_table(tmp_path_factory.mktemp("corpus"), DOCUMENTS, records)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir, tmp_path_factory) -> list:
    docs_df = DOCUMENTS.load(spark, corpus_dir)
    output_dir = tmp_path_factory.mktemp("stages")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_conflicting_columns(docs_df), corpus_dir).write.parquet(
            str(output_dir / name)
        )
        docs_df = spark.read.parquet(str(output_dir / name))
        stage_outputs.append(docs_df)
    return stage_outputs


def test_each_stage_transforms_previous_stage_output(outputs):
    assert all(df.dtypes == list(DOCUMENTS.types.items()) for df in outputs[:-1])
    identified, deduplicated, redacted, mixed, encoded = (
        df.collect() for df in outputs
    )
    assert Counter(row.doc_id for row in identified) == Counter(
        [*range(202), 2, 203, 204, None]
    )
    assert {row.lang for row in identified} == {"aa"}
    assert sorted(row.doc_id for row in deduplicated) == [*range(200), 203, 204]

    expected_texts = {
        row.doc_id: row.text.replace(LEAK, "password=[SECRET]") for row in deduplicated
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)

    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    assert sum(row.source is None for row in mixed) > 2 * sum(
        row.source is None for row in redacted
    )
    expected_encodings = Counter(
        (row.doc_id, encode_with_reference(row.text)) for row in mixed
    )
    assert Counter((row.doc_id, row.ids) for row in encoded) == expected_encodings
    assert all(row.is_lossless for row in encoded)


def test_end_to_end_run_matches_stage_by_stage_run(spark, corpus_dir, outputs):
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, corpus_dir)
    ) == collect_sorted_rows(outputs[-1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_table(tmp_path, DOCUMENTS, [])
        ).collect()
        == []
    )
