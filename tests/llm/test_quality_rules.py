import random

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.corpus import DOCUMENTS, LABELS
from tallyline.llm.jobs_sql import BASE_QUALITY_COUNTS_SQL
from tallyline.llm.quality_rules import apply_quality_rules, jensen_shannon_distance
from tallyline.scratch import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df_from_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, read_table, write_table

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_text_with_common_words(
    seed: object, n_words: int, common_words: str
) -> str:
    """Generate text in which every other word is sampled from the space-separated `common_words`."""
    rng = random.Random(str(seed))
    return " ".join(
        f"{rng.choice(common_words.split())} {word}"
        for word in generate_text(seed, n_words // 2).split()
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 1, 0], [0, 1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    df = create_small_df(spark, rows, "n int, a array<int>, b array<int>")
    expected = [0.0, 1.0, round(0.5**0.5, 6), None, None]
    assert_rows_equal(
        df.select("n", jensen_shannon_distance(F.col("a"), F.col("b"))),
        enumerate(expected),
    )


def test_base_counts_match_known_values(spark):
    texts = {
        1: "a b c d e f X a b c d e f",
        2: "la la la la la la",
        3: "one|two\n \n<é😀>\none|two\n \none|two\r\n<é😀>",
        4: f"a b c d e {generate_text(1, 40)} a b c d e",
        5: f"a b c d e {generate_text(1, 39)} a b c d e",
        6: "ab c d e f a bc d e f",
        None: None,
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, None).union(
            make_documents_df(spark, {2: texts[2]})
        )
    )
    expected = [
        (1, 13, 13, 0, 0, 12, True),
        *[(2, 6, 12, 0, 0, 6, True)] * 2,
        (3, 5, 29, 7, 2, 0, True),
        (4, 50, len(texts[4]) - 49, 0, 0, 10, False),
        (5, 49, len(texts[5]) - 48, 0, 0, 10, True),
        (6, 10, 12, 0, 0, 0, False),
        (None, 0, 0, 0, 0, 0, True),
    ]
    assert_rows_equal(apply_quality_rules(docs_df).select(*BASE_COLUMNS), expected)


def test_documents_are_compared_to_per_language_reference(spark):
    common_words = {"en": "the of and to", None: "der die und zu"}
    rows = [
        (
            (lang, seed),
            generate_text_with_common_words((lang, seed), 200, common_words[lang]),
            lang,
        )
        for lang in common_words
        for seed in range(30)
    ]
    clean_text = generate_text_with_common_words("good", 200, common_words["en"])
    # The corrupted texts are synthetic test data.
    rows += [
        ("shouted", clean_text.upper(), "en"),
        ("symbols", clean_text.replace(" ", " ### "), "en"),
        (
            "wrong words",
            generate_text_with_common_words("wrong", 200, common_words[None]),
            "en",
        ),
        (
            "too short to judge",
            generate_text_with_common_words("short", 12, common_words[None]).upper(),
            "en",
        ),
        (
            "very long",
            generate_text_with_common_words("long", 60_000, common_words["en"]),
            "en",
        ),
        ("no reference", "too few words", "sv"),
    ]
    docs_df = make_documents_df_from_rows(
        spark,
        [(doc_id, text, lang, None) for doc_id, (_, text, lang) in enumerate(rows)],
    )
    results_by_name = {
        rows[doc_id][0]: row
        for doc_id, row in collect_by_id(apply_quality_rules(docs_df)).items()
    }
    dropped = {name for name, row in results_by_name.items() if not row.kept}
    assert dropped == {"shouted", "symbols", "wrong words", "no reference"}
    assert (
        results_by_name["wrong words"].character_distance < 0.05
        and results_by_name["no reference"].word_distance is None
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_job_matches_sql_counts_and_keeps_high_quality_documents(
    spark, sample_dir, tmp_path
):
    edge_cases = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_dir = write_table(
        tmp_path, DOCUMENTS, read_table(sample_dir, DOCUMENTS) + edge_cases
    )
    result_df = jobs.quality_verdicts(spark, input_dir)
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS), input_dir, BASE_QUALITY_COUNTS_SQL
    )
    results_by_id = collect_by_id(result_df)
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    labelled = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in read_table(sample_dir, LABELS)
    ]
    pass_rates = [
        np.mean(
            [
                row.kept
                for quality, row in labelled
                if quality == label and not row.base_failed
            ]
        )
        for label in (0, 1)
    ]
    assert pass_rates[0] < 0.25 and pass_rates[1] > 0.98
