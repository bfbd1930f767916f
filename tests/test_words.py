from collections import Counter

import pytest

from tallyline.functions.spelling import Language
from tallyline.operators import sketches, vocabulary, words
from tallyline.plans import words as jobs
from tallyline.plans.words_sql import WORD_COUNTS
from tallyline.scratch import create_small_df
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

# Each case is (language, token, expected lenient word, expected strict word). The corrupted tokens are synthetic.
TOKEN_CASES = [
    ("en", "The", "the", "the"),
    ("en", "word,", "word", None),
    ("en", "U.S.", "us", None),
    ("en", "well-known", "well-known", "well-known"),
    ("en", "co-(op)", "co-op", None),
    ("en", "2nd", "nd", None),
    ("en", "äiti", "iti", None),
    ("en", "b\tc", "bc", None),
    ("en", "\N{KELVIN SIGN}ey", "ey", None),
    ("en", "I", "i", "i"),
    ("en", "wiki", "wiki", "wiki"),
    ("en", "w" * 50_000, "w" * 50_000, "w" * 50_000),
    *(
        ("en", token, None, None)
        for token in ("-x", "x-", "a--b", "a-.-b", "-", "b", "5", "")
    ),
    ("fi", "ÄITI", "äiti", "äiti"),
    ("fi", "a\N{COMBINING DIAERESIS}iti", "aiti", None),
    ("fi", "wi-ki", "wi-ki", "wi-ki"),
    *(("fi", token, None, None) for token in ("å", "a", "xWIKIx", "wi.ki")),
    ("sv", "hus", None, None),
]


@pytest.mark.parametrize("strict", [False, True])
def test_explode_words_normalizes_or_rejects_tokens(spark, strict):
    lines_df = create_small_df(
        spark, [case[:2] for case in TOKEN_CASES], "lang string, line_text string"
    )
    actual_df = words.explode_words(words.with_languages(lines_df), strict).select(
        "lang", "line_text", "word"
    )
    assert_rows_equal(
        actual_df,
        [(*case[:2], case[2 + strict]) for case in TOKEN_CASES if case[2 + strict]],
    )


def test_token_positions_account_for_empty_and_rejected_tokens(spark):
    lines_df = words.with_languages(
        create_small_df(
            spark, [("en", " one  2 two ")], "lang string, line_text string"
        )
    )
    assert_rows_equal(
        words.explode_words(lines_df).select("token_no", "word"),
        [(2, "one"), (5, "two")],
    )


def test_count_words_supports_custom_language(spark):
    lines_df = create_small_df(
        spark, [("el", "ΑΒΓ α β ab")], "lang string, line_text string"
    )
    counts_df = words.count_words(
        words.with_languages(lines_df, [Language("el", "Greek", "αβγ", ("α",))])
    )
    assert_rows_equal(counts_df, [("Greek", "αβγ", 1, 3), ("Greek", "α", 1, 1)])


def test_longest_frequent_word_sums_counts_across_languages(spark):
    rows = [
        ("en", "bbb", 120, 3),
        ("fi", "bbb", 40, 3),
        ("en", "aa", 161, 2),
        ("en", "ccc", 150, 3),
    ]
    counts_df = create_small_df(
        spark, rows, "language string, word string, word_count bigint, word_length int"
    )
    assert collect_sorted_rows(
        vocabulary.find_longest_frequent_word(counts_df, 150)
    ) == [("bbb", 3, 160)]
    assert collect_sorted_rows(
        vocabulary.find_longest_frequent_word(counts_df, 161)
    ) == [("aa", 2, 161)]
    assert (
        collect_sorted_rows(vocabulary.find_longest_frequent_word(counts_df, 162)) == []
    )


def test_top_words_respects_language_length_and_limit(spark, awkward_dir):
    query = f"""
        SELECT row_number() OVER (ORDER BY word_count DESC, word) AS place, word, word_count FROM ({WORD_COUNTS})
        WHERE language = 'English' AND word_length = 3 QUALIFY place <= 7
    """
    expected = run_sql(awkward_dir, query).fetchall()
    assert_rows_equal(
        jobs.top_words_of_length(spark, awkward_dir, "English", 3, 7), expected
    )
    with pytest.raises(ValueError, match="English, Finnish"):
        jobs.top_words(spark, awkward_dir, "Latin")


def assert_estimates_within_bounds(
    vocabulary_sizes_df, frequent_words_df, exact_counts: dict[tuple[str, str], int]
) -> None:
    total_counts = Counter()
    distinct_counts = Counter(language for language, _ in exact_counts)
    for (language, _), count in exact_counts.items():
        total_counts[language] += count
    total_counts["both"], distinct_counts["both"] = total_counts.total(), len(
        {word for _, word in exact_counts}
    )

    size_estimates = vocabulary_sizes_df.collect()
    assert {row.language: row.total_words for row in size_estimates} == total_counts
    assert all(
        row.distinct_estimate
        == pytest.approx(distinct_counts[row.language], rel=0.03, abs=1)
        for row in size_estimates
    )

    frequency_estimates = {
        (row.language, row.word): row for row in frequent_words_df.collect()
    }
    assert set(frequency_estimates) >= {
        key
        for key, count in exact_counts.items()
        if 1000 * count >= total_counts[key[0]]
    }
    for key, row in frequency_estimates.items():
        assert row.total_words == total_counts[row.language]
        assert (
            0.00075 * row.total_words
            <= exact_counts[key]
            <= row.count_estimate
            <= exact_counts[key] + 0.00025 * row.total_words
        )


def test_sketch_jobs_stay_within_error_bounds(spark, data_dir):
    exact_counts = {
        (language, word): count
        for language, word, count, _ in run_sql(data_dir, WORD_COUNTS).fetchall()
    }
    frequent_words_df = jobs.approx_frequent_words(spark, data_dir)
    assert_estimates_within_bounds(
        jobs.approx_distinct_words(spark, data_dir), frequent_words_df, exact_counts
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    occurrences_df = spark.range(600_000, numPartitions=6).selectExpr(
        "if(id % 4 = 0, 'Finnish', 'English') AS language",
        "concat('ä', int(exp(rand(5) * 15))) AS word",
    )
    exact_counts = Counter(collect_sorted_rows(occurrences_df))
    assert len(exact_counts) > 100_000
    frequent_words_df = sketches.estimate_frequent_words(occurrences_df, 0.001)
    assert_estimates_within_bounds(
        sketches.estimate_vocabulary_size(occurrences_df),
        frequent_words_df,
        exact_counts,
    )


def test_sketches_return_no_rows_for_empty_input(spark):
    empty_df = create_small_df(spark, [], "language string, word string")
    assert collect_sorted_rows(sketches.estimate_vocabulary_size(empty_df)) == []
    assert collect_sorted_rows(sketches.estimate_frequent_words(empty_df, 0.001)) == []
