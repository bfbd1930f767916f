import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.corpus import DOCUMENTS
from tallyline.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tallyline.scratch import create_small_df
from tests.llm.support import (
    make_documents_df_from_rows,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table


def corpus(spark):
    """Create 9,000 ten-character documents: two thirds from one source, and one ninth with a null source."""
    source = F.expr(
        "CASE WHEN id % 9 < 6 THEN 'web' WHEN id % 9 < 8 THEN 'books' END"
    ).alias("source")
    return spark.range(9000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), source
    )


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (u, mean)
        for u in (1e-9, 0.05, 0.37, 0.5, 0.93, 0.999999)
        for mean in (1e-6, 0.3, 1.0, 7.5, 2000.0)
    ]

    def compute_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in range(3000)
        )
        return sum(cumulative < probability for cumulative in accumulate(pmf))

    result_df = create_small_df(spark, cases, "u double, mean double").select(
        "*", poisson_quantile(F.col("u"), F.col("mean"))
    )
    assert_rows_equal(result_df, [(*case, compute_quantile(*case)) for case in cases])


def test_sampling_rates_match_known_values(spark):
    rows = [
        (1, "x" * 16, None, "a"),
        (2, "éé", None, None),
        (3, "😀😀", None, None),
        (4, None, None, "blank"),
    ]
    docs_df = make_documents_df_from_rows(spark, rows)
    assert_rows_equal(
        compute_sampling_rates(docs_df),
        [("a", 16, 2 / 3, 5 / 6), (None, 4, 1 / 3, 5 / 3), ("blank", 0, 0.0, 0.0)],
    )
    weighted_df = compute_sampling_rates(
        docs_df, {None: 3, "blank": 5, "absent": 1}, epochs=2
    )
    assert_rows_equal(
        weighted_df, [("a", 16, 0.0, 0.0), (None, 4, 1.0, 10.0), ("blank", 0, 0.0, 0.0)]
    )
    assert compute_sampling_rates(docs_df, {None: 1}).filter("rate > 0").count() == 1
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs_df, {"a": -1})


def test_mix_is_weighted_poisson_sampled_and_shuffled(spark):
    mixed_df = mix_sources(
        corpus(spark), {"web": 0.2, "books": 0.5, None: 0.3}, epochs=2
    )
    rows = mixed_df.collect()
    assert "Python" not in get_physical_plan(mixed_df)
    for subset, tolerance in ((rows, 0.015), (rows[:2000], 0.04), (rows[-2000:], 0.04)):
        proportions = {
            source: count / len(subset)
            for source, count in Counter(row.source for row in subset).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.2, "books": 0.5, None: 0.3}, abs=tolerance
        )
    assert (
        len({(row.doc_id, row["copy"]) for row in rows})
        == len(rows)
        == pytest.approx(18_000, rel=0.03)
    )
    sampled_web_ids = {row.doc_id for row in rows if row.source == "web"}
    assert len(sampled_web_ids) / 6000 == pytest.approx(1 - math.exp(-0.6), abs=0.03)


def test_output_order_depends_only_on_seed(spark, as_if_huge):
    def collect_order(n_partitions: int, seed: int) -> list:
        docs_df = corpus(spark).filter("doc_id < 300").repartition(n_partitions)
        return mix_sources(docs_df, seed=seed).select("doc_id", "copy").collect()

    assert collect_order(1, 0) == collect_order(7, 0) != collect_order(7, 1)


def test_edge_case_rows_are_sampled_like_other_rows(spark):
    rows = [
        (None, "text", None, None),
        (1, None, None, None),
        (2, "", "en", None),
        (3, "long " * 50_000, "en", None),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(make_documents_df_from_rows(spark, rows + rows[2:3])),
        epochs=20,
    )
    counts = dict(
        mixed_df.filter("draw = 'clash' AND round(rate, 6) = 20")
        .groupBy("doc_id")
        .count()
        .collect()
    )
    assert set(counts) == {None, 1, 2, 3} and counts[2] % 2 == 0
    assert mix_sources(make_documents_df(spark, [])).collect() == []


def test_job_resamples_documents_without_modifying_them(spark, sample_dir):
    docs = {tuple(doc.values()) for doc in read_table(sample_dir, DOCUMENTS)}
    rows = jobs.mixed_corpus(spark, sample_dir).select(*DOCUMENTS.columns).collect()
    assert set(map(tuple, rows)) <= docs and len(rows) == pytest.approx(
        len(docs), rel=0.15
    )
