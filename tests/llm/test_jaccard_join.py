from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import jobs
from tallyline.llm.corpus import DOCUMENTS
from tallyline.llm.jaccard_join import jaccard_join
from tallyline.llm.prefix_tree import find_similar_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    generate_text,
    build_shingles,
    with_conflicting_columns,
    apply_random_edits,
    split_words,
)
from tests.support import assert_rows_equal, read_table


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return 100 * len(left & right) >= percent * len(left | right)


def brute_force_jaccard_join(texts: dict, width: int, percent: int) -> list[tuple]:
    shingle_ids = defaultdict(lambda: len(shingle_ids))
    sets = {
        doc_id: {
            shingle_ids[shingle] for shingle in build_shingles(split_words(text), width)
        }
        for doc_id, text in texts.items()
    }
    ids_by_size = sorted(
        (doc_id for doc_id in sets if sets[doc_id]),
        key=lambda doc_id: len(sets[doc_id]),
    )
    edges = [
        (small, large)
        for small, large in combinations(ids_by_size, 2)
        if 100 * len(sets[small]) >= percent * len(sets[large])
        and meets_jaccard_threshold(sets[small], sets[large], percent)
    ]
    components = find_connected_components(sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sets
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 400), max_size=12), min_size=2, max_size=12),
    st.sampled_from([1, 4, 30, 300]),
    st.integers(1, 100),
)
def test_prefix_tree_matches_brute_force(diffs, base_size, percent):
    sets = [set(range(base_size)) ^ diff or {-1} for diff in diffs]
    candidate_mask = np.triu(np.ones((len(sets), len(sets)), bool), 1)
    match_mask = find_similar_pairs(
        [np.array(sorted(elements)) for elements in sets], candidate_mask, percent
    )
    pairs = combinations(range(len(sets)), 2)
    assert set(zip(*match_mask.nonzero())) == {
        (i, j) for i, j in pairs if meets_jaccard_threshold(sets[i], sets[j], percent)
    }


@pytest.mark.parametrize(
    ("width", "percent", "block_docs"), [(3, 90, 1024), (5, 80, 16)]
)
def test_join_matches_brute_force(spark, width, percent, block_docs):
    """A third of the documents are near-duplicates of one text; others share a long passage or form an edit chain."""
    hot_text = generate_text("hot", 120)
    passage = generate_text("passage", 90)
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = (
        [apply_random_edits(hot_text, seed, seed % 4) for seed in range(70)]
        + chain[::2]
        + chain[1::2]
        + 2 * EDGE_CASE_TEXTS
    )
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(40)] + [
        generate_text(-seed, 30) for seed in range(40)
    ]
    texts += [
        hot_text.upper(),
        hot_text.replace(" ", "\n\t"),
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), 1, 300),
    ]
    texts_by_id = {7 * i - 300: text for i, text in enumerate(texts)}
    docs_df = make_documents_df(spark, texts_by_id)
    expected = brute_force_jaccard_join(texts_by_id, width, percent)
    assert_rows_equal(
        jaccard_join(docs_df, width, percent, block_docs=block_docs), expected
    )
    without_counts_df = jaccard_join(
        docs_df, width, percent, block_docs=block_docs, count_links=False
    )
    assert_rows_equal(without_counts_df, [row[:3] for row in expected])


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    nine_words = "a b c d e f g h i"
    eight_words = "k l m n o p q r"
    docs_df = make_documents_df(
        spark,
        {
            1: nine_words,
            2: f"{nine_words} j",
            3: eight_words,
            4: f"{eight_words} s",
            5: "É",
            6: "é",
            None: nine_words,
        },
    )
    with_duplicates_df = docs_df.union(
        make_documents_df(spark, {1: nine_words, 3: "a lesser text"}, lang=None)
    )
    expected = [
        (1, 9, 1, 1),
        (2, 10, 1, 1),
        (3, 8, 3, 0),
        (4, 9, 4, 0),
        (5, 1, 5, 0),
        (6, 1, 6, 0),
    ]
    assert_rows_equal(
        jaccard_join(with_conflicting_columns(with_duplicates_df), 1, 90), expected
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_input_returns_no_rows(spark, count_links):
    assert_rows_equal(
        jaccard_join(make_documents_df(spark, []), count_links=count_links), []
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, DOCUMENTS)}
    result_df = jobs.near_duplicate_components(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert_rows_equal(result_df, brute_force_jaccard_join(texts, 3, 90))
