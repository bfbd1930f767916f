from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm.linking import (
    assign_candidate_groups,
    link_groups,
    find_linked_components,
    map_tiles,
)
from tallyline.llm.shingles import find_shingles
from tallyline.scratch import Scratch, create_small_df
from tallyline.session import overridden
from tests.llm.support import find_connected_components, split_words
from tests.support import get_physical_plan


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé😀\x00 \t\n ", max_size=40), min_size=1), st.integers(1, 4)
)
def test_shingles_and_hashes_map_one_to_one(texts, width):
    hashes, _, offsets = find_shingles(pa.array(["skipped", *texts])[1:], width)
    pairs = set()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words = split_words(text)
        shingles = [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(shingles, hashes[start:end].tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_small_tiles_are_bundled_and_not_split_by_arrow_batches(spark):
    buckets = [range(60), *(range(start, start + 3) for start in range(50, 250, 2))]
    rows = [
        (doc_id, bucket, 1 / 32)
        for bucket, doc_ids in enumerate(buckets)
        for doc_id in doc_ids
    ]

    def list_pairs(tiles, candidate_mask):
        id_pairs = np.sort(tiles["doc_id"].to_numpy()[np.argwhere(candidate_mask)])
        return pa.table(
            [*id_pairs.T.copy(), np.full(len(id_pairs), len(tiles["owner"].unique()))],
            ["a", "b", "groups"],
        )

    with Scratch(spark) as scratch, overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}
    ):
        groups_df = assign_candidate_groups(
            create_small_df(spark, rows, "doc_id bigint, bucket bigint, share double"),
            scratch,
        )
        actual = map_tiles(
            groups_df,
            [],
            list_pairs,
            "a bigint, b bigint, groups bigint",
            bundle_rows=8,
        ).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        {pair for doc_ids in buckets for pair in combinations(doc_ids, 2)}
    )
    assert max(row.groups for row in actual) > 1


def test_each_candidate_pair_is_compared_once_in_a_small_tile(spark):
    """One bucket holds most documents, and overlapping buckets have different minimum document IDs."""
    buckets = {1: range(60), 2: range(10, 70), 3: range(10, 15), 4: [80, 81], 5: [90]}
    rows = [
        (doc_id, bucket, 1 / 8)
        for bucket, doc_ids in buckets.items()
        for doc_id in doc_ids
    ]

    def link_if_small(items, candidate_mask):
        return candidate_mask & (len(items) < 40)

    with Scratch(spark) as scratch:
        groups_df = assign_candidate_groups(
            create_small_df(spark, rows, "doc_id bigint, bucket bigint, share double"),
            scratch,
        )
        links_df = link_groups(
            groups_df.withColumns({"item": F.lit(b""), "copies": F.lit(1)}),
            link_if_small,
        )
        link_counts = dict(links_df.groupBy("doc_id").agg(F.sum("n_links")).collect())
    pairs = {pair for doc_ids in buckets.values() for pair in combinations(doc_ids, 2)}
    assert link_counts == Counter(doc_id for pair in pairs for doc_id in pair)


def test_single_block_hot_group_is_spread_across_all_partitions(spark):
    buckets_df = spark.range(1000).selectExpr(
        "id AS doc_id", "0L AS bucket", "1 / 1024 AS share"
    )
    with Scratch(spark) as scratch:
        members_df = scratch.store(
            assign_candidate_groups(buckets_df, scratch)
        ).withColumns({"item": F.lit(b""), "copies": F.lit(1)})
        links_df = link_groups(members_df, lambda _, candidate_mask: candidate_mask)
        assert get_physical_plan(links_df).count("Exchange") == 1
        links_per_partition = dict(
            links_df.groupBy(F.spark_partition_id()).agg(F.sum("n_links")).collect()
        )
    assert sum(links_per_partition.values()) == 1000 * 999
    assert (
        len(links_per_partition) == 8
        and max(links_per_partition.values()) < 0.25 * 1000 * 999
    )


def link_and_count_comparisons(
    spark, buckets: dict, block_docs: int, link_predicate
) -> tuple[dict, int]:
    """Return each document's component ID and the number of pairwise comparisons performed.

    `link_predicate` takes two arrays of document IDs and returns a mask of the linked pairs.
    """
    rows = [
        (doc_id, bucket, 1 / block_docs)
        for bucket, doc_ids in buckets.items()
        for doc_id in doc_ids
    ]
    comparison_counts = []

    def compare(items, candidate_mask):
        ids = np.array([int(item) for item in items])
        return candidate_mask & link_predicate(ids[:, None], ids)

    def link_members(members_df):
        members_df = members_df.withColumns(
            {"item": F.expr("binary(string(doc_id))"), "copies": F.lit(1)}
        )
        comparison_counts.append(
            link_groups(members_df, lambda _, candidate_mask: candidate_mask)
            .agg(F.sum("n_links"))
            .first()[0]
            // 2
        )
        return link_groups(members_df, compare)

    with Scratch(spark) as scratch:
        groups_df = assign_candidate_groups(
            create_small_df(spark, rows, "doc_id bigint, bucket bigint, share double"),
            scratch,
        )
        components = dict(
            find_linked_components(
                scratch.store(groups_df), link_members, scratch
            ).collect()
        )
    return {doc_id: components.get(doc_id, doc_id) for doc_id, _, _ in rows}, sum(
        comparison_counts
    )


@pytest.mark.parametrize("density", [0.004, 0.02])
def test_skipping_resolved_pairs_preserves_components(spark, density):
    """Every third document is in one dense component; the rest are attached by single edges, in overlapping buckets."""
    buckets = {1: range(200), 2: range(50, 280), 3: range(120, 300), 4: [300, 301]}
    adjacency = np.triu(np.random.default_rng(5).random((302, 302)) < density)
    adjacency[::3, ::3] = True
    adjacency |= adjacency.T
    components, _ = link_and_count_comparisons(
        spark, buckets, 16, lambda left, right: adjacency[left, right]
    )
    edges = [
        pair
        for doc_ids in buckets.values()
        for pair in combinations(doc_ids, 2)
        if adjacency[pair]
    ]
    assert components == find_connected_components(range(302), edges)


def test_comparisons_scale_linearly_with_component_size(spark):
    """The group's owner and nine other members are isolated nodes."""
    n_docs, block_docs = 10_000, 32
    components, n_comparisons = link_and_count_comparisons(
        spark,
        {1: range(n_docs)},
        block_docs,
        lambda left, right: (left % 1000 > 0) & (right % 1000 > 0),
    )
    assert components == {
        doc_id: 1 if doc_id % 1000 else doc_id for doc_id in range(n_docs)
    }
    assert n_comparisons < 2 * block_docs * n_docs
