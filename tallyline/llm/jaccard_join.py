"""Exact Jaccard self-join of documents on their word shingles, using prefix trees over globally ordered sets.

1. Count all shingles in a fixed-size table in one pass to get the global order, rarest first.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Generate candidates by prefix filtering: similar sets must share some of their first shingles.
4. Join the candidates using prefix trees (`prefix_tree`), one tile at a time (`linking`).

The ordering and tiling only affect performance; the result is always exact.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    find_run_starts,
    to_struct_array,
    aggregate_bucket_counts,
    make_text_udf,
)
from tallyline.llm.corpus import filter_by_ids, deduplicate_by_id
from tallyline.llm.linking import (
    components_from_links,
    assign_candidate_groups,
    link_groups,
    find_linked_components,
)
from tallyline.llm.prefix_tree import find_similar_pairs
from tallyline.llm.shingles import find_shingles
from tallyline.scratch import Scratch

# A set with more shingles than this counts as multiple documents when sizing blocks.
_SHINGLES_PER_ASSIGNMENT = 512


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    num_counters: int = 1 << 18,
    block_docs: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component)
    and `n_links` (the number of directly linked documents). If `count_links` is False, `n_links` is omitted; the
    components are the same, but near duplicates do not all have to be compared pairwise.

    Words are split on ASCII whitespace and A-Z are lowercased. A text with fewer than `shingle_words` words is a single
    shingle. Null or blank texts have no shingles and no links. Rows with a null `doc_id` are dropped, duplicate ids
    are resolved by keeping the maximum text, and other columns are ignored. Shingles are compared by hash.

    `num_counters` is the size of the frequency table used to order shingles: in a large corpus, more counters help
    distinguish rare boilerplate from unique text. Each task compares two blocks of up to about `block_docs` documents
    at a time.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and a shingle needs at least one word"
        )
    texts = deduplicate_by_id(docs, "text")
    get_order = cache_per_worker(
        docs.sparkSession,
        ShingleOrder,
        shingle_words,
        _estimate_frequency_levels(texts, shingle_words, num_counters),
    )

    def find_links(members: DataFrame) -> DataFrame:
        return _join_with_prefix_trees(
            filter_by_ids(texts, members), members, get_order, percent
        )

    with Scratch(docs.sparkSession) as scratch:
        prefixes = scratch.store(_compute_prefixes(texts, get_order, percent))
        grouped_by_digest = prefixes.filter("n_shingles > 0").groupBy("digest")
        representatives = scratch.store(
            grouped_by_digest.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        buckets = _prefix_buckets(
            filter_by_ids(prefixes, representatives), block_docs, scratch
        )
        members = scratch.store(
            assign_candidate_groups(buckets, scratch).join(
                representatives.drop("digest"), "doc_id"
            )
        )
        if not count_links:
            return scratch.keep(
                _propagate_components(
                    prefixes,
                    representatives,
                    find_linked_components(members, find_links, scratch),
                    scratch,
                )
            )
        links = scratch.store(find_links(members))
        link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        linked = representatives.join(
            components_from_links(links, scratch), "doc_id", "left"
        ).join(link_counts, "doc_id", "left")
        components = linked.select(
            "digest",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
        result = prefixes.join(
            scratch.store(components.filter("n_links > 0")), "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return scratch.keep(result)


def _propagate_components(
    prefixes: DataFrame,
    representatives: DataFrame,
    components: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Propagate each representative's component id to all documents with the same shingle set."""
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    linked = representatives.join(components, "doc_id", "left").filter(
        "copies > 1 OR component_id IS NOT NULL"
    )
    component_by_digest = scratch.store(linked.select("digest", component_id))
    return prefixes.join(component_by_digest, "digest", "left").select(
        "doc_id", "n_shingles", component_id
    )


@dataclass(frozen=True)
class ShingleOrder:
    """Global shingle ordering: least frequent first, then longest first (long words are rare), then by hash."""

    shingle_words: int
    commonness: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as ascending keys whose high bits encode the global order."""
        hashes, lengths, offsets = find_shingles(texts, self.shingle_words)
        freq_levels = self.commonness[
            _counter_index(hashes, len(self.commonness))
        ].astype(np.int64)
        keys = (
            freq_levels << 59
            | (31 - np.minimum(lengths >> 1, 31)) << 54
            | (hashes >> np.uint64(10)).view(np.int64)
        )
        sorted_keys = (
            np.sort(keys[start:end]) for start, end in zip(offsets, offsets[1:])
        )
        return [shingles[find_run_starts(shingles)] for shingles in sorted_keys]


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes >> np.uint64(33)).view(np.int64) * num_counters >> 31


def _estimate_frequency_levels(
    texts: DataFrame, shingle_words: int, num_counters: int
) -> np.ndarray:
    """Return a log-scale level from 0 to 15 for each counter, based on how far its count exceeds the median."""

    def get_counter_indices(batch: pa.Array) -> np.ndarray:
        return _counter_index(find_shingles(batch, shingle_words).hashes, num_counters)

    counts = aggregate_bucket_counts(texts, get_counter_indices, num_counters)
    excess = np.maximum(counts - np.median(counts), 0)
    return np.minimum(np.ceil(np.log2(1 + excess) / 2), 15).astype(np.uint8)


def _compute_prefixes(
    texts: DataFrame, get_order: Callable[[], ShingleOrder], percent: int
) -> DataFrame:
    """Compute each document's shingle count, set digest, prefix, and the prefix overlap required for a match.

    If a match can lack at most `slack` of a set's shingles, a prefix of length `slack + k` contains the first `k`
    shingles the two have in common. Requiring several common shingles instead of one reduces false positives.
    """

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return (percent * size + 99) // 100

    def prefix_overlap(size: np.ndarray) -> np.ndarray:
        return np.minimum(3 + size * (100 - percent) // 400, min_overlap(size))

    def extract_prefixes(batch: pa.Array) -> pa.Array:
        sets = get_order().sets(batch)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = sizes - min_overlap(sizes) + prefix_overlap(sizes)
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [blake2b(shingles, digest_size=16).digest() for shingles in sets]
            ),
            firsts=pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
            ),
            must_share=prefix_overlap(min_overlap(sizes)),
        )

    prefix_udf = make_text_udf(
        extract_prefixes,
        "n_shingles bigint, digest binary, firsts array<bigint>, must_share bigint",
    )
    return texts.select("doc_id", prefix_udf("text").alias("head")).select(
        "doc_id", "head.*"
    )


def _prefix_buckets(
    prefixes: DataFrame, block_docs: int, scratch: Scratch
) -> DataFrame:
    """Return the prefix shingles to use as blocking keys for each set.

    A candidate pair needs only one of its `must_share` common shingles, so each set skips its `must_share - 1` most
    frequent ones.
    """
    postings = prefixes.select(
        "doc_id", "n_shingles", "must_share", F.explode("firsts").alias("bucket")
    )
    shared_buckets = scratch.store(
        postings.groupBy("bucket").count().filter("count > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), F.desc("bucket"))
    )
    ranked = postings.join(shared_buckets.hint("shuffle_hash"), "bucket").withColumn(
        "rank", rank
    )
    block_fraction = (
        F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_ASSIGNMENT)
        / block_docs
    )
    return scratch.store(
        ranked.filter("rank >= must_share").select(
            "doc_id", "bucket", block_fraction.alias("share")
        )
    )


def _join_with_prefix_trees(
    texts: DataFrame,
    members: DataFrame,
    get_order: Callable[[], ShingleOrder],
    percent: int,
) -> DataFrame:
    def pack_shingle_sets(batch: pa.Array) -> pa.Array:
        sets = get_order().sets(batch)
        return to_binary_array(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def verify_candidates(items: list[bytes], candidate_mask: np.ndarray) -> np.ndarray:
        return find_similar_pairs(
            [np.frombuffer(item, np.int64) for item in items], candidate_mask, percent
        )

    joined = texts.join(members.hint("shuffle_hash"), "doc_id")
    return link_groups(
        joined.withColumn("item", make_text_udf(pack_shingle_sets, "binary")("text")),
        verify_candidates,
    )
