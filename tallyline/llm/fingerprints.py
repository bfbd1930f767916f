"""Fingerprints whose Hamming distance tracks edit distance, and near-duplicate clustering based on them."""

from collections.abc import Iterator
from functools import cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    MAX_BATCH_BYTES,
    to_binary_array,
    mix64,
    split_batches,
    make_text_udf,
)
from tallyline.llm.corpus import filter_by_ids, deduplicate_by_id, text_or_empty
from tallyline.llm.edit_embedding import (
    NARROW_BAND_THRESHOLD,
    NUM_SAMPLES,
    SAMPLES_PER_WALK,
    code_points,
    batch_edit_distances,
    sample_random_walks,
)
from tallyline.llm.linking import (
    assign_candidate_groups,
    link_groups,
    find_linked_components,
)
from tallyline.llm.shingles import rolling_hashes
from tallyline.scratch import Scratch

# Larger batches amortise the per-step overhead of the random walks.
_WALK_BATCH_BYTES = 1 << 24
# About two words, so that unrelated texts share few n-grams even when they are long.
_MINHASH_NGRAM_SIZE = 12
# Short n-grams give tighter edit distance bounds for short texts, and long n-grams for long texts.
_SHORT_GRAM, _LONG_GRAM = 3, 8
_DOCS_PER_BATCH = 512
_PAIRS_PER_BATCH = 256
_BOUND_CHECKS_PER_ATTEMPT = 16


def fingerprint(text: Column | str) -> Column:
    """Compute a 128-byte fingerprint from shared random walks over the whole text. Null is treated as empty."""

    def embed_batch(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            sample_random_walks(texts).ravel(), NUM_SAMPLES * np.arange(len(texts) + 1)
        )

    return make_text_udf(embed_batch, "binary", _WALK_BATCH_BYTES)(text)


def fingerprint_similarity(left: str, right: str) -> Column:
    """Return the fraction of equal samples in two fingerprint columns: 1 for identical texts, about 0 if unrelated."""
    matches = F.expr(
        f"filter(sequence(1, {NUM_SAMPLES}), i -> substr(`{left}`, i, 1) = substr(`{right}`, i, 1))"
    )
    return F.size(matches) / NUM_SAMPLES


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and `fingerprint` of every document.

    Rows with a null `doc_id` are dropped, duplicate ids are resolved by keeping the maximum text, and other columns
    are ignored. Null text is treated as empty.
    """
    with Scratch(docs.sparkSession) as scratch:
        return scratch.keep(
            deduplicate_by_id(docs, "text").select(
                "doc_id", fingerprint("text").alias("fingerprint")
            )
        )


def cluster_by_edit_distance(
    docs: DataFrame,
    fingerprints: DataFrame | None = None,
    samples_per_band: int = 4,
    min_likeness: float | None = None,
    max_edit_ratio: float = 0.05,
    block_docs: int = 1024,
) -> DataFrame:
    """Cluster documents by edit distance and compute each member's distance to its cluster representative.

    Documents become candidate pairs when they match on an LSH band of `samples_per_band` samples; use 8 for more than
    a billion documents. Bands come from the random walks and from MinHashes of character n-grams, which are robust to
    the scattered edits that desynchronise walks. Candidates are linked when their edit distance is at most
    `max_edit_ratio` times the longer text's length. If `min_likeness` is set, candidates with at least that
    `fingerprint_similarity` are also linked, regardless of distance.

    Returns one row per document: `doc_id`, `class_id` (the minimum id in its connected component) and the exact
    `edit_distance` to that document, which is null if it exceeds the limit, e.g. at the end of a chain of near
    duplicates. Already connected pairs are skipped, so a large cluster's cost is linear in its size, not quadratic.

    Pass `fingerprints` to reuse stored output of `fingerprint_documents`. Nulls and duplicate ids are handled as in
    that function, so all null and empty texts form one cluster.
    """
    if samples_per_band < 1 or SAMPLES_PER_WALK % samples_per_band:
        raise ValueError(f"band_samples must divide {SAMPLES_PER_WALK}")
    texts = deduplicate_by_id(docs, "text").withColumn("text", text_or_empty())
    doc_fingerprints = (
        fingerprint_documents(texts) if fingerprints is None else fingerprints
    ).select("doc_id", "fingerprint")
    block_fraction = F.greatest(
        F.lit(1 / block_docs),
        F.least(F.octet_length("text") / MAX_BATCH_BYTES, F.lit(1)),
    )
    sketch_cols = {
        "digest": F.unhex(F.sha2("text", 256)),
        "share": block_fraction,
        "sketch": _minhash_signature("text"),
    }

    def find_links(members: DataFrame) -> DataFrame:
        items = members.withColumn("copies", F.lit(1))
        return link_groups(
            items,
            partial(
                _link_near_duplicates,
                max_share=max_edit_ratio,
                min_likeness=min_likeness,
            ),
            _DOCS_PER_BATCH,
        )

    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(texts.withColumns(sketch_cols).drop("text"))
        representative_ids = (
            sketches.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        distinct_docs = scratch.store(
            sketches.join(representative_ids, "doc_id").join(doc_fingerprints, "doc_id")
        )
        groups = scratch.store(
            assign_candidate_groups(
                _lsh_buckets(distinct_docs, samples_per_band), scratch
            )
        )
        candidates = (
            filter_by_ids(texts, groups)
            .join(groups, "doc_id")
            .join(doc_fingerprints, "doc_id")
        )
        item = F.concat("fingerprint", F.col("text").cast("binary"))
        members = scratch.store(candidates.select(*groups.columns, item.alias("item")))
        linked = distinct_docs.join(
            find_linked_components(members, find_links, scratch), "doc_id", "left"
        )
        cluster_by_digest = scratch.store(
            linked.select(
                "digest", F.coalesce("component_id", "doc_id").alias("class_id")
            )
        )
        assignments = sketches.join(cluster_by_digest, "digest").select(
            "doc_id", "class_id"
        )
        duplicates = scratch.store(assignments.filter("doc_id > class_id"))
        distances = scratch.keep(
            _with_edit_distance(duplicates, texts, max_edit_ratio, scratch)
        )
    return doc_fingerprints.join(distances, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.when(F.col("class_id").isNull(), 0)
        .otherwise(F.col("edit_distance"))
        .alias("edit_distance"),
    )


def _minhash_signature(text_col: str) -> Column:
    """Compute 128 one-byte MinHashes of character n-grams, each using the next n-gram hash after a fixed probe."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        probes = mix64(np.arange(NUM_SAMPLES))
        signatures = np.zeros((len(texts), NUM_SAMPLES), np.uint8)
        for row, text in enumerate(texts.to_pylist()):
            ngrams = np.sort(
                rolling_hashes(
                    code_points(text.ljust(_MINHASH_NGRAM_SIZE)).astype(np.uint64),
                    _MINHASH_NGRAM_SIZE,
                )
            )
            signatures[row] = mix64(
                ngrams.take(np.searchsorted(ngrams, probes), mode="wrap") ^ probes
            ).astype(np.uint8)
        return to_binary_array(
            signatures.ravel(), NUM_SAMPLES * np.arange(len(texts) + 1)
        )

    return make_text_udf(compute_signatures, "binary")(text_col)


def _lsh_buckets(signatures: DataFrame, samples_per_band: int) -> DataFrame:
    starts = F.explode(
        F.sequence(F.lit(1), F.lit(2 * NUM_SAMPLES), F.lit(samples_per_band))
    )
    bands = signatures.withColumn(
        "samples", F.concat("fingerprint", "sketch")
    ).withColumn("start", starts)
    bucket = F.xxhash64(
        "start", F.substring("samples", F.col("start"), samples_per_band)
    )
    return bands.select("doc_id", "share", bucket.alias("bucket"))


def _link_near_duplicates(
    items: list[bytes], wanted: np.ndarray, max_share: float, min_likeness: float | None
) -> np.ndarray:
    """Link enough `wanted` pairs to preserve the connected components. Each item is a fingerprint followed by text."""
    samples = np.frombuffer(
        b"".join(item[:NUM_SAMPLES] for item in items), np.uint8
    ).reshape(-1, NUM_SAMPLES)
    texts = [item[NUM_SAMPLES:].decode() for item in items]
    lengths = np.array([len(text) for text in texts])
    cluster_ids = np.arange(len(texts))
    adjacency = np.zeros_like(wanted)

    num_buckets = 2 << int(lengths.mean()).bit_length()
    histograms = np.zeros((len(texts), num_buckets), np.uint8)
    has_histogram = np.zeros(len(texts), bool)
    max_edits, pending = (max_share * lengths).astype(int), []

    @cache
    def hash_long_ngrams(row: int) -> np.ndarray:
        return np.sort(
            rolling_hashes(code_points(texts[row]), _LONG_GRAM).astype(np.uint32)
        )

    def compute_lower_bounds(row: int, candidates: np.ndarray) -> np.ndarray:
        # A single edit changes at most n of a text's n-grams.
        for i in (indices := np.append(candidates, row))[~has_histogram[indices]]:
            ngrams = (
                rolling_hashes(code_points(texts[i]), _SHORT_GRAM).view(np.int64)
                & num_buckets - 1
            )
            histograms[i], has_histogram[i] = (
                np.minimum(np.bincount(ngrams, minlength=num_buckets), 255),
                True,
            )
        return (
            histograms[row] - np.minimum(histograms[candidates], histograms[row])
        ).sum(axis=1, dtype=np.uint32) / _SHORT_GRAM

    def passes_ngram_filter(row: int, other: int) -> bool:
        limit = max(max_edits[row], max_edits[other])
        return (
            limit <= NARROW_BAND_THRESHOLD
            or _count_missing(hash_long_ngrams(row), hash_long_ngrams(other))
            <= _LONG_GRAM * limit
        )

    def add_link(row: int, other: int) -> None:
        adjacency[row, other] = True
        cluster_ids[cluster_ids == cluster_ids[other]] = cluster_ids[row]

    def verify_pending_pairs() -> None:
        if pairs := [pair for pair in pending if passes_ngram_filter(*pair)]:
            limits = max_edits[np.array(pairs)].max(axis=1)
            distances = batch_edit_distances(
                [(texts[row], texts[other]) for row, other in pairs], limits
            )
            for pair in compress(pairs, distances <= limits):
                add_link(*pair)
        pending.clear()

    # The most similar candidates connect most documents. The last pass checks the rest, smallest clusters first.
    unchecked = wanted | wanted.T
    for top_k in (1, 2, len(texts)):
        order = np.argsort(np.bincount(cluster_ids)[cluster_ids], kind="stable")
        for row in order[unchecked.any(axis=1)[order]]:
            candidates = np.flatnonzero(
                unchecked[row] & (cluster_ids != cluster_ids[row])
            )
            if min_likeness is not None:
                for other in candidates[
                    (samples[candidates] == samples[row]).mean(axis=1) >= min_likeness
                ]:
                    add_link(row, other)
            limits = np.maximum(max_edits, max_edits[row])
            candidates = candidates[
                abs(lengths[candidates] - lengths[row]) <= limits[candidates]
            ]
            unchecked[row] = unchecked[:, row] = False
            if len(candidates) > _BOUND_CHECKS_PER_ATTEMPT * top_k:
                hamming = (samples[candidates] != samples[row]).sum(
                    axis=1, dtype=np.uint8
                )
                candidates, deferred = np.split(
                    candidates[hamming.argsort(kind="stable")],
                    [_BOUND_CHECKS_PER_ATTEMPT * top_k],
                )
                unchecked[row, deferred] = unchecked[deferred, row] = True
            if len(candidates):
                slack = limits[candidates] - compute_lower_bounds(row, candidates)
                candidates = candidates[
                    np.argsort(-slack, kind="stable")[: np.count_nonzero(slack >= 0)]
                ]
                unchecked[row, candidates[top_k:]] = unchecked[
                    candidates[top_k:], row
                ] = True
                pending += [(row, other) for other in candidates[:top_k].tolist()]
            if len(pending) >= _PAIRS_PER_BATCH:
                verify_pending_pairs()
        verify_pending_pairs()
    return adjacency


def _count_missing(values: np.ndarray, reference: np.ndarray) -> int:
    """Count the elements of `values` that are not in the sorted array `reference`."""
    return (
        np.count_nonzero(
            reference.take(reference.searchsorted(values), mode="clip") != values
        )
        if len(reference)
        else len(values)
    )


def _with_edit_distance(
    members: DataFrame, texts: DataFrame, max_share: float, scratch: Scratch
) -> DataFrame:
    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            pairs = list(
                zip(batch["text"].to_pylist(), batch["first_text"].to_pylist())
            )
            limits = np.array([int(max_share * max(map(len, pair))) for pair in pairs])
            distances = batch_edit_distances(pairs, limits)
            masked_distances = pa.array(distances, pa.int64(), mask=distances > limits)
            yield batch.select(["doc_id", "class_id"]).append_column(
                "edit_distance", masked_distances
            )

    required_ids = members.select(
        F.explode(F.array("doc_id", "class_id")).alias("doc_id")
    ).distinct()
    required_texts = scratch.store(filter_by_ids(texts, required_ids))
    pairs = members.join(
        required_texts.toDF("class_id", "first_text"), "class_id"
    ).join(required_texts, "doc_id")
    return pairs.mapInArrow(
        compute_distances, "doc_id bigint, class_id bigint, edit_distance bigint"
    )
