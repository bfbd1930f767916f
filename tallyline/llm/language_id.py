"""Nearest-centroid language identification on TF-IDF vectors of byte n-grams, with several centroids per language."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    get_bytes_and_offsets,
    cache_per_worker,
    concat_ranges,
    find_run_starts,
    split_batches,
    to_struct_array,
    aggregate_bucket_counts,
    make_text_udf,
)
from tallyline.llm.corpus import with_struct_fields
from tallyline.operators.lookup import Lookup

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_SIZES = (2, 3)
_NUM_LENGTH_BUCKETS = 33
_MIN_TEXTS_PER_BUCKET = 20
_KMEANS_ITERATIONS = 10
_MAX_LANGUAGES = 500
# Clusters below this fraction of a language's sample are noise; keeping their centroids would accept similar noise.
_MIN_CLUSTER_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids (one per row), their language indices, and median cosine similarity by language and length."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    centroid_languages: np.ndarray
    usual_cosines: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, max_centroids: int = 4, sample_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on the rows whose `text` contains a letter and whose `lang` is not null.

    Document frequencies and the baseline similarities used for rejection are computed over all such rows. Up to
    `max_centroids` clusters per language are fitted on at most `sample_per_language` distinct texts, sampled by hash.
    Returns a model with no languages if no row qualifies. Raises ValueError for more than 500 languages.
    """
    train_df = labelled_df.select("text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    counts_df = train_df.groupBy("lang").agg(
        F.count("*").alias("n"), F.approx_count_distinct("text").alias("n_texts")
    )
    lookup = Lookup(counts_df, ["lang"], n_languages=F.count("*"), n_docs=F.sum("n"))
    if lookup.is_empty:
        return LanguageModel(
            [],
            np.ones(_NUM_FEATURES, np.float32),
            np.zeros((0, _NUM_FEATURES)),
            np.zeros(0),
            np.zeros(0),
        )
    if lookup.measured["n_languages"] > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has {lookup.measured['n_languages']} values; at most {_MAX_LANGUAGES} can be learned"
        )
    doc_freqs = aggregate_bucket_counts(
        train_df, lambda texts: _count_ngrams(texts)[1], _NUM_FEATURES
    )
    idf = (1 + np.log((1 + lookup.measured["n_docs"]) / (1 + doc_freqs))).astype(
        np.float32
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        centroids = _spherical_kmeans(sample.sort_by("draw"), idf, max_centroids)
        return pa.table(
            {
                "lang": [sample["lang"][0].as_py()],
                "centroids": [centroids.astype(np.float32).tobytes()],
            }
        )

    sample_df = _sample_by_language(lookup.join_to(train_df), sample_per_language)
    fitted = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    centroids_by_lang = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, _NUM_FEATURES)
        for row in fitted
    ]
    lang_indices = np.repeat(
        np.arange(len(centroids_by_lang)),
        [len(centroids) for centroids in centroids_by_lang],
    )
    placeholder_cosines = np.zeros((len(centroids_by_lang), _NUM_LENGTH_BUCKETS))
    model = LanguageModel(
        [row.lang for row in fitted],
        idf,
        np.vstack(centroids_by_lang),
        lang_indices,
        placeholder_cosines,
    )
    return replace(model, usual_cosines=_median_cosines(train_df, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity to the nearest centroid) and `rejected` to every row.

    A text is rejected when its score is more than the fraction `tolerance` below the median for its predicted
    language and length. It is still labelled with the nearest language.
    Texts that are null or contain no letter are labelled `und`, scored 0 and rejected. A model with no languages also
    labels all other texts `und`, but accepts them. Ties go to the language that sorts first. Only `text` is read, so
    duplicate rows get identical results. Existing columns with the output names are overwritten.
    """
    get_model = cache_per_worker(
        docs.sparkSession, LanguageModel, *vars(model).values()
    )

    def classify(texts: pa.Array) -> pa.Array:
        cached_model = get_model()
        lengths = pc.binary_length(texts).to_numpy()
        predictions = np.full(len(texts), UNDETERMINED, object)
        cosines = np.zeros(len(texts))
        rejected = lengths == 0
        if cached_model.languages:
            similarities = _cosine_similarities(
                *_tfidf_vectors(texts, cached_model.idf),
                cached_model.centroids,
                len(texts),
            )
            lang_indices = cached_model.centroid_languages[similarities.argmax(axis=1)]
            cosines = similarities.max(axis=1)
            predictions = np.where(
                rejected,
                predictions,
                np.array(cached_model.languages, object)[lang_indices],
            )
            cosines = np.where(rejected, 0, cosines.clip(0, 1))
            rejected |= (
                cosines
                < (1 - tolerance)
                * cached_model.usual_cosines[lang_indices, np.frexp(lengths)[1]]
            )
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()),
            score=cosines,
            rejected=rejected,
        )

    classify_udf = make_text_udf(
        classify, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(
        docs,
        classify_udf(F.when(_has_letter(), F.col("text"))),
        "lang_pred",
        "score",
        "rejected",
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _remove_tokens_with_digits(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop runs of visible ASCII that contain a digit, since numbers, addresses and keys carry no language signal."""
    digit_positions = np.flatnonzero(data - np.uint8(0x30) < 10)
    is_visible = data - np.uint8(0x21) < 0x5E
    is_boundary = np.diff(is_visible, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    end_indices = np.unique(np.searchsorted(boundaries, digit_positions, "right"))
    drop_positions = concat_ranges(
        boundaries[end_indices - 1],
        boundaries[end_indices] - boundaries[end_indices - 1],
    )
    return np.delete(data, drop_positions), offsets - np.searchsorted(
        drop_positions, offsets
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hashed feature and count of every n-gram in the lower-cased, space-padded texts."""
    data, offsets = _remove_tokens_with_digits(
        *get_bytes_and_offsets(pc.utf8_lower(texts))
    )
    # Insert two spaces between texts, one trailing and one leading. Control characters become spaces.
    padded = np.insert(np.maximum(data, 0x20), np.repeat(offsets, 2), 0x20)[1:].astype(
        np.uint32
    )
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets) + 2
    )
    ends = offsets[1:] + 2 * np.arange(1, len(texts) + 1)
    sentinel = np.uint32(len(texts) << _FEATURE_BITS)
    keys = []
    for ngram_size in _NGRAM_SIZES:
        ngrams = padded[: len(row_bits) - ngram_size + 1].copy()
        for i in range(1, ngram_size):
            ngrams <<= 8
            ngrams |= padded[i : i + len(ngrams)]
        ngrams *= np.uint32(0x9E3779B1)
        ngrams >>= 32 - _FEATURE_BITS
        ngrams |= row_bits[: len(ngrams)]
        ngrams[(ends[:-1, None] - np.arange(1, ngram_size)).ravel()] = sentinel
        keys.append(ngrams)
    keys = np.sort(np.concatenate([*keys, [sentinel]]))
    starts = find_run_starts(keys)
    unique_keys = keys[starts[:-1]].astype(np.int64)
    return (
        unique_keys >> _FEATURE_BITS,
        unique_keys & (_NUM_FEATURES - 1),
        np.diff(starts),
    )


def _tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors in sparse COO form: rows, features and weights."""
    rows, features, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return rows, features, weights / np.sqrt(np.bincount(rows, weights * weights))[rows]


def _cosine_similarities(
    rows: np.ndarray,
    features: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    starts = np.searchsorted(rows, np.arange(n_rows))
    return np.stack(
        [
            np.add.reduceat(weights * centroid[features], starts)
            for centroid in centroids
        ],
        axis=1,
    )


def _sample_by_language(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct texts per language, downsampling first so no task processes a whole language."""
    downsampled_df = df.withColumn("draw", F.xxhash64("text")).filter(
        f"pmod(draw, greatest(n_texts, 1)) < {2 * size}"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        downsampled_df.select("lang", "draw", "text")
        .distinct()
        .withColumn("number", row_number)
        .filter(f"number <= {size}")
    )


def _spherical_kmeans(sample: pa.Table, idf: np.ndarray, k: int) -> np.ndarray:
    """Fit unit-norm centroids to one language's sample, initialised from its first `k` texts."""
    batches = split_batches(sample.select(["text"]).to_batches(), "text")
    vectors = [(*_tfidf_vectors(batch["text"], idf), len(batch)) for batch in batches]
    seeds = sample["text"][:k].combine_chunks()
    rows, features, weights = _tfidf_vectors(seeds, idf)
    centroids = np.zeros((len(seeds), _NUM_FEATURES))
    centroids[rows, features] = weights
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(centroids.size)
        sizes = np.zeros(len(centroids))
        for rows, features, weights, n_rows in vectors:
            nearest = _cosine_similarities(
                rows, features, weights, centroids, n_rows
            ).argmax(axis=1)
            sums += np.bincount(
                nearest[rows] * _NUM_FEATURES + features, weights, len(sums)
            )
            sizes += np.bincount(nearest, minlength=len(sizes))
        retained_sums = sums.reshape(centroids.shape)[
            sizes >= min(_MIN_CLUSTER_FRACTION * len(sample), sizes.max())
        ]
        centroids = retained_sums / np.linalg.norm(retained_sums, axis=1, keepdims=True)
    return centroids


def _median_cosines(df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the median cosine similarity per language and log2 length bucket.

    Noise could dominate the median of a bucket with too few texts, so those are interpolated, down to 0 at length 0.
    """
    length_bucket = F.length(F.bin(F.octet_length("text"))).alias("length_class")
    grouped = (
        identify_languages(df, model)
        .filter("lang_pred = lang")
        .groupBy("lang", length_bucket)
    )
    medians = sorted(
        grouped.agg(
            F.median(F.round("score", 3)).alias("cosine"), F.count("*").alias("n")
        ).collect()
    )
    baselines = []
    for language in model.languages:
        lang_medians = [row for row in medians if row.lang == language]
        min_count = min(
            _MIN_TEXTS_PER_BUCKET, max((row.n for row in lang_medians), default=0)
        )
        points = [
            (0, 0.0),
            *(
                (row.length_class, row.cosine)
                for row in lang_medians
                if row.n >= min_count
            ),
        ]
        baselines.append(np.interp(np.arange(_NUM_LENGTH_BUCKETS), *zip(*points)))
    return np.array(baselines)
