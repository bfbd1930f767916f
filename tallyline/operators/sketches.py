"""Approximate word statistics from fixed-size sketches. Only one sketch per task and language is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.vocabulary import ALL_LANGUAGES

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch that tracks n words overcounts by less than 3.5 / n of all occurrences.
_OVERCOUNT_FACTOR = 3.5
_MERGE_GROUPS = 512


def _build_partial_sketches(occurrences: DataFrame, sketch_agg: Column) -> DataFrame:
    """Pre-aggregate sketches by a salted key, so that no single task has to merge all of the job's sketches."""
    salted = occurrences.select(
        "language", "word", (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    )
    return salted.groupBy("language", "group").agg(
        F.count("*").alias("words"), sketch_agg.alias("sketch")
    )


def estimate_vocabulary_size(occurrences: DataFrame) -> DataFrame:
    """Return the exact word count and approximate distinct word count, per language and overall."""
    sketches = _build_partial_sketches(
        occurrences, F.hll_sketch_agg("word", _REGISTER_BITS)
    )
    with_rollup = sketches.withColumn(
        "language", F.explode(F.array("language", F.lit(ALL_LANGUAGES)))
    )
    return with_rollup.groupBy("language").agg(
        F.sum("words").alias("total_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def estimate_frequent_words(occurrences: DataFrame, min_share: float) -> DataFrame:
    """Return all words with at least `min_share` of their language, and possibly some above 3/4 of that share.

    Counts are never underestimated, and are overestimated by less than `min_share` / 4 of all occurrences.
    """
    max_items_tracked = int(4 * _OVERCOUNT_FACTOR / min_share)
    sketches = _build_partial_sketches(
        occurrences, F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})")
    )
    merged = sketches.groupBy("language").agg(
        F.sum("words").alias("total_words"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    candidates = F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    words = merged.select(
        "language", F.inline(candidates).alias("word", "count_estimate"), "total_words"
    )
    return words.filter(F.col("count_estimate") / F.col("total_words") >= min_share)
