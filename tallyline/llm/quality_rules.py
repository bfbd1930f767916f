"""Quality rules based on repetition counts and a document's divergence from its language's reference distributions.

Each document has two histograms: character classes and its language's most common words. The references are the
medians over all documents in the language that pass the base rules. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.corpus import WORD_PATTERN, text_or_empty
from tallyline.operators.lookup import Lookup
from tallyline.scratch import Scratch

# Character classes other than lowercase or caseless letters and whitespace: uppercase letters, digits, sentence
# punctuation, and everything else.
_CHAR_CLASS_PATTERNS = (
    r"\p{Lu}",
    r"\p{N}",
    r"""[.,;:'"()\-]""",
    r"""[^\x20\x09-\x0D\p{L}\p{M}\p{N}.,;:'"()\-]""",
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HISTOGRAM_COLUMNS = ("characters", "common_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the divergence checks.

    A document fails the base rules if it has fewer than `min_words` words or over `max_repeat_percent` percent are
    repeated. It diverges when a Jensen-Shannon distance (0 to 1) exceeds its limit by more than the sampling noise at
    that length. Histograms with a total below `guard_characters` or `guard_words` are too noisy and are not checked.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 16
    max_character_distance: float = 0.2
    max_word_distance: float = 0.35
    guard_characters: int = 100
    guard_words: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with `doc_id`, five counts, `base_failed`, `kept` and the two distances.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in words), `n_symbols`
    (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in
    five-word windows that occur more than once). A document is kept unless it fails the base rules or diverges.

    A null text is treated as empty and fails. Its distances are null, as are those in a language where no document
    passes. Rows with a null `lang` form one language. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    # Wrap the join key in a struct, which is never null, so the null language also matches its references.
    df = docs.select(
        "doc_id", F.struct("lang").alias("language"), text_or_empty().alias("text")
    )
    with_top_words = Lookup(
        _top_words_by_language(df, rules.common_words), ["language"]
    ).join_to(df, "left")
    with Scratch(docs.sparkSession) as scratch:
        profiles = scratch.keep(_profile_documents(with_top_words, rules))
    distances_df = (
        Lookup(_reference_distributions(profiles, rules), ["language"])
        .join_to(profiles, "left")
        .withColumns(
            {
                "character_distance": jensen_shannon_distance(
                    F.col("characters"), F.col("usual_characters")
                ),
                "word_distance": jensen_shannon_distance(
                    F.col("common_words"), F.col("usual_common_words")
                ),
            }
        )
    )
    diverges = _exceeds_divergence_limit(
        "character_distance",
        "characters",
        rules.max_character_distance,
        rules.guard_characters,
    )
    diverges |= _exceeds_divergence_limit(
        "word_distance", "common_words", rules.max_word_distance, rules.guard_words
    )
    passes_rules = ~F.col("base_failed") & ~F.coalesce(diverges, F.lit(False))
    return distances_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "character_distance",
        "word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 distance (0 to 1) between two arrays of counts or proportions, or null if either sums to zero."""

    def normalise(counts: Column) -> Column:
        totals = F.array_repeat(_array_sum(counts), F.size(counts))
        return F.zip_with(
            counts, totals, lambda count, total: F.try_divide(count, total)
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalise(left),
        normalise(right),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.round(F.sqrt(F.abs(_array_sum(terms))), 6)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _exceeds_divergence_limit(
    distance_col: str, histogram_col: str, limit: float, min_samples: int
) -> Column:
    """Check whether the divergence exceeds the squared limit plus a sampling-noise margin of bins / n.

    A sample of size n from the reference itself diverges by about (bins - 1) / (8 n ln 2), well within that margin.
    """
    n_samples = _array_sum(F.col(histogram_col))
    return (n_samples >= min_samples) & (
        F.pow(distance_col, 2)
        > limit**2 + F.try_divide(F.size(histogram_col), n_samples)
    )


def _top_words_by_language(df: DataFrame, k: int) -> DataFrame:
    """Return each language's `k` most frequent alphabetic words, case-sensitive. Each task forwards only its local top k."""
    words_df = df.select(
        "language.lang",
        F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias("word"),
    )
    counts_df = (
        words_df.groupBy("lang", "word")
        .count()
        .filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_words_df.groupBy(F.struct("lang").alias("language")).agg(
        F.sort_array(F.collect_list("word")).alias("listed"),
        F.max(F.octet_length("word")).alias("longest_listed"),
    )


def _profile_documents(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each document's counts and histograms row by row, without a shuffle."""
    tokens_df = df.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Most characters are lowercase ASCII letters or whitespace; removing them once makes later counts cheap.
            "marks": F.regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""),
        }
    )
    prepared_df = tokens_df.withColumns(
        {
            "short_words": F.filter(
                "words", lambda word: F.octet_length(word) <= F.col("longest_listed")
            ),
            "pairs": _combine_hashes("words", "words", 1),
        }
    )
    without_each_word = [
        F.array_remove("short_words", F.get("listed", i))
        for i in range(rules.common_words)
    ]
    counts_df = prepared_df.select(
        "doc_id",
        "language",
        F.length("text").alias("n_chars"),
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("marks", F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _window_hashes("pairs").alias("windows"),
        F.array(
            *(
                F.regexp_count("marks", F.lit(pattern))
                for pattern in _CHAR_CLASS_PATTERNS
            )
        ).alias("marked"),
        F.array_compact(
            F.array(
                *(
                    F.size("short_words") - F.array_size(rest)
                    for rest in without_each_word
                )
            )
        ).alias("listed"),
    )
    n_lowercase = F.col("word_chars") - _array_sum(F.col("marked"))
    n_whitespace = F.col("n_chars") - F.col("word_chars")
    profiles = counts_df.withColumn(
        "n_repeat_words", _count_repeated_words(F.col("windows"))
    ).select(
        "doc_id",
        "language",
        *(F.col(name).cast("bigint").alias(name) for name in _COUNT_COLUMNS),
        F.concat("marked", F.array(n_lowercase.cast("int"), n_whitespace)).alias(
            "characters"
        ),
        F.array_append(
            "listed", (F.col("n_words") - _array_sum(F.col("listed"))).cast("int")
        ).alias("common_words"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return profiles.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _combine_hashes(left: Column | str, right: str, offset: int) -> Column:
    """Hash each `left[i]` together with `right[i + offset]`."""
    return F.zip_with(
        left, F.slice(right, 1 + offset, F.size(right)), lambda a, b: F.xxhash64(a, b)
    )


def _window_hashes(bigrams_col: str) -> Column:
    """Hash every five-word window by combining the bigram hashes at its offsets 0, 2 and 3."""
    hashes = _combine_hashes(
        _combine_hashes(bigrams_col, bigrams_col, 2), bigrams_col, 3
    )
    return F.slice(
        hashes, 1, F.greatest(F.size(bigrams_col) - (_WINDOW_WORDS - 1), F.lit(0))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate hash. The sort is skipped for texts without duplicates."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.hash == F.get(sorted_windows, i - 1).hash) | (
                window.hash == F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        n_words = acc.words + F.least(start - acc.previous, F.lit(_WINDOW_WORDS))
        return F.struct(n_words.alias("words"), start.alias("previous"))

    indexed_windows = F.transform(
        windows,
        lambda window_hash, start: F.struct(
            window_hash.alias("hash"), start.alias("start")
        ),
    )
    # Passing the sorted array through a one-element transform computes it once, not once per window.
    starts = F.transform(F.array(F.sort_array(indexed_windows)), find_duplicate_starts)[
        0
    ]
    initial = F.struct(F.lit(0).alias("words"), F.lit(-_WINDOW_WORDS).alias("previous"))
    n_covered = F.aggregate(starts, initial, accumulate_coverage, lambda acc: acc.words)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        n_covered
    )


def _reference_distributions(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each bin's median proportion per language. The median is robust to low-quality documents.

    Proportions are rounded to four decimals, so an exact median needs at most 10,001 counters.
    """
    n_bins = {
        "characters": len(_CHAR_CLASS_PATTERNS) + 2,
        "common_words": rules.common_words + 1,
    }
    totals = {f"total_{name}": _array_sum(F.col(name)) for name in _HISTOGRAM_COLUMNS}

    def compute_medians(name: str) -> Column:
        proportions = (
            F.try_divide(F.get(name, i), f"total_{name}") for i in range(n_bins[name])
        )
        return F.array_compact(
            F.array(*(F.median(F.rint(1e4 * p)) for p in proportions))
        ).alias(f"usual_{name}")

    return (
        profiles.filter("NOT base_failed")
        .withColumns(totals)
        .groupBy("language")
        .agg(*map(compute_medians, _HISTOGRAM_COLUMNS))
    )
