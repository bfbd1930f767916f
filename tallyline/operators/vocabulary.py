"""Vocabulary statistics computed from word counts. Ties are broken by word, in ascending code point order."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.spelling import ENGLISH, FINNISH
from tallyline.operators.history import with_history
from tallyline.operators.lookup import Lookup
from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.words import merge_counts
from tallyline.scratch import materialize

ALL_LANGUAGES = "both"


def _frequency_sort_order() -> list[Column]:
    return [F.desc("word_count"), F.asc("word")]


def get_top_words(
    counts: DataFrame, language: str, top_n: int, length: int | None = None
) -> DataFrame:
    """Return the `top_n` most frequent words in a language, optionally filtered by word length."""
    words = counts.filter(F.col("language") == language)
    if length is not None:
        words = words.filter(F.col("word_length") == length)
    return top_n_per_group(words, [], _frequency_sort_order(), top_n).select(
        "place", "word", "word_count"
    )


def find_longest_frequent_word(counts: DataFrame, min_count: int) -> DataFrame:
    """Return the longest word occurring at least `min_count` times across all languages, or no rows if none does."""
    frequent_words = merge_counts(counts, by=()).filter(
        F.col("word_count") >= min_count
    )
    return (
        frequent_words.orderBy(F.desc("word_length"), "word")
        .limit(1)
        .select("word", "word_length", "word_count")
    )


def compute_average_word_length(counts: DataFrame) -> DataFrame:
    """Compute each language's frequency-weighted mean word length, rounded half-up to two decimals."""
    totals = counts.groupBy("language").agg(
        F.sum("word_count").alias("total_words"),
        F.sum(F.col("word_count") * F.col("word_length")).alias("total_letters"),
    )
    return totals.withColumn(
        "average_word_length", F.round(F.col("total_letters") / F.col("total_words"), 2)
    )


def build_word_report(counts: DataFrame, min_count: int) -> DataFrame:
    """Union four report sections into one table, computing the word counts only once.

    The sections are the top ten English words, the top five Finnish five-letter words, the longest frequent word
    and each language's average word length.
    """
    counts = materialize(counts)
    averages = compute_average_word_length(counts).withColumnsRenamed(
        {"total_words": "word_count", "average_word_length": "average_length"}
    )
    sections = {
        "top_words": get_top_words(counts, ENGLISH.name, 10).withColumn(
            "language", F.lit(ENGLISH.name)
        ),
        "top_five_letter_words": get_top_words(counts, FINNISH.name, 5, 5).withColumn(
            "language", F.lit(FINNISH.name)
        ),
        "longest_frequent_word": find_longest_frequent_word(counts, min_count),
        "average_word_length": averages,
    }
    report = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            section.withColumn("question", F.lit(name))
            for name, section in sections.items()
        ),
    )
    filled = report.fillna({"language": ALL_LANGUAGES, "place": 1})
    return filled.select(
        "question", "language", "place", "word", "word_count", "average_length"
    )


def get_top_words_per_length(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent words per language and word length, with each group's total occurrences."""
    keys = ["language", "word_length"]
    totals = counts.groupBy(*keys).agg(F.sum("word_count").alias("length_total"))
    top_words = top_n_per_group(counts, keys, _frequency_sort_order(), top_n)
    return top_words.join(totals, keys).select(
        *keys, "place", "word", "word_count", "length_total"
    )


def find_shared_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Return the words found in both languages, with their English-to-Finnish relative frequency ratio."""
    english_count = F.col("english_count")
    finnish_count = F.col("finnish_count")
    words = occurrences.groupBy("word").agg(
        F.count_if(F.col("language") == ENGLISH.name).alias("english_count"),
        F.count_if(F.col("language") == FINNISH.name).alias("finnish_count"),
    )
    corpus_size_ratio = words.agg(
        F.try_divide(F.sum(english_count), F.sum(finnish_count))
    ).scalar()
    return words.filter((english_count > 0) & (finnish_count > 0)).withColumns(
        {
            "word_count": english_count + finnish_count,
            "rate_ratio": english_count / finnish_count / corpus_size_ratio,
        }
    )


def extract_article_keywords(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each article's `top_n` words by TF-IDF score, given word counts per language and article.

    The score is the word's count times log(total articles / articles containing the word) within its language.
    Only positive scores are kept, and they are rounded to six decimals for ranking.
    """
    article_keys = ["language", "article_id"]
    counts = materialize(counts.select(*article_keys, "word", "word_count"))
    num_docs = counts.groupBy("language").agg(
        F.count_distinct("article_id").alias("articles")
    )
    doc_freq = (
        counts.groupBy("language", "word")
        .agg(F.count("*").alias("article_count"))
        .join(num_docs, "language")
    )
    candidates = Lookup(
        doc_freq.filter("article_count < articles"), ["language", "word"]
    ).join_to(counts)
    scored = candidates.withColumn(
        "score", F.col("word_count") * F.log(F.col("articles") / F.col("article_count"))
    )
    keywords = top_n_per_group(
        scored, article_keys, [F.round("score", 6).desc(), "word"], top_n
    )
    return keywords.select(
        *article_keys, "place", "word", "word_count", "article_count", "score"
    )


def compute_vocabulary_coverage(counts: DataFrame) -> DataFrame:
    """Rank words by frequency within each language and compute the cumulative share of occurrences at each rank."""
    words = materialize(counts.select("language", "word", "word_count")).withColumn(
        "rarity", -F.col("word_count")
    )
    prior_sums = {"earlier_words": F.lit(1), "earlier_count": F.col("word_count")}
    running_totals = with_history(
        words, ["language"], ["rarity", "word"], sums=prior_sums
    )
    totals = words.groupBy("language").agg(F.sum("word_count").alias("total"))
    return running_totals.join(totals, "language").select(
        "language",
        "word",
        "word_count",
        (F.col("earlier_words") + 1).alias("place"),
        ((F.col("earlier_count") + F.col("word_count")) / F.col("total")).alias(
            "covered_share"
        ),
    )
