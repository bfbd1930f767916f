"""Word count and vocabulary jobs for articles.

`data_dir` contains either the `article_lines` table or one directory of text files per language.
Lenient cleaning strips characters outside the language's alphabet; `strict` drops the whole token instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.spelling import ENGLISH, FINNISH, LANGUAGES
from tallyline.operators import sketches, vocabulary, words
from tallyline.sources.articles import TEXT_COLUMNS, load_articles
from tallyline.sources.tables import LANGUAGE_RULES

# Default minimum number of occurrences for a word to be considered frequent.
DEFAULT_MIN_COUNT = 150


def _load_raw_lines(spark: SparkSession, data_dir: str, *further: str) -> DataFrame:
    return load_articles(spark, data_dir, [*further, *TEXT_COLUMNS])


def _load_lines(spark: SparkSession, data_dir: str, *further: str) -> DataFrame:
    return words.with_languages(_load_raw_lines(spark, data_dir, *further))


def _count_words_for_language(
    spark: SparkSession, data_dir: str, language: str, strict: bool
) -> DataFrame:
    """Count words in one language. The language filter is pushed down to the scan."""
    languages_by_name = {lang.name: lang for lang in LANGUAGES}
    if language not in languages_by_name:
        raise ValueError(
            f"unknown language {language!r}; choose one of {', '.join(languages_by_name)}"
        )
    return words.count_words(
        words.with_languages(
            _load_raw_lines(spark, data_dir), [languages_by_name[language]]
        ),
        strict,
    )


def word_counts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Count occurrences of each word per language. This is the base table for word analysis."""
    return words.count_words(_load_lines(spark, data_dir), strict)


def word_report(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    least_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Report the most common words, the longest frequent word and the average word lengths."""
    return vocabulary.build_word_report(
        word_counts(spark, data_dir, strict), least_count
    )


def clean_words(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return every word occurrence in lowercase, with its language and position in the article."""
    occurrences = words.explode_words(
        _load_lines(spark, data_dir, "article_id", "line_no"), strict
    )
    return occurrences.select("article_id", "line_no", "token_no", "language", "word")


def word_counts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language, dropping tokens with any character outside the language's alphabet."""
    return word_counts(spark, data_dir, strict=True)


def word_report_strict(
    spark: SparkSession, data_dir: str, least_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Build the word report with strict cleaning, to show how much repaired tokens affect the results."""
    return vocabulary.build_word_report(
        word_counts_strict(spark, data_dir), least_count
    )


def word_counts_by_rules(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count words for every language defined in `language_rules`."""
    lines = words.with_rule_table(
        _load_raw_lines(spark, data_dir), LANGUAGE_RULES.load(spark, data_dir)
    )
    counts = words.count_words(lines, strict, by=["lang", "language"])
    return counts.select("lang", "word", "language", "word_count", "word_length")


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, words and distinct words per language, under both lenient and strict cleaning."""
    return words.compute_corpus_totals(_load_raw_lines(spark, data_dir))


def token_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw tokens by cleaning outcome (kept, repaired or rejected) and reason."""
    return words.count_token_outcomes(_load_raw_lines(spark, data_dir))


def article_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's length, vocabulary size, average word length and longest word."""
    return words.compute_article_statistics(_load_lines(spark, data_dir, "article_id"))


def article_keywords(
    spark: SparkSession, data_dir: str, count: int = 10, strict: bool = False
) -> DataFrame:
    """Extract each article's keywords: words with high term frequency and low document frequency in its language."""
    counts = words.count_words(
        _load_lines(spark, data_dir, "article_id"),
        strict,
        by=["language", "article_id"],
    )
    return vocabulary.extract_article_keywords(counts, count)


def top_words(
    spark: SparkSession,
    data_dir: str,
    language: str = ENGLISH.name,
    count: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Return the most common words in a language. Defaults to the top ten English words."""
    return vocabulary.get_top_words(
        _count_words_for_language(spark, data_dir, language, strict), language, count
    )


def top_words_of_length(
    spark: SparkSession,
    data_dir: str,
    language: str = FINNISH.name,
    length: int = 5,
    count: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Return a language's most common words of a given length. Defaults to the top five Finnish words of length 5."""
    return vocabulary.get_top_words(
        _count_words_for_language(spark, data_dir, language, strict),
        language,
        count,
        length,
    )


def top_words_per_length(
    spark: SparkSession, data_dir: str, count: int = 5, strict: bool = False
) -> DataFrame:
    """Return the most common words per language and word length, with the size of each group."""
    return vocabulary.get_top_words_per_length(
        word_counts(spark, data_dir, strict), count
    )


def longest_frequent_word(
    spark: SparkSession,
    data_dir: str,
    least_count: int = DEFAULT_MIN_COUNT,
    strict: bool = False,
) -> DataFrame:
    """Find the longest word that occurs at least `least_count` times across all articles."""
    return vocabulary.find_longest_frequent_word(
        words.count_words(_load_lines(spark, data_dir), strict, by=()), least_count
    )


def average_word_length(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute each language's frequency-weighted average word length without shuffling individual words."""
    occurrences = words.explode_words(_load_lines(spark, data_dir), strict)
    return vocabulary.compute_average_word_length(
        occurrences.selectExpr(
            "language", "1L AS word_count", "length(word) AS word_length"
        )
    )


def shared_vocabulary(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find the words that occur in both languages, with their frequency in each."""
    return vocabulary.find_shared_vocabulary(
        words.explode_words(_load_lines(spark, data_dir), strict)
    )


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rank each language's full vocabulary by frequency, with the cumulative text coverage at each rank."""
    return vocabulary.compute_vocabulary_coverage(word_counts(spark, data_dir, strict))


def approx_distinct_words(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Estimate vocabulary size per language and overall, for corpora too large to count exactly."""
    return sketches.estimate_vocabulary_size(
        words.explode_words(_load_lines(spark, data_dir), strict)
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, least_share: float = 0.001, strict: bool = False
) -> DataFrame:
    """Find each language's frequent words with approximate counts, without maintaining a counter for every word."""
    return sketches.estimate_frequent_words(
        words.explode_words(_load_lines(spark, data_dir), strict), least_share
    )
