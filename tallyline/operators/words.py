"""Tokenize lines of text and count words.

`with_languages` or `with_rule_table` adds the language rule columns that the other functions expect on their
input lines. Tokens are split on the space character only. Counts are pre-aggregated in each task, so a
frequent word contributes only one row per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.spelling import (
    LANGUAGES,
    Language,
    tokenize_line,
    invalid_char_pattern,
    is_valid_word,
    rejection_reason,
    remove_invalid_chars,
)


def with_languages(
    lines: DataFrame, languages: Sequence[Language] = LANGUAGES
) -> DataFrame:
    """Keep the rows whose `lang` is in `languages`, and add the `language` name and rule columns."""

    def lookup_by_lang(to_column: Callable[[Language], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("lang") == language.lang, to_column(language))
                for language in languages
            )
        )

    return lines.filter(
        F.col("lang").isin([language.lang for language in languages])
    ).withColumns(
        {
            "language": lookup_by_lang(lambda language: F.lit(language.name)),
            "foreign_pattern": lookup_by_lang(
                lambda language: invalid_char_pattern(F.lit(language.letters))
            ),
            "one_letter_words": lookup_by_lang(
                lambda language: F.lit([*language.one_letter_words]).cast(
                    "array<string>"
                )
            ),
            "prohibited_text": lookup_by_lang(
                lambda language: F.lit(language.prohibited_text)
            ),
        }
    )


def with_rule_table(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the same columns as `with_languages` by joining a rule table, so a new language needs only a new row."""
    language_rules = rules.select(
        "lang",
        F.col("language_name").alias("language"),
        invalid_char_pattern(F.col("letters")).alias("foreign_pattern"),
        "one_letter_words",
        "prohibited_text",
    )
    return lines.join(language_rules, "lang")


def explode_words(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per valid word, with its line's columns. `token_no` also counts empty and rejected tokens."""
    tokens = lines.select(
        "*", F.posexplode(tokenize_line("line_text", strict)).alias("token_no", "word")
    )
    return tokens.filter(is_valid_word(F.col("word"))).withColumn(
        "token_no", F.col("token_no") + 1
    )


def count_words(
    lines: DataFrame, strict: bool = False, by: Sequence[str] = ("language",)
) -> DataFrame:
    """Compute each word's `word_count` and `word_length`, grouped by language by default."""
    counts = (
        explode_words(lines, strict)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("word_count"))
    )
    return counts.withColumn("word_length", F.length("word"))


def merge_counts(counts: DataFrame, by: Sequence[str] = ("language",)) -> DataFrame:
    """Sum each word's counts across batches or, with `by=()`, across languages."""
    merged = counts.groupBy(*by, "word").agg(F.sum("word_count").alias("word_count"))
    return merged.withColumn("word_length", F.length("word"))


def compute_article_statistics(lines: DataFrame) -> DataFrame:
    """Compute each article's line, word and distinct word counts, mean word length and longest word.

    Ties for the longest word are broken in ascending code point order.
    """
    keys = ["article_id", "language"]
    word = F.col("word")
    tokens = lines.select(
        "*", F.posexplode(tokenize_line("line_text")).alias("position", "token")
    )
    # Group rejected tokens under one null word per article, so that lines without a valid word are still counted.
    counts = tokens.groupBy(
        *keys, F.when(is_valid_word(F.col("token")), F.col("token")).alias("word")
    ).agg(
        F.count("*").alias("tokens"), F.count_if(F.col("position") == 0).alias("lines")
    )
    total_words = F.sum(F.when(word.isNotNull(), F.col("tokens")).otherwise(0))
    article_stats = counts.groupBy(*keys).agg(
        F.sum("lines").alias("line_count"),
        total_words.alias("total_words"),
        F.count(word).alias("distinct_words"),
        F.try_divide(F.sum(F.length(word) * F.col("tokens")), total_words).alias(
            "average_word_length"
        ),
        F.min(F.when(word.isNotNull(), F.struct(-F.length(word), word)))["word"].alias(
            "longest_word"
        ),
    )
    return article_stats.select("language", *article_stats.drop("language").columns)


def _classify_tokens(lines: DataFrame, languages: Sequence[Language]) -> DataFrame:
    """Return each distinct raw token with its count, the number of lines it starts, its cleaned form and outcome."""
    tokens = with_languages(lines, languages).select(
        "lang", F.posexplode(F.split("line_text", " ")).alias("position", "token")
    )
    counts = tokens.groupBy("lang", "token").agg(
        F.count("*").alias("tokens"), F.count_if(F.col("position") == 0).alias("lines")
    )
    cleaned = with_languages(counts, languages).withColumn(
        "kept", remove_invalid_chars("token")
    )
    accepted_outcome = F.when(F.col("kept") == F.col("token"), "intact").otherwise(
        "repaired"
    )
    return cleaned.withColumn("word", F.lower("kept")).withColumn(
        "outcome", F.coalesce(rejection_reason(F.col("word")), accepted_outcome)
    )


def count_token_outcomes(
    raw_lines: DataFrame, languages: Sequence[Language] = LANGUAGES
) -> DataFrame:
    """Count non-empty tokens by language and outcome: intact, repaired or a rejection reason."""
    return (
        _classify_tokens(raw_lines, languages)
        .filter("token <> ''")
        .groupBy("language", "outcome")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.count("*").alias("distinct_tokens"),
            F.min(F.struct(-F.col("tokens"), "token"))["token"].alias("top_token"),
        )
    )


def compute_corpus_totals(
    raw_lines: DataFrame, languages: Sequence[Language] = LANGUAGES
) -> DataFrame:
    """Count lines, words and distinct words per language for both cleaning modes in a single scan."""
    outcomes_by_mode = {"lenient": ["intact", "repaired"], "strict": ["intact"]}
    words = (
        _classify_tokens(raw_lines, languages)
        .groupBy("language", "word")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                F.sum(F.when(F.col("outcome").isin(outcomes), F.col("tokens"))).alias(
                    mode
                )
                for mode, outcomes in outcomes_by_mode.items()
            ),
        )
    )

    def build_metrics(mode: str) -> Column:
        return F.struct(
            F.lit(mode).alias("cleaning"),
            F.sum("lines").alias("line_count"),
            F.coalesce(F.sum(mode), F.lit(0)).alias("total_words"),
            F.count(mode).alias("distinct_words"),
        )

    totals = words.groupBy("language").agg(
        F.array(*map(build_metrics, outcomes_by_mode)).alias("figures")
    )
    return totals.select("language", F.inline("figures"))
