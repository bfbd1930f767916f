"""Readers for plain text articles, with one directory per language: `<root>/en`, `<root>/fi` and so on."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.spelling import LANGUAGES, Language
from tallyline.sources.files import Location
from tallyline.sources.tables import ARTICLE_LINES
from tallyline.sources.text import read_lines

TEXT_COLUMNS = ("lang", "line_text")


def read_articles(
    spark: SparkSession, root: str, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Read all lines with the given `article_lines` columns, using the file path as `article_id`."""
    langs = [
        name
        for name in Location(spark, root).folder_names()
        if name[0].isalpha() and "." not in name
    ]
    if not langs:
        raise FileNotFoundError(f"{root} holds no folder of articles")
    numbered = "line_no" in columns
    lang_dfs = [
        read_lines(spark, f"{root}/{lang}", numbered).withColumn("lang", F.lit(lang))
        for lang in langs
    ]
    return (
        reduce(DataFrame.unionByName, lang_dfs)
        .withColumnRenamed("file", "article_id")
        .select(*columns)
    )


def load_articles(
    spark: SparkSession, path: str, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Load the `article_lines` table at `path` if it exists; otherwise read the text files there."""
    if Location(spark, ARTICLE_LINES.path_in(path)).exists():
        return ARTICLE_LINES.load(spark, path, columns)
    return read_articles(spark, path, columns)


def stream_articles(
    spark: SparkSession,
    root: str,
    languages: Sequence[Language] = LANGUAGES,
    **options: str,
) -> DataFrame:
    """Stream `lang` and `line_text` from files arriving in the language directories."""
    reader = spark.readStream.options(recursiveFileLookup=True, **options)

    def stream_language(lang: str) -> DataFrame:
        # A glob pattern allows the language directory to be created after the stream has started.
        return reader.text(f"{root}/{{{lang}}}").select(
            F.lit(lang).alias("lang"), F.col("value").alias("line_text")
        )

    return reduce(
        DataFrame.unionByName,
        (stream_language(language.lang) for language in languages),
    )
