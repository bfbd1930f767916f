"""Build a shuffled, tokenized training mix from raw documents in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage consumes the output of the previous one. All stages except the last return the `documents` schema and drop
any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.bpe import BytePairCodec, encode_and_decode
from tallyline.llm.corpus import (
    DOCUMENTS,
    filter_by_ids,
    load_documents,
    deduplicate_by_id,
    text_or_empty,
)
from tallyline.llm.jaccard_join import jaccard_join
from tallyline.llm.jobs import RANK_FILE
from tallyline.llm.language_id import fit_language_model, identify_languages
from tallyline.llm.mixing import mix_sources
from tallyline.llm.secret_scan import redact_secrets, scan_secrets
from tallyline.scratch import Scratch
from tallyline.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the existing labels, drop documents that match no language, and set `lang`.

    Texts that are null, empty or have no letters are dropped. Missing or incorrect labels are replaced by the
    prediction; if no document is labeled, all texts containing a letter are kept as `und`. Duplicate rows and null
    ids are preserved.
    """
    docs = docs.select(*DOCUMENTS.columns)
    accepted = identify_languages(docs, fit_language_model(docs)).filter("NOT rejected")
    return accepted.withColumn("lang", F.col("lang_pred")).select(*DOCUMENTS.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Texts without words never match and are kept. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the row whose text sorts last.
    """
    docs = deduplicate_by_id(docs, *DOCUMENTS.columns[1:])
    duplicates = jaccard_join(
        docs, shingle_words=5, percent=80, count_links=False
    ).filter("doc_id != component_id")
    return filter_by_ids(docs, duplicates, "left_anti")


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look live and appear in few sources, then recompute `n_chars`.

    Widely copied examples, placeholders and null texts are left unchanged. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the row whose text sorts last.
    """
    docs = deduplicate_by_id(docs, *DOCUMENTS.columns[1:])
    return redact_secrets(docs, scan_secrets(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the same total size, with each source weighted by the square root of its size, and shuffle.

    A document sampled multiple times keeps its id in every copy. Null is treated as a separate source, and sources
    with no text are dropped.
    """
    return mix_sources(docs.select(*DOCUMENTS.columns), exponent=0.5).select(
        *DOCUMENTS.columns
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into `ids`, packed as little-endian 32-bit integers, and flag lossless round trips.

    Null or empty texts produce no tokens. Duplicate rows and null ids are preserved.
    """
    encoded = encode_and_decode(
        docs.select(*DOCUMENTS.columns), BytePairCodec(spark, RANK_FILE)
    )
    is_lossless = F.col("decoded") == text_or_empty().cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_live_secrets),
    ("source_mixing", mix_to_target_weights),
    ("byte_pair_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing intermediate results as Parquet to the shared directory."""
    docs = load_documents(spark, sf_dir, *DOCUMENTS.columns[2:])
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the tokenized mix")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir).write.parquet(options.output_dir)
