"""Jobs that run the corpus operators on a data directory with a `documents` table and, where needed, `labels`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.bpe import BytePairCodec, encode_and_decode
from tallyline.llm.corpus import DOCUMENTS, LABELS, is_held_out, load_documents
from tallyline.llm.fingerprints import cluster_by_edit_distance, fingerprint_documents
from tallyline.llm.jaccard_join import jaccard_join
from tallyline.llm.language_id import fit_language_model, identify_languages
from tallyline.llm.mixing import mix_sources
from tallyline.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from tallyline.llm.quality_rules import apply_quality_rules
from tallyline.llm.secret_scan import SECRET_RULES, scan_secrets
from tallyline.llm.substring_dedup import Passages, dedup_substrings
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Assign each document to a connected component of near duplicates using the exact Jaccard join."""
    return jaccard_join(load_documents(spark, data_dir), shingle_words, percent)


def document_languages(
    spark: SparkSession, data_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    docs = load_documents(spark, data_dir, "lang").withColumn("held_out", is_held_out())
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out")), tolerance
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def deduplicated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50, percent: int = 80
) -> DataFrame:
    """Deduplicate passages across documents, returning the texts with all but the first occurrence removed."""
    return dedup_substrings(
        load_documents(spark, data_dir), Passages(min_words, percent=percent)
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, min_likeness: float | None = None
) -> DataFrame:
    """Return each document's fingerprint, cluster id and edit distance to the cluster representative."""
    docs = load_documents(spark, data_dir)
    fingerprints = fingerprint_documents(docs)
    return fingerprints.join(
        cluster_by_edit_distance(docs, fingerprints, min_likeness=min_likeness),
        "doc_id",
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, length and checksum."""
    shard_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        DOCUMENTS.load(spark, data_dir, ["doc_id", "text"]),
        shard_dir,
        tokenizer_file,
        end_id=0,
    )
    return read_token_files(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, sample_size: int = 8192, threshold: float = 0.3
) -> DataFrame:
    """Score each document with a network fitted on at most `sample_size` labelled documents from the training split."""
    docs = load_documents(spark, data_dir)
    labels = LABELS.load(spark, data_dir, ["doc_id", "quality"]).filter(~is_held_out())
    scored = score_quality(
        docs,
        fit_quality_model(docs, labels, "quality", TrainingConfig(sample_size)),
        threshold,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, including how many are live and how many are copied examples."""

    def filter_findings(field: str, value: object) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    return scan_secrets(load_documents(spark, data_dir, "source")).select(
        "doc_id",
        *(count_findings("kind", rule.name) for rule in SECRET_RULES if rule.is_base),
        F.sha2(format_spans(filter_findings("is_base", True)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        count_findings("status", "live"),
        count_findings("status", "example"),
        format_spans(filter_findings("status", "live")).alias("live_spans"),
    )


def mixed_corpus(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by its size raised to the power `exponent`."""
    return mix_sources(
        DOCUMENTS.load(spark, data_dir), exponent=exponent, epochs=epochs, seed=seed
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for repetition and for divergence from documents in the same language."""
    return apply_quality_rules(load_documents(spark, data_dir, "lang"))


def byte_pair_digests(
    spark: SparkSession, data_dir: str, rank_file: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    round_trip = encode_and_decode(
        load_documents(spark, data_dir), BytePairCodec(spark, rank_file)
    )
    return round_trip.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
