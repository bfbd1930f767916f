"""Train the byte-level network from `byte_network` on labelled documents, and score a corpus with it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import make_text_udf
from tallyline.llm.byte_network import (
    Weights,
    chunk_texts,
    compute_gradients,
    init_weights,
    predict_proba,
)
from tallyline.llm.corpus import text_or_empty
from tallyline.scratch import Scratch

# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for data-parallel training with periodic weight averaging.

    At most `sample_size` labelled documents, sampled by id hash, are split across `shards` tasks. In each of
    `averagings` rounds, every task runs `steps` Adam steps on batches of whole documents from its shard, then the
    weights are averaged. The learning rate decays linearly. The result does not depend on the input partitioning.
    """

    sample_size: int = 8192
    shards: int = 4
    averagings: int = 6
    steps: int = 60
    batch_size: int = 16
    learning_rate: float = 0.02
    seed: int = 1


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: TrainingConfig = TrainingConfig(),
) -> Weights:
    """Train a binary classifier to predict `label_col` in `labels` from the `text` in `docs`, joined on `doc_id`.

    Null ids and labels other than 0 or 1 are ignored. Conflicting labels resolve to 0, and for duplicate ids the text
    that sorts last is used. With no labelled text, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sample_hash = F.xxhash64("doc_id", F.lit(config.seed)).alias("draw")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), sample_hash
    )
    sampled_labels = deduped_labels.orderBy("draw").limit(config.sample_size)
    joined_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples_df = joined_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
    weights = init_weights(config.seed)
    with Scratch(docs.sparkSession) as scratch:
        train_df = scratch.store(
            examples_df.withColumn("shard", F.pmod("draw", F.lit(config.shards)))
        )
        for round_index in range(config.averagings):
            weights = _train_and_average(train_df, weights, round_index, config)
    return weights


def score_quality(docs: DataFrame, model: Weights, threshold: float = 0.3) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The score uses the full text and no other column, so duplicate rows are preserved with identical scores. A null text
    is scored as an empty string, which is a single chunk of padding. Existing columns with these names are overwritten.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(predict_proba(model, chunk_texts(texts)).round(6)),
        "double",
    )
    return docs.withColumn("score", score_udf("text")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _train_and_average(
    train_df: DataFrame, weights: Weights, round_index: int, config: TrainingConfig
) -> Weights:
    def train(shard: pa.Table) -> pa.Table:
        shard_weights = _train_shard(
            shard.sort_by("draw"), weights, round_index, config
        )
        columns = {name: [values.tobytes()] for name, values in shard_weights.items()}
        return pa.table(
            {"shard": [shard["shard"][0].as_py()], "n": [len(shard)], **columns}
        )

    schema = "shard bigint, n bigint, " + ", ".join(
        f"{name} binary" for name in weights
    )
    # An explicit partition count stops Spark from coalescing these small but slow groups into one task.
    shards = train_df.repartition(8 * config.shards, "shard").groupBy("shard")
    results = sorted(shards.applyInArrow(train, schema).collect())
    n_examples = sum(row.n for row in results)
    avg_weights = {name: np.zeros_like(values) for name, values in weights.items()}
    for row in results:
        for name, values in avg_weights.items():
            values += np.frombuffer(row[name], np.float32).reshape(values.shape) * (
                row.n / n_examples
            )
    return avg_weights


def _train_shard(
    shard: pa.Table, initial_weights: Weights, round_index: int, config: TrainingConfig
) -> Weights:
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng([config.seed, round_index, shard["shard"][0].as_py()])
    batches = np.resize(
        rng.permutation(len(labels)),
        (config.steps, min(config.batch_size, len(labels))),
    )
    weights = {name: values.copy() for name, values in initial_weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(batches, 1):
        lr = config.learning_rate * (
            1 - (round_index + (step - 1) / config.steps) / config.averagings
        )
        for name, gradient in compute_gradients(
            weights, chunk_texts(texts.take(batch)), labels[batch]
        ).items():
            first_moments[name] = (
                _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * gradient
            )
            second_moments[name] = (
                _VARIANCE_DECAY * second_moments[name]
                + (1 - _VARIANCE_DECAY) * gradient**2
            )
            # The first moment is not bias-corrected, which acts as a warm-up after each averaging round.
            weights[name] -= (
                lr
                * first_moments[name]
                / (np.sqrt(second_moments[name] / (1 - _VARIANCE_DECAY**step)) + 1e-4)
            )
    return weights
