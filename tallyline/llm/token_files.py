"""Write a corpus as one token sequence in shards of directly addressable codes, and read it back.

The output directory contains `shards/`, with one binary file per shard (see `direct_codes`), and `index/`, a Parquet
table with each shard's `number`, `file`, `n_docs`, `n_tokens` and `start` offset in the full token sequence.
"""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.arrays import (
    to_binary_array,
    cache_per_worker,
    slice_by_size,
    split_batches,
)
from tallyline.llm.corpus import text_or_empty
from tallyline.llm.direct_codes import HEADER_BYTES, Shard, encode_shard, read_header
from tallyline.llm.fragments import TOKEN_ID_DTYPE, FragmentEncoder, read_vocabulary
from tallyline.operators.history import with_history
from tallyline.operators.lookup import Lookup
from tallyline.scratch import materialize

_READ_BATCH_TOKENS = 1 << 19


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize all texts, append `end_id` to each, write them in `doc_id` order and return the shard index.

    `path` must be a new directory, and `tokenizer_file` a byte-level tokenizer from the `tokenizers` library. Special
    token strings are encoded as ordinary text. A shard ends with the document that brings it to about `shard_tokens`.
    A null or empty text is encoded as `end_id` alone. Rows with a null `doc_id` are dropped, rows sharing a `doc_id`
    are all written, ordered by text, and other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, _build_encoder, _load_tokenizer_definition(tokenizer_file)
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    ).dropna()
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.mapInArrow(
        lambda batches: _encode_shards(batches, get_encoder, end_id, shard_tokens),
        "content binary",
    )
    # The text sink writes each value's bytes unchanged, plus a trailing newline that readers never reach. Using it
    # produces raw files on any file system, each committed exactly once even if its task is retried.
    writer = shards.select(F.col("content").cast("string")).write.options(
        maxRecordsPerFile=1, compression="none"
    )
    writer.text(f"{path}/shards")

    def parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"file": row["file"], **read_header(row["header"])._asdict()}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows).drop_columns("n_levels")

    headers = _read_shard_files(spark, path).select(
        F.substring_index("path", "/", -1).alias("file"),
        F.substring("content", 1, HEADER_BYTES).alias("header"),
    )
    parsed_headers = headers.mapInArrow(
        parse_headers, "file string, number bigint, n_docs bigint, n_tokens bigint"
    )
    shard_metadata = materialize(parsed_headers.withColumn("corpus", F.lit(0)))
    index = with_history(
        shard_metadata, ["corpus"], ["number"], sums={"start": F.col("n_tokens")}
    ).drop("corpus")
    index.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, one row per shard. Token p is `Shard(content).tokens_at([p - start])` in the shard containing it."""
    return spark.read.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per written document: `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            Shard(content.as_buffer())
            for batch in batches
            for content in batch["content"]
        ):
            for doc_slice in slice_by_size(np.diff(shard.offsets), _READ_BATCH_TOKENS):
                offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
                columns = {
                    "number": np.full(len(offsets) - 1, shard.header.number),
                    "doc_id": shard.doc_ids[doc_slice].copy(),
                    "offset": offsets[:-1].copy(),
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        shard.tokens_at(np.arange(offsets[0], offsets[-1])),
                        offsets - offsets[0],
                    ),
                }
                yield pa.record_batch(columns)

    contents = _read_shard_files(spark, path).select("content")
    decoded = contents.mapInArrow(
        decode_shards,
        "number bigint, doc_id bigint, offset bigint, n_tokens bigint, ids binary",
    )
    with_shard_start = Lookup(
        read_index(spark, path).select("number", "start"), ["number"]
    ).join_to(decoded)
    return with_shard_start.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/shards").filter("length > 0")


def _load_tokenizer_definition(tokenizer_file: str) -> str:
    """Load the tokenizer definition and validate that it pre-tokenizes text the way `FragmentEncoder` requires."""
    definition = read_vocabulary(tokenizer_file)
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer")
    )
    has_non_special_tokens = any(
        not token["special"] for token in config.get("added_tokens", ())
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or has_non_special_tokens
    ):
        raise ValueError(f"{tokenizer_file} is no plain byte-level tokenizer")
    return definition


def _build_encoder(definition: str) -> FragmentEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(fragments: list[str]) -> tuple[list[int], np.ndarray]:
        encoded = tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(encoded.word_ids, minlength=len(fragments))

    return FragmentEncoder(encode)


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], FragmentEncoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Encode one partition into shards. Shard numbers follow partition order, and therefore document order."""
    shard_number = TaskContext.get().partitionId() << 32
    end_bytes, doc_ids, lengths, buffer = (
        np.array(end_id, TOKEN_ID_DTYPE).tobytes(),
        [],
        [],
        bytearray(),
    )

    def build_shard_batch() -> pa.RecordBatch:
        content = encode_shard(
            shard_number,
            np.array(doc_ids),
            np.array(lengths),
            np.frombuffer(buffer, TOKEN_ID_DTYPE),
        )
        return pa.record_batch({"content": [content]})

    for batch in split_batches(batches, "text"):
        for doc_id, token_bytes in zip(
            batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"]).to_pylist()
        ):
            doc_ids.append(doc_id)
            lengths.append(len(token_bytes) // TOKEN_ID_DTYPE.itemsize + 1)
            buffer += token_bytes + end_bytes
            if len(buffer) >= shard_tokens * TOKEN_ID_DTYPE.itemsize:
                yield build_shard_batch()
                shard_number, doc_ids, lengths, buffer = (
                    shard_number + 1,
                    [],
                    [],
                    bytearray(),
                )
    if doc_ids:
        yield build_shard_batch()
