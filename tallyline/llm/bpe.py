"""Byte-level BPE based on a rank table, using a segment tree to select the next merge."""

from base64 import b64decode
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    cache_per_worker,
    to_struct_array,
    make_text_udf,
)
from tallyline.llm.corpus import with_struct_fields
from tallyline.llm.fragments import (
    TOKEN_ID_DTYPE,
    SPLIT_PATTERN,
    FragmentEncoder,
    read_vocabulary,
)

_NO_RANK = 1 << 32


class BytePairCodec:
    """BPE encoding and decoding UDFs backed by a rank file with one base64 token and its rank per line.

    Token ids are the ranks, packed into one binary value per text as little-endian unsigned 32-bit integers. There
    are no special tokens. The file is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        lines = (
            line.split()
            for line in read_vocabulary(rank_file).splitlines()
            if line.strip()
        )
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{rank_file} lacks a rank for some single byte")
        self._vocabulary = cache_per_worker(spark, _Vocabulary, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token ids. Null text produces no tokens."""
        vocabulary = self._vocabulary
        return make_text_udf(lambda texts: vocabulary().encode(texts), "binary")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null decodes to empty bytes, and an unknown id raises an error."""
        vocabulary = self._vocabulary
        return make_text_udf(lambda packed: vocabulary().decode(packed), "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode the text in a single UDF, returning a struct of `ids` and `decoded` bytes."""
        vocabulary = self._vocabulary

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = vocabulary().encode(texts)
            return to_struct_array(ids=ids, decoded=vocabulary().decode(ids))

        return make_text_udf(round_trip_batch, "ids binary, decoded binary")(text)


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add columns for the packed `ids`, their `decoded` bytes and `n_tokens`, without a shuffle.

    Null or empty texts produce no tokens. Only `text` is read, so duplicate rows are preserved and get identical
    token ids. Existing columns with these three names are overwritten.
    """
    encoded = with_struct_fields(docs, codec.round_trip("text"), "ids", "decoded")
    return encoded.withColumn(
        "n_tokens", (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    )


def byte_pair_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one match of the split pattern as token ids in O(n log n).

    Leaf i of the segment tree stores (rank, i) for the active token at byte i paired with its right neighbour, and
    each internal node stores the minimum of its children. The root is therefore the leftmost pair with the lowest
    rank, and each merge updates three leaves.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    sentinel = _NO_RANK * size
    tree = (
        [sentinel] * size
        + [get_rank(piece[i : i + 2], _NO_RANK) * size + i for i in range(size - 1)]
        + [sentinel]
    )
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def update(i: int, key: int) -> None:
        node = size + i
        while node and tree[node] != key:
            tree[node] = key
            if tree[node ^ 1] < key:
                key = tree[node ^ 1]
            node >>= 1

    while tree[1] < sentinel:
        left = tree[1] % size
        right, before = next_pos[left], prev_pos[left]
        after = next_pos[left] = next_pos[right]
        prev_pos[after] = left
        update(right, sentinel)
        if before >= 0:
            update(before, get_rank(piece[before:after], _NO_RANK) * size + before)
        update(
            left,
            (
                get_rank(piece[left : next_pos[after]], _NO_RANK) * size + left
                if after < size
                else sentinel
            ),
        )

    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : next_pos[i]]])
        i = next_pos[i]
    return ids


class _Vocabulary:
    """Per-worker rank table with a cache of encoded fragments."""

    def __init__(self, ranks: dict[bytes, int]):
        pretokenize = regex.compile(SPLIT_PATTERN).findall

        def encode_fragment(fragment: str) -> list[int]:
            return [
                token
                for piece in pretokenize(fragment)
                for token in byte_pair_merge(piece.encode(), ranks)
            ]

        def encode(fragments: list[str]) -> tuple[list[int], list[int]]:
            ids = [encode_fragment(fragment) for fragment in fragments]
            return list(chain.from_iterable(ids)), [
                len(fragment_ids) for fragment_ids in ids
            ]

        self.encode = FragmentEncoder(encode).encode
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed)
        tokens = self._tokens.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
        )
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        decoded, token_offsets = get_bytes_and_offsets(tokens)
        return to_binary_array(
            decoded, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )
