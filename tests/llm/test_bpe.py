from base64 import b64decode
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyline.llm import fragments, jobs
from tallyline.llm.arrays import get_bytes_and_offsets
from tallyline.llm.bpe import BytePairCodec, encode_and_decode, byte_pair_merge
from tallyline.llm.corpus import DOCUMENTS
from tallyline.llm.fragments import (
    SPLIT_PATTERN,
    FragmentEncoder,
    find_fragment_starts,
    read_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table


@cache
def ranks() -> dict[bytes, int]:
    lines = map(str.split, read_vocabulary(jobs.RANK_FILE).splitlines())
    return {b64decode(token): int(rank) for token, rank in lines}


@cache
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


def encode_with_reference(text: str | None) -> bytes:
    return np.array(library().encode_ordinary(text or ""), "<u4").tobytes()


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    merge_ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"aa": 4, b"ab": 5, b"aabc": 6}
    assert byte_pair_merge(b"aaa", merge_ranks) == [4, 0]
    assert byte_pair_merge(b"abc", merge_ranks) == [0, 3]
    assert byte_pair_merge(b"caabcab", merge_ranks) == [2, 6, 5]


@settings(deadline=None, max_examples=300)
@given(st.text("aaaeinstéя漢", min_size=1, max_size=80))
def test_byte_pair_merge_matches_tiktoken(word):
    assert byte_pair_merge(word.encode(), ranks()) == library().encode_ordinary(word)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("aZslé漢😀1٣'.@[`{ \t\n\x1c\u0085   　", max_size=30), min_size=1)
)
def test_fragment_splitting_preserves_tokenization(texts):
    data, offsets = get_bytes_and_offsets(pa.array(texts))
    starts = find_fragment_starts(data, offsets)
    fragment_texts = [
        data[start:end].tobytes().decode() for start, end in zip(starts, starts[1:])
    ]
    matches = [
        match
        for fragment in fragment_texts
        for match in regex.findall(SPLIT_PATTERN, fragment)
    ]
    token_ids = [
        token for match in matches for token in byte_pair_merge(match.encode(), ranks())
    ]
    assert matches == [
        match for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]
    assert token_ids == [
        token for text in texts for token in library().encode_ordinary(text)
    ]


def test_full_cache_and_hash_collisions_preserve_token_ids(monkeypatch):
    def encode(fragment_texts: list[str]) -> tuple[list[int], list[int]]:
        token_ids = [library().encode_ordinary(fragment) for fragment in fragment_texts]
        return sum(token_ids, []), [len(ids) for ids in token_ids]

    monkeypatch.setattr(fragments, "_REMEMBERED_BYTES", 3000)
    monkeypatch.setattr(fragments, "_HASH_SLOTS", 200)
    encoder = FragmentEncoder(encode)
    for seed in range(6):
        texts = [generate_text(seed % 3, 90), "", generate_text(seed, 40)]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encode_with_reference(text) for text in texts
        ]


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "ab" * 10_000,
        " " * 5000 + "x",
        generate_text("long", 60_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, None).withColumn("doc_id", F.lit(None))
    )
    codec = BytePairCodec(spark, jobs.RANK_FILE)
    expected = [
        (
            encode_with_reference(text),
            (text or "").encode(),
            len(encode_with_reference(text)) // 4,
        )
        for text in texts
    ]
    round_trip_df = encode_and_decode(docs_df, codec)
    assert "Exchange" not in get_physical_plan(round_trip_df)
    assert_rows_equal(round_trip_df.select("ids", "decoded", "n_tokens"), expected)
    two_step_df = docs_df.select(codec.encode("text").alias("ids")).select(
        "ids", codec.decode("ids")
    )
    assert_rows_equal(two_step_df, [row[:2] for row in expected])
    assert encode_and_decode(make_documents_df(spark, []), codec).collect() == []
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.range(1).select(codec.decode(F.lit(b"\xff\xff\xff\x00"))).collect()


def test_job_matches_tiktoken_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256((doc["text"] or "").encode()).hexdigest(),
        )
        for doc in read_table(sample_dir, DOCUMENTS)
        for ids in [encode_with_reference(doc["text"])]
    ]
    assert_rows_equal(jobs.byte_pair_digests(spark, sample_dir), expected)
