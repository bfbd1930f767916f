import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyline.llm import jobs
from tallyline.llm.corpus import DOCUMENTS
from tallyline.llm.direct_codes import Shard, choose_chunk_widths, encode_shard
from tallyline.llm.fragments import read_vocabulary
from tallyline.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table


def encode_with_reference(texts: list[str | None], eos_id: int = 0) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_str(read_vocabulary(jobs.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for text in texts
    ]


def compute_offsets(sequences: list[np.ndarray]) -> list[int]:
    return np.cumsum([0, *map(len, sequences)]).tolist()


@settings(deadline=None)
@given(st.lists(st.integers(0, 32), min_size=1, max_size=6), st.integers(0, 1500))
def test_shard_supports_random_access(bit_widths, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 2 ** rng.choice(bit_widths, count)).astype("<u4")
    shard = Shard(encode_shard(7, np.array([-5]), np.array([count]), ids))
    indices = rng.permutation(count)
    assert np.array_equal(shard.tokens_at(indices), ids[indices])
    assert (shard.header.number, shard.doc_ids.tolist(), shard.offsets.tolist()) == (
        7,
        [-5],
        [0, count],
    )
    with pytest.raises(IndexError):
        shard.tokens_at([count])


def test_frequent_small_ids_are_encoded_compactly():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 200_000), 50_000).astype("<u4")
    encoded = encode_shard(0, np.array([1]), np.array([len(ids)]), ids)
    assert len(choose_chunk_widths(ids)) > 2 and len(encoded) < 1.1 * len(ids)
    assert np.array_equal(Shard(encoded).tokens_at(np.arange(len(ids))), ids)


def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, as_if_huge
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40) for seed in range(60)),
        generate_text("long", 40_000),
    ]
    rows = sorted(
        [(1000 - 13 * i, text or "") for i, text in enumerate(texts)]
        + [(1000, ""), (1000, "b")]
    )
    docs_df = make_documents_df(
        spark, {1000 - 13 * i: text for i, text in enumerate(texts)}
    )
    docs_df = docs_df.union(make_documents_df(spark, {1000: "b", None: "lost"})).union(
        make_documents_df(spark, {1000: None})
    )
    output_dir = tmp_path / "tokens"
    index_df = write_token_files(
        with_conflicting_columns(docs_df),
        str(output_dir),
        jobs.TOKENIZER_FILE,
        50_256,
        shard_tokens=500,
    )
    expected = encode_with_reference([text for _, text in rows], 50_256)
    assert_rows_equal(
        read_token_files(spark, str(output_dir)),
        [
            (doc_id, start, len(ids), ids.tobytes())
            for (doc_id, _), start, ids in zip(
                rows, compute_offsets(expected), expected
            )
        ],
    )
    all_tokens = np.concatenate(expected)
    entries = index_df.collect()
    assert len(entries) > 10
    for entry in entries:
        shard = Shard(np.memmap(output_dir / "shards" / entry.file, mode="r"))
        assert (
            shard.tokens_at([entry.n_tokens // 2])
            == all_tokens[entry.start + entry.n_tokens // 2]
        )


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert (
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), jobs.TOKENIZER_FILE
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, ["text"]), str(tmp_path), jobs.TOKENIZER_FILE
        )


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            make_documents_df(spark, ["text"]), str(tmp_path), "word_bpe_49k.json"
        )


def test_checksums_match_reference_tokenizer_on_sample_data(spark, sample_dir):
    docs = sorted(read_table(sample_dir, DOCUMENTS), key=lambda doc: doc["doc_id"])
    expected_ids = encode_with_reference([doc["text"] for doc in docs])
    rows = zip(docs, compute_offsets(expected_ids), expected_ids)
    expected_rows = [
        (doc["doc_id"], start, len(ids), zlib.crc32(ids)) for doc, start, ids in rows
    ]
    assert_rows_equal(jobs.token_file_checksums(spark, sample_dir), expected_rows)
