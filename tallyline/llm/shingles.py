"""Extract words and word shingles from a batch of texts as flat arrays of 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)


class Words(NamedTuple):
    """Words as byte spans in `data`. The words of text i are at `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def find_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace, lowercasing A-Z."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    return Words(
        data,
        starts,
        np.flatnonzero(is_boundary & prev_in_word),
        np.searchsorted(starts, offsets),
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of `width` consecutive items."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


class Shingles(NamedTuple):
    """Shingle hashes in text order, with their words' total byte length. Text i spans `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def find_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return all `width`-word shingles. A shorter text yields one shingle of all its words, or none if it has no words."""
    words = find_words(texts)
    n_words = np.diff(words.offsets)
    # Pad each text with empty words so that a short text's shingle does not extend into the next text.
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    word_indices = concat_ranges(padded_offsets[:-1], n_words)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    lengths = np.zeros(padded_offsets[-1], np.int64)
    hashes[word_indices], lengths[word_indices] = (
        words.hashes(),
        words.ends - words.starts,
    )
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(padded_offsets[:-1], n_shingles)
    byte_offsets = lengths_to_offsets(lengths)
    shingle_lengths = byte_offsets[starts + width] - byte_offsets[starts]
    return Shingles(
        rolling_hashes(hashes, width)[starts],
        shingle_lengths,
        lengths_to_offsets(n_shingles),
    )
