"""Cached tokenization: texts are split into fragments, and each worker encodes each distinct fragment once."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    hash_spans,
)

# Pre-tokenization pattern used by the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 40 << 20
_HASH_SLOTS = 1 << 22
_FRAGMENTS_PER_CALL = 256


def read_vocabulary(path: str) -> str:
    """Read a local vocabulary file. A bare file name is resolved against the `TOKENIZER_DIR` environment variable."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def find_fragment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text starts, guaranteed `SPLIT_PATTERN` match starts, and the end of the data.

    No match continues from a letter to a non-letter or from a visible character to whitespace, and the pattern only
    uses lookahead after whitespace. The fragments between these boundaries can therefore be split independently.
    """
    is_letter = (data | 0x20) - np.uint8(0x61) < 26
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    ends_visible_char = data - np.uint8(0x21) < 0x5E
    # These UTF-8 lead bytes cover U+00C0..U+07FF and U+4000..U+FFFF, which contain no whitespace.
    ends_visible_char[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    ends_visible_char[2:] |= data[:-2] - np.uint8(0xE4) < 0x0C
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ends_visible_char[:-1] & is_space[1:] | is_letter[
        :-1
    ] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class FragmentEncoder:
    """Wraps an encoding function that splits by `SPLIT_PATTERN` and caches its token ids per fragment.

    The function takes fragments and returns their concatenated token ids and the token count of each. When the cache
    is full, the newer half is evicted, since the older half holds the frequent fragments.
    """

    def __init__(
        self, encode: Callable[[list[str]], tuple[Sequence[int], Sequence[int]]]
    ):
        self._encode = encode
        self._fragments = _BinaryBuffer()
        self._ids = _BinaryBuffer()
        self._entry_by_hash = np.zeros(_HASH_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = get_bytes_and_offsets(texts)
        starts = find_fragment_starts(data, offsets)
        fragments = to_binary_array(data, starts).dictionary_encode()
        packed_ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return to_binary_array(packed_ids, id_offsets[np.searchsorted(starts, offsets)])

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.Array:
        while self._fragments.size + self._ids.size > _REMEMBERED_BYTES:
            self._fragments.count = self._ids.count = (self._ids.count + 1) // 2
            self._entry_by_hash[self._entry_by_hash >= self._ids.count] = 0
        data, offsets = get_bytes_and_offsets(distinct_fragments)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % _HASH_SLOTS
        entries = self._entry_by_hash[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._fragments.take(entries), distinct_fragments)
        )
        entries[misses] = self._entry_by_hash[slots[misses]] = (
            self._ids.count + np.arange(len(misses))
        )
        for start in range(0, len(misses), _FRAGMENTS_PER_CALL):
            batch = distinct_fragments.take(misses[start : start + _FRAGMENTS_PER_CALL])
            ids, counts = self._encode(batch.cast(pa.string()).to_pylist())
            self._fragments.append(*get_bytes_and_offsets(batch))
            self._ids.append(
                np.array(ids, TOKEN_ID_DTYPE).view(np.uint8),
                TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(counts),
            )
        return self._ids.take(entries)


class _BinaryBuffer:
    """Array of binary values that grows in place. Entry 0 is the empty value; lowering `count` truncates the array."""

    def __init__(self):
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(2, np.int32)
        self.count = 1

    @property
    def size(self) -> int:
        return int(self._offsets[self.count])

    def append(self, data: np.ndarray, offsets: np.ndarray) -> None:
        for buffer, start, values in (
            (self._data, self.size, data),
            (self._offsets, self.count, self.size + offsets),
        ):
            if len(buffer) < start + len(values):
                buffer.resize((start + len(values)) * 5 // 4, refcheck=False)
            buffer[start : start + len(values)] = values
        self.count += len(offsets) - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)
