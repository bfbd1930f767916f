"""The token shard format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant bits first. Level 0 stores the first chunk of every id, level 1 the
second chunk of ids that need one, and so on. A continuation bitmap marks the entries that extend to the next level.
An entry's index in that level is the number of set bits before it, which is read from a rank directory. Random access
to a token therefore takes a few reads per level.

A shard is a sequence of little-endian sections, each padded to a multiple of eight bytes:

    header      the 8 bytes of MAGIC, then int64: shard number, document count, token count, level count
    levels      int64 (chunk width in bits, entry count) per level
    documents   int64 doc_id per document; int64 token offset per document, followed by the total token count
    per level   the bit-packed chunks plus 8 padding bytes; then, for all levels except the last:
                the bitmap as uint64; uint32 rank per 256-entry block; uint8 block-relative rank per word
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyline.llm.arrays import lengths_to_offsets

MAGIC = b"TALLYDAC"
HEADER_BYTES = 40

# Storage overhead of a continuation bitmap and its rank directories, in bits per entry.
_CONTINUATION_BITS = 1.25
_PACK_BATCH_SIZE = 1 << 16


class Header(NamedTuple):
    number: int
    n_docs: int
    n_tokens: int
    n_levels: int


class _Level(NamedTuple):
    width: int
    eight_bytes_at: np.ndarray
    bitmap: np.ndarray | None = None
    block_ranks: np.ndarray | None = None
    word_ranks: np.ndarray | None = None


def choose_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the per-level chunk widths, in bits, that minimize the encoded size of `ids`."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    entry_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                entry_counts[low]
                * (high - low + _CONTINUATION_BITS * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def encode_shard(
    shard_number: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    """Serialize documents as a shard, given their concatenated token `ids` and token counts in `lengths`."""
    widths = choose_chunk_widths(ids)
    header, sizes, sections = (
        Header(shard_number, len(doc_ids), len(ids), len(widths)),
        [],
        [],
    )
    for level, width in enumerate(widths, 1):
        sizes += [width, len(ids)]
        sections.append(b"".join([*_pack_bits(ids, width), bytes(8)]))
        if level < len(widths):
            has_next_chunk = ids >= 1 << width
            sections += [part.tobytes() for part in _build_rank_bitmap(has_next_chunk)]
            ids = ids[has_next_chunk] >> width
    metadata = np.concatenate(
        (header, sizes, doc_ids, lengths_to_offsets(lengths))
    ).astype("<i8")
    return b"".join(
        section + bytes(-len(section) % 8)
        for section in (MAGIC, metadata.tobytes(), *sections)
    )


def _pack_bits(values: np.ndarray, width: int) -> Iterator[bytes]:
    for start in range(0, len(values), _PACK_BATCH_SIZE):
        bits = np.unpackbits(
            values[start : start + _PACK_BATCH_SIZE].astype("<u4").view(np.uint8),
            bitorder="little",
        )
        yield np.packbits(
            bits.reshape(-1, 32)[:, :width].ravel(), bitorder="little"
        ).tobytes()


def _build_rank_bitmap(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.packbits(np.pad(bits, (0, -len(bits) % 256)), bitorder="little").view(
        "<u8"
    )
    ranks = lengths_to_offsets(np.bitwise_count(words))[:-1].reshape(-1, 4)
    return words, ranks[:, 0].astype("<u4"), (ranks - ranks[:, :1]).astype(np.uint8)


def read_header(content: bytes) -> Header:
    if bytes(content[: len(MAGIC)]) != MAGIC:
        raise ValueError("not a token shard")
    return Header(
        *np.frombuffer(content, "<i8", len(Header._fields), len(MAGIC)).tolist()
    )


class Shard:
    """Zero-copy, random-access reader for a shard buffer or memory map. Tokens are decoded on demand."""

    def __init__(self, content: bytes):
        self.header, position = read_header(content), HEADER_BYTES

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal position
            values = np.frombuffer(content, dtype, count, position)
            position += values.nbytes + -values.nbytes % 8
            return values

        sizes = read_section("<i8", 2 * self.header.n_levels).reshape(-1, 2).tolist()
        self.doc_ids, self.offsets = read_section(
            "<i8", self.header.n_docs
        ), read_section("<i8", self.header.n_docs + 1)
        self._levels = []
        for level, (width, n_entries) in enumerate(sizes, 1):
            chunks, n_blocks = (
                read_section("u1", (width * n_entries + 7) // 8 + 8),
                (n_entries + 255) // 256,
            )
            layout = (
                (("<u8", 4 * n_blocks), ("<u4", n_blocks), ("u1", 4 * n_blocks))
                if level < len(sizes)
                else ()
            )
            word_view = np.ndarray(len(chunks) - 7, "<i8", chunks, strides=(1,))
            self._levels.append(
                _Level(width, word_view, *(read_section(*spec) for spec in layout))
            )

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in this shard. Positions need not be sorted."""
        positions = np.asarray(positions, np.int64)
        if (
            len(positions)
            and not 0 <= positions.min() <= positions.max() < self.header.n_tokens
        ):
            raise IndexError(f"the shard has {self.header.n_tokens} tokens")
        ids = np.empty(len(positions), "<u4")
        for start in range(0, len(positions), _PACK_BATCH_SIZE):
            ids[start : start + _PACK_BATCH_SIZE] = self._bits_from(
                0, positions[start : start + _PACK_BATCH_SIZE]
            )
        return ids

    def _bits_from(self, depth: int, indices: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        bit_offsets = indices * level.width
        values = (
            level.eight_bytes_at[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << level.width) - 1
        )
        if level.bitmap is not None:
            # Shift each entry's continuation bit into the sign bit, leaving only the word's earlier entries below it.
            words = level.bitmap[indices >> 6] << (63 - (indices & 63)).view(np.uint64)
            continued = np.flatnonzero(words.view(np.int64) < 0)
            indices = indices[continued]
            ranks = (
                level.block_ranks[indices >> 8]
                + level.word_ranks[indices >> 6]
                + np.bitwise_count(words[continued])
                - 1
            )
            values[continued] |= (
                self._bits_from(depth + 1, ranks.astype(np.int64)) << level.width
            )
        return values
