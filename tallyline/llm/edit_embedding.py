"""Randomised embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucky, 2016).

At each step, a random walk reads the character at its cursor and advances based on a random bit that depends only on
the step and that character. All texts share the same randomness, so the walks of two similar texts resynchronise
after each edit and their outputs differ in few positions.
"""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyline.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, slice_by_size

NUM_WALKS = 4
SAMPLES_PER_WALK = 32
NUM_SAMPLES = NUM_WALKS * SAMPLES_PER_WALK

# Each sample is an 8-bit hash of this many characters starting at the cursor; a single character collides too often.
_SAMPLED_CHARACTERS = 4
_STEPS_PER_CHUNK = 512

# Above this distance limit, the banded algorithm is expensive enough that cheaper checks run first.
NARROW_BAND_THRESHOLD = 256
_BAND_BITS_PER_BATCH = 1 << 15
# Below this many bits, the cost per step is roughly independent of the band width.
_SMALL_BATCH_BAND_BITS = 1 << 12
# Each lane counts the zero-cost diagonal steps of one chunk in eight spare bits.
_COLUMNS_PER_CHUNK = 128


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_sampling_schedule() -> dict[int, list[int]]:
    """Map walk steps to the indices of the samples replaced at that step.

    Each sample uses size-1 reservoir sampling with shared random numbers, so it selects a uniformly random step of
    the whole walk, and most walks of similar length select the same step.
    """
    schedule = defaultdict(list)
    uniforms = (
        mix64(np.arange(NUM_SAMPLES * 64)).astype(float).reshape(NUM_SAMPLES, -1) + 1
    ) / 2.0**64
    for sample, draws in enumerate(uniforms):
        step = 0
        for draw in draws:
            schedule[step].append(sample)
            step = int((step + 1) / draw)
    return schedule


def _hash_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an odd 16-bit hash per character and each text's start offset. Zero padding terminates a text's walks."""
    starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + _SAMPLED_CHARACTERS)
    char_hashes = np.zeros(starts[-1], np.uint16)
    for start, text in zip(starts, texts):
        points = code_points(text.as_py())
        char_hashes[start : start + len(points)] = (
            points * np.uint32(0x9E3779B1) >> 16 | 1
        )
    return char_hashes, starts[:-1]


def sample_random_walks(texts: pa.Array) -> np.ndarray:
    """Return `NUM_SAMPLES` bytes per text, ordered by walk. All walks run in lockstep to the end of their text."""
    char_hashes, starts = _hash_characters(texts)
    schedule = _build_sampling_schedule()
    positions = np.tile(starts, (NUM_SAMPLES, 1))
    steps = np.zeros((NUM_SAMPLES, len(texts)), np.uint64)
    rows = np.arange(len(texts))
    cursors = np.tile(starts, (NUM_WALKS, 1))
    top_bit = np.array(15, np.uint16)
    for chunk_start in count(0, _STEPS_PER_CHUNK):
        is_active = char_hashes[cursors].any(axis=0)
        rows = rows[is_active]
        cursors = np.ascontiguousarray(cursors[:, is_active])
        if not len(rows):
            break
        seeds = np.arange(
            chunk_start * NUM_WALKS, (chunk_start + _STEPS_PER_CHUNK) * NUM_WALKS
        )
        multipliers = (mix64(mix64(seeds)).astype(np.uint16) | 1).reshape(
            -1, NUM_WALKS, 1
        )
        for step, multiplier in enumerate(multipliers, chunk_start):
            current = char_hashes.take(cursors)
            for sample in schedule.get(step, ()):
                walk = sample // SAMPLES_PER_WALK
                in_bounds = np.flatnonzero(current[walk])
                positions[sample, rows[in_bounds]], steps[sample, rows[in_bounds]] = (
                    cursors[walk, in_bounds],
                    step,
                )
            current *= multiplier
            current >>= top_bit
            cursors += current
    hashes = (
        steps * np.uint64(NUM_SAMPLES)
        + np.arange(NUM_SAMPLES, dtype=np.uint64)[:, None]
    )
    for offset in range(_SAMPLED_CHARACTERS):
        hashes = hashes * GOLDEN_GAMMA + char_hashes[positions + offset]
    return np.ascontiguousarray(mix64(hashes).astype(np.uint8).T)


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `limit`.

    For each edit count, only the furthest row reached on each diagonal is stored (Ukkonen, 1985), so the cost
    scales with the distance rather than the product of the lengths.
    """
    target_diag = len(right) - len(left)
    if left == right or abs(target_diag) > limit:
        return 0 if left == right else None
    # Two distinct sentinels outside the Unicode range terminate every run of matches.
    a = np.append(code_points(left), 0x110000)
    b = np.append(code_points(right), 0x110001)
    furthest = np.full(2 * limit + 3, -len(a) - limit)
    middle = limit + 1
    furthest[middle] = -1
    for edits in range(limit + 1):
        remaining = limit - edits
        low = max(-edits, target_diag - remaining, -len(left))
        high = min(edits, target_diag + remaining, len(right))
        diagonals = np.arange(low, high + 1)
        frontier = furthest[middle + low - 1 : middle + high + 2]
        rows = np.maximum(np.maximum(frontier[1:-1], frontier[2:]) + 1, frontier[:-2])
        rows = np.minimum(rows, np.minimum(len(left), len(right) - diagonals))
        matching = np.flatnonzero(a[rows] == b[rows + diagonals])
        stride = 8
        while len(matching):
            lookahead = rows[matching, None] + np.arange(stride)
            mismatches = a.take(lookahead, mode="clip") != b.take(
                lookahead + diagonals[matching, None], mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            rows[matching] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
            matching = matching[~has_mismatch]
            stride = min(16 * stride, 8 + (1 << 18) // (1 + len(matching)))
        frontier[1:-1] = rows
        if furthest[middle + target_diag] == len(left):
            return edits
    return None


def within_edit_distance(
    text: str, candidates: list[str], limits: np.ndarray
) -> np.ndarray:
    """Return whether each candidate is within its edit distance limit of `text`."""
    return (
        batch_edit_distances([(text, candidate) for candidate in candidates], limits)
        <= limits
    )


def batch_edit_distances(
    pairs: list[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    """Return each pair's Levenshtein distance, capped at its limit plus one. Much faster than one call per pair."""
    distances = limits + 1
    order = np.argsort(limits, kind="stable")
    for batch in slice_by_size(limits[order], _BAND_BITS_PER_BATCH):
        lanes_by_width = defaultdict(list)
        for i in order[batch]:
            (left, right), limit = pairs[i], int(limits[i])
            if abs(len(left) - len(right)) > limit:
                continue
            shorter, longer = _strip_common_affixes(left, right)
            if not len(shorter):
                distances[i] = len(longer)
            elif (
                limit > NARROW_BAND_THRESHOLD
                and (distance := edit_distance(left, right, limit // 32)) is not None
            ):
                distances[i] = distance
            else:
                lanes_by_width[
                    (2 * limit // NARROW_BAND_THRESHOLD).bit_length()
                ].append((i, shorter, longer))
        for lanes in lanes_by_width.values():
            # Try a quarter-width band first: most near duplicates are far below their limit, and the rest exit early.
            for divisor in (
                (4, 1)
                if len(lanes) * limits[lanes[-1][0]] > _SMALL_BATCH_BAND_BITS
                else (1,)
            ):
                bounds = limits // divisor
                pending = [
                    (i, a, b)
                    for i, a, b in lanes
                    if distances[i] > limits[i] and len(b) - len(a) <= bounds[i]
                ]
                if pending:
                    indices, shorter, longer = map(list, zip(*pending))
                    results = _banded_edit_distances(shorter, longer, bounds[indices])
                    distances[indices] = np.where(
                        results <= bounds[indices], results, distances[indices]
                    )
    return distances


def _strip_common_affixes(left: str, right: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of both texts without their common prefix and suffix, shorter text first."""
    shorter, longer = sorted(
        map(code_points, ("", "") if left == right else (left, right)), key=len
    )
    for _ in range(2):
        prefix_length = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    return shorter, longer


def _banded_edit_distances(
    shorter: list[np.ndarray], longer: list[np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Return each pair's edit distance if it is within its limit, otherwise some value above the limit.

    Only a band of diagonals can stay within a limit. Its deltas are stored as bit vectors (Myers, 1999; Hyyrö, 2003),
    and the bands of all pairs are packed into one integer, each followed by spare bits for counting zero-cost steps.
    Pairs that have finished or exceeded their limit are dropped after each chunk of columns.
    """

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def unpack_bits(value: int) -> np.ndarray:
        data = np.frombuffer(
            value.to_bytes(len(rows) * len(lane) // 8, "little"), np.uint8
        )
        return np.unpackbits(data, bitorder="little").reshape(len(rows), -1)

    lengths = np.array([len(text) for text in shorter])
    max_length = max(map(len, longer))
    length_diffs = np.array([len(text) for text in longer]) - lengths
    max_edits = min(int(limits.max()), max_length)
    lane = np.arange((max_edits + 17) // 8 * 8)
    offsets = -((length_diffs - max_edits) // 2)
    # Sentinels outside the Unicode range: one pads both texts at no edit cost, and the other never matches.
    left, right = np.full(
        (2, len(length_diffs), lengths.max() + _COLUMNS_PER_CHUNK + len(lane)),
        0x110000,
        np.uint32,
    )
    for row, (a, b, offset) in enumerate(zip(shorter, longer, offsets)):
        (
            left[row, : len(a)],
            right[row, :offset],
            right[row, offset : offset + len(b)],
        ) = (a, 0x110001, b)
    rows, distances, start = np.arange(len(length_diffs)), length_diffs.copy(), 0
    vert_neg = pack_bits(lane < offsets[:, None])
    vert_pos = pack_bits((offsets[:, None] <= lane) & (lane < max_edits + 2))
    while len(rows):
        is_target = lane == (offsets + length_diffs)[rows, None]
        band_mask = pack_bits(np.tile(lane < max_edits + 2, len(rows)))
        target_mask = pack_bits(is_target)
        counter_bits = np.flatnonzero(is_target)[:, None] + np.arange(8)
        is_active = np.ones(len(rows), bool)
        while is_active.all():
            end = min(start + _COLUMNS_PER_CHUNK, lengths[rows].max())
            counts = 0
            windows = sliding_window_view(
                right[rows, start : end + len(lane) - 1], len(lane), axis=1
            )
            matches = np.packbits(
                windows == left[rows, start:end, None], bitorder="little"
            )
            columns = np.ascontiguousarray(
                matches.reshape(len(rows), end - start, -1).swapaxes(0, 1)
            )
            for column in columns.ravel().view(f"V{columns[0].size}").tolist():
                match_mask = int.from_bytes(column, "little")
                diag_zero = (
                    (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                    | match_mask
                    | vert_neg
                ) & band_mask
                horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
                shifted = (diag_zero >> 1) & band_mask
                vert_pos = (diag_zero & vert_pos) | (band_mask ^ (shifted | horiz_pos))
                vert_neg = shifted & horiz_pos
                counts += diag_zero & target_mask
            distances[rows] += (
                end
                - start
                - unpack_bits(counts).ravel()[counter_bits] @ (1 << np.arange(8))
            )
            is_active = (distances <= limits)[rows] & (lengths[rows] > end)
            start = end
        vert_pos = pack_bits(unpack_bits(vert_pos)[is_active])
        vert_neg = pack_bits(unpack_bits(vert_neg)[is_active])
        rows = rows[is_active]
    return distances
