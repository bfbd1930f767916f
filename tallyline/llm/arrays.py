"""Shared executor-side utilities for size-limited batching, flat arrays and hashing."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

Built = TypeVar("Built")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer, which is bijective and platform-independent."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at `starts[i]` and contain `lengths[i]` values each."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, reading eight bytes at a time."""
    word_view = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )
    n_words = (ends - starts + 7) >> 3
    positions = concat_ranges(starts, n_words, 8)
    remaining = (np.repeat(ends, n_words) - positions).astype(np.uint64)
    span_words = word_view[positions] << (
        np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    )
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(mix64(mix64(span_words) + remaining)))
    )
    return np.diff(prefix_sums[lengths_to_offsets(n_words)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    _, offsets, data = (large_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element i contains the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    # Apply a minimum size to account for per-item overhead, which also bounds the number of items per slice.
    offsets = lengths_to_offsets(np.maximum(sizes, 64))
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes of `column`, which must not contain nulls."""
    for batch in batches:
        yield from (
            batch[part]
            for part in slice_by_size(pc.binary_length(batch[column]).to_numpy(), limit)
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = MAX_BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `func` on about `limit` bytes of whole values at a time, with nulls as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            values = values.fill_null("") if values.null_count else values
            yield from (
                func(values[part])
                for part in slice_by_size(pc.binary_length(values).to_numpy(), limit)
            )

    # Marked nondeterministic only to prevent Spark from re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def aggregate_bucket_counts(
    docs: DataFrame, to_buckets: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count the bucket indices that `to_buckets` returns across all texts. Each task emits one partial histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches, "text"):
            counts += np.bincount(to_buckets(batch["text"]), minlength=n_buckets)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero, "n": counts[nonzero]})

    partial_counts = (
        docs.select("text")
        .dropna()
        .mapInArrow(count_partition, "slot bigint, n bigint")
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return counts


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast `args` and return a getter that lazily computes `factory(*args)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            # Objects cached by earlier jobs are kept alive by reference cycles, and Python is unaware of their size.
            gc.collect()
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
