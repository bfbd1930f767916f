"""Running sums and lagged values within ordered groups of any size.

A window sorts each group in a single task, so oversized groups are split into consecutive blocks. Each block
is its own window partition, and a second window over one row per block carries values forward between blocks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.columns import optimization_barrier
from tallyline.operators.lookup import Lookup, find_hot_keys, sample_for_skew
from tallyline.session import block_rows, estimate_num_partitions

# Above this total block count, the block size grows instead, which keeps the boundary table small.
_MAX_BLOCKS = 20_000


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add running sums and lagged values computed from the preceding rows of each group.

    `sums` maps output names to expressions summed over all preceding rows (0 for the first row). `previous` maps
    them to expressions lagged by one row (null for the first row). These expressions, the keys and the `order_by`
    columns must be non-null, and `order_by` must be unique within a group after `drop_copies` has removed exact
    duplicates. `df` is read more than once, so materialize it first if it is expensive to compute.
    """
    sums, previous = sums or {}, previous or {}
    num_hot_blocks = _estimate_oversized_blocks(df, keys)
    if not num_hot_blocks:
        unique_df = _drop_adjacent_duplicates(df, keys, order_by) if drop_copies else df
        return unique_df.withColumns(
            _lookback_columns(
                Window.partitionBy(*keys).orderBy(*order_by), sums, previous
            )
        )

    boundaries = _choose_block_boundaries(
        df,
        keys,
        order_by,
        block_rows(df.sparkSession) * (1 + num_hot_blocks // _MAX_BLOCKS),
    )
    blocked_df = _assign_block_ids(
        boundaries.join_to(df, "left"), order_by, num_hot_blocks
    )
    result = _with_history_across_blocks(
        blocked_df.distinct() if drop_copies else blocked_df,
        keys,
        order_by,
        sums,
        previous,
    )
    return result.select(*df.columns, *sums, *previous)


def _with_history_across_blocks(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute running sums and lags per block, then combine them with the carryover from the group's earlier blocks."""
    block_keys = [*keys, "_block"]
    block_summaries = (
        blocked_df.filter("_is_cut")
        .groupBy(*block_keys)
        .agg(
            *(F.sum(expr).alias(f"_{name}") for name, expr in sums.items()),
            *(
                F.max_by(expr, F.struct(*order_by)).alias(f"_{name}")
                for name, expr in previous.items()
            ),
        )
    )
    carryover_cols = _lookback_columns(
        Window.partitionBy(*keys).orderBy("_block"),
        {f"_{name}": F.col(f"_{name}") for name in sums},
        {f"_{name}": F.col(f"_{name}") for name in previous},
    )
    windowed_df = blocked_df.withColumns(
        _lookback_columns(
            Window.partitionBy(*block_keys).orderBy(*order_by), sums, previous
        )
    )
    joined_df = Lookup(block_summaries.withColumns(carryover_cols), block_keys).join_to(
        windowed_df, "left"
    )
    running_sums = {name: F.col(name) + F.zeroifnull(f"_{name}") for name in sums}
    return joined_df.withColumns(
        running_sums | {name: F.coalesce(name, f"_{name}") for name in previous}
    )


def deduplicate_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop exact duplicates, assuming `order_by` uniquely identifies each distinct row within a group.

    Groups stay colocated, and also sorted unless one is oversized, which helps compression and aggregation.
    Oversized groups are range-partitioned first, so the data per task does not grow with the input.
    """
    if _estimate_oversized_blocks(df, keys):
        return (
            _deduplicate_hot_rows(df, [*keys, *order_by])
            .repartitionByRange(estimate_num_partitions(df), *keys, *order_by)
            .distinct()
        )
    return _drop_adjacent_duplicates(df, keys, order_by)


def repartition_distinct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` and drop exact duplicates. The partition count scales with the input size.

    Intended for mostly unique keys, where a plain DISTINCT would hash every input file map-side for no benefit.
    """
    return (
        _deduplicate_hot_rows(df, keys)
        .repartition(estimate_num_partitions(df), *keys)
        .distinct()
    )


def _deduplicate_hot_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply map-side deduplication to rows that have too many duplicates for a single task."""
    hot_keys = Lookup(find_hot_keys(df, keys).select(*keys), keys)
    if hot_keys.is_empty:
        return df
    return (
        hot_keys.join_to(df, "left_anti")
        .union(hot_keys.join_to(df, "left_semi").distinct())
        .select(*df.columns)
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the last `window_size` rows. `row_number_col` must be gapless in each group.

    Groups are split into blocks by row number, and each block's trailing rows are replicated into the next.
    """
    block_size = max(block_rows(df.sparkSession), window_size)
    source_block = F.floor(F.col(row_number_col) / block_size)
    target_blocks = F.sequence(
        source_block, F.floor((F.col(row_number_col) + (window_size - 1)) / block_size)
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(row_number_col)
        .rowsBetween(1 - window_size, 0)
    )
    summed_df = df.withColumn("_block", F.explode(target_blocks)).withColumn(
        output_col, F.sum(value_col).over(window)
    )
    return summed_df.filter(F.col("_block") == source_block).drop("_block")


def _estimate_oversized_blocks(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the total size in blocks of all groups too large for one task, including duplicates."""
    return find_hot_keys(df, keys).agg(F.sum("blocks")).first()[0] or 0


def _drop_adjacent_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate with a window, so that a subsequent window can reuse the shuffle and sort."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_duplicate = reduce(
        and_,
        (F.lag(column).over(window).eqNullSafe(F.col(column)) for column in order_by),
    )
    return (
        df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy").drop("_is_copy")
    )


def _lookback_columns(
    window: WindowSpec, sums: Mapping[str, Column], previous: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.coalesce(F.sum(expr).over(preceding_window), F.lit(0))
            for name, expr in sums.items()
        },
        **{name: F.lag(expr).over(window) for name, expr in previous.items()},
    }


def _choose_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_block: int
) -> Lookup:
    """Return the sorted block start positions for each large group. Results are exact for any choice of boundaries."""
    sample_df, samples_per_block = sample_for_skew(
        df.select(*keys, F.struct(*order_by).alias("position")), rows_per_block
    )
    numbered_df = sample_df.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
    )
    boundaries = numbered_df.filter(F.col("number") % samples_per_block == 0)
    return Lookup(
        boundaries.groupBy(*keys).agg(
            F.sort_array(F.collect_set("position")).alias("_cuts")
        ),
        keys,
    )


def _assign_block_ids(
    df: DataFrame, order_by: Sequence[str], num_blocks: int
) -> DataFrame:
    """Set `_block` to the number of boundaries at or before each row, using a codegen-compatible binary search."""
    df = df.withColumns(
        {
            "_is_cut": F.isnotnull("_cuts"),
            "_position": F.struct(*order_by),
            "_block": F.lit(0),
        }
    )
    for power in reversed(range(min(num_blocks, _MAX_BLOCKS).bit_length())):
        candidate_sql = f"_block + {2**power}"
        df = df.withColumn(
            "_block",
            F.expr(
                f"if(get(_cuts, {candidate_sql} - 1) <= _position, {candidate_sql}, _block)"
            ),
        )
    return df.drop("_cuts", "_position").withColumn(
        "_block", optimization_barrier("_block")
    )
