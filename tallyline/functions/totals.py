"""Deterministic sums, percentages and distinct counts that do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_fixed_point(value: Column) -> tuple[Column, Column]:
    """Split a value into whole thousandths and a remainder in billionths, which sum without rounding error."""
    scaled = value * 1e3
    thousandths = F.rint(scaled)
    return thousandths, F.rint((scaled - thousandths) * 1e6)


def exact_sum(column: str) -> Column:
    """Sum the finite values, exact to nine decimal places. Return null if there are none."""
    amount = F.col(column)
    thousandths, billionths = _to_fixed_point(
        F.when(F.abs(amount) < float("inf"), amount)
    )
    return (F.sum(thousandths) + F.sum(billionths) / 1e6) / 1e3


def rounded_sum(column: str) -> Column:
    """Return `exact_sum` rounded half-up to two decimal places."""
    return F.round(exact_sum(column), 2)


def mean_degrees(column: str, weight: Column | None = None) -> Column:
    """Compute the mean of a coordinate using integer sums, so the result is bit-identical for any row order."""
    weight = F.lit(1) if weight is None else weight
    thousandths, billionths = (
        F.sum(part.cast("long") * weight) for part in _to_fixed_point(F.col(column))
    )
    return (thousandths * 1e6 + billionths) / (F.sum(weight) * 1e9)


def percent(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, rounded half-up to two decimal places, or null if `total` is 0."""
    return F.round(F.try_divide(F.col(part) * 100, F.col(total)), 2)


def id_block(column: str) -> Column:
    """Return the grouping key for an exact bitmap distinct count, with 64 consecutive ids per block.

    Group by this key, aggregate with `id_bitmask`, then sum across blocks with `count_ids`. Consecutive ids
    compress up to 64x before the shuffle, and sparse ids cost no more than a plain DISTINCT.
    """
    return F.shiftright(column, 6).alias("id_block")


def id_bitmask(column: str, condition: Column | None = None) -> Column:
    """Aggregate an `id_block` into a 64-bit mask of the ids with at least one row matching the condition."""
    bit = F.expr(f"shiftleft(1L, int(`{column}` & 63))")
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def count_ids(mask: str) -> Column:
    """Count the distinct ids in a group's `id_bitmask` values."""
    return F.sum(F.bit_count(mask))
