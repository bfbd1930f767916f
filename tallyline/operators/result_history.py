"""Game result history (SCD Type 2), built from late-arriving shots and corrections that supersede each other.

Each version of a shot has one validity interval, and a game's result at any time is the maximum over the versions
valid at that time. Unlike a sum, a maximum cannot be retracted, so a game's change points are numbered and each
interval is split into a few aligned blocks of 1, 2, 4, ... points, as in a segment tree. A change point lies in one
block of each size, which keeps the cost near O(n log n) for a game of any length, without loading it into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import aggregate_columns
from tallyline.operators.games import (
    GAME_KEYS,
    RESULT_COLUMNS,
    finalise_results,
    aggregate_partial_scores,
)
from tallyline.operators.history import with_history
from tallyline.operators.lookup import Lookup
from tallyline.operators.ranking import top_n_per_group
from tallyline.scratch import materialize

# Times are microseconds since the Unix epoch; these sentinels sort before and after all other values.
_DAWN, _DUSK = -(2**63) + 1, 2**63 - 1
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def build_result_history(shots: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per game and maximal period in which it exists with the same result, numbered by `version_no`.

    `valid_from` is null for a result based only on the exported shots, and `valid_to` is null for the current result.
    Deliveries received at the same time are applied together; the highest `delivery_id` per shot takes precedence.
    """
    results = materialize(
        _results_at_change_points(materialize(_validity_intervals(shots, deliveries)))
    )
    with_previous = with_history(
        results, GAME_KEYS, ["moment"], previous={"before": F.col("result")}
    )
    changes = materialize(with_previous.filter("NOT before <=> result").drop("before"))
    periods = with_history(
        changes,
        GAME_KEYS,
        ["moment"],
        sums={"version_no": F.col("result.is_present").cast("int")},
        previous={"ended": F.col("result"), "since": F.col("moment")},
    )
    return periods.filter("ended.is_present").select(
        *GAME_KEYS,
        F.col("version_no").cast("int"),
        *(f"ended.{name}" for name in RESULT_COLUMNS),
        _to_timestamp("since").alias("valid_from"),
        _to_timestamp("moment").alias("valid_to"),
    )


def _to_timestamp(micros_column: str) -> Column:
    return F.when(
        F.abs(micros_column) < _DUSK,
        F.expr(f"timestampadd(MICROSECOND, {micros_column}, {_EPOCH})"),
    )


def _validity_intervals(shots: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate partial scores per game and validity interval, from `since` (inclusive) to `until` (exclusive)."""
    timestamped = deliveries.withColumn(
        "since", F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, received_at)")
    )
    deduplicated = materialize(
        top_n_per_group(timestamped, ["shot_id", "since"], [F.desc("delivery_id")], 1)
    )
    latest_first = deduplicated.withColumn("age", -F.col("since"))
    delivered = with_history(
        latest_first, ["shot_id"], ["age"], previous={"until": F.col("since")}
    )
    first_deliveries = Lookup(
        deduplicated.groupBy("shot_id").agg(F.min("since").alias("until")), ["shot_id"]
    )
    exported = first_deliveries.join_to(shots, "left").withColumn("since", F.lit(_DAWN))
    versions = exported.unionByName(delivered.select(*exported.columns))
    versions = versions.withColumn("until", F.coalesce("until", F.lit(_DUSK)))
    return aggregate_partial_scores(versions, split_by=["since", "until"]).select(
        *GAME_KEYS, "since", "until", *RESULT_COLUMNS
    )


def _results_at_change_points(intervals: DataFrame) -> DataFrame:
    """Compute each game's `result` as of every `moment` at which one of its intervals starts or ends."""
    change_points = materialize(
        intervals.select(
            *GAME_KEYS, F.explode(F.array("since", "until")).alias("moment")
        ).distinct()
    )
    change_points = materialize(
        with_history(change_points, GAME_KEYS, ["moment"], sums={"number": F.lit(1)})
    )
    for bound_column, index_column in (("since", "first"), ("until", "stop")):
        intervals = intervals.join(
            change_points.toDF(*GAME_KEYS, bound_column, index_column),
            [*GAME_KEYS, bound_column],
        )

    # At each level, the blocks within an interval merge pairwise, leaving at most one unpaired block at each end.
    levels = intervals.withColumn(
        "level", F.expr("explode(sequence(0, length(bin(stop - first)) - 1))")
    ).withColumns(
        {
            "low": F.expr("shiftright(first - 1, level) + 1"),
            "high": F.expr("shiftright(stop, level)"),
        }
    )
    unpaired_blocks = F.expr(
        "explode(array_compact(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))))"
    )
    blocks = (
        levels.filter("low < high")
        .withColumn("block", unpaired_blocks)
        .groupBy(*GAME_KEYS, "level", "block")
    )
    blocks = materialize(
        blocks.agg(
            F.lit(True).alias("is_present"), *aggregate_columns(F.max, *RESULT_COLUMNS)
        )
    )

    probes = Lookup(blocks.select(*GAME_KEYS, "level").distinct(), GAME_KEYS).join_to(
        change_points
    )
    probes = probes.withColumn("block", F.expr("shiftright(number, level)"))
    joined = probes.join(blocks, [*GAME_KEYS, "level", "block"], "left").fillna(
        {"is_present": False}
    )
    results = finalise_results(
        joined.groupBy(*GAME_KEYS, "moment").agg(
            *aggregate_columns(F.max, "is_present", *RESULT_COLUMNS)
        )
    )
    return results.select(
        *GAME_KEYS, "moment", F.struct("is_present", *RESULT_COLUMNS).alias("result")
    )
