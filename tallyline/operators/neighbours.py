"""Spatial joins on a cubic grid, for rows with Euclidean coordinates `x`, `y` and `z`."""

from collections.abc import Iterable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.lookup import Lookup, filter_by_keys
from tallyline.scratch import materialize_with_metrics

AXES = ("x", "y", "z")

_MAX_TARGETS_PER_CELL = 64
# Cell sizes shrink by a power of two, so each cell is fully contained in one parent cell.
_REFINEMENT_FACTOR = 4


def _cell_id_sql(indices: Iterable[str]) -> str:
    # A single hashed key joins and sorts much faster than three columns. Hash collisions only add extra candidates.
    return f"xxhash64({', '.join(indices)})"


def _vector_norm_sql(component_template: str) -> str:
    """Build SQL for a vector's Euclidean norm from a component template with an `{axis}` placeholder."""
    sum_of_squares = " + ".join(
        f"pow({component_template.format(axis=axis)}, 2)" for axis in AXES
    )
    return f"sqrt({sum_of_squares})"


def cell_of(size: float) -> Column:
    """Return the id of the row's cell in a grid with edge length `size`."""
    return F.expr(_cell_id_sql(f"floor({axis} / {size!r}D)" for axis in AXES))


def neighbouring_cells(size: float) -> Column:
    """Return the ids of the eight cells that cover all points within half an edge length of the row."""
    axis_indices = (
        [f"floor({axis} / {size!r}D - 0.5D) + {step}" for step in (0, 1)]
        for axis in AXES
    )
    return F.expr(f"array({', '.join(map(_cell_id_sql, product(*axis_indices)))})")


def find_nearest_candidates(
    queries: DataFrame, targets: DataFrame, max_distance: float, slack: float
) -> DataFrame:
    """Pair each `query` with a few candidate `target`s, guaranteed to include its nearest within `max_distance`.

    Targets at most `slack` further away are also included; the caller computes exact distances and breaks ties.
    Both inputs need the coordinates and an identifying column (`query` or `target`), and should have no duplicate
    positions. `targets` is read once per level, so materialize it if it is expensive to compute.

    A fixed-size grid would compare all pairs in a dense area, so this uses a branch-and-bound search: one target
    per cell gives an upper bound on the nearest distance, cells entirely beyond that bound are pruned, and the
    rest are subdivided until they hold only a few targets. A dense area can fall in a single cell at any level,
    so every join is broadcast or salted to handle skew.
    """
    bbox_distance_sql = _vector_norm_sql(
        "greatest(least_{axis} - {axis}, {axis} - greatest_{axis}, 0)"
    )
    target_distance_sql = _vector_norm_sql("{axis} - some_{axis}")
    is_within_bound = F.col("gap") <= F.col("bound") + slack
    is_dense = F.col("targets") > _MAX_TARGETS_PER_CELL

    size = 2.0 * (max_distance + slack)
    frontier = queries.select(
        "query",
        *AXES,
        F.lit(float(max_distance)).alias("bound"),
        F.explode(neighbouring_cells(size)).alias("parent"),
    )
    cells = _summarise_target_cells(targets, size, size)
    cell_sizes = []
    leaf_dfs = []
    while True:
        query_cells = (
            Lookup(cells, ["parent"])
            .join_to(frontier)
            .selectExpr(
                "query",
                *AXES,
                "cell",
                "targets",
                f"{bbox_distance_sql} AS gap",
                f"least(bound, {target_distance_sql}) AS bound",
            )
        )
        query_cells = query_cells.filter(is_within_bound).withColumn(
            "bound", F.min("bound").over(Window.partitionBy(*AXES))
        )
        needs_refinement = is_dense & F.lit(size > slack)
        query_cells, metrics = materialize_with_metrics(
            query_cells.filter(is_within_bound), deeper=F.count_if(needs_refinement)
        )
        leaf_dfs.append(
            query_cells.filter(~needs_refinement).withColumn(
                "level", F.lit(len(cell_sizes))
            )
        )
        cell_sizes.append(size)
        if not metrics["deeper"]:
            break
        frontier = query_cells.filter(needs_refinement).select(
            "query", *AXES, "bound", F.col("cell").alias("parent")
        )
        cells = filter_by_keys(
            _summarise_target_cells(targets, size / _REFINEMENT_FACTOR, size),
            frontier,
            ["parent"],
        )
        size /= _REFINEMENT_FACTOR

    query_cells = reduce(DataFrame.union, leaf_dfs)
    join_keys = ["level", "cell"]
    cell_targets = targets.select(
        "*", F.posexplode(F.array(*map(cell_of, cell_sizes))).alias(*join_keys)
    )
    cell_targets = filter_by_keys(
        cell_targets, query_cells, join_keys
    ).withColumnsRenamed({axis: f"some_{axis}" for axis in AXES})
    pairs = (
        Lookup(cell_targets, join_keys)
        .join_to(query_cells)
        .withColumn("gap", F.expr(target_distance_sql))
    )
    return pairs.filter(is_within_bound).select("query", "target")


def _summarise_target_cells(
    targets: DataFrame, size: float, parent_size: float
) -> DataFrame:
    """Return the target count, bounding box and a representative target for each non-empty cell."""
    aggs = ["count(*) AS targets"]
    for axis in AXES:
        aggs += [
            f"min({axis}) AS least_{axis}",
            f"max({axis}) AS greatest_{axis}",
            f"min_by({axis}, xxhash64({', '.join(AXES)})) AS some_{axis}",
        ]
    cells = targets.groupBy(
        cell_of(parent_size).alias("parent"), cell_of(size).alias("cell")
    )
    return cells.agg(*map(F.expr, aggs))
