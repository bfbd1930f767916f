"""Built-up area detection by single-linkage clustering of points with a distance threshold."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.geo import (
    CENTRE_COLUMNS,
    POSITION,
    cartesian_km,
    position_from_struct,
    great_circle_km,
)
from tallyline.functions.totals import mean_degrees
from tallyline.operators.components import (
    connected_components,
    reduce_to_spanning_edges,
)
from tallyline.operators.lookup import filter_by_keys
from tallyline.operators.neighbours import AXES, cell_of, neighbouring_cells
from tallyline.scratch import Scratch

AREA_KEYS = ("first_latitude", "first_longitude")

_DISTANCE_DECIMALS = 6
_TOLERANCE_KM = 10.0**-_DISTANCE_DECIMALS
_REFINEMENT_FACTOR = 4
# Positions closer than this are different representations of the same location.
_MIN_CELL_KM = 1e-11
# A block's three grid indices are packed into one integer, which limits the grid resolution.
_INDEX_BITS = 21
# A region is 64 blocks wide, which bounds its edge count regardless of point density.
_REGION_OFFSET_MASK = sum(63 << axis * _INDEX_BITS for axis in range(len(AXES)))
_LEAST_GAP_KM, _GREATEST_GAP_KM = 0.02, 100


def with_areas(points: DataFrame, gap_km: float) -> DataFrame:
    """Label each point with its area's minimum position. Points within `gap_km`, to the millimetre, share an area.

    Grid blocks are small enough that all points in a block are connected, so only edges between blocks are needed.
    """
    if not _LEAST_GAP_KM <= gap_km <= _GREATEST_GAP_KM:
        raise ValueError(
            f"the gap must lie between {_LEAST_GAP_KM} and {_GREATEST_GAP_KM} km"
        )
    block_size = 0.577 * gap_km
    indices = [
        F.floor(axis / block_size) + (1 << _INDEX_BITS - 1)
        for axis in cartesian_km().values()
    ]
    indexed_points = points.withColumn(
        "block",
        reduce(lambda acc, index: F.shiftleft(acc, _INDEX_BITS) + index, indices),
    )
    with Scratch(points.sparkSession) as scratch:
        positions = scratch.store(
            indexed_points.select("block", *POSITION)
            .distinct()
            .withColumns(cartesian_km())
        )
        region = F.col("left_block").bitwiseAND(~_REGION_OFFSET_MASK)
        edges = scratch.store(
            reduce_to_spanning_edges(
                _find_linked_blocks(positions, block_size, gap_km, scratch), region
            )
        )
        components = _find_connected_components(edges, scratch)
        blocks = positions.groupBy("block").agg(
            F.min(F.struct(*POSITION)).alias("first")
        )
        blocks = blocks.join(components.toDF("block", "area"), "block", "left")
        blocks = scratch.store(blocks.withColumn("area", F.coalesce("area", "block")))
        min_positions = scratch.store(
            blocks.groupBy("area").agg(F.min("first").alias("first"))
        )
        areas = scratch.keep(
            blocks.drop("first")
            .join(min_positions, "area")
            .select("block", "first.*")
            .toDF("block", *AREA_KEYS)
        )
    return indexed_points.join(areas, "block").select(*points.columns, *AREA_KEYS)


def summarize_areas(labelled_points: DataFrame) -> DataFrame:
    """Return each area's size, mean position, and most frequent postal code (lowest on ties) with its count."""
    centres = labelled_points.groupBy(*AREA_KEYS).agg(
        F.count("*").alias("buildings"),
        *(
            mean_degrees(axis).alias(name)
            for axis, name in zip(POSITION, CENTRE_COLUMNS)
        ),
    )
    postal_code_counts = (
        labelled_points.dropna(subset=["postal_code"])
        .groupBy(*AREA_KEYS, "postal_code")
        .count()
    )
    top_codes = postal_code_counts.groupBy(*AREA_KEYS).agg(
        F.min(F.struct(-F.col("count"), "postal_code", "count")).alias("main")
    )
    matching_count = F.zeroifnull("main.count").alias("matching_buildings")
    return centres.join(top_codes, list(AREA_KEYS), "left").select(
        *centres.columns, "main.postal_code", matching_count
    )


def _find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Run `connected_components` on the parents from `reduce_to_spanning_edges`; children inherit their component."""
    nodes = scratch.store(
        edges.groupBy("node").agg(
            F.sort_array(F.collect_list("parent")).alias("parents")
        )
    )
    nodes = nodes.withColumn("own", F.col("parents")[0])
    shared_child_edges = nodes.select(
        "own", F.explode("parents").alias("other")
    ).filter("own < other")
    parent_edges = filter_by_keys(
        nodes.select("node", "own"),
        edges.select(F.col("parent").alias("node")),
        ["node"],
    )
    parent_components = connected_components(
        scratch.store(shared_child_edges.union(parent_edges).distinct()), scratch
    ).toDF("own", "component")
    unlabelled_nodes = nodes.select("node", "own").join(
        parent_components.select(F.col("own").alias("node")), "node", "left_anti"
    )
    return (
        unlabelled_nodes.join(parent_components, "own", "left")
        .select("node", F.coalesce("component", "own"))
        .union(parent_components)
    )


def _find_linked_blocks(
    positions: DataFrame, cell_size: float, gap_km: float, scratch: Scratch
) -> DataFrame:
    """Find the block pairs with positions within `gap_km` of each other, without comparing all pairs of positions.

    Two cells are linked if their representative positions are, and pruned if their bounding boxes are too far apart.
    Unresolved pairs are subdivided into pairs of smaller cells until their blocks are linked or no candidates remain.
    Only the positions of unresolved blocks are read again.
    """
    block_keys = ["left_block", "right_block"]
    cells = scratch.store(_build_grid_cells(positions, cell_size))
    neighbours = cells.select("block", "cell", *(f"cell.{axis}" for axis in AXES))
    neighbours = neighbours.select(
        "block", "cell", F.explode(neighbouring_cells(cell_size * _REFINEMENT_FACTOR))
    ).toDF(block_keys[0], "left", "parent")
    pairs = neighbours.join(
        cells.toDF(block_keys[1], "parent", "right"), "parent"
    ).filter("left_block < right_block")
    distance = F.round(
        great_circle_km(position_from_struct("left"), position_from_struct("right")),
        _DISTANCE_DECIMALS,
    )
    edges = []
    while True:
        candidates = pairs.filter(
            _bounding_box_distance() <= gap_km + _TOLERANCE_KM
        ).withColumn("is_linked", distance <= gap_km)
        candidates = candidates.filter(
            "is_linked OR left.positions + right.positions > 2"
        )
        id_exprs = (
            f"if(is_linked, NULL, {side}.id) AS {side}_id" for side in ("left", "right")
        )
        candidates = scratch.store(
            candidates.selectExpr(*block_keys, *id_exprs, "is_linked")
        )
        edges.append(candidates.filter("is_linked").select(*block_keys))
        pairs = candidates.filter("NOT is_linked")
        cell_size = cell_size / _REFINEMENT_FACTOR
        # In the first iteration each cell is a whole block, so no other cell pair can have linked the same blocks.
        if len(edges) > 1:
            pairs = scratch.store(pairs.join(edges[-1], block_keys, "left_anti"))
        if cell_size < _MIN_CELL_KM or pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        unresolved_blocks = pairs.select(F.explode(F.array(*block_keys)).alias("block"))
        positions = scratch.store(
            filter_by_keys(positions, unresolved_blocks, ["block"])
        )
        cells = scratch.store(_build_grid_cells(positions, cell_size))
        for side in ("left", "right"):
            join_keys = [f"{side}_block", f"{side}_id"]
            pairs = pairs.join(cells.toDF(*join_keys, side), join_keys)


def _build_grid_cells(positions: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell's `block`, `parent` and `cell` struct (id, bounding box, representative position)."""
    grid_keys = cell_of(cell_size * _REFINEMENT_FACTOR).alias("parent"), cell_of(
        cell_size
    ).alias("id")
    cells = positions.groupBy("block", *grid_keys).agg(
        F.count("*").alias("positions"),
        *(F.min(axis).alias(axis) for axis in AXES),
        *(F.max(axis).alias(f"greatest_{axis}") for axis in AXES),
        *(F.min_by(axis, F.xxhash64(*POSITION)).alias(axis) for axis in POSITION),
    )
    return cells.select(
        "block",
        "parent",
        F.struct(*cells.drop("block", "parent").columns).alias("cell"),
    )


def _bounding_box_distance() -> Column:
    """Return the Euclidean distance between two cells' bounding boxes, a lower bound on the great-circle distance."""
    gaps = (
        f"greatest(left.{axis} - right.greatest_{axis}, right.{axis} - left.greatest_{axis}, 0)"
        for axis in AXES
    )
    return F.sqrt(F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)))
