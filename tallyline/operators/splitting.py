"""Hierarchical k-means: repeatedly split any number of clusters until each lies within a radius of its centre.

All clusters are processed together, so the number of passes scales with the tree depth, not the cluster count.
Each pass assigns the distinct positions to their cluster's candidate centres and aggregates them into `kmeans` cells.
Based only on those cells, each cluster then either refines its candidate centres or is split. Positions and clusters
remain in DataFrames, and each cluster's result depends only on its own points.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.functions.geo import CENTRE_COLUMNS, POSITION, small_angle_km
from tallyline.operators import kmeans, lloyd
from tallyline.operators.assignment import assign_clusters
from tallyline.scratch import Scratch, create_small_df

# A cluster's own centre, as opposed to the candidate centres used to split it.
_MIDPOINT_COLUMNS = ("middle_latitude", "middle_longitude")
# Upper bound on how much any distance to a centre changes when the centre moves by one degree.
_KM_PER_DEGREE = 120


class ClusteringError(RuntimeError):
    """Raised when the anchor has no valid position, or a cluster exceeds the radius but cannot be split."""


@dataclass(frozen=True)
class SplitRule:
    """The maximum cluster radius, and the number of subclusters to create when it is exceeded."""

    radius_km: float = 3.0
    first_k: int = 7
    seed: int = 1

    def __post_init__(self):
        if self.first_k < 2:
            raise ValueError(f"first_k must be at least 2, not {self.first_k}")

    def k_after(self, depth: int) -> int:
        """Return k at the given depth: `first_k` minus one per earlier split, with a minimum of two."""
        return max(self.first_k - depth, 2)


class _SplitStep(NamedTuple):
    """Next assignment for the positions of one candidate centre (`cluster`) of `parent`; final if `centres` is None."""

    parent: str
    attempt: int
    cluster: int
    cluster_path: str
    next_attempt: int
    middle_latitude: float
    middle_longitude: float
    centres: list[float] | None


_STEP_JOIN_KEYS = ["parent", "attempt", "cluster"]
_STEP_SCHEMA = (
    "parent string, attempt int, cluster int, cluster_path string, next_attempt int, "
    "middle_latitude double, middle_longitude double, centres array<double>"
)


def subdivide(points: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Add each point's final `cluster_path` (such as `0.3.1`), that cluster's mean and the distance to it.

    A cluster is split if and only if a member lies beyond the radius from its mean.
    """
    positions = points.groupBy(*POSITION).agg(
        F.count("*").alias("weight"), F.lit(True).alias("is_wanted")
    )
    return _with_clusters(
        points, _assign_clusters(positions, rule, around_anchors=False)
    )


def subdivide_around_anchors(
    points: DataFrame, anchors: DataFrame, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Like `subdivide`, but keep only the clusters that contain one of the `anchors`, a subset of the points.

    As in the single-anchor case, the points are split at least once, and each cluster keeps its k-means centre.
    """
    combined = points.select(*POSITION, F.lit(1).alias("weight")).union(
        anchors.select(*POSITION, F.lit(0))
    )
    positions = combined.groupBy(*POSITION).agg(
        F.sum("weight").alias("weight"), (F.min("weight") == 0).alias("is_wanted")
    )
    return _with_clusters(
        points, _assign_clusters(positions, rule, around_anchors=True)
    )


def _with_clusters(points: DataFrame, assignments: DataFrame) -> DataFrame:
    labelled_points = points.join(assignments, list(POSITION)).select(
        *points.columns, "cluster_path", *CENTRE_COLUMNS
    )
    return labelled_points.withColumn(
        "distance_km", small_angle_km(POSITION, CENTRE_COLUMNS)
    )


def _assign_clusters(
    positions: DataFrame, rule: SplitRule, around_anchors: bool
) -> DataFrame:
    """Return each distinct position's final cluster and centre, for clusters containing an `is_wanted` position."""
    with Scratch(positions.sparkSession) as scratch:
        members = scratch.store(positions)
        steps, pass_assignments, terminal_steps = (
            _build_initial_step(members, rule),
            [],
            [],
        )
        members = members.withColumns(
            {"parent": F.lit(""), "attempt": F.lit(0), "cluster": F.lit(0)}
        )
        while True:
            pass_assignments.append(
                members.select(*positions.columns, *_STEP_JOIN_KEYS)
            )
            terminal_steps.append(steps.filter("centres IS NULL"))
            active_steps = steps.filter("centres IS NOT NULL")
            if active_steps.isEmpty():
                break
            active_members = (
                pass_assignments[-1]
                .join(active_steps, _STEP_JOIN_KEYS)
                .drop(*_STEP_JOIN_KEYS)
            )
            active_members = active_members.withColumnsRenamed(
                {"cluster_path": "parent", "next_attempt": "attempt"}
            )
            members = scratch.store(
                assign_clusters(active_members, F.col("centres"), rule.first_k).drop(
                    "centres"
                )
            )
            steps = scratch.store(_plan_next_steps(members, rule, around_anchors))
        final_assignments = reduce(DataFrame.union, pass_assignments).join(
            reduce(DataFrame.union, terminal_steps), _STEP_JOIN_KEYS
        )
        return scratch.keep(
            final_assignments.select(
                *POSITION, "cluster_path", *_MIDPOINT_COLUMNS
            ).toDF(*POSITION, "cluster_path", *CENTRE_COLUMNS)
        )


def _build_initial_step(positions: DataFrame, rule: SplitRule) -> DataFrame:
    """Build the step that assigns all positions to root cluster `0`; empty if there are no positions."""
    root_fit = kmeans.fit(positions, 1, rule.seed)
    steps = []
    if root_fit:
        centres = kmeans.init_centres(root_fit.summary, rule.first_k, rule.seed)
        steps = [
            _SplitStep(
                "",
                0,
                0,
                "0",
                1,
                *root_fit.centres[0].tolist(),
                centres.ravel().tolist(),
            )
        ]
    return create_small_df(positions.sparkSession, steps, _STEP_SCHEMA)


def _plan_next_steps(
    members: DataFrame, rule: SplitRule, around_anchors: bool
) -> DataFrame:
    """Aggregate the assigned positions into cells, and plan each cluster's next steps from its cells."""
    group_keys = ["parent", "attempt", *_MIDPOINT_COLUMNS]
    arrow_schema = to_arrow_schema(StructType.fromDDL(_STEP_SCHEMA))
    extra_aggs = F.max(small_angle_km(POSITION, _MIDPOINT_COLUMNS)).alias(
        "reach_km"
    ), F.max("is_wanted").alias("is_wanted")
    cells = kmeans.summarise_cells(members, [*group_keys, *CENTRE_COLUMNS], *extra_aggs)
    cell_struct = F.struct(
        *kmeans.CELL_SORT_KEYS,
        *CENTRE_COLUMNS,
        *POSITION,
        "weight",
        "radius_km",
        "reach_km",
        "is_wanted",
    )

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for parent, parent_cells in zip(
                batch.select(group_keys).to_pylist(), batch["cells"]
            ):
                columns = {
                    field.name: np.asarray(parent_cells.values.field(field.name))
                    for field in parent_cells.values.type
                }
                steps += _plan_cluster_steps(parent, columns, rule, around_anchors)
            yield pa.RecordBatch.from_pylist(
                [step._asdict() for step in steps], arrow_schema
            )

    # This stage is CPU-heavy for its data size, so set the partition count to stop AQE coalescing small partitions.
    repartitioned = cells.repartition(
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "parent"
    )
    return (
        repartitioned.groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(cell_struct)).alias("cells"))
        .mapInArrow(plan_batches, _STEP_SCHEMA)
    )


def _plan_cluster_steps(
    parent: dict, cells: dict[str, np.ndarray], rule: SplitRule, around_anchors: bool
) -> list[_SplitStep]:
    """Decide whether to finalise a compact cluster, refine its candidate centres, or split at the current ones."""
    path, attempt, *parent_centre = parent.values()
    depth = path.count(".")
    cluster_ids, first_indices, labels = np.unique(
        cells["cluster"], return_index=True, return_inverse=True
    )
    candidate_centres = np.column_stack(
        [cells[axis][first_indices] for axis in CENTRE_COLUMNS]
    )
    summary = kmeans.Summary(
        np.column_stack([cells[axis] for axis in POSITION]),
        cells["weight"].astype(float),
        labels,
    )

    def build_unsplit_steps(centres: list[float] | None) -> list[_SplitStep]:
        return [
            _SplitStep(
                path, attempt, cluster_id, path, attempt + 1, *parent_centre, centres
            )
            for cluster_id in cluster_ids
        ]

    if not around_anchors and cells["reach_km"].max() <= rule.radius_km:
        return build_unsplit_steps(None)
    updated_centres = kmeans.update_centres(
        candidate_centres, summary, rule.k_after(depth), rule.seed
    )
    if updated_centres is not None and attempt < lloyd.MAX_ITERATIONS:
        return build_unsplit_steps(updated_centres.ravel().tolist())

    steps = []
    for label in np.unique(labels[cells["is_wanted"]]):
        child_summary = summary.of(label)
        centre = (
            candidate_centres[label]
            if around_anchors
            else np.average(
                child_summary.positions, axis=0, weights=child_summary.weights
            )
        )
        # If this upper bound exceeds the limit, the next pass measures the exact radius before splitting.
        radius_bound = cells["radius_km"][
            labels == label
        ].max() + _KM_PER_DEGREE * np.linalg.norm(centre - candidate_centres[label])
        centres = None
        if radius_bound > rule.radius_km:
            if len(cluster_ids) == 1:
                raise ClusteringError(
                    f"cluster {path} is too wide but has stopped shrinking"
                )
            centres = (
                kmeans.init_centres(child_summary, rule.k_after(depth + 1), rule.seed)
                .ravel()
                .tolist()
            )
        steps.append(
            _SplitStep(
                path,
                attempt,
                cluster_ids[label],
                f"{path}.{label}",
                1,
                *centre,
                centres,
            )
        )
    return steps
