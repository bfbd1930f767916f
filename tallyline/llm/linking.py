"""Turn candidate buckets into connected components of linked documents, for buckets and components of any size.

Buckets with the same minimum `doc_id` are merged into one group keyed by that id, so documents that share many
buckets are shuffled once. A large group is split into blocks, and each pair of blocks is a tile of bounded size.
A group with a large fraction of all pairs gets smaller blocks, so its tiles spread over that fraction of all tasks.
A tile returns a spanning forest and link counts, never individual pairs.

Counting links requires every tile. When only the components are needed, `find_linked_components` skips tiles whose
documents are already known to be connected, so n copies of a text take O(n) work rather than O(n^2).
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.components import connected_components
from tallyline.scratch import Scratch

# Takes a tile's items and a square mask of candidate pairs, and returns the mask of candidates that are linked.
CompareFn = Callable[[list[bytes], np.ndarray], np.ndarray]
# Fetches the items of the given members and runs `link_groups` on them.
LinkFn = Callable[[DataFrame], DataFrame]

# Blocks smaller than this fraction of a full block cost more to shuffle than to compare.
_MIN_BLOCK_FRACTION = 1 / 16
_TILE_KEYS = ("owner", "low", "high")


def assign_candidate_groups(buckets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `share` and block assignments (`groups`) of each document that is in a bucket with another.

    `buckets` is a materialized table of distinct (`doc_id`, `bucket`) rows, where `share` is the fraction of a block
    that the document fills. An assignment holds the group's `owner` and number of `blocks`, the document's `block`,
    and `meets`: the number of blocks it is compared against, starting from block 0.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("n")
    )
    owners = scratch.store(bucket_stats.filter("n > 1").drop("n"))
    members = scratch.store(
        buckets.join(owners, "bucket").select("doc_id", "share", "owner").distinct()
    )
    loads = members.groupBy("owner").agg(F.sum("share").alias("load"))
    # A group of b blocks has about b^2 / 2 tiles, so this block size gives one tile per task.
    balanced_size = F.sqrt(
        loads.agg(F.sum(F.pow("load", 2))).scalar()
        / (2 * _num_shuffle_partitions(buckets))
    )
    block_size = F.least(
        F.greatest(balanced_size, F.lit(_MIN_BLOCK_FRACTION)), F.lit(1)
    )
    block_counts = loads.select(
        "owner", F.ceil(F.col("load") / block_size).alias("blocks")
    )
    joined_df = members.join(
        scratch.store(block_counts.filter("blocks > 1")), "owner", "left"
    ).fillna({"blocks": 1})
    return _collect_assignments(
        joined_df.withColumns(
            {"block": _random_block("blocks"), "meets": F.col("blocks")}
        )
    )


def _random_block(count_col: str) -> Column:
    """Hash `doc_id` to a block index below `count_col`. The column name salts the hash, so reassignment is independent."""
    return F.pmod(F.xxhash64("doc_id", F.lit(count_col)), count_col)


def _collect_assignments(assignments: DataFrame) -> DataFrame:
    assignment = F.struct("owner", "blocks", "block", "meets")
    return assignments.groupBy("doc_id", "share").agg(
        F.collect_list(assignment).alias("groups")
    )


def link_groups(
    members: DataFrame, compare_fn: CompareFn, bundle_rows: int = 0
) -> DataFrame:
    """Compare every pair of documents whose blocks form a tile in the first group they share.

    `members` has `doc_id`, `groups`, the binary `item` to compare and the number of `copies` the document represents.
    Returns one row per linked document per tile: `doc_id`, `parent` (the minimum id reachable within the tile) and
    `n_links` (linked documents, weighted by their `copies`). For `bundle_rows`, see `map_tiles`.
    """

    def link_tile(tile: pa.Table, candidate_mask: np.ndarray) -> pa.Table:
        linked = compare_fn(tile["item"].to_pylist(), candidate_mask)
        return _summarise_links(
            linked | linked.T, tile["doc_id"].to_numpy(), tile["copies"].to_numpy()
        )

    return map_tiles(
        members,
        ["item", "copies"],
        link_tile,
        "doc_id bigint, parent bigint, n_links bigint",
        bundle_rows,
    )


def map_tiles(
    members: DataFrame,
    columns: list[str],
    tile_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    bundle_rows: int = 0,
) -> DataFrame:
    """Call `tile_fn` with the `columns` of each tile, sorted by `doc_id`, and a square mask of its candidate pairs.

    Consecutive small tiles are batched into one call, up to a total of `bundle_rows` rows.
    """
    replicated_df = members.select("*", F.inline("groups")).select(
        "doc_id",
        *columns,
        "owner",
        F.expr("filter(groups.owner, other -> other < owner)").alias("earlier_owners"),
        "blocks",
        "block",
        F.explode(F.sequence(F.lit(0), F.col("meets") - 1)).alias("opposite"),
    )
    tiled_df = replicated_df.withColumns(
        {"low": F.least("block", "opposite"), "high": F.greatest("block", "opposite")}
    )
    partition_id = F.expr(
        f"int(pmod(hash(owner) + low * blocks - low * (low + 1) div 2 + high, {_num_shuffle_partitions(members)}))"
    )
    partitioned_df = tiled_df.withColumn("task", partition_id).repartitionById(
        _num_shuffle_partitions(members), "task"
    )

    def apply_to_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        return tile_fn(tile, _candidate_pair_mask(tile))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _batch_tiles(batches, bundle_rows):
            yield from tile_fn(tiles, _candidate_pair_mask(tiles)).to_batches()

    if bundle_rows:
        return partitioned_df.sortWithinPartitions(*_TILE_KEYS, "doc_id").mapInArrow(
            apply_to_batches, schema
        )
    return partitioned_df.groupBy("task", *_TILE_KEYS).applyInArrow(
        apply_to_tile, schema
    )


def _batch_tiles(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Yield tables of complete tiles with at most `max_rows` rows; a larger tile is yielded on its own."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(_is_tile_start(table))
        offset = 0
        for start, end in pairwise(starts):
            if end - offset > max_rows and offset < start:
                yield table[offset:start]
                offset = start
        if offset < starts[-1]:
            yield table[offset : starts[-1]]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _is_tile_start(table: pa.Table) -> np.ndarray:
    keys = np.array([table[name].to_numpy() for name in _TILE_KEYS])
    return np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _candidate_pair_mask(tiles: pa.Table) -> np.ndarray:
    """Return the mask of each tile's pairs, one document from each block, excluding pairs that share an earlier group."""
    tile_ids = _is_tile_start(tiles).cumsum()
    is_diagonal = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    sides = np.where(is_diagonal, np.arange(len(tiles)), tiles["block"].to_numpy())
    mask = sides[:, None] < sides
    if tile_ids[-1] > 1:
        mask &= tile_ids[:, None] == tile_ids
    rows_by_owner = defaultdict(list)
    for row, owners in enumerate(tiles["earlier_owners"].to_pylist()):
        for owner in owners:
            rows_by_owner[owner].append(row)
    for rows in {tuple(rows) for rows in rows_by_owner.values() if len(rows) > 1}:
        mask[np.ix_(rows, rows)] = False
    return mask


def _summarise_links(
    adjacency: np.ndarray, ids: np.ndarray, copies: np.ndarray
) -> pa.Table:
    rows = np.flatnonzero(adjacency.any(axis=1))
    parents = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for root in rows:
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            parents[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    n_links = np.array([copies[adjacency[row]].sum() for row in rows], np.int64)
    return pa.table({"doc_id": ids[rows], "parent": parents[rows], "n_links": n_links})


def components_from_links(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root `doc_id` from `link_groups` to its `component_id`, the minimum id reachable across all tiles."""
    return connected_components(links.select("doc_id", "parent"), scratch).toDF(
        "doc_id", "component_id"
    )


def find_linked_components(
    members: DataFrame, link_fn: LinkFn, scratch: Scratch
) -> DataFrame:
    """Find the components of the materialized `members`, skipping pairs within each group's largest component.

    The result equals `components_from_links` over all links. The first pass compares each group's first block with
    all of its blocks, which connects nearly all members of a large component. Of the remaining pairs, only those with
    a document outside the group's largest component can change the result.
    """

    def restrict_to_first_block(assignment: Column) -> Column:
        return assignment.withField(
            "meets", F.when(assignment.block == 0, assignment.meets).otherwise(1)
        )

    components = components_from_links(
        scratch.store(
            link_fn(
                members.withColumn(
                    "groups", F.transform("groups", restrict_to_first_block)
                )
            )
        ),
        scratch,
    )
    pending_df = members.select("doc_id", "share", F.inline("groups")).filter(
        "block > 0"
    )
    if pending_df.isEmpty():
        return components
    reassigned_df = _reassign_blocks(pending_df, components, scratch)
    unresolved_df = scratch.store(
        members.drop("share", "groups").join(reassigned_df, "doc_id")
    )
    if unresolved_df.isEmpty():
        return components
    return components_from_links(
        scratch.store(link_fn(unresolved_df))
        .select("doc_id", "parent")
        .union(components),
        scratch,
    )


def _reassign_blocks(
    assignments: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Reassign multi-component groups. The largest component's blocks come last and are not compared with each other."""
    component_id = F.coalesce("component_id", "doc_id")
    labelled_df = scratch.store(
        assignments.join(components, "doc_id", "left").withColumn(
            "component_id", component_id
        )
    )
    loads = labelled_df.groupBy("owner", "blocks", "component_id").agg(
        F.sum("share").alias("load")
    )
    largest_fraction = F.max("load") / F.sum("load")
    plans = loads.groupBy("owner", "blocks").agg(
        F.count("*").alias("n_classes"),
        F.max(F.struct("load", "component_id")).component_id.alias("main_class"),
        F.ceil(largest_fraction * (F.col("blocks") - 1)).alias("main_blocks"),
        F.greatest(
            F.ceil((1 - largest_fraction) * (F.col("blocks") - 1)), F.lit(1)
        ).alias("other_blocks"),
    )
    joined_df = labelled_df.join(
        scratch.store(plans.filter("n_classes > 1").drop("blocks")), "owner"
    )
    in_largest = F.col("component_id") == F.col("main_class")
    other_blocks = F.col("other_blocks")
    n_blocks = other_blocks + F.col("main_blocks")
    block = F.when(in_largest, other_blocks + _random_block("main_blocks")).otherwise(
        _random_block("other_blocks")
    )
    n_compared_blocks = F.when(in_largest, other_blocks).otherwise(n_blocks)
    return _collect_assignments(
        joined_df.withColumns(
            {"blocks": n_blocks, "block": block, "meets": n_compared_blocks}
        )
    )
