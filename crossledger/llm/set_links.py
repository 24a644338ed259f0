"""Exact Jaccard linking of the full sets in a candidate neighbourhood, without materializing candidate pairs.

A normal-sized neighbourhood is processed in a single task, which returns a spanning forest. An oversized one
is first pruned in two linear passes, and the remaining sets are compared exactly in tiles of bounded size:

1. A set with too many exclusive elements (found in no other member) cannot match any other set. This prunes
   texts that only share a passage.
2. Sets that match the most central member form one connected component and need not be compared with each
   other. This resolves most of a large cluster of near duplicates.

When many clusters share a passage they survive both passes, and the tile count would grow quadratically with
their number. Such neighbourhoods are instead split by prefix filtering on each set's rarest elements
(Chaudhuri et al., 2006).
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import (
    Columns,
    append_columns,
    map_batches,
    map_groups,
    offsets_to_segment_ids,
    pack_binary,
    unpack_binary,
)
from crossledger.llm.components import (
    find_roots,
    find_local_components,
    find_star_roots,
)
from crossledger.llm.tables import store
from crossledger.operators.skew import with_group_statistics
from crossledger.storage.workspace import materialize

LINKS_SCHEMA = "node long, neighbour long"

# Target number of elements per block. Each set counts as at least _MIN_WEIGHT, which also bounds the pair count.
BLOCK_ELEMENTS = 1 << 19
_MIN_WEIGHT = 1024

# Tiling replicates each set once per unresolved block. Above this many blocks, regrouping the sets is cheaper.
_TILED_BLOCKS = 16


def weight() -> Column:
    """Return the block capacity used by a set of ``size`` elements."""
    return F.greatest("size", F.lit(_MIN_WEIGHT))


def add_neighbourhood_loads(members: DataFrame) -> DataFrame:
    """Add ``load``, the total ``weight`` of each member's ``neighbourhood``. ``members`` should be materialized."""
    loads = members.groupBy("neighbourhood").agg(F.sum(weight()).alias("load"))
    return members.join(materialize(loads), "neighbourhood")


def find_exact_jaccard_roots(
    members: DataFrame,
    threshold: Fraction,
    block_elements: int = BLOCK_ELEMENTS,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node`` and ``root`` for members whose Jaccard similarity to another is at least ``threshold``.

    ``members`` is a materialized table of ``node``, ``size``, ``elements`` (packed, sorted hashes), ``centrality``,
    ``neighbourhood`` and ``load``. ``regroup`` takes rows of ``bucket`` and ``node`` and returns a smaller
    ``neighbourhood`` for each ``node`` that may match another node in its buckets. Without it, neighbourhoods
    that are still too large after pruning are tiled as well.
    """
    link_tiles = partial(
        map_groups, function=partial(_link_tiles, threshold), schema=LINKS_SCHEMA
    )
    regular_df = members.where(F.col("load") <= block_elements).select(
        "neighbourhood", "node", "elements"
    )
    roots = find_star_roots(materialize(link_tiles(regular_df, ["neighbourhood"])))
    oversized_df = members.where(F.col("load") > block_elements)
    if not oversized_df.count():
        return roots

    exclusive_counts = _count_exclusive_elements(oversized_df, block_elements)
    isolated_df = exclusive_counts.where(
        (F.col("size") - F.col("own")) * threshold.denominator
        < F.col("size") * threshold.numerator
    )
    candidates_df = store(
        _add_centres(oversized_df, isolated_df, threshold), "crowded-sets"
    )
    unresolved_loads = (
        candidates_df.where("NOT inner")
        .groupBy("neighbourhood")
        .agg(F.sum(weight()).alias("unsettled"))
    )
    skewed_neighbourhoods = unresolved_loads.where(
        F.col("unsettled") > _TILED_BLOCKS * block_elements
    )
    if regroup and skewed_neighbourhoods.count():
        skewed_df = store(
            candidates_df.join(skewed_neighbourhoods, "neighbourhood", "left_semi"),
            "tangled-sets",
        )
        assignments_df = regroup(assign_prefix_buckets(skewed_df, threshold))
        regrouped_df = materialize(
            assignments_df.join(
                skewed_df.select("node", "size", "centrality").hint("merge"), "node"
            )
        )
        elements_df = skewed_df.select("node", "elements").hint("merge")
        regrouped_df = store(
            add_neighbourhood_loads(regrouped_df).join(elements_df, "node"),
            "regrouped-sets",
        )
        roots = roots.unionByName(
            find_exact_jaccard_roots(regrouped_df, threshold, block_elements)
        )
        candidates_df = store(
            candidates_df.join(skewed_neighbourhoods, "neighbourhood", "left_anti"),
            "crowded-sets",
        )
    centre_links = candidates_df.where("inner").select(
        "node", F.col("centre").alias("neighbour")
    )
    tile_links = link_tiles(
        _tiles(candidates_df, block_elements), ["neighbourhood", "row", "column"]
    )
    return roots.unionByName(find_roots(centre_links.unionByName(tile_links)))


def assign_prefix_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit a ``bucket`` for each prefix element of a ``node``, ranking elements rarest first per neighbourhood.

    The prefix length is one more than the number of a set's elements that a matching set may lack. Two matching
    sets therefore both have their rarest shared element in their prefixes. ``sets`` is scanned several times.
    """
    exploded_df = map_batches(
        sets.select("neighbourhood", "node", "elements"),
        _explode_elements,
        "node long, bucket long",
    )
    frequencies_df = with_group_statistics(
        exploded_df, ["bucket"], F.count("*").alias("holders")
    )
    ranked_df = frequencies_df.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("holders", "bucket"))).alias("own")
    )
    max_unmatched = F.expr(
        f"size(own) * {threshold.denominator - threshold.numerator}L div {threshold.denominator}"
    )
    prefixes = ranked_df.select(
        "node", F.inline(F.slice("own", 1, max_unmatched.cast("int") + 1))
    )
    return store(prefixes.where("holders > 1").select("bucket", "node"), "prefixes")


def build_star_links(nodes: np.ndarray, root_indices: np.ndarray) -> Columns:
    """Link each node to the smallest node with the same root index, omitting self-links."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root_indices, nodes)
    is_leaf = min_nodes[root_indices] != nodes
    return {"node": nodes[is_leaf], "neighbour": min_nodes[root_indices][is_leaf]}


def _meets_jaccard_threshold(
    shared: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return shared * threshold.denominator >= (size_sums - shared) * threshold.numerator


def _link_tiles(
    threshold: Fraction, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    elements, offsets = unpack_binary(batch["elements"], np.uint64)
    tile_ranges = zip(bounds, bounds[1:])
    root_indices = [
        start + _link_tile(elements, offsets[start : end + 1], threshold)
        for start, end in tile_ranges
    ]
    return build_star_links(batch["node"].to_numpy(), np.concatenate(root_indices))


def _link_tile(
    elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Find a tile's connected components, computing intersection sizes as popcounts over shared-element bitsets."""
    sizes = np.diff(offsets)
    _, inverse, counts = np.unique(
        elements[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[inverse]
    bit_indices = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    bitsets = np.zeros((len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    flat_indices = (
        offsets_to_segment_ids(offsets)[is_shared] * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    def is_linked(index: int, other_indices: np.ndarray) -> np.ndarray:
        nonzero_words = np.flatnonzero(bitsets[index])
        shared = np.bitwise_count(
            bitsets[np.ix_(other_indices, nonzero_words)]
            & bitsets[index, nonzero_words]
        ).sum(axis=1, dtype=np.int64)
        return _meets_jaccard_threshold(
            shared, sizes[index] + sizes[other_indices], threshold
        )

    return find_local_components(len(sizes), is_linked)


def _explode_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        elements, offsets = unpack_binary(batch["elements"], np.int64)
        row_indices = offsets_to_segment_ids(offsets)
        yield {
            "node": batch["node"].take(row_indices),
            "bucket": elements ^ batch["neighbourhood"].to_numpy()[row_indices],
        }


def _count_exclusive_elements(
    oversized_df: DataFrame, block_elements: int
) -> DataFrame:
    """Return each ``node`` with its ``size`` and ``own``, the count of its elements that no neighbour contains."""
    sets = oversized_df.select(
        "neighbourhood",
        F.ceil(F.col("load") / block_elements).alias("parts"),
        "node",
        "elements",
    )
    partitioned_df = map_batches(
        sets,
        _partition_elements,
        "neighbourhood long, part long, elements binary, holders binary",
    )
    partial_counts = map_groups(
        partitioned_df,
        ["neighbourhood", "part"],
        _count_exclusive_in_batch,
        "node long, own long",
    )
    sizes = oversized_df.select("node", "size").hint("merge")
    return (
        partial_counts.groupBy("node")
        .agg(F.sum("own").alias("own"))
        .join(sizes, "node")
    )


def _find_exclusive_owners(
    elements: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct elements and the node that exclusively owns each, or -1 if it is shared."""
    distinct, first_indices, counts = np.unique(
        elements, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, holders[first_indices], -1)


def _partition_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        neighbourhood_ids = batch["neighbourhood"].to_numpy()
        for neighbourhood_id in np.unique(neighbourhood_ids):
            sets = batch.filter(neighbourhood_ids == neighbourhood_id)
            elements, offsets = unpack_binary(sets["elements"], np.uint64)
            elements, holders = _find_exclusive_owners(
                elements, sets["node"].to_numpy()[offsets_to_segment_ids(offsets)]
            )
            partition_ids = (elements >> np.uint64(40)).view(np.int64) * sets["parts"][
                0
            ].as_py() >> 24
            bounds = np.flatnonzero(np.diff(partition_ids, prepend=-1, append=-1))
            yield {
                "neighbourhood": np.full(len(bounds) - 1, neighbourhood_id),
                "part": partition_ids[bounds[:-1]],
                "elements": pack_binary(elements, bounds),
                "holders": pack_binary(holders, bounds),
            }


def _count_exclusive_in_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
    (elements, offsets), (holders, _) = unpack_binary(
        batch["elements"], np.uint64
    ), unpack_binary(batch["holders"], np.int64)
    partitions = zip(
        np.split(elements, offsets[bounds[1:-1]]),
        np.split(holders, offsets[bounds[1:-1]]),
    )
    exclusive_owners = np.concatenate(
        [_find_exclusive_owners(*partition)[1] for partition in partitions]
    )
    return dict(
        zip(
            ("node", "own"),
            np.unique(exclusive_owners[exclusive_owners >= 0], return_counts=True),
        )
    )


def _add_centres(
    oversized_df: DataFrame, isolated_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop isolated sets, then add the neighbourhood's ``centre`` and an ``inner`` flag for sets that match it."""

    def compare_to_centre(batch: pa.RecordBatch) -> Columns:
        pairs = zip(batch["elements"].to_pylist(), batch["central"].to_pylist())
        merged_pairs = [
            np.sort(np.frombuffer(member + centre, np.uint64), kind="stable")
            for member, centre in pairs
        ]
        shared = np.array(
            [np.count_nonzero(merged[1:] == merged[:-1]) for merged in merged_pairs]
        )
        return {
            "inner": _meets_jaccard_threshold(
                shared, np.array([len(merged) for merged in merged_pairs]), threshold
            )
        }

    candidates_df = oversized_df.join(
        materialize(isolated_df.select("node")), "node", "left_anti"
    )
    centre_nodes = candidates_df.groupBy("neighbourhood").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("node")
    )
    centres = oversized_df.join(centre_nodes, ["neighbourhood", "node"], "left_semi")
    centres = centres.select(
        "neighbourhood",
        F.col("node").alias("centre"),
        F.col("elements").alias("central"),
    )
    return append_columns(
        candidates_df.join(materialize(centres), "neighbourhood"),
        compare_to_centre,
        "inner boolean",
        ["central"],
    )


def _tiles(sets: DataFrame, block_elements: int) -> DataFrame:
    """Replicate sets into tiles so that each outer set shares a tile with every other set in its neighbourhood.

    Outer sets (those not matching the centre) are hash-partitioned into the first blocks and inner sets into
    the rest. A tile pairs an outer block, its ``row``, with a later block, its ``column``.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight()).otherwise(0)) / block_elements),
            F.count_if(condition),
        )

    is_inner = F.col("inner")
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    block_counts = sets.groupBy("neighbourhood").agg(
        count_blocks(~is_inner).alias("outer_blocks"),
        F.greatest(count_blocks(is_inner), F.lit(1)).alias("inner_blocks"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_inner, outer_blocks + F.pmod(node_hash, inner_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    last_block = (
        F.when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1
    )
    assigned_df = sets.join(
        materialize(block_counts.where(outer_blocks > 0)), "neighbourhood"
    ).withColumn("block", block)
    replicated_df = assigned_df.withColumn(
        "other",
        F.explode(F.array_remove(F.sequence(F.lit(0), last_block), F.col("block"))),
    )
    tile_keys = F.least("block", "other").alias("row"), F.greatest(
        "block", "other"
    ).alias("column")
    return replicated_df.select("neighbourhood", *tile_keys, "node", "elements")
