"""Exact 2D k-nearest-neighbour search within groups of any size.

Each group's candidates are recursively split at their quantiles until every tile is small enough.
A query point first descends to the nearest leaf tile, whose k-th closest candidate gives an upper
bound on the search radius. Only tiles within that radius are then searched. This avoids an all-pairs
comparison within each group, and outliers and dense clusters cost no more than other points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossledger.operators.reshape import union_by_name
from crossledger.operators.skew import Lookup
from crossledger.storage.workspace import materialize

# Maximum number of candidates in a tile before it is split.
TILE_SIZE = 256

_QUANTILES = (0.2, 0.4, 0.6, 0.8)
_AXES = ("x", "y")
# Maximum number of values in a tile's ``parts`` array: six fields per child tile in the quantile grid.
_PARTS_WIDTH = 6 * (len(_QUANTILES) + 1) ** 2


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    group_keys: Sequence[str],
    k: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find the ``k`` nearest candidates in each query point's group, or all of them if there are fewer.

    Both inputs need the ``group_keys`` columns, an ``id`` that is unique within the group, ``x`` and ``y``.
    The result has the query columns, a 1-based rank ``place``, and a ``neighbour`` struct with the
    candidate's other columns. Distance ties are broken by ascending id.
    """
    group_keys, tile_keys = list(group_keys), [*group_keys, "tile"]
    # Only the first k candidates with identical coordinates can be neighbours. Dropping the rest
    # guarantees that every oversized tile has at least two distinct points and can be split.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*group_keys, *_AXES).orderBy("id")
    )
    points_df = (
        candidates_df.withColumn("tile", F.lit(""))
        .withColumn("n", duplicate_rank)
        .where(F.col("n") <= k)
        .drop("n")
    )
    levels, leaves = _build_tiles(materialize(points_df), tile_keys, max(tile_size, k))

    search_df = queries_df.withColumn("tile", F.lit(""))
    for level in levels:
        scored_tiles = F.transform(
            "parts",
            lambda child: F.struct(
                child["n"] < k,
                _squared_distance_to_box(child),
                child["tile"].alias("tile"),
            ),
        )
        nearest_tile = F.coalesce(F.array_min(scored_tiles)["tile"], "tile")
        search_df = materialize(
            level.join(search_df).withColumn("tile", nearest_tile).drop("parts")
        )
    squared_radius = F.coalesce(
        F.get(F.sort_array(F.transform("points", _squared_distance)), k - 1),
        F.lit(float("inf")),
    )
    search_df = (
        leaves.join(search_df, "inner")
        .withColumns({"reach": squared_radius, "tile": F.lit("")})
        .drop("points")
    )

    for level in levels:
        tiles_in_radius = F.filter(
            "parts", lambda child: _squared_distance_to_box(child) <= F.col("reach")
        )["tile"]
        next_tile = F.explode(F.coalesce(tiles_in_radius, F.array("tile")))
        search_df = (
            level.join(materialize(search_df))
            .withColumn("tile", next_tile)
            .drop("parts")
        )
    pairs_df = leaves.join(search_df, "inner").select(
        *queries_df.columns, "reach", F.explode("points").alias("neighbour")
    )
    in_radius_df = pairs_df.withColumn(
        "distance", _squared_distance(F.col("neighbour"))
    ).where(F.col("distance") <= F.col("reach"))
    distance_rank = F.row_number().over(
        Window.partitionBy("id", *group_keys).orderBy("distance", "neighbour.id")
    )
    return in_radius_df.select(
        *queries_df.columns, distance_rank.alias("place"), "neighbour"
    ).where(F.col("place") <= k)


def _build_tiles(
    points_df: DataFrame, tile_keys: list[str], tile_size: int
) -> tuple[list[Lookup], Lookup]:
    """Build the spatial index: a lookup of child tiles (``parts``) per level, and a lookup of leaf ``points``."""
    levels, leaf_dfs = [], []
    while True:
        quantile_exprs = (
            F.percentile_approx(axis, list(_QUANTILES), 100).alias(f"{axis}_cuts")
            for axis in _AXES
        )
        max_exprs = (F.max(axis).alias(f"{axis}_top") for axis in _AXES)
        tile_stats_df = points_df.groupBy(*tile_keys).agg(
            F.count("*").alias("n"), *quantile_exprs, *max_exprs
        )
        oversized_tiles = Lookup(
            tile_stats_df.where(F.col("n") > tile_size),
            tile_keys,
            width=len(tile_keys) + 3 * len(_QUANTILES),
        )
        if not oversized_tiles.size:
            break
        joined_df = oversized_tiles.join(points_df)
        leaf_dfs.append(joined_df.where(F.isnull("n")).select(*points_df.columns))
        split_df = joined_df.where(F.col("n").isNotNull()).withColumns(
            {
                "parent": F.col("tile"),
                "tile": F.concat_ws(".", "tile", *map(_bin_index, _AXES)),
            }
        )
        split_df = materialize(split_df.select(*points_df.columns, "parent"))
        levels.append(
            Lookup(_parts(split_df, tile_keys), tile_keys, width=_PARTS_WIDTH)
        )
        points_df = split_df.drop("parent")

    point_cols = [name for name in points_df.columns if name not in tile_keys]
    leaves_df = (
        union_by_name([*leaf_dfs, points_df])
        .groupBy(*tile_keys)
        .agg(F.collect_list(F.struct(*point_cols)).alias("points"))
    )
    return levels, Lookup(leaves_df, tile_keys, width=tile_size * len(point_cols))


def _bin_index(axis: str) -> Column:
    """Return a coordinate's quantile bin. A split point at the maximum separates it from all other values."""
    value = F.col(axis)
    max_value = F.col(f"{axis}_top")
    return F.size(
        F.filter(
            f"{axis}_cuts",
            lambda split_point: (split_point < value) | (value == max_value),
        )
    )


def _parts(points_df: DataFrame, tile_keys: list[str]) -> DataFrame:
    """Collect the point count and bounding box of each child tile, grouped by parent tile."""
    bounds = {
        f"{axis}_{suffix}": agg_fn(axis)
        for axis in _AXES
        for suffix, agg_fn in (("low", F.min), ("high", F.max))
    }
    boxes_df = points_df.groupBy(*tile_keys, "parent").agg(
        F.count("*").alias("n"), *(bound.alias(name) for name, bound in bounds.items())
    )
    children_df = boxes_df.groupBy(*tile_keys[:-1], "parent").agg(
        F.collect_list(F.struct("tile", "n", *bounds)).alias("parts")
    )
    return children_df.withColumnRenamed("parent", "tile")


def _squared_distance(point: Column) -> Column:
    """Return the squared Euclidean distance from the row's query point to ``point``."""
    dx, dy = (point[axis] - F.col(axis) for axis in _AXES)
    return dx * dx + dy * dy


def _squared_distance_to_box(box: Column) -> Column:
    """Return the minimum squared distance from the row's query point to a bounding box."""
    dx, dy = (
        F.greatest(
            box[f"{axis}_low"] - F.col(axis),
            F.col(axis) - box[f"{axis}_high"],
            F.lit(0.0),
        )
        for axis in _AXES
    )
    return dx * dx + dy * dy
