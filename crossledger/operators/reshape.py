"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import SIDES


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, as a base for exploding parameter lists."""
    return spark.range(1, numPartitions=1).drop("id")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_values(rows: DataFrame, **values_by_column: Sequence) -> DataFrame:
    """Cross join ``rows`` with the given values, adding one column per keyword."""
    for name, values in values_by_column.items():
        literals = F.lit(list(values)) if values else F.array().cast("array<string>")
        rows = rows.withColumn(name, F.explode(literals))
    return rows


def unpivot_sides(pairs: DataFrame, **columns: str) -> DataFrame:
    """Unpivot each row into a paid row and a received row, identified by ``side``.

    Each keyword maps an output column to a name template for its two source columns. For example, with
    ``amount="{side}", imputed="{side}_imputed"`` the paid row reads ``paid`` and ``paid_imputed``.
    """
    source_cols_by_side = {
        side: [template.format(side=side) for template in columns.values()]
        for side in SIDES
    }
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *(F.col(source).alias(target) for source, target in zip(names, columns)),
        )
        for side, names in source_cols_by_side.items()
    ]
    source_cols = {name for names in source_cols_by_side.values() for name in names}
    return pairs.select(
        *(name for name in pairs.columns if name not in source_cols),
        F.inline(F.array(*side_structs)),
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_cols``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order_cols)).alias("latest")
    )
    return latest_df.select(
        *(name if name in keys else f"latest.{name}" for name in rows.columns)
    )
