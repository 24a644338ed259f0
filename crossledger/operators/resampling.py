"""Bootstrap standard errors of ratios of sums, for groups of any size."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossledger.operators.skew import repartition_by_keys, with_group_statistics

# Average number of rows per block of a large group. Each block is resampled within a single task.
BLOCK_ROWS = 512


def bootstrap_ratio_errors(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    value_cols: Sequence[str],
    weight: str,
    draws: int,
    min_rows: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``<value>_error``, the standard error of sum(value) / sum(weight), per group of at least ``min_rows``.

    Each draw samples n of a group's n rows with replacement. Groups are hashed into blocks by ``member_col``,
    and each block independently computes its share of the samples. Seeds are derived from the keys, so
    task retries produce the same draws.
    """
    sum_cols = [weight, *value_cols]
    eligible_df = with_group_statistics(df, keys, F.count("*").alias("n")).where(
        F.col("n") >= min_rows
    )
    block_id = F.pmod(F.xxhash64(member_col), F.ceil(F.col("n") / block_rows))
    grouped_by_block = eligible_df.withColumn("block", block_id).groupBy(
        *keys, "n", "block"
    )
    block_offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("block")
    ) - F.col("count")
    offsets_df = grouped_by_block.count().select(
        *keys, "n", "block", block_offset.alias("start")
    )
    flattened_values = F.flatten(F.sort_array(F.collect_list(F.array(*sum_cols))))
    blocks_df = grouped_by_block.agg(flattened_values.alias("numbers")).join(
        offsets_df, [*keys, "n", "block"]
    )
    count_samples_before = make_multinomial_splitter(draws)

    @F.pandas_udf("array<double>")
    def compute_resampled_sums(
        block_values: pd.Series,
        offsets: pd.Series,
        group_sizes: pd.Series,
        seeds: pd.Series,
    ) -> pd.Series:
        sums = []
        for values, offset, n, seed in zip(block_values, offsets, group_sizes, seeds):
            matrix = np.reshape(values, (-1, len(sum_cols)))
            block_size = len(matrix)
            rng = np.random.default_rng([seed, offset, n + 1])
            sample_sizes = count_samples_before(
                offset + block_size, n, seed
            ) - count_samples_before(offset, n, seed)
            flat_indices = np.repeat(
                np.arange(draws) * block_size, sample_sizes
            ) + rng.integers(block_size, size=sample_sizes.sum())
            sample_counts = np.bincount(
                flat_indices, minlength=draws * block_size
            ).reshape(draws, block_size)
            sums.append(
                np.einsum(
                    "dr,rc->cd", sample_counts.astype(float), np.asfortranarray(matrix)
                ).ravel()
            )
        return pd.Series(sums)

    resampled_df = repartition_by_keys(blocks_df, *keys, "block").withColumn(
        "sums",
        compute_resampled_sums(
            "numbers", "start", "n", F.shiftrightunsigned(F.xxhash64(*keys), 1)
        ),
    )
    draws_df = resampled_df.select(
        *keys, "sums", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw")
    )
    totals_df = draws_df.groupBy(*keys, "draw").agg(
        *(
            F.sum(F.get("sums", F.col("draw") + index * draws)).alias(name)
            for index, name in enumerate(sum_cols)
        )
    )
    error_exprs = (
        F.stddev(F.try_divide(name, weight)).alias(f"{name}_error")
        for name in value_cols
    )
    return totals_df.groupBy(*keys).agg(*error_exprs)


def make_multinomial_splitter(draws: int) -> Callable[[int, int, int], np.ndarray]:
    """Return a function that counts, for each draw of n samples from n rows, the samples before a row index.

    The function repeatedly bisects the row range and splits the samples binomially. Each split is seeded by
    the group and the range, so all tasks agree without coordination. It is a closure so that it is pickled
    by value and runs on workers that don't have this library installed.
    """

    def count_samples_before(row_index: int, n: int, seed: int) -> np.ndarray:
        low = 0
        high = n
        count_before = np.zeros(draws, int)
        count_in_range = np.full(draws, n)
        while low < row_index < high:
            mid = (low + high) // 2
            count_left = np.random.default_rng([seed, low, high]).binomial(
                count_in_range, (mid - low) / (high - low)
            )
            if row_index < mid:
                high, count_in_range = mid, count_left
            else:
                low = mid
                count_before = count_before + count_left
                count_in_range = count_in_range - count_left
        return count_before + count_in_range * (row_index == high)

    return count_samples_before
