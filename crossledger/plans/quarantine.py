"""Find invalid input rows and quarantine them for manual correction."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.concurrency import run_together
from crossledger.functions.codes import is_valid_series_code
from crossledger.operators.mappings import (
    normalize_fill_map,
    normalize_region_map,
    validate_entries,
    get_invalid_entries,
)
from crossledger.operators.regions import Classification
from crossledger.operators.reshape import union_by_name
from crossledger.operators.series import SeriesTable
from crossledger.storage.output import Output

Result = TypeVar("Result")


def find_invalid_map_entries(
    fill_map: DataFrame | None = None, regions: Classification | None = None
) -> DataFrame:
    """Return the mapping entries that have no economy or do not resolve to exactly one valid label."""
    mapping_dfs = [] if fill_map is None else [normalize_fill_map(fill_map)]
    if regions is not None:
        mapping_dfs.append(normalize_region_map(regions.region_map))
    return get_invalid_entries(
        validate_entries(union_by_name(mapping_dfs), regions and regions.region_set)
    )


def find_malformed_series_codes(bop: SeriesTable) -> DataFrame:
    """Return the distinct balance-of-payments series codes with the wrong number of fields."""
    malformed_df = (
        bop.rows.where(~is_valid_series_code("series_code"))
        .select("series_code", "indicator")
        .distinct()
    )
    return malformed_df.withColumn("reason", F.lit("malformed_code"))


def run_with_quarantine(
    output: Output, task: Callable[[], Result], **invalid_dfs: DataFrame
) -> Result:
    """Return the result of ``task``, concurrently quarantining each of ``invalid_dfs`` under its keyword name."""
    write_tasks = (
        partial(output.set_aside, name, df) for name, df in invalid_dfs.items()
    )
    return run_together(output.spark, task, *write_tasks)[0]
