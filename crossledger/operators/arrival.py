"""Split an archived feed into consecutive batches to replay it in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_incremental_loads(
    feed: DataFrame, arrival_col: str, num_loads: int
) -> list[DataFrame]:
    """Split the feed into consecutive batches that together contain every row exactly once.

    ``arrival_col`` is a timestamp or an increasing id, whose range is divided evenly. Each batch is a
    simple range filter, so that predicate pushdown skips the files and row groups of the other batches.
    """
    if num_loads < 1:
        raise ValueError("a feed cannot be cut into fewer than one part")
    first, last = (
        bound or 0
        for bound in feed.agg(
            F.min(arrival_col).cast("bigint"), F.max(arrival_col).cast("bigint")
        ).first()
    )
    data_type = feed.schema[arrival_col].dataType
    arrival = F.col(arrival_col)
    boundaries = (
        F.lit(first + (last - first + 1) * index // num_loads).cast(data_type)
        for index in range(1, num_loads)
    )
    predicates = [
        F.lit(True),
        *(arrival >= boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [feed.where(start & ~end) for start, end in pairwise(predicates)]
