"""Stored sums, updated incrementally from each load's added and removed rows without rereading the other terms."""

from pyspark.sql import DataFrame

from crossledger.operators.exact_sums import (
    LIMB_COLUMNS,
    PARTS_SCHEMA,
    sum_parts,
    compute_net_change,
)
from crossledger.sources.schemas import to_ddl
from crossledger.storage.loads import LoadStore, Table, hash_partitioning
from crossledger.storage.workspace import materialize


def define_sums_table(name: str, **keys: str) -> Table:
    """Define a table of exact-sum parts per key. ``keys`` maps the non-nullable key columns to their types."""
    return Table(
        name,
        f"{to_ddl(keys)}, {PARTS_SCHEMA}",
        (*keys, "magnitude"),
        partition=hash_partitioning(*keys),
    )


def compute_sum_updates(
    store: LoadStore, table: Table, added_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Return the sums table upserts that add each ``value`` in ``added_df`` and subtract each in ``removed_df``."""
    keys = table.keys[:-1]
    delta_df = materialize(
        compute_net_change(keys, added_df, removed_df).where(
            " OR ".join(f"{col_name} <> 0" for col_name in (*LIMB_COLUMNS, "terms"))
        )
    )
    changed_keys_df = delta_df.select(*table.keys)
    return sum_parts(
        [
            delta_df,
            store.read_matching(table, changed_keys_df).join(
                changed_keys_df, changed_keys_df.columns, "left_semi"
            ),
        ],
        keys,
    )
