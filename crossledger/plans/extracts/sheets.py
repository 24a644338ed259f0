"""Load the manually maintained peer-group and region mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.operators.mappings import (
    ENTRY_KEYS,
    normalize_fill_map,
    normalize_region_map,
    validate_entries,
    get_invalid_entries,
)
from crossledger.plans.quarantine import run_with_quarantine
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize


def load_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the peer-group and region mappings into one keyed table with a validation state per entry.

    Valid entries are written to the ``lookup`` table; invalid entries are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    mappings_df = normalize_fill_map(inputs.fill_map).unionByName(
        normalize_region_map(inputs.regions.region_map)
    )
    count_aggs = F.count("*").alias("row_count"), F.count_distinct("label").alias(
        "label_count"
    )
    entries_df = materialize(
        validate_entries(mappings_df, inputs.regions.region_set, *count_aggs)
    )
    valid_df = entries_df.where(F.col("state") == "ok").select(*ENTRY_KEYS, "label")
    run_with_quarantine(
        output,
        lambda: output.save("lookup", valid_df),
        map_entries=get_invalid_entries(entries_df),
    )
    return entries_df.dropna(subset="economy").select(
        *ENTRY_KEYS, "label", "state", "row_count", "label_count"
    )
