"""Resolve manually maintained mapping sheets, which may contain duplicate, blank or conflicting entries.

An economy resolves to a label only if it has exactly one distinct non-null label. Strings are compared
without normalization. Region lists have no broadcast hint: Spark broadcasts them when their measured size allows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHEET_KEYS = ("kind", "version")
ENTRY_KEYS = (*SHEET_KEYS, "economy")


def unique_label_or_null(label_col: str) -> Column:
    """Aggregate a column to its only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(label_col) == F.max(label_col), F.min(label_col)).alias(
        label_col
    )


def get_unambiguous_labels(
    sheet_df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Return the keys that have exactly one distinct non-null label, along with that label."""
    return (
        sheet_df.dropna(subset=[*keys, label_col])
        .groupBy(*keys)
        .agg(unique_label_or_null(label_col))
        .dropna(subset=label_col)
    )


def peer_groups(fill_map: DataFrame) -> DataFrame:
    """Return the ``fill_group`` of each economy that has an unambiguous one."""
    return get_unambiguous_labels(fill_map, ["economy"], "fill_group")


def get_assigned_regions(region_map: DataFrame) -> DataFrame:
    """Return the ``region`` per economy and version, including regions missing from the version's region list."""
    return get_unambiguous_labels(region_map, ["economy", "version"], "region")


def region_members(region_map: DataFrame, region_set: DataFrame) -> DataFrame:
    """Return the assignments whose region is in the region list for their version."""
    return get_assigned_regions(region_map).join(
        region_set, ["version", "region"], "left_semi"
    )


def normalize_fill_map(fill_map: DataFrame) -> DataFrame:
    """Convert the peer-group sheet to the common sheet schema: kind, version, economy and label."""
    return fill_map.selectExpr(
        "'fill' AS kind", "'all' AS version", "economy", "fill_group AS label"
    )


def normalize_region_map(region_map: DataFrame) -> DataFrame:
    """Convert the region sheets to the common sheet schema."""
    return region_map.selectExpr(
        "'region' AS kind", "version", "economy", "region AS label"
    )


def flag_listed_regions(
    entries_df: DataFrame, region_set: DataFrame, region_col: str = "region"
) -> DataFrame:
    """Add a ``listed`` flag indicating whether ``region_col`` is in the region list for the entry's version."""
    listed_df = region_set.select(
        "version", F.col("region").alias(region_col), F.lit(True).alias("listed")
    ).distinct()
    return entries_df.join(listed_df, ["version", region_col], "left").fillna(
        False, subset=["listed"]
    )


def validate_entries(
    sheets_df: DataFrame, region_set: DataFrame | None, *agg_exprs: Column
) -> DataFrame:
    """Return one row per sheet and economy with its ``label``, validation ``state`` and any ``agg_exprs``.

    The state is ``no_economy``, ``blank`` (no label), ``conflict`` (multiple labels, two of which are in
    ``first_label`` and ``last_label``), ``unlisted`` (region not in ``region_set``) or ``ok``.
    """
    entries_df = sheets_df.groupBy("economy", *SHEET_KEYS).agg(
        unique_label_or_null("label"),
        F.min("label").alias("first_label"),
        F.max("label").alias("last_label"),
        *agg_exprs
    )
    state = (
        F.when(F.isnull("economy"), "no_economy")
        .when(F.isnull("first_label"), "blank")
        .when(F.isnull("label"), "conflict")
    )
    if region_set is not None:
        entries_df = flag_listed_regions(entries_df, region_set, "label")
        state = state.when((F.col("kind") == "region") & ~F.col("listed"), "unlisted")
    return entries_df.withColumn("state", state.otherwise("ok")).drop("listed")


def get_invalid_entries(validated_df: DataFrame) -> DataFrame:
    """Return the entries that failed validation, each with its ``reason``."""
    return validated_df.where(F.col("state") != "ok").withColumnRenamed(
        "state", "reason"
    )
