"""Validate the keys, codes and mapping entries that a build depends on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import GDP, LATEST_YEAR
from crossledger.functions.codes import is_valid_series_code, normalize_code
from crossledger.operators.interpolation import interpolate
from crossledger.operators.mappings import (
    ENTRY_KEYS,
    SHEET_KEYS,
    normalize_fill_map,
    normalize_region_map,
    validate_entries,
)
from crossledger.operators.regions import REGION_KEYS
from crossledger.operators.reshape import (
    cross_join_values,
    single_row_df,
    union_by_name,
)
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import CELL_KEYS, SERIES_KEYS
from crossledger.storage.output import Output


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the violations of each validation rule for input keys and codes.

    A missing column or type mismatch raises an error. Violating records are written to
    ``reports/offenders`` with the rule they failed.
    """
    inputs = Inputs(spark, data_dir)
    inputs.check_schemas()
    violations_by_rule = _find_violations(inputs)
    violations_df = union_by_name(
        df.withColumn("rule", F.lit(rule)) for rule, df in violations_by_rule.items()
    )
    report_df = Output(spark, output_dir).report(
        "offenders", violations_df.hint("rebalance")
    )
    zero_counts_df = cross_join_values(
        single_row_df(spark), rule=list(violations_by_rule)
    ).select("rule", F.lit(0).alias("offenders"))
    counts_df = report_df.select("rule", "offenders").unionByName(zero_counts_df)
    return counts_df.groupBy("rule").agg(F.sum("offenders").alias("offenders"))


def mapping_audit(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Find economies that have data but would be silently dropped by a mapping, with their GDP in ``year``.

    For an economy missing from a mapping, ``near_match`` is a code in that mapping that differs
    only in case or leading and trailing spaces.
    """
    inputs = Inputs(spark, data_dir)
    mappings_df = (
        normalize_fill_map(inputs.fill_map)
        .unionByName(normalize_region_map(inputs.regions.region_map))
        .dropna(subset="economy")
    )
    entries_df = validate_entries(mappings_df, inputs.regions.region_set).select(
        *ENTRY_KEYS, "state"
    )
    spellings_df = mappings_df.groupBy(
        normalize_code("economy").alias("loose"), *SHEET_KEYS
    ).agg(F.min("economy").alias("spelling"))

    gdp_df = interpolate(inputs.panel.only(GDP), [year]).select("economy", "value")
    economy_rows_df = inputs.panel.rows.select("economy").unionByName(
        gdp_df, allowMissingColumns=True
    )
    economies_df = economy_rows_df.groupBy("economy").agg(F.max("value").alias("gdp"))
    required_sheets = [
        ("fill", "all"),
        *(("region", version) for version in inputs.versions),
    ]
    sheet_structs = (
        F.struct(*(F.lit(value).alias(key) for value, key in zip(sheet, SHEET_KEYS)))
        for sheet in required_sheets
    )
    expected_df = economies_df.select("*", F.inline(F.array(*sheet_structs)))

    unmapped_df = expected_df.join(entries_df, list(ENTRY_KEYS), "left").where(
        ~F.col("state").eqNullSafe("ok")
    )
    near_matches_df = unmapped_df.withColumn("loose", normalize_code("economy")).join(
        spellings_df, ["loose", *SHEET_KEYS], "left"
    )
    return near_matches_df.select(
        *ENTRY_KEYS,
        F.coalesce("state", F.lit("absent")).alias("problem"),
        F.when(F.isnull("state"), F.col("spelling")).alias("near_match"),
        "gdp",
    )


def _find_violations(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the violating records for each rule, with a violation count per record."""
    fill_map = inputs.fill_map
    region_map = inputs.regions.region_map
    region_set = inputs.regions.region_set
    codes_df = inputs.bop.rows.select("series_code")
    mapped_regions_df = region_map.select(*REGION_KEYS).dropna().distinct()
    versions_df = (
        region_map.select("version")
        .distinct()
        .unionByName(region_set.select("version").distinct())
    )
    return {
        "panel_repeats": _find_duplicate_keys(inputs.panel.rows.select(*SERIES_KEYS)),
        "bop_repeats": _find_duplicate_keys(codes_df),
        "override_repeats": _find_duplicate_keys(inputs.overrides.select(*CELL_KEYS)),
        "set_repeats": _find_duplicate_keys(region_set.select(*REGION_KEYS)),
        "bop_bad_code": _to_violation_records(
            codes_df.where(~is_valid_series_code("series_code")).distinct()
        ),
        "fill_null": _to_violation_records(
            fill_map.where("economy IS NULL OR fill_group IS NULL")
        ),
        "region_null": _to_violation_records(
            region_map.where("economy IS NULL OR region IS NULL")
        ),
        "fill_conflict": _find_label_conflicts(fill_map, "fill_group"),
        "region_conflict": _find_label_conflicts(region_map, "region"),
        "region_unlisted": _to_violation_records(
            mapped_regions_df.join(region_set, list(REGION_KEYS), "left_anti")
        ),
        "version_unpaired": _to_violation_records(
            versions_df.groupBy("version").count().where("count = 1").drop("count")
        ),
    }


def _to_json_record(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("record")


def _to_violation_records(df: DataFrame) -> DataFrame:
    return df.select(
        _to_json_record(*df.columns), F.lit(1).cast("bigint").alias("offenders")
    )


def _find_duplicate_keys(keys_df: DataFrame) -> DataFrame:
    """Return one record per duplicate key, counting each row after the first as a violation."""
    duplicates_df = keys_df.groupBy(*keys_df.columns).count().where("count > 1")
    return duplicates_df.select(
        _to_json_record(*keys_df.columns), (F.col("count") - 1).alias("offenders")
    )


def _find_label_conflicts(mapping_df: DataFrame, label_col: str) -> DataFrame:
    """Return the entries with conflicting labels, along with their minimum and maximum label."""
    key_cols = [name for name in mapping_df.columns if name != label_col]
    label_bounds_df = (
        mapping_df.dropna()
        .groupBy(*key_cols)
        .agg(F.min(label_col).alias("first"), F.max(label_col).alias("last"))
    )
    return _to_violation_records(label_bounds_df.where(F.col("first") != F.col("last")))
