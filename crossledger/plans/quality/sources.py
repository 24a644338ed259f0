"""Reconciliation checks across sources and across reporting frequencies of one source."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import PANEL_FLOWS, PRIMARY_INCOME_ITEM, SIDES
from crossledger.functions.codes import get_code_field, is_valid_series_code, recode
from crossledger.functions.numbers import MILLION, finite
from crossledger.operators.reshape import empty_df
from crossledger.operators.series import pivot_slots, explode_years, find_year_columns
from crossledger.plans.accounts.figures import select_bop_sides
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import QUARTER_HEADER

_QUARTER_SUMS_SCHEMA = (
    "series_code string, year int, quarter_count int, quarter_sum double,"
    " annual_value double, best_value double, ratio double"
)


def source_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare primary income between the balance of payments and the panel, by economy and side.

    Investment income is a difference of values from the two sources, so it is only reliable where
    these ratios are close to 1. Only observed values in years common to both sources are compared.
    """
    inputs = Inputs(spark, data_dir)
    common_years = sorted(set(inputs.panel.axis) & set(inputs.bop.axis))
    side_by_indicator = dict(zip(PANEL_FLOWS["primary_income"], SIDES))
    panel = inputs.panel.only(*side_by_indicator).at_years(
        common_years, lambda cell: cell.value
    )
    bop = select_bop_sides(inputs.bop, PRIMARY_INCOME_ITEM).at_years(
        common_years, lambda cell: cell.value * MILLION
    )
    series_df = bop.rows.select(
        "economy", "side", "cells", F.lit("bop").alias("slot")
    ).unionByName(
        panel.rows.select(
            "economy",
            recode("indicator", side_by_indicator).alias("side"),
            "cells",
            F.lit("panel").alias("slot"),
        )
    )
    source_cols = ["panel", "bop"]
    cells_df = explode_years(
        pivot_slots(series_df, ["economy", "side"], source_cols),
        source_cols,
        common_years,
    ).dropna("all", subset=source_cols)
    ratio = F.try_divide("bop", "panel")
    return cells_df.groupBy("economy", "side").agg(
        F.count_if(F.col("panel").isNotNull() & F.col("bop").isNotNull())
        .cast("int")
        .alias("years_both"),
        F.count_if(F.isnull("bop")).cast("int").alias("years_panel_only"),
        F.count_if(F.isnull("panel")).cast("int").alias("years_bop_only"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
    )


def quarters_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly balance-of-payments series by year and compare them with the annual series.

    A year is summed only if all four quarters are present. ``best_value`` is the annual value, falling
    back to the quarterly sum. Amounts remain in millions.
    """
    bop_df = Inputs(spark, data_dir).table("bop_series")
    annual_columns = find_year_columns(bop_df.columns)
    quarter_columns = defaultdict(list)
    for header_match in filter(None, map(QUARTER_HEADER.fullmatch, bop_df.columns)):
        quarter_columns[int(header_match[1])].append(header_match[0])
    if not quarter_columns:
        return empty_df(spark, _QUARTER_SUMS_SCHEMA)

    year_structs = []
    for year, column_names in quarter_columns.items():
        quarters = [finite(f"`{name}`") for name in column_names]
        quarter_count = sum(quarter.isNotNull().cast("int") for quarter in quarters)
        annual_value = (
            finite(f"`{annual_columns[year]}`")
            if year in annual_columns
            else F.lit(None).cast("double")
        )
        quarter_sum = F.when(quarter_count == 4, sum(quarters)).alias("sum")
        year_structs.append(
            F.struct(
                F.lit(year).alias("year"),
                quarter_count.alias("n"),
                quarter_sum,
                annual_value.alias("annual"),
            )
        )

    # A single aggregation pairs each quarterly series with its annual series and deduplicates both.
    frequency = get_code_field("series_code", "frequency")
    cells_df = bop_df.where(
        is_valid_series_code("series_code") & frequency.isin("A", "Q")
    ).select(
        F.substring_index("series_code", ".", 4).alias("stem"),
        frequency.alias("frequency"),
        F.inline(F.array(*year_structs)),
    )
    paired_df = cells_df.groupBy("stem", "year").agg(
        F.expr("max(n) FILTER (WHERE frequency = 'Q') AS quarter_count"),
        F.expr("max(sum) FILTER (WHERE frequency = 'Q') AS quarter_sum"),
        F.expr("max(annual) FILTER (WHERE frequency = 'A') AS annual_value"),
    )
    return paired_df.where(F.col("quarter_count").isNotNull()).selectExpr(
        "stem || '.Q' AS series_code",
        "year",
        "quarter_count",
        "quarter_sum",
        "annual_value",
        "coalesce(annual_value, quarter_sum) AS best_value",
        "try_divide(quarter_sum, annual_value) AS ratio",
    )
