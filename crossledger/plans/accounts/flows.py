"""Economy-level payments and receipts in dollars, at each stage from reported to reconciled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, FLOWS, SIDES, WEIGHTS
from crossledger.functions.numbers import total
from crossledger.operators.balancing import Imbalance, floor_amounts
from crossledger.operators.imputation import RatioFill, is_donor
from crossledger.operators.mappings import peer_groups
from crossledger.operators.series import explode_years
from crossledger.plans.accounts.build import FlowBuild, WeightBuild
from crossledger.plans.accounts.figures import (
    FLOW_SLOTS,
    build_flow_series,
    unpivot_flows,
)
from crossledger.plans.accounts.measures import measure_column_name, row_measure_columns
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize

FLOW_KEYS = ("flow", "economy", "year")


def flow_pairs(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Return the gap-filled paid and received amounts of the four flows, dropping rows where both are null."""
    years = sorted(set(years))
    return _build_flow_pairs(build_flow_series(Inputs(spark, data_dir), years), years)


def ratio_impute_pair(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Impute missing payments and receipts from GDP and the ratios of peers that have both sides."""
    imputed_df = FlowBuild(Inputs(spark, data_dir), years).estimated
    return imputed_df.select(
        *FLOW_KEYS, "fill_group", "gdp", *SIDES, "paid_imputed", "rec_imputed"
    )


def balance_flows(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Scale reported amounts to the mean of their world totals, without peer imputation or flooring.

    Only economies with a peer group are included, which keeps aggregate codes out of the totals.
    """
    inputs = Inputs(spark, data_dir)
    years = sorted(set(years))
    series_df = build_flow_series(inputs, years).join(
        peer_groups(inputs.fill_map), "economy", "left_semi"
    )
    pairs_df = _build_flow_pairs(materialize(series_df), years)
    return Imbalance(pairs_df, flow=FLOWS, year=years).balance(pairs_df).drop("scale")


def reconcile_flows(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    pair: Sequence[str] | None = None,
    weight: str = "gdp",
    peer_map: str | None = None,
) -> DataFrame:
    """Impute missing payments and receipts, balance their world totals and floor negative amounts at 0.

    ``scale`` is the ratio of world payments to world receipts before balancing, and is informational only.
    ``pair`` may name a paid and a received panel indicator to use instead of the four flows. These are returned
    as the flow ``chosen`` and imputed from ``weight`` (``gdp`` or ``population``). ``peer_map`` is the path to
    an alternative peer-group mapping.
    """
    inputs = Inputs(spark, data_dir, peer_map)
    if pair is None and weight == "gdp":
        return FlowBuild(inputs, years).reconciled.select(*FLOW_KEYS, *SIDES, "scale")
    if len(pair or ()) != len(SIDES) or weight not in WEIGHTS:
        raise ValueError(
            f"name a pair of a paid and a received indicator, and one of the weights {list(WEIGHTS)}"
        )
    build = WeightBuild(inputs, years, columns=dict(zip(SIDES, pair)))
    imputer = RatioFill(
        build.weights.dropna(subset=weight), {SIDES: weight}, ["fill_group", "year"]
    )
    reconciled_df = floor_amounts(
        Imbalance(imputer.group_totals, year=build.years).balance(imputer.filled)
    )
    return reconciled_df.withColumn("flow", F.lit("chosen")).select(
        *FLOW_KEYS, *SIDES, "scale"
    )


def balance_report(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Report the scaling needed to make world payments equal world receipts, per flow and year."""
    return FlowBuild(Inputs(spark, data_dir), years).imbalance.report


def peer_ratios(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Return the flow-to-GDP ratios used for imputation, with each peer group's member and donor counts.

    ``gdp_coverage`` is the donors' share of the group's GDP, and ``top_donor_share`` is the largest
    donor's share of the donors' GDP.
    """
    build = FlowBuild(Inputs(spark, data_dir), years)
    donor_cols = {
        name: F.when(is_donor(SIDES), F.col(name)) for name in ("gdp", *SIDES)
    }
    donor_gdp = total(donor_cols["gdp"])
    return build.reported.groupBy("flow", "year", "fill_group").agg(
        F.count("*").alias("members"),
        F.count(donor_cols["gdp"]).alias("donors"),
        *(
            F.try_divide(total(donor_cols[side]), donor_gdp).alias(f"{side}_ratio")
            for side in SIDES
        ),
        F.try_divide(donor_gdp, total("gdp")).alias("gdp_coverage"),
        F.try_divide(F.max(donor_cols["gdp"]), donor_gdp).alias("top_donor_share"),
    )


def economy_accounts(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each economy's six measures, in millions and partitioned by year, so users can build custom regions.

    Null amounts are treated as 0, as in the regional totals. ``complete`` is true if no amount was null.
    """
    accounts_df = (
        FlowBuild(Inputs(spark, data_dir), years)
        .side_by_side()
        .select(
            "economy",
            "year",
            *(
                expr.alias(measure_column_name(measure))
                for measure, expr in row_measure_columns().items()
            ),
            is_donor(FLOW_SLOTS).alias("complete"),
        )
    )
    return Output(spark, output_dir).save("economy_accounts", accounts_df, ["year"])


def _build_flow_pairs(series_df: DataFrame, years: Sequence[int]) -> DataFrame:
    pairs_df = unpivot_flows(explode_years(series_df, FLOW_SLOTS, years))
    return pairs_df.where(F.coalesce(*SIDES).isNotNull()).select(*FLOW_KEYS, *SIDES)
