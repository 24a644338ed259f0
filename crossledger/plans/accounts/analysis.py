"""Analytical views of the regional accounts: net values, ratios, real values and provenance.

Window functions in this module run over regional aggregates, whose row count is bounded by the
region lists. The one exception is explained inline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossledger.catalog import (
    ACCOUNTS,
    BENCHMARK_YEARS,
    CONSTANT_PRICE_GDP,
    FLOWS,
    LATEST_VERSION,
    LATEST_YEAR,
    SIDES,
)
from crossledger.functions.numbers import (
    floor_at_zero,
    to_millions,
    coalesce_zero,
    positive,
    total,
)
from crossledger.operators.balancing import compute_balancing_factors
from crossledger.operators.regions import REGION_KEYS, explode_regions, sum_by_region
from crossledger.operators.reshape import unpivot_sides, cross_join_values
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.figures import unpivot_flows
from crossledger.plans.accounts.measures import (
    ACCOUNT_COLUMNS,
    compute_accounts,
    to_measure_terms,
    when_flow,
)
from crossledger.sources.inputs import Inputs


def net_flows(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Compute each region's investment income as primary income minus compensation of employees.

    ``economies_negative`` counts the member economies whose compensation exceeds their primary income.
    """
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(inputs, years, inputs.regions)
    flows = list(ACCOUNTS["investment"])
    members = unpivot_sides(
        explode_regions(build.side_by_side(flows)),
        **{flow: flow + "_{side}" for flow in flows},
    )
    per_region = members.groupBy(*REGION_KEYS, "year", "side").agg(
        *(to_millions(total(flow)).alias(flow) for flow in flows),
        F.count_if(F.col("compensation") > F.col("primary_income")).alias(
            "economies_negative"
        ),
    )
    dense_df = inputs.regions.complete(
        per_region, [*flows, "economies_negative"], year=build.years, side=SIDES
    )
    investment = (F.col("primary_income") - F.col("compensation")).alias("investment")
    return dense_df.select(
        "version",
        "year",
        "side",
        "ordinal",
        "region",
        *flows,
        investment,
        "economies_negative",
    )


def rebalanced_accounts(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Rebalance the accounts over the listed regions so that published payments and receipts match.

    Flooring and unmapped economies reintroduce an imbalance after the first balancing pass. A flow is
    rescaled if both its totals are positive, and a measure is ``closed`` if all its flows were rescaled.
    """
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(inputs, years, inputs.regions)
    sums = sum_by_region(build.placed, SIDES, ["flow", "year"])
    dense_df = inputs.regions.complete(sums, SIDES, flow=FLOWS, year=build.years)

    paid_total, rec_total = (
        F.sum(side).over(Window.partitionBy("version", "year", "flow"))
        for side in SIDES
    )
    can_rescale = (paid_total > 0) & (rec_total > 0)
    factors = compute_balancing_factors(paid_total, rec_total)
    rescaled = {
        side: F.col(side) * F.when(can_rescale, factors[side]).otherwise(1)
        for side in SIDES
    }
    terms = to_measure_terms(
        unpivot_sides(
            dense_df.withColumns({"closed": can_rescale, **rescaled}), amount="{side}"
        )
    )
    return terms.groupBy(*ACCOUNT_COLUMNS[:-1]).agg(
        F.sum("amount").alias("value"), F.every("closed").alias("closed")
    )


def net_positions(
    spark: SparkSession,
    data_dir: str,
    version: str = LATEST_VERSION,
    years: Sequence[int] = BENCHMARK_YEARS,
) -> DataFrame:
    """Compute each region's net receipts by account and in total, also as a share of GDP and per capita."""
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(inputs, years, inputs.classification(version))
    surplus = {
        flow: total(when_flow(flow, "rec")) - total(when_flow(flow, "paid"))
        for flow in FLOWS
    }
    nets = {
        account: sum(surplus[flow] * sign for flow, sign in flows.items())
        for account, flows in ACCOUNTS.items()
    }
    nets["total"] = sum(nets.values())
    # Each economy has one row per flow, so sum the weights over a single flow to avoid double counting.
    weights = (
        F.sum(when_flow(FLOWS[0], name)).alias(name) for name in ("gdp", "population")
    )
    sums = build.placed.groupBy(*REGION_KEYS, "year").agg(
        *weights, *(net.alias(account) for account, net in nets.items())
    )
    positions = sums.unpivot(
        [*REGION_KEYS, "year", "gdp", "population"], list(nets), "account", "dollars"
    )
    return build.regions.complete(
        positions, ["dollars"], year=build.years, account=list(nets)
    ).select(
        "year",
        "ordinal",
        "region",
        "account",
        to_millions("dollars").alias("net"),
        F.try_divide("dollars", "gdp").alias("share_of_gdp"),
        F.try_divide("dollars", "population").alias("per_head"),
    )


def constant_price_accounts(
    spark: SparkSession,
    data_dir: str,
    version: str = LATEST_VERSION,
    years: Sequence[int] = BENCHMARK_YEARS,
) -> DataFrame:
    """Deflate the accounts by each region's GDP deflator and compute their annual real growth.

    The deflator uses only panel data, since manual GDP overrides have no constant-price counterpart.
    ``yearly_factor`` is the compound annual growth factor since the previous requested year; 1 means no growth.
    """
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(
        inputs,
        years,
        inputs.classification(version),
        columns={"constant_gdp": CONSTANT_PRICE_GDP},
    )
    gdp_df = explode_regions(build.sources.where("gdp > 0 AND constant_gdp > 0"))
    deflators = gdp_df.groupBy(*REGION_KEYS, "year").agg(
        (F.sum("gdp") / F.sum("constant_gdp")).alias("deflator")
    )
    accounts = compute_accounts(build).join(deflators, [*REGION_KEYS, "year"], "left")
    deflated_df = accounts.withColumn("real_value", F.try_divide("value", "deflator"))

    year_window = Window.partitionBy("measure", "ordinal").orderBy("year")
    growth = positive("real_value") / positive(F.lag("real_value").over(year_window))
    yearly_factor = F.pow(growth, 1 / (F.col("year") - F.lag("year").over(year_window)))
    return deflated_df.select(
        "year",
        "measure",
        "ordinal",
        "region",
        "deflator",
        "real_value",
        yearly_factor.alias("yearly_factor"),
    )


def top_contributors(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    top: int = 5,
) -> DataFrame:
    """Return the economies that contribute most to each regional amount, flagging imputed values."""
    inputs = Inputs(spark, data_dir)
    members = FlowBuild(inputs, [year], inputs.classification(version)).placed
    group_keys = ["region", "flow", "side"]
    amounts = unpivot_sides(members, amount="{side}", imputed="{side}_imputed").where(
        F.col("amount") > 0
    )
    totals = amounts.groupBy(*group_keys).agg(F.sum("amount").alias("whole"))
    # This window runs over economy-level rows. Spark also applies the row_number limit before the
    # shuffle, so each task shuffles only its local top N, regardless of region size.
    row_num = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("amount"), "economy")
    )
    top_df = amounts.withColumn("place", row_num).where(F.col("place") <= top)
    return top_df.join(totals, group_keys).select(
        *group_keys,
        "place",
        "economy",
        to_millions("amount").alias("amount"),
        (F.col("amount") / F.col("whole")).alias("share"),
        "imputed",
    )


def provenance_by_region(
    spark: SparkSession,
    data_dir: str,
    version: str = LATEST_VERSION,
    years: Sequence[int] = BENCHMARK_YEARS,
) -> DataFrame:
    """Break down each regional amount by origin: observed, interpolated, carried over or estimated."""
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(
        inputs, years, inputs.classification(version), note=lambda cell: cell.origin
    )
    amounts = unpivot_sides(
        build.placed, amount="{side}", imputed="{side}_imputed", origin="{side}_note"
    )

    group_keys = ["region", "flow", "side", "year"]
    origin = F.when(F.col("imputed"), "estimated").otherwise(F.col("origin"))
    by_origin = (
        amounts.where(F.col("amount").isNotNull())
        .groupBy(*group_keys, origin.alias("origin"))
        .agg(
            F.count("*").alias("economies"),
            to_millions(F.sum("amount")).alias("amount"),
        )
    )
    return by_origin.withColumn(
        "share",
        F.try_divide("amount", F.sum("amount").over(Window.partitionBy(*group_keys))),
    )


def conservation_ledger(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Report each world total, in millions, at every stage from the sources to the published accounts.

    Differences between adjacent columns show how much filtering, imputation, balancing,
    flooring and region mapping each add or remove.
    """
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(inputs, years, inputs.regions)
    group_keys = ["flow", "year", "side"]
    source_amounts = unpivot_sides(unpivot_flows(build.sources), amount="{side}")
    source_totals = source_amounts.groupBy(*group_keys).agg(
        F.sum("amount").alias("source_total")
    )

    unscaled = build.estimated.withColumns(
        {f"{side}_filled": F.col(side) for side in SIDES}
    )
    balanced = build.imbalance.balance(unscaled)
    stage_amounts = unpivot_sides(
        balanced, amount="{side}", filled="{side}_filled", imputed="{side}_imputed"
    )
    stage_totals = stage_amounts.groupBy(*group_keys).agg(
        F.sum(F.when(~F.col("imputed"), F.col("filled"))).alias("kept_total"),
        F.sum("filled").alias("filled_total"),
        F.sum("amount").alias("balanced_total"),
        F.sum(floor_at_zero("amount")).alias("floored_total"),
    )

    published = unpivot_sides(build.placed, amount="{side}")
    published_totals = published.groupBy("version", *group_keys).agg(
        F.sum("amount").alias("published_total")
    )

    versions = inputs.regions.region_set.select("version").distinct()
    ledger = (
        cross_join_values(versions, flow=FLOWS, year=build.years, side=SIDES)
        .join(source_totals, group_keys, "left")
        .join(stage_totals, group_keys, "left")
        .join(published_totals, ["version", *group_keys], "left")
    )
    total_cols = (
        to_millions(coalesce_zero(name)).alias(name)
        for name in ledger.columns
        if name.endswith("_total")
    )
    return ledger.select("version", *group_keys, *total_cols)
