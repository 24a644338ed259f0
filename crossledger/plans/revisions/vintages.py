"""Point-in-time accounts and attribution of the changes between vintages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import (
    ACCOUNT_INDICATORS,
    UPCOMING_YEAR,
    LATEST_VERSION,
    LATEST_YEAR,
    MEASURES,
)
from crossledger.functions.numbers import to_millions, total
from crossledger.operators.balancing import floor_amounts
from crossledger.operators.regions import REGION_KEYS, explode_regions
from crossledger.operators.reshape import unpivot_sides, cross_join_values
from crossledger.operators.revisions import build_vintages
from crossledger.operators.series import SeriesTable
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.measures import compute_accounts, to_measure_terms
from crossledger.sources.inputs import Inputs

VINTAGE_DATES = (date(2025, 10, 1), date(2026, 4, 1), date(2026, 10, 1))


def accounts_as_of(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    dates: Sequence[date] = VINTAGE_DATES,
    new_year: int = UPCOMING_YEAR,
) -> DataFrame:
    """Build the accounts as of each date, using only the revisions received before that date.

    The cutoff is midnight UTC at the start of the date. All vintages are built in the same jobs,
    from a single scan of the revision feed.
    """
    build = _make_vintage_build(
        Inputs(spark, data_dir), year, version, sorted(set(dates)), new_year
    )
    return compute_accounts(build).drop("version", "year")


def revision_effects(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    since: date = VINTAGE_DATES[0],
    until: date = VINTAGE_DATES[-1],
    new_year: int = UPCOMING_YEAR,
) -> DataFrame:
    """Decompose the change in each regional measure between two dates into three effects.

    The effects, in millions, sum to ``new_value - old_value``. ``reported_effect`` is the change in the
    values reported by the region's economies and ``estimate_effect`` is the change in their imputed
    values, both under the old balancing factors. ``balancing_effect`` is due to the new factors.
    """
    if since >= until:
        raise ValueError(f"the earlier date {since} must come before {until}")
    build = _make_vintage_build(
        Inputs(spark, data_dir), year, version, [since, until], new_year
    )
    # Balancing factors are looked up by ``as_of``, so replicate the new amounts under both dates.
    is_new = F.col("is_new")
    has_new_factors = F.col("as_of") == until
    flagged_df = build.estimated.withColumn("is_new", F.col("as_of") == until)
    scenarios_df = cross_join_values(flagged_df, as_of=[since, until]).where(
        is_new | ~has_new_factors
    )
    regional_df = explode_regions(floor_amounts(build.imbalance.balance(scenarios_df)))
    terms_df = to_measure_terms(
        unpivot_sides(regional_df, amount="{side}", imputed="{side}_imputed")
    )

    def sum_millions_if(condition: Column) -> Column:
        return to_millions(total(F.when(condition, F.col("amount"))))

    is_counterfactual = is_new & ~has_new_factors
    is_imputed = F.col("imputed")
    agg_exprs = {
        "old_value": sum_millions_if(~is_new),
        "reported_effect": sum_millions_if(is_counterfactual & ~is_imputed)
        - sum_millions_if(~is_new & ~is_imputed),
        "estimate_effect": sum_millions_if(is_counterfactual & is_imputed)
        - sum_millions_if(~is_new & is_imputed),
        "balancing_effect": sum_millions_if(has_new_factors)
        - sum_millions_if(is_counterfactual),
        "new_value": sum_millions_if(has_new_factors),
    }
    effects_df = terms_df.groupBy(*REGION_KEYS, "measure").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    all_regions_df = build.regions.complete(
        effects_df, list(agg_exprs), measure=list(MEASURES)
    )
    return all_regions_df.select("measure", "ordinal", "region", *agg_exprs)


def load_account_series(inputs: Inputs, new_year: int) -> tuple[SeriesTable, DataFrame]:
    """Return the account indicator series, extended to include ``new_year``, and their revisions."""
    panel = inputs.distinct_panel.only(*ACCOUNT_INDICATORS).with_year(new_year)
    return panel, inputs.revisions.where(F.col("indicator").isin(*ACCOUNT_INDICATORS))


def _make_vintage_build(
    inputs: Inputs, year: int, version: str, dates: Sequence[date], new_year: int
) -> FlowBuild:
    vintage_inputs = inputs.replacing(
        panel=build_vintages(*load_account_series(inputs, new_year), dates)
    )
    return FlowBuild(
        vintage_inputs,
        [year],
        inputs.classification(version),
        editions={"as_of": dates},
    )
