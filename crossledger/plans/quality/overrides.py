"""Find values that need a manual override and audit the effect of existing overrides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, WEIGHTS
from crossledger.functions.cells import Cell
from crossledger.functions.numbers import finite
from crossledger.operators.imputation import impute_by_ratio
from crossledger.operators.skew import Lookup, prefilter
from crossledger.plans.accounts.build import WeightBuild
from crossledger.plans.accounts.figures import overridden
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import CELL_KEYS, SERIES_KEYS


def overrides_needed(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Find the economy-years that have a peer group but are missing population or GDP after overrides.

    ``effect`` describes how a build handles the gap: the economy is ``dropped``, its GDP is ``estimated``,
    or it has ``no_weight``. ``last_override_year`` is the most recent prior year with an override.
    """
    inputs = Inputs(spark, data_dir)
    valid_overrides_df = inputs.overrides.where(
        F.col("indicator").isin(*WEIGHTS.values())
        & F.col("year").isin(*inputs.panel.axis)
        & finite("value").isNotNull()
    )
    override_years_df = valid_overrides_df.groupBy("economy").agg(
        F.collect_set("year").alias("entered_years")
    )
    weights_df = overridden(
        WeightBuild(inputs, years).sources.dropna(subset="fill_group")
    )
    flagged_df = weights_df.withColumns(
        {f"lacks_{name}": F.isnull(name) for name in WEIGHTS}
    )
    imputed_df = impute_by_ratio(
        flagged_df, ["gdp"], "population", ["fill_group", "year"]
    )
    missing_df = imputed_df.where("lacks_population OR lacks_gdp")
    effect = F.when(F.col("lacks_population"), "dropped").when(
        F.col("gdp_imputed"), "estimated"
    )
    return missing_df.join(override_years_df, "economy", "left").select(
        "economy",
        "year",
        "lacks_population",
        "lacks_gdp",
        effect.otherwise("no_weight").alias("effect"),
        F.array_max(
            F.filter(
                "entered_years", lambda override_year: override_year < F.col("year")
            )
        ).alias("last_override_year"),
    )


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each manual override and its ratio to the gap-filled source value."""
    inputs = Inputs(spark, data_dir)
    panel = inputs.panel
    overrides_df = inputs.overrides.withColumn("value", finite("value"))
    latest_ids_df = overrides_df.groupBy(*CELL_KEYS).agg(
        F.max(F.when(F.col("value").isNotNull(), F.col("entry_id"))).alias(
            "deciding_id"
        )
    )
    affected_series = (
        panel.with_rows(prefilter(panel.rows, overrides_df.select(*SERIES_KEYS)))
        .distinct()
        .with_pattern()
    )
    joined_df = latest_ids_df.join(affected_series.rows, list(SERIES_KEYS), "left")
    source_value = Cell(panel.position_of(F.col("year"))).filled
    source_lookup = Lookup(
        joined_df.select(*CELL_KEYS, "deciding_id", source_value.alias("source_value")),
        CELL_KEYS,
    )

    outcome = (
        F.when(~F.col("indicator").isin(*WEIGHTS.values()), "other_indicator")
        .when(~F.col("year").isin(*panel.axis), "off_axis")
        .when(F.isnull("value"), "no_value")
        .when(F.col("entry_id") < F.col("deciding_id"), "superseded")
        .when(F.isnull("source_value"), "inserts")
        .otherwise("replaces")
    )
    ratio = F.try_divide("value", "source_value")
    return source_lookup.join(overrides_df).select(
        "entry_id",
        "indicator",
        "economy",
        "year",
        outcome.alias("outcome"),
        "source_value",
        ratio.alias("ratio"),
    )
