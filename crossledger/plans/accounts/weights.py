"""Population and GDP weights, and ratio imputation of other indicators from them.

Each job covers all years in the panel unless ``years`` is given.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import GDP, WEIGHTS
from crossledger.operators.imputation import RatioFill
from crossledger.operators.reshape import empty_df, union_by_name
from crossledger.plans.accounts.build import IndicatorBuild, WeightBuild
from crossledger.plans.accounts.figures import weights_by_year
from crossledger.plans.quarantine import run_with_quarantine, find_invalid_map_entries
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output

# Indicators are imputed in wide format, one column each. Large catalogues are processed in batches
# to limit row width and query plan size.
INDICATORS_PER_PASS = 20


def apply_overrides(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Return gap-filled population and GDP with manual overrides applied.

    The latest finite override for each cell is upserted. Overrides are applied after gap filling,
    so they never affect other years.
    """
    inputs = Inputs(spark, data_dir)
    indicator_structs = [
        F.struct(
            F.lit(code).alias("indicator"),
            F.col(name).alias("value"),
            F.col(f"entered_{name}").isNotNull().alias("overridden"),
        )
        for name, code in WEIGHTS.items()
    ]
    long_df = weights_by_year(inputs, years or inputs.panel.axis).select(
        "economy", "year", F.inline(F.array(*indicator_structs))
    )
    return long_df.where(F.col("value").isNotNull()).select(
        "indicator", "economy", "year", "value", "overridden"
    )


def fill_gdp(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    output_dir: str | None = None,
    peer_map: str | None = None,
) -> DataFrame:
    """Return each economy's GDP weight, imputing missing values from its population and peer GDP per capita.

    Economies without a population or a unique peer group are excluded. Invalid entries in the
    peer-group mapping are quarantined. ``peer_map`` is the path to an alternative mapping.
    """
    inputs = Inputs(spark, data_dir, peer_map)
    inputs.check_schemas(["indicator_panel", "manual_overrides", "fill_map"])
    build = WeightBuild(inputs, years or inputs.panel.axis)
    weights_df = run_with_quarantine(
        Output(spark, output_dir),
        lambda: build.weights,
        map_entries=find_invalid_map_entries(inputs.fill_map),
    )
    return weights_df.selectExpr(
        "economy", "year", "fill_group", "population", "gdp", "gdp_imputed AS imputed"
    )


def ratio_impute(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    indicators: Sequence[str] | None = None,
    weight: str | None = None,
    peer_map: str | None = None,
) -> DataFrame:
    """Impute missing values of each catalogued indicator from its peer group's ratio to a weight.

    The catalogue sets each indicator's weight (``population`` or ``gdp``) unless ``weight`` overrides it. Every
    economy with that weight gets a row, even if it lacks the series. ``indicators`` overrides the catalogue's
    indicator list, and ``peer_map`` is the path to an alternative peer-group mapping.
    """
    inputs = Inputs(spark, data_dir, peer_map)
    default_weights = {
        code: fill_by
        for code, _, fill_by in inputs.catalog
        if fill_by in WEIGHTS and code != GDP
    }
    weight_by_code = {
        code: weight or default_weights.get(code)
        for code in indicators or default_weights
    }
    if unweighted_codes := [
        code for code in weight_by_code if weight_by_code[code] not in WEIGHTS
    ]:
        raise ValueError(
            f"name one of the weights {list(WEIGHTS)} for {unweighted_codes}"
        )
    if not weight_by_code:
        return empty_df(
            spark,
            "indicator string, economy string, year int, value double, imputed boolean",
        )
    build = IndicatorBuild(inputs, years or inputs.panel.axis, list(weight_by_code))
    return union_by_name(
        _impute_indicators(build, dict(batch))
        for batch in batched(weight_by_code.items(), INDICATORS_PER_PASS)
    )


def _impute_indicators(
    build: IndicatorBuild, weight_by_code: Mapping[str, str]
) -> DataFrame:
    code_by_column = {
        f"series_{index}": code for index, code in enumerate(weight_by_code)
    }
    indicator_structs = [
        F.struct(
            F.lit(code).alias("indicator"),
            F.col(name).alias("value"),
            F.col(f"{name}_imputed").alias("imputed"),
            F.col(weight_by_code[code]).alias("weight"),
        )
        for name, code in code_by_column.items()
    ]
    weight_by_columns = {
        (name,): weight_by_code[code] for name, code in code_by_column.items()
    }
    imputed_df = RatioFill(
        build.weights_with(code_by_column), weight_by_columns, ["fill_group", "year"]
    ).filled
    long_df = imputed_df.select(
        "economy", "year", F.inline(F.array(*indicator_structs))
    ).dropna(subset="weight")
    return long_df.select("indicator", "economy", "year", "value", "imputed")
