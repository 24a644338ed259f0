"""Model-based imputation of flow series, reported alongside a simple baseline for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, LATEST_YEAR
from crossledger.models.gap_model import Mask, predict_gaps
from crossledger.models.holdout import is_held_out
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output

# Maximum number of consecutive years masked to create a synthetic training gap.
MAX_SYNTHETIC_GAP = 12


def learned_gap_fill(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2010,
    last_year: int = 2018,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute gaps in flow series from GDP and peer economies, alongside a linear interpolation ``baseline``.

    For held-out economies, values from ``first_year`` to ``last_year`` are also masked, so that both
    methods can be evaluated on long gaps against the ``actual`` values.
    """
    inputs = Inputs(spark, data_dir)
    year_axis = inputs.panel.axis

    def holdout_mask(year: Column) -> Column:
        return is_held_out() & year.between(first_year, last_year)

    def training_mask(year: Column) -> Column:
        gap_start = inputs.panel.year_at(
            F.pmod(F.hash("economy", "indicator"), len(year_axis)) + 1
        )
        return year.between(
            gap_start,
            gap_start + F.pmod(F.hash("indicator", "economy"), MAX_SYNTHETIC_GAP),
        )

    return predict_gaps(
        inputs, holdout_mask, training_mask, Output(spark, output_dir), "gap_fill"
    )


def nowcast_latest_year(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    known_until: int = BENCHMARK_YEARS[-2],
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each flow series in ``year`` from its values up to ``known_until`` and from later GDP.

    ``baseline`` is the last known value carried forward. The model is trained on the most recent
    known period of the same length as the forecast horizon.
    """
    inputs = Inputs(spark, data_dir)
    inputs.panel.positions([year])
    if year <= known_until:
        raise ValueError(
            f"the year {year} to predict must come after the last known year {known_until}"
        )

    def mask_after(cutoff: int) -> Mask:
        return lambda year_col: year_col > cutoff

    training_mask = mask_after(known_until - (year - known_until))
    predictions = predict_gaps(
        inputs,
        mask_after(known_until),
        training_mask,
        Output(spark, output_dir),
        "nowcast",
    )
    return predictions.where(F.col("year") == year).drop("year")
