"""Estimate bilateral flows between regions, for which the sources provide only marginal totals."""

from pyspark.sql import DataFrame, SparkSession

from crossledger.catalog import LATEST_VERSION, LATEST_YEAR, SIDES
from crossledger.operators.fitting import fit_bilateral
from crossledger.operators.regions import sum_by_region
from crossledger.plans.accounts.build import FlowBuild
from crossledger.sources.inputs import Inputs


def bilateral_region_flows(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    sweeps: int = 50,
) -> DataFrame:
    """Estimate region-to-region flows, in millions, fitted to each region's total payments and receipts.

    Intra-regional flows are excluded. Receipt totals are matched exactly; ``payer_fit`` shows how closely
    payment totals are matched.
    """
    inputs = Inputs(spark, data_dir)
    marginals_df = sum_by_region(
        FlowBuild(inputs, [year], inputs.classification(version)).placed,
        SIDES,
        ["flow"],
    )
    return fit_bilateral(marginals_df, ["flow"], sweeps)
