"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from functools import partial

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from crossledger.catalog import FLOW_INDICATORS
from crossledger.operators.arrival import split_into_incremental_loads
from crossledger.plans.accounts import weights
from crossledger.plans.accounts.analysis import net_flows, top_contributors
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.flows import economy_accounts
from crossledger.plans.accounts.measures import compute_accounts
from crossledger.plans.extracts.indicators import interpolate_linear
from crossledger.plans.quality.series import coverage_profile
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from tests.support import get_physical_plan


def steps(plan: str, node_type: str) -> list[str]:
    """Return the descriptions of all plan nodes of the given type."""
    return re.findall(rf"^\(\d+\) {node_type}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def capture_plans(spark, job, data_dir: str) -> list[str]:
    """Return the physical plans of a job's checkpoints and result, with automatic broadcast joins disabled."""
    session = spark.newSession()
    plans = []
    original_checkpoint = DataFrame.checkpoint
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
        )
        patch.setattr(Output, "save", lambda output, name, df, partition_by: df)
        result_df = job(session, data_dir)
    return [*plans, get_physical_plan(result_df)]


@pytest.fixture(scope="module")
def build_plans(spark, sample) -> list[str]:
    def build_accounts(session, data_dir):
        inputs = Inputs(session, data_dir)
        return compute_accounts(
            FlowBuild(inputs, [2019, 2023], inputs.classification("v12"))
        )

    return capture_plans(spark, build_accounts, sample)


def test_build_has_no_python_udf_window_or_cross_join(build_plans):
    assert not re.search(
        "Python|Pandas|Window|CartesianProduct|NestedLoop", "".join(build_plans)
    )


@pytest.mark.parametrize(
    ("table", "pushed"),
    [
        ("indicator_panel", "In(indicator"),
        ("bop_series", "EqualTo(indicator"),
        ("manual_overrides", "In(year"),
        ("fill_map", ""),
        ("region_map", "EqualTo(version,v12)"),
    ],
)
def test_build_scans_each_source_once_with_predicate_pushdown(
    build_plans, table, pushed
):
    (scan,) = (
        scan
        for scan in steps("".join(build_plans), "Scan parquet")
        if f"/{table}.parquet" in scan
    )
    assert pushed in scan.partition("PushedFilters")[2]
    assert not re.search("longnames|remark|series_note|_q1", scan)


def test_build_does_not_shuffle_by_economy_after_first_checkpoint(build_plans):
    assert not any(
        "economy" in shuffle
        for plan in build_plans[1:]
        for shuffle in steps(plan, "Exchange")
    )


@pytest.mark.parametrize("job", [net_flows, economy_accounts])
def test_multi_flow_jobs_do_not_reshuffle_by_economy(spark, sample, job):
    downstream_plans = capture_plans(spark, job, sample)[1:]
    assert not any(
        "economy" in shuffle
        for plan in downstream_plans
        for shuffle in steps(plan, "Exchange")
    )


def test_indicator_batches_share_one_scan_and_one_set_of_weights(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(weights, "INDICATORS_PER_PASS", 2)
    plans = capture_plans(
        spark,
        partial(weights.ratio_impute, indicators=FLOW_INDICATORS, weight="gdp"),
        sample,
    )
    assert (
        sum(
            "/indicator_panel.parquet" in scan
            for scan in steps("".join(plans), "Scan parquet")
        )
        == 1
    )
    # One plan each for aligning the inputs, the GDP ratios, the ratios of each of the three batches, and the result.
    assert len(plans) == 6


def test_series_are_deduplicated_without_sort(spark, sample):
    assert "Sort" not in get_physical_plan(interpolate_linear(spark, sample))


def test_top_contributors_applies_partial_limit_before_shuffle(spark, sample):
    limits = steps(
        get_physical_plan(top_contributors(spark, sample)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


def test_coverage_profile_does_not_shuffle_cell_values(spark, sample):
    assert not any(
        "cells" in shuffle
        for shuffle in steps(
            get_physical_plan(coverage_profile(spark, sample)), "Exchange"
        )
    )


def test_incremental_load_pushes_range_filter_down_to_scan(spark, sample):
    (scan,) = steps(
        get_physical_plan(
            split_into_incremental_loads(
                Inputs(spark, sample).revisions, "received_at", 3
            )[1]
        ),
        "Scan",
    )
    assert (
        "GreaterThanOrEqual(received_at" in scan
        and "LessThan(received_at" in scan
        and "footnote" not in scan
    )
