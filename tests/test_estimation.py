"""Test estimators that cannot be expressed in plain SQL against brute-force reference implementations."""

import itertools
import math
import random
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from crossledger.catalog import FLOW_INDICATORS, GDP, POPULATION
from crossledger.operators.imputation import add_leave_one_out_estimates
from crossledger.operators.resampling import (
    bootstrap_ratio_errors,
    make_multinomial_splitter,
)
from crossledger.operators.robust import estimate_robust_centre
from crossledger.plans.estimation.bilateral import bilateral_region_flows
from crossledger.plans.estimation.ratios import (
    PERCENTILES,
    approx_ratio_quantiles,
    bootstrap_peer_ratios,
    robust_peer_ratios,
)
from crossledger.plans.estimation.uncertainty import accounts_uncertainty
from tests.support import assert_same_rows, to_sorted_rows, run_reference_sql, make_df
from tests.tables import write_tables

PEER_KEYS = ["flow", "side", "year", "fill_group"]
YEARS = range(2010, 2025)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_reported_amounts(input_dir: str, condition: str) -> pd.DataFrame:
    query = f"SELECT *, amount / gdp AS ratio FROM stated WHERE gdp > 0 AND {condition}"
    return run_reference_sql(input_dir, "reported_amounts", query).to_pandas()


def centre_by_bisection(values) -> float:
    low, high = min(values), max(values)
    for _ in range(70):
        mid = (low + high) / 2
        score = math.fsum(
            (value - mid) / math.hypot(0.5, value - mid) for value in values
        )
        low, high = (mid, high) if score > 0 else (low, mid)
    return low


def reference_bootstrap_error(amounts: np.ndarray, weights: np.ndarray) -> float:
    indices = np.random.default_rng(0).integers(len(amounts), size=(5000, len(amounts)))
    return (amounts[indices].sum(axis=1) / weights[indices].sum(axis=1)).std()


def test_bilateral_flows_match_iterative_proportional_fitting(spark, folder):
    query = "SELECT DISTINCT * EXCLUDE (ordinal) FROM stated WHERE version = 'v12' AND year = 2023 AND amount > 0"
    expected_amounts, expected_fits = {}, {}
    for flow, margins in (
        run_reference_sql(folder, "regional_flows", query).to_pandas().groupby("flow")
    ):
        paid, rec = (
            margins[margins.side == side].set_index("region").amount
            for side in ("paid", "rec")
        )
        pairs = [
            pair
            for pair in itertools.product(paid.index, rec.index)
            if pair[0] != pair[1]
        ]
        cells = pd.Series(1.0, pd.MultiIndex.from_tuples(pairs))
        for level, target in [(0, paid), (1, rec)] * 50:
            cells = cells.mul(target / cells.groupby(level=level).sum(), level=level)
        payer_fit = (cells.groupby(level=0).sum() / cells.sum()) / (paid / paid.sum())
        expected_amounts |= {(flow, *pair): amount for pair, amount in cells.items()}
        expected_fits |= {(flow, *pair): payer_fit[pair[0]] for pair in pairs}

    actual = bilateral_region_flows(spark, folder).collect()
    assert {row[:3]: row.amount for row in actual} == pytest.approx(
        expected_amounts, rel=1e-9
    )
    assert {row[:3]: row.payer_fit for row in actual} == pytest.approx(
        expected_fits, rel=1e-9
    )


def test_robust_ratios_match_bisection_solution(spark, folder):
    groups = get_reported_amounts(folder, "amount > 0").groupby(PEER_KEYS)
    ratios = (
        robust_peer_ratios(spark, folder).toPandas().set_index(PEER_KEYS).sort_index()
    )
    assert ratios.economies.to_dict() == groups.size().to_dict()
    np.testing.assert_allclose(
        ratios.plain_ratio, groups.amount.sum() / groups.gdp.sum(), rtol=1e-9
    )
    centres = groups.ratio.apply(
        lambda group_ratios: centre_by_bisection(np.log(group_ratios).tolist())
    )
    np.testing.assert_allclose(ratios.robust_ratio, np.exp(centres), rtol=1e-9)


def test_robust_centre_converges_for_distant_clusters(spark):
    groups = {
        "even": [-20, -19.97, 20, 20.01],
        "lopsided": [-30] * 50 + [30] * 51,
        "one": [3],
        "far": [0, 0.01, 600],
    }
    df = make_df(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    centres = dict(estimate_robust_centre(df, ["key"], "x", 0.5).collect())
    assert centres == pytest.approx(
        {key: centre_by_bisection(values) for key, values in groups.items()}, abs=1e-9
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, folder):
    ratios = get_reported_amounts(folder, "amount IS NOT NULL")
    scopes = pd.concat(
        [ratios.assign(scope="group"), ratios.assign(scope="world", fill_group="all")]
    )
    sorted_ratios = (
        scopes.groupby([*PEER_KEYS[:3], "scope", "fill_group"])
        .ratio.apply(sorted)
        .to_dict()
    )
    quantiles = approx_ratio_quantiles(spark, folder).collect()
    assert {row[:5]: row.economies for row in quantiles} == {
        key: len(values) for key, values in sorted_ratios.items()
    }
    for row, (name, level) in itertools.product(quantiles, PERCENTILES.items()):
        values, count = sorted_ratios[row[:5]], row.economies
        min_rank = max(math.floor((level - 0.01) * count), 1)
        max_rank = min(math.ceil((level + 0.01) * count) + 1, count)
        assert row[name] == pytest.approx(
            np.clip(row[name], values[min_rank - 1], values[max_rank - 1]), rel=1e-12
        )


def test_standard_errors_match_reference_bootstrap(spark, folder):
    groups = dict(
        iter(
            get_reported_amounts(folder, "donor AND year = 2023").groupby(
                ["flow", "side", "fill_group"]
            )
        )
    )
    ratios = bootstrap_peer_ratios(spark, folder).collect()
    within_tolerance = []
    assert {row[:3]: row.donors for row in ratios} == {
        key: len(donors) for key, donors in groups.items()
    }
    for row in ratios:
        amounts = groups[row[:3]].amount.to_numpy()
        weights = groups[row[:3]].gdp.to_numpy()
        assert row.ratio == pytest.approx(amounts.sum() / weights.sum())
        assert (row.std_error is None) == (row.donors < 5)
        if row.std_error is not None:
            within_tolerance.append(
                row.std_error
                == pytest.approx(reference_bootstrap_error(amounts, weights), rel=0.25)
            )
    assert np.mean(within_tolerance) >= 0.95


def test_resampling_in_blocks_preserves_standard_error(spark):
    amounts, weights = np.random.default_rng(3).lognormal(size=(2, 600))
    schema = "key int, id int, paid double, gdp double"
    df = make_df(
        spark, schema, zip(itertools.repeat(0), itertools.count(), amounts, weights)
    )
    errors_df = bootstrap_ratio_errors(
        df, ["key"], "id", ["paid"], "gdp", draws=1000, min_rows=5, block_rows=50
    )
    assert errors_df.first().paid_error == pytest.approx(
        reference_bootstrap_error(amounts, weights), rel=0.1
    )


def test_block_sample_counts_are_multinomial_and_sum_to_group_size():
    count_samples_before = make_multinomial_splitter(draws=4000)
    sample_counts = np.diff(
        [count_samples_before(offset, 2000, 7) for offset in (0, 1, 500, 1203, 2000)],
        axis=0,
    )
    block_sizes = np.array([1, 499, 703, 797])
    assert sample_counts.min() >= 0 and (sample_counts.sum(axis=0) == 2000).all()
    np.testing.assert_allclose(sample_counts.mean(axis=1), block_sizes, rtol=0.05)
    np.testing.assert_allclose(
        sample_counts.var(axis=1), block_sizes * (1 - block_sizes / 2000), rtol=0.1
    )


def test_leave_one_out_avoids_catastrophic_cancellation(spark):
    rows = [
        ("zero", 0.3, 1),
        ("zero", 5.1, 2),
        ("zero", -5.1, 4),
        ("giant", 3e18, 6e18),
        ("giant", 123.4, 370.2),
    ]
    donors_df = make_df(
        spark, "peers string, gdp double, paid double", [*rows, ("alone", 2, 1)]
    )
    assert dict(
        to_sorted_rows(
            add_leave_one_out_estimates(donors_df, ["paid"], "gdp", ["peers"]),
            "gdp",
            "paid_estimate",
        )
    ) == pytest.approx(
        {
            0.3: None,
            5.1: 5.1 * 5 / -4.8,
            -5.1: -5.1 * 3 / 5.4,
            3e18: 9e18,
            123.4: 246.8,
            2: None,
        }
    )


def test_intervals_contain_published_values(spark, folder):
    intervals = accounts_uncertainty(spark, folder, draws=40).toArrow()
    assert_same_rows(
        intervals.drop_columns(["low", "high", "std_error"]),
        run_reference_sql(folder, "regional_accounts"),
    )
    estimates = intervals.to_pandas()
    # By Chebyshev's inequality, at least 90% of any distribution lies within sqrt(10) standard deviations of its mean.
    covered = estimates.query("low < value < high and std_error > 1e-6 * abs(value)")
    assert (
        len(covered) > len(estimates) / 3
        and ((covered.high - covered.low) / covered.std_error).between(0.01, 6.4).all()
    )
    assert (estimates.low[~estimates.measure.str.startswith("Inv")] >= 0).all()


def compute_synthetic_intervals(
    spark, data_dir: Path, hidden: Sequence[int], hidden_gdp_years: Sequence[int] = ()
) -> pd.DataFrame:
    """Compute intervals for synthetic economies, masking the ``hidden`` years in about a third of the flow series.

    If ``hidden_gdp_years`` is given, about a quarter of the economies have no GDP for those years and no flows at all.
    """
    rng, panel = random.Random(5), []
    economies = [f"E{i}" for i in range(900)]
    for economy in economies:
        gdp, masked_gdp_years = (
            rng.lognormvariate(23, 0.5),
            rng.random() < 1 / 4 and hidden_gdp_years,
        )
        log_gdp_walk = itertools.accumulate(
            (rng.gauss(-0.03, 0.15) for _ in YEARS[2:]), initial=0
        )
        gdp_by_year = {
            year: gdp * math.exp(level)
            for year, level in zip(reversed(YEARS[:-1]), log_gdp_walk)
        }
        panel += [
            (POPULATION, economy, {2010: 1e6}),
            (GDP, economy, gdp_by_year | dict.fromkeys(masked_gdp_years or ())),
        ]
        for indicator in FLOW_INDICATORS:
            steps = [rng.gauss(-4, 0.5), *(rng.gauss(0.02, 0.1) for _ in YEARS[1:])]
            cells = {
                year: gdp * math.exp(level)
                for year, level in zip(YEARS, itertools.accumulate(steps))
            }
            cells |= dict.fromkeys(hidden if rng.random() < 1 / 3 else ())
            panel.append((indicator, economy, {} if masked_gdp_years else cells))
    input_dir = write_tables(
        data_dir,
        indicator_panel=panel,
        fill_map=[(economy, f"g{i % 7}") for i, economy in enumerate(economies)],
        region_map=[
            ("v12", economy, f"r{i % 60}") for i, economy in enumerate(economies)
        ],
        region_set=[("v12", i + 1, f"r{i}") for i in range(60)],
    )
    return (
        accounts_uncertainty(spark, input_dir)
        .toPandas()
        .set_index(["measure", "ordinal"])
        .sort_index()
    )


@pytest.fixture(scope="module")
def fully_reported(spark, tmp_path_factory) -> pd.DataFrame:
    return compute_synthetic_intervals(
        spark, tmp_path_factory.mktemp("complete"), hidden=()
    )


def test_fully_reported_values_have_zero_width_intervals(fully_reported):
    np.testing.assert_allclose(fully_reported.low, fully_reported.high)


@pytest.mark.parametrize(
    "hidden",
    [YEARS[-5:-1], YEARS[-5:], YEARS],
    ids=["interpolated", "carried", "estimated"],
)
def test_interval_coverage_with_masked_flows(spark, tmp_path, fully_reported, hidden):
    intervals = compute_synthetic_intervals(spark, tmp_path, hidden)
    assert (
        0.82
        <= fully_reported.value.between(intervals.low, intervals.high).mean()
        <= 0.97
    )


@pytest.mark.parametrize("hidden_gdp", [YEARS[2:], YEARS], ids=["carried", "estimated"])
def test_interval_coverage_with_masked_gdp(spark, tmp_path, fully_reported, hidden_gdp):
    intervals = compute_synthetic_intervals(spark, tmp_path, (), hidden_gdp)
    assert (
        0.85
        <= fully_reported.value.between(intervals.low, intervals.high).mean()
        <= 0.97
    )


def test_common_shock_in_forward_filled_series_does_not_average_out(spark, tmp_path):
    # All series move together by +/-0.2 in log space and end in 2019. Four more such years give a standard deviation
    # of 0.4. Both sides are scaled to the mean of their totals, which divides it by about sqrt(2).
    economies = [f"E{i}" for i in range(100)]
    oscillating_values = {
        year: 1e6 * math.exp(0.2 * (year % 2)) for year in range(2001, 2020)
    }
    series = {
        POPULATION: {2023: 1e6},
        GDP: {2023: 1e9},
        **dict.fromkeys(FLOW_INDICATORS, oscillating_values),
    }
    input_dir = write_tables(
        tmp_path,
        indicator_panel=[
            (code, economy, cells)
            for code, cells in series.items()
            for economy in economies
        ],
        fill_map=[(economy, "g") for economy in economies],
        region_map=[("v12", economy, "all") for economy in economies],
        region_set=[("v12", 1, "all")],
    )
    estimate = (
        accounts_uncertainty(spark, input_dir, draws=1000)
        .where("measure = 'AidRec'")
        .first()
    )
    simulated = estimate.value * np.exp(
        np.random.default_rng(6).normal(0, 0.4, (2, 20_000))
    ).mean(axis=0)
    assert (
        (estimate.low <= simulated) & (simulated <= estimate.high)
    ).mean() == pytest.approx(0.9, abs=0.04)
