"""Tests for ratio imputation, balancing, flooring and regional aggregation against hand-calculated values."""

import pytest
from pyspark.sql import DataFrame

from crossledger.catalog import SIDES
from crossledger.operators.balancing import Imbalance, floor_amounts
from crossledger.operators.imputation import (
    RatioFill,
    impute_by_ratio,
    add_leave_one_out_estimates,
)
from crossledger.operators.regions import Classification, sum_by_region
from tests.support import to_sorted_rows, make_df

FLOWS_SCHEMA = (
    "economy string, year int, fill_group string, gdp double, paid double, rec double"
)
PEER_KEYS = ["fill_group", "year"]


@pytest.fixture(scope="module")
def flows(spark) -> DataFrame:
    rows = [
        ("A", 2023, "north", 100, 10, 20),
        ("B", 2023, "north", 300, 50, 20),
        ("C", 2023, "north", 100, 140, None),
        ("D", 2023, "north", 100, None, None),
        ("E", 2023, "south", 100, -15, 40),
        ("F", 2023, "west", 50, None, None),
    ]
    return make_df(spark, FLOWS_SCHEMA, rows)


@pytest.fixture(scope="module")
def fill(flows) -> RatioFill:
    return RatioFill(flows, {SIDES: "gdp"}, PEER_KEYS)


def test_single_column_imputation_uses_ratio_of_sums_over_non_null_peers(flows):
    imputed_df = impute_by_ratio(flows, ["paid"], "gdp", PEER_KEYS)
    assert dict(to_sorted_rows(imputed_df, "economy", "paid")) == {
        "A": 10,
        "B": 50,
        "C": 140,
        "D": 40,
        "E": -15,
        "F": None,
    }


def test_paired_imputation_uses_only_donors_with_both_sides(fill):
    assert to_sorted_rows(
        fill.filled, "economy", "paid", "rec", "paid_imputed", "rec_imputed"
    ) == [
        ("A", 10, 20, False, False),
        ("B", 50, 20, False, False),
        ("C", 140, 10, False, True),
        ("D", 15, 10, True, True),
        ("E", -15, 40, False, False),
        ("F", None, None, False, False),
    ]


def test_group_totals_include_imputed_values(fill):
    totals = to_sorted_rows(fill.group_totals, "fill_group", *SIDES)
    assert totals == [("north", 215, 60), ("south", -15, 40), ("west", 0, 0)]


def test_skips_imputation_when_donor_weights_sum_to_zero(spark):
    rows = [
        ("A", 2023, "g", 5, 1, 1),
        ("B", 2023, "g", -5, 2, 2),
        ("C", 2023, "g", 9, None, None),
    ]
    imputed_df = impute_by_ratio(
        make_df(spark, FLOWS_SCHEMA, rows), SIDES, "gdp", PEER_KEYS
    )
    assert to_sorted_rows(
        imputed_df.where("economy = 'C'"), "paid", "paid_imputed"
    ) == [(None, False)]


def test_leave_one_out_estimates_each_donor_from_its_peers(flows):
    estimates_df = add_leave_one_out_estimates(flows.dropna(), SIDES, "gdp", PEER_KEYS)
    assert dict(to_sorted_rows(estimates_df, "economy", "rec_estimate")) == {
        "A": pytest.approx(20 / 3),
        "B": 60,
        "E": None,
    }


def test_imbalance_report_includes_years_without_data(fill):
    assert to_sorted_rows(Imbalance(fill.group_totals, year=[2019, 2023]).report) == [
        (2019, 0, 0, None, None, None),
        (2023, 200, 100, 2, 0.75, 1.5),
    ]


def test_flooring_after_balancing_can_reintroduce_imbalance(fill):
    balanced_df = Imbalance(fill.group_totals, year=[2023]).balance(fill.filled)
    assert to_sorted_rows(balanced_df.groupBy().sum(*SIDES)) == [(150, 150)]
    assert to_sorted_rows(floor_amounts(balanced_df), "economy", *SIDES) == [
        ("A", 7.5, 30),
        ("B", 37.5, 30),
        ("C", 105, 15),
        ("D", 11.25, 15),
        ("E", 0, 60),
        ("F", None, None),
    ]


def test_balancing_returns_null_for_side_that_sums_to_zero(spark):
    flows_df = make_df(
        spark, FLOWS_SCHEMA, [("A", 2023, "g", 1, 4, 3), ("B", 2023, "g", 1, 6, -3)]
    )
    assert to_sorted_rows(
        Imbalance(flows_df, year=[2023]).balance(flows_df), *SIDES, "scale"
    ) == [(2, None, None), (3, None, None)]


def test_regional_sums_follow_region_list_and_exclude_unmapped_economies(spark):
    mappings = [
        ("A", "r1"),
        ("A", "r1"),
        ("A", None),
        ("B", "r1"),
        ("C", "NA"),
        ("E", "unlisted"),
        ("F", "r3"),
    ]
    mappings += [("G", "r1"), ("G", "NA"), (None, "r1"), ("d", "r1")]
    classification = Classification(
        make_df(
            spark,
            "version string, economy string, region string",
            [("v1", *mapping) for mapping in mappings],
        ),
        make_df(
            spark,
            "version string, ordinal int, region string",
            [
                ("v1", *entry)
                for entry in enumerate(["NA", "r1", "r3", "r4", "r1"], start=1)
            ],
        ),
    )
    amounts = [
        ("A", 7.5e6),
        ("B", 37.5e6),
        ("C", 105e6),
        ("D", 1e6),
        ("E", 1e6),
        ("F", None),
        ("G", 1e6),
    ]
    totals_df = sum_by_region(
        classification.assign(make_df(spark, "economy string, paid double", amounts)),
        ["paid"],
        [],
    )
    assert to_sorted_rows(
        classification.complete(totals_df, ["paid"]), "ordinal", "region", "paid"
    ) == [
        (1, "NA", 105),
        (2, "r1", 45),
        (3, "r3", 0),
        (4, "r4", 0),
        (5, "r1", 45),
    ]
