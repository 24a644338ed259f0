"""Tests for time series interpolation."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossledger.operators.interpolation import (
    extract_filled_series,
    interpolate_at_years,
    interpolate,
)
from crossledger.operators.series import SeriesTable, find_year_columns
from tests.support import get_physical_plan, to_sorted_rows, make_df

AXIS = (2000, 2001, 2002, 2005, 2006)


def make_series_table(spark, rows, axis=AXIS) -> SeriesTable:
    schema = "economy string, " + ", ".join(f"YR{year} double" for year in axis)
    return SeriesTable.from_wide(make_df(spark, schema, rows), ["economy"])


@pytest.fixture(scope="module")
def series(spark) -> SeriesTable:
    return make_series_table(
        spark,
        [
            ("uneven", None, 10, None, 40, None),
            ("empty", None, math.nan, None, math.inf, None),
            ("ends at zero", 3, None, -math.inf, 12, 0),
            ("late", None, None, None, None, 7),
            ("early", 5, None, None, None, None),
        ],
    )


def test_interpolates_by_position_and_forward_fills_without_backfill(series):
    assert dict(interpolate_at_years(series, AXIS).rows.collect()) == {
        "uneven": [None, 10, 25, 40, 40],
        "empty": [None] * 5,
        "ends at zero": [3, 6, 9, 12, 0],
        "late": [None, None, None, None, 7],
        "early": [5] * 5,
    }


def test_labels_each_value_with_its_origin(series):
    assert to_sorted_rows(
        interpolate(series).where("economy = 'uneven'"), "year", "value", "origin"
    ) == [
        (2000, None, "missing"),
        (2001, 10, "observed"),
        (2002, 25, "interpolated"),
        (2005, 40, "observed"),
        (2006, 40, "carried"),
    ]


def test_extract_uses_unselected_years_as_interpolation_endpoints(series):
    assert dict(extract_filled_series(series, [2002]).rows.collect()) == {
        "uneven": [25],
        "ends at zero": [9],
        "early": [5],
    }


def test_extract_keeps_null_cells_of_non_empty_series(series):
    assert dict(extract_filled_series(series, [2006, 2005, 2006]).rows.collect())[
        "late"
    ] == [None, 7]


def test_extract_is_empty_when_no_years_are_selected(series):
    assert extract_filled_series(series, []).to_long().isEmpty()


def test_extra_array_columns_are_computed_from_full_series(series):
    selected = series.at_years(
        [2002], lambda cell: cell.filled, before=lambda cell: cell.previous_value
    )
    assert to_sorted_rows(
        selected.rows.where("economy = 'uneven'"), "cells", "before"
    ) == [([25], [10])]


def test_rejects_year_missing_from_axis(series):
    with pytest.raises(ValueError, match=r"no column for \[2003\]"):
        extract_filled_series(series, [2002, 2003])


def test_interpolation_plan_has_no_shuffle_sort_or_window(series):
    plan = get_physical_plan(interpolate(series))
    assert not any(operator in plan for operator in ("Exchange", "Sort", "Window"))


@pytest.mark.parametrize(
    ("year", "cells"),
    [
        (1999, [None, 3, None, None, 12, 0]),
        (2003, [3, None, None, None, 12, 0]),
        (2007, [3, None, None, 12, 0, None]),
    ],
)
def test_with_year_inserts_year_in_sorted_order(series, year, cells):
    assert dict(series.with_year(year).rows.collect())["ends at zero"] == cells


def test_long_and_wide_tables_round_trip(series):
    from_long = SeriesTable.from_long(series.to_long(), series.keys, series.axis)
    round_tripped = SeriesTable.from_wide(from_long.to_wide(), series.keys)
    assert dict(round_tripped.rows.collect()) == dict(
        series.rows.where("economy <> 'empty'").collect()
    )


def test_finds_year_columns_regardless_of_order_and_format():
    header = [
        "economy",
        "YR2019",
        "2001",
        "yr1990",
        "yr2022_q1",
        "2024-Q1",
        "yr19",
        "\u0662\u0660\u0662\u0660",
    ]
    assert list(find_year_columns(header).items()) == [
        (1990, "yr1990"),
        (2001, "2001"),
        (2019, "YR2019"),
    ]


@pytest.mark.parametrize("header", [["economy"], ["2019", "YR2019"]])
def test_rejects_header_with_missing_or_duplicate_years(header):
    with pytest.raises(ValueError):
        find_year_columns(header)


@st.composite
def panels(draw) -> list[list[float | None]]:
    length = draw(st.sampled_from([1, 2, 9, 70]))
    cells = st.lists(
        st.none() | st.floats(-1e12, 1e12), min_size=length, max_size=length
    )
    return draw(st.lists(cells, min_size=5, max_size=10))


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(panel=panels())
def test_interpolation_matches_pandas_and_is_idempotent(spark, panel):
    axis = range(1950, 1950 + len(panel[0]))
    interpolated = interpolate_at_years(
        make_series_table(
            spark, [(f"{n:02d}", *cells) for n, cells in enumerate(panel)], axis
        ),
        axis,
    )
    actual = sorted(interpolated.rows.collect())
    expected = pd.DataFrame(panel, dtype=float).interpolate(axis="columns")
    np.testing.assert_allclose(
        np.array([row.cells for row in actual], dtype=float),
        expected,
        rtol=1e-9,
        atol=1e-3,
    )
    assert sorted(interpolate_at_years(interpolated, axis).rows.collect()) == actual
