"""Test jobs on synthetic tables against hand-calculated expected rows.

Most cases build on the worked example. Its 2023 values are below, with flows in millions as (paid, received):

====  ======  ==========  ===  ============  ==============  ===========  ========
      region  population  GDP  compensation  primary income  remittances  aid
A     r1      10          100  4, 1          2, 4            1, 10        10, none
B     NA      20          400  1, 4          8, 1            4, 10        none, 30
T     NA      10          300  3, 3          6, 3            3, 12
====  ======  ==========  ===  ============  ==============  ===========  ========

B's GDP and T's flows are imputed. The flows' balancing factors are 1, 1; 0.75, 1.5; 2.5, 0.625; and 2, 2/3.
"""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from crossledger.catalog import CONSTANT_PRICE_GDP, GDP, PANEL_FLOWS, POPULATION
from crossledger.jobs import discover_jobs
from tests.support import to_sorted_rows
from tests.tables import day, write_tables
from tests.worked_example import TABLES

AID_PAID, AID_RECEIVED = PANEL_FLOWS["aid"]
INCOME_PAID = PANEL_FLOWS["primary_income"][0]


class Case(NamedTuple):
    tables: dict
    where: str
    columns: str
    rows: list[tuple]


def extend_worked_example(**extra_rows: list[tuple]) -> dict:
    return {
        name: [*TABLES.get(name, ()), *extra_rows.get(name, ())]
        for name in {*TABLES, *extra_rows}
    }


def make_aid_donors(**economies: tuple[str, float, float]) -> dict:
    """Build 2023 input tables from each economy's (peer group, GDP, aid), with aid both paid and received."""
    codes = (POPULATION, GDP, AID_PAID, AID_RECEIVED)
    return {
        "indicator_panel": [
            (code, name, {2023: value})
            for name, (_, gdp, aid) in economies.items()
            for code, value in zip(codes, (1, gdp, aid, aid))
        ],
        "fill_map": [(name, group) for name, (group, _, _) in economies.items()],
    }


def releases(economy: str, *values: float | None, first_id: int) -> list[tuple]:
    """Build revision rows for one cell with a null status and identical timestamps, so IDs break the tie."""
    return [
        (first_id + i, "x", economy, 2023, value, None, day(0), day(0))
        for i, value in enumerate(values)
    ]


CASES = {
    "net_flows": Case(
        TABLES,
        "version = 'v12' AND year = 2023",
        "side region primary_income compensation investment economies_negative",
        [
            ("paid", "NA", 10.5, 4, 6.5, 0),
            ("paid", "r1", 1.5, 4, -2.5, 1),
            ("paid", "r3", 0, 0, 0, 0),
            ("rec", "NA", 6, 7, -1, 1),
            ("rec", "r1", 6, 1, 5, 0),
            ("rec", "r3", 0, 0, 0, 0),
        ],
    ),
    "coverage_profile": Case(
        {
            "indicator_panel": [
                *[("x", "A", {2021: 1, 2022: math.nan, 2023: 0})] * 2,
                ("x", "B", {}),
                ("x", "C", {1990: 1}),
            ],
            "bop_series": [
                ("short", "y", {2022: 1}),
                ("A.DB_T.D1.USD.A", None, {2022: 1}),
            ],
        },
        "year IN (2022, 2023)",
        "source indicator year series_count observed interpolated carried missing",
        [
            ("bop", "y", 2022, 1, 1, 0, 0, 0),
            ("bop", "y", 2023, 1, 0, 0, 1, 0),
            ("panel", "x", 2022, 3, 0, 1, 1, 1),
            ("panel", "x", 2023, 3, 1, 0, 1, 1),
        ],
    ),
    "flow_pairs": Case(
        extend_worked_example(
            indicator_panel=[
                (AID_PAID, "Z", {2022: 0, 2024: -4}),
                (AID_RECEIVED, "Y", {2024: 1}),
            ]
        ),
        "year = 2023 AND flow IN ('aid', 'compensation')",
        "flow economy paid rec",
        [
            ("aid", "A", 10e6, None),
            ("aid", "B", None, 30e6),
            ("aid", "Z", -2, None),
            ("compensation", "A", 4e6, 1e6),
            ("compensation", "B", 1e6, 4e6),
        ],
    ),
    # The relative revision sizes are 0.5, 2, 0 and 0.1. D starts at zero, and E has a single, duplicated release.
    "revision_sizes": Case(
        {
            "indicator_revisions": [
                *releases("A", 10, 99, 15, None, first_id=10),
                *releases("B", -1, -3, first_id=20),
                *releases("C", 4, 4, first_id=30),
                *releases("D", 0, 5, first_id=40),
                *releases("E", 7, first_id=50) * 2,
                *releases("F", math.nan, 10, 11, first_id=60),
            ]
        },
        "true",
        "first_status cells raised lowered mean_size median_size",
        [("unknown", 4, 2, 1, 0.65, 0.3)],
    ),
    "mapping_audit": Case(
        {
            "indicator_panel": [(GDP, "A", {2020: 5}), ("x", "B", {}), ("x", "C", {})],
            "fill_map": [("a", "g"), (" a", "g"), ("B", None), ("C", "g"), ("C", "h")],
            "region_map": [("v12", "A", "r1"), ("v12", "A", None), ("v12", "B", "tbd")],
            "region_set": [("v12", 1, "r1")],
        },
        "true",
        "kind economy problem near_match gdp",
        [
            ("fill", "A", "absent", " a", 5),
            ("fill", "B", "blank", None, None),
            ("fill", "C", "conflict", None, None),
            ("region", "B", "unlisted", None, None),
            ("region", "C", "absent", None, None),
        ],
    ),
    "overrides_needed": Case(
        extend_worked_example(manual_overrides=[(4, POPULATION, "T", 2017, 9)]),
        "year > 2017 OR year = 2017 AND economy = 'T'",
        "economy year lacks_population lacks_gdp effect last_override_year",
        [
            ("B", 2019, False, True, "estimated", None),
            ("B", 2023, False, True, "estimated", None),
            ("T", 2017, False, True, "no_weight", None),
            ("T", 2019, True, True, "dropped", 2017),
        ],
    ),
    "override_audit": Case(
        extend_worked_example(
            indicator_panel=[(GDP, "Z", {2020: 0})],
            manual_overrides=[
                (4, GDP, "A", 2023, 50),
                (5, GDP, "A", 2023, math.nan),
                (6, GDP, "A", 1999, 1),
                (7, AID_PAID, "A", 2023, 5e6),
                (8, GDP, "Z", 2023, 1),
            ],
        ),
        "true",
        "entry_id outcome source_value ratio",
        [
            (1, "superseded", None, None),
            (2, "inserts", None, None),
            (3, "inserts", None, None),
            (4, "replaces", 100, 0.5),
            (5, "no_value", 100, None),
            (6, "off_axis", None, None),
            (7, "other_indicator", 10e6, 0.5),
            (8, "replaces", 0, None),
        ],
    ),
    # Z has no weights. Including T's -5, aid paid totals 5 against 30 received, so its balancing factor is 3.5.
    "conservation_ledger": Case(
        extend_worked_example(
            indicator_panel=[
                (AID_PAID, "Z", {2023: 7e6}),
                (AID_PAID, "T", {2023: -5e6}),
            ]
        ),
        "year = 2023 AND side = 'paid' AND flow IN ('aid', 'remittances') AND version = 'v11c'",
        "flow source_total kept_total filled_total balanced_total floored_total published_total",
        [("aid", 12, 5, 5, 17.5, 35, 35), ("remittances", 5, 5, 8, 20, 20, 2.5)],
    ),
    "gap_runs": Case(
        {
            "indicator_panel": [
                *[("x", "A", {2000: 0, 2010: math.inf, 2022: 1})] * 2,
                ("x", "B", {}),
            ]
        },
        "true",
        "economy first_year last_year cells kind benchmark_years",
        [
            ("A", 1990, 1995, 2, "leading", 0),
            ("A", 2001, 2021, 21, "inner", 6),
            ("A", 2023, 2024, 2, "trailing", 1),
            ("B", 1990, 2024, 27, "empty", 7),
        ],
    ),
    "series_spikes": Case(
        {
            "indicator_panel": [
                (code, "A", {1990: 1, 2000: 16, 2001: 0, 2002: 2, 2003: 99, 2004: 13})
                for code in "xy"
            ],
            "indicator_catalog": [("x", "dollars", None), ("y", "percent", None)],
        },
        "true",
        "indicator year value direction previous_year previous_value next_year next_value",
        [
            ("x", 2000, 16, "high", 1990, 1, 2002, 2),
            ("x", 2002, 2, "low", 2000, 16, 2003, 99),
        ],
    ),
    # The log2 ratios are 0, 1, 2, 3, 4 and 10: the median is 2.5 and the median absolute deviation is 1.5.
    "peer_ratio_outliers": Case(
        make_aid_donors(
            **{f"G{power}": ("g", 1, 2**power) for power in (0, 1, 2, 3, 4, 10)},
            **{f"H{power}": ("few", 1, 2**power) for power in (0, 1, 2, 30)},
            **{f"I{i}": ("alike", 1, 9 if i else 1) for i in range(5)},
        ),
        "side = 'paid'",
        "economy ratio typical_ratio score",
        [("G10", 1024, 2**2.5, 5)],
    ),
    "source_crosscheck": Case(
        {
            "indicator_panel": [
                (INCOME_PAID, "A", {2012: 1, 2018: 1, 2019: 0, 2020: 2e6, 2021: -4e6})
            ],
            "bop_series": [
                (
                    "A.DB_T.PI0.USD.A",
                    None,
                    {2019: 1, 2020: 3, 2021: 1, 2022: 1, 2023: 1},
                ),
                ("A.CD_T.PI0.USD.A", None, {2019: 1}),
            ],
        },
        "true",
        "side years_both years_panel_only years_bop_only min_ratio max_ratio",
        [("paid", 3, 1, 2, -0.25, 1.5), ("rec", 0, 0, 1, None, None)],
    ),
    "quarters_to_annual": Case(
        {
            "bop_series": [
                (
                    "A.e.i.c.Q",
                    None,
                    {
                        f"{year}_q{quarter}": quarter
                        for year in (2022, 2023)
                        for quarter in range(1, 5)
                    },
                ),
                ("A.e.i.c.A", None, {2022: 8, 2023: 0}),
                (
                    "B.e.i.c.Q",
                    None,
                    {"2022_q1": 1, "2022_q2": math.nan}
                    | {f"2023_q{n}": 2 for n in range(1, 5)},
                ),
            ]
        },
        "true",
        "series_code year quarter_count quarter_sum annual_value best_value ratio",
        [
            ("A.e.i.c.Q", 2022, 4, 10, 8, 8, 1.25),
            ("A.e.i.c.Q", 2023, 4, 10, 0, 0, None),
            ("B.e.i.c.Q", 2022, 1, None, None, None, None),
            ("B.e.i.c.Q", 2023, 4, 8, None, 8, None),
        ],
    ),
    # This version maps only economy A, which receives no aid.
    "rebalanced_accounts": Case(
        TABLES,
        "version = 'v11c' AND year = 2023",
        "measure value closed",
        [
            ("AidPaid", 20, False),
            ("AidRec", 0, False),
            ("InvPaid", 3.75 - 2.5, True),
            ("InvRec", 3.75 - 2.5, True),
            ("RemPaid", 4.375, True),
            ("RemRec", 4.375, True),
        ],
    ),
    "peer_ratios": Case(
        TABLES,
        "year = 2023 AND flow IN ('aid', 'remittances')",
        "flow members donors paid_ratio rec_ratio gdp_coverage top_donor_share",
        [
            ("aid", 3, 0, None, None, 0, None),
            ("remittances", 3, 2, 1e4, 4e4, 0.625, 0.8),
        ],
    ),
    "provenance_by_region": Case(
        extend_worked_example(indicator_panel=[(AID_PAID, "T", {2022: -1, 2024: 1})]),
        "year = 2023 AND side = 'paid' AND flow IN ('aid', 'remittances') AND region = 'NA'",
        "flow origin economies amount share",
        [
            ("aid", "interpolated", 1, 0, None),
            ("remittances", "carried", 1, 10, 10 / 17.5),
            ("remittances", "estimated", 1, 7.5, 7.5 / 17.5),
        ],
    ),
    "net_positions": Case(
        TABLES,
        "year = 2023 AND (region = 'r1' OR account = 'total')",
        "region account net share_of_gdp per_head",
        [
            ("NA", "total", 8.75, 8.75e6 / 700, 8.75e6 / 30),
            ("r1", "aid", -20, -2e5, -2e6),
            ("r1", "investment", 7.5, 7.5e4, 7.5e5),
            ("r1", "remittances", 3.75, 3.75e4, 3.75e5),
            ("r1", "total", -8.75, -8.75e4, -8.75e5),
            ("r3", "total", 0, None, None),
        ],
    ),
    "top_contributors": Case(
        TABLES | {"region_map": [("v12", economy, "NA") for economy in "TBA"]},
        "side = 'rec' AND flow = 'remittances'",
        "place economy amount share imputed",
        [
            (1, "T", 7.5, 0.375, True),
            (2, "A", 6.25, 0.3125, False),
            (3, "B", 6.25, 0.3125, False),
        ],
    ),
    # A pays 2.5 in both years, while its deflator doubles.
    "constant_price_accounts": Case(
        extend_worked_example(
            indicator_panel=[(CONSTANT_PRICE_GDP, "A", {2019: 30, 2023: 25})]
        ),
        "year >= 2019 AND measure = 'RemPaid' AND region <> 'r3'",
        "region year deflator real_value yearly_factor",
        [
            ("NA", 2019, None, None, None),
            ("NA", 2023, None, None, None),
            ("r1", 2019, 2, 1.25, None),
            ("r1", 2023, 4, 0.625, 0.5**0.25),
        ],
    ),
    "version_concordance": Case(
        extend_worked_example(
            region_map=[("v11c", "B", "r1"), ("v11c", "Z", "r1"), ("v12", "Z", "r3")]
        ),
        "true",
        "from_version from_region to_region economies gdp share",
        [
            ("v11c", "r1", "NA", 1, 400, 0.8),
            ("v11c", "r1", "r1", 1, 100, 0.2),
            ("v11c", "r1", "r3", 1, 0, 0),
            ("v12", "NA", "r1", 1, 400, 1),
            ("v12", "r1", "r1", 1, 100, 1),
            ("v12", "r3", "r1", 1, 0, None),
        ],
    ),
    # The held-out 6 is a third of the way between the observations 1 and 10, so linear interpolation gives 4.
    "interpolation_backtest": Case(
        {
            "indicator_panel": [
                ("x", "A", {1990: 1, 1995: 6, 2001: 10}),
                ("y", "A", {2020: 1, 2021: 0, 2022: 1}),
            ]
        },
        "true",
        "indicator span cells linear_error carry_error",
        [("x", 3, 1, 2 / 6, 5 / 6), ("y", 2, 1, None, None)],
    ),
    # The GDP of A's peers sums to zero, and D has no peers. B is imputed as -5 * 3 / 4 and C as -5 * 2 / 6.
    "imputation_backtest": Case(
        make_aid_donors(
            A=("g", 0.1, 2), B=("g", 0.5, 0), C=("g", -0.5, 1), D=("alone", 1, 1)
        ),
        "side = 'paid'",
        "flow year tested weighted_error median_error",
        [("aid", 2023, 2, 3.75 + 8 / 3, 8 / 3)],
    ),
    "fill_sensitivity": Case(
        TABLES,
        "measure = 'RemPaid' AND (region = 'NA' OR region = 'r3' AND scenario = 'base')",
        "region scenario value ratio_to_base",
        [
            ("NA", "base", 17.5, 1),
            ("NA", "no_estimates", 10, 4 / 7),
            ("NA", "population_weight", (4 + 5 / 3) * 2.5, (4 + 5 / 3) / 7),
            ("NA", "world_peers", 17.5, 1),
            ("r3", "base", 0, None),
        ],
    ),
    "fallback_impute": Case(
        extend_worked_example(
            indicator_panel=[(POPULATION, "W", {2017: 1}), (GDP, "W", {2017: 50})],
            fill_map=[("W", "alone")],
        ),
        "flow = 'aid' AND side = 'paid' AND year <> 2019 OR flow = 'remittances' AND side = 'paid' AND economy = 'T'",
        "flow year economy amount basis",
        [
            ("aid", 2017, "W", None, "none"),
            ("aid", 2023, "A", 10e6, "own"),
            ("aid", 2023, "B", 40e6, "group"),
            ("aid", 2023, "T", 30e6, "group"),
            ("aid", 2023, "W", 5e6, "world"),
            ("remittances", 2023, "T", 3e6, "pair"),
        ],
    ),
    # The share of GDP is 0.1 in 2021 and 0.3 in 2023. It is undefined in 2019, when GDP is zero.
    "gdp_guided_interpolation": Case(
        {
            "indicator_panel": [
                (AID_PAID, "A", {2019: 7, 2021: 1, 2023: 9}),
                (GDP, "A", {2019: 0, 2020: 5, 2021: 10, 2023: 30, 2024: 50}),
            ]
        },
        "year >= 2019",
        "year value origin",
        [
            (2019, 7, "observed"),
            (2020, None, "missing"),
            (2021, 1, "observed"),
            (2022, 4, "guided"),
            (2023, 9, "observed"),
            (2024, 15, "guided"),
        ],
    ),
    # The chain-link ratios are 4 / 16 for 2000 and 1 / 2 for 1995, where C is excluded for being 0. 1990 has no link.
    "backcast_leading_gaps": Case(
        {
            "indicator_panel": [
                (GDP, "A", {2001: 80}),
                (GDP, "B", {1995: 1, 2000: 2, 2001: 6}),
                (GDP, "C", {1995: 0, 2000: 2, 2001: 10}),
            ],
            "fill_map": [(economy, "g") for economy in "ABC"],
        },
        "economy = 'A'",
        "year anchor_year value",
        [(1990, 2001, None), (1995, 2001, 10), (2000, 2001, 20)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future of the result rows per selected case. Jobs run concurrently, as one job leaves most cores idle."""

    def run_case(job: Callable, case: Case, input_dir) -> list[tuple]:
        return to_sorted_rows(
            job(spark, write_tables(input_dir, **case.tables)).where(case.where),
            *case.columns.split(),
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                run_case,
                discover_jobs()[name],
                CASES[name],
                tmp_path_factory.mktemp(name),
            )
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_rows(results, name):
    assert results[name].result() == [pytest.approx(row) for row in CASES[name].rows]
