"""Test data for three synthetic economies whose accounts are small enough to compute by hand.

All three share one peer group. T's values come only from overrides, and B's GDP is missing. With T as
the donor, B's GDP is imputed as 20 * 400 / 20 = 400. T's flows are then imputed from A and B.
"""

from crossledger.catalog import (
    COMPENSATION_TITLE,
    GDP,
    MEASURES,
    PANEL_FLOWS,
    POPULATION,
)

# (paid, received) amounts per economy, in millions.
_COMPENSATION = {"A": (4, 1), "B": (1, 4)}
_FLOWS = {
    "primary_income": {"A": (2, 4), "B": (8, 1)},
    "remittances": {"A": (1, 10), "B": (4, 10)},
    "aid": {"A": (10, None), "B": (None, 30)},
}

TABLES = {
    "indicator_panel": [
        (POPULATION, "A", {2019: 10}),
        (POPULATION, "B", {2019: 20}),
        (GDP, "A", {2019: 60, 2024: 110}),
        *(
            (indicator, economy, {2019: amount and amount * 1e6})
            for flow, amounts_by_economy in _FLOWS.items()
            for economy, amounts in amounts_by_economy.items()
            for indicator, amount in zip(PANEL_FLOWS[flow], amounts)
        ),
    ],
    "bop_series": [
        ("A.DB_T.D1.USD", COMPENSATION_TITLE, {2023: 99}),
        ("A.DB_T.D1.LOC.A", COMPENSATION_TITLE, {2023: 99}),
        *(
            (f"{economy}.{entry}.D1.USD.A", COMPENSATION_TITLE, {2019: amount})
            for economy, amounts in _COMPENSATION.items()
            for entry, amount in zip(("DB_T", "CD_T"), amounts)
        ),
    ],
    "manual_overrides": [
        (1, GDP, "T", 2023, 7),
        (2, POPULATION, "T", 2023, 10),
        (3, GDP, "T", 2023, 300),
    ],
    "fill_map": [
        ("A", "g"),
        ("B", "g"),
        ("T", "g"),
        ("X", "g"),
        ("X", "h"),
        (None, "g"),
    ],
    "region_map": [
        ("v12", "A", "r1"),
        ("v12", "B", "NA"),
        ("v12", "T", "NA"),
        ("v11c", "A", "r1"),
    ],
    "region_set": [
        ("v12", 2, "r1"),
        ("v12", 1, "NA"),
        ("v12", 3, "r3"),
        ("v11c", 1, "r1"),
    ],
}

# Expected values of the six measures for version v12 in 2023, by region.
EXPECTED_SHEETS = {
    "NA": (17.5, 13.75, 6.5, -1, 0, 20),
    "r1": (2.5, 6.25, -2.5, 5, 20, 0),
    "r3": (0, 0, 0, 0, 0, 0),
}
EXPECTED_ACCOUNTS = sorted(
    (region, *measure_and_value)
    for region, values in EXPECTED_SHEETS.items()
    for measure_and_value in zip(MEASURES, values)
)
