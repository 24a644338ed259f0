"""Small input tables covering the dirty data and edge cases that the jobs must handle.

All economies, figures and corrupted exports here are synthetic test data.
"""

import math
import random
from collections.abc import Iterable

from crossledger.catalog import (
    BENCHMARK_YEARS,
    COMPENSATION_TITLE,
    CONSTANT_PRICE_GDP,
    FLOW_INDICATORS,
    GDP,
    POPULATION,
)
from tests.tables import BOP_YEARS, PANEL_YEARS, QUARTERS, day

NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)

PLAIN_ECONOMIES = [f"E{number:02d}{'BKMPC'[number % 5]}" for number in range(54)]
ECONOMIES = [
    *PLAIN_ECONOMIES,
    "NA",
    "",
    " E01K",
    "e02m",
    "\u00c9X",
    "\U0001d400",
    "\uff21",
    "A.B",
]
INDICATORS = (
    POPULATION,
    GDP,
    CONSTANT_PRICE_GDP,
    *FLOW_INDICATORS,
    "X/1=%",
    "007",
    GDP.lower(),
)
GROUPS = ("NA", "NA", "NA", "all", "world", "", "West", "west ")
REGIONS = ("NA", "NA", "NA", "", 'a,"b"', " north", "south", "2019", "null", "\u00eele")
VERSIONS = ("v11c", "v12", "v 1/b", "")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "indicator_panel": _with_skewed_duplicates(rng, _generate_panel(rng)),
        "bop_series": _with_skewed_duplicates(rng, _generate_bop(rng)),
        "bop_downloads": _generate_downloads(rng),
        "indicator_revisions": _with_skewed_duplicates(rng, _generate_revisions(rng)),
        "manual_overrides": _generate_overrides(rng),
        "fill_map": [
            *_generate_mapping_sheet(rng, GROUPS),
            *((code, code[:-1]) for code in _SPECIAL_CASES),
        ],
        "region_map": [
            (version, *row)
            for version in (*VERSIONS, "draft")
            for row in _generate_mapping_sheet(rng, REGIONS)
        ],
        "region_map_edits": _generate_edits(rng),
        "region_set": _generate_region_lists(rng),
        "indicator_catalog": [
            (POPULATION, "persons", "population"),
            *(
                (code, "dollars", "gdp")
                for code in (GDP, *FLOW_INDICATORS[:3], "unused")
            ),
            (CONSTANT_PRICE_GDP, "Dollars", "GDP"),
            ("X/1=%", None, "population"),
            ("007", "persons", None),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


# Maps economy code to (population, GDP, amount used for every flow). The economies form small
# peer groups, where the group name is the code without its last character.
_SPECIAL_CASES = {
    "nobody1": (0.0, 5e6, 1e3),
    "nobody2": (10.0, None, 2e3),
    "penniless1": (10.0, 0.0, 4e3),
    "penniless2": (10.0, 8e6, None),
    "lonely1": (20.0, 9e6, None),
    **{
        f"twins{number}": (1e3, 1e7, 1e3 * number if number < 8 else None)
        for number in range(10)
    },
}


def _random_value(rng: random.Random, scale: float) -> float | None:
    typical = scale * rng.lognormvariate(0, 0.2)
    return rng.choices(
        [typical, typical * 1e3, -typical, 0.0, rng.choice(NULL_AND_NON_FINITE)],
        [70, 1, 3, 3, 23],
    )[0]


def _series(rng: random.Random, periods: Iterable, scale: float) -> dict:
    periods = list(periods)
    trim_start, trim_end = (
        rng.choice([0, 0, 0, rng.randrange(len(periods))]) for _ in range(2)
    )
    return {
        period: _random_value(rng, scale)
        for period in periods[trim_start : len(periods) - trim_end]
    }


def _with_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate a sample of rows, and add skew by repeating one row to fill about a third of the table."""
    return [*rows, *rng.sample(rows, len(rows) // 20), *[rows[1]] * (len(rows) // 2)]


def _generate_panel(rng: random.Random) -> list[tuple]:
    rows = [
        (indicator, economy, _series(rng, PANEL_YEARS, rng.lognormvariate(16, 1)))
        for economy in ECONOMIES[3:]
        for indicator in INDICATORS
        if rng.random() < 0.88
    ]
    for economy, (population, gdp, amount) in _SPECIAL_CASES.items():
        indicator_values = {POPULATION: population, GDP: gdp} | dict.fromkeys(
            FLOW_INDICATORS, amount
        )
        rows += [
            (indicator, economy, {1995: value})
            for indicator, value in indicator_values.items()
        ]
    return rows


def _generate_bop(rng: random.Random) -> list[tuple]:
    suffixes = (
        "D1.USD.A",
        "D1.LOC.A",
        "D1.USD.Q",
        "PI0.USD.A",
        "D1.USD",
        "D1.USD.A.X",
        "..Q",
    )
    rows = []
    for economy in ECONOMIES:
        for code in (
            f"{economy}.{entry}.{suffix}"
            for entry in ("DB_T", "CD_T")
            for suffix in suffixes
        ):
            title = rng.choices(
                [COMPENSATION_TITLE, f"{COMPENSATION_TITLE} ", None], [18, 1, 1]
            )[0]
            if rng.random() < (0.9 if code.endswith("USD.A") else 0.2):
                rows.append(
                    (
                        code,
                        title,
                        _series(rng, (*BOP_YEARS, *QUARTERS), rng.lognormvariate(2, 1)),
                    )
                )
    return rows


def _generate_downloads(rng: random.Random) -> list[tuple]:
    cells = [
        "1.5",
        " 2 ",
        "-3e2",
        "+.5",
        "7.",
        "",
        "NA",
        "n/a",
        "...",
        '"1,5"',
        '"4"',
        "1e999",
        "NaN",
        "0x1F",
        "1d",
    ]
    contents = [
        None,
        "",
        "<html>502</html>",
        "\nSERIES_CODE,INDICATOR",
        "SERIES_CODE,INDICATOR,2019,YR2019\nx,y,1,2",
    ]
    contents += [
        "SERIES_CODE,INDICATOR",
        "INDICATOR,YRSERIES_CODE\nx,....",
        '"SERIES_CODE,INDICATOR\na,b',
        "\ufeff",
    ]
    for _ in range(12):
        years = rng.sample(["2018", "YR2019", '"2023"', "2025", "2024-Q1", "yr2020"], 4)
        lines = [
            rng.choice(["", "\ufeff"]) + ",".join(["INDICATOR", "SERIES_CODE", *years])
        ]
        for _ in range(rng.randrange(25)):
            title = rng.choice(
                ["", '""', '"Cash, ""kind"""', "Income", 'broken"quote', '"open']
            )
            code = f"{rng.choice(ECONOMIES[:4])}.DB_T.{rng.choice(['D1.USD.A', 'D1.USD.A', 'D1.USD'])}"
            line = ",".join(
                [title, code, *rng.choices(cells, k=rng.choice([4, 4, 4, 4, 3, 5]))]
            )
            lines.append(rng.choices([line, "", " ", lines[-1]], [12, 1, 1, 1])[0])
        contents.append(rng.choice(["\n", "\r\n"]).join(lines))
    files = enumerate([*contents, contents[-1]], start=1)
    return [
        (file_id, "export.csv", day(rng.randrange(4)), content)
        for file_id, content in files
    ]


def _generate_revisions(rng: random.Random) -> list[tuple]:
    years = (*BENCHMARK_YEARS, 2022, 2023, 2023, 2024, 2025, 1993, 24)
    keys = [
        (rng.choice(INDICATORS), rng.choice([*ECONOMIES, "NEW"]), rng.choice(years))
        for _ in range(500)
    ]
    rows = []
    for revision_id in rng.sample(range(-5, 10**6), 1500):
        key = (
            (FLOW_INDICATORS[3], ECONOMIES[5], 2023)
            if rng.random() < 1 / 3
            else rng.choice(keys)
        )
        value = rng.choice(
            [_random_value(rng, 1e7), _random_value(rng, 1e7), 5e6, -0.0]
        )
        released_day = rng.randrange(-720, 1400) / 4
        received_day = released_day + rng.choice([0, 0, 0.5, 1, 1.25, 30])
        status = rng.choice(["final", "estimate", "unknown", None])
        rows.append(
            (revision_id, *key, value, status, day(released_day), day(received_day))
        )
    return rows


def _generate_overrides(rng: random.Random) -> list[tuple]:
    indicators = (POPULATION, POPULATION, GDP, GDP, FLOW_INDICATORS[0])
    years = (*BENCHMARK_YEARS, 2010, 1993)
    return [
        (
            entry_id,
            rng.choice(indicators),
            rng.choice(ECONOMIES[:6]),
            rng.choice(years),
            _random_value(rng, 1e7),
        )
        for entry_id in range(120)
    ]


def _generate_mapping_sheet(rng: random.Random, labels: tuple[str, ...]) -> list[tuple]:
    rows = [
        (economy, rng.choice(labels)) for economy in ECONOMIES if rng.random() < 0.94
    ]
    rows += [
        (rng.choice(ECONOMIES), rng.choice([None, None, "tbd", *labels]))
        for _ in range(8)
    ]
    rows += [(f" {economy.lower()}", "tbd") for economy in PLAIN_ECONOMIES[::2]]
    return _with_skewed_duplicates(
        rng, [*rows, (None, labels[0]), (None, None), ("twins0", None)]
    )


def _generate_edits(rng: random.Random) -> list[tuple]:
    economies = [*ECONOMIES[:12], "twins1"]
    regions = [*REGIONS, None, None, "tbd"]
    return [
        (
            edit_id,
            rng.choice(VERSIONS),
            rng.choice(economies),
            rng.choice(regions),
            day(rng.randrange(3)),
        )
        for edit_id in range(70)
    ]


def _generate_region_lists(rng: random.Random) -> list[tuple]:
    """Generate region lists that each omit a region in use, contain a duplicate and have ordinal gaps."""
    rows = []
    for version in (*VERSIONS, "unmapped"):
        regions = [
            *rng.sample(REGIONS[3:], len(REGIONS) - 4),
            "NA",
            "uninhabited",
            "NA",
        ]
        rows += [(version, 2 * i + 1, region) for i, region in enumerate(regions)]
    return rows
