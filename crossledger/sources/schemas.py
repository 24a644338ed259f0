"""Required columns and Spark types for each input table.

Extra columns, such as free-text notes, are allowed and ignored. The two wide tables also have
one double column per year, detected from the header.
"""

import re

COLUMNS = {
    "indicator_panel": {"indicator": "string", "economy": "string"},
    "bop_series": {"series_code": "string", "indicator": "string"},
    "bop_downloads": {
        "file_id": "bigint",
        "file_name": "string",
        "downloaded_at": "timestamp",
        "content": "string",
    },
    "indicator_revisions": {
        "revision_id": "bigint",
        "indicator": "string",
        "economy": "string",
        "year": "int",
        "value": "double",
        "status": "string",
        "released_at": "timestamp",
        "received_at": "timestamp",
    },
    "manual_overrides": {
        "entry_id": "bigint",
        "indicator": "string",
        "economy": "string",
        "year": "int",
        "value": "double",
    },
    "fill_map": {"economy": "string", "fill_group": "string"},
    "region_map": {"version": "string", "economy": "string", "region": "string"},
    "region_map_edits": {
        "edit_id": "bigint",
        "version": "string",
        "economy": "string",
        "region": "string",
        "edited_at": "timestamp",
    },
    "region_set": {"version": "string", "ordinal": "int", "region": "string"},
    "indicator_catalog": {"indicator": "string", "unit": "string", "fill_by": "string"},
}

WIDE_TABLES = ("indicator_panel", "bop_series")
QUARTER_HEADER = re.compile(r"(?:yr)?([0-9]{4})[_-]q([1-4])", re.IGNORECASE)

# Alternative column headers commonly found in exports and spreadsheets.
HEADER_ALIASES = {
    "economy": ("country code",),
    "indicator": ("indicator code", "series"),
    "fill_group": ("regions",),
    "region": ("regions",),
}

# Strings that represent a missing value in exports.
MISSING_VALUE_MARKERS = ("", "NA", "n/a")

# Economy is the leading key because it is the most selective, so sort comparisons finish sooner.
SERIES_KEYS = ("economy", "indicator")
CELL_KEYS = (*SERIES_KEYS, "year")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
