"""Extract the input series for the accounts from the source tables.

Each series is gap-filled over time as it is read and restricted to the requested years. It is tagged
with a *slot*: the name of the column it becomes when an economy's series are pivoted to wide format.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger import catalog
from crossledger.catalog import FLOWS, SIDES, WEIGHTS
from crossledger.functions.codes import strip_economy_prefix, get_code_field, recode
from crossledger.functions.numbers import MILLION
from crossledger.operators.reshape import union_by_name
from crossledger.operators.series import (
    CellReader,
    SeriesTable,
    pivot_slots,
    explode_years,
)
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import SERIES_KEYS

# Mappings from slot name to source indicator code.
OVERRIDE_SLOTS = {f"entered_{name}": code for name, code in WEIGHTS.items()}
PANEL_FLOW_SLOTS = {
    f"{flow}_{side}": code
    for flow, codes in catalog.PANEL_FLOWS.items()
    for side, code in zip(SIDES, codes)
}

FLOW_SLOTS = tuple(f"{flow}_{side}" for flow in FLOWS for side in SIDES)


def weights_by_year(inputs: Inputs, years: Iterable[int]) -> DataFrame:
    """Return ``population`` and ``gdp`` per economy and year, gap-filled over time and then overridden.

    ``entered_population`` and ``entered_gdp`` hold the manual overrides that were applied.
    """
    years = sorted(set(years))
    slots = [*WEIGHTS, *OVERRIDE_SLOTS]
    series = union_by_name(
        [
            panel_series(inputs.panel, WEIGHTS, years),
            build_override_series(inputs.overrides, years),
        ]
    )
    return overridden(
        explode_years(pivot_slots(series, ["economy"], slots), slots, years)
    )


def build_flow_series(inputs: Inputs, years: Sequence[int]) -> DataFrame:
    """Return one row per economy with both sides of each flow in dollars, as one array over ``years`` per slot."""
    series = union_by_name(
        [
            panel_series(inputs.panel, PANEL_FLOW_SLOTS, years),
            compensation_series(inputs.bop, years),
        ]
    )
    return pivot_slots(series, ["economy"], FLOW_SLOTS)


def panel_series(
    panel: SeriesTable,
    slots: Mapping[str, str],
    years: Sequence[int],
    **notes: CellReader,
) -> DataFrame:
    """Read the panel series for ``slots`` in a single scan. ``notes`` extract extra per-cell values."""
    series = panel.only(*slots.values()).at_years(
        years, lambda cell: cell.filled, **notes
    )
    key_cols = [key for key in panel.keys if key != "indicator"]
    return _assign_slots(series.rows, slots).select(*key_cols, "slot", "cells", *notes)


def build_override_series(overrides: DataFrame, years: Sequence[int]) -> DataFrame:
    """Convert manual population and GDP overrides to series, keeping the latest finite entry per cell."""
    entries = overrides.where(F.col("indicator").isin(*OVERRIDE_SLOTS.values()))
    return _assign_slots(
        SeriesTable.from_long(entries, SERIES_KEYS, years, precedence="entry_id").rows,
        OVERRIDE_SLOTS,
    )


def compensation_series(
    bop: SeriesTable, years: Sequence[int], **notes: CellReader
) -> DataFrame:
    """Return compensation of employees, paid and received, converted from millions to dollars."""
    sides = select_bop_sides(
        bop.only(catalog.COMPENSATION_TITLE), catalog.COMPENSATION_ITEM
    )
    series = sides.at_years(years, lambda cell: cell.filled * MILLION, **notes)
    return series.rows.selectExpr(
        "economy", "'compensation_' || side AS slot", "cells", *notes
    )


def select_bop_sides(bop: SeriesTable, item: str) -> SeriesTable:
    """Select the annual USD series of one balance-of-payments item, adding ``economy`` and ``side``."""
    side_by_suffix = {
        f"{entry}.{item}.USD.A": side for side, entry in catalog.BOP_ENTRIES.items()
    }
    suffix = strip_economy_prefix("series_code")
    return bop.where(suffix.isin(*side_by_suffix)).with_columns(
        economy=get_code_field("series_code", "economy"),
        side=recode(suffix, side_by_suffix),
    )


def overridden(df: DataFrame) -> DataFrame:
    """Replace each source weight with its manual override, where one exists."""
    return df.withColumns(
        {name: F.coalesce(f"entered_{name}", name) for name in WEIGHTS}
    )


def unpivot_flows(df: DataFrame, fields: Sequence[str] = SIDES) -> DataFrame:
    """Unpivot the ``<flow>_<field>`` columns into one row per ``flow``, with a column for each of ``fields``."""
    structs = (
        f"struct('{flow}' AS flow, {', '.join(f'{flow}_{name} AS {name}' for name in fields)})"
        for flow in FLOWS
    )
    id_cols = df.drop(*(f"{flow}_{name}" for flow in FLOWS for name in fields)).columns
    return df.selectExpr(*id_cols, f"inline(array({', '.join(structs)}))")


def _assign_slots(series: DataFrame, slots: Mapping[str, str]) -> DataFrame:
    """Emit one row per slot mapped to each series' indicator. An indicator such as population may map to two."""
    slot_names = F.array(
        *(F.when(F.col("indicator") == code, name) for name, code in slots.items())
    )
    return (
        series.withColumn("slot", F.explode(slot_names))
        .dropna(subset="slot")
        .drop("indicator")
    )
