"""Lazy access to the input tables in a data directory."""

import copy
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from crossledger.concurrency import run_together
from crossledger.operators.regions import Classification
from crossledger.operators.series import SeriesTable
from crossledger.sources.readers import InputTable
from crossledger.sources.schemas import COLUMNS, SERIES_KEYS
from crossledger.sources.standing_overrides import get_default_overrides

# Input tables used to build the accounts.
ACCOUNT_TABLES = (
    "indicator_panel",
    "bop_series",
    "manual_overrides",
    "fill_map",
    "region_map",
    "region_set",
)

ADDITIVE_UNITS = ("persons", "dollars")


class Inputs:
    """The input tables in ``data_dir``. ``peer_map`` is an optional path to a table that replaces ``fill_map``."""

    def __init__(self, spark: SparkSession, data_dir: str, peer_map: str | None = None):
        self.spark = spark
        self.stored = {name: InputTable(spark, data_dir, name) for name in COLUMNS}
        if peer_map:
            self.stored["fill_map"] = InputTable.at(spark, peer_map, "fill_map")

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        return self.stored[name].read()

    def replacing(self, **replacements: object) -> "Inputs":
        """Return a copy with any of ``panel``, ``bop``, ``fill_map``, ``regions`` or ``versions`` replaced."""
        inputs = copy.copy(self)
        vars(inputs).update(replacements)
        return inputs

    def check_schemas(self, tables: Sequence[str] = ACCOUNT_TABLES) -> None:
        """Raise ``ValueError`` if a required column in any of the tables is missing or has the wrong type."""
        required_tables = [
            name for name in tables if name != "manual_overrides" or self._has_overrides
        ]
        run_together(
            self.spark, *(self.stored[name].check_schema for name in required_tables)
        )

    @cached_property
    def panel(self) -> SeriesTable:
        """Annual indicators by economy."""
        return SeriesTable.from_wide(self.table("indicator_panel"), SERIES_KEYS)

    @cached_property
    def distinct_panel(self) -> SeriesTable:
        """The source panel deduplicated by series key. Deduplicating in wide format avoids a sort."""
        return SeriesTable.from_wide(
            self.table("indicator_panel").dropDuplicates(list(SERIES_KEYS)), SERIES_KEYS
        )

    @cached_property
    def bop(self) -> SeriesTable:
        """Annual balance-of-payments series, in millions."""
        series = SeriesTable.from_wide(self.table("bop_series"), ["series_code"])
        return series.with_rows(series.rows.select("series_code", "indicator", "cells"))

    @cached_property
    def overrides(self) -> DataFrame:
        """Manual overrides, or the defaults if the table does not exist."""
        return (
            self.table("manual_overrides")
            if self._has_overrides
            else get_default_overrides(self.spark)
        )

    @cached_property
    def revisions(self) -> DataFrame:
        """Values released after the panel was extracted."""
        return self.table("indicator_revisions")

    @cached_property
    def fill_map(self) -> DataFrame:
        """The mapping from economy to peer group."""
        return self.table("fill_map")

    @cached_property
    def regions(self) -> Classification:
        """All versions of the regional classification."""
        return Classification(self.table("region_map"), self.table("region_set"))

    @cached_property
    def versions(self) -> list[str]:
        """The classification versions that have a region list."""
        return sorted(
            row.version
            for row in self.table("region_set").select("version").distinct().collect()
        )

    def classification(self, *versions: str) -> Classification:
        """Filter the classification to ``versions``. Raise ``ValueError`` if any has no region list."""
        if unknown := sorted(set(versions) - set(self.versions)):
            raise ValueError(
                f"there is no region list for {unknown}; the versions are {self.versions}"
            )
        return self.regions.only(*versions)

    @cached_property
    def catalog(self) -> list[Row]:
        """The known indicators with their ``unit`` and ``fill_by`` weight, collected to parameterise query plans."""
        return self.table("indicator_catalog").collect()

    @property
    def additive_indicators(self) -> list[str]:
        """The indicators whose values can be summed across economies."""
        return sorted(
            entry.indicator for entry in self.catalog if entry.unit in ADDITIVE_UNITS
        )

    @property
    def _has_overrides(self) -> bool:
        return self.stored["manual_overrides"].file_format is not None
