"""Pipeline stages from the raw extracts to each economy's reconciled payments and receipts.

Each source is scanned once. A single shuffle by economy then co-locates its population, GDP,
manual overrides, flows, peer group and regions. Later stages shuffle only aggregates,
never the individual rows of a large peer group or region.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.catalog import FLOWS, SIDES, WEIGHTS
from crossledger.functions.codes import recode
from crossledger.functions.numbers import floor_at_zero, total
from crossledger.operators.balancing import (
    Imbalance,
    compute_balancing_factors,
    floor_amounts,
)
from crossledger.operators.imputation import RatioFill
from crossledger.operators.interpolation import interpolate_at_years
from crossledger.operators.mappings import unique_label_or_null
from crossledger.operators.regions import Classification, explode_regions
from crossledger.operators.reshape import (
    unpivot_sides,
    cross_join_values,
    union_by_name,
)
from crossledger.operators.series import CellReader, first_in_slot, explode_years
from crossledger.plans.accounts import figures
from crossledger.plans.accounts.figures import (
    OVERRIDE_SLOTS,
    FLOW_SLOTS,
    PANEL_FLOW_SLOTS,
)
from crossledger.sources.inputs import Inputs
from crossledger.storage.workspace import materialize

# Key columns that identify a peer group after unpivoting to one row per side.
SIDE_PEER_KEYS = ("flow", "side", "year", "fill_group")


class AlignedSeries:
    """Each economy's series at ``years``, pivoted to columns and combined with its peer group.

    Three options attach extra data to each economy, avoiding later joins and scans:

    ``regions``
        Adds the economy's ``regions`` under this classification to each row.
    ``columns``
        Panel indicators to include, gap-filled over time and keyed by output column name.
    ``editions``
        The key columns, with their values, that distinguish multiple editions of each panel series.
        Editions are built independently within the same Spark jobs.
    """

    def __init__(
        self,
        inputs: Inputs,
        years: Iterable[int],
        regions: Classification | None = None,
        columns: Mapping[str, str] | None = None,
        editions: Mapping[str, Sequence] | None = None,
    ):
        self.inputs = inputs
        self.years = list(inputs.panel.positions(years))
        self.regions = regions
        self.editions = dict(editions or {})
        self._columns = dict(columns or {})
        if not self.years:
            raise ValueError("a build needs at least one year")

    @cached_property
    def sources(self) -> DataFrame:
        """Source values per economy and year, with the economy's ``fill_group`` if it has one."""
        return explode_years(self._economies, list(self._arrays()), self.years)

    @cached_property
    def _economies(self) -> DataFrame:
        keys = ["economy", *self.editions]
        agg_exprs = self._gathered()
        combined_df = union_by_name(
            map(
                self._in_every_edition, [*self._series(), self.inputs.fill_map.dropna()]
            )
        )
        economies = combined_df.groupBy(*keys).agg(
            *(column.alias(name) for name, column in agg_exprs.items())
        )
        if self.regions:
            economies = economies.join(
                self._in_every_edition(self.regions.placements), keys, "left"
            )
        return materialize(economies)

    def _series(self) -> list[DataFrame]:
        return [figures.panel_series(self.inputs.panel, self._columns, self.years)]

    def _arrays(self) -> dict[str, Column]:
        return {slot: first_in_slot(slot) for slot in self._columns}

    def _gathered(self) -> dict[str, Column]:
        return {"fill_group": unique_label_or_null("fill_group"), **self._arrays()}

    def _in_every_edition(self, df: DataFrame) -> DataFrame:
        return cross_join_values(
            df,
            **{
                key: values
                for key, values in self.editions.items()
                if key not in df.columns
            },
        )


class WeightBuild(AlignedSeries):
    """Population and GDP of every economy in ``years``, with missing GDP imputed from peers."""

    @cached_property
    def weights(self) -> DataFrame:
        """Economies with a population and a peer group. ``gdp_imputed`` flags imputed GDP."""
        return self._gdp_fill.filled

    @cached_property
    def _gdp_fill(self) -> RatioFill:
        return RatioFill(
            _get_eligible_sources(self.sources),
            {("gdp",): "population"},
            ["fill_group", "year", *self.editions],
        )

    def _series(self) -> list[DataFrame]:
        return [
            figures.panel_series(
                self.inputs.panel, WEIGHTS | self._columns, self.years
            ),
            figures.build_override_series(self.inputs.overrides, self.years),
        ]

    def _arrays(self) -> dict[str, Column]:
        return {
            slot: first_in_slot(slot)
            for slot in (*WEIGHTS, *OVERRIDE_SLOTS, *self._columns)
        }


class IndicatorBuild(WeightBuild):
    """Weights that are computed once and can then be combined with any subset of ``indicators``.

    An economy's indicators are stored in one map column, so the query plan doesn't grow with their number.
    """

    def __init__(self, inputs: Inputs, years: Iterable[int], indicators: Sequence[str]):
        super().__init__(inputs, years)
        self._indicators = indicators

    def weights_with(self, columns: Mapping[str, str]) -> DataFrame:
        """Return ``weights`` plus gap-filled indicators. ``columns`` maps column names to indicator codes."""
        economies = self._economies.withColumns(
            {name: F.col("series")[code] for name, code in columns.items()}
        )
        sources = explode_years(
            economies.drop("series"), [*self._arrays(), *columns], self.years
        )
        return self._gdp_fill.fill(_get_eligible_sources(sources))

    def _series(self) -> list[DataFrame]:
        interpolated = interpolate_at_years(
            self.inputs.panel.only(*WEIGHTS.values(), *self._indicators), self.years
        )
        slot = recode("indicator", {code: name for name, code in WEIGHTS.items()})
        return [
            interpolated.rows.withColumn("slot", slot),
            figures.build_override_series(self.inputs.overrides, self.years),
        ]

    def _gathered(self) -> dict[str, Column]:
        series_map = F.expr(
            "map_from_entries(collect_set(struct(indicator, cells)) FILTER (WHERE indicator IS NOT NULL))"
        )
        return super()._gathered() | {"series": series_map}


class FlowBuild(WeightBuild):
    """The four flows of every economy in ``years``, at each stage of their reconciliation.

    Each stage is computed lazily and reused by downstream stages. A stage has one row per flow,
    economy and year, with ``fill_group``, ``population``, ``gdp``, ``paid`` and ``rec``.
    Construction fails fast if either source has no column for a requested year.

    If ``note`` is given, rows also include ``paid_note``, ``rec_note`` and ``gdp_note``, read from the source
    cells, and ``gdp_imputed``. ``gdp_note`` is null for manually overridden GDP.
    """

    def __init__(
        self,
        inputs: Inputs,
        years: Iterable[int],
        regions: Classification | None = None,
        note: CellReader | None = None,
        **options: Mapping,
    ):
        inputs.check_schemas(
            ["indicator_panel", "bop_series", "manual_overrides", "fill_map"]
        )
        super().__init__(inputs, inputs.bop.positions(years), regions, **options)
        self._notes = {"note": note} if note else {}

    def with_sources(self, sources: DataFrame) -> "FlowBuild":
        """Return a new build that uses the given ``sources``. The DataFrame is read multiple times."""
        build = FlowBuild(self.inputs, self.years, self.regions, editions=self.editions)
        build.sources = sources
        return build

    @property
    def peers(self) -> list[str]:
        """Key columns of the peer groups that share an imputation ratio."""
        return ["fill_group", "flow", "year", *self.editions]

    @cached_property
    def reported(self) -> DataFrame:
        """Reported amounts of each economy with a GDP and a peer group, including those that reported nothing."""
        fields = [*SIDES, *(f"{side}_{note}" for side in SIDES for note in self._notes)]
        flows = figures.unpivot_flows(
            self.weights.where(F.col("gdp").isNotNull()), fields
        )
        if self._notes:
            flows = flows.withColumn(
                "gdp_note", F.when(F.isnull("entered_gdp"), F.col("gdp_note"))
            )
        return flows.drop(
            *([] if self._notes else ["gdp_imputed"]), *OVERRIDE_SLOTS, *self._columns
        )

    @cached_property
    def own_ratios(self) -> DataFrame:
        """One row per ``side`` with a reported ``amount`` and a positive GDP, plus the amount-to-GDP ``ratio``."""
        amounts = unpivot_sides(self.reported.where(F.col("gdp") > 0), amount="{side}")
        return amounts.where(F.col("amount").isNotNull()).withColumn(
            "ratio", F.try_divide("amount", "gdp")
        )

    @cached_property
    def estimated(self) -> DataFrame:
        """Amounts with missing sides imputed from peers reporting both, flagged ``paid_imputed`` or ``rec_imputed``."""
        return self._peer_fill.filled

    @cached_property
    def imbalance(self) -> Imbalance:
        """World totals after imputation, and the scaling factors that balance them."""
        return Imbalance(
            self._peer_fill.group_totals, flow=FLOWS, year=self.years, **self.editions
        )

    @cached_property
    def reconciled(self) -> DataFrame:
        """Amounts with both sides scaled to the mean of their world totals, then floored at 0."""
        return floor_amounts(self.imbalance.balance(self.estimated))

    def side_by_side(self, flows: Sequence[str] = FLOWS) -> DataFrame:
        """Return the reconciled amounts in wide format: one row per economy and year, with ``<flow>_<side>`` columns."""
        slice_keys = ["year", *self.editions]
        members = self.weights.dropna(subset="gdp")
        pair_weights = {
            tuple(f"{flow}_{side}" for side in SIDES): "gdp" for flow in flows
        }
        imputer = RatioFill(members, pair_weights, ["fill_group", *slice_keys])
        factors = {}
        for pair in pair_weights:
            factors.update(
                zip(pair, compute_balancing_factors(*map(total, pair)).values())
            )
        # Safe to broadcast: there is one row of factors per year and edition, regardless of data size.
        factors_df = imputer.group_totals.groupBy(*slice_keys).agg(
            *(factors[slot].alias(f"{slot}_factor") for slot in factors)
        )
        scaled_cols = (
            floor_at_zero(F.col(slot) * F.col(f"{slot}_factor")).alias(slot)
            for slot in factors
        )
        return imputer.filled.join(F.broadcast(factors_df), slice_keys).select(
            *members.drop(*FLOW_SLOTS).columns, *scaled_cols
        )

    @property
    def placed(self) -> DataFrame:
        """Reconciled amounts, exploded to one row per ``version`` that maps the economy to a listed ``region``."""
        return explode_regions(self.reconciled)

    @cached_property
    def _peer_fill(self) -> RatioFill:
        return RatioFill(self.reported, {SIDES: "gdp"}, self.peers)

    def _series(self) -> list[DataFrame]:
        slots = WEIGHTS | PANEL_FLOW_SLOTS | self._columns
        return [
            figures.panel_series(self.inputs.panel, slots, self.years, **self._notes),
            figures.build_override_series(self.inputs.overrides, self.years),
            figures.compensation_series(self.inputs.bop, self.years, **self._notes),
        ]

    def _arrays(self) -> dict[str, Column]:
        note_cols = {
            f"{slot}_{note}": first_in_slot(slot, note)
            for slot in ("gdp", *FLOW_SLOTS)
            for note in self._notes
        }
        return (
            super()._arrays()
            | {slot: first_in_slot(slot) for slot in FLOW_SLOTS}
            | note_cols
        )


def _get_eligible_sources(sources: DataFrame) -> DataFrame:
    return figures.overridden(sources).dropna(subset=["population", "fill_group"])
