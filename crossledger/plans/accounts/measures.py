"""Derive the six published measures from flows and aggregate them by region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.catalog import ACCOUNTS, MEASURES
from crossledger.functions.codes import recode
from crossledger.functions.numbers import to_millions, coalesce_zero, total
from crossledger.operators.regions import REGION_KEYS, Classification
from crossledger.plans.accounts.build import FlowBuild

ACCOUNT_COLUMNS = ("version", "year", "measure", "ordinal", "region", "value")


def measure_column_name(measure: str) -> str:
    """Return a measure's column name in wide-format tables, e.g. ``rem_paid``."""
    return f"{measure[:3]}_{measure[3:]}".lower()


def when_flow(flow: str, column: str) -> Column:
    """Return ``column`` for rows of the given flow, and null otherwise."""
    return F.when(F.col("flow") == flow, F.col(column))


def measure_aggregates() -> dict[str, Column]:
    """Return each measure's aggregate expression, in millions, over rows with ``flow``, ``paid`` and ``rec``.

    Each flow is summed before it is subtracted, and the difference is not floored again.
    """
    return {
        measure: sum(
            to_millions(total(when_flow(flow, side))) * sign
            for flow, sign in ACCOUNTS[account].items()
        )
        for measure, (account, side) in MEASURES.items()
    }


def row_measure_columns() -> dict[str, Column]:
    """Return each measure's expression, in millions, for wide-format flow rows. Null amounts are treated as 0."""
    return {
        measure: sum(
            to_millions(coalesce_zero(f"{flow}_{side}")) * sign
            for flow, sign in ACCOUNTS[account].items()
        )
        for measure, (account, side) in MEASURES.items()
    }


def to_measure_terms(amounts_df: DataFrame) -> DataFrame:
    """Map each row's ``flow`` and ``side`` to its ``measure``, and apply the flow's sign to ``amount``."""
    measure_map = {
        f"{flow} {side}": name
        for name, (account, side) in MEASURES.items()
        for flow in ACCOUNTS[account]
    }
    sign_map = {
        flow: sign for flows in ACCOUNTS.values() for flow, sign in flows.items()
    }
    measure = recode(F.concat_ws(" ", "flow", "side"), measure_map)
    return amounts_df.withColumns(
        {"measure": measure, "amount": F.col("amount") * recode("flow", sign_map)}
    )


def to_measures(flows_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate flows by ``group_keys`` and unpivot to six ``measure`` and ``value`` rows per group, in millions."""
    totals_df = flows_df.groupBy(*group_keys).agg(
        *(expr.alias(measure) for measure, expr in measure_aggregates().items())
    )
    return totals_df.unpivot(list(group_keys), list(MEASURES), "measure", "value")


def compute_regional_measures(
    placed: DataFrame, regions: Classification, **dimensions: Sequence
) -> DataFrame:
    """Aggregate economy flows into the six measures for every listed region and combination of ``dimensions``."""
    return regions.complete(
        to_measures(placed, [*REGION_KEYS, *dimensions]),
        ["value"],
        **dimensions,
        measure=list(MEASURES),
    )


def compute_accounts(build: FlowBuild) -> DataFrame:
    """Compute the accounts for every year, version and edition in a build."""
    accounts_df = compute_regional_measures(
        build.placed, build.regions, year=build.years, **build.editions
    )
    return accounts_df.select(*build.editions, *ACCOUNT_COLUMNS)
