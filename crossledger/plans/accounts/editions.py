"""Jobs for new editions of the accounts: adding a classification and decomposing the change between editions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, LATEST_VERSION, LATEST_YEAR, MEASURES
from crossledger.functions.numbers import total
from crossledger.operators.regions import Classification
from crossledger.operators.reshape import cross_join_values
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.measures import row_measure_columns
from crossledger.plans.accounts.publish import cross_versions_and_years, build_accounts
from crossledger.sources.inputs import Inputs
from crossledger.sources.version_sheets import read_version_sheets
from crossledger.storage.output import Output
from crossledger.storage.published import VersionYear, PublishedAccounts
from crossledger.storage.versions import AddedVersionStore
from crossledger.storage.workspace import materialize

BRIDGE_STEPS = (
    "old_value",
    "dropped",
    "moved_out",
    "moved_in",
    "added",
    "growth",
    "new_value",
)


def add_version(
    spark: SparkSession,
    data_dir: str,
    version: str,
    map_sheet: str,
    list_sheet: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Add a classification from a CSV mapping and an ordered CSV region list, and publish its accounts.

    The mapping has columns ``economy`` and ``Regions``, and the list has ``Regions``. Both are stored in
    ``output_dir``, where later publishing jobs look up the version by name. Other versions are unaffected, and
    the job is idempotent for the same sheets. Invalid mapping entries are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    if not version or version in inputs.versions:
        raise ValueError(f"the new version needs a name other than {inputs.versions}")
    sheets = read_version_sheets(spark, version, map_sheet, list_sheet)
    regions = Classification(
        materialize(sheets.region_map), materialize(sheets.region_set)
    )
    published = PublishedAccounts(spark, output.path("accounts"))
    version_store = AddedVersionStore(output)
    requested = cross_versions_and_years([version], years)
    completed = published.complete_pairs()
    is_stored = version_store.holds(version, regions)
    # If the sheets of an existing version have changed, all its published years are stale and must be rebuilt.
    pending = (
        set(requested) - completed
        if is_stored
        else {*requested, *(pair for pair in completed if pair[0] == version)}
    )
    if pending:
        accounts = build_accounts(
            inputs.replacing(regions=regions, versions=[version]),
            sorted(pending),
            output,
        )
        published.publish(accounts, pending)
    if not is_stored:
        version_store.add(version, regions)
    return published.read(requested)


def edition_bridge(
    spark: SparkSession,
    data_dir: str,
    old: VersionYear = ("v11c", 2017),
    new: VersionYear = (LATEST_VERSION, LATEST_YEAR),
) -> DataFrame:
    """Decompose the change in each regional value from one version and year to another, in millions.

    ``new_value`` is ``old_value`` minus the old amounts of members that were ``dropped`` or ``moved_out``, plus those
    of members that ``moved_in``, the new amounts of ``added`` members, and the ``growth`` of all current members that
    previously had a region. Regions are matched across versions by code.
    """
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(inputs, [old[1], new[1]], inputs.classification(old[0], new[0]))

    def get_region_amounts(version: str, year: int) -> Column:
        region = F.get(
            F.filter("regions", lambda entry: entry["version"] == version), 0
        )["region"]
        return F.max(
            F.when(
                (F.col("year") == year) & region.isNotNull(),
                F.struct(region.alias("region"), "amounts"),
            )
        )

    accounts = build.side_by_side().withColumn(
        "amounts", F.array(*row_measure_columns().values())
    )
    economies = accounts.groupBy("economy").agg(
        get_region_amounts(*old).alias("old"), get_region_amounts(*new).alias("new")
    )
    by_measure = economies.select(
        "old", "new", F.posexplode(F.lit(list(MEASURES))).alias("index", "measure")
    )
    transitions = by_measure.groupBy(
        "measure", F.col("old.region").alias("was"), F.col("new.region").alias("now")
    ).agg(
        F.expr("sum(old.amounts[index]) AS before"),
        F.expr("sum(new.amounts[index]) AS after"),
    )
    # Emit two rows per transition: one for the old region and one for the new region.
    entries = transitions.selectExpr(
        "measure",
        f"""stack(2,
            was, before, if(now IS NULL, before, NULL), if(now <> was, before, NULL), NULL, NULL, NULL, NULL,
            now, NULL, NULL, NULL, if(now <> was, before, NULL), if(was IS NULL, after, NULL), after - before, after
        ) AS (region, {", ".join(BRIDGE_STEPS)})""",
    )
    key_grid = cross_join_values(
        build.regions.region_set.select("region"), measure=list(MEASURES)
    )
    steps = entries.dropna(subset="region").unionByName(
        key_grid, allowMissingColumns=True
    )
    return steps.groupBy("measure", "region").agg(
        *(total(step).alias(step) for step in BRIDGE_STEPS)
    )
