"""Streaming jobs that incrementally update regional accounts and totals as revisions arrive.

Mappings and other static tables are assumed not to change. If they do, restart with a new ``output_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import (
    ACCOUNT_INDICATORS,
    BENCHMARK_YEARS,
    FLOW_INDICATORS,
    UPCOMING_YEAR,
    LATEST_VERSION,
    WEIGHTS,
)
from crossledger.functions.numbers import finite, to_millions
from crossledger.operators.exact_sums import compute_net_change, row_parts_to_value
from crossledger.operators.reshape import latest_per_key, union_by_name
from crossledger.operators.revisions import RELEASE_ORDER
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.figures import (
    OVERRIDE_SLOTS,
    FLOW_SLOTS,
    PANEL_FLOW_SLOTS,
    overridden,
)
from crossledger.plans.accounts.measures import compute_accounts
from crossledger.plans.accounts.publish import cross_versions_and_years
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import CELL_KEYS
from crossledger.storage.loads import START_LABEL, LoadStore, Table, hash_partitioning
from crossledger.storage.observations import ObservationStore
from crossledger.storage.output import Output
from crossledger.storage.published import PublishedAccounts
from crossledger.storage.running_sums import compute_sum_updates, define_sums_table
from crossledger.storage.workspace import materialize
from crossledger.streaming.feeds import (
    DEFAULT_BATCHES,
    process_available_batches,
    open_feed,
)

_FIGURES = (*WEIGHTS, *FLOW_SLOTS)

# Source values per economy and year, as in ``FlowBuild.sources``.
SOURCES = Table(
    "sources",
    "economy string, year int, fill_group string, regions array<struct<version: string, region: string>>, "
    + ", ".join(f"{name} double" for name in (*_FIGURES, *OVERRIDE_SLOTS)),
    keys=("economy", "year"),
    partition=hash_partitioning("economy"),
)

# A pool groups economies with the same peer group, region, and pattern of nulls and signs. Imputation,
# balancing and flooring are all linear within a pool, so the build can treat its sums as a single economy.
_POOL_KEYS = {
    "year": "int",
    "fill_group": "string",
    "regions": "array<struct<version: string, region: string>>",
    "signs": "string",
}
POOLS = define_sums_table("pools", **_POOL_KEYS, figure="string")

MEMBERS = Table(
    "members", "economy string, region string", partition=hash_partitioning("economy")
)

# The latest release of each cell, with the region it rolls up to.
REGION_CELLS = Table(
    "cells",
    "economy string, indicator string, year int, released_at timestamp, revision_id bigint, value double,"
    " region string",
    keys=CELL_KEYS,
    partition=hash_partitioning("economy"),
)
TOTALS = define_sums_table("totals", region="string", indicator="string", year="int")


def stream_regional_accounts(
    spark: SparkSession,
    data_dir: str,
    version: str = LATEST_VERSION,
    years: Sequence[int] = BENCHMARK_YEARS[-2:],
    new_year: int = UPCOMING_YEAR,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update one version's published accounts, initialized from the panel.

    Each batch is merged into the stored series, and only the affected series are re-interpolated. The sums
    by peer group, region and sign are updated by subtracting those economies' old values and adding the new
    ones. The accounts are then fully republished from the sums, since balancing lets one revision affect every region.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    inputs.check_schemas()
    feed_df = open_feed(inputs, "indicator_revisions", output, inbox, batches)
    regions = inputs.classification(version)
    pairs = cross_versions_and_years([version], years)
    published_accounts = PublishedAccounts(spark, output.path("accounts"))
    panel = inputs.panel.only(*ACCOUNT_INDICATORS).with_year(new_year)
    base_build = FlowBuild(inputs.replacing(panel=panel), years, regions)
    store_path = output.path(
        f"account_observations/{version}-{'-'.join(map(str, base_build.years))}"
    )
    store = ObservationStore(
        spark, store_path, panel.axis, base_build.years, derived=[SOURCES, POOLS]
    )
    if not store.loads.has(START_LABEL):
        sources_df = base_build.sources.dropna(subset="fill_group")
        store.start_from(
            panel,
            {
                SOURCES: sources_df,
                POOLS: compute_net_change(
                    [*_POOL_KEYS, "figure"], _to_pool_terms(sources_df)
                ),
            },
        )

    def compute_derived_updates(series_df: DataFrame) -> dict[Table, DataFrame]:
        before_df, after_df = _get_sources_before_and_after(store.loads, series_df)
        return {
            SOURCES: after_df,
            POOLS: compute_sum_updates(
                store.loads, POOLS, _to_pool_terms(after_df), _to_pool_terms(before_df)
            ),
        }

    def publish() -> None:
        published_accounts.publish(
            compute_accounts(
                base_build.with_sources(_pools_to_sources(store.loads.read(POOLS)))
            ),
            pairs,
        )

    revisions_df = feed_df.where(F.col("indicator").isin(*ACCOUNT_INDICATORS))
    process_available_batches(
        revisions_df,
        store.loads,
        lambda batch_df, label: store.merge(batch_df, label, compute_derived_updates),
        then=publish,
    )
    if not published_accounts.complete_pairs().issuperset(pairs):
        publish()
    return published_accounts.read(pairs)


def stream_regional_totals(
    spark: SparkSession,
    data_dir: str,
    version: str = LATEST_VERSION,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain regional totals, in millions, over the latest release of every flow value in the feed.

    Each batch reads only the cells it revises and applies the difference between old and new values to the totals.
    The sums are exact, so a very large value that is later corrected leaves no residual rounding error.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    feed_df = open_feed(inputs, "indicator_revisions", output, inbox, batches)
    store = LoadStore(
        spark,
        output.path(f"regional_totals/{version}"),
        [MEMBERS, REGION_CELLS, TOTALS],
    )
    store.start_from({MEMBERS: inputs.classification(version).members})

    def update_totals(batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(latest_per_key(batch_df, CELL_KEYS, RELEASE_ORDER))
        with_region_df = incoming_df.join(
            store.read_matching(MEMBERS, incoming_df.select("economy")), "economy"
        )
        existing_df = store.read_matching(
            REGION_CELLS, incoming_df.select(*CELL_KEYS)
        ).join(incoming_df, list(CELL_KEYS), "left_semi")
        existing_df = materialize(existing_df)
        merged_df = materialize(
            latest_per_key(
                union_by_name([existing_df, with_region_df]), CELL_KEYS, RELEASE_ORDER
            )
        )
        store.commit(
            label,
            {
                REGION_CELLS: merged_df,
                TOTALS: compute_sum_updates(store, TOTALS, merged_df, existing_df),
            },
        )

    flows_df = feed_df.where(F.col("indicator").isin(*FLOW_INDICATORS))
    process_available_batches(
        flows_df.select(*CELL_KEYS, *RELEASE_ORDER, finite("value").alias("value")),
        store,
        update_totals,
    )
    grouped_totals = (
        store.read(TOTALS).where("terms > 0").groupBy("region", "indicator", "year")
    )
    return grouped_totals.agg(
        F.sum("terms").alias("economies"),
        to_millions(F.sum(row_parts_to_value())).alias("value"),
    )


def _get_sources_before_and_after(
    store: LoadStore, series_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the source rows of the affected economies, before and after applying the revised series."""
    indicator_by_col = WEIGHTS | PANEL_FLOW_SLOTS
    cells_df = series_df.select("economy", "indicator", F.inline("filled"))
    # Wrap each value in a struct to distinguish "revised to null" from "not revised".
    pivot_exprs = (
        F.max(F.when(F.col("indicator") == code, F.struct("value"))).alias(name)
        for name, code in indicator_by_col.items()
    )
    updates_df = cells_df.groupBy(*SOURCES.keys).agg(
        F.struct(*pivot_exprs).alias("news")
    )
    joined_df = materialize(
        store.read_matching(SOURCES, series_df.select("economy")).join(
            updates_df, list(SOURCES.keys)
        )
    )
    updated_cols = {
        name: F.expr(f"if(news.{name} IS NULL, {name}, news.{name}.value)")
        for name in indicator_by_col
    }
    return joined_df.drop("news"), joined_df.withColumns(updated_cols).drop("news")


def _to_pool_terms(sources_df: DataFrame) -> DataFrame:
    """Apply overrides and unpivot economies with a non-null population into ``figure``/``value`` rows keyed by pool."""
    signs = F.concat_ws(
        ",",
        *(
            F.coalesce(F.signum(name).cast("int").cast("string"), F.lit(""))
            for name in _FIGURES
        ),
    )
    eligible_df = overridden(sources_df).dropna(subset="population")
    keyed_df = eligible_df.withColumns(
        {"signs": signs, "regions": F.coalesce("regions", F.array())}
    )
    return keyed_df.unpivot(list(_POOL_KEYS), list(_FIGURES), "figure", "value")


def _pools_to_sources(pools_df: DataFrame) -> DataFrame:
    """Pivot the pool sums into one source row per pool."""
    sum_exprs = (
        F.sum(F.when(F.col("figure") == name, F.col("value"))).alias(name)
        for name in _FIGURES
    )
    pivoted_df = (
        pools_df.where("terms > 0")
        .withColumn("value", row_parts_to_value())
        .groupBy(*_POOL_KEYS)
        .agg(*sum_exprs)
    )
    return materialize(pivoted_df).withColumns(
        dict.fromkeys(OVERRIDE_SLOTS, F.lit(None).cast("double"))
    )
