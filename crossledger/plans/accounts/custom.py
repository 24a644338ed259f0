"""Jobs that run the build pipeline with user-supplied series or peer groups."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import (
    BENCHMARK_YEARS,
    CONSTANT_PRICE_GDP,
    LATEST_VERSION,
    POPULATION,
    SIDES,
)
from crossledger.functions.numbers import to_millions, total
from crossledger.operators.balancing import Imbalance, floor_amounts
from crossledger.operators.imputation import RatioFill
from crossledger.operators.mappings import (
    normalize_fill_map,
    validate_entries,
    get_invalid_entries,
)
from crossledger.operators.regions import REGION_KEYS, explode_regions
from crossledger.operators.reshape import unpivot_sides, empty_df, union_by_name
from crossledger.plans.accounts.build import FlowBuild, AlignedSeries
from crossledger.plans.accounts.measures import compute_accounts
from crossledger.plans.quarantine import run_with_quarantine, find_invalid_map_entries
from crossledger.sources.inputs import Inputs
from crossledger.sources.readers import InputTable
from crossledger.storage.output import Output, log_report
from crossledger.storage.workspace import materialize


class Request(NamedTuple):
    """A single indicator or a paid/received pair, and the weight indicator used to impute missing values."""

    name: str
    series: tuple[str, ...]
    weight: str

    @classmethod
    def parse(cls, text: str) -> "Request":
        """Parse a request of the form ``NAME:SERIES:WEIGHT`` or ``NAME:PAID,RECEIVED:WEIGHT``."""
        name, series, weight = text.split(":")
        return cls(name, tuple(series.split(",")), weight)


class PeerMap(NamedTuple):
    """A named Parquet, ORC or CSV table that maps ``economy`` to ``fill_group``."""

    name: str
    path: str

    @classmethod
    def parse(cls, text: str) -> "PeerMap":
        """Parse a peer map of the form ``NAME=PATH``."""
        name, path = text.split("=", 1)
        return cls(name, path)


DEFAULT_REQUESTS = (
    Request("labour", ("XL.WORK.HEAD",), POPULATION),
    Request("stakes", ("XF.STAK.NETT",), CONSTANT_PRICE_GDP),
    Request("trade", ("XT.BGHT.AWAY", "XT.SOLD.AWAY"), CONSTANT_PRICE_GDP),
)

_TRIAL_SCHEMA = (
    "candidate string, year int, measure string, ordinal int, region string, value double, base_value double,"
    " economies bigint, base_economies bigint"
)


def custom_series_build(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[Request] = DEFAULT_REQUESTS,
    years: Sequence[int] | None = None,
    peer_map: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the requested panel series or pairs into regional tables, in millions, for every version.

    Series and weights are gap-filled over time, without overrides. All economies with the weight and a peer group
    are included, and missing values are imputed from peers and counted in ``estimated``. Pairs are then balanced and
    floored, and their imbalance is reported. Each request overwrites only its own partition of ``custom_series``.
    """
    names = [request.name for request in requests]
    if not names or not all(names) or len(set(names)) < len(names):
        raise ValueError(
            "there must be at least one request, and each needs a name of its own"
        )
    if any(len(request.series) not in (1, len(SIDES)) for request in requests):
        raise ValueError("a request names one series, or a paid and a received one")
    inputs = Inputs(spark, data_dir, peer_map)
    output = Output(spark, output_dir)
    codes = sorted(
        {code for request in requests for code in (*request.series, request.weight)}
    )
    slots = {code: f"series_{index}" for index, code in enumerate(codes)}
    aligned = AlignedSeries(
        inputs,
        years or inputs.panel.axis,
        inputs.regions,
        {slot: code for code, slot in slots.items()},
    )

    def build_request_struct(request: Request) -> Column:
        """Build a request's struct. A single series fills both sides, which leaves its donors and ratios unchanged."""
        columns = {
            "paid": request.series[0],
            "rec": request.series[-1],
            "weight": request.weight,
        }
        return F.struct(
            F.lit(request.name).alias("request"),
            *(F.col(slots[columns[n]]).alias(n) for n in columns),
        )

    invalid_entries = find_invalid_map_entries(inputs.fill_map, inputs.regions)
    sources = run_with_quarantine(
        output, lambda: aligned.sources, map_entries=invalid_entries
    )
    long_df = sources.select(
        "year",
        "fill_group",
        "regions",
        F.inline(F.array(*map(build_request_struct, requests))),
    )
    imputer = RatioFill(
        long_df.dropna(subset=["fill_group", "weight"]),
        {SIDES: "weight"},
        ["request", "fill_group", "year"],
    )

    pair_names = [request.name for request in requests if len(request.series) > 1]
    is_pair = F.col("request").isin(pair_names)
    imbalance = Imbalance(imputer.group_totals, request=pair_names, year=aligned.years)
    log_report(
        "world payments over receipts",
        imbalance.report.select("request", "year", "scale"),
    )
    output.replace_partitions("reports/custom_balance", imbalance.report, ["request"])
    balanced = floor_amounts(imbalance.balance(imputer.filled.where(is_pair)))
    single_cols = {
        "side": F.lit("single"),
        "amount": F.col("paid"),
        "imputed": F.col("paid_imputed"),
    }
    single_df = imputer.filled.where(~is_pair).withColumns(single_cols)
    amounts = explode_regions(
        union_by_name(
            [
                unpivot_sides(balanced, amount="{side}", imputed="{side}_imputed"),
                single_df,
            ]
        )
    )

    sums = amounts.groupBy(*REGION_KEYS, "request", "side", "year").agg(
        to_millions(total("amount")).alias("value"),
        F.count_if("imputed").alias("estimated"),
    )
    dimensions = {"request": names, "side": [*SIDES, "single"], "year": aligned.years}
    is_valid_side = is_pair == F.col("side").isin(*SIDES)
    dense_df = inputs.regions.complete(
        sums, ["value", "estimated"], **dimensions
    ).where(is_valid_side)
    result_df = dense_df.select(
        "request", "side", "version", "year", "ordinal", "region", "value", "estimated"
    )
    return output.replace_partitions("custom_series", result_df, ["request"]).where(
        F.col("request").isin(names)
    )


def peer_map_trial(
    spark: SparkSession,
    data_dir: str,
    peer_maps: Sequence[PeerMap] | None = None,
    version: str = LATEST_VERSION,
    years: Sequence[int] = BENCHMARK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the accounts with each candidate peer map and compare them with the baseline ``fill_map``.

    A candidate replaces ``fill_map`` when imputing both GDP and flows, and is balanced on its own totals.
    ``economies`` counts a region's members that have a GDP under that candidate. Without ``peer_maps``, the regions
    of each ``region_map`` version are used as candidate peer groups. Invalid candidate entries are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    regions = inputs.classification(version)
    candidates = _read_candidate_maps(inputs, peer_maps)
    if not candidates:
        return empty_df(spark, _TRIAL_SCHEMA)
    # Trial 0 is the baseline map from data_dir. All trials are built as editions within the same Spark jobs.
    maps = [
        df.withColumn("trial", F.lit(n))
        for n, df in enumerate([inputs.fill_map, *candidates.values()])
    ]
    build = FlowBuild(
        inputs.replacing(fill_map=union_by_name(maps)),
        years,
        regions,
        editions={"trial": range(len(maps))},
    )

    def compute_trials() -> DataFrame:
        keys = ["trial", "year", "region"]
        member_counts = (
            explode_regions(build.weights.dropna(subset="gdp"))
            .groupBy(*keys)
            .agg(F.count("*").alias("economies"))
        )
        return materialize(
            compute_accounts(build)
            .join(member_counts, keys, "left")
            .fillna(0, subset=["economies"])
        )

    entries = union_by_name(
        normalize_fill_map(df).withColumn("version", F.lit(name))
        for name, df in candidates.items()
    )
    invalid_entries = get_invalid_entries(
        validate_entries(entries, None)
    ).withColumnRenamed("version", "candidate")
    trials = run_with_quarantine(
        output, compute_trials, candidate_entries=invalid_entries
    )
    join_keys = ["year", "measure", "ordinal", "region"]
    baseline = trials.where("trial = 0").selectExpr(
        *join_keys, "value AS base_value", "economies AS base_economies"
    )
    candidate = F.get(F.lit(list(candidates)), F.col("trial") - 1).alias("candidate")
    comparison = trials.where("trial > 0").join(baseline, join_keys)
    return comparison.select(
        candidate, *join_keys, "value", "base_value", "economies", "base_economies"
    )


def _read_candidate_maps(
    inputs: Inputs, peer_maps: Sequence[PeerMap] | None
) -> dict[str, DataFrame]:
    if peer_maps is None:
        mappings = inputs.regions.region_map.withColumnRenamed("region", "fill_group")
        versions = sorted(
            version for (version,) in mappings.select("version").distinct().collect()
        )
        return {
            version: mappings.where(F.col("version") == version).drop("version")
            for version in versions
        }
    if len(dict(peer_maps)) < len(peer_maps):
        raise ValueError("each peer map needs a name of its own")
    return {
        name: InputTable.at(inputs.spark, path, "fill_map").read()
        for name, path in peer_maps
    }
