"""Streaming jobs that monitor the revision feed for volume, anomalies and flow completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import ACCOUNT_INDICATORS, BENCHMARK_YEARS, PANEL_FLOWS, SIDES
from crossledger.functions.codes import recode
from crossledger.functions.instants import SECONDS_PER_DAY, utc_date
from crossledger.functions.numbers import finite
from crossledger.operators.imputation import is_donor
from crossledger.operators.interpolation import interpolate
from crossledger.operators.reshape import union_by_name
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import CELL_KEYS
from crossledger.storage.loads import (
    LoadStore,
    Table,
    hash_partitioning,
    month_partitioning,
)
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize
from crossledger.streaming.feeds import (
    DEFAULT_BATCHES,
    process_available_batches,
    open_feed,
)

PAIR_ARRIVALS = Table(
    "pairs",
    "flow string, economy string, year int, first_paid_at timestamp, first_rec_at timestamp, complete_at timestamp",
    keys=("economy", "flow", "year"),
    partition=hash_partitioning("economy"),
)

# Duplicates are exact copies, so deduplication only needs to scan the partition for the same release month.
SEEN_REVISIONS = Table(
    "seen",
    "revision_id bigint, release_day date",
    partition=month_partitioning("release_day"),
)
RELEASE_COUNTS = Table(
    "counts",
    "release_day date, indicator string, deliveries bigint, revisions bigint, withdrawals bigint, late bigint",
    keys=("release_day", "indicator"),
)

ALERTS = Table(
    "alerts",
    "revision_id bigint, indicator string, economy string, year int, value double, baseline double,"
    " baseline_origin string, reason string, release_day date",
    partition=month_partitioning("release_day"),
)
BASELINES = Table(
    "baselines",
    "economy string, indicator string, year int, baseline double, baseline_origin string",
    partition=hash_partitioning("economy"),
)

# A revision is late if it first arrives more than a day after its release.
LATE_AFTER_MICROS = SECONDS_PER_DAY * 1_000_000


def stream_pair_completion(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Track when each side of a flow first arrived and when the pair became complete.

    A flow can only be an imputation donor once both sides are present. The delay between them is unbounded,
    so each batch's earliest arrival times are merged with the stored ones. No state is kept on the executors.
    """
    output = Output(spark, output_dir)
    store = LoadStore(spark, output.path("pair_completion"), [PAIR_ARRIVALS])
    flow_by_indicator = {
        code: flow for flow, codes in PANEL_FLOWS.items() for code in codes
    }
    side_by_indicator = {
        code: side for codes in PANEL_FLOWS.values() for code, side in zip(codes, SIDES)
    }
    keys = list(PAIR_ARRIVALS.keys)
    arrival_cols = [f"first_{side}_at" for side in SIDES]

    def get_first_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.min(name).alias(name) for name in arrival_cols)
        )

    def upsert_arrivals(batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(get_first_arrivals(batch_df))
        existing_df = store.read_matching(
            PAIR_ARRIVALS, incoming_df.select(*keys)
        ).join(incoming_df, keys, "left_semi")
        complete_at = F.when(is_donor(arrival_cols), F.greatest(*arrival_cols))
        store.commit(
            label,
            {
                PAIR_ARRIVALS: get_first_arrivals(
                    union_by_name([existing_df, incoming_df])
                ).withColumn("complete_at", complete_at)
            },
        )

    feed_df = open_feed(
        Inputs(spark, data_dir), "indicator_revisions", output, inbox, batches
    )
    flows_df = feed_df.where(
        F.col("indicator").isin(*flow_by_indicator) & finite("value").isNotNull()
    )
    arrival_exprs = (
        F.when(recode("indicator", side_by_indicator) == side, F.col("received_at"))
        for side in SIDES
    )
    process_available_batches(
        flows_df.withColumns(
            {
                "flow": recode("indicator", flow_by_indicator),
                **dict(zip(arrival_cols, arrival_exprs)),
            }
        ),
        store,
        upsert_arrivals,
    )
    return store.read(PAIR_ARRIVALS)


def stream_release_counts(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count deliveries, distinct revisions, withdrawals and late arrivals by release day and indicator.

    Duplicates are detected no matter how long after the first delivery they arrive. Seen revision IDs
    are stored in a table, so they can grow without adding to executor state.
    """
    output = Output(spark, output_dir)
    store = LoadStore(
        spark, output.path("release_counts"), [SEEN_REVISIONS, RELEASE_COUNTS]
    )
    keys = list(RELEASE_COUNTS.keys)

    def update_counts(batch_df: DataFrame, label: str) -> None:
        seen_ids_df = _read_stored_ids(
            store, SEEN_REVISIONS, batch_df.select("*", "release.*")
        ).withColumn("is_new", F.lit(False))
        incoming_df = batch_df.groupBy("revision_id").agg(
            F.count("*").alias("deliveries"), F.max("release").alias("release")
        )
        revisions_df = materialize(
            incoming_df.join(seen_ids_df, "revision_id", "left").fillna(
                True, subset=["is_new"]
            )
        )
        increments_df = revisions_df.selectExpr(
            "release.release_day",
            "release.indicator",
            "deliveries",
            "bigint(is_new) AS revisions",
            "bigint(is_new AND release.withdrawn) AS withdrawals",
            "bigint(is_new AND release.late) AS late",
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in keys
        )
        counts_df = (
            increments_df.unionByName(store.read(RELEASE_COUNTS))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        new_ids_df = revisions_df.where("is_new").select(
            "revision_id", "release.release_day"
        )
        updated_counts_df = counts_df.join(
            increments_df.select(*keys).distinct(), keys, "left_semi"
        )
        store.commit(
            label, {SEEN_REVISIONS: new_ids_df, RELEASE_COUNTS: updated_counts_df}
        )

    release_struct = F.struct(
        utc_date("released_at").alias("release_day"),
        "indicator",
        finite("value").isNull().alias("withdrawn"),
        (
            F.unix_micros("received_at") - F.unix_micros("released_at")
            > LATE_AFTER_MICROS
        ).alias("late"),
    )
    feed_df = open_feed(
        Inputs(spark, data_dir), "indicator_revisions", output, inbox, batches
    )
    process_available_batches(
        feed_df.select("revision_id", release_struct.alias("release")),
        store,
        update_counts,
    )
    return store.read(RELEASE_COUNTS)


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.25,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per revision that withdraws an input to the accounts or deviates too far from its baseline.

    The baseline is the panel's gap-filled value in a benchmark year, and ``tolerance`` is the maximum
    relative deviation from it. Each revision is evaluated independently, even if it has been superseded.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    feed_df = open_feed(inputs, "indicator_revisions", output, inbox, batches)
    store = LoadStore(spark, output.path("revision_alerts"), [BASELINES, ALERTS])
    panel = inputs.distinct_panel.only(*ACCOUNT_INDICATORS)
    years = [year for year in BENCHMARK_YEARS if year in panel.axis]
    interpolated_df = interpolate(panel, years).dropna(subset="value")
    store.start_from(
        {
            BASELINES: interpolated_df.withColumnsRenamed(
                {"value": "baseline", "origin": "baseline_origin"}
            )
        }
    )

    value = F.col("value")
    baseline = F.col("baseline")
    exceeds_tolerance = F.abs(value - baseline) > F.abs(baseline) * tolerance
    reason = F.when(value.isNull(), "withdrawn").when(exceeds_tolerance, "moved")

    def append_alerts(batch_df: DataFrame, label: str) -> None:
        with_baseline_df = batch_df.join(
            store.read_matching(BASELINES, batch_df.select(*CELL_KEYS)), list(CELL_KEYS)
        )
        alerts_df = materialize(
            with_baseline_df.withColumn("reason", reason)
            .dropna(subset="reason")
            .distinct()
        )
        store.commit(
            label,
            {
                ALERTS: alerts_df.join(
                    _read_stored_ids(store, ALERTS, alerts_df),
                    "revision_id",
                    "left_anti",
                )
            },
        )

    monitored_df = feed_df.where(
        F.col("indicator").isin(*ACCOUNT_INDICATORS) & F.col("year").isin(years)
    )
    release_cols = finite("value").alias("value"), utc_date("released_at").alias(
        "release_day"
    )
    process_available_batches(
        monitored_df.select("revision_id", *CELL_KEYS, *release_cols),
        store,
        append_alerts,
    )
    return store.read(ALERTS).drop("release_day")


def _read_stored_ids(
    store: LoadStore, table: Table, revisions_df: DataFrame
) -> DataFrame:
    """Read the revision IDs in ``table`` that match ``revisions_df``. The result may include other stored IDs too."""
    return store.read_matching(
        table, revisions_df.select("revision_id", "release_day")
    ).select("revision_id")
