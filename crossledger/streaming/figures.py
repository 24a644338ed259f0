"""Streaming jobs that maintain current values, interpolated series and downloads.

Each job processes the available data and returns its stored table. Rerunning it with the same
``output_dir`` resumes from the checkpoint. Input is read from ``inbox``, defaulting to the feed in the
data directory. No job uses a watermark, so late-arriving revisions are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import UPCOMING_YEAR, WEIGHTS
from crossledger.functions.numbers import finite
from crossledger.operators.reshape import latest_per_key
from crossledger.operators.revisions import RELEASE_ORDER
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import CELL_KEYS
from crossledger.storage.downloads import DOWNLOAD_TABLES, LEDGER, load_downloads
from crossledger.storage.loads import LoadStore, Table
from crossledger.storage.observations import ObservationStore
from crossledger.storage.output import Output
from crossledger.streaming.feeds import (
    DEFAULT_BATCHES,
    process_available_batches,
    open_feed,
)

CURRENT_VALUES = Table(
    "figures",
    "indicator string, economy string, year int, value double, status string, revision_id bigint,"
    " released_at timestamp",
    keys=CELL_KEYS,
    order=RELEASE_ORDER,
)


def stream_current_values(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest release of each cell. A withdrawn cell keeps its row, with a null value.

    Each batch writes only its own latest releases; the table deduplicates by release order, not arrival order.
    """
    output = Output(spark, output_dir)
    store = LoadStore(spark, output.path("current_values"), [CURRENT_VALUES])
    feed_df = open_feed(
        Inputs(spark, data_dir), "indicator_revisions", output, inbox, batches
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        store.commit(
            label, {CURRENT_VALUES: latest_per_key(batch_df, CELL_KEYS, RELEASE_ORDER)}
        )

    process_available_batches(
        feed_df.withColumn("value", finite("value")).drop("received_at"),
        store,
        upsert_batch,
    )
    return store.read(CURRENT_VALUES)


def stream_interpolated_series(
    spark: SparkSession,
    data_dir: str,
    new_year: int = UPCOMING_YEAR,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the gap-filled population and GDP series, initialized from the panel.

    Series whose cells are all missing or withdrawn are excluded.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    panel = inputs.panel.only(*WEIGHTS.values()).with_year(new_year)
    store = ObservationStore(
        spark, output.path("interpolated_series"), panel.axis, filled_years=panel.axis
    )
    store.start_from(panel)
    feed_df = open_feed(inputs, "indicator_revisions", output, inbox, batches)
    process_available_batches(
        feed_df.where(F.col("indicator").isin(*WEIGHTS.values())),
        store.loads,
        store.merge,
    )
    series_df = store.filled().where(F.array_max("filled.value").isNotNull())
    return series_df.select("indicator", "economy", F.inline("filled"))


def stream_bop_downloads(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest each balance-of-payments export exactly once and return the ledger of per-file results.

    Accepted cells and quarantined rows are stored alongside the ledger.
    """
    output = Output(spark, output_dir)
    store = LoadStore(spark, output.path("downloads"), DOWNLOAD_TABLES)
    feed_df = open_feed(
        Inputs(spark, data_dir), "bop_downloads", output, inbox, batches
    )
    process_available_batches(
        feed_df, store, lambda batch_df, label: load_downloads(store, batch_df, label)
    )
    return store.read(LEDGER)
