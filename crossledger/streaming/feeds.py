"""Helpers for reading a feed as a Parquet file stream and committing its micro-batches to a store."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossledger.sources.inputs import Inputs
from crossledger.sources.readers import InputTable
from crossledger.sources.schemas import COLUMNS, to_ddl
from crossledger.storage.folders import Folder
from crossledger.storage.loads import LoadStore
from crossledger.storage.output import Output

DEFAULT_BATCHES = 3

# Session config key that caps the input bytes per micro-batch, regardless of backlog size.
BATCH_BYTES_SETTING = "spark.crossledger.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30

# A replayed batch is split into one file per core, unless the files would have fewer rows than this.
MIN_FILE_ROWS = 25_000

# By default, Spark silently ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "100000d"

# Per-type defaults that Spark reads for a column missing from a file. These values never occur in a feed.
_MISSING_COLUMN_SENTINELS = {
    "string": "'(no such column)'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.234567890123E307D",
    "timestamp": "TIMESTAMP '1601-02-03 04:05:06.000007Z'",
}


def open_feed(
    inputs: Inputs, table: str, output: Output, inbox: str | None, num_batches: int
) -> DataFrame:
    """Read the files arriving in ``inbox`` as a stream with the declared schema of ``table``.

    Without an inbox, the table is streamed from the data directory. The current backlog is split into
    about ``num_batches`` micro-batches, or more if they would exceed the size limit. A file with a missing
    column or a type mismatch fails the stream before its batch is committed.
    """
    if num_batches < 1:
        raise ValueError("a feed cannot be worked off in fewer than one batch")
    spark = inputs.spark
    inbox = inbox or _prepare_default_inbox(inputs, table, output, num_batches)
    if backlog_bytes := Folder(spark, inbox).size():
        InputTable.at(
            spark, inbox, table, "parquet", recursiveFileLookup=True
        ).check_schema()
    # Files don't split evenly across batches, so add 10% headroom to avoid an extra batch for the remainder.
    max_batch_bytes = min(
        int(1.1 * backlog_bytes / num_batches) + 1,
        int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))),
    )

    schema = StructType.fromDDL(to_ddl(COLUMNS[table]))
    column_errors = []
    for name, data_type in COLUMNS[table].items():
        schema[name].metadata = dict.fromkeys(
            ("EXISTS_DEFAULT", "CURRENT_DEFAULT"), _MISSING_COLUMN_SENTINELS[data_type]
        )
        column_errors.append(
            F.when(
                F.col(name) == F.expr(_MISSING_COLUMN_SENTINELS[data_type]),
                f"{table}: {name} is missing but should be {data_type}",
            )
        )
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": MAX_FILE_AGE,
        "maxBytesPerTrigger": max_batch_bytes,
    }
    first_error = F.coalesce(*column_errors)
    stream_df = spark.readStream.load(inbox, "parquet", schema, **options)
    return stream_df.where(F.assert_true(first_error.isNull(), first_error).isNull())


def process_available_batches(
    stream_df: DataFrame,
    store: LoadStore,
    load_batch: Callable[[DataFrame, str], None],
    then: Callable[[], None] | None = None,
) -> None:
    """Call ``load_batch`` with each available micro-batch and its commit label.

    Spark replays the last batch if the query stopped before checkpointing it. Batches whose label is
    already in the store are skipped, so each is applied exactly once. ``then`` runs after every batch,
    including skipped ones, and must be idempotent. The streaming checkpoint is kept inside the store's
    directory because neither is usable without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not store.has(label):
            load_batch(batch_df, label)
        if then:
            then()

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_progress"
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _prepare_default_inbox(
    inputs: Inputs, table: str, output: Output, num_batches: int
) -> str:
    """Return the directory to stream ``table`` from, staging the table as Parquet if necessary.

    A Parquet directory is streamed in place, regardless of its file count. Spark cannot monitor a single
    file or resolve columns by name in the other formats, so those tables are streamed from a Parquet replay
    directory instead. New rows are appended to it whenever the source files change.
    """
    spark = inputs.spark
    source_table = inputs.stored[table]
    replay_path = output.path(f"replay/{table}")
    replay_folder = Folder(spark, replay_path)
    if (
        source_table.file_format == "parquet"
        and not Folder(spark, source_table.path).is_file()
        and not replay_folder.has("_begun")
    ):
        return source_table.path
    source_df = source_table.read()
    files_df = spark.read.load(
        source_table.path, "binaryFile", recursiveFileLookup=True
    )
    snapshot_marker = f"_edition{files_df.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0]}"
    if not replay_folder.has(snapshot_marker):
        new_rows_df = (
            source_df.exceptAll(
                spark.read.schema(source_df.schema).parquet(replay_path)
            )
            if replay_folder.has("_begun")
            else source_df
        )
        replay_folder.mark("_begun")
        rows_per_batch = math.ceil(source_df.count() / num_batches)
        rows_per_task = max(
            rows_per_batch // spark.sparkContext.defaultParallelism, MIN_FILE_ROWS
        )
        new_rows_df.write.option(
            "maxRecordsPerFile", min(rows_per_batch, rows_per_task)
        ).parquet(replay_path, mode="append")
        replay_folder.mark(snapshot_marker)
    return replay_path
