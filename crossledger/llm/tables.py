"""Helpers for reading corpus tables, assigning row keys and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.storage.workspace import new_scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be megabytes and readers buffer a whole row group, so keep row groups small and check their size often.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a composite key of id and text hash. Only duplicate rows share it, even if ids are null or repeated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and return a DataFrame that reads it back.

    The table survives executor loss and supports column pruning. The upstream shuffle files are
    no longer needed, so shuffle cleanup is enabled to free their disk space immediately.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, name)
    with _enable_shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(documents: DataFrame) -> DataFrame:
    """Add a unique ``row`` id: ``doc_id`` if unique and non-null, otherwise a generated id materialized for stability."""
    row_count, distinct_id_count = documents.agg(
        F.count("*"), F.count_distinct(F.col("doc_id").cast("long"))
    ).first()
    if row_count == distinct_id_count:
        return documents.withColumn("row", F.col("doc_id").cast("long"))
    return store(
        documents.withColumn("row", F.monotonically_increasing_id()), "numbered"
    )


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``max_rows`` documents, sampled deterministically by id hash.

    Labels other than 0 and 1 are ignored, and conflicting labels for a document resolve to 1.
    """
    valid_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .where("label IN (0, 1)")
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    return store(
        deduplicated_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows),
        "labels",
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only a caller that found the setting disabled resets it, so concurrent writes never leave it enabled.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
