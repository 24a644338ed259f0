"""Storage for published accounts: a table partitioned by version, year and measure, and its CSV exports."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from crossledger.catalog import MEASURES, SIDES
from crossledger.concurrency import run_together
from crossledger.operators.reshape import empty_df
from crossledger.sources.schemas import to_ddl
from crossledger.storage.journal import Journal

# Accounts are published per (classification version, year) pair.
VersionYear = tuple[str, int]

ACCOUNT_KEYS = {
    "version": "string",
    "year": "int",
    "measure": "string",
    "ordinal": "int",
    "region": "string",
}

# Preserve whitespace and use spreadsheet-compatible quoting.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"parquet": {}, "orc": {}, "json": {}, "csv": _CSV_OPTIONS}


def in_pairs(pairs: Iterable[VersionYear]) -> Column:
    """Return a predicate matching rows in any of the given (version, year) pairs."""
    condition = F.lit(False)
    for version, version_pairs in groupby(sorted(pairs), itemgetter(0)):
        condition |= (F.col("version") == version) & F.col("year").isin(
            [year for _, year in version_pairs]
        )
    return condition


class PublishStatus:
    """Tracks the completed (version, year) pairs under a path, so a partial write is never treated as complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, f"{path}/_status")

    def complete_pairs(self) -> set[VersionYear]:
        """Return the pairs whose latest publish completed successfully."""
        return set(map(tuple, self._journal.latest() or []))

    @contextmanager
    def replacing(self, pairs: Iterable[VersionYear]) -> Iterator[None]:
        """Mark the pairs as incomplete until the ``with`` block exits without an error."""
        pairs = set(pairs)
        completed_pairs = self.complete_pairs()
        if pairs & completed_pairs:
            self._journal.record(sorted(completed_pairs - pairs))
        yield
        self._journal.record(sorted(completed_pairs | pairs))


class PublishedAccounts:
    """The accounts table stored at ``path``. ``figures`` maps value column names to their types."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        figures: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ):
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"accounts can be stored as {sorted(_FORMAT_OPTIONS)}, not as {file_format}"
            )
        self._spark = spark
        self._path = path
        self._columns = ACCOUNT_KEYS | dict(figures or {"value": "double"})
        self._format = file_format
        self._status = PublishStatus(spark, path)

    def publish(self, accounts_df: DataFrame, pairs: Iterable[VersionYear]) -> None:
        """Overwrite the partitions for ``pairs``, then mark them complete. Other pairs are left unchanged."""
        pairs = set(pairs)
        df = accounts_df.where(in_pairs(pairs)).select(*self._columns)
        with self._status.replacing(pairs):
            _partition_writer(df, "measure").save(
                self._path, self._format, **_FORMAT_OPTIONS[self._format]
            )

    def complete_pairs(self) -> set[VersionYear]:
        """Return the pairs whose latest publish completed successfully."""
        return self._status.complete_pairs()

    def read(self, pairs: Iterable[VersionYear] | None = None) -> DataFrame:
        """Read the rows for ``pairs``, defaulting to all completed pairs."""
        pairs = sorted(self.complete_pairs() if pairs is None else pairs)
        if not pairs:
            return empty_df(self._spark, to_ddl(self._columns))
        df = self._spark.read.load(
            self._path,
            self._format,
            to_ddl(self._columns),
            **_FORMAT_OPTIONS[self._format],
        )
        return _restore_empty_strings(df).where(in_pairs(pairs)).select(*self._columns)


def write_sheets(
    accounts_df: DataFrame, path: str, pairs: Iterable[VersionYear]
) -> None:
    """Write one CSV sheet per measure, partitioned by version and year.

    Each sheet has the header ``Regions,Paid`` or ``Regions,Rec`` and is sorted in region list order.
    Existing sheets for the same pairs are overwritten; other pairs are left unchanged. ``PublishStatus``
    records which pairs have a consistent set of six sheets. ``accounts_df`` is read once per side, so it
    should be materialized.
    """

    def write_side(side: str) -> None:
        measures = [
            measure
            for measure, (_, measure_side) in MEASURES.items()
            if measure_side == side
        ]
        sheets_df = accounts_df.where(
            F.col("measure").isin(measures)
        ).withColumnsRenamed(
            {"measure": "sheet", "region": "Regions", "value": side.title()}
        )
        _partition_writer(sheets_df, "sheet", "ordinal").save(
            path, "csv", **_CSV_OPTIONS
        )

    with PublishStatus(accounts_df.sparkSession, path).replacing(pairs):
        run_together(
            accounts_df.sparkSession, *(partial(write_side, side) for side in SIDES)
        )


def read_sheets(
    spark: SparkSession, path: str, pairs: Iterable[VersionYear]
) -> DataFrame:
    """Read the CSV sheets for ``pairs``, with columns version, year, sheet, position, region and value."""
    pairs = set(pairs)
    if incomplete_pairs := sorted(pairs - PublishStatus(spark, path).complete_pairs()):
        raise ValueError(
            f"the sheets of {incomplete_pairs} were not written to the end; export them again"
        )
    schema = "region string, value double, version string, year int, sheet string"
    lines_df = _restore_empty_strings(
        spark.read.load(path, "csv", schema, **_CSV_OPTIONS)
    ).where(in_pairs(pairs))
    # Each sheet is a single non-splittable file, so the generated IDs increase in line order.
    numbered_df = lines_df.withColumn("line", F.monotonically_increasing_id())
    sheet_window = Window.partitionBy("version", "year", "sheet").orderBy("line")
    return numbered_df.withColumn("position", F.row_number().over(sheet_window)).drop(
        "line"
    )


def _restore_empty_strings(rows: DataFrame) -> DataFrame:
    """Replace null versions and regions with empty strings.

    Spark reads empty partition values and CSV fields as null, but these columns are never null when written.
    """
    return rows.fillna("", subset=["version", "region"])


def _partition_writer(
    rows: DataFrame, measure: str, *drop_cols: str
) -> DataFrameWriter:
    """Return a dynamic-overwrite writer that produces one file per partition, sorted in region list order.

    One file is enough because a partition has only one row per region.
    """
    partition_cols = ["version", "year", measure]
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    sorted_df = (
        rows.repartition(num_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols, "ordinal")
        .drop(*drop_cols)
    )
    return (
        sorted_df.write.partitionBy(*partition_cols)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
