"""A job's output directory: result tables, reports and quarantined input rows."""

import logging
from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from crossledger.storage.workspace import new_scratch_folder

log = logging.getLogger(__name__)


def log_report(title: str, report_df: DataFrame) -> None:
    """Collect and log a small report, such as one row per year, if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        for row in report_df.sort(*report_df.columns).collect():
            log.info(
                "%s: %s",
                title,
                ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )


class Output:
    """Named Parquet tables under ``root``, or under a new scratch directory if ``root`` is ``None``.

    Only these tables are overwritten. The root directory and its other contents are left unchanged.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = (root or new_scratch_folder(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return it, read back from storage."""
        return self._write(name, rows, partition_by, "static")

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the full table."""
        return self._write(name, rows, partition_by, "dynamic")

    def save_model(self, name: str, model: MLWritable) -> None:
        """Write a fitted model to ``models/<name>``."""
        model.write().overwrite().save(self.path(f"models/{name}"))

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write run metrics to ``reports/<name>``."""
        return self.save(f"reports/{name}", rows)

    def set_aside(self, name: str, rows: DataFrame) -> DataFrame:
        """Write invalid input rows to ``quarantine/<name>`` and log a warning if there are any."""
        quarantined_df = self.save(f"quarantine/{name}", rows)
        if count := quarantined_df.count():
            log.warning(
                "set aside %d rows in %s", count, self.path(f"quarantine/{name}")
            )
        return quarantined_df

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
    ) -> DataFrame:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        log.info("wrote %s", self.path(name))
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(*rows.columns)
        )
