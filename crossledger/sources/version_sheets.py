"""Read a classification from two CSV files that have no version or ordinal columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossledger.operators.regions import Classification
from crossledger.sources.readers import FORMATS, resolve_sheet_column


def read_version_sheets(
    spark: SparkSession, version: str, map_path: str, list_path: str
) -> Classification:
    """Read a mapping of ``economy`` to ``Regions``, and a ``Regions`` list whose row order defines the ordinals.

    Empty fields become null and all other text is preserved. A list split across several files is read in
    file name order. Raises ``ValueError`` if a required column is missing.
    """
    version_col = F.lit(version).alias("version")
    mapping_df = _read_sheet(spark, map_path, "economy", "region").select(
        version_col, "economy", "region"
    )
    regions_df = (
        _read_sheet(spark, list_path, "region")
        .select("*", version_col)
        .dropna(subset="region")
    )
    ordinal = F.row_number().over(Window.partitionBy("version").orderBy("file", "line"))
    return Classification(
        mapping_df, regions_df.select("version", ordinal.alias("ordinal"), "region")
    )


def _read_sheet(spark: SparkSession, path: str, *col_names: str) -> DataFrame:
    # Fields may contain line breaks. multiLine makes files unsplittable, so ids increase in line order.
    raw_df = spark.read.load(path, "csv", **FORMATS["csv"], multiLine=True)
    columns = (
        F.nullif(resolve_sheet_column(raw_df, path, name), F.lit("")).alias(name)
        for name in col_names
    )
    order_cols = F.col("_metadata.file_path").alias(
        "file"
    ), F.monotonically_increasing_id().alias("line")
    return raw_df.select(*columns, *order_cols)
