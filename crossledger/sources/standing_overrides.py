"""Default overrides, used when the data directory has no ``manual_overrides`` table."""

from pyspark.sql import DataFrame, SparkSession

from crossledger.catalog import GDP, POPULATION
from crossledger.sources.schemas import COLUMNS, to_ddl

# Taiwan's GDP in dollars and its population, by benchmark year. The indicator source omits both.
TAIWAN = "TWN"
TAIWAN_FIGURES = {
    2004: (346900000000, 22700000),
    2007: (406900000000, 22958000),
    2011: (484000000000, 23268760),
    2014: (535300000000, 23491977),
    2017: (591700000000, 23674547),
    2019: (613510000000, 23773881),
    2023: (756590000000, 23424442),
}


def get_default_overrides(spark: SparkSession) -> DataFrame:
    """Return the default overrides with the ``manual_overrides`` schema."""
    cells = [
        (indicator, TAIWAN, year, float(value))
        for year, values in TAIWAN_FIGURES.items()
        for indicator, value in zip((GDP, POPULATION), values)
    ]
    rows = [(entry_id, *cell) for entry_id, cell in enumerate(cells, start=1)]
    return spark.createDataFrame(rows, to_ddl(COLUMNS["manual_overrides"]))
