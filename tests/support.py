"""Helpers for comparing tables and running reference SQL against a data directory."""

import io
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossledger import plain_sql
from crossledger.sources.schemas import COLUMNS


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, sql: str, **table_overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``. ``table_overrides`` adds or replaces tables by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in COLUMNS.keys() - table_overrides.keys():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in table_overrides.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def run_reference_sql(
    data_dir: str,
    name: str,
    query: str = "SELECT * FROM stated",
    **table_overrides: pa.Table,
) -> pa.Table:
    """Run the named ``plain_sql`` statement, or a ``query`` that reads its result from the ``stated`` CTE."""
    return run_sql(
        data_dir,
        f"WITH stated AS ({plain_sql.build_statement(name)}) {query}",
        **table_overrides,
    )


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def count_stored_rows(directory: str) -> int:
    """Count the rows in all Parquet files under a directory, including superseded rows."""
    return sum(pq.read_metadata(path).num_rows for path in get_file_mtimes(directory))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (all by default) as sorted tuples, nulls first, with doubles rounded to 12 significant digits."""
    rows = (df.select(*columns) if columns else df).collect()
    rounded_rows = (
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )
    return sorted(
        rounded_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema. Integers are accepted in double columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert pc.is_null(left).equals(
                pc.is_null(right)
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, err_msg=name
            )
        else:
            assert left.equals(right), f"the values of {name} differ"


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        (
            field.name,
            utc_timestamp_type if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
