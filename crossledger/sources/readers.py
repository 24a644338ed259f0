"""Read input tables stored as ``<name>.parquet``, ``<name>.orc`` or ``<name>.csv``.

Each path may be a single file or a directory of files.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.operators.series import find_year_columns
from crossledger.sources.schemas import (
    COLUMNS,
    HEADER_ALIASES,
    MISSING_VALUE_MARKERS,
    QUARTER_HEADER,
    WIDE_TABLES,
    to_ddl,
)
from crossledger.storage.folders import Folder

# Supported formats and their reader options, in lookup order. CSV columns are read as strings and
# resolved by name, so that codes are preserved verbatim and a region called NA isn't parsed as null.
FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": True, "escape": '"', "enforceSchema": False, "mode": "FAILFAST"},
}


class InputTable:
    """Reader for the table ``name`` in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._folder = data_dir
        self._name = name
        self._options: dict[str, object] = {}

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        name: str,
        file_format: str | None = None,
        **options: object,
    ) -> "InputTable":
        """Create a reader for an explicit ``path``, using the schema of table ``name``.

        Unless specified, the format is inferred from the file extension and falls back to Parquet.
        """
        table = cls(spark, path, name)
        extension = path.rstrip("/").rpartition(".")[2]
        table.path, table.file_format = path, file_format or (
            extension if extension in FORMATS else "parquet"
        )
        table._options = options
        return table

    @cached_property
    def file_format(self) -> str | None:
        """The detected file format, or ``None`` if the table is not in the data directory."""
        folder = Folder(self._spark, self._folder)
        return next((fmt for fmt in FORMATS if folder.has(f"{self._name}.{fmt}")), None)

    @cached_property
    def path(self) -> str:
        """The path to the table."""
        if self.file_format is None:
            raise FileNotFoundError(
                f"{self._folder} has no table {self._name} in any of the formats {list(FORMATS)}"
            )
        return f"{self._folder}/{self._name}.{self.file_format}"

    def read(self) -> DataFrame:
        """Read the table with exactly its declared schema. Raise ``ValueError`` on a schema mismatch."""
        if self.file_format == "csv":
            return self._stored.select(
                *(
                    self._from_text(name, dtype)
                    for name, dtype in self._declared.items()
                )
            )
        self.check_schema()
        return self._spark.read.load(
            self.path, self.file_format, to_ddl(self._declared), **self._options
        )

    def check_schema(self) -> None:
        """Raise ``ValueError`` if a declared column is missing or has the wrong type.

        Without this check, reading with an explicit schema would silently fill a missing column with nulls.
        """
        source_df = self.read() if self.file_format == "csv" else self._stored
        actual_types = {name.lower(): dtype for name, dtype in source_df.dtypes}
        errors = [
            f"{name} is {actual_types.get(name.lower(), 'missing')} but should be {dtype}"
            for name, dtype in self._declared.items()
            if actual_types.get(name.lower()) != dtype
        ]
        if errors:
            raise ValueError(f"{self._name}: {'; '.join(errors)}")

    @cached_property
    def _stored(self) -> DataFrame:
        return self._spark.read.load(
            self.path, self.file_format, **FORMATS[self.file_format], **self._options
        )

    @cached_property
    def _declared(self) -> dict[str, str]:
        if self._name not in WIDE_TABLES:
            return COLUMNS[self._name]
        source_cols = self._stored.columns
        period_cols = [
            *find_year_columns(source_cols).values(),
            *filter(QUARTER_HEADER.fullmatch, source_cols),
        ]
        return COLUMNS[self._name] | dict.fromkeys(period_cols, "double")

    def _from_text(self, name: str, dtype: str) -> Column:
        return resolve_sheet_column(self._stored, self._name, name, dtype)


def resolve_sheet_column(
    df: DataFrame, table_name: str, name: str, dtype: str = "string"
) -> Column:
    """Resolve a CSV column by name or header alias and cast it to ``dtype``. Raise ``ValueError`` if missing."""
    header_lookup = {header.lower(): header for header in df.columns}
    source_name = next(
        filter(
            None, map(header_lookup.get, (name.lower(), *HEADER_ALIASES.get(name, ())))
        ),
        None,
    )
    if source_name is None:
        raise ValueError(f"{table_name}: {name} is missing but should be {dtype}")
    raw_col = F.col(f"`{source_name}`")
    typed_col = (
        raw_col
        if dtype == "string"
        else F.when(~F.trim(raw_col).isin(*MISSING_VALUE_MARKERS), raw_col).cast(dtype)
    )
    return typed_col.alias(name)
