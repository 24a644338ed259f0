"""Parse downloaded balance-of-payments exports, using each file's header to locate its columns.

``parse_lines`` parses and validates every file and line. ``get_accepted_cells``, ``get_rejections``
and ``build_file_ledger`` derive their output from its result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.codes import is_valid_series_code
from crossledger.functions.delimited import parse_decimal, split_fields, split_lines
from crossledger.sources.schemas import MISSING_VALUE_MARKERS

# Column headers required in every export.
CODE_HEADER = "SERIES_CODE"
INDICATOR_HEADER = "INDICATOR"

CELL_STATES = ("ok", "missing", "bad")

# Files are split into blocks of this many lines so that large files are parsed in parallel.
BLOCK_LINES = 500


def parse_lines(downloads_df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return one row per file header and one per non-empty data line in files with a valid header.

    Rejected lines have a ``reason`` and keep their raw ``text``. A reason on line 1 rejects the whole
    file, and ``text`` then holds the file content. Accepted lines have a ``series_code``, an
    ``indicator`` and ``cells``, each with a year, a value, a state and, if invalid, its raw text.
    """
    lines_df = _split_numbered_lines(downloads_df, block_lines).withColumn(
        "fields", split_fields(F.col("text"))
    )
    fields, layout = F.col("fields"), F.col("layout")
    code = F.get(fields, layout["code"])
    reason = (
        F.when(F.col("line_no") == 1, F.col("file_reason"))
        .when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) != layout["width"], "field_count")
        .when(~is_valid_series_code(code), "malformed_code")
    )
    is_accepted = (F.col("line_no") > 1) & F.isnull("reason")
    cells = F.transform(
        layout["years"],
        lambda column: _parse_cell(column["year"], F.get(fields, column["index"])),
    )
    return lines_df.withColumn("reason", reason).select(
        "file_id",
        "downloaded_at",
        "line_no",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"),
        F.when(is_accepted, code).alias("series_code"),
        F.when(
            is_accepted, F.nullif(F.get(fields, layout["indicator"]), F.lit(""))
        ).alias("indicator"),
        F.when(is_accepted, F.transform(cells, _validate_cell)).alias("cells"),
    )


def get_accepted_cells(lines_df: DataFrame) -> DataFrame:
    """Explode accepted lines into one row per line and year."""
    keys = ["file_id", "downloaded_at", "line_no", "series_code", "indicator"]
    return lines_df.select(*keys, F.inline("cells")).drop("text")


def get_rejections(lines_df: DataFrame) -> DataFrame:
    """Return rejected files, lines and cells, each with its ``scope``, ``reason`` and ``text``."""
    rejected_lines_df = lines_df.where(F.col("reason").isNotNull()).selectExpr(
        "file_id",
        "line_no",
        "if(line_no = 1, 'file', 'line') AS scope",
        "reason",
        "text",
    )
    bad_cells_df = lines_df.select("file_id", "line_no", F.inline("cells")).where(
        F.col("state") == "bad"
    )
    rejected_cells_df = bad_cells_df.selectExpr(
        "file_id",
        "line_no",
        "year",
        "'cell' AS scope",
        "'not_a_number' AS reason",
        "text",
    )
    return rejected_cells_df.unionByName(rejected_lines_df, allowMissingColumns=True)


def build_file_ledger(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``outcome`` and its line and cell counts."""
    is_header = F.col("line_no") == 1
    return lines_df.groupBy("file_id").agg(
        F.coalesce(F.max(F.when(is_header, F.col("reason"))), F.lit("loaded")).alias(
            "outcome"
        ),
        F.count_if(~is_header & F.isnull("reason")).alias("lines_accepted"),
        F.count_if(~is_header & F.col("reason").isNotNull()).alias("lines_rejected"),
        *(
            _count_cells_in_state(state).alias(f"cells_{state}")
            for state in CELL_STATES
        ),
    )


def _split_numbered_lines(downloads_df: DataFrame, block_lines: int) -> DataFrame:
    content, lines = F.col("content"), F.col("lines")
    headers = F.transform(
        split_fields(lines[0]), lambda name: F.regexp_replace(name, r"\AYR", "")
    )
    file_reason = F.when(content.isNull() | (content == ""), "empty").when(
        F.isnull("layout"), "bad_header"
    )
    files_df = (
        downloads_df.withColumn("lines", split_lines(content))
        .withColumn("names", headers)
        .withColumn("layout", _parse_header_layout(F.col("names")))
        .withColumn("file_reason", file_reason)
        .withColumn(
            "lines", F.when(F.isnull("file_reason"), lines).otherwise(F.array(content))
        )
    )
    metadata_cols = ["file_id", "downloaded_at", "file_reason", "layout"]
    block_starts = F.sequence(F.lit(1), F.size(lines), F.lit(block_lines))
    blocks = F.transform(block_starts, lambda start: F.slice(lines, start, block_lines))
    blocks_df = files_df.select(
        *metadata_cols, F.posexplode_outer(blocks).alias("block", "lines")
    )
    return (
        blocks_df.repartition("file_id", "block")
        .select(
            *metadata_cols, "block", F.posexplode_outer("lines").alias("offset", "text")
        )
        .withColumn("line_no", F.col("block") * block_lines + F.col("offset") + 1)
        .where((F.col("line_no") == 1) | (F.col("text") != ""))
    )


def _parse_header_layout(headers: Column) -> Column:
    """Return the field count and the code, indicator and year column indexes, or null for an invalid header."""
    is_valid = (
        F.array_contains(headers, CODE_HEADER)
        & F.array_contains(headers, INDICATOR_HEADER)
        & (F.size(F.array_distinct(headers)) == F.size(headers))
    )
    columns = F.transform(
        headers,
        lambda name, index: F.struct(
            F.when(name.rlike(r"\A[0-9]{4}\z"), name.try_cast("int")).alias("year"),
            index.alias("index"),
        ),
    )
    layout = F.struct(
        F.size(headers).alias("width"),
        (F.array_position(headers, CODE_HEADER) - 1).cast("int").alias("code"),
        (F.array_position(headers, INDICATOR_HEADER) - 1)
        .cast("int")
        .alias("indicator"),
        F.filter(columns, lambda column: column["year"].isNotNull()).alias("years"),
    )
    return F.when(is_valid, layout)


def _parse_cell(year: Column, text: Column) -> Column:
    return F.struct(
        year.alias("year"),
        parse_decimal(F.trim(text)).alias("value"),
        text.alias("text"),
    )


def _validate_cell(cell: Column) -> Column:
    is_bad = cell["value"].isNull() & ~F.trim(cell["text"]).isin(*MISSING_VALUE_MARKERS)
    state = (
        F.when(cell["value"].isNotNull(), "ok").when(is_bad, "bad").otherwise("missing")
    )
    return cell.withField("text", F.when(is_bad, cell["text"])).withField(
        "state", state
    )


def _count_cells_in_state(state: str) -> Column:
    counts = F.array_size(F.filter("cells", lambda cell: cell["state"] == state))
    return F.coalesce(F.sum(counts), F.lit(0))
