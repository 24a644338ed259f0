"""Column expressions for parsing CSV lines whose schema isn't known at planning time.

``from_csv`` requires a single schema for all rows and tolerates malformed quoting, but each downloaded
export has its own header and malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossledger.functions.numbers import finite

# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, stripping any leading byte-order mark (BOM)."""
    without_bom = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.split(F.replace(without_bom, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(quoted_fields, _unquote)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent. Return null if invalid or non-finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
