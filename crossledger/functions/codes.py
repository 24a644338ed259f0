"""Column expressions for parsing and normalizing series and economy codes."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossledger.functions.numbers import as_column

# The dot-separated fields of a balance-of-payments series code.
SERIES_CODE_FIELDS = ("economy", "entry", "item", "currency", "frequency")


def is_valid_series_code(code: Column | str) -> Column:
    """Check that a code has exactly the expected number of fields, including empty ones."""
    num_dots = F.length(code) - F.length(F.replace(code, F.lit(".")))
    return num_dots == len(SERIES_CODE_FIELDS) - 1


def get_code_field(code: Column | str, field: str) -> Column:
    """Extract the named field from a well-formed series code."""
    prefix = F.substring_index(code, ".", SERIES_CODE_FIELDS.index(field) + 1)
    return F.substring_index(prefix, ".", -1)


def strip_economy_prefix(code: Column | str) -> Column:
    """Remove the first field of a series code: ``AB.DB_T.D1.USD.A`` becomes ``DB_T.D1.USD.A``."""
    return F.substr(code, F.instr(code, ".") + 1)


def normalize_code(code: Column | str) -> Column:
    """Fix common data entry errors by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def recode(code: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a code in ``mapping``, returning null if it is unmapped."""
    code = as_column(code)
    return F.coalesce(
        *(F.when(code == old, new) for old, new in mapping.items()), F.lit(None)
    )
