"""The holdout set: economies excluded from training so that every run can measure its accuracy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Economies whose code ends in one of these letters are held out, about a fifth of the total.
HELD_OUT_SUFFIXES = ("B", "C", "D", "F")


def is_held_out(economy: Column | str = "economy") -> Column:
    """Return whether an economy is in the holdout set."""
    return F.right(economy, F.lit(1)).isin(*HELD_OUT_SUFFIXES)
