"""Regional accounts of cross-border income, built from incomplete annual indicators on Spark."""

__version__ = "0.1.0"
