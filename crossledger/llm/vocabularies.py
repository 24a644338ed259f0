"""Helpers for locating and reading tokenizer files."""

import os

from pyspark.sql import SparkSession

from crossledger.storage.folders import Folder

# Sample text for validating a splitting strategy. It covers the boundary cases that tokenizers handle differently.
PROBE_TEXT = "  It's 12,345.6 (or more)  \n\n they'LL say: x1y'z!?  \t naïve,é 中文 a_b-c\r\n  ▁a ▁ b   "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file on the driver. Its contents are sent to the executors, so they need no local copy."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    folder, _, name = path.rpartition("/")
    return Folder(spark, folder).read(name)
