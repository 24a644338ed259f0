"""Helpers for running NumPy and Arrow code over a DataFrame in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossledger.storage.folders import Folder
from crossledger.storage.workspace import new_scratch_folder

# Equal-length arrays or lists, keyed by column name.
Columns = Mapping[str, Any]

# Vectorized code uses tens of bytes of memory per byte of text, so these limits bound worker memory.
BATCH_BYTES = 2 << 20
BATCH_ROWS = 4096

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's record batches. It must yield columns matching ``schema``."""
    _configure_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(_task_batches(batches)):
            yield pa.record_batch(_arrays(columns, arrow_schema), arrow_schema.names)

    return rows.mapInArrow(process_partition, schema)


def append_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the computed columns in ``schema``, replacing any existing columns with the same names.

    Columns in ``drop`` are passed to ``compute`` but omitted from the output, which avoids sending text back to the JVM.
    """
    _configure_session(rows.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    passthrough_fields = [
        field for field in rows.schema if field.name.lower() not in excluded_names
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _task_batches(batches):
            arrays = batch.select(passthrough_names).columns + _arrays(
                compute(batch), arrow_schema
            )
            yield pa.record_batch(arrays, passthrough_names + arrow_schema.names)

    return rows.mapInArrow(
        process_partition, StructType(passthrough_fields + added_schema.fields)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete groups, passing each batch and its group offsets.

    ``keys`` must be non-null integer columns. The caller must ensure that every group is small.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            with_previous_row = pa.concat_batches(
                [*(previous[-1:] for previous in pending[-1:]), batch]
            )
            last_group_size = (
                len(with_previous_row) - _get_group_offsets(with_previous_row, keys)[-2]
            )
            if last_group_size < len(with_previous_row):
                complete_groups = pa.concat_batches(
                    [*pending, batch[: len(batch) - last_group_size]]
                )
                pending, batch = [], batch[-last_group_size:]
                yield function(
                    complete_groups, _get_group_offsets(complete_groups, keys)
                )
            pending.append(batch)
        if pending:
            complete_groups = pa.concat_batches(pending)
            yield function(complete_groups, _get_group_offsets(complete_groups, keys))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one row per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each segment of a numeric array to bytes, which Spark transfers as an opaque value."""
    return [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())]


def unpack_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat ``dtype`` array and row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def _get_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _arrays(columns: Columns, arrow_schema: pa.Schema) -> list[pa.Array]:
    return [pa.array(columns[field.name], field.type) for field in arrow_schema]


def _task_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Release memory that Arrow and NumPy retain across tasks in a reused worker, then split oversized batches."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return _split_large_batches(batches)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve oversized batches. Spark only closes a batch after it has exceeded the size limit."""
    for batch in batches:
        if len(batch) > BATCH_ROWS or (
            len(batch) > 1 and batch.nbytes > 1.5 * BATCH_BYTES
        ):
            yield from _split_large_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def _configure_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured, and ship this package to the executors."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(BATCH_BYTES))
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    folder = Folder(spark, new_scratch_folder(spark, "library"))
    zip_name = f"{folder.address.rsplit('/', 1)[1]}.zip"
    folder.write(zip_name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.address}/{zip_name}")
