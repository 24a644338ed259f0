"""Build a table of the distinct chunks in a corpus and join it back to the documents.

Chunks are words or similar spans of text. Their frequencies are heavily skewed, so the join is split in
two. A bounded number of the most frequent entries are broadcast and joined map-side. Only occurrences
of the remaining, rare chunks are shuffled.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import (
    Columns,
    append_columns,
    to_list_array,
    map_batches,
    offsets_to_segment_ids,
    unpack_binary,
)
from crossledger.llm.tables import store
from crossledger.llm.words import HashIndex, hash_strings

# Maps an array of texts to an array of chunk lists.
Splitter = Callable[[pa.Array], pa.ListArray]

# Limits on the number of broadcast chunks and on the size of each in bytes.
MAX_FREQUENT = 1_000_000
_FREQUENT_CHUNK_BYTES = 48

# A task flushes its partial counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 600_000


def cut(texts: pa.Array, cuts: np.ndarray) -> pa.ListArray:
    """Split texts between adjacent bytes *a* and *b* wherever ``cuts[a, b]`` is true. A null text has no chunks."""
    data, offsets = unpack_binary(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return to_list_array(chunks, np.searchsorted(chunk_offsets, offsets))


def count_chunks(documents: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``chunk`` in the documents' texts with its number of ``occurrences``."""
    counts = map_batches(
        documents.select("text"),
        partial(_compute_partial_counts, split),
        "chunk string, occurrences long",
    )
    return counts.groupBy("chunk").agg(F.sum("occurrences").alias("occurrences"))


class FrequentChunks:
    """The broadcast part of a chunk table. It is serialized in compressed form and indexed on each worker."""

    def __init__(self, entries: pa.Table):
        batch = pa.record_batch(
            [column.combine_chunks() for column in entries.columns],
            entries.column_names,
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_batch(batch)
        self._compressed = sink.getvalue().to_pybytes()

    @cached_property
    def entries(self) -> pa.RecordBatch:
        """The chunks and their values, in descending order of frequency."""
        return pa.ipc.open_stream(
            self._compressed, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()

    @cached_property
    def index(self) -> HashIndex:
        """An index from chunk hash to position in ``entries``."""
        return HashIndex(hash_strings(self.entries["chunk"]))

    def find(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's entry index, or -1 if it is rare. Strings are compared to rule out hash collisions."""
        indices = self.index.find(hash_strings(chunks))
        candidates = self.entries["chunk"].take(pa.array(indices, mask=indices < 0))
        return np.where(
            pc.equal(candidates, chunks)
            .fill_null(False)
            .to_numpy(zero_copy_only=False),
            indices,
            -1,
        )


def is_frequent(table: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` of the most frequent entries in a materialized table."""
    tier = F.when(
        F.octet_length("chunk") <= _FREQUENT_CHUNK_BYTES,
        F.floor(F.log2("occurrences") * 4),
    ).otherwise(-1)
    tier_sizes = dict(table.groupBy(tier).count().collect())
    min_tier = max([0, *tier_sizes]) + 1
    while min_tier > 0 and (limit := limit - tier_sizes.get(min_tier - 1, 0)) >= 0:
        min_tier -= 1
    return tier >= min_tier


def broadcast_frequent_chunks(frequent_df: DataFrame) -> "Broadcast[FrequentChunks]":
    """Broadcast the entries selected by ``is_frequent``."""
    entries = (
        frequent_df.toArrow()
        .sort_by([("occurrences", "descending")])
        .drop_columns("occurrences")
    )
    return frequent_df.sparkSession.sparkContext.broadcast(FrequentChunks(entries))


def sum_over_chunks(
    documents: DataFrame,
    split: Splitter,
    table: DataFrame,
    max_frequent: int,
    count_as: str | None = None,
) -> DataFrame:
    """Replace each document's ``text`` with the sums of its chunks' values, looked up in a materialized table.

    ``table`` has ``chunk``, ``occurrences`` and value columns of type long or double. Each sum is named after
    its value column. Chunks missing from the table contribute nothing. If given, ``count_as`` names an extra
    column holding the total number of chunks.
    """
    value_schema = table.drop("chunk", "occurrences").schema
    frequent_predicate = is_frequent(table, max_frequent)
    frequent_broadcast = broadcast_frequent_chunks(table.where(frequent_predicate))
    rare_df = table.where(~frequent_predicate)
    count_cols = [count_as] if count_as else []
    passthrough_cols = documents.drop("text", *value_schema.names, *count_cols).columns
    partial_sums = append_columns(
        documents.select(F.struct(*passthrough_cols).alias("carried"), "text"),
        lambda batch: _sum_frequent_chunks(
            split(batch["text"]), frequent_broadcast.value
        ),
        f"{value_schema.toDDL()}, chunks long, rare array<struct<chunk: string, frequency: long>>",
        drop=["text"],
    )
    partial_sums = store(
        partial_sums.withColumn("row", F.monotonically_increasing_id()), "partial-sums"
    )
    rare_sums = partial_sums.select("row", F.inline("rare")).join(rare_df, "chunk")
    rare_sums = rare_sums.select(
        "row",
        *(
            (F.col(name) * F.col("frequency")).alias(name)
            for name in value_schema.names
        ),
    )
    rare_sums = rare_sums.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in value_schema.names)).alias(
            "owed"
        )
    )
    totals = (
        (F.col(name) + F.coalesce(F.col("owed")[name], F.lit(0))).alias(name)
        for name in value_schema.names
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        "carried.*", *map(F.col("chunks").alias, count_cols), *totals
    )


def _compute_partial_counts(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(
            pa.RecordBatch.from_struct_array(
                pc.value_counts(split(batch["text"]).values)
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(counts: list[pa.RecordBatch]) -> Columns:
    combined = pa.concat_batches(counts)
    encoded = combined["values"].dictionary_encode()
    occurrences = np.bincount(encoded.indices.to_numpy(), combined["counts"].to_numpy())
    return {"chunk": encoded.dictionary, "occurrences": occurrences.astype(np.int64)}


def _sum_frequent_chunks(chunks: pa.ListArray, frequent: FrequentChunks) -> Columns:
    """Count each text's chunks, sum the values of the frequent ones and list the rare ones with their frequencies."""
    encoded = chunks.values.dictionary_encode()
    pairs = (
        offsets_to_segment_ids(chunks.offsets.to_numpy()) << 32
        | encoded.indices.to_numpy()
    )
    pairs, frequencies = np.unique(pairs, return_counts=True)
    text_ids, codes = pairs >> 32, pairs & 0xFFFFFFFF
    entry_indices = frequent.find(encoded.dictionary)[codes]
    frequent_mask = entry_indices >= 0
    rare_mask = entry_indices < 0

    rare_chunks = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[rare_mask]), frequencies[rare_mask]],
        ["chunk", "frequency"],
    )
    columns = {
        "rare": to_list_array(
            rare_chunks,
            np.searchsorted(text_ids[rare_mask], np.arange(len(chunks) + 1)),
        )
    }
    columns["chunks"] = chunks.value_lengths()
    for name in frequent.entries.drop_columns("chunk").column_names:
        values = frequent.entries[name].to_numpy()
        sums = np.bincount(
            text_ids[frequent_mask],
            values[entry_indices[frequent_mask]] * frequencies[frequent_mask],
            len(chunks),
        )
        columns[name] = sums.astype(values.dtype)
    return columns
