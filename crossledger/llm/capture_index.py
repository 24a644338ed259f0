"""Build a capture index sorted by URL key and timestamp, using an external k-way merge sort.

Each task sorts its input captures into runs. Sampled splitters range-partition all runs at the same keys, and one
task per range merges its slice of every run with a loser tree. The sort key ends with the record's archive and
offset, so even the captures of a single URL can be spread across many ranges.

Runs are shuffled in small blocks, sorted by the key after which the merge will need them (Knuth's forecasting).
A merge task therefore holds only one block per run in memory, regardless of the range size. If there are too many
runs for that, intermediate passes first merge them in groups into fewer, longer runs.
"""

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import Columns, map_batches
from crossledger.llm.tables import store

Item = TypeVar("Item")

_DETAILS_SCHEMA = (
    "url string, captured_at timestamp, record_type string, page_id long, refers_to long, payload_bytes long, "
    "payload_digest string, archive string, offset long, length long"
)
_BLOCKS_SCHEMA = (
    "range int, run long, needed_after string, lines array<string>, last boolean"
)
_MERGED_SCHEMA = (
    "range int, position long, capture_number long, url_key string, details string"
)
_BLOCK_LINES = 64
_BATCH_LINES = 4096
_SAMPLES_PER_RANGE = 100

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style sort key such as ``com,example)/path?a=1&b=2``, or ``-`` if it is missing.

    The scheme, user info, ``www``, default port, trailing slash and fragment are dropped. Query parameters are sorted.
    """
    if not url:
        return "-"
    escaped = re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02x}", url.lower())
    host, port, path, query = _URL_PATTERN.fullmatch(escaped).groups("")
    host = ",".join(reversed(re.sub(r"^www[0-9]*\.", "", host).strip(".").split(".")))
    port = "" if port in ("", "80", "443") else f":{port}"
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{host}{port}){path.rstrip('/') or '/'}{'?' if sorted_query else ''}{sorted_query}"


def merge_runs(runs: Sequence[Iterator[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level. Ties go to the earlier run."""
    num_runs = len(runs)

    def pop_head(run_index: int) -> tuple[bool, Any, int]:
        for item in runs[run_index]:
            return False, item, run_index
        return True, None, run_index

    # Node n has children 2n and 2n + 1. The runs are the leaves, starting at node ``num_runs``.
    winners = [None] * num_runs + [pop_head(run_index) for run_index in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True, None, 0)
    while not winner[0]:
        yield winner[1]
        winner = pop_head(winner[2])
        node = winner[2] + num_runs
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]


def build_capture_index(
    records: DataFrame, run_length: int = 200_000, fan_in: int = 1024
) -> DataFrame:
    """Build a globally ordered index of the records returned by ``read_archives``.

    Each record keeps its location and metadata, and gains ``url_key``, its ``position`` in the index and its
    ``capture_number`` within that key, both 1-based. Captures with the same key and second are ordered by archive
    and offset. Records without a URL share the key ``-``. Duplicate records are numbered consecutively.

    Each task sorts ``run_length`` captures at a time and merges about ``fan_in`` runs. Neither affects the result.
    """
    if run_length < 1 or fan_in < 2:
        raise ValueError("a run needs a capture, and a merge two runs")
    spark = records.sparkSession
    details = F.struct(*_get_column_names(_DETAILS_SCHEMA))
    # Shift timestamps by 10^11 seconds so that dates before 1970 also sort correctly as strings.
    key_suffix = F.format_string(
        "%012d %s %016d",
        F.unix_seconds("captured_at") + 10**11,
        F.url_encode("archive"),
        "offset",
    )
    captures_df = records.select(
        "url", F.concat_ws(" ", key_suffix, F.to_json(details)).alias("rest")
    )
    captures_df = store(captures_df, "captures")

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hash_ordered_df = captures_df.orderBy(F.xxhash64("rest")).select(
        "url", F.substring_index("rest", " ", 3)
    )
    sample_keys = sorted(
        f"{url_key(url)} {suffix}"
        for url, suffix in hash_ordered_df.take(num_partitions * _SAMPLES_PER_RANGE)
    )
    splitters = sample_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    blocks_df = map_batches(
        captures_df, partial(_build_sorted_runs, splitters, run_length), _BLOCKS_SCHEMA
    )
    partition_counts_df = captures_df.groupBy(F.spark_partition_id()).count()
    num_runs = (
        partition_counts_df.agg(F.sum(F.ceil(F.col("count") / run_length))).first()[0]
        or 0
    )
    while num_runs > fan_in:
        num_runs = -(-num_runs // fan_in)
        grouped_df = blocks_df.withColumn("run", F.col("run") % num_runs).repartition(
            "range", "run"
        )
        blocks_df = map_batches(
            grouped_df.sortWithinPartitions(
                "range", "run", *_get_block_prefetch_order()
            ),
            _run_merge_pass,
            _BLOCKS_SCHEMA,
        )
    sorted_blocks_df = blocks_df.repartitionById(
        len(splitters) + 1, "range"
    ).sortWithinPartitions("range", *_get_block_prefetch_order())
    merged_df = store(
        map_batches(sorted_blocks_df, _merge_ranges, _MERGED_SCHEMA), "capture-index"
    )

    capture_number_offset = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_captures")
    ).otherwise(0)
    return merged_df.join(
        F.broadcast(_compute_range_starts(merged_df)), "range"
    ).select(
        "url_key",
        (F.col("position") + F.col("earlier")).alias("position"),
        (F.col("capture_number") + capture_number_offset).alias("capture_number"),
        F.inline(F.array(F.from_json("details", _DETAILS_SCHEMA))),
    )


def _get_block_prefetch_order() -> list[Column]:
    """Return the sort columns that order blocks as the merge consumes them.

    On ties, blocks that contain only duplicates of the ``needed_after`` line precede blocks that advance past it.
    """
    return [F.col("needed_after"), F.element_at("lines", -1), F.col("last")]


def _get_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _columns(rows: Iterable[tuple], schema: str, batch_size: int) -> Iterator[Columns]:
    return (
        dict(zip(_get_column_names(schema), zip(*batch)))
        for batch in batched(rows, batch_size)
    )


def _split_into_blocks(
    run_slices: Iterable[tuple[int, int, Iterable[str]]],
) -> Iterator[Columns]:
    """Split the sorted lines of each (range, run) slice into blocks."""

    def iter_blocks() -> Iterator[tuple]:
        for range_id, run_id, lines in run_slices:
            needed_after = None
            for block, next_block in pairwise(
                chain(batched(lines, _BLOCK_LINES), [None])
            ):
                yield range_id, run_id, needed_after, block, next_block is None
                needed_after = block[-1]

    return _columns(iter_blocks(), _BLOCKS_SCHEMA, _BATCH_LINES // _BLOCK_LINES)


def _build_sorted_runs(
    splitters: list[str], run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sort captures into runs and split each run by range.

    A run's id is the hash of its first line, which distributes runs evenly across the groups of a merge pass.
    """
    lines = (f"{url_key(row['url'])} {row['rest']}" for row in _rows(batches))
    for run in map(sorted, batched(lines, run_length)):
        run_id = zlib.crc32(run[0].encode())
        offsets = [0, *(bisect_left(run, splitter) for splitter in splitters), len(run)]
        yield from _split_into_blocks(
            [
                (range_id, run_id, run[start:end])
                for range_id, (start, end) in enumerate(pairwise(offsets))
            ]
        )


def _run_merge_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    groups = groupby(_rows(batches), itemgetter("range", "run"))
    return _split_into_blocks(
        (range_id, run_id, _merge_blocks(blocks))
        for (range_id, run_id), blocks in groups
    )


def _merge_blocks(blocks: Iterator[dict]) -> Iterator[str]:
    """Merge the runs of one range. Expects every run's first block up front, then the rest in prefetch order."""
    first_blocks = []
    for block in blocks:
        if block["needed_after"] is not None:
            blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run_lines(block: dict) -> Iterator[str]:
        yield from block.pop("lines")
        while not block["last"]:
            block = next(blocks)
            yield from block["lines"]

    return merge_runs([iter_run_lines(block) for block in first_blocks])


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_numbered_rows() -> Iterator[tuple]:
        for range_id, blocks in groupby(_rows(batches), itemgetter("range")):
            previous_key, capture_number = None, 0
            for position, line in enumerate(_merge_blocks(blocks), 1):
                key, *_, details = line.split(" ", 4)
                previous_key, capture_number = key, (
                    capture_number + 1 if key == previous_key else 1
                )
                yield range_id, position, capture_number, key, details

    return _columns(iter_numbered_rows(), _MERGED_SCHEMA, _BATCH_LINES)


def _compute_range_starts(merged_df: DataFrame) -> DataFrame:
    """For each range, return the number of preceding captures, the last preceding URL key and its capture count."""
    last_rows = (
        merged_df.groupBy("range")
        .agg(F.max(F.struct("position", "url_key", "capture_number")))
        .collect()
    )
    range_starts = []
    position_offset = 0
    open_key = None
    open_captures = 0
    for range_id, (range_size, last_key, capture_count) in sorted(last_rows):
        range_starts.append(
            {
                "range": range_id,
                "earlier": position_offset,
                "open_key": open_key,
                "open_captures": open_captures,
            }
        )
        position_offset, open_key, open_captures = (
            position_offset + range_size,
            last_key,
            capture_count + (open_captures if last_key == open_key else 0),
        )
    fields = {
        "range": pa.int32(),
        "earlier": pa.int64(),
        "open_key": pa.string(),
        "open_captures": pa.int64(),
    }
    return merged_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(range_starts, pa.schema(fields))
    )
