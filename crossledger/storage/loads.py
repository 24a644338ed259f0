"""Partitioned Parquet tables with atomic, incremental loads.

A load writes only its own rows to a new directory under each table, then commits the next manifest,
which lists all live directories and partitions. Readers use only the latest manifest, so an
interrupted load is never visible and is safe to retry. Files are never overwritten or deleted. A store
supports a single writer at a time.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossledger.concurrency import run_together
from crossledger.operators.reshape import latest_per_key, empty_df
from crossledger.operators.skew import should_prefilter, prefilter
from crossledger.storage.folders import Folder
from crossledger.storage.journal import Journal

# Spark config key for the number of hash partitions in a new store. Defaults to one per core.
BUCKETS_SETTING = "spark.crossledger.storeBuckets"

# When a partition has more than this many segments at one level, they are compacted into one segment at the
# next level. This keeps write amplification logarithmic and limits the number of segments readers must merge.
COMPACT_AFTER = 16

# Label of the initial load. Its rows have unique keys and are never rewritten.
START_LABEL = "start"

# A stream only ever replays its last batch, so the manifest only needs to retain recent labels.
_MAX_RECENT_LABELS = 32

_LOAD_NUMBER = "load_number"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store, with ``columns`` as a DDL schema string.

    Without ``keys`` the table is append-only and rows are never rewritten. With ``keys`` rows are
    upserted: the row with the highest ``order`` wins, and ties go to the latest load. Without an
    ``order``, keys must be unique within each load.

    ``partition`` is an integer SQL expression that must have the same value for all rows of a key.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    partition: str | None = None


def hash_partitioning(*columns: str) -> str:
    """Return a partition expression that hashes ``columns`` evenly across the store's buckets."""
    return f"pmod(xxhash64({', '.join(columns)}), {{buckets}})"


def month_partitioning(date_col: str) -> str:
    """Return an expression that partitions by calendar month (``yyyyMM``)."""
    return f"year({date_col}) * 100 + month({date_col})"


@dataclass(frozen=True)
class _Segment:
    """The live partitions of one output directory. ``level`` is the number of times its rows were compacted."""

    folder: str
    partitions: list[int]
    level: int | None


@dataclass(frozen=True)
class _Manifest:
    buckets: int
    started: bool = False
    labels: list[str] = field(default_factory=list)
    tables: dict[str, list[_Segment]] = field(default_factory=dict)

    @classmethod
    def parse(cls, data: Mapping) -> "_Manifest":
        tables = {
            name: [_Segment(**seg) for seg in segments]
            for name, segments in data["tables"].items()
        }
        return cls(**{**data, "tables": tables})


class LoadStore:
    """A set of ``tables`` under ``root`` that are committed together atomically."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[Table],
        compact_after: int = COMPACT_AFTER,
    ):
        if Folder(spark, root).has("_loads"):
            raise ValueError(
                f"{root} was written without manifests; load it again into a new folder"
            )
        self.spark = spark
        self.root = root
        self._tables = tables
        self._compact_after = compact_after
        self._manifests = Journal(spark, f"{root}/_manifests")
        self._blank = _Manifest(
            int(
                spark.conf.get(
                    BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)
                )
            )
        )

    def has(self, label: str) -> bool:
        """Return whether the initial load or a recent load was committed with this label."""
        return (
            self._latest().started
            if label == START_LABEL
            else label in self._latest().labels
        )

    def start_from(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Run the initial load unless it is already committed. Keys must be unique."""
        if not self.has(START_LABEL):
            self._load(START_LABEL, table_dfs, level=None)

    def commit(self, label: str, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Write to the given tables in one atomic load, then compact as needed. Missing columns become null."""
        self._load(label, table_dfs, level=0)
        for table in self._tables:
            level = 0
            while table.keys and self._compact(table, level):
                level += 1

    def read(self, table: Table) -> DataFrame:
        """Return a table's current rows. Small change sets are merged on read without shuffling unchanged rows."""
        segments = self._segments(table)
        df = self._scan(table, segments)
        if _is_compacted(table, segments):
            return df.drop(_LOAD_NUMBER)
        base_df = self._scan(table, segments[:1])
        changed_keys_df = self._scan(table, segments[1:]).select(*table.keys)
        if _is_compacted(table, segments[:1]) and should_prefilter(
            changed_keys_df, base_df
        ):
            changed_df, unchanged_df = (
                df.join(F.broadcast(changed_keys_df), changed_keys_df.columns, how)
                for how in ("semi", "anti")
            )
            return (
                _get_current_rows(table, changed_df)
                .unionByName(unchanged_df)
                .select(*df.columns)
                .drop(_LOAD_NUMBER)
            )
        return _get_current_rows(table, df).drop(_LOAD_NUMBER)

    def read_matching(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df``, using partition pruning.

        The result also includes other rows from the scanned partitions if filtering them out would cost
        more than it saves. ``lookup_df`` must hold a subset of the table's columns that are constant for
        each key, including the columns used by the partition expression.
        """
        segments = self._segments(table)
        if segments and table.partition:
            partition_rows = (
                lookup_df.select(_partition_expr(table, self._latest()))
                .distinct()
                .collect()
            )
            segments = _prune_segments(
                segments, {part_id for (part_id,) in partition_rows}
            )
        df = (
            prefilter(self._scan(table, segments), lookup_df)
            if segments
            else self._scan(table, segments)
        )
        return (
            df if _is_compacted(table, segments) else _get_current_rows(table, df)
        ).drop(_LOAD_NUMBER)

    def superseded(self) -> list[str]:
        """List directories orphaned by compaction or interrupted loads. Safe to delete while no job is running."""
        orphaned_dirs = []
        for table in self._tables:
            live_dirs, path = (
                set(self._folders(table, self._segments(table))),
                f"{self.root}/{table.name}",
            )
            for load_dir in Folder(self.spark, path).names():
                names = Folder(self.spark, f"{path}/{load_dir}").names()
                partition_dirs = {
                    f"{path}/{load_dir}/{name}"
                    for name in names
                    if name.startswith("partition=")
                }
                orphaned_dirs += (
                    sorted(partition_dirs - live_dirs)
                    if partition_dirs & live_dirs
                    else [f"{path}/{load_dir}"]
                )
        return orphaned_dirs

    def _latest(self) -> _Manifest:
        data = self._manifests.latest()
        return _Manifest.parse(data) if data else self._blank

    def _publish(
        self,
        manifest: _Manifest,
        tables: Mapping[str, list[_Segment]],
        **changes: object,
    ) -> None:
        live_segments = {
            name: [seg for seg in segments if seg.partitions]
            for name, segments in tables.items()
        }
        self._manifests.record(
            asdict(replace(manifest, tables=manifest.tables | live_segments, **changes))
        )

    def _segments(self, table: Table) -> list[_Segment]:
        return self._latest().tables.get(table.name, [])

    def _folders(self, table: Table, segments: Sequence[_Segment]) -> list[str]:
        path = f"{self.root}/{table.name}"
        return [
            f"{path}/{seg.folder}/partition={part_id}"
            for seg in segments
            for part_id in seg.partitions
        ]

    def _scan(self, table: Table, segments: Sequence[_Segment]) -> DataFrame:
        schema = f"{table.columns}, {_LOAD_NUMBER} int"
        paths = self._folders(table, segments)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_df(self.spark, schema)
        )

    def _load(
        self, label: str, table_dfs: Mapping[Table, DataFrame], level: int | None
    ) -> None:
        manifest = self._latest()

        def append_segment(table: Table) -> list[_Segment]:
            df = table_dfs[table].to(StructType.fromDDL(table.columns))
            df = df.withColumn(_LOAD_NUMBER, F.lit(self._manifests.number + 1))
            return [
                *manifest.tables.get(table.name, []),
                self._write(manifest, table, df, level),
            ]

        segments_per_table = run_together(
            self.spark, *(partial(append_segment, table) for table in table_dfs)
        )
        self._publish(
            manifest,
            {
                table.name: segments
                for table, segments in zip(table_dfs, segments_per_table)
            },
            started=manifest.started or label == START_LABEL,
            labels=[*manifest.labels, label][-_MAX_RECENT_LABELS:],
        )

    def _compact(self, table: Table, level: int) -> bool:
        """Compact the segments at ``level`` in partitions over the threshold. Return whether any were compacted."""
        manifest = self._latest()
        segments = manifest.tables.get(table.name, [])
        level_segments = [seg for seg in segments if seg.level == level]
        segment_counts = Counter(
            part_id for seg in level_segments for part_id in seg.partitions
        )
        partitions_to_compact = {
            part_id
            for part_id, count in segment_counts.items()
            if count > self._compact_after
        }
        if partitions_to_compact:
            compacted = self._write(
                manifest,
                table,
                _get_current_rows(
                    table,
                    self._scan(
                        table, _prune_segments(level_segments, partitions_to_compact)
                    ),
                ),
                level + 1,
            )
            other_segments = [seg for seg in segments if seg.level != level]
            self._publish(
                manifest,
                {
                    table.name: [
                        *other_segments,
                        compacted,
                        *_prune_segments(
                            level_segments,
                            segment_counts.keys() - partitions_to_compact,
                        ),
                    ]
                },
            )
        return bool(partitions_to_compact)

    def _write(
        self, manifest: _Manifest, table: Table, df: DataFrame, level: int | None
    ) -> _Segment:
        """Write a new segment. Partitioned tables are sorted by key, and AQE splits large partitions across tasks."""
        folder = f"{self._manifests.number + 1:08d}-{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{folder}"
        df = df.withColumn("partition", _partition_expr(table, manifest))
        if table.partition:
            df = df.hint("rebalance", "partition").sortWithinPartitions(
                "partition", *table.keys
            )
        df.write.partitionBy("partition").parquet(path)
        partition_dirs = (
            name
            for name in Folder(self.spark, path).names()
            if name.startswith("partition=")
        )
        return _Segment(
            folder,
            [int(name.removeprefix("partition=")) for name in partition_dirs],
            level,
        )


def _partition_expr(table: Table, manifest: _Manifest) -> Column:
    return F.expr((table.partition or "0").format(buckets=manifest.buckets))


def _prune_segments(
    segments: Sequence[_Segment], partitions: Collection[int]
) -> list[_Segment]:
    pruned = (
        replace(
            seg,
            partitions=[part_id for part_id in seg.partitions if part_id in partitions],
        )
        for seg in segments
    )
    return [seg for seg in pruned if seg.partitions]


def _is_compacted(table: Table, segments: Sequence[_Segment]) -> bool:
    """Return whether the segments hold only current rows and can be read without deduplication."""
    may_have_duplicates = table.order and any(seg.level == 0 for seg in segments)
    return not table.keys or (len(segments) <= 1 and not may_have_duplicates)


def _get_current_rows(table: Table, df: DataFrame) -> DataFrame:
    return latest_per_key(df, table.keys, (*table.order, _LOAD_NUMBER))
