"""Tests for incrementally loaded tables and the scratch directory for intermediate results."""

import math
import shutil
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crossledger.operators.exact_sums import compute_net_change, row_parts_to_value
from crossledger.storage.folders import Folder
from crossledger.storage.journal import Journal
from crossledger.storage.loads import (
    BUCKETS_SETTING,
    LoadStore,
    Table,
    hash_partitioning,
)
from crossledger.storage.workspace import (
    CHECKPOINT_SETTING,
    new_scratch_folder,
    get_shared_folder,
)
from tests.support import (
    get_physical_plan,
    to_sorted_rows,
    get_file_mtimes,
    count_stored_rows,
    make_df,
)

RANKED = Table(
    "ranked", "key string, release int, value string", keys=("key",), order=("release",)
)
LATEST = Table("latest", "key string, release int, value string", keys=("key",))
LOG = Table("log", "key string, release int, value string")
TABLES = (RANKED, LATEST, LOG)


def load(store: LoadStore, label: str, *rows: tuple) -> None:
    store.commit(label, dict.fromkeys(TABLES, make_df(store.spark, LOG.columns, rows)))


@pytest.mark.parametrize("compact_after", [1, 16])
def test_each_table_type_applies_its_merge_strategy(spark, output, compact_after):
    store = LoadStore(spark, output, TABLES, compact_after)
    load(store, "first", ("a", 2, "newer"), ("b", 1, "untouched"))
    mtimes_before = get_file_mtimes(output)
    load(store, "second", ("a", 1, "late"))
    load(store, "third", ("c", 1, "new"))

    assert to_sorted_rows(store.read(RANKED), "value") == [
        ("new",),
        ("newer",),
        ("untouched",),
    ]
    assert to_sorted_rows(store.read(LATEST), "value") == [
        ("late",),
        ("new",),
        ("untouched",),
    ]
    assert store.read(LOG).count() == 4
    assert store.has("first") and not store.has("fourth")
    assert mtimes_before.items() <= get_file_mtimes(output).items()


def test_commit_is_atomic_across_tables(spark, output):
    store = LoadStore(spark, output, TABLES)
    load(store, "first", ("a", 1, "kept"))
    df = make_df(spark, LOG.columns, [("a", 2, "next")])
    with pytest.raises(Exception, match="lost executor"):
        store.commit(
            "second",
            {RANKED: df, LOG: df.where("raise_error('lost executor') IS NULL")},
        )

    assert not store.has("second")
    assert to_sorted_rows(store.read(RANKED), "value") == [("kept",)]
    load(store, "second", ("a", 2, "next"))
    assert to_sorted_rows(store.read(LOG), "value") == [("kept",), ("next",)]


def test_small_upsert_uses_anti_join_to_avoid_full_shuffle(spark, output):
    store = LoadStore(spark, output, TABLES)
    unchanged_rows = [(f"k{i:02d}", 5, "start") for i in range(2, 50)]
    store.start_from(
        {
            RANKED: make_df(
                spark,
                LOG.columns,
                [("k00", 5, "start"), ("k01", 5, "start"), *unchanged_rows],
            )
        }
    )
    load(store, "few", ("k00", 6, "newer"), ("k01", 4, "late"), ("new", 1, "new"))
    current_df = store.read(RANKED)
    assert "LeftAnti" in get_physical_plan(current_df)
    assert to_sorted_rows(current_df) == [
        ("k00", 6, "newer"),
        ("k01", 5, "start"),
        *unchanged_rows,
        ("new", 1, "new"),
    ]


def test_read_matching_prunes_partitions(spark, output):
    table = Table(
        "hashed", LOG.columns, keys=("key",), partition=hash_partitioning("key")
    )
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "20")
    LoadStore(session, output, [table]).start_from(
        {table: session.range(2000).selectExpr("string(id) AS key")}
    )

    # The store persists its bucket count, so a later session's setting has no effect.
    matching_df = LoadStore(spark, output, [table]).read_matching(
        table, make_df(spark, "key string", [("7",)])
    )
    assert to_sorted_rows(matching_df, "key") == [("7",)]
    assert (len(matching_df.inputFiles()), len(get_file_mtimes(output))) == (1, 20)


def test_many_loads_have_low_write_amplification_and_need_no_directory_listing(
    spark, output, monkeypatch
):
    store = LoadStore(spark, output, [LOG, LATEST], compact_after=3)
    for i in range(50):
        df = make_df(
            spark, LOG.columns, [(f"k{i}", 1, "own"), ("shared", 1, str(i))]
        ).coalesce(1)
        store.commit("more", {LOG: df, LATEST: df})
    assert count_stored_rows(f"{output}/log") == 100
    assert count_stored_rows(f"{output}/latest") < 100 * math.log(50, 4)

    for superseded_dir in store.superseded():
        shutil.rmtree(superseded_dir)
    assert count_stored_rows(f"{output}/latest") == 55
    monkeypatch.delattr(Folder, "names")
    reopened_store = LoadStore(spark, output, [LOG, LATEST])
    assert (reopened_store.read(LOG).count(), reopened_store.read(LATEST).count()) == (
        100,
        51,
    )
    assert to_sorted_rows(
        reopened_store.read(LATEST).where("key = 'shared'"), "value"
    ) == [("49",)]


def test_compacts_only_partitions_over_threshold(spark, output):
    table = Table("split", LOG.columns, keys=("key",), partition="length(key)")
    store = LoadStore(spark, output, [table], compact_after=1)
    for rows in ([("a", 1, "old"), ("bb", 1, "quiet")], [("a", 1, "new")]):
        store.commit("more", {table: make_df(spark, LOG.columns, rows)})
    assert to_sorted_rows(store.read(table), "value") == [("new",), ("quiet",)]
    assert [path.parent.name for path in get_file_mtimes(output)].count(
        "partition=2"
    ) == 1


def test_concurrent_writer_cannot_overwrite_journal_entry(spark, output):
    first_writer = Journal(spark, output)
    second_writer = Journal(spark, output)
    first_writer.record("first")
    with pytest.raises(FileExistsError):
        second_writer.record("second")
    assert second_writer.latest() == "first"


def test_retracting_values_from_exact_sum_leaves_no_rounding_error(spark):
    rng = Random(1)
    retained_values = [
        0.0,
        5e-324,
        0.1,
        -123.4,
        2.0**27,
        math.nextafter(2.0**54, 0),
        1.7e308,
    ]
    retracted_rows = [
        (i % len(retained_values), rng.uniform(-1, 1) * 10.0 ** rng.randint(-20, 30))
        for i in range(700)
    ]
    added_df = make_df(
        spark, "key int, value double", [*enumerate(retained_values), *retracted_rows]
    )
    removed_df = make_df(spark, "key int, value double", retracted_rows)
    sums_df = (
        compute_net_change(["key"], added_df, removed_df)
        .groupBy("key")
        .agg(F.sum(row_parts_to_value()))
    )
    assert dict(sums_df.collect()) == dict(enumerate(retained_values))


def test_initial_load_is_written_only_once(spark, output):
    for value in ("first", "second"):
        LoadStore(spark, output, TABLES).start_from(
            {LOG: make_df(spark, "value string", [(value,)])}
        )
    assert to_sorted_rows(LoadStore(spark, output, TABLES).read(LOG)) == [
        (None, None, "first")
    ]


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folders_are_unique_and_under_configured_checkpoint_dir():
    session = fake_cluster_session({CHECKPOINT_SETTING: "hdfs://shared/"})
    assert new_scratch_folder(session, "output").startswith(
        "hdfs://shared/crossledger/output-"
    )
    assert new_scratch_folder(session, "output") != new_scratch_folder(
        session, "output"
    )


def test_rejects_cluster_without_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(fake_cluster_session({}))
