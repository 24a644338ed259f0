"""Stopping and resuming the streaming jobs."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crossledger.catalog import ACCOUNT_INDICATORS, PANEL_FLOWS
from crossledger.storage.loads import BUCKETS_SETTING, LoadStore
from crossledger.storage.published import PublishedAccounts
from crossledger.streaming.feeds import BATCH_BYTES_SETTING
from crossledger.streaming.figures import (
    stream_bop_downloads,
    stream_current_values,
    stream_interpolated_series,
)
from crossledger.streaming.monitoring import (
    stream_pair_completion,
    stream_release_counts,
    stream_revision_alerts,
)
from crossledger.streaming.regional import (
    stream_regional_accounts,
    stream_regional_totals,
)
from tests.awkward import generate_edge_case_tables
from tests.rebuilds import rebuild_accounts
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_reference_sql,
    get_file_mtimes,
)
from tests.tables import make_revision, write_table, write_tables

FEEDS = {
    stream_bop_downloads: "bop_downloads",
    stream_current_values: "indicator_revisions",
    stream_interpolated_series: "indicator_revisions",
    stream_pair_completion: "indicator_revisions",
    stream_regional_totals: "indicator_revisions",
    stream_release_counts: "indicator_revisions",
    stream_revision_alerts: "indicator_revisions",
}

REMITTANCES_PAID = PANEL_FLOWS["remittances"][0]


def write_feed_part(inbox: Path, feed: str, part: int) -> None:
    """Put the bulk of an awkward feed into the inbox, or the few rows left, most of them late or repeats."""
    rows = generate_edge_case_tables()[feed]
    few = len(rows) // 70 + 3
    write_table(
        inbox / f"delivery-{part}.parquet", feed, [rows[few:], rows[:few]][part]
    )


def inject_failure_after(
    monkeypatch, owner: type, method: str, when=lambda *arguments: True
) -> None:
    """Make a method fail once its work is done, as if the job were killed at that moment."""
    work = getattr(owner, method)

    def work_and_stop(self, *arguments):
        work(self, *arguments)
        if when(*arguments):
            raise RuntimeError("stopped")

    monkeypatch.setattr(owner, method, work_and_stop)


def is_batch(label: str, rows: dict) -> bool:
    return label.startswith("batch")


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_a_batch_stored_just_before_a_stop_counts_once(
    spark, awkward, tmp_path, output, monkeypatch, job
):
    inbox = tmp_path / "inbox"
    write_feed_part(inbox, FEEDS[job], 0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(patch, LoadStore, "commit", is_batch)
        job(spark, awkward, inbox=str(inbox), output_dir=output)

    write_feed_part(inbox, FEEDS[job], 1)
    assert_same_rows(
        job(spark, awkward, inbox=str(inbox), output_dir=output),
        run_reference_sql(awkward, job.__name__),
    )


def test_a_batch_lost_in_a_stop_is_loaded_on_resuming(
    spark, awkward, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(patch, LoadStore, "has", lambda label: label == "batch-1")
        stream_current_values(spark, awkward, output_dir=output)
    resumed = stream_current_values(spark, awkward, output_dir=output)
    assert_same_rows(resumed, run_reference_sql(awkward, "stream_current_values"))


def test_accounts_are_published_for_a_batch_merged_just_before_a_stop(
    spark, awkward, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(
            patch, LoadStore, "commit", lambda label, rows: label == "batch-1"
        )
        stream_regional_accounts(spark, awkward, batches=2, output_dir=output)
    assert PublishedAccounts(spark, f"{output}/accounts").complete_pairs() == {
        ("v12", 2019),
        ("v12", 2023),
    }

    expected = rebuild_accounts(
        awkward, "SELECT * FROM stated WHERE version = 'v12' AND year >= 2019"
    )
    assert_same_rows(
        stream_regional_accounts(spark, awkward, batches=2, output_dir=output), expected
    )


def test_a_file_with_an_old_modification_time_still_counts(
    spark, awkward, tmp_path, output
):
    inbox = tmp_path / "inbox"
    write_feed_part(inbox, "indicator_revisions", 1)
    stream_current_values(spark, awkward, str(inbox), output_dir=output)
    write_feed_part(inbox, "indicator_revisions", 0)
    os.utime(inbox / "delivery-0.parquet", (1, 1))
    current = stream_current_values(spark, awkward, str(inbox), output_dir=output)
    assert_same_rows(current, run_reference_sql(awkward, "stream_current_values"))


def test_a_feed_of_several_files_is_streamed_where_it_lies(
    spark, awkward, tmp_path, output
):
    folder = shutil.copytree(
        awkward,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("indicator_revisions.*"),
    )
    for part in (0, 1):
        write_feed_part(
            folder / "indicator_revisions.parquet", "indicator_revisions", part
        )
    current = stream_current_values(spark, str(folder), output_dir=output)
    assert_same_rows(current, run_reference_sql(awkward, "stream_current_values"))
    assert not Path(output, "replay").exists()


@pytest.fixture(scope="module")
def grown(request, spark, awkward, tmp_path_factory):
    """Each selected job's result after it was started on a feed of one file, and run again with a second."""

    def run_twice(job, root: Path):
        feed = FEEDS.get(job, "indicator_revisions")
        folder = shutil.copytree(
            awkward, root / "data", ignore=shutil.ignore_patterns(f"{feed}.*")
        )
        for part in (1, 0):
            write_feed_part(folder / f"{feed}.parquet", feed, part)
            result = job(spark, str(folder), output_dir=str(root / "output")).toArrow()
        return result

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "grown" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_twice, job, tmp_path_factory.mktemp("grown"))
            for job in jobs
        }


@pytest.mark.parametrize(
    "job", [*FEEDS, stream_regional_accounts], ids=lambda job: job.__name__
)
def test_a_feed_that_grows_from_one_file_equals_a_fresh_run(grown, awkward, job):
    accounts = "SELECT * FROM stated WHERE version = 'v12' AND year >= 2019"
    expected = (
        run_reference_sql(awkward, job.__name__)
        if job in FEEDS
        else rebuild_accounts(awkward, accounts)
    )
    assert_same_rows(grown[job].result(), expected)


def test_a_lone_file_that_grows_or_becomes_a_folder_delivers_each_row_once(
    spark, tmp_path, output
):
    rows = [
        make_revision(number % 3, (REMITTANCES_PAID, "A", 2023), 1, 0)
        for number in range(6)
    ]
    feed = tmp_path / "indicator_revisions.parquet"

    def counts() -> list[tuple]:
        return to_sorted_rows(
            stream_release_counts(spark, str(tmp_path), None, 1, output),
            "deliveries",
            "revisions",
        )

    write_table(feed, "indicator_revisions", rows[:2])
    assert counts() == [(2, 2)]
    write_table(feed, "indicator_revisions", rows[:4])
    assert counts() == counts() == [(4, 3)]
    feed.unlink()
    write_table(feed / "first.parquet", "indicator_revisions", rows[:4])
    write_table(feed / "second.parquet", "indicator_revisions", rows[4:])
    assert counts() == [(6, 3)]


def test_batches_are_limited_by_bytes_and_a_corrected_giant_leaves_no_error(
    spark, worked, tmp_path, output
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for number, (economy, value) in enumerate(
        [("B", 3e25), ("T", 1.25e6), ("B", None)]
    ):
        row = make_revision(number, (REMITTANCES_PAID, economy, 2023), value, number)
        write_table(tmp_path / f"inbox/{number}.parquet", "indicator_revisions", [row])
        os.utime(tmp_path / f"inbox/{number}.parquet", (number + 1, number + 1))
    totals = stream_regional_totals(
        session, worked, inbox=str(tmp_path / "inbox"), batches=1, output_dir=output
    )
    assert to_sorted_rows(totals) == [("NA", REMITTANCES_PAID, 2023, 1, 1.25)]
    assert LoadStore(spark, f"{output}/regional_totals/v12", []).has("batch-2")


@pytest.mark.parametrize(
    "job",
    [
        stream_pair_completion,
        stream_regional_accounts,
        stream_regional_totals,
        stream_release_counts,
        stream_revision_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_a_small_batch_reads_a_small_part_of_the_store(
    spark, tmp_path, output, monkeypatch, job
):
    session = spark.newSession()
    inbox = tmp_path / "inbox"
    economies = [f"E{number}" for number in range(120)]
    session.conf.set(BUCKETS_SETTING, "12")
    folder = write_tables(
        tmp_path,
        indicator_panel=[
            (code, economy, {2019: 1e6})
            for code in ACCOUNT_INDICATORS
            for economy in economies
        ],
        fill_map=[(economy, economy) for economy in economies],
        region_map=[("v12", economy, economy) for economy in economies],
        region_set=[
            ("v12", number, economy) for number, economy in enumerate(economies)
        ],
    )
    revised = enumerate([*economies, "E7"])
    rows = [
        make_revision(at, (REMITTANCES_PAID, economy, 2023), 9e6 + at, 6 * at + 9)
        for at, economy in revised
    ]
    write_table(inbox / "bulk.parquet", "indicator_revisions", rows[:-1])
    job(session, folder, inbox=str(inbox), output_dir=output)

    stored = len(get_file_mtimes(output))
    read = set()
    read_matching = LoadStore.read_matching

    def noting_files(*arguments):
        matching = read_matching(*arguments)
        read.update(path for path in matching.inputFiles() if output in path)
        return matching

    monkeypatch.setattr(LoadStore, "read_matching", noting_files)
    write_table(inbox / "small.parquet", "indicator_revisions", rows[-1:])
    job(session, folder, inbox=str(inbox), output_dir=output)
    assert 0 < len(read) <= stored / 8


@pytest.mark.parametrize(
    "column", ["economy", "year", "value", "released_at", "revision_id"]
)
def test_a_later_file_without_a_column_stops_the_stream(
    spark, worked, tmp_path, output, column
):
    inbox = tmp_path / "inbox"
    write_table(
        inbox / "a.parquet",
        "indicator_revisions",
        [make_revision(1, (REMITTANCES_PAID, "A", 2023), 5, 0)],
    )
    pq.write_table(
        pq.read_table(inbox / "a.parquet").drop_columns(column), inbox / "b.parquet"
    )
    with pytest.raises(StreamingQueryException, match=f"{column} is missing"):
        stream_current_values(spark, worked, str(inbox), batches=1, output_dir=output)
    assert not LoadStore(spark, f"{output}/current_values", []).has("batch-0")
