"""Tests for building, publishing and exporting the accounts."""

import csv
from pathlib import Path

import pytest

from crossledger.catalog import MEASURES
from crossledger.plans.accounts.flows import economy_accounts
from crossledger.plans.accounts.publish import (
    export_account_sheets,
    regional_accounts,
    regional_accounts_batch,
)
from crossledger.storage.journal import Journal
from crossledger.storage.published import PublishedAccounts
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_reference_sql,
    get_file_mtimes,
    make_df,
)
from tests.tables import write_tables
from tests.worked_example import EXPECTED_ACCOUNTS, EXPECTED_SHEETS, TABLES

ACCOUNTS_SCHEMA = (
    "version string, year int, measure string, ordinal int, region string, value double"
)


@pytest.fixture(scope="module")
def built(spark, worked, tmp_path_factory) -> str:
    """Build the worked example's 2023 accounts and return the output directory."""
    output_dir = str(tmp_path_factory.mktemp("built"))
    regional_accounts(spark, worked, 2023, "v12", output_dir)
    return output_dir


def test_worked_example_produces_expected_accounts(spark, built):
    assert (
        to_sorted_rows(
            spark.read.parquet(f"{built}/accounts"), "region", "measure", "value"
        )
        == EXPECTED_ACCOUNTS
    )


def test_reports_imbalance_for_each_flow(spark, built):
    scales = dict(
        to_sorted_rows(spark.read.parquet(f"{built}/reports/balance"), "flow", "scale")
    )
    assert scales == pytest.approx(
        {"compensation": 1, "primary_income": 2, "remittances": 0.25, "aid": 1 / 3}
    )


def test_quarantines_invalid_keys_and_series_codes(spark, built):
    quarantined_df = spark.read.parquet(f"{built}/quarantine/map_entries")
    assert to_sorted_rows(quarantined_df, "economy", "reason") == [
        (None, "no_economy"),
        ("X", "conflict"),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{built}/quarantine/series_codes"), "series_code"
    ) == [("A.DB_T.D1.USD",)]


@pytest.mark.parametrize(
    ("year", "version", "message"),
    [
        (2023, "draft", "no region list"),
        (1993, "v12", "no column"),
        (2012, "v12", "no column"),
    ],
)
def test_rejects_invalid_parameters_before_writing(
    spark, worked, output, year, version, message
):
    with pytest.raises(ValueError, match=message):
        regional_accounts_batch(spark, worked, [2019, year], ["v11c", version], output)
    assert not Path(output).exists()


def test_rebuild_overwrites_only_its_version_and_year_partition(
    spark, worked, output, tmp_path
):
    regional_accounts_batch(spark, worked, [2019, 2023], output_dir=output)
    mtimes_before = get_file_mtimes(f"{output}/accounts")
    single_region_dir = write_tables(
        tmp_path / "data", **TABLES | {"region_set": [("v12", 1, "r1")]}
    )

    rebuilt_df = regional_accounts(spark, single_region_dir, 2023, "v12", output)

    assert to_sorted_rows(rebuilt_df, "region", "measure", "value") == [
        row for row in EXPECTED_ACCOUNTS if row[0] == "r1"
    ]
    changed_paths = {
        path
        for path, _ in mtimes_before.items()
        ^ get_file_mtimes(f"{output}/accounts").items()
    }
    assert {path.parents[1] for path in changed_paths} == {
        Path(output, "accounts/version=v12/year=2023")
    }


def test_interrupted_batch_resumes_only_incomplete_partitions(
    spark, worked, output, monkeypatch
):
    original_record = Journal.record

    def record_2019_then_interrupt(journal, pairs):
        original_record(journal, [pair for pair in pairs if pair[1] == 2019])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "record", record_2019_then_interrupt)
        regional_accounts_batch(spark, worked, output_dir=output)
    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output).items()
        if "year=2019" in path.parts
    }

    resumed_df = regional_accounts_batch(spark, worked, output_dir=output)

    assert_same_rows(resumed_df, run_reference_sql(worked, "regional_accounts_batch"))
    assert (
        completed_mtimes and completed_mtimes.items() <= get_file_mtimes(output).items()
    )
    assert spark.read.parquet(f"{output}/reports/balance").count() == 28

    mtimes_before_rerun = get_file_mtimes(output)
    regional_accounts_batch(spark, worked, output_dir=output)
    assert get_file_mtimes(output) == mtimes_before_rerun


def test_failed_overwrite_marks_partition_incomplete(spark, output):
    published = PublishedAccounts(spark, output)
    partitions = [("v_1/a", 2019), ("v_1/a", 2023)]
    accounts_df = make_df(
        spark,
        ACCOUNTS_SCHEMA,
        [(*partition, "RemPaid", 1, "r1", 1) for partition in partitions],
    )
    published.publish(accounts_df, partitions)
    with pytest.raises(Exception, match="lost executor"):
        published.publish(
            accounts_df.where("raise_error('lost executor') IS NULL"), partitions[1:]
        )
    assert published.complete_pairs() == {partitions[0]}
    published.publish(accounts_df, partitions[1:])
    assert published.complete_pairs() == set(partitions)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_regions_and_values_round_trip_in_every_format(spark, output, file_format):
    regions = ["NA", "", " padded ", 'a,"b"', "two\nlines", "null", "007", "\u00eele"]
    rows = [
        ("012", 2023, "RemPaid", ordinal, region, ordinal / 3e7)
        for ordinal, region in enumerate(regions)
    ]
    published = PublishedAccounts(spark, output, file_format=file_format)
    published.publish(make_df(spark, ACCOUNTS_SCHEMA, rows), [("012", 2023)])
    assert sorted(map(tuple, published.read().collect())) == rows


def test_exported_sheets_have_header_and_follow_region_list_order(
    spark, worked, output
):
    export_account_sheets(spark, worked, [("v12", 2023), ("v11c", 2019)], output)
    other_partition_mtimes = get_file_mtimes(f"{output}/sheets/version=v11c")
    export_account_sheets(spark, worked, [("v12", 2023)], output)

    assert (
        len(other_partition_mtimes) == 6
        and get_file_mtimes(f"{output}/sheets/version=v11c") == other_partition_mtimes
    )
    for measure_index, measure in enumerate(MEASURES):
        (csv_path,) = Path(
            output, f"sheets/version=v12/year=2023/sheet={measure}"
        ).glob("*.csv")
        header, *rows = csv.reader(csv_path.read_text().splitlines())
        assert header == ["Regions", measure[3:]]
        assert [(region, float(value)) for region, value in rows] == [
            (region, pytest.approx(values[measure_index]))
            for region, values in EXPECTED_SHEETS.items()
        ]


def test_economy_accounts_are_partitioned_by_year_and_sum_to_region_totals(
    spark, worked, output
):
    accounts_df = economy_accounts(spark, worked, [2019, 2023], output)
    assert {path.parent.name for path in get_file_mtimes(output)} == {
        "year=2019",
        "year=2023",
    }
    region_members_df = accounts_df.where("year = 2023 AND economy IN ('B', 'T')")
    assert to_sorted_rows(region_members_df.drop("year").groupBy().sum()) == [
        EXPECTED_SHEETS["NA"]
    ]
