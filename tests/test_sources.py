"""Tests for the input table readers and the extract jobs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crossledger.catalog import COMPENSATION_TITLE, GDP, POPULATION
from crossledger.plans.accounts import weights
from crossledger.plans.accounts.classifications import aggregate_regions
from crossledger.plans.accounts.publish import regional_accounts
from crossledger.plans.accounts.weights import apply_overrides, fill_gdp
from crossledger.plans.extracts import indicators
from crossledger.plans.extracts.indicators import (
    series_at_years,
    series_since,
    wide_to_long,
)
from crossledger.plans.extracts.payments import bop_extract
from crossledger.plans.extracts.sheets import load_mappings
from crossledger.plans.quality.inputs import validate_inputs
from crossledger.plans.revisions.refresh import (
    refresh_accounts,
    republish_after_map_edits,
)
from crossledger.sources.inputs import ACCOUNT_TABLES, Inputs
from crossledger.streaming.regional import stream_regional_accounts
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_reference_sql,
    get_file_mtimes,
)
from tests.tables import write_table, write_tables
from tests.worked_example import EXPECTED_ACCOUNTS, TABLES

PANEL = [
    ("a", "A", {2021: 1, 2024: 4}),
    ("a", "A", {2021: 1, 2024: 4}),
    ("b", "B", {2024: 7}),
    ("c", "A", {1990: 1}),
]

SHEETS = {
    "fill_map": [
        ("A", "NA"),
        ("A", None),
        ("B", "g"),
        ("B", "h"),
        ("C", None),
        (None, "g"),
    ],
    "region_map": [
        ("v12", "A", "r1"),
        ("v12", "B", "tbd"),
        ("v12", "C", "r1"),
        ("v12", "C", "r2"),
    ],
    "region_set": [("v12", 1, "r1")],
}


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_csv_and_orc_inputs_produce_same_accounts(spark, worked, tmp_path, file_format):
    for name in ACCOUNT_TABLES:
        df = spark.read.parquet(f"{worked}/{name}.parquet")
        df.write.save(f"{tmp_path}/{name}.{file_format}", file_format, header=True)
    assert (
        to_sorted_rows(
            regional_accounts(spark, str(tmp_path)), "region", "measure", "value"
        )
        == EXPECTED_ACCOUNTS
    )


def test_reads_spreadsheet_exports_with_source_headers(spark, tmp_path):
    (tmp_path / "fill_map.csv").write_text(
        'longnames,economy,Regions\n"Isle, The",NA,NA\n'
    )
    (tmp_path / "bop_series.csv").write_text(
        "INDICATOR,YR2019,2019-Q1,2017,SERIES_CODE\nx,1.5,9,NA,A.DB_T.D1.USD.A\n"
    )
    (tmp_path / "indicator_panel.csv").write_text(
        "Name,Country Code,Indicator Code,1960,1961,\nIsle,NA,x,,2,\n"
    )
    inputs = Inputs(spark, str(tmp_path))
    assert to_sorted_rows(inputs.panel.to_long()) == [
        ("x", "NA", 1960, None),
        ("x", "NA", 1961, 2),
    ]
    assert to_sorted_rows(inputs.fill_map) == [("NA", "NA")]
    assert (inputs.bop.axis, inputs.bop.rows.first().cells) == (
        (2017, 2019),
        [None, 1.5],
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="indicator_panel"):
        series_since(spark, str(tmp_path))


def test_rejects_missing_column_and_wrong_type(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        pa.table({"version": ["v12"], "ordinal": ["first"]}),
        tmp_path / "region_set.parquet",
    )
    with pytest.raises(
        ValueError, match="ordinal is string but should be int; region is missing"
    ):
        validate_inputs(spark, data_dir)


@pytest.mark.parametrize(
    "sheet",
    [{"economy": ["A"], "Regions": ["g"]}, {"economy": ["A"], "fill_group": [1]}],
)
def test_schema_mismatch_leaves_existing_output_unchanged(
    spark, tmp_path, output, sheet
):
    data_dir = write_tables(tmp_path, **TABLES)
    regional_accounts(spark, data_dir, output_dir=output)
    mtimes_before = get_file_mtimes(output)
    pq.write_table(pa.table(sheet), tmp_path / "fill_map.parquet")
    for job in (
        fill_gdp,
        republish_after_map_edits,
        refresh_accounts,
        stream_regional_accounts,
    ):
        with pytest.raises(
            ValueError, match="fill_group is (missing|bigint) but should be string"
        ):
            job(spark, data_dir, output_dir=output)
    with pytest.raises(ValueError, match="fill_group"):
        Inputs(spark, data_dir).table("fill_map")
    assert get_file_mtimes(output) == mtimes_before


def test_handles_region_set_too_large_to_broadcast(cramped_spark, tmp_path):
    regions = [("v12", i, f"r{i}") for i in range(100_002)]
    data_dir = write_tables(tmp_path, **TABLES | {"region_set": regions})
    totals_df = aggregate_regions(cramped_spark, data_dir, [2023], indicators=[GDP])
    assert totals_df.count() == len(regions) and to_sorted_rows(
        totals_df.where("value <> 0"), "region", "value"
    ) == [("r1", 1e-4)]


def test_default_overrides_apply_when_overrides_table_is_missing(spark, tmp_path):
    write_table(tmp_path / "indicator_panel.parquet", "indicator_panel", [])
    result_df = apply_overrides(spark, str(tmp_path)).where("year = 2023")
    assert to_sorted_rows(result_df) == [
        (GDP, "TWN", 2023, 756590000000, True),
        (POPULATION, "TWN", 2023, 23424442, True),
    ]


def test_extract_accepts_multiple_indicators_and_reports_counts(
    spark, tmp_path, output
):
    extracted_df = series_since(
        spark, write_tables(tmp_path, indicator_panel=PANEL), ["a", "b"], 2023, output
    )
    assert to_sorted_rows(extracted_df) == [
        ("a", "A", 2023, 3),
        ("a", "A", 2024, 4),
        ("b", "B", 2023, None),
        ("b", "B", 2024, 7),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{output}/reports/counts")) == [
        (2023, 2, 1),
        (2024, 2, 2),
    ]


def test_year_column_is_required_for_explicit_years_but_not_start_year(spark, tmp_path):
    data_dir = write_tables(tmp_path, indicator_panel=PANEL)
    assert to_sorted_rows(series_since(spark, data_dir, "c", 1993), "year")[0] == (
        1995,
    )
    assert series_since(spark, data_dir, "c", 2030).isEmpty()
    with pytest.raises(ValueError, match="1993"):
        series_at_years(spark, data_dir, "c", [1993])


def test_bop_extract_filters_by_accounting_entry_and_scales_to_base_units(
    spark, tmp_path, output
):
    series = [
        ("AAA.DB_T.D1.USD.A", COMPENSATION_TITLE, {2017: 1, 2019: 3}),
        ("AAA.DB_T.D1.LOC.A", COMPENSATION_TITLE, {2018: 8}),
        ("AAA.CD_T.D1.USD.A", COMPENSATION_TITLE, {2017: 4}),
        ("BBB.DB_T.D1.USD.A", COMPENSATION_TITLE, {2019: 5}),
        ("CCC.DB_T.D1.USD", COMPENSATION_TITLE, {2018: 6}),
        ("DDD.DB_T.D4.USD.A", "Investment income", {2018: 9}),
    ]
    data_dir = write_tables(tmp_path, bop_series=series)
    paid_df = bop_extract(spark, data_dir, COMPENSATION_TITLE, "DB_T", [2018], output)
    assert to_sorted_rows(paid_df, "economy", "value") == [("AAA", 2e6), ("AAA", 8e6)]
    assert to_sorted_rows(spark.read.parquet(f"{output}/reports/counts")) == [
        (2018, 2, 2)
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/series_codes"), "series_code"
    ) == [("CCC.DB_T.D1.USD",)]
    with pytest.raises(ValueError, match="2012"):
        bop_extract(spark, data_dir, years=[2012])


def test_reload_overwrites_observations_and_preserves_other_files(
    spark, tmp_path, output
):
    wide_to_long(spark, write_tables(tmp_path / "old", indicator_panel=PANEL), output)
    Path(output, "notes.txt").write_text("kept")
    reloaded_df = wide_to_long(
        spark, write_tables(tmp_path / "new", indicator_panel=PANEL[2:3]), output
    )
    assert to_sorted_rows(reloaded_df.dropna()) == [("b", "B", 2024, 7)]
    assert {path.parent.name for path in get_file_mtimes(output)} == {"indicator=b"}
    assert Path(output, "notes.txt").exists()


def test_rows_per_write_task_stay_bounded_for_large_panel(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(indicators, "OBSERVATIONS_PER_TASK", 1000, raising=False)
    panel = [("a", f"E{i}", {2024: i}) for i in range(1500)]
    stored_df = wide_to_long(
        spark, write_tables(tmp_path, indicator_panel=panel + panel[::50]), output
    )
    assert to_sorted_rows(stored_df.dropna()) == sorted(
        ("a", economy, 2024, cells[2024]) for _, economy, cells in panel
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in get_file_mtimes(output)
    ]
    assert (
        sum(rows_per_file) == 1500 * stored_df.select("year").distinct().count()
        and max(rows_per_file) <= 2000
    )


def test_stores_valid_mappings_and_quarantines_invalid_ones(spark, tmp_path, output):
    load_mappings(spark, write_tables(tmp_path, **SHEETS), output)
    assert to_sorted_rows(spark.read.parquet(f"{output}/lookup")) == [
        ("fill", "all", "A", "NA"),
        ("region", "v12", "A", "r1"),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/map_entries"),
        "kind",
        "economy",
        "reason",
    ) == [
        ("fill", None, "no_economy"),
        ("fill", "B", "conflict"),
        ("fill", "C", "blank"),
        ("region", "B", "unlisted"),
        ("region", "C", "conflict"),
    ]


@pytest.mark.parametrize(
    ("job", "conflict"),
    [(fill_gdp, ("B", "g", "h")), (aggregate_regions, ("C", "r1", "r2"))],
)
def test_conflicting_mappings_are_quarantined_and_logged(
    spark, tmp_path, output, caplog, job, conflict
):
    job(spark, write_tables(tmp_path, **SHEETS), output_dir=output)
    conflicts_df = spark.read.parquet(f"{output}/quarantine/map_entries").where(
        "reason = 'conflict'"
    )
    assert to_sorted_rows(conflicts_df, "economy", "first_label", "last_label") == [
        conflict
    ]
    assert "set aside" in caplog.text


def test_multi_pass_imputation_matches_reference(spark, awkward, monkeypatch):
    monkeypatch.setattr(weights, "INDICATORS_PER_PASS", 4)
    assert_same_rows(
        weights.ratio_impute(spark, awkward), run_reference_sql(awkward, "ratio_impute")
    )


@pytest.mark.parametrize("job", [apply_overrides, fill_gdp, weights.ratio_impute])
def test_single_year_run_matches_filtered_full_run(spark, awkward, job):
    expected = run_reference_sql(
        awkward, job.__name__, "SELECT * FROM stated WHERE year = 2011"
    )
    assert_same_rows(job(spark, awkward, [2011]), expected)


def test_aggregate_regions_filters_by_year_and_version(spark, awkward):
    expected = run_reference_sql(
        awkward,
        "aggregate_regions",
        "SELECT * FROM stated WHERE year = 2011 AND version = 'v12'",
    )
    assert_same_rows(aggregate_regions(spark, awkward, [2011], ["v12"]), expected)


def test_invalid_rows_are_reported_with_violated_rule(spark, tmp_path, output):
    validate_inputs(
        spark,
        write_tables(tmp_path, indicator_panel=PANEL, fill_map=SHEETS["fill_map"][2:5]),
        output,
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/reports/offenders"), "rule", "record"
    ) == [
        ("fill_conflict", '{"economy":"B","first":"g","last":"h"}'),
        ("fill_null", '{"economy":"C","fill_group":null}'),
        ("panel_repeats", '{"economy":"A","indicator":"a"}'),
    ]
