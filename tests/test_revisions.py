"""Tests for merging revisions and map edits, and for rebuilding the accounts afterwards."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crossledger.catalog import COMPENSATION_TITLE, GDP, PANEL_FLOWS
from crossledger.plans.accounts.publish import regional_accounts_batch
from crossledger.plans.revisions.history import approx_revision_reach, revision_history
from crossledger.plans.revisions.merges import (
    apply_map_edits,
    extend_panel_year,
    merge_revisions,
)
from crossledger.plans.revisions.refresh import (
    current_accounts,
    refresh_accounts,
    republish_after_map_edits,
)
from crossledger.plans.revisions.vintages import (
    VINTAGE_DATES,
    accounts_as_of,
    revision_effects,
)
from crossledger.sources.inputs import Inputs
from tests.awkward import generate_edge_case_tables
from tests.rebuilds import rebuild_accounts
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    sample_data_dir,
    run_reference_sql,
    get_file_mtimes,
)
from tests.tables import BOP_YEARS, day, make_revision, write_tables
from tests.worked_example import EXPECTED_ACCOUNTS, TABLES

LATEST_FIGURES_QUERY = "SELECT measure, ordinal, region, value FROM stated WHERE version = 'v12' AND year = 2023"
REMITTANCES_PAID = PANEL_FLOWS["remittances"][0]


def test_late_older_revision_does_not_restore_deleted_cell(spark, tmp_path, output):
    panel = [("x", "A", {2019: 1, 2020: 2, 2021: 3})]
    initial_rows = [
        make_revision(5, ("x", "A", 2019), math.nan, 9),
        make_revision(6, ("x", "A", 2020), 20, 9),
    ]
    late_rows = [
        make_revision(7, ("x", "A", 2019), 10, 1, 20),
        make_revision(4, ("x", "A", 2020), -1, 9, 20),
    ]
    late_rows += [
        make_revision(8, ("y", "B", 2025), 50, 1, 20),
        make_revision(9, ("x", "A", 24), 4, 1, 20),
    ]
    for name, revisions in {"first": initial_rows, "late": late_rows}.items():
        data_dir = write_tables(
            tmp_path / name, indicator_panel=panel, indicator_revisions=revisions
        )
        merged_df = merge_revisions(spark, data_dir, loads=1, output_dir=output)
    assert to_sorted_rows(merged_df) == [
        ("x", "A", 2020, 20, 6),
        ("x", "A", 2021, 3, None),
        ("y", "B", 2025, 50, 8),
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/revisions"), "year", "reason"
    ) == [(24, "unusable_year")]


@pytest.mark.parametrize("job", [merge_revisions, apply_map_edits, revision_history])
def test_merge_is_idempotent_across_load_counts(spark, awkward, output, job):
    job(spark, awkward, loads=3, output_dir=output)
    assert_same_rows(
        job(spark, awkward, loads=1, output_dir=output),
        run_reference_sql(awkward, job.__name__),
    )


@pytest.mark.parametrize("job", [merge_revisions, revision_history])
def test_merging_small_late_load_matches_reference(
    spark, awkward, tmp_path, output, job
):
    tables = generate_edge_case_tables()
    revisions = tables.pop("indicator_revisions")
    for name, rows in {"bulk": revisions[40:], "late": revisions[:40]}.items():
        data_dir = write_tables(tmp_path / name, **tables, indicator_revisions=rows)
        merged_df = job(spark, data_dir, loads=1, output_dir=output)
    assert_same_rows(merged_df, run_reference_sql(awkward, job.__name__))


def test_late_revisions_split_and_merge_validity_intervals(spark, tmp_path, output):
    split_key = ("x", "split", 2020)
    merged_key = ("x", "joined", 2020)
    initial_rows = [
        make_revision(1, split_key, 1, 0),
        make_revision(2, split_key, 1, 2),
        make_revision(3, merged_key, 1, 0),
        make_revision(4, merged_key, 2, 1),
    ]
    late_rows = [
        make_revision(5, split_key, None, 1, 9),
        make_revision(6, merged_key, 1, 1, 9),
    ]
    for name, revisions in {"first": initial_rows, "late": late_rows}.items():
        history_df = revision_history(
            spark,
            write_tables(tmp_path / name, indicator_revisions=revisions),
            1,
            output,
        )
    assert to_sorted_rows(
        history_df.selectExpr(
            "economy", "day(valid_from)", "day(valid_to)", "value", "revision_id"
        )
    ) == [
        ("joined", 1, None, 1, 3),
        ("split", 1, 2, 1, 1),
        ("split", 2, 3, None, 5),
        ("split", 3, None, 1, 2),
    ]


def test_extended_panel_is_valid_input_and_cannot_overwrite_its_source(
    spark, worked, output
):
    extend_panel_year(spark, worked, output_dir=output)
    assert Inputs(spark, f"{output}/next_edition").panel.axis[-2:] == (2024, 2025)
    with pytest.raises(ValueError, match="would replace the panel"):
        extend_panel_year(spark, f"file:{output}/next_edition/", 2026, output)


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward, output):
    refreshed = refresh_accounts(spark, awkward, output_dir=output).toArrow()
    expected_old = run_reference_sql(
        awkward,
        "regional_accounts_batch",
        "SELECT * RENAME (value AS old_value) FROM stated",
    )
    expected_new = rebuild_accounts(
        awkward, "SELECT * RENAME (value AS new_value) FROM stated"
    )
    assert_same_rows(refreshed.drop_columns("new_value"), expected_old)
    assert_same_rows(refreshed.drop_columns("old_value"), expected_new)
    assert_same_rows(refresh_accounts(spark, awkward, output_dir=output), refreshed)


def test_vintage_includes_only_revisions_received_before_as_of_date(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Anchorage")
    accounts_df = accounts_as_of(session, awkward)
    for as_of in VINTAGE_DATES:
        vintage_df = accounts_df.where(F.col("as_of") == as_of).drop("as_of")
        assert_same_rows(
            vintage_df, rebuild_accounts(awkward, LATEST_FIGURES_QUERY, as_of)
        )


def test_revision_effects_reconcile_old_and_new_values(spark, awkward):
    effects_df = revision_effects(spark, awkward)
    as_of_by_expr = {
        "old_value": VINTAGE_DATES[0],
        "new_value": VINTAGE_DATES[-1],
        "old_value + reported_effect + estimate_effect + balancing_effect": VINTAGE_DATES[
            -1
        ],
    }
    for value_expr, as_of in as_of_by_expr.items():
        actual_df = effects_df.selectExpr(
            "measure", "ordinal", "region", f"{value_expr} AS value"
        )
        assert_same_rows(
            actual_df, rebuild_accounts(awkward, LATEST_FIGURES_QUERY, as_of)
        )


def test_single_revision_affects_own_region_peer_estimates_and_balancing(
    spark, tmp_path
):
    # A pays 6 instead of 1, which doubles T's estimate from 3 to 6. The balancing factor falls from 2.5 to 1.5.
    data_dir = write_tables(
        tmp_path,
        **TABLES,
        indicator_revisions=[make_revision(1, (REMITTANCES_PAID, "A", 2023), 6e6, 0)],
    )
    effects_df = revision_effects(
        spark, data_dir, since=date(2026, 1, 1), until=date(2026, 1, 2)
    )
    assert to_sorted_rows(
        effects_df.where("measure = 'RemPaid'").drop("measure", "ordinal")
    ) == [
        ("NA", 17.5, 0, 7.5, -10, 15),
        ("r1", 2.5, 12.5, 0, -6, 9),
        ("r3", 0, 0, 0, 0, 0),
    ]


def test_current_accounts_apply_revisions_downloads_and_map_edits(spark, tmp_path):
    """Each feed corrects an error introduced into the worked example's tables."""
    header = "SERIES_CODE,INDICATOR,2019\n"
    downloads = [
        (
            1,
            "",
            day(2),
            header
            + f"B.CD_T.D1.USD.A,{COMPENSATION_TITLE},9\nB.CD_T.D1.USD.A,{COMPENSATION_TITLE},4",
        ),
        (2, "", day(1), header + f"B.CD_T.D1.USD.A,{COMPENSATION_TITLE},7"),
        (
            3,
            "",
            day(3),
            header
            + f"B.CD_T.D1.USD.A,{COMPENSATION_TITLE},NA\nT.CD_T.D1.USD.A,Other,8",
        ),
    ]
    table_overrides = {
        "indicator_panel": [
            row for row in TABLES["indicator_panel"] if row[:2] != (GDP, "A")
        ],
        "indicator_revisions": [
            make_revision(1, (GDP, "A", 2021), 80, 0),
            make_revision(2, (GDP, "A", 2025), 120, 0),
        ],
        "bop_series": [
            row for row in TABLES["bop_series"] if row[0] != "B.CD_T.D1.USD.A"
        ],
        "bop_downloads": downloads,
        "region_map": [("v12", "A", "r3"), ("v12", "B", "NA")],
        "region_map_edits": [
            (1, "v12", "A", "r1", day(0)),
            (2, "v12", "T", "NA", day(0)),
        ],
    }
    accounts_df = current_accounts(
        spark, write_tables(tmp_path, **TABLES | table_overrides)
    )
    assert (
        to_sorted_rows(accounts_df, "region", "measure", "value") == EXPECTED_ACCOUNTS
    )


def test_download_without_title_updates_accounts_and_quarantines_bad_lines(
    spark, tmp_path, output
):
    # A and B swap their compensation paid, which leaves T's estimate and the world totals unchanged.
    content = "SERIES_CODE,INDICATOR,2019,2012\nA.DB_T.D1.USD.A,,1,\nB.DB_T.D1.USD.A,,4,7\nB.DB_T.D1,,9,9\nshort"
    data_dir = write_tables(
        tmp_path, **TABLES, bop_downloads=[(1, "", day(1), content)]
    )
    paid_df = current_accounts(spark, data_dir, output_dir=output).where(
        "measure = 'InvPaid'"
    )
    assert to_sorted_rows(paid_df, "region", "value") == [
        ("NA", 3.5),
        ("r1", 0.5),
        ("r3", 0),
    ]
    bad_lines_df, bad_cells_df = (
        spark.read.parquet(f"{output}/quarantine/{name}")
        for name in ("downloads", "downloaded_cells")
    )
    assert to_sorted_rows(bad_lines_df, "line_no", "reason") == [
        (4, "malformed_code"),
        (5, "field_count"),
    ]
    assert to_sorted_rows(bad_cells_df, "year", "value", "reason") == [
        (2012, 7, "unusable_year")
    ]


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_current_accounts_match_rebuild_from_merged_tables(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    pivot_columns = ", ".join(
        f"max(value) FILTER (year = {year}) AS yr{year}" for year in (*BOP_YEARS, 2025)
    )
    titles_query = "SELECT series_code, indicator FROM bop_series UNION SELECT series_code, indicator FROM lines"
    is_compensation = f"indicator = '{COMPENSATION_TITLE}'"
    pivot_query = f"SELECT series_code, indicator, {pivot_columns} FROM stated NATURAL JOIN ({titles_query}) WHERE {is_compensation}"
    merged_tables = {
        "bop_series": run_reference_sql(
            data_dir,
            "merge_bop_downloads",
            f"{pivot_query} GROUP BY ALL",
            lines=run_reference_sql(data_dir, "ingest_bop_files"),
        ),
        "region_map": run_reference_sql(data_dir, "apply_map_edits"),
    }
    expected = rebuild_accounts(
        data_dir,
        "SELECT * FROM stated WHERE version = 'v12' AND year = 2023",
        **merged_tables,
    )
    assert_same_rows(current_accounts(spark, data_dir), expected)


def test_refresh_overwrites_published_accounts(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        **TABLES,
        indicator_revisions=[make_revision(1, (REMITTANCES_PAID, "A", 2023), 6e6, 0)],
    )
    regional_accounts_batch(spark, data_dir, [2023], output_dir=output)
    refresh_accounts(spark, data_dir, [2023], output_dir=output)
    paid_df = regional_accounts_batch(spark, data_dir, [2023], ["v12"], output).where(
        "measure = 'RemPaid'"
    )
    assert to_sorted_rows(paid_df, "region", "value") == [
        ("NA", 15),
        ("r1", 9),
        ("r3", 0),
    ]


def test_republish_rewrites_only_rebuilt_partition(spark, tmp_path, output):
    edits = [(1, "v12", "A", "r3", day(0)), (2, "v11c", "A", None, day(0))]
    data_dir = write_tables(tmp_path, **TABLES, region_map_edits=edits)
    regional_accounts_batch(spark, data_dir, [2019, 2023], output_dir=output)
    mtimes_before = get_file_mtimes(f"{output}/accounts")

    accounts_df = republish_after_map_edits(spark, data_dir, output_dir=output)

    changed_files = {
        path
        for path, _ in mtimes_before.items()
        ^ get_file_mtimes(f"{output}/accounts").items()
    }
    assert {path.parents[1] for path in changed_files} == {
        Path(output, "accounts/version=v12/year=2023")
    }
    aid_df = accounts_df.where("measure = 'AidPaid' AND value > 0 AND year = 2023")
    assert to_sorted_rows(aid_df, "version", "region", "rebuilt") == [
        ("v11c", "r1", False),
        ("v12", "r3", True),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, awkward):
    exact_query = """
        SELECT coalesce(indicator, 'all') AS indicator, coalesce(month, 'all') AS month, count(*) AS deliveries,
               count(DISTINCT economy) AS economies, count(DISTINCT (indicator, economy, year)) AS cells
        FROM (SELECT *, strftime(released_at, '%Y-%m') AS month FROM indicator_revisions) feed
        GROUP BY CUBE (feed.indicator, feed.month)
    """
    for data_dir in (awkward, sample_data_dir("sf0.1")):
        exact_pdf = (
            run_sql(data_dir, exact_query)
            .to_pandas()
            .set_index(["indicator", "month"])
            .sort_index()
        )
        approx_pdf = (
            approx_revision_reach(spark, data_dir)
            .toPandas()
            .set_index(["indicator", "month"])
            .sort_index()
        )
        assert approx_pdf.deliveries.equals(exact_pdf.deliveries)
        assert approx_pdf.scope["all", "all"] == "total" and set(
            approx_pdf.scope["all"]
        ) == {"month", "total"}
        assert (
            (approx_pdf[exact_pdf.columns] - exact_pdf).abs()
            <= (exact_pdf * 0.05).clip(lower=2)
        ).all(axis=None)
