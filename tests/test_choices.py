"""Tests for user-supplied series, weights, peer maps and region classifications."""

from pathlib import Path

import pyarrow.compute as pc
import pytest

from crossledger.catalog import GDP, PANEL_FLOWS, POPULATION
from crossledger.cli import build_parser
from crossledger.plans.accounts.custom import (
    PeerMap,
    Request,
    custom_series_build,
    peer_map_trial,
)
from crossledger.plans.accounts.editions import add_version, edition_bridge
from crossledger.plans.accounts.flows import reconcile_flows
from crossledger.plans.accounts.publish import export_account_sheets, regional_accounts
from crossledger.plans.accounts.weights import fill_gdp, ratio_impute
from crossledger.storage import published
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    run_reference_sql,
    get_file_mtimes,
)
from tests.tables import write_tables
from tests.worked_example import EXPECTED_ACCOUNTS, TABLES

PAID, RECEIVED = PANEL_FLOWS["remittances"]


def sheet(directory: Path, filename: str, content: str) -> str:
    (directory / filename).write_text(content, encoding="utf-8")
    return str(directory / filename)


def test_imputes_custom_indicators_with_custom_weight(spark, worked):
    # A and B pay 5 million in total and have a combined population of 30. T's population is 10.
    imputed_df = ratio_impute(
        spark, worked, [2023], indicators=[PAID], weight="population"
    )
    assert to_sorted_rows(imputed_df, "economy", "value") == [
        ("A", 1e6),
        ("B", 4e6),
        ("T", pytest.approx(5e6 / 3)),
    ]
    with pytest.raises(ValueError, match="name one of the weights"):
        ratio_impute(spark, worked, indicators=["uncatalogued"])


def test_custom_pair_reconciles_like_builtin_flow(spark, worked):
    custom_df = reconcile_flows(spark, worked, [2023], pair=[PAID, RECEIVED])
    builtin_df = reconcile_flows(spark, worked, [2023]).where("flow = 'remittances'")
    assert_same_rows(custom_df.drop("flow"), builtin_df.drop("flow"))


def test_custom_peer_map_overrides_default(spark, worked, tmp_path):
    # Without T as a donor, B is imputed from A's GDP per capita.
    peer_map_path = sheet(
        tmp_path, "peers.csv", "economy,Regions\nA,near\nB,near\nT,far\n"
    )
    weights_df = fill_gdp(spark, worked, [2023], peer_map=peer_map_path)
    assert to_sorted_rows(weights_df, "economy", "gdp") == [
        ("A", 100),
        ("B", 200),
        ("T", 300),
    ]
    paid_df = regional_accounts(spark, worked, peer_map=peer_map_path).where(
        "measure = 'RemPaid'"
    )
    assert to_sorted_rows(paid_df, "region", "value") == [
        ("NA", 10),
        ("r1", 2.5),
        ("r3", 0),
    ]


def test_request_overwrites_only_its_own_output(spark, worked, output):
    custom_series_build(
        spark,
        worked,
        [Request("sent", (PAID, RECEIVED), POPULATION)],
        [2023],
        output_dir=output,
    )
    mtimes_before = get_file_mtimes(f"{output}/custom_series")
    income_df = custom_series_build(
        spark,
        worked,
        [Request("income", (GDP,), POPULATION)],
        [2023],
        output_dir=output,
    )
    assert to_sorted_rows(
        income_df.where("version = 'v12'"),
        "request",
        "side",
        "region",
        "value",
        "estimated",
    ) == [
        ("income", "single", "NA", 200e-6, 1),
        ("income", "single", "r1", 100e-6, 0),
        ("income", "single", "r3", 0, 0),
    ]
    assert (
        mtimes_before
        and mtimes_before.items() <= get_file_mtimes(f"{output}/custom_series").items()
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/reports/custom_balance"), "request", "scale"
    ) == [("sent", 0.25)]


def test_cli_parses_requests_and_peer_maps():
    parse = build_parser().parse_args
    assert parse(
        "custom_series_build data --requests trade:A,B:W".split()
    ).requests == [("trade", ("A", "B"), "W")]
    assert parse("peer_map_trial data --peer-maps new=maps/a=1".split()).peer_maps == [
        ("new", "maps/a=1")
    ]


def test_peer_map_with_renamed_groups_matches_baseline(spark, worked, tmp_path, output):
    renamed_map = PeerMap(
        "renamed",
        sheet(tmp_path, "a.csv", "economy,fill_group\nA,x\nB,x\nT,x\nZ,x\nZ,y\n"),
    )
    trial_df = peer_map_trial(
        spark, worked, [renamed_map], years=[2023], output_dir=output
    )
    assert (
        to_sorted_rows(trial_df, "region", "measure", "value")
        == to_sorted_rows(trial_df, "region", "measure", "base_value")
        == EXPECTED_ACCOUNTS
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine/candidate_entries")
    assert to_sorted_rows(quarantined_df, "candidate", "economy", "reason") == [
        ("renamed", "Z", "conflict")
    ]
    with pytest.raises(ValueError, match="fill_group is missing"):
        peer_map_trial(
            spark,
            worked,
            [PeerMap("bad", sheet(tmp_path, "b.csv", "economy,other\nA,x\n"))],
        )


def test_each_candidate_matches_standalone_build(spark, awkward):
    trial = peer_map_trial(spark, awkward).toArrow()
    accounts_sql = "SELECT year, measure, ordinal, region, value, coalesce(economies, 0) AS economies FROM stated"
    accounts_sql += (
        " LEFT JOIN counted USING (version, year, region) WHERE version = 'v12'"
    )
    counts_sql = "SELECT version, year, region, count(gdp) AS economies FROM stated NATURAL JOIN placed GROUP BY ALL"
    region_members = run_reference_sql(awkward, "region_members")
    assert len(pc.unique(trial["candidate"])) > 2
    for candidate in pc.unique(trial["candidate"]).to_pylist():
        peer_map = run_sql(
            awkward,
            f"SELECT economy, region AS fill_group FROM region_map WHERE version = '{candidate}'",
        )
        economy_counts = run_reference_sql(
            awkward, "fill_gdp", counts_sql, fill_map=peer_map, placed=region_members
        )
        expected = run_reference_sql(
            awkward,
            "regional_accounts_batch",
            accounts_sql,
            fill_map=peer_map,
            counted=economy_counts,
        )
        assert_same_rows(
            trial.filter(pc.field("candidate") == candidate).select(
                expected.column_names
            ),
            expected,
        )


def test_add_version_from_csv_files(spark, worked, tmp_path, output):
    regional_accounts(spark, worked, output_dir=output)
    mtimes_before = get_file_mtimes(f"{output}/accounts")
    map_path = sheet(
        tmp_path,
        "map.csv",
        'economy,Regions\nA," a, ""b"""\nB,NA\nT,NA\nT,\n,NA\nX,NA\nX,na\n',
    )
    list_path = sheet(
        tmp_path, "list.csv", '﻿Regions\r\nNA\r\n\r\n" a, ""b"""\r\n""\r\nNA\r\nna \r\n'
    )

    paid_df = add_version(
        spark, worked, "v13", map_path, list_path, [2023], output
    ).where("measure = 'RemPaid'")
    expected = [(1, "NA", 17.5), (2, ' a, "b"', 2.5), (3, "NA", 17.5), (4, "na ", 0)]
    assert to_sorted_rows(paid_df, "ordinal", "region", "value") == expected
    quarantined_df = spark.read.parquet(f"{output}/quarantine/map_entries").where(
        "version = 'v13'"
    )
    assert to_sorted_rows(quarantined_df, "economy", "reason") == [
        (None, "no_economy"),
        ("X", "conflict"),
    ]

    mtimes_after = get_file_mtimes(output)
    add_version(spark, worked, "v13", map_path, list_path, [2023], output)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and get_file_mtimes(output) == mtimes_after
    )
    assert regional_accounts(spark, worked, 2019, "v13", output).count() == 4 * 6


def test_add_version_rejects_invalid_input_before_writing(
    spark, worked, tmp_path, output
):
    map_path = sheet(tmp_path, "map.csv", "economy,Regions\nA,r\n")
    list_path = sheet(tmp_path, "list.csv", "Name\nr\n")
    with pytest.raises(ValueError, match="region is missing"):
        add_version(spark, worked, "v13", map_path, list_path, output_dir=output)
    with pytest.raises(ValueError, match="needs a name other than"):
        add_version(spark, worked, "v12", map_path, map_path, output_dir=output)
    assert not Path(output).exists()


def test_edition_bridge_separates_reclassification_from_growth(spark, tmp_path):
    # In 2019, A pays 2.5 and B pays 10. T pays 7.5 in 2023 and has no weights before that year.
    table_overrides = {"region_map": [*TABLES["region_map"], ("v11c", "B", "r1")]}
    bridge_df = edition_bridge(
        spark,
        write_tables(tmp_path, **TABLES | table_overrides),
        ("v11c", 2019),
        ("v12", 2023),
    )
    assert to_sorted_rows(bridge_df.where("measure = 'RemPaid'").drop("measure")) == [
        ("NA", 0, 0, 0, 10, 7.5, 0, 17.5),
        ("r1", 12.5, 0, 10, 0, 0, 0, 2.5),
        ("r3", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_interrupted_export_is_not_marked_complete(spark, worked, output, monkeypatch):
    export_account_sheets(spark, worked, [("v12", 2023), ("v12", 2019)], output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            published,
            "run_together",
            lambda session, first_task, second_task: first_task() or 1 / 0,
        )
        export_account_sheets(spark, worked, [("v12", 2023)], output)
    assert published.PublishStatus(spark, f"{output}/sheets").complete_pairs() == {
        ("v12", 2019)
    }
    with pytest.raises(ValueError, match="export them again"):
        published.read_sheets(spark, f"{output}/sheets", [("v12", 2023)])
