"""Tests for the command-line interface."""

from datetime import date

import pytest

from crossledger.cli import build_parser, main
from crossledger.jobs import discover_jobs
from tests.support import to_sorted_rows


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"crossledger {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("regional_accounts data --year 2019", "year", 2019),
        ("regional_accounts data", "output_dir", None),
        ("regional_accounts_batch data --versions v9a v12", "versions", ["v9a", "v12"]),
        (
            "export_account_sheets data --pairs v12:2023 v11c:2017",
            "pairs",
            [("v12", 2023), ("v11c", 2017)],
        ),
        ("accounts_as_of data --dates 2026-04-01", "dates", [date(2026, 4, 1)]),
        ("series_spikes data --factor 2.5", "factor", 2.5),
        ("gap_runs data --conf a=b=c --conf d=", "conf", [("a", "b=c"), ("d", "")]),
    ],
)
def test_parses_options_by_parameter_type(arguments, option, value):
    assert vars(build_parser().parse_args(arguments.split()))[option] == value


def test_prints_result_or_writes_parquet(spark, worked, output, capsys):
    command = [
        "series_at_years",
        worked,
        "--indicators",
        "NY.GDP.MKTP.CD",
        "--years",
        "2023",
    ]
    main(command)
    assert "|2023|100.0|" in capsys.readouterr().out
    main([*command, "--result", output])
    assert to_sorted_rows(spark.read.parquet(output)) == [
        ("NY.GDP.MKTP.CD", "A", 2023, 100)
    ]


def test_validation_error_prints_message_and_exits_nonzero(spark, worked, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["regional_accounts", worked, "--version", "v99"])
    assert "no region list for ['v99']" in capsys.readouterr().err
