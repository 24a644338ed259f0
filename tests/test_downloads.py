"""Tests for parsing and ingesting downloaded exports. The malformed exports here are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from crossledger.functions.delimited import parse_decimal, split_fields
from crossledger.plans.extracts.payments import ingest_bop_files
from crossledger.plans.revisions.merges import merge_bop_downloads
from crossledger.sources.downloads import get_accepted_cells, parse_lines
from crossledger.sources.inputs import Inputs
from crossledger.storage.downloads import DOWNLOAD_TABLES, LEDGER, QUARANTINE
from crossledger.storage.loads import LoadStore
from tests.support import assert_same_rows, to_sorted_rows, run_reference_sql, make_df
from tests.tables import day, write_tables

CODE = "A.DB_T.D1.USD.A"

EXPORT = "\r\n".join(
    [
        "\ufeffYR2020,SERIES_CODE,INDICATOR,2024-Q1,2019",
        f' 1.5e1 ,{CODE},"Cash, ""kind""",x,NA',
        "",
        f"3.1 (p),{CODE},,,-.5",
        f'1,{CODE},"open,,2',
        "1,A.DB_T,short code,,2",
        "Source: made up",
    ]
)
FILES = [
    (1, "a.csv", day(1), EXPORT),
    (2, "b.csv", day(2), None),
    (3, "c.csv", day(3), "<html>502</html>"),
]


def export(year: int, cell: str) -> str:
    return f"SERIES_CODE,INDICATOR,{year}\n{CODE},x,{cell}"


def test_loads_cells_and_quarantines_invalid_input_with_raw_text(
    spark, tmp_path, output
):
    cells_df = ingest_bop_files(
        spark, write_tables(tmp_path, bop_downloads=FILES), output
    )
    assert to_sorted_rows(cells_df) == [
        (1, 2, CODE, 'Cash, "kind"', 2019, None, "missing"),
        (1, 2, CODE, 'Cash, "kind"', 2020, 15, "ok"),
        (1, 4, CODE, None, 2019, -0.5, "ok"),
        (1, 4, CODE, None, 2020, None, "bad"),
    ]
    assert to_sorted_rows(
        LoadStore(spark, f"{output}/downloads", DOWNLOAD_TABLES).read(QUARANTINE)
    ) == [
        (1, 4, 2020, "cell", "not_a_number", "3.1 (p)"),
        (1, 5, None, "line", "broken_quoting", f'1,{CODE},"open,,2'),
        (1, 6, None, "line", "malformed_code", "1,A.DB_T,short code,,2"),
        (1, 7, None, "line", "field_count", "Source: made up"),
        (2, 1, None, "file", "empty", None),
        (3, 1, None, "file", "bad_header", "<html>502</html>"),
    ]


def test_reingesting_file_is_idempotent(spark, tmp_path, output):
    ingest_bop_files(
        spark, write_tables(tmp_path / "first", bop_downloads=FILES), output
    )
    second_input_dir = write_tables(
        tmp_path / "later", bop_downloads=[*FILES, (4, "a.csv", day(4), EXPORT)]
    )
    assert to_sorted_rows(
        ingest_bop_files(spark, second_input_dir, output).groupBy("file_id").count()
    ) == [(1, 4), (4, 4)]


def test_incremental_merge_keeps_value_from_latest_export(spark, tmp_path, output):
    series = [(CODE, "x", {2018: 1, 2019: 2})]
    files = [
        (1, "", day(5), export(2019, "20")),
        (2, "", day(6), export(2018, "NA")),
        (3, "", day(6), ""),
    ]
    new_files = [
        (4, "", day(1), export(2019, "-1")),
        (5, "", day(7), export(2025, "50")),
    ]
    merge_bop_downloads(
        spark,
        write_tables(tmp_path / "a", bop_series=series, bop_downloads=files),
        1,
        output,
    )
    merged_df = merge_bop_downloads(
        spark, write_tables(tmp_path / "b", bop_downloads=files + new_files), 1, output
    )
    assert to_sorted_rows(merged_df, "year", "value", "file_id") == [
        (2018, 1, None),
        (2019, 20, 1),
        (2025, 50, 5),
    ]
    store = LoadStore(spark, f"{output}/merged_bop", [LEDGER, QUARANTINE])
    assert store.read(LEDGER).count() == 5
    assert to_sorted_rows(store.read(QUARANTINE), "file_id", "reason") == [(3, "empty")]


def test_parsing_in_blocks_matches_reference_sql(spark, awkward):
    cells_df = get_accepted_cells(
        parse_lines(Inputs(spark, awkward).table("bop_downloads"), block_lines=3)
    )
    assert_same_rows(
        cells_df.drop("downloaded_at"), run_reference_sql(awkward, "ingest_bop_files")
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a,"\\ \u00e9\u2028', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(300)
    ]
    records.append(['"' * 30_000, "," * 30_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = make_df(
        spark, "n int, line string", enumerate(buffer.getvalue().split("\n")[:-1])
    )
    assert [
        fields
        for _, fields in sorted(
            lines_df.select("n", split_fields(F.col("line"))).collect()
        )
    ] == records


@pytest.mark.parametrize(
    "numbers",
    [
        {"1": 1, "+2.": 2, "-.5": -0.5, "1E3": 1000, "007": 7, "1e-999": 0},
        dict.fromkeys(
            [
                "",
                ".",
                "e3",
                "1e",
                "1e999",
                "NaN",
                "Infinity",
                "1d",
                "0x1F",
                "1,5",
                "1 0",
                "\u0661",
                "1\n",
            ]
        ),
    ],
)
def test_parse_decimal_accepts_only_finite_decimals(spark, numbers):
    text_df = make_df(spark, "text string", [(text,) for text in numbers])
    assert (
        dict(text_df.select("text", parse_decimal(F.col("text"))).collect()) == numbers
    )
