"""Tests for the CSV dialect, line numbering, the manifest and exports. All malformed lines are synthetic."""

import csv
import gzip
import os
from datetime import date, datetime
from itertools import product
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from bankflow.entities import CREDITS, TRANSACTIONS, WATCHLISTS
from bankflow.sources.landing_format import filter_accepted, parse_lines, header
from tests.support import assert_rows_equal, create_df, land_file, settings

VALID_WATCHLIST_LINES = {
    "e1,Plain,Individual,Low,2024-02-29": (
        "e1",
        "Plain",
        "Individual",
        "Low",
        date(2024, 2, 29),
    ),
    'e2,"Dune, ""Sand"" & Co",,null,"2024-01-05"\r': (
        "e2",
        'Dune, "Sand" & Co',
        None,
        None,
        date(2024, 1, 5),
    ),
    ' e3 ,in"side,back\\,NULL,"null"': (" e3 ", 'in"side', "back\\", "NULL", None),
    ',"","""",a\rb,': (None, None, '"', "a\rb", None),
    'e5,"{}",,,'.format('long "" , ' * 20_000): (
        "e5",
        'long " , ' * 20_000,
        None,
        None,
        None,
    ),
}
MALFORMED_WATCHLIST_LINES = [
    " ",
    "e1,a,b,c",
    "e1,a,b,c,,source",
    'e1,"open,b,c,',
    'e1,"a"b,c,d,',
    'e1,"a"",b,c,',
    ',,,,,"',
]
BAD_VALUES = {
    (WATCHLISTS, "listed_date"): [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05 00:00:00",
        "0000-01-01",
    ],
    (TRANSACTIONS, "transaction_date"): [
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05 10:00:00.1234567",
        "2024-01-05 10:00:00Z",
    ],
    (TRANSACTIONS, "amount"): ["NaN", "Infinity", "1d", "0x10", ".5", "5.", "1e", " 1"],
    (TRANSACTIONS, "is_flagged"): ["1", "t", "yes", "true "],
    (CREDITS, "credit_score"): ["1.0", "1e3", "9223372036854775808", "٣", "+"],
}


def parse_test_lines(spark, entity, lines, **options):
    return parse_lines(
        create_df(spark, [(line,) for line in lines], "line string"), entity, **options
    )


def make_line(entity, **texts):
    return ",".join(texts.get(name, "") for name in entity.file_schema.fieldNames())


def test_valid_lines_are_cast_to_schema_without_trimming(spark):
    lines = [
        header(WATCHLISTS),
        *VALID_WATCHLIST_LINES,
        "",
        "\r",
        header(WATCHLISTS) + "\r",
    ]
    assert_rows_equal(
        filter_accepted(parse_test_lines(spark, WATCHLISTS, lines)),
        [(*row, None) for row in VALID_WATCHLIST_LINES.values()],
    )


def test_parses_supported_numeric_timestamp_and_boolean_formats(spark):
    lines = [
        make_line(
            TRANSACTIONS,
            transaction_date="2024-03-10 02:30:00.5",
            amount="-1.5E+3",
            is_flagged="tRuE",
        ),
        make_line(
            TRANSACTIONS,
            transaction_date="0001-01-01 00:00:00",
            amount="+007",
            is_flagged="FALSE",
        ),
    ]
    parsed_df = filter_accepted(parse_test_lines(spark, TRANSACTIONS, lines)).select(
        "transaction_date", "amount", "is_flagged"
    )
    assert_rows_equal(
        parsed_df,
        [
            (datetime(2024, 3, 10, 2, 30, 0, 500_000), -1500.0, True),
            (datetime.min, 7.0, False),
        ],
    )


def test_malformed_quoting_and_wrong_field_counts_are_rejected(spark):
    parsed_df = parse_test_lines(spark, WATCHLISTS, MALFORMED_WATCHLIST_LINES).select(
        "line", "outcome", "reason", "bad_column"
    )
    assert_rows_equal(
        parsed_df,
        [(line, "rejected", "shape", None) for line in MALFORMED_WATCHLIST_LINES],
    )


@pytest.mark.parametrize(
    "entity, column", BAD_VALUES, ids=[column for _, column in BAD_VALUES]
)
def test_lines_with_invalid_values_are_rejected_despite_column_pruning(
    spark, entity, column
):
    lines = [make_line(entity, **{column: text}) for text in BAD_VALUES[entity, column]]
    parsed_df = parse_test_lines(spark, entity, lines)
    assert_rows_equal(
        parsed_df.select("line", "reason", "bad_column"),
        [(line, "value", column) for line in lines],
    )
    assert filter_accepted(parsed_df).select(entity.key).count() == 0


def test_null_marker_is_configurable(spark):
    valid_df = filter_accepted(
        parse_test_lines(spark, WATCHLISTS, ["\\N,null,,,\\N"], null_text="\\N")
    )
    assert_rows_equal(valid_df, [(None, "null", None, None, None, None)])


def test_rejects_keep_line_numbers_across_input_splits(spark, landing):
    lines = [
        header(CREDITS),
        *(
            f"bad {line_no}" if line_no % 7 == 0 else "c,1,1,1,1,1,1"
            for line_no in range(2, 400)
        ),
    ]
    lines[99] = ""
    file_names = ("one file.csv", "in parts/part-0", "in parts/part-1")
    for name in file_names:
        land_file(landing, CREDITS, name, lines)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        valid_df, rejected_df = landing.read(CREDITS)
        expected = [
            (name, line_no, f"bad {line_no}")
            for name in file_names
            for line_no in range(7, 400, 7)
        ]
        assert_rows_equal(rejected_df.select("file_name", "line_no", "line"), expected)
        assert valid_df.count() == len(file_names) * lines.count("c,1,1,1,1,1,1")


def test_reads_compressed_files_and_rejects_non_utf8_lines(landing):
    content = (
        "e1,Düne,,,\n".encode()
        + "e2,Düne,,,\n".encode("latin-1")
        + b"e3,No line end,,,"
    )
    Path(landing.folder(WATCHLISTS).path, "a.csv.gz").write_bytes(
        gzip.compress(content)
    )
    valid_df, rejected_df = landing.read(WATCHLISTS)
    assert_rows_equal(valid_df.select("entity_name"), [("Düne",), ("No line end",)])
    assert_rows_equal(
        rejected_df.select("line_no", "line", "reason"),
        [(2, "e2,D\ufffdne,,,", "encoding")],
    )


def test_manifest_lists_file_sizes_and_modification_times_without_parsing(
    spark, landing
):
    landed_at = datetime(2024, 9, 1, 8, 30)
    epoch = landed_at.replace(
        tzinfo=ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    ).timestamp()
    for name in (
        "credits/100% ü+.csv",
        "credits/_uploading.csv",
        "stray/note.txt",
        "loose.txt",
    ):
        path = Path(landing.root.path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\xff\x00\n")
        os.utime(path, (epoch, epoch))
    expected_files = [
        ("credits", "100% ü+.csv"),
        ("stray", "note.txt"),
        (None, "loose.txt"),
    ]
    assert_rows_equal(
        landing.manifest(), [(*file, 3, landed_at) for file in expected_files]
    )


def fields_by_hand(line):
    """Split a line into fields with a reference parser for the CSV dialect. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


def test_quote_and_comma_combinations_match_reference_parser(spark):
    lines = [
        "".join(characters) + ",,"
        for length in range(9)
        for characters in product('a,"', repeat=length)
    ]
    expected = [
        (*fields, None)
        for fields in map(fields_by_hand, lines)
        if fields and len(fields) == 5
    ]
    assert_rows_equal(
        filter_accepted(parse_test_lines(spark, WATCHLISTS, lines)), expected
    )
