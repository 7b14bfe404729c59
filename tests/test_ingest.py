"""Tests for exactly-once file ingestion and failure recovery. The malformed lines are synthetic."""

import gzip
import os
from pathlib import Path

import pytest

from bankflow.entities import CREDITS, ENTITIES, WATCHLISTS
from bankflow.sources.landing_format import header
from bankflow.streaming.ingest import (
    Ingestion,
    load_numbered_lines,
    get_load_status,
    read_quarantined_lines,
    refresh_all,
)
from tests.failures import run_and_crash_after
from tests.support import assert_rows_equal, create_df, land_file, settings

CREDIT_LINES = [
    header(CREDITS),
    "c1,700,2,1000,10.5,0,0",
    "",
    "c2,seven,2,1000,10.5,0,0\r",
    "c3,1",
    "null,,,,,,",
]
ROWS = [("c1", 700, 2, 1000.0, 10.5, 0, 0), (None,) * 7]


def expected_rejects(file_name):
    return [
        (file_name, 4, "credits", "c2,seven,2,1000,10.5,0,0", "value", "credit_score"),
        (file_name, 5, "credits", "c3,1", "shape", None),
    ]


def test_each_file_loads_once_across_restarts(warehouse, landing):
    land_file(landing, CREDITS, "first.csv", CREDIT_LINES)
    Ingestion(warehouse, landing, CREDITS).run()
    land_file(landing, CREDITS, "same content [late].csv", CREDIT_LINES)
    os.utime(Path(landing.folder(CREDITS).path, "same content [late].csv"), (1, 1))
    for _ in range(2):
        Ingestion(warehouse, landing, CREDITS).run()

    file_names = ("first.csv", "same content [late].csv")
    raw_df = (
        warehouse.raw(CREDITS).read().filter("loaded_at IS NOT NULL").drop("loaded_at")
    )
    assert_rows_equal(raw_df, [(*row, name) for name in file_names for row in ROWS])
    assert_rows_equal(
        warehouse.rejects(CREDITS).read(),
        [reject for name in file_names for reject in expected_rejects(name)],
    )


@pytest.mark.parametrize("table", ["rejects", "raw"])
def test_crash_between_table_writes_causes_no_data_loss_or_duplicates(
    warehouse, landing, table
):
    land_file(landing, CREDITS, "a.csv", CREDIT_LINES)
    ingestion = Ingestion(warehouse, landing, CREDITS)
    run_and_crash_after(ingestion, getattr(ingestion, table), "append_batch")
    assert ingestion.history().isEmpty() and ingestion.waiting_lines().count() == len(
        CREDIT_LINES
    )

    ingestion.run()
    assert_rows_equal(ingestion.read(), ROWS)
    assert_rows_equal(ingestion.rejects.read(), expected_rejects("a.csv"))
    assert_rows_equal(
        ingestion.history().select("file_name", "rows_loaded", "rows_rejected"),
        [("a.csv", 2, 2)],
    )


def test_backlog_loads_in_bounded_batches_and_history_survives_log_compaction(
    spark, warehouse, landing
):
    for i in range(3):
        land_file(landing, CREDITS, f"{i}.csv", CREDIT_LINES)
    ingestion = Ingestion(warehouse, landing, CREDITS, max_batch_bytes=1)
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        ingestion.run()
    assert_rows_equal(ingestion.read(), ROWS * 3)
    assert_rows_equal(ingestion.history().select("batch_id"), [(0,), (1,), (2,)])
    assert ingestion.waiting_lines().isEmpty()


def test_part_files_load_as_one_file_with_rejects_tracked_per_part_across_batches(
    warehouse, landing
):
    for part in ("part-0", "part-1"):
        land_file(landing, CREDITS, f"export/{part}", CREDIT_LINES)
    ingestion = Ingestion(warehouse, landing, CREDITS, max_batch_bytes=1)
    ingestion.run()
    assert_rows_equal(
        ingestion.rejects.read(),
        expected_rejects("export/part-0") + expected_rejects("export/part-1"),
    )
    assert_rows_equal(ingestion.raw.read().select("file_name"), [("export",)] * 4)


def test_refresh_and_load_status_report_actual_row_counts(warehouse, landing):
    land_file(landing, CREDITS, "loaded.csv", CREDIT_LINES)
    land_file(landing, WATCHLISTS, "only a header.csv", [header(WATCHLISTS)])
    expected_counts = [(entity.name, 2 * (entity == CREDITS)) for entity in ENTITIES]
    assert_rows_equal(
        refresh_all(warehouse, landing),
        [(name, count, count) for name, count in expected_counts],
    )
    assert_rows_equal(
        refresh_all(warehouse, landing),
        [(name, 0, count) for name, count in expected_counts],
    )

    land_file(landing, CREDITS, "waiting {1}*.csv", CREDIT_LINES)
    land_file(landing, CREDITS, "waiting header.csv", CREDIT_LINES[:1])
    expected_status = [
        ("credits", "loaded.csv", False, 4, 2, 2, "LOADED", None),
        ("credits", "waiting {1}*.csv", True, 4, 0, 0, "PENDING", None),
        ("credits", "waiting header.csv", True, 0, 0, 0, "PENDING", None),
        ("watchlists", "only a header.csv", False, 0, 0, 0, "LOADED", None),
    ]
    assert_rows_equal(get_load_status(warehouse, landing), expected_status)
    assert warehouse.raw(CREDITS).read().count() == 2


def test_load_numbered_lines_matches_file_ingestion(spark, warehouse):
    lines = [
        (folder, "a.csv", *numbered_line)
        for folder in ("credits", "stray")
        for numbered_line in enumerate(CREDIT_LINES, 1)
    ]
    load_numbered_lines(
        warehouse,
        create_df(
            spark, lines, "entity string, file_name string, line_no bigint, line string"
        ),
    )
    assert_rows_equal(
        warehouse.raw(CREDITS).read().drop("loaded_at"),
        [(*row, "a.csv") for row in ROWS],
    )
    assert_rows_equal(read_quarantined_lines(warehouse), expected_rejects("a.csv"))


def test_corrupt_files_are_reported_once_and_do_not_block_ingestion(warehouse, landing):
    land_file(landing, CREDITS, "good.csv", CREDIT_LINES)
    folder = Path(landing.folder(CREDITS).path)
    gzip_bytes = gzip.compress(
        "".join(f"c{i},700,2,1000,10.5,0,0\n" for i in range(20_000)).encode()
    )
    (folder / "cut.csv.gz").write_bytes(gzip_bytes[: len(gzip_bytes) // 2])
    (folder / "no gzip.csv.gz").write_text(CREDIT_LINES[1])
    assert {file.state for file in get_load_status(warehouse, landing).collect()} == {
        "PENDING"
    }

    Ingestion(warehouse, landing, CREDITS).run()
    assert_rows_equal(warehouse.raw(CREDITS).read().select(*CREDITS.columns), ROWS)
    (folder / "sent again.csv.gz").write_bytes(gzip_bytes)
    Ingestion(warehouse, landing, CREDITS).run()
    expected_status = [
        ("good.csv", "LOADED", 2, None),
        ("cut.csv.gz", "REJECTED", 0, "EOFException: Unexpected end of input stream"),
        ("no gzip.csv.gz", "REJECTED", 0, "IOException: not a gzip file"),
        ("sent again.csv.gz", "LOADED", 20_000, None),
    ]
    assert_rows_equal(
        get_load_status(warehouse, landing).select(
            "file_name", "state", "rows_loaded", "reason"
        ),
        expected_status,
    )
    assert (
        warehouse.loads(CREDITS).read().count() == 4
        and warehouse.raw(CREDITS).read().count() == 20_002
    )


def test_raw_files_contain_no_intermediate_parser_values(spark, warehouse, landing):
    land_file(landing, CREDITS, "a.csv", CREDIT_LINES)
    ingestion = Ingestion(warehouse, landing, CREDITS)
    ingestion.run()
    stored_df = spark.read.parquet(
        ingestion.raw.location.path, recursiveFileLookup=True
    )
    assert {
        value
        for row in stored_df.drop(*ingestion.raw.schema.names).collect()
        for value in row
    } == {None}
