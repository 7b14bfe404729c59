"""Tests for raw-to-staging promotion, run history and staging table maintenance."""

import time
from datetime import date, datetime
from itertools import accumulate
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import upper

from bankflow.entities import CREDITS, TRANSACTIONS
from bankflow.plans.upkeep import audit_staging, recluster, describe_transaction_layout
from bankflow.risk.reports import filter_by_score_and_credit_used
from bankflow.sources.warehouse import Warehouse
from bankflow.streaming.jobs import ChangeFeed
from bankflow.streaming.promote import Promotion, get_run_history
from bankflow.streaming.transactions import HourlyRisk
from tests.failures import run_and_crash_after
from tests.odd_extract import generate_edge_case_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    settings,
    project_columns,
)

ROWS = generate_edge_case_rows(TRANSACTIONS, 90)
EARLIER, LATER = ROWS[:50], ROWS[40:]


@pytest.fixture
def deliver(spark, warehouse):
    raw = warehouse.raw(TRANSACTIONS)
    return lambda rows: raw.append(create_df(spark, rows, raw.schema))


def make_promotion(warehouse):
    return Promotion.of_raw(warehouse, TRANSACTIONS)


def make_independent_consumer(warehouse):
    return Promotion(
        Warehouse.scratch(warehouse.spark), ChangeFeed.of_raw(warehouse, TRANSACTIONS)
    )


def declared(rows):
    return project_columns(rows, TRANSACTIONS.columns)


def timestamp_at_minute(minute):
    return datetime(2024, 9, 1, 0, minute)


def test_reading_pending_rows_does_not_consume_them(warehouse, deliver):
    deliver(EARLIER)
    make_promotion(warehouse).run()
    deliver(LATER)
    promotion = make_promotion(warehouse)
    for _ in range(2):
        assert_rows_equal(promotion.pending(), declared(LATER))
    assert promotion.has_pending()

    promotion.run()
    assert not promotion.has_pending()
    assert_rows_equal(promotion.read(), declared(EARLIER + LATER))
    assert_rows_equal(
        make_independent_consumer(warehouse).pending(), declared(EARLIER + LATER)
    )


@pytest.mark.parametrize("moment", ["after the rows", "after the record of files"])
def test_crash_recovery_writes_rows_and_history_exactly_once(
    warehouse, deliver, moment
):
    deliver(EARLIER)
    promotion = make_promotion(warehouse)
    crash_point = (
        (promotion.staging, "append_batch")
        if moment == "after the rows"
        else (promotion, "process")
    )
    run_and_crash_after(promotion, *crash_point)
    deliver(LATER[:10])
    make_promotion(warehouse).run()
    assert_rows_equal(promotion.read(), declared(EARLIER + LATER[:10]))
    assert_rows_equal(
        get_run_history(warehouse).select("run_no", "rows_moved"), [(1, 60)]
    )


def test_multi_batch_run_and_late_retry_share_one_history_row(warehouse, deliver):
    for start in (0, 10, 20):
        deliver(ROWS[start : start + 1])
    promotion = Promotion(
        warehouse, ChangeFeed.of_raw(warehouse, TRANSACTIONS, max_batch_bytes=1)
    )
    runs = warehouse.promotion_runs(TRANSACTIONS)
    promotion.run(timestamp_at_minute(1))
    assert_rows_equal(
        runs.read(), [("transactions", 1, timestamp_at_minute(1), "SUCCEEDED", 3, 2)]
    )
    deliver(ROWS[:1])
    for minute in (1, 2):
        promotion.run(timestamp_at_minute(minute))
    assert_rows_equal(
        runs.read().select("run_no", "state", "rows_moved"),
        [(1, "SUCCEEDED", 4), (2, "SKIPPED", 0)],
    )


def test_replacing_warehouse_discards_uncommitted_batch(warehouse, deliver):
    promotion = make_promotion(warehouse)
    deliver(EARLIER)
    run_and_crash_after(promotion, promotion, "process")
    warehouse.create(replace=True)
    promotion.run()
    assert promotion.read().isEmpty()
    deliver(LATER)
    promotion.run()
    assert_rows_equal(promotion.read(), declared(LATER))


def test_change_feed_continues_after_raw_is_truncated(warehouse, deliver):
    promotion = make_promotion(warehouse)
    deliver(EARLIER)
    promotion.run()
    deliver(ROWS[:5])
    warehouse.raw(TRANSACTIONS).truncate()
    assert not promotion.has_pending()
    deliver(LATER)
    assert_rows_equal(promotion.pending(), declared(LATER))
    promotion.run()
    assert_rows_equal(promotion.read(), declared(EARLIER + LATER))


def test_compaction_does_not_drop_or_duplicate_rows_for_any_consumer(
    warehouse, deliver
):
    raw = warehouse.raw(TRANSACTIONS)
    promotion = make_promotion(warehouse)
    hourly_risk = HourlyRisk(warehouse, ChangeFeed.of_raw(warehouse, TRANSACTIONS))
    deliver(ROWS[:20])
    hourly_risk.run()
    run_and_crash_after(promotion, promotion, "process")
    for start in (20, 40, 60):
        deliver(ROWS[start : start + 20])
        raw.compact()
    assert len(raw.read().inputFiles()) == 1
    deliver(ROWS[80:])
    assert_rows_equal(promotion.pending(), declared(ROWS[20:]))

    for consumer in (promotion, make_independent_consumer(warehouse)):
        consumer.run()
        assert_rows_equal(consumer.read(), declared(ROWS))
    hourly_risk.run()
    dated_rows = [row for row in ROWS if row.get("transaction_date")]
    assert sum(hour.transaction_count for hour in hourly_risk.read().collect()) == len(
        dated_rows
    )


def test_history_has_one_row_per_run_across_retries_and_merges(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr("bankflow.streaming.jobs.BATCHES_BETWEEN_MERGES", 2)
    deliver(EARLIER)
    for minute in (1, 1, 2, 2, 3):
        make_promotion(warehouse).run(timestamp_at_minute(minute))
    assert [tuple(run) for run in get_run_history(warehouse).collect()] == [
        ("transactions", 1, timestamp_at_minute(1), "SUCCEEDED", 50),
        ("transactions", 2, timestamp_at_minute(2), "SKIPPED", 0),
        ("transactions", 3, timestamp_at_minute(3), "SKIPPED", 0),
    ]


def test_streaming_promotion_moves_new_rows_and_records_idle_runs(
    spark, warehouse, deliver
):
    promotion = make_promotion(warehouse)
    with settings(spark, {"spark.sql.streaming.noDataProgressEventInterval": "100ms"}):
        query = promotion.start("1 second")
    try:
        deliver(EARLIER)
        deadline = time.monotonic() + 60
        runs = warehouse.promotion_runs(TRANSACTIONS)
        while {run.state for run in runs.read().collect()} != {"SUCCEEDED", "SKIPPED"}:
            assert time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        query.stop()
    assert_rows_equal(promotion.read(), declared(EARLIER))


def test_truncating_staging_does_not_reset_feed_and_audit_reports_gap(
    warehouse, deliver
):
    promotion = make_promotion(warehouse)
    deliver([{**row, "loaded_at": datetime(2024, 1, 1)} for row in EARLIER])
    promotion.run()
    promotion.staging.truncate()
    deliver([{**row, "loaded_at": datetime(2024, 1, 2)} for row in LATER])
    promotion.run()
    assert_rows_equal(promotion.read(), declared(LATER))

    yesterday = date(2024, 1, 1)
    today = date(2024, 1, 2)
    assert_rows_equal(
        audit_staging(warehouse, TRANSACTIONS, today),
        [(yesterday, 50, 0, False), (today, 50, 50, True)],
    )
    promotion.staging.rewrite(lambda df: df.withColumn("currency", upper("currency")))
    assert not any(
        day.identical for day in audit_staging(warehouse, TRANSACTIONS, today).collect()
    )


def test_recluster_writes_contiguous_key_range_per_file(spark, warehouse):
    staging = warehouse.staging(TRANSACTIONS)
    for rows in (EARLIER, LATER):
        staging.append(create_df(spark, rows, staging.schema))
    recluster(staging)
    assert_rows_equal(
        staging.read(), project_columns(EARLIER + LATER, staging.schema.names)
    )

    key_rows = project_columns(EARLIER + LATER, ["customer_id", "transaction_date"])
    keys = sorted(
        ((id_, ts and ts.date()) for id_, ts in key_rows),
        key=lambda key: [(p is not None, p) for p in key],
    )
    files = describe_transaction_layout(staging).orderBy("file_no").collect()
    ends = list(accumulate(file.row_count for file in files))
    assert len(files) >= 4 and ends[-1] == len(keys)
    assert [file[2:] for file in files] == [
        keys[start] + keys[end - 1] for start, end in zip([0, *ends], ends)
    ]


def test_cluster_key_lookup_can_skip_files(spark, warehouse):
    staging = warehouse.staging(CREDITS)
    reports = [
        {"credit_score": 300 + i * 37 % 551, "total_credit_used": 6000.0}
        for i in range(551)
    ]
    staging.append(create_df(spark, reports, staging.schema))
    recluster(staging)
    result_df = filter_by_score_and_credit_used(staging.read(), 300, 349, 5000)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(credit_score,349)" in physical_plan(result_df)
    footers = [
        pq.read_metadata(unquote(urlsplit(file).path))
        for file in result_df.inputFiles()
    ]
    min_scores = [footer.row_group(0).column(1).statistics.min for footer in footers]
    assert (
        result_df.count() == 50
        and len(footers) >= 4
        and sum(score <= 349 for score in min_scores) == 1
    )
