"""End-to-end tests for the CLI and pipelines, from landing files to role-based views. All data is synthetic."""

import shlex
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from bankflow.cli import build_parser, execute
from bankflow.entities import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from bankflow.governance.views import publish_governed_view
from bankflow.plans.pipelines import Pipeline, get_load_counts
from bankflow.session import run_concurrently
from bankflow.sources.warehouse import Zone
from bankflow.streaming.ingest import get_load_status
from tests.support import add_parquet_file, assert_rows_equal, land_file

TODAY = date(2024, 9, 1)
CUSTOMER_LINE = "c1,Ana-Lu,de la Gate,null,F,ana@example.org,555,1 Elm Lane,Orlac,Nevarre,Baker,Low,2024-02-29"
ACCOUNT_LINE = "a1,c1,savings,active,2024-03-01,10.5,NVR,0"
TRANSACTION_LINE = "t1,c1,2024-03-10 02:30:00,1000.01,NVR,purchase,online,Evermart,Leisure,Nevarre,Orlac,False"


@pytest.fixture
def bankflow(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output DataFrame, if any."""
    output_paths = (str(tmp_path / f"output-{i}") for i in count())

    def run_command(command):
        args = build_parser().parse_args(shlex.split(command))
        has_output = hasattr(args, "output")
        args.output = next(output_paths)
        execute(spark, args)
        return spark.read.parquet(args.output) if has_output else None

    return run_command


def test_cli_runs_full_warehouse_workflow(spark, bankflow, warehouse, landing):
    warehouse_args = f"--warehouse {warehouse.root.path} --name {warehouse.name}"
    landing_arg = f"--landing '{landing.root.path}'"
    today_arg = f"--today {TODAY}"
    bankflow(f"generate {landing_arg} {today_arg} --customers 40")
    land_file(landing, CUSTOMERS, "by hand.csv", [CUSTOMER_LINE, "a bad line"])
    bankflow(f"grant {warehouse_args} --role sales_team c1")
    bankflow(f"grant {warehouse_args} --role audit c1")

    command = f"run {warehouse_args} {landing_arg} {today_arg} --roles sales_team customer_service"
    counts = {entity: row_counts for entity, *row_counts in bankflow(command).collect()}
    assert counts["customers"] == [1, 41, 41, 1] and counts["transactions"] == [
        0,
        400,
        400,
        400,
    ]
    assert {
        entity: row_counts for entity, *row_counts in bankflow(command).collect()
    } == counts
    assert_rows_equal(
        bankflow(f"history {warehouse_args}").groupBy("state").count(),
        [("SUCCEEDED", 5), ("SKIPPED", 5)],
    )
    assert_rows_equal(
        bankflow(f"rejects {warehouse_args}"),
        [("by hand.csv", 2, "customers", "a bad line", "shape", None)],
    )
    loaded_df = bankflow(f"status {warehouse_args} {landing_arg}").filter("NOT pending")
    assert_rows_equal(
        loaded_df.select("entity", "file_name"),
        bankflow(f"files {landing_arg}").select("entity", "file_name"),
    )

    pii_columns = ("first_name", "last_name", "date_of_birth")
    imputed_dob = date(2006, 2, 28)
    assert_rows_equal(
        bankflow(f"read customers {warehouse_args} --role audit").select(*pii_columns),
        [("AnaLu", "delaGate", imputed_dob)],
    )
    sales_view_df = spark.table(f"{warehouse.name}_security.customers_for_sales_team")
    assert_rows_equal(
        sales_view_df.select(*pii_columns), [("MASKED", "MASKED", imputed_dob)]
    )
    assert (
        spark.table(f"{warehouse.name}_analytics.scored_transactions")
        .filter("risk_level = 'HIGH'")
        .count()
        > 300
    )

    bankflow(f"recluster customers {warehouse_args}")
    bankflow(f"cleanse {warehouse_args} {today_arg}")
    bankflow(f"truncate credits {warehouse_args}")
    assert_rows_equal(
        bankflow(f"audit customers {warehouse_args} {today_arg}").drop("load_day"),
        [(41, 41, True)],
    )
    assert_rows_equal(
        bankflow(f"audit credits {warehouse_args} {today_arg}").drop("load_day"),
        [(40, 0, False)],
    )


def test_cli_runs_individual_steps_and_sql_from_fresh_catalog(
    bankflow, warehouse, landing
):
    warehouse_args = f"--warehouse {warehouse.root.path} --name {warehouse.name}"
    for entity, line in (
        (CUSTOMERS, CUSTOMER_LINE),
        (ACCOUNTS, ACCOUNT_LINE),
        (TRANSACTIONS, TRANSACTION_LINE),
    ):
        land_file(landing, entity, "a.csv", [line])
    assert (
        sum(
            row.rows_added
            for row in bankflow(
                f"load {warehouse_args} --landing '{landing.root.path}'"
            ).collect()
        )
        == 3
    )
    assert bankflow(f"pending transactions {warehouse_args}").count() == 1
    bankflow(f"promote transactions {warehouse_args}")
    assert bankflow(f"pending transactions {warehouse_args}").isEmpty()
    bankflow(f"build {warehouse_args}")

    statement = f"""SELECT clean_first_name(first_name), account_id, risk_level
        FROM {warehouse.name}_2_analytics.customer_accounts
        JOIN {warehouse.name}_2_analytics.narrow_transactions USING (customer_id)
        JOIN {warehouse.name}_2_analytics.scored_transactions USING (transaction_id)"""
    assert_rows_equal(
        bankflow(f"sql '{statement}' {warehouse_args}_2"), [("AnaLu", "a1", "HIGH")]
    )


def test_cli_runs_builtin_query_by_name_and_prints_result(spark, odd_extract, capsys):
    execute(
        spark,
        build_parser().parse_args(
            ["query", "cleansing_impact", "--extract", odd_extract]
        ),
    )
    assert "first_names_emptied" in capsys.readouterr().out


def test_partial_pipelines_load_new_files_without_reprocessing(
    spark, warehouse, landing
):
    pipeline = Pipeline(warehouse, landing, TODAY)
    warehouse.role_mapping().insert_values(
        [{"role_name": "audit", "customer_id": "c1"}]
    )
    land_file(landing, ACCOUNTS, "a.csv", [ACCOUNT_LINE, ACCOUNT_LINE])
    assert pipeline.customer_accounts().isEmpty()

    land_file(landing, CUSTOMERS, "a.csv", [CUSTOMER_LINE])
    assert_rows_equal(
        pipeline.governed_customers(["audit", "sales_team"]).select("first_name"),
        [("AnaLu",)],
    )
    shared_df = spark.table(f"{warehouse.name}_analytics.shared_customers")
    assert (
        shared_df.columns == CUSTOMERS.columns
        and shared_df.first().first_name == "Ana-Lu"
    )
    assert_rows_equal(
        pipeline.customer_accounts().select("first_name", "account_id"),
        [("Ana-Lu", "a1")] * 2,
    )


def test_replacing_warehouse_resets_data_and_load_status_and_reloads_all_files(
    warehouse, landing
):
    pipeline = Pipeline(warehouse, landing, TODAY)
    land_file(landing, TRANSACTIONS, "a.csv", [TRANSACTION_LINE, "a bad line"])
    assert_rows_equal(
        pipeline.scored_transactions().select("transaction_id", "risk_level"),
        [("t1", "HIGH")],
    )
    warehouse.create(replace=True)
    assert_rows_equal(get_load_counts(warehouse).drop("entity"), [(0, 0, 0, 0)] * 5)
    assert_rows_equal(
        get_load_status(warehouse, landing).select("state", "rows_loaded"),
        [("PENDING", 0)],
    )
    land_file(
        landing,
        TRANSACTIONS,
        "b.csv",
        [TRANSACTION_LINE.replace("t1", "t2").replace("1000.01", "1000")],
    )
    scored_df = pipeline.scored_transactions().select("transaction_id", "risk_level")
    assert_rows_equal(scored_df, [("t1", "HIGH"), ("t2", "MEDIUM")])


def test_staging_second_batch_of_dirty_customers_does_not_rewrite_existing_files(
    warehouse, landing
):
    file_sets = []
    for name in ("a.csv", "b.csv"):
        land_file(landing, CUSTOMERS, name, [CUSTOMER_LINE])
        Pipeline(warehouse, landing, TODAY).stage(CUSTOMERS)
        file_sets.append(set(warehouse.staging(CUSTOMERS).read().inputFiles()))
    assert file_sets[0] < file_sets[1]
    assert_rows_equal(
        warehouse.scan(Zone.STAGING, CUSTOMERS).select("first_name"), [("AnaLu",)] * 2
    )


def test_upsert_is_visible_in_governed_view_and_persists_across_runs(
    spark, bankflow, warehouse, landing, tmp_path
):
    warehouse_args = f"--warehouse {warehouse.root.path} --name {warehouse.name}"
    pipeline = Pipeline(warehouse, landing, TODAY)
    land_file(landing, CUSTOMERS, "a.csv", [CUSTOMER_LINE])
    pipeline.stage(CUSTOMERS)
    bankflow(f"grant {warehouse_args} --role audit c1 c2 c3")
    view = publish_governed_view(warehouse, CUSTOMERS, "audit")
    updates = [
        {"customer_id": "c1", "first_name": "Zo-e"},
        {"customer_id": "c2", "city": "Eskford"},
    ]
    add_parquet_file(tmp_path / "updates", updates, CUSTOMERS.feed_schema)
    bankflow(f"upsert {tmp_path / 'updates'} {warehouse_args} --today {TODAY}")
    land_file(landing, CUSTOMERS, "b.csv", [CUSTOMER_LINE.replace("c1", "c3")])
    pipeline.stage(CUSTOMERS)
    expected = [("c1", "Zoe", None), ("c2", None, "Eskford"), ("c3", "AnaLu", "Orlac")]
    assert_rows_equal(
        spark.table(view).select("customer_id", "first_name", "city"), expected
    )


def test_repair_reports_and_fixes_all_discrepancies(bankflow, warehouse, landing):
    warehouse_args = f"--warehouse {warehouse.root.path} --name {warehouse.name}"
    land_file(
        landing,
        ACCOUNTS,
        "a.csv",
        [ACCOUNT_LINE.replace("a1", f"a{i}") for i in (1, 2, 3, 4)],
    )
    Pipeline(warehouse, landing, TODAY).stage(ACCOUNTS)
    corruptions = {
        "currency": expr("if(account_id = 'a3', '', currency)"),
        "account_id": expr("if(account_id = 'a1', 'a9', account_id)"),
    }
    warehouse.staging(ACCOUNTS).rewrite(
        lambda df: df.withColumns(corruptions).union(df.filter("account_id = 'a2'"))
    )
    bankflow(f"compact accounts {warehouse_args}")
    findings_df = bankflow(f"repair accounts {warehouse_args}").select(
        "account_id", "raw_copies", "staged_copies", "finding"
    )
    missing = [("a1", 1, 0, "lost"), ("a3", 1, 0, "lost")]
    extra = [("a3", 0, 1, "changed"), ("a9", 0, 1, "foreign")]
    assert_rows_equal(findings_df, [*missing, *extra, ("a2", 1, 2, "doubled")])
    assert bankflow(f"repair accounts {warehouse_args}").isEmpty()


def test_streaming_pipeline_stages_and_cleanses_files_on_arrival(warehouse, landing):
    streaming_queries = Pipeline(warehouse, landing, TODAY).start("200 milliseconds")
    try:
        land_file(landing, CUSTOMERS, "_uploading", [CUSTOMER_LINE])
        folder = landing.folder(CUSTOMERS)
        (folder / "_uploading").move_to(folder / "a.csv")
        for query in streaming_queries * 2:
            query.processAllAvailable()
    finally:
        for query in streaming_queries:
            query.stop()
    assert_rows_equal(
        warehouse.scan(Zone.STAGING, CUSTOMERS).select("first_name"), [("AnaLu",)]
    )


def test_watch_propagates_stream_failure_and_stops_other_streams(
    spark, bankflow, warehouse, landing
):
    raw_table = warehouse.raw(ACCOUNTS)
    raw_table.append_batch(raw_table.read(), batch_id=7)
    land_file(landing, ACCOUNTS, "a.csv", [ACCOUNT_LINE])
    with pytest.raises(
        StreamingQueryException, match="the position of its stream was lost"
    ):
        bankflow(
            f"watch --warehouse {warehouse.root.path} --name {warehouse.name} --landing '{landing.root.path}'"
        )
    assert not spark.streams.active


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    row_counts = []

    def run_job(divisor):
        row_counts.append(spark.range(6 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(row_counts) == [3, 6]
