"""The command line: one command for each thing that an operator of the warehouse does."""

import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankflow.customers.cleansing import cleanse_in_place
from bankflow.customers.updates import merge_into_staging
from bankflow.definitions import discover_queries
from bankflow.entities import (
    ACCOUNTS,
    COUNTRIES_SCHEMA,
    CUSTOMERS,
    ENTITIES,
    ROLE_MAPPING_SCHEMA,
    TRANSACTIONS,
)
from bankflow.functions.rules import register_rules
from bankflow.governance.views import read_as_role
from bankflow.plans import marts, upkeep
from bankflow.plans.pipelines import Pipeline, publish_views, get_row_counts
from bankflow.plans.repair import repair_staging
from bankflow.session import build_session
from bankflow.sources.landing import Landing
from bankflow.sources.scratch import clear_scratch
from bankflow.sources.tables import Table
from bankflow.sources.warehouse import Warehouse, Zone
from bankflow.streaming.ingest import (
    get_load_status,
    read_quarantined_lines,
    refresh_all,
)
from bankflow.streaming.jobs import EVERY_MINUTE
from bankflow.streaming.promote import Promotion, get_run_history
from bankflow.synthetic.generator import SEED, BankSize, Generator, invented_countries

ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def generate(spark: SparkSession, args: Namespace) -> None:
    """Land a synthetic bank as CSV files."""
    given = args.countries and spark.read.schema(COUNTRIES_SCHEMA).parquet(
        args.countries
    )
    size = BankSize.for_customers(args.customers)
    landing = Landing(spark, args.landing)
    Generator(spark, args.seed, args.today).land_bank(
        size, given or invented_countries(spark), landing
    )


def files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the landed files."""
    return Landing(spark, args.landing).manifest().orderBy("entity", "file_name")


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, promote, cleanse and publish whatever is new, then report the row counts."""
    mapping = args.role_mapping and spark.read.schema(ROLE_MAPPING_SCHEMA).parquet(
        args.role_mapping
    )
    pipeline = _build_pipeline(spark, args)
    pipeline.run(args.roles, mapping, args.replace)
    return get_row_counts(pipeline.warehouse, args.roles[0]).orderBy("entity")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep loading and promoting until stopped, or until a job fails."""
    standing = _build_pipeline(spark, args).start(args.every)
    # Waiting in Python rather than in the JVM lets Ctrl-C stop the jobs in good order.
    with suppress(KeyboardInterrupt):
        while all(job.isActive for job in standing):
            time.sleep(1)
    for job in standing:
        job.stop()
    for job in standing:
        job.awaitTermination()


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the waiting files of every entity into the raw tables, and go no further."""
    return refresh_all(
        _build_warehouse(spark, args), Landing(spark, args.landing)
    ).orderBy("entity")


def pending(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the raw rows that wait to be promoted."""
    return Promotion.of_raw(
        _build_warehouse(spark, args), ENTITY_BY_NAME[args.entity]
    ).pending()


def promote(spark: SparkSession, args: Namespace) -> None:
    """Move an entity's new raw rows to staging, unchanged."""
    Promotion.of_raw(_build_warehouse(spark, args), ENTITY_BY_NAME[args.entity]).run()


def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the customer-account table and the narrow transaction table from the raw zone."""
    warehouse = _build_warehouse(spark, args)
    marts.store_customer_accounts(
        warehouse,
        warehouse.scan(Zone.RAW, CUSTOMERS),
        warehouse.scan(Zone.RAW, ACCOUNTS),
    )
    marts.store_narrow_transactions(warehouse, warehouse.scan(Zone.RAW, TRANSACTIONS))


def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which landed files have loaded, wait or are damaged, and how many of their lines were rejected."""
    return get_load_status(
        _build_warehouse(spark, args), Landing(spark, args.landing)
    ).orderBy("entity", "file_name")


def rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the lines that could not be loaded, with the reason."""
    return read_quarantined_lines(_build_warehouse(spark, args))


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the promotion runs in order of time."""
    return get_run_history(_build_warehouse(spark, args))


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check, day by day, that a staging table holds exactly the rows of its raw table."""
    return upkeep.audit_staging(
        _build_warehouse(spark, args), ENTITY_BY_NAME[args.entity], args.today
    ).orderBy("load_day")


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Promote what is pending, make a staging table equal to its raw table again, and show what was wrong."""
    warehouse = _build_warehouse(spark, args)
    entity = ENTITY_BY_NAME[args.entity]
    Promotion.of_raw(warehouse, entity).run()
    return repair_staging(warehouse, entity, warehouse.raw(entity).read())


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Cleanse a delivery of customers and merge it into the staged ones."""
    delivery = spark.read.schema(CUSTOMERS.feed_schema).parquet(args.delivery)
    merge_into_staging(_build_warehouse(spark, args), delivery, args.today)


def cleanse(spark: SparkSession, args: Namespace) -> None:
    """Cleanse the staged customers in place."""
    cleanse_in_place(_build_warehouse(spark, args).staging(CUSTOMERS), args.today)


def recluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a staging table in key order, and list its superseded versions."""
    table = _build_warehouse(spark, args).staging(ENTITY_BY_NAME[args.entity])
    upkeep.recluster(table)
    _print_superseded_versions(table)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Gather a raw table's small files, and list the versions that may go once every feed has caught up."""
    table = _build_warehouse(spark, args).raw(ENTITY_BY_NAME[args.entity])
    table.compact()
    _print_superseded_versions(table)


def truncate(spark: SparkSession, args: Namespace) -> None:
    """Empty a staging table. Promotion goes on from where it was."""
    _build_warehouse(spark, args).staging(ENTITY_BY_NAME[args.entity]).truncate()


def grant(spark: SparkSession, args: Namespace) -> None:
    """Let a role see the given customers."""
    rows = [
        {"role_name": args.role, "customer_id": customer}
        for customer in args.customer_ids
    ]
    _build_warehouse(spark, args).role_mapping().insert_values(rows)


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a staging table as a role may see it."""
    return read_as_role(
        _build_warehouse(spark, args), ENTITY_BY_NAME[args.entity], args.role
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SELECT over the warehouse's tables and views, with the business rules callable by name."""
    warehouse = _build_warehouse(spark, args)
    warehouse.create()
    marts.customer_accounts_table(warehouse)
    marts.narrow_transactions_table(warehouse)
    publish_views(warehouse, args.roles)
    register_rules(spark)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on an extract."""
    return discover_queries()[args.query](spark, args.extract)


def _print_superseded_versions(table: Table) -> None:
    for version in table.superseded_versions():
        print(f"superseded: {version.path}")


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _build_pipeline(spark: SparkSession, args: Namespace) -> Pipeline:
    return Pipeline(
        _build_warehouse(spark, args), Landing(spark, args.landing), args.today
    )


def build_parser() -> ArgumentParser:
    warehouse, landing, today, entity, role, result = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="root folder of the warehouse",
    )
    warehouse.add_argument(
        "--name", default="bank", help="prefix of its catalog databases (default: bank)"
    )
    landing.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="folder with one subfolder per entity",
    )
    today.add_argument(
        "--today", type=date.fromisoformat, default=date.today(), metavar="YYYY-MM-DD"
    )
    entity.add_argument("entity", choices=ENTITY_BY_NAME)
    role.add_argument("--role", required=True)
    result.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    result.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="otherwise print this many rows",
    )

    parser = ArgumentParser(
        prog="bankflow", description="A retail bank's data warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit or the defaults name one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *options: ArgumentParser) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__,
            parents=options,
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        return sub

    generating = add(generate, landing, today)
    generating.add_argument("--customers", type=int, default=BankSize.customers)
    generating.add_argument("--seed", type=int, default=SEED)
    generating.add_argument(
        "--countries", metavar="PARQUET", help="table of country, currency and cities"
    )
    add(files, landing, result)
    running = add(run, warehouse, landing, today, result)
    running.add_argument(
        "--roles",
        nargs="+",
        required=True,
        help="roles to publish for; the first is reported on",
    )
    running.add_argument(
        "--role-mapping",
        metavar="PARQUET",
        help="replace the stored grants by this table",
    )
    running.add_argument(
        "--replace",
        action="store_true",
        help="empty all tables and load every landed file again",
    )
    add(watch, warehouse, landing, today).add_argument(
        "--every", default=EVERY_MINUTE, metavar="INTERVAL"
    )
    add(load, warehouse, landing, result)
    add(pending, entity, warehouse, result)
    add(promote, entity, warehouse)
    add(build, warehouse)
    add(status, warehouse, landing, result)
    add(rejects, warehouse, result)
    add(history, warehouse, result)
    add(audit, entity, warehouse, today, result)
    copied = [name for name in ENTITY_BY_NAME if name != CUSTOMERS.name]
    add(repair, warehouse, result).add_argument(
        "entity", choices=copied, help="not customers, which take merges"
    )
    add(upsert, warehouse, today).add_argument(
        "delivery", metavar="PARQUET", help="customer rows with loaded_at"
    )
    add(cleanse, warehouse, today)
    add(compact, entity, warehouse)
    add(recluster, entity, warehouse)
    add(truncate, entity, warehouse)
    add(grant, warehouse, role).add_argument("customer_ids", nargs="+")
    add(read, entity, warehouse, role, result)
    asking = add(sql, warehouse, result)
    asking.add_argument("statement")
    asking.add_argument(
        "--roles", nargs="+", default=[], help="roles whose views the statement needs"
    )
    querying = add(query, result)
    querying.add_argument(
        "query",
        choices=sorted(discover_queries()),
        metavar="query",
        help="one of %(choices)s",
    )
    querying.add_argument(
        "--extract",
        required=True,
        metavar="FOLDER",
        help="folder of Parquet input tables",
    )
    return parser


def execute(spark: SparkSession, args: Namespace) -> None:
    result = args.command(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session(args.master) as spark:
        try:
            execute(spark, args)
        finally:
            clear_scratch(spark)
