"""End-to-end pipelines from landing files to consumer-facing tables and views.

Every step is incremental, so an interrupted pipeline can be resumed by rerunning it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from bankflow.customers.cleansing import cleanse_in_place, get_cleansing_expressions
from bankflow.entities import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    TRANSACTIONS,
    Entity,
    add_entity_placeholder_rows,
)
from bankflow.governance.policies import POLICIES, Policies, apply_policy
from bankflow.governance.views import get_governed_view_name, publish_governed_view
from bankflow.operators.joins import union_all
from bankflow.plans import marts
from bankflow.session import run_concurrently
from bankflow.sources.landing import Landing
from bankflow.sources.warehouse import Warehouse, Zone
from bankflow.streaming.ingest import Ingestion
from bankflow.streaming.jobs import EVERY_MINUTE
from bankflow.streaming.promote import Promotion


@dataclass(frozen=True)
class Pipeline:
    """Loads files from a landing folder into a warehouse. ``today`` is the reference date for birth date validation."""

    warehouse: Warehouse
    landing: Landing
    today: date
    policies: Policies = field(default_factory=lambda: POLICIES)

    def load(self, entity: Entity) -> None:
        """Ingest landing files into the raw table, quarantining malformed lines."""
        Ingestion(self.warehouse, self.landing, entity).run()

    def stage(self, entity: Entity) -> None:
        """Ingest landing files and promote them to the clustered staging table, cleansing customers during promotion.

        Staged customers are rewritten only if some still need cleansing, e.g. after a promotion without cleansing or
        a year rollover.
        """
        self.load(entity)
        self._promotion(entity).run()
        if entity == CUSTOMERS:
            cleanse_in_place(self.warehouse.staging(CUSTOMERS), self.today)

    def _promotion(self, entity: Entity) -> Promotion:
        return Promotion.of_raw(
            self.warehouse,
            entity,
            get_cleansing_expressions(self.today) if entity == CUSTOMERS else None,
        )

    def run(
        self,
        roles: Sequence[str],
        role_mapping_df: DataFrame | None = None,
        replace: bool = False,
    ) -> None:
        """Ingest and stage all five entities, then publish the scored transactions and each role's views.

        ``role_mapping_df``, if given, overwrites the stored mapping. ``replace`` rebuilds the warehouse from all
        landing files.
        """
        self.warehouse.create(replace)
        if role_mapping_df is not None:
            self.warehouse.role_mapping().replace(role_mapping_df)
        run_concurrently(self.warehouse.spark, self.stage, ENTITIES)
        publish_views(self.warehouse, roles, self.policies)

    def start(self, trigger_interval: str = EVERY_MINUTE) -> list[StreamingQuery]:
        """Start the ingestion and promotion streaming queries for all five entities."""
        self.warehouse.create()
        ingestions = [
            Ingestion(self.warehouse, self.landing, entity) for entity in ENTITIES
        ]
        promotions = [self._promotion(entity) for entity in ENTITIES]
        return [job.start(trigger_interval) for job in (*ingestions, *promotions)]

    def scored_transactions(self) -> DataFrame:
        """Stage the transactions and return them with their risk level."""
        self.stage(TRANSACTIONS)
        return self.warehouse.spark.table(
            marts.publish_scored_transactions(self.warehouse)
        )

    def governed_customers(self, roles: Sequence[str]) -> DataFrame:
        """Stage and cleanse the customers and return them with each role's access policy applied."""
        self.stage(CUSTOMERS)
        staged_df = self.warehouse.scan(Zone.STAGING, CUSTOMERS)
        role_mapping_df = self.warehouse.role_mapping().read()
        return apply_policy(staged_df, self.policies[CUSTOMERS], role_mapping_df, roles)

    def customer_accounts(self) -> DataFrame:
        """Ingest customers and accounts, store their join and publish the shared customers view, bypassing staging."""
        run_concurrently(self.warehouse.spark, self.load, (CUSTOMERS, ACCOUNTS))
        marts.publish_shared_customers(self.warehouse)
        customers_df, accounts_df = (
            self.warehouse.scan(Zone.RAW, entity) for entity in (CUSTOMERS, ACCOUNTS)
        )
        return marts.store_customer_accounts(
            self.warehouse, customers_df, accounts_df
        ).read()


def publish_views(
    warehouse: Warehouse, roles: Sequence[str], policies: Policies = POLICIES
) -> None:
    """Create or replace the views: scored transactions, shared customers, and a governed view per entity and role."""
    marts.publish_scored_transactions(warehouse)
    marts.publish_shared_customers(warehouse)
    for entity, role in product(ENTITIES, roles):
        publish_governed_view(warehouse, entity, role, policies)


def get_row_counts(warehouse: Warehouse, role: str) -> DataFrame:
    """Count rejected lines, raw rows, staged rows and rows in the role's published view for each entity."""
    return count_per_entity(
        **_get_stage_readers(warehouse),
        visible_rows=lambda entity: warehouse.spark.table(
            get_governed_view_name(warehouse, entity, role)
        ),
    )


def get_load_counts(warehouse: Warehouse) -> DataFrame:
    """Count loaded files, rejected lines, raw rows and staged rows for each entity."""

    def read_loaded_files(entity: Entity) -> DataFrame:
        return (
            warehouse.loads(entity)
            .read()
            .filter("reason IS NULL")
            .select("file_name")
            .distinct()
        )

    return count_per_entity(
        files_loaded=read_loaded_files, **_get_stage_readers(warehouse)
    )


def _get_stage_readers(
    warehouse: Warehouse,
) -> dict[str, Callable[[Entity], DataFrame]]:
    return {
        "rejected_lines": lambda entity: warehouse.rejects(entity).read(),
        "raw_rows": lambda entity: warehouse.raw(entity).read(),
        "staged_rows": lambda entity: warehouse.staging(entity).read(),
    }


def count_per_entity(**stage_readers: Callable[[Entity], DataFrame]) -> DataFrame:
    """Return one row per entity with its row count at each stage, computed in a single job."""
    tagged_df = union_all(
        reader(entity).selectExpr(f"'{entity.name}' AS entity", f"'{stage}' AS stage")
        for entity in ENTITIES
        for stage, reader in stage_readers.items()
    )
    count_exprs = (
        count_if(col("stage") == stage).alias(stage) for stage in stage_readers
    )
    return add_entity_placeholder_rows(tagged_df).groupBy("entity").agg(*count_exprs)
