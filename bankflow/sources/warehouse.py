"""The warehouse: four zones of tables and views under one root folder."""

import re
from collections.abc import Sequence
from enum import StrEnum, auto
from itertools import product
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bankflow.entities import (
    ENTITIES,
    TIMESTAMP_NTZ,
    ROLE_MAPPING_SCHEMA,
    STRING,
    LONG,
    Entity,
    build_schema,
)
from bankflow.sources.folders import Folder
from bankflow.sources.scratch import SCRATCH_WAREHOUSE, create_scratch_folder
from bankflow.sources.tables import Table, column_types, get_latest_version, reset_table

REJECTS_SCHEMA = build_schema(
    file_name=STRING,
    line_no=LONG,
    entity=STRING,
    line=STRING,
    reason=STRING,
    bad_column=STRING,
)
LOADS_SCHEMA = build_schema(
    file_name=STRING,
    part=STRING,
    loaded_at=TIMESTAMP_NTZ,
    rows_loaded=LONG,
    rows_rejected=LONG,
    reason=STRING,
    batch_id=LONG,
)
RUNS_SCHEMA = build_schema(
    entity=STRING,
    run_no=LONG,
    scheduled_time=TIMESTAMP_NTZ,
    state=STRING,
    rows_moved=LONG,
    batch_id=LONG,
)


class Zone(StrEnum):
    RAW = auto()
    STAGING = auto()
    ANALYTICS = auto()
    SECURITY = auto()


def validate_identifier(name: str) -> str:
    """Return the name if it is safe to use unescaped in SQL and paths; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Warehouse:
    """Manages the zones, each mapped to the catalog database ``<name>_<zone>`` and the folder ``<root>/<zone>``.

    All state is stored under ``root``. Tables are registered in the catalog on first use, so a new session resumes
    where the last one stopped even without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "bank"):
        self.spark = spark
        self.root = Folder(spark, Folder(spark, root).absolute)
        self.name = validate_identifier(name)
        self.standing_jobs: list[StreamingQuery] = []
        self._databases: dict[Zone, str] = {}
        self._tables: dict[str, Table] = {}
        self._lock = RLock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch space."""
        folder = create_scratch_folder(spark, SCRATCH_WAREHOUSE)
        return cls(spark, folder.path, folder.name.replace("-", "_"))

    @property
    def positions(self) -> Folder:
        """The root folder for streaming checkpoints. A new one is created each time the warehouse is replaced."""
        names = (name for name in self.root.names() if name.startswith("positions"))
        return self.root / max(names, default="positions")

    def create(self, replace: bool = False) -> None:
        """Create the zones and their typed tables. Existing tables are kept unless ``replace`` is set.

        Replacing stops the long-running streaming jobs, truncates every table including history tables, and resets all
        checkpoints. Landed files are then reloaded, and unfinished batches are never replayed. Retry if it fails.
        """
        for zone in Zone:
            self.database(zone)
        if replace:
            self._start_afresh()
        for entity, ensure_table in product(
            ENTITIES, (self.raw, self.rejects, self.staging)
        ):
            ensure_table(entity)
        self.role_mapping()

    def _start_afresh(self) -> None:
        while self.standing_jobs:
            self.standing_jobs.pop().stop()
        for zone in Zone:
            for name in (self.root / zone).names():
                reset_table(
                    f"{self.database(zone)}.{validate_identifier(name)}",
                    self.root / zone / name,
                )
        reset_count = int(self.positions.name.partition("-")[2] or 0)
        (self.root / f"positions-{reset_count + 1:06d}").create()

    def database(self, zone: Zone) -> str:
        with self._lock:
            if zone not in self._databases:
                database = f"{self.name}_{zone}"
                folder = (self.root / zone).path
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
                    {"folder": folder},
                )
                self._databases[zone] = database
            return self._databases[zone]

    def table(
        self,
        zone: Zone,
        name: str,
        schema: StructType,
        cluster_by: Sequence[str] = (),
        split_by: str | None = None,
    ) -> Table:
        """Return the named table, creating it if it does not exist. Only ``store`` can change its schema."""
        with self._lock:
            full_name = f"{self.database(zone)}.{validate_identifier(name)}"
            if full_name not in self._tables:
                self._tables[full_name] = Table(
                    full_name, self.root / zone / name, schema, cluster_by, split_by
                )
            table = self._tables[full_name]
        if column_types(table.schema) != column_types(schema):
            raise ValueError(
                f"{full_name} has other columns: {table.schema.simpleString()}"
            )
        return table

    def raw(self, entity: Entity) -> Table:
        """Return the raw table, which holds rows as loaded, with their load timestamp and source file name."""
        return self.table(
            Zone.RAW, entity.name, build_schema(*entity.feed_schema, file_name=STRING)
        )

    def rejects(self, entity: Entity) -> Table:
        """Return the quarantine table for lines that could not be loaded."""
        return self.table(Zone.RAW, f"{entity.name}_rejects", REJECTS_SCHEMA)

    def loads(self, entity: Entity) -> Table:
        """Return the load history table: loaded and rejected counts per file or part, or why it was unreadable."""
        return self.table(Zone.RAW, f"{entity.name}_loads", LOADS_SCHEMA)

    def staging(self, entity: Entity) -> Table:
        """Return the staging table, which holds promoted rows clustered by the entity's key."""
        return self.table(
            Zone.STAGING, entity.name, entity.feed_schema, entity.cluster_by
        )

    def promotion_runs(self, entity: Entity) -> Table:
        """Return the run history table: one row per promotion run, including skipped runs."""
        return self.table(Zone.STAGING, f"{entity.name}_runs", RUNS_SCHEMA)

    def promoted_files(self, entity: Entity) -> Table:
        """Return the table that tracks which change feed files have been promoted."""
        return self.table(
            Zone.STAGING, f"{entity.name}_files", build_schema(path=STRING)
        )

    def role_mapping(self) -> Table:
        """Return the table that maps each role to the customers it can access."""
        return self.table(Zone.SECURITY, "role_mapping", ROLE_MAPPING_SCHEMA)

    def scan(self, zone: Zone, entity: Entity) -> DataFrame:
        """Read an entity's declared columns from the raw or staging zone."""
        get_table = {Zone.RAW: self.raw, Zone.STAGING: self.staging}[zone]
        return get_table(entity).read().select(*entity.columns)

    def store(
        self, zone: Zone, name: str, rows: DataFrame, cluster_by: Sequence[str] = ()
    ) -> Table:
        """Create or replace a table from a DataFrame, which may read from that table and have a different schema."""
        table = self.table(zone, name, self._stored_schema(zone, name) or rows.schema)
        table.reshape(rows, cluster_by)
        return table

    def _stored_schema(self, zone: Zone, name: str) -> StructType | None:
        full_name = f"{self.database(zone)}.{validate_identifier(name)}"
        folder = self.root / zone / name
        if self.spark.catalog.tableExists(full_name):
            return self.spark.table(full_name).schema
        if folder.names() and get_latest_version(folder).size_bytes():
            return self.spark.read.parquet(
                get_latest_version(folder).path, recursiveFileLookup=True
            ).schema
        return None

    def publish_view(self, zone: Zone, name: str, query: str) -> str:
        """Create or replace a view and return its fully qualified name."""
        view = f"{self.database(zone)}.{validate_identifier(name)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view
