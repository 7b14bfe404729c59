"""A current-state table that supports upserts without a full scan or rewrite for each batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bankflow.operators.joins import semi_join
from bankflow.operators.layout import key_bucket
from bankflow.operators.versions import get_latest_records, version_order_columns
from bankflow.sources.tables import write_aside
from bankflow.sources.warehouse import Warehouse, Zone

# Compact the recent table into the base table once it exceeds this fraction of the base table's size.
COMPACTION_RATIO = 0.1


class CurrentTable:
    """A merge-on-read table: a large base table with one row per key, plus a small table of recent versions.

    Merge cost is proportional to the input, plus the amortized cost of compaction. Merges are idempotent and
    order-independent, and readers see one row per key after every write, so a job can safely fail at any point.
    Set ``num_buckets`` when merging with ``on_change``, so previous versions can be looked up without a full scan.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: str,
        num_buckets: int | None = None,
    ):
        partition_expr = key_bucket(key, num_buckets) if num_buckets else None
        self._base = warehouse.table(
            Zone.STAGING, f"{name}_base", schema, split_by=partition_expr
        )
        self._recent = warehouse.table(
            Zone.STAGING, f"{name}_recent", schema, split_by=partition_expr
        )
        self._root = warehouse.root
        self._key = key

    @property
    def sql(self) -> str:
        """SQL that selects the current rows, for use in views. Only keys with recent versions are deduplicated."""
        base = self._base.name
        recent = self._recent.name
        key = self._key
        columns = self._base.schema.names
        return f"""
            SELECT {", ".join(columns)} FROM {base} LEFT ANTI JOIN {recent} USING ({key})
            UNION ALL
            SELECT {", ".join(name if name == key else f"latest.{name}" for name in columns)}
            FROM (
                SELECT {key}, max(struct({", ".join(version_order_columns(columns, key))})) AS latest
                FROM (SELECT * FROM {base} WHERE {key} IN (SELECT {key} FROM {recent}) UNION ALL TABLE {recent})
                GROUP BY {key}
            )"""

    def read(self) -> DataFrame:
        return (
            self._base.read()
            if self._recent.is_blank()
            else self._base.spark.sql(self.sql)
        )

    def is_blank(self) -> bool:
        return self._base.is_blank()

    def merge(
        self,
        updates_df: DataFrame,
        on_change: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Upsert new record versions. An older version never overwrites a newer one.

        ``on_change`` is called before the table is updated, with the pre- and post-merge rows of the affected keys.
        """
        with write_aside(
            get_latest_records(updates_df, self._key), self._root
        ) as staged_updates:
            if on_change:
                on_change(*self._before_and_after(staged_updates.read()))
            if self.is_blank():
                self._base.replace(staged_updates)
            else:
                self._recent.append(staged_updates)
        if (
            self._recent.location.size_bytes()
            > COMPACTION_RATIO * self._base.location.size_bytes()
        ):
            self._base.rewrite(
                lambda base_df: get_latest_records(
                    base_df.union(self._recent.read()), self._key
                )
            )
            self._recent.truncate()

    def _before_and_after(self, updates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the current rows of the updated keys before and after the merge.

        Only the buckets of those keys are read, and they are not shuffled if the keys are few enough to broadcast.
        """
        if self.is_blank():
            return updates_df.limit(0), updates_df
        existing_df = self._base.read_beside(updates_df).union(
            self._recent.read_beside(updates_df)
        )
        before_df = get_latest_records(
            semi_join(existing_df, updates_df, self._key), self._key
        )
        return before_df, get_latest_records(
            before_df.unionByName(updates_df), self._key
        )
