"""Skew-aware running sums, minima and maxima per key.

A plain window sorts each key in a single task. Here the rows of hot keys are split into slices at quantiles of their
position. Each slice is pre-aggregated, the partial aggregates give every slice one seed row that carries the other
slices' contribution, and the window then runs per slice. The rows themselves are shuffled once.

Each cut point gets its own slice. Its rows share one position, so their results depend only on the partial aggregates
and they can be salted freely. This avoids skew even when many rows have the same key and position.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from bankflow.functions.literals import numeric_array_literal
from bankflow.operators.skew import (
    find_hot_keys,
    key_hash_in,
    is_broadcastable,
    sample_keys,
    row_salt,
)
from bankflow.sources.scratch import cached


class Span(Enum):
    """The window frame of a running aggregate within a key, relative to the current row's position."""

    UP_TO = auto()
    BEFORE = auto()
    AFTER = auto()

    @property
    def strictly(self) -> "Span":
        return Span.BEFORE if self is Span.UP_TO else self

    def window(self, partition_cols: list[str], position: str) -> WindowSpec:
        sort_order = (
            desc_nulls_first(position)
            if self is Span.AFTER
            else asc_nulls_first(position)
        )
        frame_end = Window.currentRow if self is Span.UP_TO else -1
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order)
            .rangeBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class Running:
    """A running aggregate. ``combine`` must also merge its own partial results, like ``F.sum``, ``F.min``, ``F.max``."""

    combine: Callable[[str], Column]
    value: Column
    span: Span = Span.UP_TO


@dataclass(frozen=True)
class Trailing:
    """Rolling sums of ``values`` over positions in ``(current - length, current]``, including the current row's ties.

    Spark recomputes a sliding frame for every row. Here each sum is the difference of two running sums, so the cost
    is linear regardless of frame size.
    """

    length: int
    values: Mapping[str, Column]


class Timeline:
    """Computes running aggregates per ``key``, ordered by ``position``, a non-null bigint column.

    Hot keys and their cut points are estimated from ``rows``. They only affect partitioning, so a timeline gives exact
    results on any DataFrame with the same two columns.
    """

    def __init__(self, rows: DataFrame, key: str, position: str):
        self._key = key
        self._position = position
        self._cuts: Counter[int] = Counter()
        self._is_hot = lit(False)
        if is_broadcastable(rows):
            return
        with cached(sample_keys(rows, [key], key, position)) as sample_df:
            if hot_keys := find_hot_keys(sample_df):
                is_hot = key_hash_in([key], list(hot_keys))
                if cut_points := _quantiles(
                    sample_df.filter(is_hot), position, sum(hot_keys.values())
                ):
                    self._is_hot = is_hot
                    self._cuts = Counter(cut_points)

    def running(
        self, rows: DataFrame, trailing: Trailing | None = None, **aggs: Running
    ) -> DataFrame:
        """Add a column for each running aggregate (null if its frame has no values) and for each trailing sum."""
        if trailing:
            aggs |= {
                name: Running(F.sum, zeroifnull(value))
                for name, value in trailing.values.items()
            }
        values_df = rows.withColumns({name: agg.value for name, agg in aggs.items()})
        if not self._cuts:
            return self._accumulate(values_df, [self._key], aggs, trailing)

        values_df = values_df.withColumn("_is_row", lit(True))
        sliced_df = self._with_slice(
            self._with_echoes(values_df, aggs, trailing) if trailing else values_df
        )
        salted_df = sliced_df.withColumns(
            {
                "_lane": when(self._on_cut(), pmod(row_salt(rows), self._lanes()))
                .otherwise(0)
                .cast("int"),
                **{name: when(~self._on_cut(), col(name)) for name in aggs},
            }
        )
        # Seed rows have a null position, so they sort first within their slice in either direction.
        seeded_df = salted_df.unionByName(
            self._seeds(sliced_df, aggs), allowMissingColumns=True
        )
        return (
            self._accumulate(seeded_df, [self._key, "_slice", "_lane"], aggs, trailing)
            .filter("_is_row")
            .drop("_is_row", "_slice", "_lane")
        )

    def _accumulate(
        self,
        rows: DataFrame,
        partition_cols: list[str],
        aggs: Mapping[str, Running],
        trailing: Trailing | None,
    ) -> DataFrame:
        window_exprs = {
            name: agg.combine(name).over(
                agg.span.window(partition_cols, self._position)
            )
            for name, agg in aggs.items()
        }
        if trailing:
            ordered_window = Window.partitionBy(*partition_cols).orderBy(self._position)
            expired_window = ordered_window.rangeBetween(
                Window.unboundedPreceding, -trailing.length
            )
            for name in trailing.values:
                window_exprs[name] -= when(self._is_hot, 0).otherwise(
                    coalesce(F.sum(name).over(expired_window), lit(0))
                )
        return rows.withColumns(window_exprs)

    def _with_echoes(
        self, values_df: DataFrame, aggs: Mapping[str, Running], trailing: Trailing
    ) -> DataFrame:
        """Add a negated retraction row where each hot-key row leaves the frame, since that may be in a later slice."""
        is_original = col("_is_row")
        retraction_exprs = {
            self._position: col(self._position) + trailing.length,
            **{
                name: -col(name) if name in trailing.values else lit(None)
                for name in aggs
            },
        }
        row_flags = explode(
            when(self._is_hot, lit([True, False])).otherwise(lit([True]))
        )
        return values_df.withColumn("_is_row", row_flags).withColumns(
            {
                name: when(is_original, col(name)).otherwise(value)
                for name, value in retraction_exprs.items()
            }
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign ordered slice IDs by binary search: odd on a cut point, even between them, 0 for non-hot keys."""
        search_df = rows.withColumns(
            {
                "_cuts": numeric_array_literal(self._cuts),
                "_slice": when(self._is_hot, 0),
            }
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            is_at_or_after_cut = (
                f"get(_cuts, _slice + {(1 << bit) - 1}) <= {self._position}"
            )
            search_df = search_df.withColumn(
                "_slice", expr(f"if({is_at_or_after_cut}, _slice + {1 << bit}, _slice)")
            )
        is_on_cut = f"get(_cuts, _slice - 1) <=> {self._position}"
        return search_df.withColumn(
            "_slice", expr(f"coalesce(2 * _slice - int({is_on_cut}), 0)")
        ).drop("_cuts")

    @staticmethod
    def _on_cut() -> Column:
        return col("_slice") % 2 == 1

    def _lanes(self) -> Column:
        """Return the salt bucket count. A cut point spanning several quantiles has that many slices' worth of rows."""
        quantile_count = get(
            numeric_array_literal(self._cuts.values()), shiftright("_slice", 1)
        )
        return when(self._on_cut(), quantile_count).otherwise(1).cast("int")

    def _seeds(self, sliced_df: DataFrame, aggs: Mapping[str, Running]) -> DataFrame:
        def build_seed_expr(name: str, agg: Running) -> Column:
            full_frame_agg = agg.combine(name).over(
                agg.span.window([self._key], "_slice")
            )
            other_slices_agg = agg.combine(name).over(
                agg.span.strictly.window([self._key], "_slice")
            )
            return when(self._on_cut(), full_frame_agg).otherwise(other_slices_agg)

        return (
            sliced_df.filter(self._is_hot)
            .groupBy(self._key, "_slice")
            .agg(*(agg.combine(name).alias(name) for name, agg in aggs.items()))
            .withColumns(
                {name: build_seed_expr(name, agg) for name, agg in aggs.items()}
            )
            .withColumn("_lane", explode(sequence(lit(0), self._lanes() - 1)))
        )


def _quantiles(rows: DataFrame, column: str, num_slices: int) -> list[int]:
    """Return the sorted approximate quantiles that split the rows into roughly equal slices."""
    probabilities = numeric_array_literal(
        (i / num_slices for i in range(1, num_slices)), "double"
    )
    return (
        rows.select(percentile_approx(column, probabilities, 4 * num_slices)).first()[0]
        or []
    )
