"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its shuffled documents, repeated for a limited number of epochs. A document's virtual finish
time is the cumulative queue size up to and including it, divided by the source's weight. Sorting all documents by that
time interleaves the sources so that every segment of the mix has the target proportions, and the mix ends when the
budget is reached. An exhausted source's share is redistributed to the others by weight. A source stops contributing
once it reaches its target, so each ends within one of its own documents of that target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from bankflow.llm.columns import pack_row, word_count
from bankflow.llm.prefix_sums import with_running_totals
from bankflow.llm.steps import checkpoint
from bankflow.operators.skew import lookup_join

_RESULT_COLUMNS = (
    "size",
    "source_size",
    "target",
    "taken",
    "epoch",
    "finish_time",
    "position",
)


@dataclass(frozen=True)
class Mixture:
    """A planned data mix. Both views preserve the input columns, except those whose names clash with result columns."""

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def stream(self) -> DataFrame:
        """Return one row per use of a document, with ``size``, ``epoch``, ``finish_time`` and 1-based ``position``."""
        scheduled_df = self.documents.join(self.schedule, "row_id")
        return scheduled_df.select("row.*", "size", "epoch", "finish_time", "position")

    def usage(self) -> DataFrame:
        """Return every input row with ``size``, its source's ``source_size`` and ``target``, and total size ``taken``."""
        usage_df = self.documents.join(
            self.schedule.groupBy("row_id").count(), "row_id", "left"
        )
        sampled_size = (col("size") * zeroifnull("count")).alias("taken")
        return lookup_join(usage_df, self.sources, "queue").select(
            "row.*", "size", "source_size", "target", sampled_size
        )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("queue")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    ranked_df = with_running_totals(sources, ["unnamed", "source"], {"rank": lit(1)})
    return ranked_df.select(
        "source", get(lit(list(cycle)), (col("rank") - 1) % len(cycle)).alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``, each source's ideal allocation if documents could be split arbitrarily.

    Sources are exhausted in order of capacity per weight. Assuming all sources before a given one are exhausted, the
    rest reach the budget at some virtual time. That time increases while the assumption holds, so the maximum is correct.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    active_sources = sources.filter(weight > 0).withColumn(
        "dry_time", capacity / weight
    )
    running_totals = with_running_totals(
        active_sources, ["dry_time", "queue"], {"supplies": capacity, "weights": weight}
    )
    remaining_weight = (
        greatest(
            active_sources.select(F.sum("weight")).scalar() - col("weights"), lit(0)
        )
        + weight
    )
    end_time = (
        running_totals.select(
            F.max((budget - col("supplies") + capacity) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * end_time)
    )


def _schedule(
    documents: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    non_empty_docs = documents.filter("size > 0").select(
        "row_id", "doc_id", "queue", "size"
    )
    candidates = (
        lookup_join(
            non_empty_docs,
            sources.filter("weight > 0").select("queue", "weight", "target"),
            "queue",
        )
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    order_cols = ["epoch", "lot", "doc_id", "size", "row_id"]
    queued_df = with_running_totals(
        candidates, order_cols, {"served": col("size")}, within=["queue"]
    )
    selected_df = queued_df.filter("served - size < target")
    finish_times = selected_df.selectExpr(
        "row_id", "epoch", "size", "queue", "served", "served / weight AS finish_time"
    )
    interleaved_df = with_running_totals(
        checkpoint(finish_times, "finish-times"),
        ["finish_time", "queue", "served"],
        {"position": lit(1), "spent": col("size")},
    )
    return interleaved_df.filter(col("spent") <= budget).select(
        "row_id", "epoch", "finish_time", "position"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of whole documents sized to ``budget_share`` of the corpus, using each at most ``max_epochs`` times.

    ``docs`` needs ``doc_id`` and ``source``; ``weights`` needs ``source`` and ``weight``. ``size`` measures a document
    and defaults to the word count of ``text``. The plan depends on the rows and the seed, not on their partitioning.

    Null is a valid source. Sources without a positive weight are excluded, and if a source has several weights, the
    largest is used. Null or empty text has size 0 and is never selected. Duplicate rows and rows without an ID are
    treated as separate documents. Ties on finish time are broken by source. Empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    size_col = (
        word_count("text") if size is None else zeroifnull(size).cast("long")
    ).alias("size")
    row_id = monotonically_increasing_id().alias("row_id")
    documents = checkpoint(
        docs.select(
            row_id,
            "doc_id",
            _null_safe_source_key(),
            size_col,
            pack_row(docs, *_RESULT_COLUMNS),
        ),
        "documents",
    )
    weighted_sources = (
        documents.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.select(_null_safe_source_key(), "weight")
            .groupBy("queue")
            .agg(F.max("weight").alias("weight")),
            "queue",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    sources = checkpoint(weighted_sources, "sources")
    budget = budget_share * float(sources.select(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(sources, budget, max_epochs)
    return Mixture(
        documents, sources, _schedule(documents, sources, budget, max_epochs, seed)
    )
