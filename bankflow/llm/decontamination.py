"""Detect benchmark items in a corpus by fuzzy matching that tolerates case, punctuation and some character edits.

The benchmark is indexed and sent to the tasks, so the documents are scanned without a shuffle. A benchmark too large
for that is split into blocks of bounded size, with one pass per block. The search itself is in ``qgram_search``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    make_valid_utf8,
    size,
    sort_array,
)

from bankflow.llm.batches import apply_text_udf
from bankflow.llm.columns import pack_row
from bankflow.llm.prefix_sums import with_running_totals
from bankflow.llm.qgram_search import Match, PassageIndex, Q
from bankflow.llm.steps import checkpoint
from bankflow.sources.scratch import IterationCheckpoint

_LEAK_FIELDS = ("item_id", "edits", "passage_chars", "start", "end")
_LEAKS_TYPE = "array<struct<{}>>".format(
    ",".join(f"{name}:long" for name in _LEAK_FIELDS)
)


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds. A text leaks an item if it contains a passage of it with at most ``edit_share`` edited.

    Characters are counted after lowercasing and collapsing each non-alphanumeric run to one space. A passage is any
    substring of an item with at least ``passage_chars`` characters, or the whole item if it is shorter. Items shorter
    than ``min_chars`` must match on word boundaries with no edits. Items with no letters or digits count as empty.
    ``block_chars`` limits how much of the benchmark a task holds in memory and does not affect the result.
    """

    edit_share: float = 0.1
    passage_chars: int = 80
    min_chars: int = 24
    block_chars: int = 1 << 20

    def __post_init__(self):
        if not Q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                f"min_chars must be at least {Q} and at most passage_chars"
            )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks, each exceeding ``block_chars`` by at most the length of its first item."""
    length = F.length("text")
    items = (
        benchmark.filter(length > 0)
        .select("item_id", make_valid_utf8("text").alias("text"))
        .distinct()
    )
    total_chars = items.select(F.sum(length)).first()[0] or 0
    if total_chars <= block_chars:
        yield items.toArrow()
        return
    items_with_offsets = checkpoint(
        with_running_totals(items, ["item_id", "text"], {"end": length}), "benchmark"
    )
    for start in range(0, total_chars, block_chars):
        yield items_with_offsets.filter(
            col("end").between(start + 1, start + block_chars)
        ).toArrow()


def _find_leaks(items: pa.Table, rule: LeakRule, text: Column) -> Column:
    item_ids = items["item_id"].to_pylist()
    index = PassageIndex(
        items["text"].to_pylist(), rule.edit_share, rule.passage_chars, rule.min_chars
    )

    def search_batch(texts: pa.Array) -> pa.Array:
        best_matches = [{} for _ in texts]
        for match in index.search(texts.to_pylist()):
            best_matches[match.text][match.item] = min(
                match, best_matches[match.text].get(match.item, match), key=Match.rank
            )
        leaks = [
            [
                (item_ids[item_index], *match[2:])
                for item_index, match in matches.items()
            ]
            for matches in best_matches
        ]
        return pa.array(
            leaks, pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
        )

    return apply_text_udf(search_batch, _LEAKS_TYPE, text)


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, *exclude_cols: str
) -> DataFrame:
    rows = docs.select(
        pack_row(docs, *exclude_cols), array().cast(_LEAKS_TYPE).alias("leaks")
    )
    checkpointer = IterationCheckpoint("leaks")
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark, rule.block_chars)
    ):
        if block_index:
            rows, _ = checkpointer.save(rows, lit(True))
        rows = rows.withColumn(
            "leaks", concat("leaks", _find_leaks(items, rule, col("row.text")))
        )
    return rows


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` column with the best match in ``text`` for each benchmark item (``item_id``, ``text``).

    Each leak has the ``item_id``, the number of ``edits``, the passage length (``passage_chars``), and ``start`` and
    ``end`` offsets in code points. Ties go to the longest match, then the earliest; a long quote is reported as a
    passage under twice the minimum length. Null or empty texts and items never match, and duplicate items count once.
    Rows are checked independently, regardless of ID. An existing ``leaks`` column is replaced. Either input may be empty.
    """
    return _search_benchmark(docs, benchmark, rule, "leaks").select(
        "row.*", sort_array("leaks").alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows in which ``with_leaks`` finds no leaks, preserving all columns."""
    return (
        _search_benchmark(docs, benchmark, rule)
        .filter(size("leaks") == 0)
        .select("row.*")
    )
