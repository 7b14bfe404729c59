from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from bankflow.llm.fair_mixing import assign_cyclic_weights, mix_sources
from bankflow.llm.prefix_sums import with_running_totals
from bankflow.llm.queries import source_mix
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    sample_extract_path,
    settings,
    read_extract_rows,
)

SCHEMA = "doc_id long, source string, text string"


def weights(spark, rows):
    return create_df(spark, rows, "source string, weight double")


def compute_expected_targets(sizes, source_weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in source_weights.items()
            if source not in capped
        }
        targets = {
            source: (budget - sum(capped.values())) * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture
def many_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_running_totals_carry_across_range_partitions(spark, many_ranges):
    df = spark.range(300).selectExpr("id", "id >= 250 AS late")
    totals = [*accumulate(range(250)), *accumulate(range(250, 300))]
    actual = with_running_totals(df, ["id"], {"total": col("id")}, within=["late"])
    assert_rows_equal(actual.select("id", "total"), enumerate(totals))


def test_mix_is_deterministic_and_fair_at_every_prefix(spark, many_ranges):
    rng = Random(16)
    source_weights = {"a": 3.0, "b": 1.0, None: 2.0}
    docs = create_df(
        spark,
        [
            (n, rng.choice([*source_weights]), "w " * rng.randint(1, 20))
            for n in range(400)
        ],
        SCHEMA,
    )
    input_dfs = (docs, docs.repartition(5))
    plans = (
        mix_sources(
            df, weights(spark, source_weights.items()), budget_share=1.1, max_epochs=2
        )
        for df in input_dfs
    )
    mix, repartitioned_mix = (
        plan.stream().orderBy("position").collect() for plan in plans
    )
    assert mix == repartitioned_mix and [row.position for row in mix] == list(
        range(1, len(mix) + 1)
    )
    emitted_tokens = Counter()
    budget = 1.1 * sum(len(row.text.split()) for row in docs.collect())
    for row in mix:
        emitted_tokens[row.source] += row.size
        assert (
            row.finish_time == emitted_tokens[row.source] / source_weights[row.source]
        )
        virtual_time = min(row.finish_time, budget / sum(source_weights.values()))
        assert all(
            abs(virtual_time * weight - emitted_tokens[source]) < 21
            for source, weight in source_weights.items()
        )
    assert 0 <= budget - emitted_tokens.total() < 20
    first_epoch_ids = [
        row.doc_id for row in mix if row.source == "a" and row.epoch == 1
    ]
    assert (
        first_epoch_ids != sorted(first_epoch_ids)
        and len({*first_epoch_ids}) == docs.filter("source = 'a'").count()
    )


def test_long_document_does_not_push_other_source_over_target(spark):
    docs = create_df(
        spark,
        [(0, "long", "w " * 1000), *((n, "short", "w") for n in range(1, 1001))],
        SCHEMA,
    )
    mix = mix_sources(
        docs, weights(spark, [("long", 1.0), ("short", 1.0)]), budget_share=0.1
    )
    assert_rows_equal(
        mix.usage().groupBy("source", "target").sum("taken"),
        [("long", 100.0, 0), ("short", 100.0, 100)],
    )


def test_handles_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", long_text), (2, "a", None)]
    rows += [(3, "b", ""), (4, "c", "z"), (5, "d", "z")]
    weights_df = weights(spark, [("a", 1.0), ("a", None), ("b", 1.0), ("c", 0.0)])
    mix = mix_sources(
        with_clashing_columns(create_df(spark, rows, SCHEMA)),
        weights_df,
        budget_share=9,
        max_epochs=3,
    )
    expected_a = [
        (doc_id, size, 600_012.0, 3 * size)
        for doc_id, size in ((1, 2), (1, 2), (None, 200_000), (2, 0))
    ]
    expected_others = [(3, 0, 0.0, 0), (4, 1, 0.0, 0), (5, 1, 0.0, 0)]
    assert_rows_equal(
        mix.usage().select("doc_id", "size", "target", "taken"),
        expected_a + expected_others,
    )
    assert mix.stream().filter("row_id = 'row_id' AND queue = 'queue'").count() == 9


def test_weights_cycle_in_code_point_order(spark):
    docs = create_df(
        spark, [(0, source, "") for source in (None, "é", "a", "Z", "a", "")], SCHEMA
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (3, 1, 2)),
        [("", 3), ("Z", 1), ("a", 2), ("é", 3), (None, 1)],
    )


def test_handles_empty_input(spark):
    docs = create_df(spark, [], SCHEMA)
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]))
    assert mix.stream().isEmpty() and mix.usage().isEmpty()


def test_query_redistributes_excess_and_meets_targets_within_tolerance(spark):
    folder = sample_extract_path("sf0.01")
    rows = read_extract_rows(folder, "documents", "doc_id", "source", "text")
    docs = {
        doc_id: (source, len(text.encode().split())) for doc_id, source, text in rows
    }
    sizes, emitted_tokens = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    source_weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))
    }
    targets = compute_expected_targets(sizes, source_weights, 1.5 * sizes.total(), 2)
    actual = source_mix(spark, folder).collect()
    assert len(actual) == len(docs)
    for row in actual:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, size, 2 * size)
        emitted_tokens[source] += row.taken
    max_doc_sizes = {
        source: max(size for doc_source, size in docs.values() if doc_source == source)
        for source in sizes
    }
    assert all(
        abs(emitted_tokens[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )
