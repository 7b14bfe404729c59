from itertools import combinations
from random import Random

import pytest

from bankflow.definitions import get_sql_definition
from bankflow.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from bankflow.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, sample_extract_path


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def make_edge_case_texts():
    """Generate chains of successive edits, a cluster near the threshold, texts sharing a passage, and other edge cases."""
    rng = Random(1)
    base = prose(rng, 150)
    passage = prose(rng, 80)
    numbers = [str(number) for number in range(14)]
    texts = [
        None,
        "",
        " \n",
        "",
        "two words",
        "TWO\twords",
        "two words more",
        "É x",
        "é x",
        prose(rng, 40_000),
    ]
    texts += [
        texts[-1] + " end",
        " ".join(numbers),
        " ".join(numbers[:12]),
        " ".join(numbers[3:]),
    ]
    texts += ["la " * 9, "la " * 5]
    texts += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(60)]
    texts += [f"{prose(rng, rng.randint(4, 30))} {passage}" for _ in range(60)]
    for _ in range(3):
        texts.append(prose(rng, 120))
        texts.extend(
            replace_random_words(rng, texts[-1], rng.randint(0, 3)) for _ in range(25)
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("orders", [1, 3])
def test_pairs_and_components_match_brute_force(spark, orders, request):
    if orders > 1:
        request.getfixturevalue("large")
    texts = make_edge_case_texts()
    shingle_sets = [shingles(text) for text in texts]
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    components = list(range(len(shingle_sets)))
    for a, b, _ in pairs:
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]

    join = JaccardJoin(documents(spark, enumerate(texts)), orders=orders)
    assert 0.8 in {similarity for *_, similarity in pairs}
    assert_rows_equal(
        join.components(),
        zip(range(len(shingle_sets)), map(len, shingle_sets), components),
    )
    assert_rows_equal(
        join.pairs(), [pair for pair in pairs if {*pair[:2]} <= {*canonical_ids}]
    )
    assert_rows_equal(
        join.copies(),
        [
            (doc_id, canonical_id)
            for doc_id, canonical_id in enumerate(canonical_ids)
            if doc_id != canonical_id
        ],
    )


def test_drop_near_duplicates_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    text = prose(Random(2), 100)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert_rows_equal(deduplicated, [(*row, *CLASHING_COLUMNS) for row in rows[1:]])


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_query_matches_sql_definition(spark):
    folder = sample_extract_path("sf0.01")
    assert_matches_sql(
        near_duplicate_components(spark, folder),
        get_sql_definition(near_duplicate_components),
        folder,
    )
