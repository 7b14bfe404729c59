from random import Random

import numpy as np
import pytest

from bankflow.llm.decontamination import LeakRule, drop_contaminated, with_leaks
from bankflow.llm.qgram_search import Match, PassageIndex
from bankflow.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    sample_extract_path,
    read_extract_rows,
)


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def min_substring_edit_distance(item, text):
    """Return the minimum edit distance between the item and any substring of the text, using the full DP table."""
    costs = [0] * (len(text) + 1)
    for row, item_char in enumerate(item, 1):
        prev_costs, costs = costs, [row]
        for col, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[col] + (text_char != item_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def test_qgram_filter_and_banded_search_match_brute_force():
    rng = Random(5)

    def random_letters(count):
        return "".join(rng.choices("abcé", k=count))

    def apply_random_edits(item):
        edit_types = rng.choice([[(0, 1)], [(1, 0)], [(0, 1), (1, 0), (1, 1)]])
        for _ in range(rng.randint(4, 12)):
            position, (removed, added) = rng.randrange(len(item)), rng.choice(
                edit_types
            )
            item = item[:position] + random_letters(added) + item[position + removed :]
        return (
            random_letters(rng.choice([0, 0, 7, 50]))
            + item
            + random_letters(rng.choice([0, 0, 30]))
        )

    items = [random_letters(80), random_letters(89)]
    texts = [apply_random_edits(rng.choice(items)) for _ in range(150)]
    actual = {}
    for match in PassageIndex(items, 0.1, 89, 24).search(texts):
        actual[match.text, match.item] = min(
            match.edits, actual.get((match.text, match.item), 99)
        )
    distances = {
        (t, i): min_substring_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert {8, 9} <= {*distances.values()}
    assert actual == {pair: edits for pair, edits in distances.items() if edits <= 8}


def find_closest_passage(item, text):
    """Return (edits, length) of the best match of 80 to 159 characters, or None, using a full DP table per offset."""
    candidates = []
    insertion_costs = np.arange(len(text) + 1)
    mismatches = np.array([*item])[:, None] != np.array([*text])
    costs = np.zeros((len(item) + 1, len(insertion_costs)), int)
    for length in range(1, min(len(item), 159) + 1):
        prev_costs, costs = costs[:-1], costs[:-1] + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + mismatches[length - 1 :]
        )
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
        if length >= 80 and costs.min() <= length // 10:
            candidates.append((costs.min(), length))
    return min(candidates, key=lambda passage: (passage[0], -passage[1]), default=None)


@pytest.mark.parametrize("size", [100, 240, 520])
def test_edited_excerpts_match_brute_force(size):
    # The item is synthetic, and its excerpts are deliberately corrupted.
    rng, rule, texts = Random(size), LeakRule(), []
    item = "".join(rng.choices("abcdeé", k=size))
    for offset in range(0, size - 79, size // 100):
        text = item[offset : offset + rng.randint(78, 170)]
        for _ in range(rng.randint(0, 22)):
            position, (removed, added) = rng.randrange(len(text)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            text = text[:position] + "x" * added + text[position + removed :]
        texts.append("y" * rng.choice([0, 9]) + text + "z" * rng.choice([0, 9]))
    texts.append(item[:45] + "x" * 10 + item[55:100])
    matches = PassageIndex(
        [item], rule.edit_share, rule.passage_chars, rule.min_chars
    ).search(texts)
    actual = {
        match.text: (match.edits, match.length)
        for match in sorted(matches, key=Match.rank, reverse=True)
    }
    expected = [find_closest_passage(item, text) for text in texts]
    assert None in expected and expected[-1] == (10, 100)
    assert [actual.get(text_index) for text_index in range(len(texts))] == expected


def test_detects_excerpt_at_every_offset(spark):
    item = "".join(Random(7).choices("abcdefgh", k=500))
    excerpts = [
        item[start : start + size]
        for size in (71, 80, 160)
        for start in range(len(item) - size + 1)
    ]
    actual = with_leaks(
        documents(spark, enumerate(excerpts)), benchmark(spark, [(1, item)])
    )
    expected = [
        (doc_id, [0] * (len(excerpt) >= 80)) for doc_id, excerpt in enumerate(excerpts)
    ]
    assert_rows_equal(actual.select("doc_id", "leaks.edits"), expected)


def test_short_items_require_exact_match_on_word_boundaries():
    index = PassageIndex(["Ka lo?", "é", "ka-lo", "mi ne", "?!"], 0.1, 80, 24)
    texts = [
        "ka lo",
        "su, KA -- lo! ka lo",
        "ska lo",
        "ka lot",
        "ka",
        "lo",
        "ka la",
        "",
        "?!",
        "dé É mi ne",
    ]
    assert sorted(index.search(texts)) == [
        (0, 0, 0, 5, 0, 5),
        (0, 2, 0, 5, 0, 5),
        (1, 0, 0, 5, 4, 12),
        (1, 2, 0, 5, 4, 12),
        (9, 1, 0, 1, 3, 4),
        (9, 3, 0, 5, 5, 10),
    ]
    assert not [*index.search(["", "?"])]


@pytest.mark.parametrize("block_chars", [1 << 20, 700])
def test_detects_leaks_and_reports_offsets(spark, block_chars):
    rng = Random(6)
    short_item = prose(rng, 20)
    long_item = prose(rng, 300)
    filler = prose(rng, 200_000)
    items = benchmark(
        spark,
        [
            (1, short_item),
            (1, short_item),
            (None, long_item),
            (3, None),
            (4, ""),
            (5, "ka lo"),
            (6, "?!"),
        ],
    )
    texts = [
        f"😀 -- {short_item} and {short_item}",
        short_item.upper().replace(" ", "!!\n"),
        f"{filler} {replace_random_words(rng, long_item[600:1100], 3)}",
        short_item[:40],
        None,
        "",
        "ka lo",
    ]
    actual = collect_by_id(
        with_leaks(
            documents(spark, enumerate(texts)), items, LeakRule(block_chars=block_chars)
        )
    )
    assert " ka lo " in filler
    expected = [[1], [1], [None, 5], [], [], [], [5]]
    assert [
        [leak.item_id for leak in actual[doc_id].leaks] for doc_id in range(7)
    ] == expected
    assert tuple(actual[0].leaks[0]) == (1, 0, len(short_item), 5, 5 + len(short_item))
    assert actual[2].leaks[0].start >= len(filler) - 16


def test_drop_contaminated_preserves_columns_and_duplicates_without_shuffle(spark):
    item = "a" * 100
    docs = with_clashing_columns(
        documents(
            spark, [(1, "a" * 20_000), (None, item), (2, "b"), (2, "b"), (None, None)]
        )
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(0, item)]))
    assert_rows_equal(
        clean_docs,
        [
            (2, "b", *CLASHING_COLUMNS),
            (2, "b", *CLASHING_COLUMNS),
            (None, None, *CLASHING_COLUMNS),
        ],
    )
    assert "Exchange" not in physical_plan(clean_docs)


def test_handles_empty_input(spark):
    assert with_leaks(documents(spark, []), benchmark(spark, [(1, "x" * 50)])).isEmpty()
    assert_rows_equal(
        with_leaks(documents(spark, [(1, "x" * 50)]), benchmark(spark, [])),
        [(1, "x" * 50, [])],
    )


def test_query_flags_only_documents_containing_benchmark_items(spark):
    folder = sample_extract_path("sf0.01")
    items = [text.lower() for (text,) in read_extract_rows(folder, "benchmark", "text")]
    rows = read_extract_rows(folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in rows
    ]
    assert_rows_equal(
        benchmark_leaks(spark, folder).select("doc_id", "contaminated"), expected
    )
