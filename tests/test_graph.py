"""Check connected components, nearest-source search and fuzzy name joins against brute-force results."""

import heapq
from collections import defaultdict
from itertools import pairwise, product
from random import Random

from pyspark.sql.functions import levenshtein

from bankflow.operators.graph import connected_components, nearest_sources
from bankflow.operators.near_names import join_within_one_edit
from tests.support import assert_rows_equal, create_df


def make_mixed_graph_edges():
    """Return edges and shuffled node IDs for a long path, cycle, star, random subgraph, self-loop and duplicate edge."""
    rng = Random(3)
    pairs = [
        *pairwise(range(150)),
        *pairwise([*range(150, 163), 150]),
        *((170, leaf) for leaf in range(171, 220)),
    ]
    pairs += [(rng.randrange(220, 280), rng.randrange(220, 280)) for _ in range(70)]
    pairs += [(290, 290), (291, 292), (292, 291)]
    node_ids = rng.sample(range(300), 300)
    return [(node_ids[a], node_ids[b], rng.choice([1, 2])) for a, b in pairs], node_ids


def nearest_by_brute_force(edges, sources):
    neighbours = defaultdict(list)
    for a, b, length in edges:
        neighbours[a].append((b, length))
        neighbours[b].append((a, length))
    nearest_by_node = {}
    frontier = sorted((0, source, source) for source in sources)
    while frontier:
        distance, source, node = heapq.heappop(frontier)
        if node not in nearest_by_node:
            nearest_by_node[node] = distance, source
            for neighbour, length in neighbours[node]:
                heapq.heappush(frontier, (distance + length, source, neighbour))
    return nearest_by_node


def test_connected_components(spark):
    edges, node_ids = make_mixed_graph_edges()
    component_roots = {
        node: min(nearest_by_brute_force(edges, [node])) for node in node_ids
    }
    result_df = connected_components(
        create_df(spark, edges, "a int, b int, length int")
    )
    assert_rows_equal(
        result_df,
        [(node, root) for node, root in component_roots.items() if node != root],
    )


def test_nearest_sources(spark):
    edges, node_ids = make_mixed_graph_edges()
    sources = [
        node_ids[index] for index in (0, 0, 40, 151, 171, 172, 230, 240, 250, 299)
    ]
    sources_df = create_df(spark, [(source,) for source in sources], "node int")
    result_df = nearest_sources(
        create_df(spark, edges, "a int, b int, length int"), sources_df
    )
    assert_rows_equal(
        result_df,
        [
            (node, *nearest)
            for node, nearest in nearest_by_brute_force(edges, sources).items()
        ],
    )


def test_each_search_iteration_writes_only_its_frontier(spark):
    """This ladder graph has no degree-2 nodes, so there are no shortcut edges and each iteration advances one rung."""
    rung_edges = [(2 * rung, 2 * rung + 1, 1) for rung in range(10)]
    inter_rung_edges = [
        (node, next_node, 1)
        for node in range(18)
        for next_node in (node // 2 * 2 + 2, node // 2 * 2 + 3)
    ]
    edges_df = create_df(
        spark, rung_edges + inter_rung_edges, "a int, b int, length int"
    )
    result_df = nearest_sources(edges_df, create_df(spark, [(0,), (1,)], "node int"))
    assert_rows_equal(
        result_df, [(node, node // 2, int(node == 1)) for node in range(20)]
    )
    assert spark.read.parquet(*result_df.inputFiles()).count() == 20


def test_graphs_without_edges(spark):
    edges_df = create_df(spark, [], "a int, b int, length int")
    assert_rows_equal(connected_components(edges_df), [])
    assert_rows_equal(
        nearest_sources(edges_df, create_df(spark, [(1,)], "node int")), [(1, 0, 1)]
    )


def test_join_within_one_edit_matches_filtered_cross_join(spark):
    short_names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("abc", repeat=length)
    ]
    long_names = [
        "x" * length + suffix
        for length in (62, 2000)
        for suffix in ("", "a", "b", "ab", "ba", "abc")
    ]
    names = [*short_names, *long_names, "ab", None]
    left_df = create_df(spark, enumerate(names), "left_id int, name string")
    right_df = create_df(
        spark, enumerate(names[::2] + long_names), "right_id int, name string"
    )
    all_pairs_df = left_df.crossJoin(right_df).select(
        "left_id", "right_id", levenshtein(left_df.name, right_df.name, 1).alias("d")
    )
    assert_rows_equal(
        join_within_one_edit(left_df, right_df), all_pairs_df.filter("d >= 0")
    )
