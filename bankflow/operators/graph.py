"""Connected components and multi-source shortest paths in undirected graphs, using iterative joins.

Edges are rows with two columns, ``a`` and ``b``. Both algorithms run to convergence regardless of path length, and
checkpoint their state to shared scratch space after every iteration.
"""

from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, struct

from bankflow.operators.joins import union_all
from bankflow.operators.skew import lookup_join
from bankflow.sources.scratch import (
    IterationCheckpoint,
    materialize,
    create_scratch_folder,
)


def _with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", join_key)
    )
    return lookup_join(links, min_neighbours, join_key, "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(links, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    return _with_min_neighbour(links, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it. These root nodes have no row.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    edge count never grows, and the number of iterations grows only logarithmically with component size.
    """
    links = materialize(
        edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ),
        "links",
    )
    checkpoint = IterationCheckpoint("components")
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        deduplicated = (
            next(steps)(links).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        checkpointed, changed = checkpoint.save(deduplicated, col("moved"))
        links = checkpointed.drop("moved")
        unchanged_steps = 0 if changed else unchanged_steps + 1
    return links.selectExpr("high AS node", "low AS component")


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    """Return both directions of every edge. ``onward`` is the next hop when the target has degree 2."""
    endpoints = inline(
        expr(
            "array(named_struct('node', a, 'target', b), named_struct('node', b, 'target', a))"
        )
    )
    bidirectional = edges.filter("a <> b").select(endpoints, "length")
    directed_edges = materialize(
        bidirectional.groupBy("node", "target").agg(F.min("length").alias("length")),
        "arcs",
    )
    chain_nodes = (
        directed_edges.groupBy("target")
        .agg(
            F.min("node").alias("one"),
            F.max("node").alias("other"),
            F.count("*").alias("neighbours"),
        )
        .filter("neighbours = 2")
    )
    return lookup_join(directed_edges, chain_nodes, "target", "left").selectExpr(
        "node",
        "target AS via",
        "target",
        "if(node = one, other, one) AS onward",
        "target AS lowest",
        "length",
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Join each path to its continuation. Pairs with the same minimum node indicate a cycle and are dropped."""
    first_halves = paths.filter("onward IS NOT NULL").selectExpr(
        "struct(node, via, lowest, length) AS start", "target AS node", "onward AS via"
    )
    return (
        first_halves.join(paths, ["node", "via"])
        .filter("start.lowest <> lowest")
        .selectExpr(
            "start.node",
            "start.via",
            "target",
            "onward",
            "least(start.lowest, lowest) AS lowest",
            "start.length + length AS length",
        )
    )


def _build_edges_with_shortcuts(edges: DataFrame) -> DataFrame:
    """Return the directed edges plus shortcuts spanning 2, 4, 8... hops along chains of degree-2 nodes.

    A path has only one continuation along a chain, so no level is larger than the previous one. Every shortcut is
    a real path, so distances are preserved while a chain is traversed in a logarithmic number of iterations.
    """
    levels = [materialize(_to_directed_edges(edges), "shortcuts")]
    while not levels[-1].filter("onward IS NOT NULL").isEmpty():
        levels.append(materialize(_double_paths(levels[-1]), "shortcuts"))
    return union_all(levels).select("node", "target", "length")


def _select_best_candidates(candidates: DataFrame, *tie_breakers: str) -> DataFrame:
    best = F.min(struct("distance", "source", *tie_breakers)).alias("best")
    return candidates.groupBy("node").agg(best).select("node", "best.*")


def _next_frontier(
    frontier: DataFrame, directed_edges: DataFrame, visited: DataFrame
) -> DataFrame:
    """Relax the frontier's outgoing edges and return the nodes whose (distance, source) is new or improved."""
    outgoing_edges = lookup_join(directed_edges, frontier, "node")
    candidates = _select_best_candidates(
        outgoing_edges.selectExpr(
            "target AS node", "distance + length AS distance", "source"
        )
    )
    previous = visited.join(candidates, "node", "left_semi").withColumn(
        "is_new", lit(False)
    )
    return (
        _select_best_candidates(
            previous.unionByName(candidates.withColumn("is_new", lit(True))), "is_new"
        )
        .filter("is_new")
        .drop("is_new")
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and ``distance``. Ties go to the smallest source.

    Edges have a positive ``length``. ``sources`` has one column, ``node``. Each iteration relaxes the edges out of the
    frontier (the nodes that just improved) and writes only the next frontier. A node is settled once its distance is
    at most the frontier's minimum. Edges into settled nodes are pruned each time the iteration count doubles.
    """
    spark = edges.sparkSession
    directed_edges = _build_edges_with_shortcuts(edges)
    frontier = sources.distinct().selectExpr("node", "0 AS distance", "node AS source")
    folder = create_scratch_folder(spark, "frontiers")
    reader = spark.read.schema(frontier.schema)
    for step in count(1):
        frontier.write.parquet((folder / str(step)).path)
        frontier = reader.parquet((folder / str(step)).path)
        visited = reader.parquet(folder.path, recursiveFileLookup=True)
        min_distance = frontier.select(F.min("distance")).first()[0]
        if min_distance is None:
            return _select_best_candidates(visited)
        if step >= 4 and step.bit_count() == 1:
            settled = visited.filter(col("distance") <= min_distance).selectExpr(
                "node AS target"
            )
            directed_edges = materialize(
                lookup_join(directed_edges, settled, "target", "left_anti"), "arcs"
            )
        frontier = _next_frontier(frontier, directed_edges, visited).to(frontier.schema)
