"""Hierarchy traversal and connected components in a logarithmic number of iterations.

Node IDs are unique within a `scope`, such as a site. Parent chains may be of any depth and may end
in cycles. Each iteration doubles the lookahead distance (pointer jumping), keeps one row per node,
processes only unresolved nodes, and is staged, so a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermart.functions.measures import or_zero, sum_columns
from offermart.operators.bags import union_all
from offermart.operators.joins import skew_join
from offermart.operators.staging import StagedIterations, stage


def nullify_unknown_parents(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Set `parent` to null where it doesn't reference a `node` in the same scope."""
    known_nodes = nodes.select(
        *scope, F.col("node").alias("parent"), F.col("node").alias("_known")
    )
    joined = skew_join(nodes, known_nodes, [*scope, "parent"])
    return joined.withColumn("parent", F.col("_known")).drop("_known")


def find_roots(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find the root of each `node`. Every `parent` must be null or reference another row's node.

    Returns the scope columns, `node`, `top` (the root) and `depth` (the distance to the root). If
    the parent chain ends in a cycle, `top` is the smallest node ID in that cycle and `depth` is
    null.
    """
    is_root = F.col("parent").isNull()
    iterations = StagedIterations(
        nodes.select(
            *scope,
            "node",
            F.coalesce("parent", "node").alias("top"),
            (~is_root).cast("bigint").alias("depth"),
            F.col("node").alias("smallest"),
            is_root.alias("settled"),
        )
    )
    while not (unresolved := iterations.latest.filter("NOT settled")).isEmpty():
        ancestors = union_all(
            [iterations.so_far().filter("settled"), unresolved]
        ).selectExpr(
            *scope, "node AS top", "struct(top, depth, smallest, settled) AS ahead"
        )
        # If both halves of a path have the same smallest node, the path contains a cycle.
        has_cycle = "(NOT ahead.settled AND smallest = ahead.smallest)"
        iterations.add(
            skew_join(unresolved, ancestors, [*scope, "top"], "inner").selectExpr(
                *scope,
                "node",
                f"IF({has_cycle}, smallest, ahead.top) AS top",
                f"IF({has_cycle}, NULL, depth + ahead.depth) AS depth",
                "least(smallest, ahead.smallest) AS smallest",
                f"ahead.settled OR {has_cycle} AS settled",
            )
        )
    return iterations.so_far().filter("settled").select(*scope, "node", "top", "depth")


def subtree_totals(
    nodes: DataFrame, scope: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures`, which must be non-null, over each `node` and all its descendants.

    In iteration k, every node sends the total of its descendants less than 2^k steps away to its
    ancestor 2^k steps up. Ancestor-descendant pairs are never materialized, so a chain of n nodes
    costs n log n rows. A node in a cycle gets the total of all nodes that can reach the cycle.
    """
    key = [*scope, "node"]
    nodes = stage(nodes.select(*key, "parent", *measures))
    senders = nodes.dropna(subset=["parent"])
    messages, previous_counts = [], None
    while True:
        messages.append(senders.selectExpr(*scope, "parent AS node", *measures))
        received = (
            messages[-1]
            .groupBy(*key)
            .agg(F.struct(*sum_columns(measures)).alias("received"))
        )
        next_parents = senders.selectExpr(
            *scope, "node AS parent", "parent AS next_parent"
        )
        senders = stage(
            skew_join(senders, next_parents, [*scope, "parent"], "inner")
            .join(received, key, "left")
            .select(
                *key,
                F.col("next_parent").alias("parent"),
                *(
                    (F.col(name) + or_zero(f"received.{name}")).alias(name)
                    for name in measures
                ),
                F.col("received").isNotNull().alias("receives"),
            )
        )
        # Neither count can increase. At convergence, only nodes in or leading into cycles remain.
        counts = tuple(senders.agg(F.count("*"), F.count_if("receives")).first())
        if counts in (previous_counts, (0, 0)):
            break
        previous_counts = counts

    totals = (
        union_all([nodes.drop("parent"), *messages])
        .groupBy(*key)
        .agg(*sum_columns(measures))
    )
    if counts == (0, 0):
        return totals
    cycle_nodes = senders.filter("receives").select(*key)
    cycle_totals = _component_totals(
        nodes.join(senders, key, "left_semi"), cycle_nodes, scope, measures
    )
    return totals.join(cycle_nodes, key, "left_anti").unionByName(cycle_totals)


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each node of the undirected `edges` (`one`, `other`) with its component's smallest ID.

    Returns the scope columns, `node` and `top`. Each iteration links every node to its smallest
    neighbour, contracts the resulting trees and keeps only the edges between them. This at least
    halves a component's node count every two iterations. `edges` is read twice, so stage it if it
    is expensive to compute.
    """
    directed_edges = F.array(
        F.struct(F.col("one").alias("node"), F.col("other").alias("neighbour")),
        F.struct(F.col("other").alias("node"), F.col("one").alias("neighbour")),
    )
    smaller_neighbour = F.min(
        F.when(F.col("neighbour") < F.col("node"), F.col("neighbour"))
    )
    levels = []
    while not levels or not edges.isEmpty():
        edges_by_node = edges.select(*scope, F.inline(directed_edges)).groupBy(
            *scope, "node"
        )
        roots = find_roots(
            edges_by_node.agg(smaller_neighbour.alias("parent")), scope
        ).drop("depth")
        levels.append(roots)
        contracted = _relabel(
            _relabel(edges, "one", roots, scope), "other", roots, scope, probe=edges
        )
        cross_edges = contracted.filter("one != other").select(
            *scope,
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        edges = stage(cross_edges.distinct())

    labels = levels.pop()
    for level in reversed(levels):
        labels = _relabel(level, "top", labels, scope)
    return labels


def _relabel(
    df: DataFrame,
    column: str,
    roots: DataFrame,
    scope: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in `column` with its root. Nodes missing from `roots` are unchanged."""
    lookup = roots.selectExpr(*scope, f"node AS {column}", "top AS _label")
    labelled = skew_join(df, lookup, [*scope, column], probe=probe)
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _component_totals(
    nodes: DataFrame,
    target_nodes: DataFrame,
    scope: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """For each of `target_nodes`, sum `measures` over all `nodes` with the same root."""
    key = [*scope, "node"]
    roots = find_roots(nodes, scope)
    totals = nodes.join(roots, key).groupBy(*scope, "top").agg(*sum_columns(measures))
    target_roots = roots.join(target_nodes, key, "left_semi")
    return skew_join(
        target_roots, totals, [*scope, "top"], "inner", probe=roots
    ).select(*key, *measures)
