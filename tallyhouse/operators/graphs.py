"""Reachability in directed graphs given as ``(parent, child)`` string columns, with no limit on path length.

Each algorithm repeats a join and an aggregation until convergence, materializing its state after every iteration.
The state never holds more rows than the graph has nodes and edges, finalized nodes are removed from it, and
adjacency lists are never collected. Duplicate edges are allowed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import lookup_join
from tallyhouse.scratch import (
    keeping_only_the_result,
    materialize,
    materialize_and_measure,
)

# Pointer jumping around a cycle doubles edge lengths every iteration, so cap them above any real path length.
_MAX_PATH_LENGTH = 2**31


@dataclass(frozen=True)
class _GraphSearch:
    """Message-passing search that aggregates each node's seed value with the values sent by its parents.

    In each iteration, every edge sends its parent's value to its child. If the parent has no open incoming edge, its
    value is final and the edge is ``closed``. If it has exactly one, the edge is redirected to the grandparent
    (pointer jumping), which halves chains in each iteration. The state holds one row per open edge, plus one row
    per node with a null ``parent``.
    """

    best: str
    """SQL aggregate function that combines candidate values, and the lengths of parallel edges."""
    offer: str
    """SQL expression for the message an edge sends, given its ``length`` and its parent's ``value``."""
    go_on_while: str
    """Loop condition: iterate while any edge was ``closed``, or while any node ``improved``."""

    def run(self, seeds: DataFrame, edges: DataFrame) -> DataFrame:
        """Return ``(node, value, is_final)``. Non-final nodes still had an open edge when iteration stopped."""
        messages = edges.selectExpr(
            "child AS node", "parent", "1L AS length", "NULL AS value"
        )
        state = materialize(self._gather(seeds, messages))
        finalized = []
        while True:
            nodes = state.filter("parent IS NULL")
            finalized.append(nodes.filter("is_final AND NOT is_parent"))
            state, metrics = materialize_and_measure(
                self._gather(
                    nodes.filter("is_parent OR NOT is_final"), self._offers(state)
                ),
                n_open=F.count("parent"),
                n_busy=F.count_if(self.go_on_while),
            )
            if not (metrics["n_open"] and metrics["n_busy"]):
                finalized.append(state.filter("parent IS NULL"))
                return reduce(DataFrame.union, finalized).select(
                    "node", "value", "is_final"
                )

    def _offers(self, state: DataFrame) -> DataFrame:
        """Return each open edge's message value and next parent, which is null once the edge is closed."""
        edges = state.filter("parent IS NOT NULL").select("node", "parent", "length")
        parents = state.filter("is_parent")
        parents = parents.selectExpr(
            "node AS parent",
            "value",
            "is_final",
            "only_parent",
            "length AS length_above",
        )
        return lookup_join(edges, parents, ["parent"]).selectExpr(
            "node",
            "if(is_final, NULL, coalesce(only_parent, parent)) AS parent",
            f"if(is_final, NULL, least(length + if(only_parent IS NULL, 0, length_above), {_MAX_PATH_LENGTH})) AS length",
            f"{self.offer} AS value",
        )

    def _gather(self, nodes: DataFrame, messages: DataFrame) -> DataFrame:
        """Aggregate messages into the next state. A message yields one row each for its edge, child and parent."""
        rows = messages.selectExpr(
            """
            stack(3, node,   parent, NULL,   length, NULL,  false,          false,
                     node,   NULL,   parent, length, value, parent IS NULL, false,
                     parent, NULL,   NULL,   NULL,   NULL,  false,          true)
            AS (     node,   parent, via,    length, value, closed,         is_parent)"""
        )
        rows = rows.unionByName(
            nodes.selectExpr("node", "value", "value AS previous"),
            allowMissingColumns=True,
        )
        agg_exprs = [
            f"{self.best}(length) AS length",
            f"{self.best}(value) AS value",
            f"NOT {self.best}(value) <=> {self.best}(previous) AS improved",
            "count(via) = 0 AS is_final",
            "if(min(via) = max(via), min(via), NULL) AS only_parent",
            "any(closed) AS closed",
            "any(is_parent) <=> true AS is_parent",
        ]
        return (
            rows.filter("node IS NOT NULL")
            .groupBy("node", "parent")
            .agg(*map(F.expr, agg_exprs))
        )


_LONGEST_PATH = _GraphSearch(best="max", offer="value + length", go_on_while="closed")
_FIRST_ANCESTOR = _GraphSearch(best="min", offer="value", go_on_while="improved")
_NEAREST_SOURCE = _GraphSearch(
    best="min",
    offer="if(value IS NULL, NULL, struct(value.hops + length AS hops, value.source))",
    go_on_while="improved",
)


def endpoints(edges: DataFrame) -> DataFrame:
    """Return ``(node)`` for both endpoints of every edge, including duplicates."""
    return edges.selectExpr("explode(array(parent, child)) AS node")


@keeping_only_the_result
def waves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, wave)``, where ``wave`` is the length of the longest path ending at the node.

    ``wave`` is null for nodes on or downstream of a cycle. ``nodes`` must list every node and may contain duplicates.
    """
    result = _LONGEST_PATH.run(nodes.selectExpr("node", "0L AS value"), edges)
    return result.selectExpr("node", "int(if(is_final, value, NULL)) AS wave")


@keeping_only_the_result
def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, source, hops)`` with each reachable node's nearest source, breaking ties by smallest name."""
    result = _NEAREST_SOURCE.run(
        sources.selectExpr("node", "struct(0L AS hops, node AS source) AS value"), edges
    )
    return result.filter("value IS NOT NULL").selectExpr(
        "node", "value.source", "int(value.hops) AS hops"
    )


@keeping_only_the_result
def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``(node, group, size)``, each named after its smallest node.

    In each iteration, every group merges into the neighbour with the smallest hash, and edges within a group are
    dropped. Hashes are independent of the topology, so even a chain shrinks by a constant factor per iteration. The
    state holds the edges between groups ``a`` and ``b``, and maps each node ``a`` to its group ``b`` until that
    group has no edges left.
    """
    undirected_edges = edges.selectExpr(
        "stack(2, parent, child, child, parent) AS (a, b)", "true AS is_edge"
    )
    state = nodes.selectExpr("node AS a", "node AS b", "false AS is_edge").union(
        undirected_edges
    )
    leader = F.min(
        F.least(
            _pseudorandom_order_key(F.col("a")), _pseudorandom_order_key(F.col("b"))
        )
    )["node"].alias("leader")
    finalized = []
    while True:
        leaders = state.filter("is_edge").groupBy("a").agg(leader)
        merged = lookup_join(
            lookup_join(state, leaders.toDF("a", "new_a"), ["a"]),
            leaders.toDF("b", "new_b"),
            ["b"],
        )
        merged = merged.selectExpr(
            "if(is_edge, new_a, a) AS a",
            "coalesce(new_b, b) AS b",
            "is_edge",
            "new_b IS NULL AS is_settled",
        )
        state, metrics = materialize_and_measure(
            merged.filter("a != b OR NOT is_edge").distinct(), n=F.count_if("is_edge")
        )
        if not metrics["n"]:
            return _assign_group_names(
                reduce(DataFrame.union, finalized, state).selectExpr(
                    "a AS node", "b AS label"
                )
            )
        finalized.append(state.filter("is_settled"))
        state = state.filter("NOT is_settled")


@keeping_only_the_result
def cycles(edges: DataFrame) -> DataFrame:
    """Return ``(node, group, size)`` for the nodes on a cycle, grouped by strongly connected component.

    Sources and sinks are trimmed first. Each remaining node is then labelled with its first ancestor and first
    descendant in hash order. Nodes in a component share both labels, so edges between nodes with different labels
    are dropped. A component is complete when its two labels are the same node. The process repeats on the remaining
    edges.
    """
    edges, n_open = _trim_sources_and_sinks(edges)
    finalized = [edges.selectExpr("child AS node", "parent AS label").limit(0)]
    while n_open:
        search_edges = _union_with_reverse_graph(edges)
        seeds = endpoints(search_edges).withColumn(
            "value", _pseudorandom_order_key(F.expr("substring(node, 2)"))
        )
        label_exprs = [
            F.max(F.when(F.col("node").startswith(prefix), F.col("value.node")))
            for prefix in "><"
        ]
        reached = _FIRST_ANCESTOR.run(seeds, search_edges).groupBy(
            F.expr("substring(node, 2)")
        )
        # A node finalized by either search has no cycle in that direction, so it cannot be on a cycle.
        labels = reached.agg(
            F.array(*label_exprs), F.bool_or("is_final").alias("is_loose")
        ).filter("NOT is_loose")
        inner_edges = _filter_same_label_edges(
            edges, labels.drop("is_loose")
        ).withColumn("is_open", F.expr("label[0] != label[1]"))
        inner_edges, metrics = materialize_and_measure(
            inner_edges, n_open=F.count_if("is_open")
        )
        finalized.append(
            inner_edges.filter("NOT is_open").selectExpr(
                "child AS node", "label[0] AS label"
            )
        )
        edges = inner_edges.filter("is_open")
        n_open = metrics["n_open"]
    return _assign_group_names(reduce(DataFrame.union, finalized).distinct())


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop nodes with no parents or no children, and return the remaining edges and their count.

    Trimming is much cheaper per edge than a search, so it is repeated while the graph shrinks quickly.
    """
    prev_edge_count = math.inf
    while True:
        roles = edges.selectExpr(
            "stack(2, parent, true, child, false) AS (node, is_parent)"
        ).groupBy("node")
        inner_nodes = roles.agg(
            F.expr("min(is_parent) != max(is_parent) AS label")
        ).filter("label")
        edges, metrics = materialize_and_measure(
            _filter_same_label_edges(edges, inner_nodes), n_edges=F.count("*")
        )
        if not metrics["n_edges"] or metrics["n_edges"] > 0.8 * prev_edge_count:
            return edges, metrics["n_edges"]
        prev_edge_count = metrics["n_edges"]


def _pseudorandom_order_key(node: Column) -> Column:
    """Build a hash-based sort key that gives nodes a total order independent of the graph topology."""
    return F.struct(F.xxhash64(node).alias("hash"), node.alias("node"))


def _union_with_reverse_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with its reverse, prefixing nodes with ``>`` and ``<``, so one search covers both directions."""
    return edges.selectExpr(
        "stack(2, '>' || parent, '>' || child, '<' || child, '<' || parent) AS (parent, child)"
    )


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints have the same label in ``(node, label)``, and add that label."""
    labelled = lookup_join(
        edges.select("parent", "child"),
        labels.toDF("parent", "label"),
        ["parent"],
        "inner",
    )
    labelled = lookup_join(
        labelled, labels.toDF("child", "child_label"), ["child"], "inner"
    )
    return labelled.filter("label = child_label").drop("child_label")


def _assign_group_names(members: DataFrame) -> DataFrame:
    groups = members.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return lookup_join(members, groups, ["label"]).drop("label")
