"""Weakly and strongly connected components of an edge table (``src``, ``dst``).

Both algorithms run in phases. Each phase ranks the nodes by a new hash, propagates the minimum and shrinks
the graph, so the expected number of phases is at most logarithmic regardless of how node ids are assigned.
Both return ``node`` and ``component``, the id of a representative node in the component.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tripmill.operators.graph import BACKWARD, BOTH_WAYS, FORWARD, Graph, MergeFunction
from tripmill.operators.groups import map_small_groups
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_with_metrics, checkpoint_rows
from tripmill.operators.wiring import JobDependencyGraph

CONTRACTION_RADIUS = 5

# Independent subgraphs with at most this many edges are solved within a single task.
SMALL_PART_EDGES = 25_000


def _min_by_hash(phase: int) -> MergeFunction:
    return lambda node: min_by(node, when(node.isNotNull(), xxhash64(node, lit(phase))))


def _forward_edges(graph: Graph) -> DataFrame:
    """Return the graph's original edges, excluding self-loops, from its materialized edge table."""
    return graph.links.filter(
        (col("dst_lane") == FORWARD) & (col("src") != col("dst"))
    ).select("src", "dst")


def _initialize_labels(graph: Graph) -> DataFrame:
    nodes = (
        _forward_edges(graph)
        .select(explode(array("src", "dst")).alias("node"))
        .distinct()
    )
    return nodes.withColumn("value", col("node"))


def _label_edges(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return the graph's edges with ``src_label`` and ``dst_label`` joined from ``labels`` (``node``, ``label``)."""
    edges = _forward_edges(graph)
    for endpoint in ("src", "dst"):
        edges = graph.join_nodes(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint
        )
    return edges


def weak_components(edges: DataFrame) -> DataFrame:
    """Compute the weakly connected components, ignoring edge direction.

    Each node takes the label with the lowest hash in its neighbourhood, and nodes that share a label are
    contracted into one. Once no edges remain, the labels are mapped back to the original nodes.
    """

    def build_undirected_graph(pairs: DataFrame) -> Graph:
        symmetric_edges = pairs.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        return Graph.of(
            symmetric_edges.filter("src != dst").distinct().withColumn("hops", lit(1))
        )

    graph, phases = build_undirected_graph(edges), []
    while graph.link_count or not phases:
        propagated = graph.propagate(
            _initialize_labels(graph),
            _min_by_hash(len(phases)),
            radius=CONTRACTION_RADIUS,
        )
        labels = propagated.select("node", col("value").alias("label"))
        graph = build_undirected_graph(
            _label_edges(graph, labels).selectExpr(
                "src_label AS src", "dst_label AS dst"
            )
        )
        phases.append((labels, graph))

    final_labels, _ = phases.pop()
    for labels, contracted_graph in reversed(phases):
        joined = contracted_graph.join_nodes(
            labels, final_labels.toDF("label", "final"), "label", "left"
        )
        final_labels = joined.select("node", coalesce("final", "label"))
    return final_labels.toDF("node", "component")


def _strong_components_of_small_parts(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components of each ``part`` in memory, labelled by their first node."""

    def label_components(batch: pa.Table) -> pa.Table:
        graph = JobDependencyGraph.of(batch, "part")
        nodes = graph.jobs["job_id"]
        _, first_indices, component_indices = np.unique(
            graph.component, return_index=True, return_inverse=True
        )
        return pa.table(
            {"node": nodes, "component": nodes.take(first_indices[component_indices])}
        )

    # Model each node as a job that writes its own asset, which its successors read.
    writer_sql = "struct(src AS job_id, false AS reads, true AS writes)"
    reader_sql = "struct(dst AS job_id, true AS reads, false AS writes)"
    asset_usage = edges.selectExpr(
        "part", "src AS asset", f"inline(array({writer_sql}, {reader_sql}))"
    )
    return map_small_groups(
        asset_usage, "part", label_components, "node bigint, component bigint"
    )


def _strong_components_by_partitioning(edges: DataFrame) -> DataFrame:
    """Partition the graph without cutting any cycle until each subgraph can be solved in a single task.

    The initial subgraphs are the weakly connected components. In a large subgraph, each node is labelled with
    its lowest-hash ancestor and descendant. If these are the same node, that node is the component id. All
    nodes in a component share both values, so edges between nodes with different labels are dropped. The
    remaining edges form the subgraphs for the next iteration.
    """
    label_fields = [
        F.max(when(col("direction") == direction, col("value"))).alias(name)
        for name, direction in (("ancestor", FORWARD), ("descendant", BACKWARD))
    ]
    is_resolved = expr("label.ancestor = label.descendant")
    pending_edges = checkpoint_rows(
        LookupTable.of(weak_components(edges).toDF("src", "part")).join(edges, ["src"])
    )
    results = []
    while True:
        large_parts = LookupTable.of(
            pending_edges.groupBy("part")
            .count()
            .filter(col("count") > SMALL_PART_EDGES)
        )
        results.append(
            _strong_components_of_small_parts(
                large_parts.join(pending_edges, ["part"], "left_anti")
            )
        )
        if not large_parts.row_count:
            return reduce(DataFrame.unionByName, results)

        graph = Graph.of(
            large_parts.join(pending_edges, ["part"], "left_semi").selectExpr(
                "src", "dst", "1 AS hops"
            ),
            BOTH_WAYS,
        )
        propagated = graph.propagate(
            _initialize_labels(graph), _min_by_hash(len(results))
        )
        labels = checkpoint_rows(
            propagated.groupBy("node").agg(struct(*label_fields).alias("label"))
        )
        results.append(
            labels.filter(is_resolved).selectExpr("node", "label.ancestor AS component")
        )
        same_label_edges = _label_edges(graph, labels.filter(~is_resolved)).filter(
            "src_label = dst_label"
        )
        pending_edges = checkpoint_rows(
            same_label_edges.selectExpr("xxhash64(src_label) AS part", "src", "dst")
        )


def _find_chains(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``chain`` for paths of two or more nodes that each have one predecessor and one successor."""
    outgoing = edges.selectExpr("src AS node", "dst AS after")
    neighbours = outgoing.unionByName(
        edges.selectExpr("dst AS node", "src AS before"), allowMissingColumns=True
    )
    unique_neighbours = [
        when(F.min(side) == F.max(side), F.min(side)).alias(side)
        for side in ("before", "after")
    ]
    chain_nodes = neighbours.groupBy("node").agg(*unique_neighbours).dropna()
    incident_edges = chain_nodes.selectExpr(
        "stack(2, before, node, node, after) AS (src, dst)"
    )
    return weak_components(
        incident_edges.groupBy("src", "dst").count().filter("count = 2")
    ).toDF("node", "chain")


def _strong_components_by_chain_contraction(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components after contracting each chain into a single node.

    Traversing a chain would otherwise cost one shuffle per node. A chain is on a cycle if its contracted node
    shares a component with another node, or if it has no outgoing edge, in which case it is itself a cycle.
    """
    chains = LookupTable.of(_find_chains(edges))
    for endpoint in ("src", "dst"):
        joined = chains.join(edges.withColumn("node", col(endpoint)), ["node"], "left")
        edges = joined.withColumn(endpoint, coalesce("chain", endpoint)).select(
            "src", "dst"
        )
    edges = checkpoint_rows(edges.filter("src != dst"))

    components = checkpoint_rows(_strong_components_by_partitioning(edges))
    nontrivial = LookupTable.of(
        components.filter("node != component").select("component").distinct()
    )
    cycles = chains.rows.filter("node = chain").join(
        edges.selectExpr("src AS node").distinct(), "node", "left_anti"
    )
    cyclic = LookupTable.of(
        nontrivial.join(components, ["component"], "left_semi")
        .union(cycles)
        .toDF("chain", "component")
    )
    chain_members = cyclic.join(chains.rows.filter("node != chain"), ["chain"])
    return chain_members.select("node", "component").union(cyclic.rows)


def strong_components(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components. Nodes that are not on a cycle are singletons or omitted.

    Edges from sources and to sinks are pruned first, which removes the hubs that connect most of a graph.
    """
    edges = checkpoint_rows(edges.select("src", "dst").filter("src != dst"))
    dst_nodes = edges.selectExpr("dst AS src").distinct()
    src_nodes = edges.selectExpr("src AS dst").distinct()
    pruned = LookupTable.of(src_nodes).join(
        LookupTable.of(dst_nodes).join(edges, ["src"], "left_semi"),
        ["dst"],
        "left_semi",
    )
    pruned, metrics = checkpoint_with_metrics(pruned, count=count("*"))
    if metrics["count"] <= SMALL_PART_EDGES:
        return _strong_components_of_small_parts(pruned.withColumn("part", lit(0)))
    return _strong_components_by_chain_contraction(pruned)
