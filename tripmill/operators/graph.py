"""Unbounded-depth traversals of a directed graph stored as an edge table.

Each superstep joins the active nodes to their edges and aggregates the messages by destination, so messages
to a node with high in-degree are combined before the shuffle. A node with high out-degree (a hub) is salted
across several ``lane`` values, each with a bounded share of its edges. Several supersteps run as one Spark
query, followed by a reliable checkpoint that truncates the lineage and protects against executor loss.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tripmill.operators.joins import salted_join
from tripmill.operators.materialize import (
    materialize_with_count,
    checkpoint_with_metrics,
)

FORWARD, BACKWARD = 0, 1
BOTH_WAYS = (FORWARD, BACKWARD)

STEPS_PER_CHECKPOINT = 8
BROADCAST_LIMIT_LINKS = 500_000
LINKS_PER_LANE = 100_000

MergeFunction = Callable[[Column], Column]


def _row(**fields: Column | str) -> Column:
    columns = {
        name: col(field) if isinstance(field, str) else field
        for name, field in fields.items()
    }
    return struct(*[column.alias(name) for name, column in columns.items()])


def _split_hubs(edges: DataFrame) -> DataFrame:
    """Salt each hub's outgoing edges across extra lanes, connected to the hub by zero-hop edges."""
    hubs = (
        edges.groupBy("src", "src_lane")
        .agg(ceil(count("*") / LINKS_PER_LANE).cast("int").alias("lanes"))
        .filter(col("lanes") > 1)
    )
    hubs, metrics = checkpoint_with_metrics(hubs, count=count("*"))
    if not metrics["count"]:
        return edges

    def get_salted_lane(salt: Column) -> Column:
        return col("src_lane") + len(BOTH_WAYS) * (salt + 1)

    src_lane = coalesce(get_salted_lane(pmod(F.hash("dst"), "lanes")), "src_lane")
    lookup = broadcast(hubs) if metrics["count"] <= BROADCAST_LIMIT_LINKS else hubs
    salted_edges = (
        edges.join(lookup, ["src", "src_lane"], "left")
        .withColumn("src_lane", src_lane)
        .drop("lanes")
    )
    fan_out_edges = hubs.withColumn(
        "number", explode(sequence(lit(0), col("lanes") - 1))
    ).select(
        "src",
        "src_lane",
        col("src").alias("dst"),
        get_salted_lane(col("number")).alias("dst_lane"),
    )
    return salted_edges.unionByName(fan_out_edges.withColumn("hops", lit(0)))


@dataclass(frozen=True)
class Graph:
    """An edge table prepared for traversal. A node's unsalted ``lane`` equals the traversal direction."""

    links: DataFrame
    link_count: int
    directions: Sequence[int]

    @classmethod
    def of(cls, edges: DataFrame, directions: Sequence[int] = (FORWARD,)) -> Self:
        """Build a graph from ``edges`` (``src``, ``dst``, ``hops``). All ``directions`` are traversed at once."""
        endpoints = {FORWARD: ("src", "dst"), BACKWARD: ("dst", "src")}
        edge_structs = [
            _row(
                src=endpoints[d][0],
                src_lane=lit(d),
                dst=endpoints[d][1],
                dst_lane=lit(d),
                hops="hops",
            )
            for d in directions
        ]
        graph = cls._measured(edges.select(inline(array(*edge_structs))), directions)
        if graph._is_small or (salted_edges := _split_hubs(graph.links)) is graph.links:
            return graph
        return cls._measured(salted_edges, directions)

    def propagate(
        self,
        seeds: DataFrame,
        merge: MergeFunction,
        message: Column | None = None,
        tags: Sequence[str] = (),
        radius: int | None = None,
    ) -> DataFrame:
        """Propagate values from ``seeds`` (``node``, tags, ``value``) along the edges until convergence.

        Each node sends ``message``, an expression over its ``value`` and the edge's ``hops`` that
        defaults to the value. It aggregates the messages it receives with ``merge``, separately for each
        combination of ``tags``. ``merge`` must be order-independent and idempotent, like ``min`` or
        ``bit_or``. If ``radius`` is set, propagation stops after that many supersteps.

        Returns ``node``, ``direction``, the tags and ``value`` for every node reached.
        """
        tag_fields = {tag: tag for tag in tags}
        state_row = _row(
            node="node", lane="lane", **tag_fields, value="value", known="value"
        )
        message_row = _row(
            node="dst",
            lane="dst_lane",
            **tag_fields,
            value="value" if message is None else message,
            known=lit(None),
        )
        new_value = merge(col("value"))
        previous_value = merge(col("known"))
        aggregates = [
            new_value.alias("value"),
            (~new_value.eqNullSafe(previous_value)).alias("active"),
        ]

        def run_superstep(
            active: DataFrame, inactive: DataFrame | None = None
        ) -> DataFrame:
            messages = self._deliver(active, state_row, message_row)
            if inactive is not None:
                messages = messages.unionByName(
                    inactive.select(inline(array(state_row)))
                )
            return messages.groupBy("node", "lane", *tags).agg(*aggregates)

        active, inactive = self._placed(seeds), None
        while True:
            # Inactive rows are merged only in the last superstep, which determines which values actually changed.
            for _ in range((radius or STEPS_PER_CHECKPOINT) - 1):
                active = run_superstep(active)
            state, metrics = checkpoint_with_metrics(
                run_superstep(active, inactive), active=count_if("active")
            )
            if radius or not metrics["active"]:
                return self._own_lanes(state).drop("active")
            active, inactive = state.filter("active"), state.filter(~col("active"))

    def longest_paths(self, nodes: DataFrame) -> DataFrame:
        """Compute the longest weighted path to each of ``nodes`` (``node``, ``weight``), excluding its own weight.

        Nodes that appear only in the edges have zero weight. After superstep *k*, a node is active if a walk
        of *k* edges ends at it. Its length is final once it is inactive. If a superstep deactivates no nodes,
        the remaining ones are on or downstream of a cycle.

        Returns ``node``, ``direction`` and ``length``, which is null for nodes on or downstream of a cycle.
        """
        zero = lit(0).cast("long")
        true = lit(True)
        false = lit(False)
        state_row = _row(
            node="node",
            lane="lane",
            weight="weight",
            length="length",
            active=false,
            was_active="active",
        )
        next_length = col("length") + col("weight")
        message_row = _row(
            node="dst",
            lane="dst_lane",
            weight=zero,
            length=next_length,
            active=true,
            was_active=false,
        )
        aggregates = [
            F.max(name).alias(name)
            for name in ("weight", "length", "active", "was_active")
        ]

        dst_nodes = self.links.select(
            col("dst").alias("node"), col("dst_lane").alias("lane")
        )
        state = (
            self._placed(nodes)
            .unionByName(dst_nodes.withColumns({"weight": zero, "active": true}))
            .groupBy("node", "lane")
            .agg(
                F.max("weight").alias("weight"),
                zero.alias("length"),
                true.alias("active"),
            )
        )
        graph, finalized = self, []
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                state = (
                    graph._deliver(state, state_row, message_row)
                    .groupBy("node", "lane")
                    .agg(*aggregates)
                )
            state, metrics = checkpoint_with_metrics(
                state, active=count_if("active"), before=count_if("was_active")
            )
            if metrics["active"] in (0, metrics["before"]):
                break
            finalized.append(state.filter(~col("active")))
            state = state.filter("active")
            if not graph._is_small:
                graph = self._measured(
                    graph.links.join(state, self._leaves_node(), "left_semi"),
                    self.directions,
                )
        result = self._own_lanes(reduce(DataFrame.unionByName, finalized, state))
        return result.select(
            "node", "direction", when(~col("active"), col("length")).alias("length")
        )

    def join_nodes(
        self, facts: DataFrame, node_lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts``, which may be skewed by node, to a lookup table with at most one narrow row per node.

        The edge count bounds the lookup's size, so it is broadcast if the edges are. Otherwise the join is salted.
        """
        if self._is_small:
            return facts.join(broadcast(node_lookup), key, how)
        return salted_join(facts, node_lookup, [key], how)

    @classmethod
    def _measured(cls, edges: DataFrame, directions: Sequence[int]) -> Self:
        return cls(*materialize_with_count(edges, "links"), directions)

    @property
    def _is_small(self) -> bool:
        return self.link_count <= BROADCAST_LIMIT_LINKS

    @staticmethod
    def _leaves_node() -> Column:
        return expr("node = src AND lane = src_lane AND active")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("lane", explode(lit(list(self.directions)))).withColumn(
            "active", lit(True)
        )

    def _own_lanes(self, state: DataFrame) -> DataFrame:
        return state.filter(col("lane").isin(*self.directions)).withColumnRenamed(
            "lane", "direction"
        )

    def _deliver(
        self, state: DataFrame, state_row: Column, message_row: Column
    ) -> DataFrame:
        """Emit ``state_row`` for every node, plus one ``message_row`` per outgoing edge of each active node."""
        edges = broadcast(self.links) if self._is_small else self.links
        joined = state.join(edges, self._leaves_node(), "left")
        return joined.select(inline(array(state_row, message_row))).filter(
            "node IS NOT NULL"
        )
