"""Distributed traversals for DAGs of any size, at the cost of one shuffle per level.

Each traversal takes ``member_assets`` rows and has an equivalent implementation in ``small_dags``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bool_or, col, expr, lit, when

from tripmill.lineage.job_graph import JobGraph
from tripmill.operators.graph import BACKWARD, BOTH_WAYS, FORWARD, Graph
from tripmill.operators.joins import LookupTable

# Job sets are encoded as bitsets of 64-bit words, indexed by each job's position in the DAG's job list.
_WORD_INDEX = "position DIV 64"
_BIT_MASK = "shiftleft(1L, position % 64)"


def _when_direction(direction: int, value: Column) -> Column:
    return when(col("direction") == direction, value)


def levels(usage: DataFrame) -> DataFrame:
    """Return each member's topological ``level``: the number of jobs on its longest upstream path."""
    graph = JobGraph.per_dag(usage)
    paths = Graph.of(graph.edges).longest_paths(
        graph.jobs.selectExpr("node", "1 AS weight")
    )
    return graph.jobs.join(paths, "node").selectExpr(
        "dag_file", "job_id", "int(length) AS level"
    )


def blocked(usage: DataFrame) -> DataFrame:
    """Return the members in or downstream of a cycle, with their ``blocked_producers`` count."""
    usage = LookupTable.of(levels(usage).filter("level IS NULL")).join(
        usage, ["dag_file", "job_id"], "left_semi"
    )
    writer_bitsets = (
        usage.filter("writes")
        .groupBy("dag_file", "asset", expr(f"{_WORD_INDEX} AS word"))
        .agg(expr(f"bit_or({_BIT_MASK}) AS writers"))
    )
    return (
        usage.filter("reads")
        .join(writer_bitsets, ["dag_file", "asset"])
        .groupBy("dag_file", "job_id", "word")
        .agg(
            expr(
                f"bit_or(if(word = {_WORD_INDEX}, writers & ~{_BIT_MASK}, writers)) AS producers"
            )
        )
        .groupBy("dag_file", "job_id")
        .agg(F.sum(bit_count("producers")).alias("blocked_producers"))
    )


def timings(usage: DataFrame) -> DataFrame:
    """Return each member's ``duration_seconds`` and the longest path durations ``before`` and ``after`` it."""
    graph = JobGraph.per_dag(usage)
    weights = graph.jobs.selectExpr("node", "duration_seconds AS weight")
    paths = Graph.of(graph.edges, BOTH_WAYS).longest_paths(weights)
    path_lengths = paths.groupBy("node").agg(
        F.max(_when_direction(FORWARD, col("length"))).alias("before"),
        F.max(_when_direction(BACKWARD, col("length"))).alias("after"),
    )
    return graph.jobs.join(path_lengths, "node").select(
        "dag_file", "job_id", "duration_seconds", "before", "after"
    )


def reach(usage: DataFrame) -> DataFrame:
    """Return each member's ``upstream_jobs`` and ``downstream_jobs`` counts."""
    graph = JobGraph.per_dag(usage)
    seeds = graph.jobs.selectExpr(
        "node", f"{_WORD_INDEX} AS word", f"{_BIT_MASK} AS value"
    )
    bitsets = Graph.of(graph.edges, BOTH_WAYS).propagate(seeds, bit_or, tags=["word"])
    counts = bitsets.groupBy("node").agg(
        (F.sum(_when_direction(FORWARD, bit_count("value"))) - 1).alias(
            "upstream_jobs"
        ),
        (F.sum(_when_direction(BACKWARD, bit_count("value"))) - 1).alias(
            "downstream_jobs"
        ),
    )
    return graph.jobs.join(counts, "node").select(
        "dag_file", "job_id", "upstream_jobs", "downstream_jobs"
    )


def dependents(usage: DataFrame, open_jobs: DataFrame) -> DataFrame:
    """Return, per run, the other jobs downstream of ``open_jobs`` (``run_id``, ``dag_file``, ``job_id``)."""
    graph = JobGraph.per_dag(usage)
    seeds = open_jobs.join(graph.jobs, ["dag_file", "job_id"]).selectExpr(
        "node", "run_id", "true AS value"
    )
    reachable = Graph.of(graph.edges).propagate(
        seeds, bool_or, message=lit(False), tags=["run_id"]
    )
    return (
        reachable.filter("NOT value")
        .join(graph.jobs, "node")
        .select("run_id", "job_id")
    )
