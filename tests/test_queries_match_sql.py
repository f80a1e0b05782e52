"""Check every exact-result query against its reference SQL on sample, edge-case and empty tables."""

import importlib
import re

import pytest

from tests.support import CLUSTER_LIKE_CONFIG, assert_matches_sql, get_physical_plan
from tripmill.lineage import dags
from tripmill.operators import joins, ordered

PACKAGES = ["plans", "reports", "audits", "lineage", "streaming", "models"]
UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython"

# These queries switch strategy when a lookup table or group is large. test_lineage.py covers the graph traversals.
SIZE_DEPENDENT = {
    *(
        "replay_runs",
        "merge_trip_changes",
        "mart_corrections",
        "stream_trip_ingest",
        "stream_mart_corrections",
    ),
    *("daily_percentiles", "outlier_trips", "run_control_totals"),
    *(
        "load_job_catalog",
        "compile_dags",
        "unknown_jobs",
        "premature_starts",
        "stale_jobs",
    ),
    *("lineage_edges", "cross_dag_dependencies", "resume_failed_runs"),
    *("trip_history", "job_reliability", "run_launches", "read_provenance"),
}


def discover_queries_with_sql():
    for package in PACKAGES:
        queries = importlib.import_module(f"tripmill.{package}.queries")
        statements = vars(importlib.import_module(f"tripmill.{package}.sql"))
        for name, query in vars(queries).items():
            if (
                getattr(query, "__module__", None) == queries.__name__
                and name.upper() in statements
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), list(discover_queries_with_sql())
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    result = query(spark, sample_dir)

    assert_matches_sql(result, sql, sample_dir)
    assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(result))


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, hostile_dir, query, sql):
    assert_matches_sql(query(spark, hostile_dir), sql, hostile_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in discover_queries_with_sql() if case.id in SIZE_DEPENDENT],
)
def test_matches_sql_with_large_table_strategies(
    spark, hostile_dir, configure, monkeypatch, query, sql
):
    configure(CLUSTER_LIKE_CONFIG)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "CELL_PAIRS", 1)
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", 10)
    monkeypatch.setattr(dags, "SMALL_DAG_ROWS", 10)

    assert_matches_sql(query(spark, hostile_dir), sql, hostile_dir)
