"""Lineage tests on adversarial graphs: deep chains, hubs, high-degree assets and nested cycles."""

import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.hostile_tables import write_adversarial_tables
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    arrow_table,
    assert_matches_sql,
    at,
    dag,
    get_final_plan,
    make_df,
    job,
    collect_sorted_rows,
)
from tripmill.lineage import dags, queries, sql
from tripmill.lineage.assets import cross_dag_dependencies, lineage_edges, member_assets
from tripmill.lineage.catalog import publish_catalog
from tripmill.lineage.impact import lineage_components, lineage_cycles
from tripmill.lineage.job_graph import JobGraph
from tripmill.lineage.ordering import blocked_jobs, job_reach, lineage_levels
from tripmill.lineage.run_history import jobs_to_resume, premature_starts
from tripmill.lineage.task_graphs import compile_dags
from tripmill.operators import components, graph, joins
from tripmill.operators.materialize import checkpoint_rows
from tripmill.sources.tables import TABLE_SCHEMAS, cast_to_schema

TRAVERSALS = [
    "lineage_levels",
    "blocked_jobs",
    "job_reach",
    "critical_path",
    "downstream_impact",
    "upstream_sources",
    "lineage_cycles",
    "lineage_components",
    "resume_failed_runs",
]

# Lower the thresholds so that AQE treats a few thousand rows with the same key as a skewed partition.
LOW_SKEW_THRESHOLD_CONFIG = CLUSTER_LIKE_CONFIG | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_single_dag_manifests(spark, jobs):
    return make_df(
        spark, "dag_manifests", [dag("d", [j["job_id"] for j in jobs])]
    ), make_df(spark, "job_manifests", jobs)


def random_isolated_subgraph(rng, prefix):
    """Generate jobs that randomly read and write subgraph-local assets, to cover small graph topologies."""

    def sample_assets(probability):
        return [f"{prefix}/{letter}" for letter in "abcd" if rng.random() < probability]

    read_prob = rng.uniform(0, 0.4)
    write_prob = rng.uniform(0.1, 0.7)
    trip_inputs = [
        [queries.TRIPS_ASSET] * (rng.random() < 0.2) for _ in range(rng.randint(1, 8))
    ]
    return [
        job(
            f"{prefix}-{n}",
            sample_assets(read_prob) + extra_inputs,
            sample_assets(write_prob),
        )
        for n, extra_inputs in enumerate(trip_inputs)
    ]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write the adversarial tables with a denser catalog: a hub, a subgraph with many cycles, and random small DAGs."""
    tables_dir = write_adversarial_tables(tmp_path_factory.mktemp("tangled"))
    rng = random.Random(5)
    jobs = [job("j0", [queries.TRIPS_ASSET], ["t0"])]
    for i in range(1, 150):
        neighbors = [i + rng.randint(-9, 3 if i > 70 else 0) for _ in range(2)]
        shared_outputs = ["crowded"] * (30 <= i < 45)
        inputs = (
            [f"t{neighbor}" for neighbor in neighbors]
            + ["t0"] * (i % 3 == 0)
            + ["crowded"] * (44 <= i < 60)
        )
        jobs.append(job(f"j{i}", inputs, [f"t{i}", *shared_outputs]))

    manifests = pq.read_table(f"{tables_dir}/dag_manifests.parquet").to_pylist()
    for i in range(300):
        subgraph = random_isolated_subgraph(rng, f"island{i}")
        jobs += subgraph
        manifests.append(dag(f"island{i}", [j["job_id"] for j in subgraph]))
    for table, rows in {"job_manifests": jobs, "dag_manifests": manifests}.items():
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[table]), f"{tables_dir}/{table}.parquet"
        )
    return tables_dir


@pytest.mark.parametrize(
    "name", ["blocked_jobs", "job_reach", "lineage_cycles", "resume_failed_runs"]
)
def test_task_local_traversals_match_sql_on_dense_cycles(spark, tangled_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tangled_dir),
        getattr(sql, name.upper()),
        tangled_dir,
    )


@pytest.mark.parametrize("name", TRAVERSALS)
def test_traversals_match_sql_with_salted_hubs_and_broadcast_disabled(
    spark, tangled_dir, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graph, "BROADCAST_LIMIT_LINKS", 0)
    monkeypatch.setattr(graph, "LINKS_PER_LANE", 5)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(dags, "SMALL_DAG_ROWS", 10)
    monkeypatch.setattr(components, "SMALL_PART_EDGES", 5)

    assert_matches_sql(
        getattr(queries, name)(spark, tangled_dir),
        getattr(sql, name.upper()),
        tangled_dir,
    )


def test_hub_edges_are_split_across_salt_buckets(spark, configure, monkeypatch):
    configure(CLUSTER_LIKE_CONFIG)
    monkeypatch.setattr(graph, "BROADCAST_LIMIT_LINKS", 100)
    monkeypatch.setattr(graph, "LINKS_PER_LANE", 100)
    star_graph = graph.Graph.of(
        spark.range(1, 3_000).selectExpr("0L AS src", "id AS dst", "1 AS hops")
    )

    assert max(
        collect_sorted_rows(
            star_graph.links.groupBy("src", "src_lane").count(), "count"
        )
    ) < (150,)


def test_size_estimates_do_not_compound_across_phases(spark):
    result = components.weak_components(
        spark.range(1_500).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert (
        result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        < 1_000
    )


@pytest.mark.parametrize(
    ("depth", "small_dag_rows"),
    [(100, 0), (5_000, dags.SMALL_DAG_ROWS)],
    ids=["large", "small"],
)
def test_lineage_levels_has_no_depth_limit(spark, monkeypatch, depth, small_dag_rows):
    monkeypatch.setattr(dags, "SMALL_DAG_ROWS", small_dag_rows)
    chain = [job(f"j{i}", [f"t{i}"], [f"t{i + 1}"]) for i in range(depth)]
    levels = collect_sorted_rows(
        lineage_levels(*make_single_dag_manifests(spark, chain)), "job_id", "level"
    )

    assert dict(levels) == {f"j{i}": i for i in range(depth)}


@pytest.mark.parametrize("closed", [False, True], ids=["chain", "ring"])
def test_largest_task_local_chains_and_cycles_finish_within_time_limit(spark, closed):
    def make_job_chain(length):
        return [
            job(str(n), [f"a{n}"], [f"a{(n + 1) % length if closed else n + 1}"])
            for n in range(length)
        ]

    start_time, length = time.perf_counter(), dags.SMALL_DAG_ROWS // 2
    reachability = collect_sorted_rows(
        job_reach(*make_single_dag_manifests(spark, make_job_chain(length))),
        "job_id",
        "upstream_jobs",
        "downstream_jobs",
    )
    assert set(reachability) == {
        (str(n), length - 1 if closed else n, length - 1 - n * (not closed))
        for n in range(length)
    }

    length = components.SMALL_PART_EDGES - 1
    cycles = (
        lineage_cycles(make_df(spark, "job_manifests", make_job_chain(length)))
        .groupBy("cycle_id", "cycle_size")
        .count()
    )
    assert collect_sorted_rows(cycles) == [("0", length, length)] * closed
    assert time.perf_counter() - start_time < 60


def test_fan_out_joins_return_all_rows(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    jobs = [job(f"w{n}", [], ["hub"]) for n in range(250)] + [
        job(f"r{n}", ["hub"]) for n in range(250)
    ]
    single_dag, job_manifests = make_single_dag_manifests(spark, jobs)
    per_job_dags = make_df(
        spark, "dag_manifests", [dag(j["job_id"], [j["job_id"]]) for j in jobs]
    )
    runs = make_df(
        spark,
        "dag_runs",
        [{"run_id": run_id, "dag_file": "d"} for run_id in range(200)],
    )
    success_fields = {
        "outcome": "success",
        "started_at": at("2015-09-01"),
        "ended_at": at("2015-09-02"),
    }
    attempts = [
        {"attempt_id": n, "run_id": n // 250, "job_id": f"r{n % 250}"} | success_fields
        for n in range(200 * 250)
    ]

    for pairs in (
        lineage_edges(single_dag, job_manifests),
        cross_dag_dependencies(per_job_dags, job_manifests),
    ):
        assert collect_sorted_rows(pairs.groupBy("asset_count").count()) == [
            (1, 250 * 250)
        ]
    premature_attempts = premature_starts(
        single_dag, job_manifests, runs, make_df(spark, "task_runs", attempts[::250])
    )
    assert collect_sorted_rows(
        premature_attempts.groupBy("unready_count", "first_unready").count()
    ) == [(250, "w0", 200)]
    pending_jobs = jobs_to_resume(
        single_dag, job_manifests, runs, make_df(spark, "task_runs", attempts)
    )
    assert collect_sorted_rows(pending_jobs.groupBy("reason").count()) == [
        ("not_started", 200 * 250),
        ("upstream", 200 * 250),
    ]


def test_heavily_retried_job_triggers_skew_handling_in_every_join(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONFIG)
    manifests = make_single_dag_manifests(
        spark, [job("load", [], ["x"]), job("sum", ["x"])]
    )
    runs = make_df(spark, "dag_runs", [{"run_id": 1, "dag_file": "d"}])
    attempt = {
        "run_id": 1,
        "outcome": "success",
        "started_at": at("2015-09-01"),
        "ended_at": at("2015-09-02"),
    }
    attempts = spark.range(20_000).select(
        col("id").alias("attempt_id"),
        when(col("id") == 0, "load").otherwise("sum").alias("job_id"),
        *[lit(value).alias(name) for name, value in attempt.items()],
    )
    result = premature_starts(
        *manifests,
        runs,
        checkpoint_rows(cast_to_schema(attempts, TABLE_SCHEMAS["task_runs"])),
    )

    assert get_final_plan(result).count("skew=true") == 3
    assert result.count() == 19_999


def test_job_shared_by_many_dags_triggers_skew_join(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONFIG)
    manifests = checkpoint_rows(
        spark.range(20_000).selectExpr(
            "string(id) AS dag_file", "array('shared') AS jobs"
        )
    )

    assert "skew=true" in get_final_plan(
        member_assets(
            manifests, make_df(spark, "job_manifests", [job("shared", ["x"])])
        )
    )


def test_high_degree_asset_avoids_pairwise_edges(spark):
    jobs = [job(f"p{i}", [], ["table"]) for i in range(2_000)]
    jobs += [job(f"c{i}", ["table"]) for i in range(2_000)] + [
        job("both", ["table"], ["table"])
    ]
    manifests = make_single_dag_manifests(spark, jobs)

    assert JobGraph.per_dag(member_assets(*manifests)).edges.count() < 3 * len(jobs)
    assert collect_sorted_rows(lineage_levels(*manifests).groupBy("level").count()) == [
        (0, 2_000),
        (1, 1),
        (2, 2_000),
    ]
    assert lineage_cycles(manifests[1]).isEmpty()


def test_writers_of_high_degree_asset_are_connected_only_if_it_has_a_reader(spark):
    writers = [job(f"p{i}", [], ["log"]) for i in range(9)]

    def get_component_sizes(jobs):
        return set(
            collect_sorted_rows(
                lineage_components(make_df(spark, "job_manifests", jobs)), "group_size"
            )
        )

    assert get_component_sizes(writers) == {(1,)}
    assert get_component_sizes([*writers, job("reader", ["log"])]) == {(10,)}


def test_two_jobs_updating_same_high_degree_asset_form_cycle(spark):
    jobs = [job(f"p{i}", [], ["table"]) for i in range(9)]
    jobs += [
        job("a", ["table"], ["table"]),
        job("b", ["table"], ["table"]),
        job("reader", ["table"]),
    ]
    manifests = make_single_dag_manifests(spark, jobs)

    assert collect_sorted_rows(lineage_cycles(manifests[1])) == [
        ("a", "a", 2),
        ("b", "a", 2),
    ]
    assert collect_sorted_rows(blocked_jobs(*manifests)) == [
        ("d", "a", 1),
        ("d", "b", 1),
        ("d", "reader", 2),
    ]


def test_catalog_contains_only_valid_manifests(spark, tmp_path):
    jobs = [
        job("a", ["x", "x"], ["y"]),
        job("a", ["z"], job_file="later"),
        job("b", ["y"], application=" "),
    ]
    report = publish_catalog(make_df(spark, "job_manifests", jobs), str(tmp_path))

    assert collect_sorted_rows(report, "status") == [
        ("duplicate_id",),
        ("missing_application",),
        ("ok",),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/jobs"), "job_file") == [
        ("jobs/a.yaml",)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/job_assets")) == [
        ("a", "in", "x")
    ] * 2 + [("a", "out", "y")]


def test_compile_dags_skips_invalid_dags_and_applies_defaults(spark, tmp_path):
    jobs = [
        job("load", [], ["x"]),
        job("sum", ["x"], ["y"], arguments=["--full"]),
        job("undo", ["y"], ["x"]),
    ]
    manifests = [
        dag(
            "good", ["sum", "load"], spark={"jars_env": "JARS", "executor_memory": "4g"}
        ),
        dag("good", ["load"], dag_file="earlier"),
        dag("good", ["sum", "undo"], dag_file="later"),
    ]
    report = compile_dags(
        make_df(spark, "dag_manifests", manifests),
        make_df(spark, "job_manifests", jobs),
        str(tmp_path),
    )

    def read_output_rows(table, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{table}"), *columns)

    assert collect_sorted_rows(report.drop("dag_id")) == [
        ("earlier", "replaced", None, None),
        ("good", "ok", 2, 1),
        ("later", "cycle", None, None),
    ]
    assert read_output_rows("edges") == [("good", "load", "sum", 1)]
    assert read_output_rows(
        "tasks", "job_id", "application", "arguments", "inputs", "outputs"
    ) == [
        ("load", "app.py", [], [], ["x"]),
        ("sum", "app.py", ["--full"], ["x"], ["y"]),
    ]
    assert read_output_rows(
        "dags", "catchup", "tags", "conn_id", "executor_memory"
    ) == [(False, [], "spark_default", "4g")]


def test_start_dates_are_normalized_to_utc(spark, tmp_path):
    expected_starts = {
        "2015-07-01": at("2015-07-01"),
        "2015-07-01T00:00:00+03:00": at("2015-06-30 21:00"),
        "2015-07-01 10:30-0500": at("2015-07-01 15:30"),
        "2015-10-04T02:30:00.5": at("2015-10-04 02:30:00.5"),
        "2015-07-01T08:00:00Z": at("2015-07-01 08:00"),
        "2015-02-30": None,
        "today": None,
    }
    manifests = make_df(
        spark,
        "dag_manifests",
        [dag(text, ["a"], start_date=text) for text in expected_starts],
    )
    compile_dags(
        manifests, make_df(spark, "job_manifests", [job("a")]), f"{tmp_path}/out"
    )

    assert (
        dict(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/out/dags"), "start_date", "starts_at"
            )
        )
        == expected_starts
    )


def test_application_paths_outside_repository_are_flagged(spark, tmp_path):
    expected_flags = {
        "a.py": False,
        "a/../b..py": False,
        "/a.py": True,
        "../a/b.py": True,
        ".//a/../../b/c.py": True,
    }
    publish_catalog(
        make_df(
            spark,
            "job_manifests",
            [job(path, application=path) for path in expected_flags],
        ),
        f"{tmp_path}/out",
    )

    assert (
        dict(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/out/jobs"),
                "application",
                "outside_repository",
            )
        )
        == expected_flags
    )
