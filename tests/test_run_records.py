"""Test launches, provenance, reliability and run overlaps against hand-computed or brute-force results."""

import random
from datetime import timedelta

from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    at,
    dag,
    make_df,
    job,
    collect_sorted_rows,
)
from tripmill.audits.reliability import job_reliability
from tripmill.audits.runs import overlapping_runs
from tripmill.lineage.launches import prepare_launches
from tripmill.lineage.provenance import read_provenance

# Just before daylight saving time starts in the session time zone.
BASE_TIME = at("2015-10-04 01:59:50")


def make_attempt(
    attempt_id, job_id, outcome, start_offset, end_offset, run_id=1, try_number=1
):
    timestamps = [
        None if seconds is None else BASE_TIME + timedelta(seconds=seconds)
        for seconds in (start_offset, end_offset)
    ]
    return attempt_id, run_id, job_id, try_number, outcome, *timestamps


def run(run_id, dag_file="d", **columns):
    return {
        "run_id": run_id,
        "dag_file": dag_file,
        "run_after": at("2015-09-02 03:00"),
    } | columns


def test_prepare_launches_applies_period_and_defaults_and_preserves_env_placeholders(
    spark, tmp_path
):
    # Dummy placeholder that the launcher would substitute.
    env_vars = [{"var_name": "STORE_PASSWORD", "var_text": "{store.password}"}]
    jobs = [
        job(
            "a",
            application="x/../a.py",
            arguments=["--days", "{first}..{last}", None, "{first}"],
        ),
        job("a", application="/later.py", job_file="jobs/z.yaml"),
        job("b", application="../repo/b.py"),
        job("c", application=" "),
    ]
    dags = [
        dag(
            "d",
            ["a", "a", "b", "c", "unknown", None],
            spark={"driver_memory": "4g", "env_vars": env_vars},
        )
    ]
    runs = [
        run(1),
        run(2, first_date="2015-08-01", last_date="2015-08-03"),
        run(3, first_date="2015-02-30"),
    ]
    tables = {"dag_manifests": dags, "job_manifests": jobs, "dag_runs": runs}
    launches = prepare_launches(
        *[make_df(spark, *table) for table in tables.items()], str(tmp_path)
    )

    assert collect_sorted_rows(launches.ready, "run_id", "arguments") == [
        (1, ["--days", "2015-09-01..2015-09-01", "2015-09-01"]),
        (2, ["--days", "2015-08-01..2015-08-03", "2015-08-01"]),
    ]
    settings = collect_sorted_rows(
        launches.ready, "conn_id", "driver_memory", "executor_memory", "env_vars"
    )
    assert settings == [("spark_default", "4g", "1g", env_vars)] * 2
    assert (
        collect_sorted_rows(launches.refused, "job_id", "argument_line")
        == [("b", "")] * 2 + [("c", "")] * 2
    )
    assert collect_sorted_rows(launches.refused_runs, "run_id", "status") == [
        (3, "bad_date")
    ]


def test_provenance_uses_other_jobs_writes_as_of_read_time(spark):
    jobs = [
        job("load", outputs=["t"]),
        job("fix", ["t"], ["t"]),
        job("report", ["t", "t", None, "outside"]),
    ]
    attempts = [
        make_attempt(1, "load", "success", 0, 10),
        make_attempt(2, "load", "failed", 5, 10),
        make_attempt(3, "fix", "failed", 11, 12),
        make_attempt(4, "load", "failed", 11, 13),
        make_attempt(5, "fix", "success", 14, 20),
        make_attempt(6, "fix", "running", 21.9, 40),
        make_attempt(7, "report", None, 30, None),
    ]

    assert_rows(
        read_provenance(
            make_df(spark, "job_manifests", jobs), make_df(spark, "task_runs", attempts)
        ),
        [(3, "t", 1, 1, 0, 1), (5, "t", 1, 4, 1, 0), (6, "t", 1, 11, 1, 0)]
        + [(7, "t", 5, 10, 0, 1), (7, "outside", None, None, 0, 0)],
    )


def test_provenance_matches_brute_force_with_ties_and_in_place_writes(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    rng, attempts, expected = random.Random(2), [], []
    jobs = [
        job("a", ["t"], ["t"]),
        job("b", ["t"], ["t"]),
        job("w", outputs=["t"]),
        job("r", ["t"]),
    ]
    for attempt_id in range(600):
        start, outcome = rng.randrange(200), rng.choice(
            ["success", "failed", "failed", "running", None]
        )
        attempts.append(
            (
                attempt_id,
                rng.choice("aaaaaaaabwr"),
                outcome,
                start,
                start + rng.randint(-1, 6),
            )
        )
    for attempt_id, reader, _, read_at, _ in attempts:
        other_writers = {"a", "b", "w"} - {reader}
        writes = [
            (end, write_id, status)
            for write_id, writer, status, start, end in attempts
            if writer in other_writers and start <= min(end, read_at)
        ]
        source_end, source_id = max(
            (
                (end, write_id)
                for end, write_id, status in writes
                if status == "success" and end <= read_at
            ),
            default=(-1, None),
        )
        failed_writes = sum(
            status == "failed" and source_end < end <= read_at
            for end, _, status in writes
        )
        age = None if source_id is None else read_at - source_end
        active_writes = sum(end > read_at for end, _, _ in writes)
        expected += (
            [(attempt_id, "t", source_id, age, failed_writes, active_writes)]
            if reader != "w"
            else []
        )
    task_runs = make_df(spark, "task_runs", [make_attempt(*row) for row in attempts])

    assert_rows(
        read_provenance(make_df(spark, "job_manifests", jobs), task_runs), expected
    )


def test_failure_streak_resets_on_successful_retry_and_ignores_runs_without_job(spark):
    attempts = [
        make_attempt(1, "a", "failed", 0, 20.9, run_id=1),
        make_attempt(2, "a", "failed", 0, 1.9, run_id=3),
        make_attempt(4, "a", "failed", 5, 0, run_id=4),
        make_attempt(3, "a", "success", 0, 9, run_id=4, try_number=2),
        make_attempt(5, "a", "failed", 0, None, run_id=5),
        make_attempt(6, "a", None, 0, 9, run_id=6),
        make_attempt(7, "a", "failed", 0, 9, run_id=99),
    ]
    result = job_reliability(
        make_df(spark, "dag_runs", map(run, range(1, 7))),
        make_df(spark, "task_runs", attempts),
    )

    assert_rows(result, [("d", "a", 5, 6, 3, 1, 21, 2)])


def test_failure_streak_spans_range_slices(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    attempts = [
        make_attempt(i, "a", "success" if i in (100, 900) else "failed", 0, 1, run_id=i)
        for i in range(1_000)
    ]
    result = job_reliability(
        make_df(spark, "dag_runs", map(run, range(1_000))),
        make_df(spark, "task_runs", attempts),
    )

    assert_rows(result, [("d", "a", 1_000, 1_000, 998, 0, 998, 799)])


def test_overlapping_runs_preserves_timestamps_in_dst_gap(spark):
    intervals = {1: ("02:10", "02:20"), 2: ("02:15", "02:25"), 3: ("03:10", "03:20")}
    runs = [
        run(
            run_id,
            run_after=at(f"2015-10-04 {start}"),
            ended_at=at(f"2015-10-04 {end}"),
        )
        for run_id, (start, end) in intervals.items()
    ]

    assert collect_sorted_rows(
        overlapping_runs(make_df(spark, "dag_runs", runs)), "run_id", "other_run_id"
    ) == [(1, 2)]
