"""Test the run history audits against hand-computed results."""

from tests.support import assert_rows, at, dag, day, make_df, job
from tripmill.audits.runs import uncovered_days
from tripmill.lineage.run_history import stale_jobs


def test_stale_jobs_considers_only_writes_by_other_jobs(spark):
    jobs = [
        job("load", [], ["shared"]),
        job("tidy", ["shared"], ["shared"]),
        job("slow", ["shared"], ["shared"]),
        job("after", ["shared"]),
        job("alone", ["own"], ["own"]),
        job("blind", [], ["shared"]),
    ]
    hours_by_job = {
        "blind": (0, 1),
        "tidy": (1, 2),
        "slow": (3, 7),
        "load": (4, 5),
        "after": (8, 9),
        "alone": (1, 2),
    }
    attempts = [
        {
            "job_id": job_id,
            "outcome": "success",
            "started_at": at(f"2015-09-01 0{start}"),
            "ended_at": at(f"2015-09-01 0{end}"),
        }
        for job_id, (start, end) in hours_by_job.items()
    ]
    attempts.append(
        {"job_id": "load", "outcome": "failed", "ended_at": at("2015-09-03")}
    )

    assert_rows(
        stale_jobs(
            make_df(spark, "job_manifests", jobs), make_df(spark, "task_runs", attempts)
        ),
        [
            ("tidy", at("2015-09-01 01"), 1, at("2015-09-01 07")),
            ("slow", at("2015-09-01 03"), 1, at("2015-09-01 05")),
        ],
    )


def test_uncovered_days_reports_only_daily_schedules_without_catchup(spark):
    manifests = [
        dag("stopped", []),
        dag("mended", [], catchup=False),
        dag("hanging", [], schedule="@daily"),
        dag("late start", [], start_date="2015-09-04T01:00:00+03:00"),
        dag("never run", []),
        dag("catching up", [], catchup=True),
        dag("unscheduled", [], schedule=None),
        dag("weekly", [], schedule="0 3 * * 1"),
    ]

    def make_run(dag_file, run_day, **overrides):
        return {
            "dag_file": dag_file,
            "run_after": at(f"2015-09-{run_day} 03:00"),
            "ended_at": at("2015-10-01"),
        } | overrides

    dags_with_gaps = [
        "stopped",
        "mended",
        "late start",
        "catching up",
        "unscheduled",
        "weekly",
        "removed",
    ]
    runs = [
        make_run(name, run_day) for name in dags_with_gaps for run_day in ("02", "06")
    ] + [
        make_run("mended", "10", first_date="2015-09-02", last_date="9999-12-31"),
        make_run("stopped", "11", first_date="2015-09-02", last_date="2015-09-10"),
        make_run("hanging", "08", ended_at=None),
        make_run("hanging", "10"),
    ]
    result = uncovered_days(
        make_df(spark, "dag_manifests", manifests),
        make_df(spark, "dag_runs", runs),
        day("2015-09-10"),
    )

    assert_rows(
        result,
        [
            ("stopped", day("2015-09-02"), day("2015-09-04"), 3),
            ("stopped", day("2015-09-06"), day("2015-09-09"), 4),
            ("late start", day("2015-09-03"), day("2015-09-04"), 2),
            ("late start", day("2015-09-06"), day("2015-09-09"), 4),
            ("hanging", day("2015-09-07"), day("2015-09-08"), 2),
        ],
    )
