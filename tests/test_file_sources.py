import pytest

from tests.support import collect_sorted_rows
from tripmill.lineage.catalog import check_job_manifests
from tripmill.sources.manifest_files import read_dag_manifests, read_job_manifests
from tripmill.sources.tables import DAG_EXTRAS_SCHEMA, TABLE_SCHEMAS
from tripmill.sources.text_files import read_lines


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    files = {
        "large.tsv": [f"line {i}" * (i % 3) for i in range(2_000)],
        "small.tsv": ["head", "only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    result = read_lines(spark, str(tmp_path))

    assert result.dtypes == list(TABLE_SCHEMAS["trip_lines"].items())
    assert sorted(
        (path.rpartition("/")[2], line_no, text)
        for path, line_no, text in collect_sorted_rows(result)
    ) == [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def test_invalid_types_are_reported_as_manifest_errors(spark, tmp_path):
    pytest.importorskip("yaml")
    # The invalid manifests are synthetic test data.
    expected_statuses = {
        "job_id: a\napplication: a.py\ninputs: [x]": "ok",
        "job_id: b\napplication: a.py\ninputs: x": "bad_asset",
        "job_id: c\napplication: a.py\narguments: [--days, 7]": "bad_argument",
        "job_id: 17\napplication: a.py": "missing_id",
        "- just\n- a list": "missing_id",
        "job_id: [unclosed": "missing_id",
    }
    for i, text in enumerate(expected_statuses):
        (tmp_path / f"{i}.yaml").write_text(text)
    (tmp_path / "notes.txt").write_text("not a manifest")
    jobs = read_job_manifests(spark, str(tmp_path))

    assert jobs.dtypes == list(TABLE_SCHEMAS["job_manifests"].items())
    assert [
        status
        for _, status in collect_sorted_rows(
            check_job_manifests(jobs), "job_file", "status"
        )
    ] == [*expected_statuses.values()]


def test_read_dag_manifests_preserves_launch_settings(spark, tmp_path):
    pytest.importorskip("yaml")
    text = "dag_id: ночь\ncatchup: false\njobs: [a, b]\n"
    text += "spark:\n  jars_env: JARS\n  env_vars: {HOST: here, PORT: 80}"
    (tmp_path / "night.yaml").write_text(text, encoding="utf-8")
    dags = read_dag_manifests(spark, str(tmp_path))

    assert dags.dtypes == list(
        (TABLE_SCHEMAS["dag_manifests"] | DAG_EXTRAS_SCHEMA).items()
    )
    assert collect_sorted_rows(
        dags,
        "dag_id",
        "catchup",
        "jobs",
        "tags",
        "spark.jars_env",
        "spark.env_vars.var_text",
    ) == [("ночь", False, ["a", "b"], None, "JARS", ["here", None])]
