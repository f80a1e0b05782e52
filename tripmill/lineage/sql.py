"""DuckDB SQL equivalents of the lineage analyses, using their default arguments."""

from tripmill.sql import RUN_PERIODS_CTE

_WHITE_SPACE = r"[\x{9}-\x{D}\x{85}\p{Z}]*"


def _is_blank(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{_WHITE_SPACE}'), true)"


def _has_blank(list_expr: str, field_suffix: str = "") -> str:
    return f"coalesce(len(list_filter({list_expr}, lambda entry: {_is_blank('entry' + field_suffix)})) > 0, false)"


_CATALOG = """
jobs AS (SELECT DISTINCT job_id FROM job_manifests WHERE job_id IS NOT NULL),
declared AS (SELECT * FROM (SELECT job_id, unnest(outputs) AS asset FROM job_manifests) WHERE COLUMNS(*) IS NOT NULL),
writes AS (SELECT DISTINCT * FROM declared),
reads AS (
    SELECT DISTINCT * FROM (SELECT job_id, unnest(inputs) AS asset FROM job_manifests) WHERE COLUMNS(*) IS NOT NULL),
links AS (
    SELECT w.job_id AS producer, r.job_id AS consumer, count(*) AS asset_count
    FROM writes w JOIN reads r USING (asset) WHERE w.job_id <> r.job_id GROUP BY ALL)"""

_DAGS = f"""{_CATALOG},
entries AS (SELECT * FROM (SELECT dag_file, unnest(jobs) AS job_id FROM dag_manifests) WHERE job_id IS NOT NULL),
members AS (SELECT DISTINCT dag_file, job_id FROM entries SEMI JOIN jobs USING (job_id)),
edges AS (
    SELECT p.dag_file, links.* FROM links
    JOIN members p ON p.job_id = producer JOIN members c ON c.job_id = consumer AND c.dag_file = p.dag_file)"""

_PATHS = f"""{_DAGS},
paths AS (
    SELECT dag_file, producer AS origin, consumer AS job_id FROM edges
    UNION
    SELECT dag_file, origin, consumer FROM paths JOIN edges USING (dag_file) WHERE producer = job_id),
on_cycle AS (SELECT dag_file, origin FROM paths WHERE origin = job_id),
blocked AS (SELECT DISTINCT dag_file, job_id FROM paths SEMI JOIN on_cycle USING (dag_file, origin))"""

LOAD_JOB_CATALOG = f"""
SELECT job_file, job_id,
       CASE WHEN {_is_blank("job_id")} THEN 'missing_id'
            WHEN row_number() OVER (PARTITION BY job_id ORDER BY job_file) > 1 THEN 'duplicate_id'
            WHEN {_has_blank("inputs")} OR {_has_blank("outputs")} THEN 'bad_asset'
            WHEN {_is_blank("application")} THEN 'missing_application'
            WHEN {_has_blank("arguments")} THEN 'bad_argument'
            ELSE 'ok' END AS status,
       coalesce(len(inputs), 0)::INT AS input_count, coalesce(len(outputs), 0)::INT AS output_count
FROM job_manifests
"""

COMPILE_DAGS = f"""
WITH RECURSIVE {_PATHS},
definitions AS (SELECT * FROM entries JOIN job_manifests USING (job_id)),
faults AS (
    SELECT dag_file, dag_id, len(d.jobs) AS tasks, CASE
        WHEN {_is_blank("dag_id")} OR {_has_blank("d.jobs")} THEN 'bad_field'
        WHEN coalesce(len(d.jobs), 0) = 0 THEN 'no_jobs'
        WHEN dag_file IN (SELECT dag_file FROM entries ANTI JOIN jobs USING (job_id)) THEN 'unknown_job'
        WHEN dag_file IN (SELECT dag_file FROM definitions GROUP BY dag_file, job_id HAVING count(*) > 1)
            THEN 'repeated_job'
        WHEN dag_file IN (SELECT dag_file FROM definitions WHERE {_has_blank("inputs")} OR {_has_blank("outputs")})
            THEN 'bad_asset'
        WHEN dag_file IN (
            SELECT dag_file FROM members JOIN declared USING (job_id) GROUP BY dag_file, asset HAVING count(*) > 1)
            THEN 'producer_conflict'
        WHEN dag_file IN (SELECT dag_file FROM on_cycle) THEN 'cycle'
        WHEN {_has_blank("[d.spark.jars_env, start_date, schedule]")} OR {_has_blank("tags")}
          OR {_has_blank("d.spark.env_vars", ".var_name")} OR {_has_blank("d.spark.env_vars", ".var_text")}
          OR dag_file IN (SELECT dag_file FROM definitions WHERE {_is_blank("application")} OR {_has_blank("arguments")})
            THEN 'bad_settings'
        END AS fault
    FROM dag_manifests d),
verdicts AS (
    SELECT *, coalesce(
        fault, if(dag_file < max(dag_file) FILTER (fault IS NULL) OVER (PARTITION BY dag_id), 'replaced', 'ok')
    ) AS status
    FROM faults)
SELECT dag_file, dag_id, status, CASE WHEN status = 'ok' THEN tasks END AS task_count,
       CASE WHEN status = 'ok' THEN (SELECT count(*) FROM edges e WHERE e.dag_file = v.dag_file) END AS edge_count
FROM verdicts v
"""

PRODUCER_CONFLICTS = f"""
WITH {_DAGS}
SELECT dag_file, asset, count(*) AS declarations, count(DISTINCT job_id) AS job_count
FROM members JOIN declared USING (job_id) GROUP BY dag_file, asset HAVING count(*) > 1
"""

UNKNOWN_JOBS = f"""
WITH {_DAGS} SELECT dag_file, job_id, count(*) AS mentions FROM entries ANTI JOIN jobs USING (job_id) GROUP BY ALL
"""

DUPLICATE_JOBS = f"""
WITH {_DAGS}
SELECT 'dag' AS scope, dag_file, job_id, count(*) AS occurrences FROM entries GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'catalog', NULL, job_id, count(*) FROM job_manifests WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
"""

LINEAGE_EDGES = f"WITH {_DAGS} SELECT * FROM edges"

ASSET_USAGE = f"""
WITH {_DAGS},
uses AS (SELECT *, true AS written FROM writes UNION ALL SELECT *, false FROM reads)
SELECT asset, count(DISTINCT job_id) FILTER (written) AS producer_count,
       count(DISTINCT job_id) FILTER (NOT written) AS consumer_count, count(DISTINCT dag_file) AS dag_count,
       CASE WHEN producer_count = 0 THEN 'source' WHEN consumer_count = 0 THEN 'unread' ELSE 'intermediate' END AS role
FROM uses LEFT JOIN members USING (job_id) GROUP BY asset
"""

CROSS_DAG_DEPENDENCIES = f"""
WITH {_DAGS},
written AS (SELECT DISTINCT dag_file, asset FROM members JOIN writes USING (job_id)),
needed AS (SELECT dag_file, asset FROM members JOIN reads USING (job_id) EXCEPT SELECT * FROM written)
SELECT written.dag_file AS upstream_file, needed.dag_file AS downstream_file,
       count(*) AS asset_count, min(asset) AS first_asset
FROM written JOIN needed USING (asset) GROUP BY ALL
"""

LINEAGE_LEVELS = f"""
WITH RECURSIVE {_PATHS},
open_edges AS (SELECT * FROM edges e ANTI JOIN blocked b ON b.dag_file = e.dag_file AND b.job_id = e.consumer),
depths AS (
    SELECT dag_file, job_id, 0 AS depth FROM members ANTI JOIN blocked USING (dag_file, job_id)
    UNION
    SELECT dag_file, consumer, depth + 1 FROM depths JOIN open_edges USING (dag_file) WHERE producer = job_id)
SELECT dag_file, job_id, max(depth) AS level FROM depths GROUP BY dag_file, job_id
"""

BLOCKED_JOBS = f"""
WITH RECURSIVE {_PATHS}
SELECT dag_file, consumer AS job_id, count(*) AS blocked_producers
FROM edges JOIN blocked USING (dag_file) WHERE producer = blocked.job_id GROUP BY dag_file, consumer
"""

JOB_REACH = f"""
WITH RECURSIVE {_PATHS},
others AS (SELECT * FROM paths WHERE origin <> job_id)
SELECT dag_file, job_id,
       (SELECT count(*) FROM others o WHERE o.dag_file = m.dag_file AND o.job_id = m.job_id) AS upstream_jobs,
       (SELECT count(*) FROM others o WHERE o.dag_file = m.dag_file AND o.origin = m.job_id) AS downstream_jobs
FROM members m
"""

CRITICAL_PATH = f"""
WITH RECURSIVE {_PATHS},
medians AS (
    SELECT job_id, list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) // 1000000))[(count(*) + 1) // 2] AS took
    FROM task_runs WHERE outcome = 'success' AND ended_at >= started_at GROUP BY job_id),
timed AS (
    SELECT dag_file, job_id, coalesce(took, 0) AS took
    FROM members ANTI JOIN on_cycle USING (dag_file) LEFT JOIN medians USING (job_id)),
starts AS (
    SELECT dag_file, job_id, 0::BIGINT AS begins FROM timed
    UNION
    SELECT dag_file, consumer, begins + took
    FROM starts JOIN timed USING (dag_file, job_id) JOIN edges USING (dag_file) WHERE producer = job_id),
earliest AS (SELECT dag_file, job_id, took, max(begins) AS begins FROM starts NATURAL JOIN timed GROUP BY ALL),
deadlines AS (
    SELECT dag_file, job_id, max(begins + took) OVER (PARTITION BY dag_file) AS due FROM earliest
    UNION
    SELECT dag_file, producer, due - took
    FROM deadlines JOIN timed USING (dag_file, job_id) JOIN edges USING (dag_file) WHERE consumer = job_id)
SELECT dag_file, job_id, took AS duration_seconds, begins AS earliest_start, min(due) - took - begins AS slack_seconds
FROM earliest JOIN deadlines USING (dag_file, job_id) GROUP BY dag_file, job_id, took, begins
"""

DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE {_CATALOG},
affected(job_id, hops, via_job) USING KEY (job_id) AS (
    SELECT job_id, 1, NULL::VARCHAR FROM reads WHERE asset = 'warehouse://store.invalid/rides/trips'
    UNION ALL
    SELECT consumer, min(hops) + 1, min(producer) FROM affected JOIN links ON producer = job_id
    WHERE consumer NOT IN (SELECT job_id FROM recurring.affected) GROUP BY consumer)
SELECT * FROM affected
"""

UPSTREAM_SOURCES = f"""
WITH RECURSIVE {_CATALOG},
fed(job_id, source_asset, hops) USING KEY (job_id, source_asset) AS (
    SELECT job_id, asset, 1 FROM reads ANTI JOIN writes USING (asset)
    UNION ALL
    SELECT DISTINCT consumer, f.source_asset, f.hops + 1 FROM fed f JOIN links ON producer = f.job_id
    ANTI JOIN recurring.fed known ON known.job_id = consumer AND known.source_asset = f.source_asset)
SELECT * FROM fed
"""

LINEAGE_CYCLES = f"""
WITH RECURSIVE {_CATALOG},
reach AS (
    SELECT producer AS origin, consumer AS job_id FROM links
    UNION
    SELECT origin, consumer FROM reach JOIN links ON producer = job_id)
SELECT there.job_id, min(there.origin) AS cycle_id, count(*) AS cycle_size
FROM reach there JOIN reach back ON back.origin = there.job_id AND back.job_id = there.origin
GROUP BY there.job_id
"""

LINEAGE_COMPONENTS = f"""
WITH RECURSIVE {_CATALOG},
neighbours AS (SELECT producer AS one, consumer AS other FROM links UNION SELECT consumer, producer FROM links),
labels(job_id, group_id) USING KEY (job_id) AS (
    SELECT job_id, job_id FROM jobs
    UNION ALL
    SELECT other, min(l.group_id) FROM labels l JOIN neighbours ON one = l.job_id
    JOIN recurring.labels known ON known.job_id = other WHERE l.group_id < known.group_id GROUP BY other)
SELECT job_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

PREMATURE_STARTS = f"""
WITH {_DAGS}
SELECT attempt_id, t.run_id, job_id, count(*) AS unready_count, min(producer) AS first_unready
FROM task_runs t JOIN dag_runs USING (run_id) JOIN edges USING (dag_file)
WHERE consumer = job_id AND started_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM task_runs p
    WHERE p.run_id = t.run_id AND p.job_id = producer AND p.outcome = 'success' AND p.ended_at <= t.started_at)
GROUP BY ALL
"""

RESUME_FAILED_RUNS = f"""
WITH RECURSIVE {_PATHS},
last_tries AS (
    SELECT * FROM task_runs
    QUALIFY row_number() OVER (PARTITION BY run_id, job_id ORDER BY try_number DESC, attempt_id DESC) = 1),
states AS (
    SELECT run_id, dag_file, job_id,
           CASE WHEN attempt_id IS NULL THEN 'not_started' WHEN outcome IS DISTINCT FROM 'success' THEN 'unfinished' END
               AS own
    FROM dag_runs JOIN members USING (dag_file) LEFT JOIN last_tries USING (run_id, job_id)),
held_up AS (
    SELECT DISTINCT run_id, p.job_id, 'upstream' AS inherited
    FROM states s JOIN paths p ON p.dag_file = s.dag_file AND p.origin = s.job_id WHERE own IS NOT NULL)
SELECT run_id, job_id, coalesce(own, inherited) AS reason
FROM states LEFT JOIN held_up USING (run_id, job_id) WHERE reason IS NOT NULL
"""

STALE_JOBS = f"""
WITH {_CATALOG},
successes AS (
    SELECT job_id, max(started_at) AS began, max(ended_at) AS ended
    FROM task_runs WHERE outcome = 'success' GROUP BY ALL)
SELECT r.job_id, reader.began AS last_read_at, count(DISTINCT asset) AS newer_inputs,
       max(writer.ended) AS last_written_at
FROM reads r JOIN writes w USING (asset)
JOIN successes reader ON reader.job_id = r.job_id JOIN successes writer ON writer.job_id = w.job_id
WHERE w.job_id <> r.job_id AND writer.ended > reader.began GROUP BY ALL
"""

RUN_LAUNCHES = f"""
WITH {RUN_PERIODS_CTE},
definitions AS (
    SELECT *, [CASE WHEN part = '..' THEN -1 WHEN part IN ('', '.') THEN 0 ELSE 1 END
               FOR part IN string_split(application, '/')] AS steps
    FROM job_manifests QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY job_file) = 1),
entries AS (SELECT dag_file, spark, unnest(list_distinct(jobs)) AS job_id FROM dag_manifests)
SELECT run_id, job_id, application,
       NOT ({_is_blank("application")} OR application LIKE '/%'
            OR list_min([list_sum(steps[:n]) FOR n IN generate_series(1, len(steps))]) < 0) AS application_ok,
       replace(replace(coalesce(list_aggregate(arguments, 'string_agg', ' '), ''),
                       '{{first}}', period_start::VARCHAR), '{{last}}', period_end::VARCHAR) AS argument_line,
       coalesce(spark.conn_id, 'spark_default') AS conn_id, coalesce(spark.driver_memory, '1g') AS driver_memory,
       coalesce(spark.executor_memory, '1g') AS executor_memory
FROM sound JOIN entries USING (dag_file) JOIN definitions USING (job_id)
"""

READ_PROVENANCE = f"""
WITH {_CATALOG},
writers AS (SELECT * FROM task_runs JOIN writes USING (job_id) WHERE ended_at >= started_at),
pairs AS NOT MATERIALIZED (
    SELECT r.attempt_id, reads.asset, r.started_at AS read_at, w.attempt_id AS writer, w.outcome, w.ended_at
    FROM task_runs r JOIN reads USING (job_id)
    LEFT JOIN writers w ON w.asset = reads.asset AND w.job_id <> r.job_id AND w.started_at <= r.started_at
    WHERE r.started_at IS NOT NULL),
sources AS (
    SELECT attempt_id, asset,
           max({{'ended': ended_at, 'id': writer}}) FILTER (outcome = 'success' AND ended_at <= read_at) AS source
    FROM pairs GROUP BY ALL)
SELECT attempt_id, asset, source.id AS source_attempt_id,
       date_diff('microsecond', source.ended, read_at) // 1000000 AS age_seconds,
       count(*) FILTER (outcome = 'failed' AND ended_at <= read_at AND coalesce(ended_at > source.ended, true))
           AS failed_writes,
       count(*) FILTER (ended_at > read_at) AS active_writes
FROM pairs JOIN sources USING (attempt_id, asset) GROUP BY ALL
"""
