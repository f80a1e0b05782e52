"""Read provenance: the source write and table state for each input of each task attempt.

Joining reads to writes would be many-to-many. Instead, both are merged into one event timeline per asset,
and reads are resolved from running aggregates. A job's own writes must be excluded, so the events of a
job that updates a table in place also go on a per-job timeline, which is used to subtract them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripmill.functions.times import elapsed_seconds
from tripmill.lineage.assets import job_assets
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows
from tripmill.operators.ordered import assign_range_slices, with_preceding_aggregates

# Event kinds in tie-break order for equal timestamps: a read sees all write events, and a success supersedes a failure.
START, OTHER_END, FAILURE, SUCCESS, READ = range(5)
EVENT_ORDER = ["moment", "kind", "attempt_id"]


def _is_event_kind(*kinds: int) -> Column:
    return col("kind").isin(*kinds)


def _active_writer_delta() -> Column:
    return when(_is_event_kind(START), 1).when(_is_event_kind(READ), 0).otherwise(-1)


def _build_asset_events(job_manifests: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Build each attempt's read events, plus write start and end events if both timestamps are set and in order."""

    def build_event(condition: Column, time_column: str, kind: Column) -> Column:
        return struct(
            when(condition, col(time_column)).alias("moment"), kind.alias("kind")
        )

    outcome = col("outcome")
    is_write = expr("writes AND ended_at >= started_at")
    end_kind = (
        when(outcome == "success", SUCCESS)
        .when(outcome == "failed", FAILURE)
        .otherwise(OTHER_END)
    )
    events = array(
        build_event(col("reads"), "started_at", lit(READ)),
        build_event(is_write, "started_at", lit(START)),
        build_event(is_write, "ended_at", end_kind),
    )
    usage = LookupTable.of(job_assets(job_manifests).drop("times_written"))
    return (
        usage.join(task_runs.filter("started_at IS NOT NULL"), ["job_id"])
        .select(
            "asset",
            "attempt_id",
            expr("if(reads AND writes, job_id, NULL) AS in_place_job"),
            inline(events),
        )
        .filter("moment IS NOT NULL")
    )


def _with_write_history(events: DataFrame) -> DataFrame:
    """Add aggregates over each asset's preceding events: ``active`` writes, total ``failures`` and latest success."""
    sums = {
        "active": _active_writer_delta(),
        "failures": _is_event_kind(FAILURE).cast("int"),
    }
    with_counts = with_preceding_aggregates(
        assign_range_slices(events, ["asset", *EVENT_ORDER]),
        ["asset"],
        EVENT_ORDER,
        sums=sums,
    )
    success = when(
        _is_event_kind(SUCCESS),
        struct("moment", "attempt_id", "in_place_job", "failures"),
    )
    return with_preceding_aggregates(
        with_counts, ["asset"], EVENT_ORDER, maxima={"source": success}
    )


def _exclude_own_writes(events: DataFrame) -> DataFrame:
    """Remove a job's own writes from the ``_with_write_history`` aggregates when it updates an asset in place.

    A job's first event after another job's success has that success as its source. The correct source is thus
    the latest one from another job across its events so far, regardless of its own successes since then.
    """
    job_key = ["asset", "in_place_job"]
    other_job_source = expr("if(source.in_place_job <=> in_place_job, NULL, source)")
    sliced = assign_range_slices(events, [*job_key, *EVENT_ORDER])
    with_source = (
        with_preceding_aggregates(
            sliced,
            job_key,
            EVENT_ORDER,
            sums={"own_active": _active_writer_delta()},
            maxima={"earlier": other_job_source},
        )
        .withColumn("source", greatest(other_job_source, "earlier"))
        .withColumn("source_id", col("source.attempt_id"))
    )
    with_counts = with_preceding_aggregates(
        with_source,
        [*job_key, "source_id"],
        EVENT_ORDER,
        sums={"own_failures": _is_event_kind(FAILURE).cast("int")},
    )
    return with_counts.withColumns(
        {name: col(name) - col(f"own_{name}") for name in ("active", "failures")}
    )


def _select_read_events(events: DataFrame) -> DataFrame:
    return events.filter(_is_event_kind(READ)).select(
        "attempt_id",
        "asset",
        col("source.attempt_id").alias("source_attempt_id"),
        elapsed_seconds(col("source.moment"), col("moment")).alias("age_seconds"),
        (col("failures") - zeroifnull("source.failures")).alias("failed_writes"),
        col("active").alias("active_writes"),
    )


def read_provenance(job_manifests: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Return one row per started attempt and input, describing other jobs' writes as of the attempt's start.

    ``source_attempt_id`` is the last successful write to finish (ties go to the highest id) and ``age_seconds``
    the time since it ended; both are null if there is none. ``failed_writes`` counts failures after that source,
    which may have left the table incomplete. ``active_writes`` counts writes still in progress.
    """
    events = _with_write_history(_build_asset_events(job_manifests, task_runs))
    events = checkpoint_rows(
        events.filter(_is_event_kind(READ) | isnotnull("in_place_job"))
    )
    in_place_events = _exclude_own_writes(events.filter("in_place_job IS NOT NULL"))
    return _select_read_events(events.filter("in_place_job IS NULL")).union(
        _select_read_events(in_place_events)
    )
