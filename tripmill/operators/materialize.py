"""Materialize a DataFrame for reuse in a way that survives executor loss.

After an executor is lost, a cached DataFrame would be recomputed from a source that may have changed.
The rows a job writes could then differ from the rows it counted.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from tripmill.sources.storage import make_unique_path, get_shared_folder
from tripmill.sources.tables import write_table


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which materializes their values and truncates their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the result with the ``aggregates`` observed during the write.

    The metrics are collected in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint_rows(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write ``rows`` to a new table in the shared folder and return it with its row count.

    Spark estimates the table's size from its files, whereas ``checkpoint_rows`` inherits the plan's estimate.
    Joins multiply estimates, so in an iterative self-join the number of digits in an inherited estimate grows
    exponentially until query planning stalls.
    """
    observation = Observation()
    observed = rows.observe(observation, count("*").alias("count"))
    return (
        write_table(observed, make_unique_path(rows.sparkSession, label)),
        observation.get["count"],
    )
