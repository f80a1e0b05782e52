"""Asset usage for all DAGs, with traversals dispatched by DAG size.

Most DAGs are small, and traversing one in a single task is far cheaper than a shuffle per level. Manifest
size is unbounded, however, so DAGs are measured first and large ones use a distributed traversal.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.lineage import large_dags, small_dags
from tripmill.lineage.assets import member_assets
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows

# Maximum (job, asset) rows per DAG for a single-task traversal: about 100 MB.
SMALL_DAG_ROWS = 50_000

Traversal = Callable[..., DataFrame]


@dataclass(frozen=True)
class Dags:
    """The ``member_assets`` of all DAGs, with a lookup table of the ``large`` DAG files.

    Levels and path lengths are null for jobs in or downstream of a cycle.
    """

    usage: DataFrame
    large: LookupTable

    @classmethod
    def of(cls, dag_manifests: DataFrame, job_manifests: DataFrame) -> Self:
        """Join the manifests and identify large DAGs by row count."""
        usage = checkpoint_rows(member_assets(dag_manifests, job_manifests))
        return cls(
            usage,
            LookupTable.of(
                usage.groupBy("dag_file").count().filter(col("count") > SMALL_DAG_ROWS)
            ),
        )

    def levels(self) -> DataFrame:
        """Return each member's topological ``level``: the number of jobs on its longest upstream path."""
        return self._by_size(small_dags.levels, large_dags.levels)

    def blocked(self) -> DataFrame:
        """Return the members in or downstream of a cycle, with their ``blocked_producers`` count."""
        return self._by_size(small_dags.blocked, large_dags.blocked)

    def timings(self, durations: DataFrame) -> DataFrame:
        """Return each member's ``duration_seconds`` and the longest path durations ``before`` and ``after`` it.

        Jobs missing from ``durations`` default to zero seconds.
        """
        timed_usage = (
            LookupTable.of(durations)
            .join(self.usage, ["job_id"], "left")
            .fillna({"duration_seconds": 0})
        )
        return replace(self, usage=timed_usage)._by_size(
            small_dags.timings, large_dags.timings
        )

    def reach(self) -> DataFrame:
        """Return each member's ``upstream_jobs`` and ``downstream_jobs`` counts."""
        return self._by_size(small_dags.reach, large_dags.reach)

    def dependents(self, open_jobs: DataFrame) -> DataFrame:
        """Return, per run, the other jobs downstream of ``open_jobs`` (``run_id``, ``dag_file``, ``job_id``)."""
        return self._by_size(small_dags.dependents, large_dags.dependents, open_jobs)

    def _by_size(
        self,
        traverse_small: Traversal,
        traverse_large: Traversal,
        *arguments: DataFrame,
    ) -> DataFrame:
        if not self.large.row_count:
            return traverse_small(self.usage, *arguments)
        small_result = traverse_small(
            self.large.join(self.usage, ["dag_file"], "left_anti"), *arguments
        )
        large_result = traverse_large(
            self.large.join(self.usage, ["dag_file"], "left_semi"), *arguments
        )
        return small_result.unionByName(large_result)
