"""The dependencies within a batch of small job graphs, inside one task.

Values travel from a job to the assets it writes, and on to the jobs that read them. No edge from job
to job is ever built, and cycles are collapsed first. Every traversal is then one pass over the
declarations in topological order, however crowded an asset and however long a chain or cycle is.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this code with their closure, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sets of jobs are counted this many positions at a time, so that none takes more than half a kilobyte.
BLOCK_BITS = 4_096


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _strong_components(nodes: int, edges: np.ndarray) -> np.ndarray:
    """A number for each node's component, which no edge lowers, by Kosaraju's two searches."""
    successors = [[] for _ in range(nodes)]
    predecessors = [[] for _ in range(nodes)]
    for source, target in edges.tolist():
        successors[source].append(target)
        predecessors[target].append(source)
    finished = []
    seen = [False] * nodes
    stack = list(range(nodes))
    while stack:
        if (node := stack.pop()) < 0:
            finished.append(~node)
        elif not seen[node]:
            seen[node] = True
            stack += [~node, *successors[node]]
    component = [-1] * nodes
    for number, root in enumerate(reversed(finished)):
        stack = [root]
        while stack:
            if component[node := stack.pop()] < 0:
                component[node] = number
                stack += predecessors[node]
    return np.array(component)


@dataclass(frozen=True)
class JobDependencyGraph:
    """The numbered ``jobs``, each with its ``position`` in its graph, and four arrays with an entry per use."""

    jobs: pa.Table
    position: np.ndarray
    job: np.ndarray
    asset: np.ndarray
    reads: np.ndarray
    writes: np.ndarray

    @classmethod
    def of(cls, usage: pa.Table, scope: str) -> Self:
        """Wire up rows of ``job_id``, ``asset``, ``reads`` and ``writes``, as one graph per value of ``scope``."""
        graph = _dictionary_encode(usage[scope]) << 32
        _, first_use, job = np.unique(
            graph + _dictionary_encode(usage["job_id"]),
            return_index=True,
            return_inverse=True,
        )
        _, asset = np.unique(
            graph + _dictionary_encode(usage["asset"]), return_inverse=True
        )
        position = np.arange(len(first_use)) - np.searchsorted(
            graph[first_use], graph[first_use]
        )
        return cls(
            usage.take(first_use),
            position,
            job,
            asset,
            usage["reads"].to_numpy(),
            usage["writes"].to_numpy(),
        )

    def reversed(self) -> Self:
        """The same jobs with every dependency turned around."""
        return replace(self, reads=self.writes, writes=self.reads)

    @property
    def component(self) -> np.ndarray:
        """For each job, a number that it shares with exactly the jobs on a cycle with it."""
        return self._collapsed[0]

    def longest_paths(self, weight: np.ndarray) -> pa.Array:
        """The non-negative weight of the heaviest chain of producers before each job; null on or behind a cycle."""
        component, count, edges = self._collapsed
        own = np.zeros(count, weight.dtype)
        own[component] = weight
        own = own.tolist()
        length = [0] * count
        blocked = (np.bincount(component, minlength=count) > 1).tolist()
        for source, target in edges:
            length[target] = max(length[target], length[source] + own[source])
            blocked[target] |= blocked[source]
        return pa.array(
            np.array(length, weight.dtype)[component], mask=np.array(blocked)[component]
        )

    def inherited(self, bits: np.ndarray) -> np.ndarray:
        """Each job's ``bits`` together with those of all jobs upstream of it, through cycles too."""
        component, count, edges = self._collapsed
        gathered = np.zeros(count, bits.dtype)
        np.bitwise_or.at(gathered, component, bits)
        for source, target in edges:
            gathered[target] |= gathered[source]
        return gathered[component]

    def from_producers(self, bits: np.ndarray) -> np.ndarray:
        """For each job, the ``bits`` of all jobs that write one of its inputs, possibly itself."""
        of_jobs = np.zeros_like(bits)
        of_assets = np.zeros(len(self.asset), bits.dtype)
        np.bitwise_or.at(
            of_assets, self.asset[self.writes], bits[self.job[self.writes]]
        )
        np.bitwise_or.at(
            of_jobs, self.job[self.reads], of_assets[self.asset[self.reads]]
        )
        return of_jobs

    def count_jobs(self, spread: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
        """Give each job a bit of its own, and count those that every job has after ``spread``."""
        counts = np.zeros(len(self.position), np.int64)
        block, place = np.divmod(self.position, BLOCK_BITS)
        for number in range(block.max() + 1):
            own_bits = (block == number).astype(object) << place.astype(object)
            counts += [bits.bit_count() for bits in spread(own_bits)]
        return pa.array(counts)

    @cached_property
    def _collapsed(self) -> tuple[np.ndarray, int, list[list[int]]]:
        """The jobs' components, a bound on the numbers of all components, and the edges between them in order."""
        jobs = len(self.position)
        written = np.column_stack([self.job, jobs + self.asset])
        nodes = jobs + self.asset.max() + 1
        edges = np.concatenate([written[self.writes], written[self.reads, ::-1]])
        component = _strong_components(nodes, edges)
        return (
            component[:jobs],
            nodes,
            sorted(edge for edge in component[edges].tolist() if edge[0] != edge[1]),
        )
