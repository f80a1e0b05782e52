"""Test task-local traversals against brute force on random graphs with cycles, self-reads and shared assets."""

from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmill.operators.wiring import JobDependencyGraph

# (DAG, job, asset) -> (reads, writes). Some names differ only after a NUL byte.
NAMES = st.sampled_from(["a", "a\0", "a\0b", "b", "c", "", "é"])
USES = st.dictionaries(
    st.tuples(st.sampled_from("xy"), NAMES, NAMES),
    st.tuples(st.booleans(), st.booleans()),
    min_size=1,
    max_size=30,
)


def build_wiring(asset_usages):
    """Return the dependency graph, its (DAG, job) pairs and each job's direct producers, found by brute force."""
    columns = ["dag", "job_id", "asset", "reads", "writes"]
    rows = [
        dict(zip(columns, key + flags, strict=True))
        for key, flags in sorted(asset_usages.items())
    ]
    graph = JobDependencyGraph.of(pa.Table.from_pylist(rows), "dag")
    jobs = [(row["dag"], row["job_id"]) for row in graph.jobs.to_pylist()]
    producers = {job: set() for job in jobs}
    for (dag, reader, asset), (reads, _) in asset_usages.items():
        for (other_dag, writer, other_asset), (_, writes) in asset_usages.items():
            if (
                reads
                and writes
                and (dag, asset) == (other_dag, other_asset)
                and reader != writer
            ):
                producers[dag, reader].add((dag, writer))
    return graph, jobs, producers


def find_upstream_jobs(job, producers):
    visited = set(producers[job])
    while (
        frontier := set().union(*(producers[upstream] for upstream in visited))
        - visited
    ):
        visited |= frontier
    return visited


@settings(max_examples=300, deadline=None)
@given(USES)
def test_ancestors_and_descendants_match_transitive_closure(asset_usages):
    graph, jobs, producers = build_wiring(asset_usages)
    closure = {job: find_upstream_jobs(job, producers) | {job} for job in jobs}
    bitmasks = {
        job: 1 << int(position)
        for job, position in zip(jobs, graph.position, strict=True)
    }
    initial_masks = np.array(list(bitmasks.values()), object)

    assert list(graph.inherited(initial_masks)) == [
        sum(bitmasks[other] for other in closure[job]) for job in jobs
    ]
    assert list(graph.reversed().inherited(initial_masks)) == [
        sum(bitmasks[other] for other in jobs if job in closure[other]) for job in jobs
    ]
    assert graph.count_jobs(graph.inherited).to_pylist() == [
        len(closure[job]) for job in jobs
    ]


@settings(max_examples=300, deadline=None)
@given(USES)
def test_longest_paths_are_null_only_in_or_downstream_of_cycles(asset_usages):
    graph, jobs, producers = build_wiring(asset_usages)
    weights = {job: i * 7 % 5 for i, job in enumerate(jobs)}
    cyclic_jobs = {job for job in jobs if job in find_upstream_jobs(job, producers)}

    @cache
    def compute_longest_path(job):
        return max(
            (
                compute_longest_path(upstream) + weights[upstream]
                for upstream in producers[job]
            ),
            default=0,
        )

    expected = [
        (
            None
            if find_upstream_jobs(job, producers) & cyclic_jobs
            else compute_longest_path(job)
        )
        for job in jobs
    ]
    assert graph.longest_paths(np.array(list(weights.values()))).to_pylist() == expected
