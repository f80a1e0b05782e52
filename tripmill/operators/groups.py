"""Apply a vectorised Python function to batches of small groups."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_small_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by ``key``, which must not be null.

    ``applyInArrow`` calls Python once per group, and that overhead dominates when groups have few rows.
    Each task holds one Arrow batch and one group in memory at a time, so the caller must bound the group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_group: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*last_group, batch])
            last_group_start = table[key].index(table[key][-1]).as_py()
            if last_group_start:
                yield from func(table[:last_group_start]).to_batches()
            last_group = table[last_group_start:].to_batches()
        if last_group:
            yield from func(pa.Table.from_batches(last_group)).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
