"""Small test corpora and related helpers. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names used internally by the operators, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row address digest bytes ties content key size range shard slot suspect kept keep_id group_size".split(),
    *"node label component found both ids spans n_tokens n_words toxic p score site nodes candidates".split(),
    "dotted.name",
    "spaced name",
]


def random_text(num_words, seed=0, vocabulary=100_000):
    """Generate random words. With the default vocabulary, texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, num_edits, seed=0):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = random_text(250_000, seed=-1)

# Null, empty, blank and very long texts; null and duplicate ids; duplicate rows; Unicode and control characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, random_text(80, seed=4)),
    (4, random_text(80, seed=4)),
    (4, random_text(80, seed=5)),
    (None, random_text(80, seed=4)),
    (None, random_text(70, seed=6)),
    (None, None),
    (-7, "Ünï cödé İ ß 😀 \x00 \x1c\x85 汉字 é ▁ it's"),
    (2**63 - 1, "one"),
    (9, LONG_TEXT),
]


def documents(spark, rows, num_partitions=3, schema=DOCUMENTS):
    """Create a repartitioned DataFrame from tuples. Row order is not guaranteed."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_filtered(result_df, source_df, expected):
    """Assert that a filter returned the expected ids and texts and preserved all other source columns."""
    assert result_df.dtypes == source_df.dtypes
    extra_values = tuple(f"own {name}" for name in source_df.columns[2:])
    assert sorted(map(repr, collect_sorted_rows(result_df))) == sorted(
        repr((*row, *extra_values)) for row in expected
    )


def write_tables(output_dir, **tables):
    """Write lists of dictionaries or Arrow tables to Parquet as query inputs."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows) if isinstance(rows, list) else rows,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def run_sql(sql, data_dir, *tables):
    connection = duckdb.connect()
    for name in tables:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql).fetchall()
