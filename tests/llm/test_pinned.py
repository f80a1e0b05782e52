import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros

from tests.llm.corpus import documents
from tests.support import assert_rows, collect_sorted_rows
from tripmill.llm.pinned import AddressedTable
from tripmill.llm.sampling import sample, sample_per_class


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_attach_joins_annotations_by_row_address(spark, partitions):
    docs = documents(spark, [(i, str(i % 9)) for i in range(40)], partitions)
    addressed_table = AddressedTable.of(docs, col("text"), ["doc_id"])
    annotations_df = (
        addressed_table.rows.filter("row.doc_id % 3 = 0")
        .selectExpr("address", "-row.doc_id AS note")
        .repartition(5)
    )

    expected = [(i, None if i % 3 else -i) for i in range(40)]
    assert_rows(
        addressed_table.attach(annotations_df).select("row.doc_id", "note"), expected
    )


def test_attach_preserves_types_and_values(spark):
    # The text is deliberately malformed UTF-8.
    columns = [
        "string(X'C328') AS text",
        "date '1500-02-28'",
        "now()",
        "map('a', array(1.5, null))",
        "null",
    ]
    source_df = (
        spark.range(1)
        .selectExpr("id", *columns)
        .toDF("doc_id", "text", "day", "time", "nested", "nothing")
    )
    source_df = source_df.withColumn(
        "time", timestamp_micros(lit(1_443_889_800_000_001))
    )
    addressed_table = AddressedTable.of(source_df, col("text"), ["doc_id"])
    result_df = addressed_table.attach(addressed_table.rows.select("address")).select(
        "row.*"
    )

    assert result_df.dtypes == source_df.dtypes
    serialized_columns = [F.hex("text"), struct("*").cast("string").cast("binary")]
    assert (
        result_df.select(*serialized_columns).collect()
        == source_df.select(*serialized_columns).collect()
    )


def test_attach_raises_when_source_changes_between_scans(spark):
    nondeterministic_df = spark.range(5).selectExpr(
        "id AS doc_id", "reflect('java.util.UUID', 'randomUUID') AS text"
    )
    addressed_table = AddressedTable.of(nondeterministic_df, col("text"), ["doc_id"])

    with pytest.raises(PySparkException, match="changed between two scans"):
        addressed_table.attach(addressed_table.rows.select("address")).collect()


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr("id", "id % 100 = 0 AS rare", "id div 2 AS half")

    assert collect_sorted_rows(sample(df, "id", 50)) == collect_sorted_rows(
        sample(df.repartition(3), "id", 50)
    )
    assert sample(df, "id", 50).count() == 50
    assert sample(df, "id", 5_000).count() == 3_000
    assert_rows(
        sample_per_class(df, "rare", "half", 50).groupBy("rare").count(),
        [(True, 30), (False, 50)],
    )
