"""Join per-document results back to the documents without shuffling the documents.

Corpus-wide operators work on fingerprints and produce a small annotation per document. A regular join
would shuffle every text, and a broadcast of the annotations would grow with the corpus. Instead, rows stay
in their input partitions in a deterministic order. Annotations are shuffled to the matching partition and
zipped with a fresh scan of it. Nothing is cached, so losing an executor costs only its running tasks.

The input is therefore scanned several times and must return the same rows each time, as a stored table does.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tripmill.operators.materialize import checkpoint_with_metrics

# Number of low address bits that hold the row's index within its partition. The higher bits hold the partition id.
ROW_INDEX_BITS = 33


def _with_binary_strings(schema: StructType) -> StructType:
    """Replace string fields with binary, which passes through an RDD without being decoded and re-encoded."""
    data_types = [
        BinaryType() if isinstance(field.dataType, StringType) else field.dataType
        for field in schema
    ]
    return StructType(
        [
            StructField(f"column_{index}", data_type)
            for index, data_type in enumerate(data_types)
        ]
    )


def _zip_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip rows by position into the structs ``_1`` and ``_2``. Uses the Java API to avoid a Python round trip."""
    spark = left.sparkSession
    pairs = left._jdf.javaRDD().zip(right._jdf.javaRDD()).rdd()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    return DataFrame(spark._jsparkSession.createDataset(pairs, encoder).toDF(), spark)


@dataclass(frozen=True)
class AddressedTable:
    """A table where each row has a stable ``address``, a 64-bit ``digest`` and its columns in the struct ``row``."""

    source: DataFrame
    schema: StructType
    count: int

    @classmethod
    def of(cls, df: DataFrame, content: Column, tiebreak_cols: Sequence[str]) -> Self:
        """Assign row addresses after sorting each partition by the digest of ``content``, then ``tiebreak_cols``.

        Rows that tie on both may swap addresses between scans.
        """
        schema = df.schema.toNullable()
        packed = df.select(
            xxhash64(content).alias("digest"),
            octet_length(content).alias("bytes"),
            struct("*").cast(_with_binary_strings(schema)).alias("row"),
            struct(*tiebreak_cols).alias("ties"),
        )
        ordered = packed.sortWithinPartitions("digest", "ties").drop("ties")
        return cls(
            ordered.withColumn("address", monotonically_increasing_id()),
            schema,
            df.count(),
        )

    @property
    def rows(self) -> DataFrame:
        """A scan of the table through the source RDD, so later query planning cannot change its partitioning."""
        spark = self.source.sparkSession
        source_jdf = self.source._jdf
        return self._unpacked(
            DataFrame(
                spark._jsparkSession.createDataFrame(
                    source_jdf.javaRDD(), source_jdf.schema()
                ),
                spark,
            )
        )

    @property
    def partitions(self) -> int:
        """The number of partitions, or 1 if there are none."""
        return max(1, self.source._jdf.javaRDD().getNumPartitions())

    @property
    def content_bytes(self) -> int:
        """The total content size of all rows, in bytes."""
        return self._index[1]["bytes"] or 0

    def send_home(self, annotations: DataFrame) -> DataFrame:
        """Co-partition ``annotations`` with the table by ``address`` and sort them to match its row order."""
        partition_id = shiftright("address", ROW_INDEX_BITS).cast("int")
        return annotations.repartitionById(
            self.partitions, partition_id
        ).sortWithinPartitions("address")

    def zip(self, annotations: DataFrame) -> DataFrame:
        """Scan the table and append the columns of ``annotations`` by position.

        ``annotations`` must match the table's partitioning and order (see ``send_home``) and have exactly
        one row per address.
        """
        if not self.count:
            return self.rows.withColumns(
                {
                    field.name: lit(None).cast(field.dataType)
                    for field in annotations.schema
                }
            )
        return self._unpacked(
            _zip_by_position(self.source, annotations).select("_1.*", "_2.*")
        )

    def attach(self, annotations: DataFrame) -> DataFrame:
        """Scan the table and left-join ``annotations``, which must have at most one row per ``address``."""
        padded = self._index[0].join(annotations, "address", "left")
        digest_check = assert_true(
            col("digest") == col("indexed_digest"),
            "the input changed between two scans",
        )
        return (
            self.zip(self.send_home(padded).drop("address"))
            .filter(digest_check.isNull())
            .drop("indexed_digest")
        )

    @cached_property
    def _index(self) -> tuple[DataFrame, dict[str, Any]]:
        index, metrics = checkpoint_with_metrics(
            self.rows.drop("row"), bytes=F.sum("bytes")
        )
        return index.select("address", col("digest").alias("indexed_digest")), metrics

    def _unpacked(self, packed: DataFrame) -> DataFrame:
        return packed.withColumn("row", col("row").cast(self.schema))
