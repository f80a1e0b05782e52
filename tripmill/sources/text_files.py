"""Read landed text files as the ``trip_lines`` table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path``, with its ``file_name`` and 1-based ``line_no``.

    Large files are read in splits by multiple tasks. Lines are numbered within each split and offset
    by a running total of the file's per-split line counts, which avoids sorting the lines themselves.
    """
    raw_df = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = checkpoint_rows(
        raw_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = LookupTable.of(
        split_stats.select(
            "file_name", "split", (running_count - col("last")).alias("offset")
        )
    )
    line_no = (col("serial") + col("offset")).alias("line_no")
    return offsets.join(lines, ["file_name", "split"]).select(
        "file_name", line_no, "line_text"
    )
