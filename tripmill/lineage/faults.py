"""Individual manifest checks that report every violation rather than stopping at the first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tripmill.lineage.assets import defined_jobs, member_assets
from tripmill.operators.joins import LookupTable


def _explode_job_lists(dag_manifests: DataFrame) -> DataFrame:
    return dag_manifests.select("dag_file", explode("jobs").alias("job_id")).dropna()


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the non-null keys that appear in multiple rows, with their ``occurrences`` count."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("occurrences"))
    )
    return key_counts.filter(col("occurrences") > 1)


def duplicate_jobs(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Jobs defined more than once (scope ``catalog``) or listed more than once in one DAG (scope ``dag``)."""
    defined = find_duplicate_keys(job_manifests, "job_id").withColumn(
        "scope", lit("catalog")
    )
    listed = find_duplicate_keys(
        _explode_job_lists(dag_manifests), "dag_file", "job_id"
    ).withColumn("scope", lit("dag"))
    return listed.unionByName(defined, allowMissingColumns=True).select(
        "scope", "dag_file", "job_id", "occurrences"
    )


def unknown_jobs(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return jobs listed in a DAG but missing from the catalog, with the number of references."""
    unknown = LookupTable.of(defined_jobs(job_manifests)).join(
        _explode_job_lists(dag_manifests), ["job_id"], "left_anti"
    )
    return unknown.groupBy("dag_file", "job_id").agg(count("*").alias("mentions"))


def find_output_conflicts(usage: DataFrame) -> DataFrame:
    """The outputs that rows of ``member_assets`` declare more than once per DAG."""
    return (
        usage.filter("writes")
        .groupBy("dag_file", "asset")
        .agg(
            F.sum("times_written").alias("declarations"), count("*").alias("job_count")
        )
        .filter(col("declarations") > 1)
    )


def producer_conflicts(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Assets that the jobs of one DAG declare as an output more than once, be it within a single job."""
    return find_output_conflicts(member_assets(dag_manifests, job_manifests))
