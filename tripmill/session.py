"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# These can only be set at Spark startup. The first enables cleanup of unreferenced checkpoints;
# without it, a long-running stream would fill the shared directory.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.ui.enabled": "false",
}

# These are not required for correctness. Settings passed to spark-submit take precedence.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(app_name: str = "tripmill") -> SparkSession:
    """Return the active session unchanged, or create one with the startup and recommended settings."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    startup_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not startup_conf.contains(name):
            spark.conf.set(name, value)
    return spark
