"""Helpers for the storage shared by all executors, built on the Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from tripmill.errors import SettingsError


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the entries in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def sort_newest_first(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist, sorted by modification time, newest first."""

    def get_modification_time(path: str) -> int:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    return sorted(
        (path for path in paths if exists(spark, path)),
        key=get_modification_time,
        reverse=True,
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, where its checkpoints go too.

    Only a session on a single machine may fall back to a temporary folder. On a cluster the other
    machines could not read it, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tripmill-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
