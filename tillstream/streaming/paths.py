"""File-system checks on the storage Spark itself writes to (local, HDFS,
object stores), done through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def has_entries(spark: SparkSession, path: str) -> bool:
    return bool(list_names(spark, path))


def create(spark: SparkSession, path: str) -> None:
    """Make an empty file, which appears at once; nothing changes if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath).close()


def file_sizes(spark: SparkSession, files: list[str]) -> dict[str, int]:
    """Bytes of each of ``files``, with one listing per folder."""
    sizes: dict[str, int] = {}
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        fs, hpath = _fs_and_path(spark, folder)
        sizes |= {f"{folder}/{s.getPath().getName()}": s.getLen() for s in fs.listStatus(hpath)}
    return {f: sizes[f] for f in files}
