"""The few file-system steps that Spark's readers and writers have no call for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """Names of the data files directly in a folder; none if it does not exist."""
    fs, hpath = _located(spark, folder)
    if not fs.exists(hpath):
        return set()
    names = {status.getPath().getName() for status in fs.listStatus(hpath) if status.isFile()}
    return {name for name in names if not name.startswith(("_", "."))}


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the folders directly in a folder; none if it does not exist."""
    fs, hpath = _located(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system; fails if it could not be moved."""
    fs, hpath = _located(spark, source)
    if not fs.rename(hpath, _located(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run created, such as a staging table."""
    fs, hpath = _located(spark, path)
    fs.delete(hpath, True)
