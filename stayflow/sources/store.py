"""Versioned output tables: each run writes a new version; readers take the newest.

A job that "replaces" a table publishes a new version folder instead of deleting
the old one, so a reader never sees a half-written table and nothing written by
an earlier run is removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from stayflow.session import fresh_path

VERSION_PREFIX = "v="


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the work folder and read back, so that later steps start from files and a short plan."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version() -> str:
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_versions(spark: SparkSession, base: str) -> list[str]:
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    done = []
    for n in names:
        if n.startswith(VERSION_PREFIX):
            marker_fs, marker = _fs(spark, f"{base.rstrip('/')}/{n}/_SUCCESS")
            if marker_fs.exists(marker):
                done.append(n)
    return sorted(done)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a version written in several parts as complete."""
    fs, marker = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    fs.create(marker).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_version(df: DataFrame, base: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (), **options) -> str:
    """Write ``df`` as a new version under ``base`` and return its folder."""
    path = f"{base.rstrip('/')}/{new_version()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_path(spark: SparkSession, base: str) -> str | None:
    versions = list_versions(spark, base)
    return f"{base.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, base: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    path = latest_path(spark, base)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
