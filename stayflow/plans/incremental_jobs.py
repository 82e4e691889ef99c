"""Incremental cleaning: merge export files into the stored clean table as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.plans.cleaning_jobs import raw_lines
from stayflow.session import fresh_path
from stayflow.streaming import incremental


def apply_exports(spark: SparkSession, raw: DataFrame, state_dir: str, deliveries: list[list[str]]) -> DataFrame:
    """Merge each delivery of export files, in the given order, into the clean table under ``state_dir``."""
    for files in deliveries:
        incremental.apply_export_files(spark, raw, files, state_dir)
    return incremental.current_clean(spark, f"{state_dir}/clean_changes")


def upsert_clean_visits(spark: SparkSession, root: str) -> DataFrame:
    """Merge every export file of the register into a new clean table: first the newer half, then the older.

    The older files replace or delete visits that the newer ones brought. The result equals the
    batch cleaning job whatever the order, and a file that was applied before is skipped.
    """
    raw = raw_lines(spark, root)
    files = sorted((r.src_file for r in raw.select("src_file").distinct().collect()), reverse=True)
    half = (len(files) + 1) // 2
    return apply_exports(spark, raw, fresh_path(spark, "clean_upserts"), [files[:half], files[half:]])
