"""Declared schemas of the input tables and their readers.

A file's own columns are checked against the declared ones, so a renamed or missing
column fails at read time instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ADMISSION_LINES = StructType(
    [
        StructField("src_file", StringType()),
        StructField("src_row", LongType()),
        StructField("exported_at", TimestampNTZType()),
        StructField("rm", StringType()),
        StructField("no_registrasi", LongType()),
        StructField("tglmasuk", StringType()),
        StructField("tglkeluar", StringType()),
        StructField("usia", StringType()),
        StructField("jenis_kelamin", StringType()),
        StructField("kode_icd", StringType()),
        StructField("diagnosa", StringType()),
        StructField("ruang", StringType()),
        StructField("jenis_perawatan", StringType()),
        StructField("cara_datang", StringType()),
        StructField("status_keluar", StringType()),
    ]
)

SCORING_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("batch_id", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("usia", StringType()),
        StructField("jenis_kelamin", StringType()),
        StructField("bab_diagnosis", StringType()),
        StructField("ruang_perawatan", StringType()),
        StructField("jenis_perawatan", StringType()),
        StructField("cara_datang", StringType()),
        StructField("hari_masuk", StringType()),
    ]
)

CATEGORY_CODES = StructType(
    [
        StructField("feature", StringType()),
        StructField("value", StringType()),
        StructField("code", IntegerType()),
    ]
)

ENSEMBLE_NODES = StructType(
    [
        StructField("model", StringType()),
        StructField("tree", IntegerType()),
        StructField("node", IntegerType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("left_child", IntegerType()),
        StructField("right_child", IntegerType()),
        StructField("cover", DoubleType()),
        StructField("value_short", DoubleType()),
        StructField("value_medium", DoubleType()),
        StructField("value_long", DoubleType()),
    ]
)

ICD_CHAPTERS = StructType(
    [
        StructField("chapter", StringType()),
        StructField("description", StringType()),
    ]
)

HOLDOUT_SCORES = StructType(
    [
        StructField("eval_id", LongType()),
        StructField("model", StringType()),
        StructField("actual", IntegerType()),
        StructField("predicted", IntegerType()),
        StructField("prob_short", DoubleType()),
        StructField("prob_medium", DoubleType()),
        StructField("prob_long", DoubleType()),
    ]
)

WHOLE_FILES = StructType([StructField("file_name", StringType()), StructField("content", BinaryType())])

CLEAN_VISITS = StructType(
    [
        StructField("rm", StringType()),
        StructField("no_registrasi", LongType()),
        StructField("tgl_masuk", TimestampNTZType()),
        StructField("usia", DoubleType()),
        StructField("jenis_kelamin", StringType()),
        StructField("kode_diagnosis", StringType()),
        StructField("diagnosa", StringType()),
        StructField("bab_diagnosis", StringType()),
        StructField("ruang_perawatan", StringType()),
        StructField("jenis_perawatan", StringType()),
        StructField("cara_datang", StringType()),
        StructField("hari_masuk", StringType()),
        StructField("los", IntegerType()),
        StructField("los_kategori", IntegerType()),
    ]
)

SCHEMAS = {
    "admission_lines": ADMISSION_LINES,
    "scoring_requests": SCORING_REQUESTS,
    "category_codes": CATEGORY_CODES,
    "ensemble_nodes": ENSEMBLE_NODES,
    "icd_chapters": ICD_CHAPTERS,
    "holdout_scores": HOLDOUT_SCORES,
    "register_files": WHOLE_FILES,
    "upload_files": WHOLE_FILES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of folder ``root``, with the declared columns and types; raises naming any column it lacks."""
    stored = spark.read.parquet(table_path(root, name))
    require_columns(stored, SCHEMAS[name].fieldNames())
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> None:
    """Raise naming every missing column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
