"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and non-deterministic
    row keys are fixed by the write.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or it with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; equal texts, and only they, share it. Null for null."""
    return F.unhex(F.md5(text.cast("binary")))


def remainder_of_id(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: the usual split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor
