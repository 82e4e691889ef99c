"""Cleaning jobs over the raw admission register export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow import config
from stayflow.functions import parse_age, parse_timestamp, weekday_name
from stayflow.operators import cleaning
from stayflow.session import work_dir
from stayflow.sources import store
from stayflow.sources.tables import CLEAN_VISITS, read_table


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "admission_lines")


def clean_visits(spark: SparkSession, root: str) -> DataFrame:
    """Clean visits computed from the raw lines (lazy; no table written)."""
    return cleaning.clean_admissions(raw_lines(spark, root))


def clean_table_base(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/clean_visits"


def clean_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning job: raw lines to the clean visit table, published as a new version.

    Each run publishes a complete new version; readers take the newest, so the
    previous table is replaced without a window in which it is half written.
    The returned frame reads the published version back.
    """
    clean = clean_visits(spark, root)
    path = store.write_version(clean, clean_table_base(spark))
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_VISITS.fields])


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each cleaning stage, from load to age parsing."""
    return cleaning.cleaning_funnel(raw_lines(spark, root))


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that does not become a clean visit, with the stage that removed it.

    The rejected lines are also published to the quarantine table so they can be
    inspected and fixed at the source.
    """
    rejected = cleaning.rejected_lines(raw_lines(spark, root))
    path = store.write_version(rejected, f"{work_dir(spark)}/quarantine_lines")
    return spark.read.parquet(path)


def standardize_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with every text value stripped and clean column names."""
    return cleaning.standardize_lines(raw_lines(spark, root))


def approved_discharges(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose discharge was medically approved, with their stripped status."""
    std = cleaning.standardize_lines(raw_lines(spark, root))
    return std.filter(cleaning.approved()).select("src_file", "src_row", "no_registrasi", "status_keluar")


def parse_stays(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose times both parse and whose stay lies in 0..19 days (no status filter)."""
    std = cleaning.with_stay(cleaning.standardize_lines(raw_lines(spark, root)))
    return std.filter(cleaning.stay_in_range()).select(
        "src_file", "src_row", "no_registrasi", "tgl_masuk", "tgl_keluar", "los"
    )


def first_diagnosis_per_visit(spark: SparkSession, root: str) -> DataFrame:
    """The first recorded diagnosis line of every visit, over all lines."""
    return cleaning.first_diagnosis_per_visit(raw_lines(spark, root))


def parse_ages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw age text to decimal years, or null when unreadable."""
    ages = raw_lines(spark, root).select("usia").distinct()
    return ages.select("usia", parse_age("usia").alias("age"))


def admission_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Indonesian admission weekday of every visit whose first line has a valid admission time."""
    std = cleaning.standardize_lines(raw_lines(spark, root))
    first = cleaning.dedup_first(std)
    ts = first.select("no_registrasi", parse_timestamp("tgl_masuk").alias("tgl_masuk")).filter(
        F.col("tgl_masuk").isNotNull()
    )
    return ts.withColumn("hari_masuk", weekday_name("tgl_masuk"))


def age_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Ages from separate year / month / day numbers, for every distinct 'y Th m Bl d Hr' text."""
    from stayflow.functions import age_from_parts as from_parts

    pattern = r"^([0-9]+) Th ([0-9]+) Bl ([0-9]+) Hr$"
    texts = raw_lines(spark, root).select("usia").filter(F.col("usia").rlike(pattern)).distinct()
    parts = texts.select(
        *[F.regexp_extract("usia", pattern, i).try_cast("int").alias(n) for i, n in ((1, "years"), (2, "months"), (3, "days"))]
    ).filter(F.col("years").isNotNull() & F.col("months").isNotNull() & F.col("days").isNotNull()).distinct()
    return parts.withColumn("age", from_parts("years", "months", "days"))


def describe_chapters(spark: SparkSession, root: str) -> DataFrame:
    """Chapter letter and description of every distinct diagnosis code."""
    from stayflow.operators.reports import describe_chapters as describe

    return describe(raw_lines(spark, root), read_table(spark, root, "icd_chapters"), "kode_icd")


def stay_classes(spark: SparkSession, root: str) -> DataFrame:
    """Stay class and its short and long names for each clean visit."""
    from stayflow.functions import class_label

    clean = clean_visits(spark, root)
    return clean.select(
        "no_registrasi",
        "los",
        config.LABEL,
        class_label(config.LABEL).alias("short_name"),
        class_label(config.LABEL, config.CLASS_LONG_NAMES).alias("long_name"),
    )


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Model input: keys, the seven features and the stay-class label of every clean visit."""
    clean = clean_visits(spark, root)
    return clean.select("rm", "no_registrasi", *config.FEATURES, config.LABEL)


