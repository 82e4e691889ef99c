"""Cleaning: raw diagnosis lines to one clean, labelled row per visit.

Stages, in order: standardise (strip text, rename), keep medically approved
discharges, parse times and keep stays of 0-19 days, keep the first surviving
line of each visit, drop visits without ward / care type / arrival mode, drop
visits whose age cannot be read, then derive chapter, weekday and stay class.

The plan has one exchange, on the visit key, for the first-line window. Filters
that do not depend on the visit key run before it, so the shuffle carries only
surviving lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow import config
from stayflow.functions import (
    code_chapter,
    matches_anywhere,
    normalize_columns,
    parse_age,
    parse_timestamp,
    stay_class,
    stay_days,
    strip_strings,
    weekday_name,
)

LINE_ORDER = ("exported_at", "src_file", "src_row")
STAGES = ("loaded", "status", "stay_range", "dedup", "missing", "age")

CLEAN_COLUMNS = (
    "rm", "no_registrasi", "tgl_masuk", "usia", "jenis_kelamin", "kode_diagnosis", "diagnosa",
    "bab_diagnosis", "ruang_perawatan", "jenis_perawatan", "cara_datang", "hari_masuk", "los",
    "los_kategori",
)


def standardize_lines(raw: DataFrame) -> DataFrame:
    """Strip every text value and give columns their clean names."""
    return strip_strings(normalize_columns(raw, config.RAW_RENAMES))


def approved(status: Column | str = "status_keluar") -> Column:
    """Medically approved discharge: the status mentions it anywhere, any case."""
    return matches_anywhere(status, config.APPROVED_STATUS)


def with_stay(df: DataFrame) -> DataFrame:
    """Add parsed admission / discharge times (replacing the text) and whole days stayed."""
    return (
        df.withColumn("tgl_masuk", parse_timestamp("tgl_masuk"))
        .withColumn("tgl_keluar", parse_timestamp("tgl_keluar"))
        .withColumn("los", stay_days("tgl_masuk", "tgl_keluar"))
    )


def stay_in_range(lo: int = config.STAY_MIN_DAYS, hi: int = config.STAY_MAX_DAYS) -> Column:
    """Both times valid and lo <= los <= hi (null fails)."""
    return F.coalesce(F.col("los").between(lo, hi), F.lit(False))


def first_line_rank(key: str = config.VISIT_KEY, order: tuple[str, ...] = LINE_ORDER, *extra_keys: str) -> Column:
    """Position of a line within its visit by export time, file and row."""
    w = Window.partitionBy(key, *extra_keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return F.row_number().over(w)


def dedup_first(df: DataFrame, key: str = config.VISIT_KEY, order: tuple[str, ...] = LINE_ORDER) -> DataFrame:
    """Keep the first line of each ``key`` by ``order``; verbatim copies collapse."""
    return df.withColumn("_rn", first_line_rank(key, order)).filter(F.col("_rn") == 1).drop("_rn")


def has_required(cols: tuple[str, ...] = config.REQUIRED_CATEGORIES) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def derive_visit(kept: DataFrame, *also: Column) -> DataFrame:
    """Project a kept line (with times, los and parsed age) to the clean visit columns, and ``also`` those given."""
    return kept.select(
        F.col("rm"),
        F.col("no_registrasi"),
        F.col("tgl_masuk"),
        F.col("age").alias("usia"),
        F.col("jenis_kelamin"),
        F.col("kode_diagnosis"),
        F.col("diagnosa"),
        code_chapter("kode_diagnosis").alias("bab_diagnosis"),
        F.col("ruang_perawatan"),
        F.col("jenis_perawatan"),
        F.col("cara_datang"),
        weekday_name("tgl_masuk").alias("hari_masuk"),
        F.col("los"),
        stay_class("los").alias("los_kategori"),
        *also,
    )


def clean_admissions(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain: one clean, labelled row per surviving visit."""
    lines = with_stay(standardize_lines(raw).filter(approved())).filter(stay_in_range())
    kept = dedup_first(lines)
    aged = kept.filter(has_required()).withColumn("age", parse_age("usia_raw", stripped=True)).filter(F.col("age").isNotNull())
    return derive_visit(aged)


def annotate_lines(raw: DataFrame) -> DataFrame:
    """Every standardised line with its stage flags and the first stage that drops it.

    ``stage`` is null for the kept line of a clean visit, else one of 'status',
    'stay_range', 'dedup', 'missing', 'age'. Copies of a kept line are 'dedup'.
    """
    std = with_stay(standardize_lines(raw))
    flagged = std.withColumn("status_ok", approved()).withColumn(
        "stay_ok", F.col("status_ok") & stay_in_range()
    )
    ranked = flagged.withColumn("_rn", first_line_rank(config.VISIT_KEY, LINE_ORDER, "stay_ok"))
    kept = F.col("stay_ok") & (F.col("_rn") == 1)
    with_flags = (
        ranked.withColumn("kept", kept)
        .withColumn("missing_ok", kept & has_required())
        .withColumn("age", parse_age("usia_raw", stripped=True))
        .withColumn("age_ok", F.col("missing_ok") & F.col("age").isNotNull())
        .drop("_rn")
    )
    stage = (
        F.when(~F.col("status_ok"), "status")
        .when(~F.col("stay_ok"), "stay_range")
        .when(~F.col("kept"), "dedup")
        .when(~F.col("missing_ok"), "missing")
        .when(~F.col("age_ok"), "age")
    )
    return with_flags.withColumn("stage", stage)


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each stage: loaded, status, stay_range, dedup, missing, age.

    One pass over the annotated lines and one aggregate; the six counts are
    unpivoted into rows.
    """
    ann = annotate_lines(raw)
    counts = ann.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("status_ok")).alias("status"),
        F.count_if(F.col("stay_ok")).alias("stay_range"),
        F.count_if(F.col("kept")).alias("dedup"),
        F.count_if(F.col("missing_ok")).alias("missing"),
        F.count_if(F.col("age_ok")).alias("age"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.col(name).cast("bigint").alias("rows"))
            for i, name in enumerate(STAGES)
        ]
    )
    return counts.select(F.inline(rows))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that does not become a clean visit row, with the stage that removed it."""
    return annotate_lines(raw).filter(F.col("stage").isNotNull()).select(
        "src_file", "src_row", "no_registrasi", "stage"
    )


def first_diagnosis_per_visit(raw: DataFrame) -> DataFrame:
    """The first recorded line of each visit (no filters), with its visit's distinct line count."""
    std = standardize_lines(raw)
    first = F.min(F.struct(*[F.col(c) for c in LINE_ORDER], F.col("kode_diagnosis")))
    return std.groupBy("no_registrasi").agg(
        first.alias("f"), F.count_distinct("src_file", "src_row").alias("n_lines")
    ).select(
        "no_registrasi",
        F.col("f.src_file").alias("src_file"),
        F.col("f.src_row").alias("src_row"),
        F.col("f.kode_diagnosis").alias("kode_icd"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
    )
