"""Descriptive reports over clean visits and request uploads.

Every report is a partial + final aggregate; only a handful of rows (months,
classes, chapters) ever reach a single partition, and only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow import config
from stayflow.functions import class_label, month_period, period_label


CLASS_COUNTS = ("n_pendek", "n_sedang", "n_panjang")


def _class_counts() -> list[Column]:
    return [F.count_if(F.col(config.LABEL) == c).alias(n) for c, n in zip(config.CLASSES, CLASS_COUNTS)]


def with_period(clean: DataFrame) -> DataFrame:
    return clean.withColumn("periode", month_period("tgl_masuk"))


def ward_load(clean: DataFrame) -> DataFrame:
    """Per admission month and ward: clean visits with short, medium and long stays."""
    return (
        with_period(clean)
        .groupBy("periode", "ruang_perawatan")
        .agg(*_class_counts())
    )


def filter_period(by_month: DataFrame, periode: str | None = None) -> DataFrame:
    """Rows of one month, the latest present by default; for reports that hold few rows a month."""
    chosen = F.max("periode").over(Window.partitionBy(F.lit(0))) if periode is None else F.lit(periode)
    return by_month.select("*", chosen.alias("_chosen")).where("periode = _chosen").drop("_chosen")


def latest_month_ward_load(clean: DataFrame) -> DataFrame:
    """Ward load of the most recent admission month only, with its Indonesian label."""
    return filter_period(ward_load(clean)).select(
        "periode", period_label("periode").alias("month_label"), "ruang_perawatan", "n_pendek", "n_sedang", "n_panjang"
    )


def capacity_of_month(clean: DataFrame, periode: str | None = None, alert_share: float = config.LONG_SHARE_ALERT) -> DataFrame:
    """Ward load of one month (the latest by default) with the month's headline figures in every row.

    The figures are totals over the wards' own counts, so the visits are read once. A month without visits gives no rows.
    """
    days = with_period(clean).groupBy("periode", "ruang_perawatan").agg(*_class_counts(), F.sum("los").alias("_days"))
    month = Window.partitionBy("periode")
    visits = F.sum(F.col("n_pendek") + F.col("n_sedang") + F.col("n_panjang")).over(month)
    figures = filter_period(days, periode).select(
        "periode", "ruang_perawatan", *CLASS_COUNTS, visits.alias("visits"), (F.sum("_days").over(month) / visits).alias("mean_los"),
        F.sum("n_panjang").over(month).alias("long_stays"))
    return figures.withColumn("alert", F.col("long_stays") / F.col("visits") > alert_share)


def period_kpis(clean: DataFrame, alert_share: float = config.LONG_SHARE_ALERT) -> DataFrame:
    """Per month: visits, mean stay, long stays and an alert when their share exceeds ``alert_share``."""
    agg = with_period(clean).groupBy("periode").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("los").alias("mean_los"),
        F.count_if(F.col(config.LABEL) == config.LONG_CLASS).alias("long_stays"),
    )
    return agg.withColumn("alert", (F.col("long_stays") / F.col("visits")) > F.lit(alert_share))


def list_periods(clean: DataFrame) -> DataFrame:
    """Distinct admission months with Indonesian labels; the latest is flagged.

    The flag is a window over the distinct months only (one row per month).
    """
    months = with_period(clean).select("periode").distinct()
    latest = F.max("periode").over(Window.partitionBy(F.lit(0)))
    return months.select(
        "periode", period_label("periode").alias("label"), (F.col("periode") == latest).alias("is_latest")
    )


def stay_summary(clean: DataFrame) -> DataFrame:
    """Count, mean, exact median, min, max of stay and visits at the maximum.

    Stays are first counted per value (at most a few dozen distinct stays), so
    the median and the count at the maximum are exact without a global sort.
    """
    per_value = clean.groupBy("los").agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.sum("n").cast("bigint").alias("visits"),
        (F.sum(F.col("los").cast("bigint") * F.col("n")) / F.sum("n")).alias("mean_los"),
        F.percentile(F.col("los"), F.lit(0.5), F.col("n")).cast("double").alias("median_los"),
        F.min("los").cast("int").alias("min_los"),
        F.max("los").cast("int").alias("max_los"),
        F.max_by("n", "los").cast("bigint").alias("n_at_max"),
    )


def class_distribution(clean: DataFrame) -> DataFrame:
    """Visits per stay class present, as counts and percentages (2 decimals)."""
    counts = clean.filter(F.col(config.LABEL).isNotNull()).groupBy(config.LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        F.col(config.LABEL).cast("int").alias(config.LABEL),
        class_label(config.LABEL).alias("name"),
        F.col("n").cast("bigint").alias("n"),
        F.round(F.col("n") * 100.0 / total, 2).alias("pct"),
    )


def chapter_counts(clean: DataFrame) -> DataFrame:
    """Visits per diagnosis chapter (nulls left out); the perinatal chapter is flagged."""
    return (
        clean.filter(F.col("bab_diagnosis").isNotNull())
        .groupBy("bab_diagnosis")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .withColumn("perinatal", F.col("bab_diagnosis") == config.PERINATAL_CHAPTER)
    )


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``, ties by value; rank 1..k."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(col).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col).asc()))
    return top.select(rank.cast("int").alias("rank"), col, "n")


def describe_chapters(codes: DataFrame, chapters: DataFrame, code_col: str = "kode_icd") -> DataFrame:
    """Each distinct code's chapter letter and its description (the letter when unlisted)."""
    from stayflow.functions import code_chapter, strip_text

    distinct = codes.select(strip_text(code_col).alias(code_col)).distinct()
    with_ch = distinct.withColumn("chapter", code_chapter(code_col))
    lookup = chapters.select(F.col("chapter").alias("_ch"), "description")
    return with_ch.join(lookup, with_ch["chapter"] == lookup["_ch"], "left").select(
        code_col, "chapter", F.when(F.col("chapter").isNotNull(), F.coalesce("description", "chapter")).alias("description")
    )


def preview(df: DataFrame, order_by: tuple[str, ...], n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order_by`` with their position 1..n."""
    head = df.orderBy(*order_by).limit(n)
    pos = F.row_number().over(Window.orderBy(*order_by))
    return head.select(pos.cast("int").alias("pos"), *df.columns)


def sample_rows(df: DataFrame, key: str, n: int = 500, seed: int = config.SEED) -> DataFrame:
    """Exactly min(n, distinct keys) rows without replacement, chosen by a seeded hash of the key.

    The hash depends only on (seed, key), so the same rows come out under any
    partitioning; the top-n is a distributed TakeOrderedAndProject.
    """
    distinct = df.dropDuplicates([key])
    h = F.xxhash64(F.lit(seed), F.col(key))
    return distinct.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
