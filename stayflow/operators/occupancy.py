"""Patients per ward and day, and the expected load of the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow import config
from stayflow.operators.reports import CLASS_COUNTS


def daily_ward_census(clean: DataFrame) -> DataFrame:
    """Per date and ward with a patient: patients held, patients admitted that day, and long stays among those held.

    A visit holds its place from the day of admission to ``los`` days later, both included. Arrivals
    and departures are summed per date first. Running totals over these events give the census, and
    dates without an event repeat the one before; so no visit is repeated for each of its days.
    """
    day, long = F.to_date("tgl_masuk"), (F.col(config.LABEL) == config.LONG_CLASS).cast("int")

    def event(date: Column, patients: int, admitted: int) -> Column:
        return F.struct(date.alias("tanggal"), F.lit(patients).alias("patients"), F.lit(admitted).alias("admitted"),
                        (patients * long).alias("long_stays"))

    events = F.array(event(day, 1, 1), event(F.date_add(day, F.col("los").cast("int") + 1), -1, 0))
    changes = clean.select("ruang_perawatan", F.inline(events)).groupBy("ruang_perawatan", "tanggal").agg(
        *[F.sum(c).alias(c) for c in ("patients", "admitted", "long_stays")])

    ward = Window.partitionBy("ruang_perawatan").orderBy("tanggal")
    held = changes.select(
        "ruang_perawatan", F.col("tanggal").alias("first"), F.lead("tanggal").over(ward).alias("next"), "admitted",
        *[F.sum(c).over(ward).alias(c) for c in ("patients", "long_stays")]).where("patients > 0")
    days = held.select("*", F.explode(F.sequence("first", F.date_sub("next", 1))).alias("tanggal"))
    admitted = F.when(F.col("tanggal") == F.col("first"), F.col("admitted")).otherwise(0).cast("long").alias("admitted")
    return days.select("tanggal", "ruang_perawatan", "patients", admitted, "long_stays")


def forecast_ward_load(load: DataFrame, ahead: int = 3, tested: int = 12, memory: int = 12) -> DataFrame:
    """Expected visits per month, ward and stay class for ``ahead`` months, and for the last ``tested`` months as a backtest.

    ``load`` holds monthly counts (:func:`stayflow.operators.reports.ward_load`). The prediction is the mean of the last ``memory``
    months before it, times a factor for the season. That factor is how busy the hospital as a whole was in the same
    calendar month of earlier years, against the twelve months before each, and is drawn towards 1 while there are
    few such years. Every tested month is thus predicted from earlier months alone. An empty table gives an empty result.
    """
    counts = load.select(
        "periode", "ruang_perawatan",
        F.inline(F.array(*[F.struct(F.lit(c).alias(config.LABEL), F.col(n).alias("n")) for c, n in zip(config.CLASSES, CLASS_COUNTS)])))
    month = F.substring("periode", 1, 4).cast("int") * 12 + F.substring("periode", 6, 2).cast("int") - 1
    counts = counts.withColumn("month", month).cache()  # as small as the monthly report; read three times below
    first, latest = counts.agg(F.min("month"), F.max("month")).first()
    if latest is None:
        first = latest = 0

    # the tables below have one row for each month, or for each month and series
    every_month = F.explode(F.sequence(F.lit(min(first, latest - tested + 1)), F.lit(latest + ahead))).alias("month")
    known = F.col("month").between(first, latest)
    earlier = Window.orderBy("month").rowsBetween(-12, -1)
    totals = counts.sparkSession.range(1).select(every_month).join(counts.groupBy("month").agg(F.sum("n").alias("n")), "month", "left")
    totals = totals.withColumn("n", F.when(known, F.coalesce("n", F.lit(0))))
    busy = F.when(F.count("n").over(earlier) == 12, F.try_divide("n", F.avg("n").over(earlier)))
    same_month = Window.partitionBy(F.col("month") % 12).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    years = F.count("busy").over(same_month)
    season = totals.select("month", busy.alias("busy")).select(
        "month", (1 + F.coalesce(F.avg("busy").over(same_month) - 1, F.lit(0.0)) * years / (years + 1)).alias("season"))

    series = ["ruang_perawatan", config.LABEL]
    filled = counts.select(*series).distinct().select("*", every_month).join(counts.drop("periode"), [*series, "month"], "left")
    filled = filled.withColumn("n", F.when(known, F.coalesce("n", F.lit(0))))
    mean = F.avg("n").over(Window.partitionBy(*series).orderBy("month").rowsBetween(-memory, -1))
    predicted = filled.withColumn("mean", F.coalesce(mean, F.lit(0.0))).where(F.col("month") > latest - tested).join(season, "month")
    periode = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    actual = F.when(F.col("month") <= latest, F.coalesce("n", F.lit(0))).cast("long")
    return predicted.select(periode.alias("periode"), *series, actual.alias("actual"), (F.col("mean") * F.col("season")).alias("predicted"))
