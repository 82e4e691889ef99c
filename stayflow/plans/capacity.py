"""Capacity and descriptive reports over clean visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import occupancy, reports
from stayflow.plans.cleaning_jobs import clean_visits


def monthly_ward_load(spark: SparkSession, root: str) -> DataFrame:
    """Per admission month and ward: clean visits with short, medium and long stays."""
    return reports.ward_load(clean_visits(spark, root))


def latest_month_ward_load(spark: SparkSession, root: str) -> DataFrame:
    """Ward load by stay class for the most recent admission month."""
    return reports.latest_month_ward_load(clean_visits(spark, root))


def capacity_for_month(spark: SparkSession, root: str, periode: str | None = "2024-03") -> DataFrame:
    """Headline figures and ward load of one admission month, the latest one if none is given."""
    return reports.capacity_of_month(clean_visits(spark, root), periode)


def daily_ward_census(spark: SparkSession, root: str) -> DataFrame:
    """Patients in each ward on every calendar day, with arrivals and long stays."""
    return occupancy.daily_ward_census(clean_visits(spark, root))


def forecast_ward_load(spark: SparkSession, root: str) -> DataFrame:
    """Expected visits per ward and stay class for the coming three months, with a year of backtest."""
    return occupancy.forecast_ward_load(monthly_ward_load(spark, root))


def period_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly visits, mean stay, long stays and the long-stay alert."""
    return reports.period_kpis(clean_visits(spark, root))


def list_periods(spark: SparkSession, root: str) -> DataFrame:
    """Admission months present, with Indonesian labels and the latest flagged."""
    return reports.list_periods(clean_visits(spark, root))


def stay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median, range of stay and visits at the maximum stay."""
    return reports.stay_summary(clean_visits(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Visits per stay class, as counts and percentages."""
    return reports.class_distribution(clean_visits(spark, root))


def chapter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits per diagnosis chapter, perinatal chapter flagged."""
    return reports.chapter_counts(clean_visits(spark, root))


def top_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent diagnosis codes among clean visits."""
    return reports.top_values(clean_visits(spark, root), "kode_diagnosis", 10)
