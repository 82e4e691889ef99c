"""JSON reports keyed by model: metrics, confusion matrices and feature importance.

A report is one JSON object whose keys are model names. It is built with one
small aggregate (one entry per model), written as a single text line, and read
back with ``from_json`` into a map that is exploded into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow import config
from stayflow.sources import store

METRICS_VALUE = (
    "struct<accuracy:double,precision:double,recall:double,f1:double,f1_macro:double,"
    "per_kelas:map<string,struct<precision:double,recall:double,f1:double,support:bigint>>>"
)
CONFUSION_VALUE = "array<array<bigint>>"
IMPORTANCE_VALUE = "map<string,double>"


def _write_keyed(df_key_value: DataFrame, base: str) -> str:
    obj = df_key_value.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("model", "value")))).alias("value"))
    return store.write_version(obj.coalesce(1), base, fmt="text")


def write_metrics_report(summary: DataFrame, per_class: DataFrame, base: str, digits: int = 4) -> str:
    """Metrics report: accuracy, weighted precision / recall / F1 as they are; macro F1 and per-class metrics rounded."""
    from stayflow.functions import class_label

    classes = per_class.groupBy("model").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    class_label("cls"),
                    F.struct(
                        F.round("precision", digits).alias("precision"),
                        F.round("recall", digits).alias("recall"),
                        F.round("f1", digits).alias("f1"),
                        F.col("support").cast("bigint").alias("support"),
                    ),
                )
            )
        ).alias("per_kelas")
    )
    value = summary.join(classes, "model").select(
        "model",
        F.struct(
            "accuracy",
            F.col("precision_w").alias("precision"),
            F.col("recall_w").alias("recall"),
            F.col("f1_w").alias("f1"),
            F.round("f1_macro", digits).alias("f1_macro"),
            "per_kelas",
        ).alias("value"),
    )
    return _write_keyed(value, base)


def write_confusion_report(counts: DataFrame, base: str) -> str:
    """Confusion matrices keyed by model, rows actual and columns predicted."""
    rows = counts.groupBy("model", "actual").agg(
        F.array(*[F.max(F.when(F.col("predicted") == p, F.col("n"))) for p in config.CLASSES]).alias("row")
    )
    value = rows.groupBy("model").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("actual", "row"))), lambda s: s["row"]).alias("value")
    )
    return _write_keyed(value, base)


def write_importance_report(importance: DataFrame, base: str, digits: int = 5) -> str:
    """Mean absolute attribution per feature, keyed by model, rounded to ``digits``."""
    value = importance.groupBy("model").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", F.round("importance", digits)))).alias("value")
    )
    return _write_keyed(value, base)


def _read_map(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", f"map<string,{value_type}>").alias("m"))
    return parsed.select(F.explode("m").alias("model", "value"))


def read_metrics_report(spark: SparkSession, path: str) -> DataFrame:
    """Per model and class: the stored metrics, with the headline metrics repeated per row."""
    m = _read_map(spark, path, METRICS_VALUE)
    return m.select(
        "model",
        F.col("value.accuracy").alias("accuracy"),
        F.col("value.precision").alias("precision_w"),
        F.col("value.recall").alias("recall_w"),
        F.col("value.f1").alias("f1_w"),
        F.col("value.f1_macro").alias("f1_macro"),
        F.explode("value.per_kelas").alias("kelas", "m"),
    ).select("*", "m.*").drop("m")


def read_confusion_report(spark: SparkSession, path: str) -> DataFrame:
    m = _read_map(spark, path, CONFUSION_VALUE)
    rows = m.select("model", F.posexplode("value").alias("actual", "row"))
    return rows.select("model", "actual", F.posexplode("row").alias("predicted", "n"))


def read_importance_report(spark: SparkSession, path: str) -> DataFrame:
    m = _read_map(spark, path, IMPORTANCE_VALUE)
    return m.select("model", F.explode("value").alias("feature", "importance"))


def read_reports(spark: SparkSession, metrics_path: str, confusion_path: str, importance_path: str) -> DataFrame:
    """All three reports as rows ``report, model, kelas, item, value``, one for each stored number."""
    names = F.array(*[F.lit(n) for n in config.CLASS_SHORT_NAMES])

    def rows(report: str, frame: DataFrame, kelas: Column, items: Column) -> DataFrame:
        return frame.select(F.lit(report).alias("report"), "model", kelas.alias("kelas"), F.inline(items))

    def items(source: str, fields: tuple[str, ...]) -> Column:
        return F.array(*[F.struct(F.lit(f).alias("item"), F.col(f"{source}.{f}").cast("double").alias("value")) for f in fields])

    stored = _read_map(spark, metrics_path, METRICS_VALUE)
    per_class = stored.select("model", F.explode("value.per_kelas").alias("kelas", "own"))
    confusion = read_confusion_report(spark, confusion_path)
    predicted = F.struct(F.element_at(names, F.col("predicted") + 1).alias("item"), F.col("n").cast("double").alias("value"))
    importance = read_importance_report(spark, importance_path)
    parts = [
        rows("metrik", stored, F.lit("Semua"), items("value", ("accuracy", "precision", "recall", "f1", "f1_macro"))),
        rows("metrik", per_class, F.col("kelas"), items("own", ("precision", "recall", "f1", "support"))),
        rows("cm", confusion, F.element_at(names, F.col("actual") + 1), F.array(predicted)),
        rows("shap", importance, F.lit("Semua"), F.array(F.struct(F.col("feature").alias("item"), F.col("importance").alias("value")))),
    ]
    return reduce(DataFrame.unionByName, parts)
