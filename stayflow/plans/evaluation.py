"""Evaluation jobs over held-out predictions (holdout_scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import explain, metrics
from stayflow.plans import explain_jobs
from stayflow.session import work_dir
from stayflow.sources import reports, store
from stayflow.sources.tables import read_table


def holdout(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holdout_scores")


def accuracy_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Share of held-out rows each model classifies correctly."""
    return metrics.accuracy(holdout(spark, root))


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per model."""
    return metrics.weighted_metrics(holdout(spark, root))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per model and stay class."""
    return metrics.per_class_metrics(holdout(spark, root))


def macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean F1 over the classes that occur, per model."""
    return metrics.macro_f1(holdout(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Class lines plus accuracy, macro and weighted average lines per model."""
    return metrics.classification_report(holdout(spark, root))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dense 3x3 confusion matrix per model."""
    return metrics.confusion_counts(holdout(spark, root))


def confusion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix normalised by actual class per model."""
    return metrics.confusion_rates(holdout(spark, root))


def long_stay_recall_alert(spark: SparkSession, root: str) -> DataFrame:
    """Long-stay recall per model with the below-sixty-percent warning."""
    return metrics.recall_alert(holdout(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Five headline metrics as rows, one column per model."""
    return metrics.compare_models(holdout(spark, root))


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model to deploy: highest macro F1, boosting on a tie."""
    return metrics.select_best(metrics.macro_f1(holdout(spark, root)))


def evaluate_models(spark: SparkSession, root: str) -> DataFrame:
    """Whole evaluation job: headline metrics per model, plus the metrics and confusion reports."""
    return _evaluated(spark, root)[0]


def _evaluated(spark: SparkSession, root: str) -> tuple[DataFrame, str, str]:
    """Headline metrics, and where the metrics and confusion reports were written.

    The held-out rows are aggregated once per model; the JSON reports are built
    from that small aggregate and published under the work folder.
    """
    pred = holdout(spark, root)
    stats = metrics.class_stats(pred).cache()
    summary = metrics.summary(stats)
    base = work_dir(spark)
    written = reports.write_metrics_report(summary, metrics.per_class(stats), f"{base}/reports/metrics")
    confusion = reports.write_confusion_report(metrics.confusion_counts(pred), f"{base}/reports/confusion")
    return summary.select("model", "accuracy", "precision_w", "recall_w", "f1_w", "f1_macro"), written, confusion


def evaluation_reports(spark: SparkSession, root: str) -> DataFrame:
    """Writes the metric, confusion and importance reports of both models and reads all three back."""
    _, written, confusion = _evaluated(spark, root)
    importance = explain.global_importance(explain_jobs.tree_shap(spark, root))
    return reports.read_reports(spark, written, confusion,
                                reports.write_importance_report(importance, f"{work_dir(spark)}/reports/importance"))


def load_reports(spark: SparkSession, root: str) -> DataFrame:
    """The newest metric, confusion and importance reports as rows; they are written first where one is missing."""
    found = [store.latest_path(spark, f"{work_dir(spark)}/reports/{kind}") for kind in ("metrics", "confusion", "importance")]
    return reports.read_reports(spark, *found) if all(found) else evaluation_reports(spark, root)
