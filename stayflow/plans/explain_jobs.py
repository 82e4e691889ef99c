"""Attribution jobs: exact per-row TreeSHAP of the fixed models over all requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow import config
from stayflow.operators import explain, scoring
from stayflow.plans.scoring_jobs import fixed_model, fixed_vocabulary, requests
from stayflow.session import work_dir
from stayflow.sources import reports


def _distinct_inputs(spark: SparkSession, root: str) -> DataFrame:
    vocab = fixed_vocabulary(spark, root)
    distinct = requests(spark, root).dropDuplicates(["request_id"])
    return scoring.prepare_features(distinct, vocab)


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Per model, request, feature and class: the exact attribution and the base value."""
    prepared = _distinct_inputs(spark, root)
    parts = [
        explain.tree_shap(prepared, m, fixed_model(spark, root, m), "request_id", scoring.model_inputs())
        for m in config.MODEL_PRIORITY
    ]
    return parts[0].unionByName(parts[1])


def global_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute attribution per model and feature, also written as a JSON report."""
    imp = explain.global_importance(tree_shap(spark, root)).cache()
    reports.write_importance_report(imp, f"{work_dir(spark)}/reports/importance")
    return imp


def rank_features(spark: SparkSession, root: str) -> DataFrame:
    """Order of features by global importance within each model."""
    return explain.rank_features(explain.global_importance(tree_shap(spark, root)))


def explain_predictions(spark: SparkSession, root: str, model: str = config.BOOSTING) -> DataFrame:
    """Each request's seven feature contributions to its predicted class, labelled and ranked."""
    prepared = _distinct_inputs(spark, root)
    shown = {"_show_usia": F.col("age").cast("string")}
    for f in config.CATEGORY_FEATURES:
        shown[f"_show_{f}"] = F.when(F.col(f"_code_{f}") == config.UNSEEN_CODE, F.lit("-1")).otherwise(F.col(f))
    prepared = prepared.withColumns(shown)
    return explain.explain_rows(
        prepared, fixed_model(spark, root, model), "request_id", scoring.model_inputs(),
        tuple(shown),
    )
