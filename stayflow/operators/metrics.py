"""Classification metrics over (model, actual, predicted) rows.

One aggregate per model (row count and, per class, true positives, predicted
and actual counts) feeds every metric, so the scored rows are read once no
matter how many metrics are reported. Any ratio with a zero denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow import config


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_stats(pred: DataFrame, model_col: str = "model", actual: str = "actual", predicted: str = "predicted",
                weight: str | None = None) -> DataFrame:
    """One row per model: rows, and per class c tp_c, pred_c, act_c.

    ``weight`` names a count column when each input row stands for several rows.
    """
    w = F.col(weight) if weight else F.lit(1)

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, w).otherwise(0)), F.lit(0)).cast("bigint")

    aggs = [total(F.lit(True)).alias("rows")]
    for c in config.CLASSES:
        aggs += [
            total((F.col(actual) == c) & (F.col(predicted) == c)).alias(f"tp_{c}"),
            total(F.col(predicted) == c).alias(f"pred_{c}"),
            total(F.col(actual) == c).alias(f"act_{c}"),
        ]
    return pred.groupBy(F.col(model_col).alias("model")).agg(*aggs)


def per_class(stats: DataFrame) -> DataFrame:
    """Model x class rows: precision, recall, f1 (unrounded), support, and whether the class occurs."""
    rows = []
    for c in config.CLASSES:
        p = _ratio(F.col(f"tp_{c}"), F.col(f"pred_{c}"))
        r = _ratio(F.col(f"tp_{c}"), F.col(f"act_{c}"))
        rows.append(
            F.struct(
                F.lit(c).alias("cls"),
                p.alias("precision"),
                r.alias("recall"),
                F.col(f"tp_{c}").alias("tp"),
                F.col(f"act_{c}").cast("bigint").alias("support"),
                ((F.col(f"act_{c}") > 0) | (F.col(f"pred_{c}") > 0)).alias("present"),
            )
        )
    out = stats.select("model", "rows", F.inline(F.array(*rows)))
    f1 = _ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def summary(stats: DataFrame) -> DataFrame:
    """Per model: accuracy, weighted precision / recall / F1 and macro F1 over present classes."""
    pc = per_class(stats)
    agg = pc.groupBy("model").agg(
        F.first("rows").alias("rows"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("precision") * F.col("support")).alias("_pw"),
        F.sum(F.col("recall") * F.col("support")).alias("_rw"),
        F.sum(F.col("f1") * F.col("support")).alias("_fw"),
        F.sum(F.when(F.col("present"), F.col("f1"))).alias("_fs"),
        F.count_if(F.col("present")).alias("n_classes"),
    )
    return agg.select(
        "model",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("correct").cast("bigint").alias("correct"),
        _ratio(F.col("correct"), F.col("rows")).alias("accuracy"),
        _ratio(F.col("_pw"), F.col("rows")).alias("precision_w"),
        _ratio(F.col("_rw"), F.col("rows")).alias("recall_w"),
        _ratio(F.col("_fw"), F.col("rows")).alias("f1_w"),
        _ratio(F.col("_fs"), F.col("n_classes")).alias("f1_macro"),
        F.col("n_classes").cast("int").alias("n_classes"),
    )


def accuracy(pred: DataFrame) -> DataFrame:
    return summary(class_stats(pred)).select("model", "rows", "correct", "accuracy")


def weighted_metrics(pred: DataFrame) -> DataFrame:
    return summary(class_stats(pred)).select("model", "precision_w", "recall_w", "f1_w")


def macro_f1(pred: DataFrame) -> DataFrame:
    return summary(class_stats(pred)).select("model", "f1_macro", "n_classes")


def evaluate(pred: DataFrame) -> DataFrame:
    return summary(class_stats(pred)).select("model", "accuracy", "precision_w", "recall_w", "f1_w", "f1_macro")


def per_class_metrics(pred: DataFrame, digits: int = 4) -> DataFrame:
    """Three rows per model, classes named, metrics rounded half-up to ``digits``."""
    from stayflow.functions import class_label

    pc = per_class(class_stats(pred))
    return pc.select(
        "model",
        F.col("cls").cast("int").alias("cls"),
        class_label("cls").alias("name"),
        F.round("precision", digits).alias("precision"),
        F.round("recall", digits).alias("recall"),
        F.round("f1", digits).alias("f1"),
        "support",
    )


def classification_report(pred: DataFrame) -> DataFrame:
    """Per model: class lines, then 'accuracy', 'macro avg' and 'weighted avg' lines, unrounded."""
    from stayflow.functions import class_label

    stats = class_stats(pred)
    pc = per_class(stats)
    class_lines = pc.select(
        "model", class_label("cls").alias("line"), "precision", "recall", "f1", "support", F.col("cls").alias("_o")
    )
    avg = pc.groupBy("model").agg(
        F.first("rows").cast("bigint").alias("rows"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        F.sum("tp").alias("correct"),
    )
    extra = avg.select(
        "model",
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("line"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), _ratio(F.col("correct"), F.col("rows")).alias("f1"),
                         F.col("rows").alias("support"), F.lit(3).alias("_o")),
                F.struct(F.lit("macro avg").alias("line"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1"), F.col("rows").alias("support"), F.lit(4).alias("_o")),
                F.struct(F.lit("weighted avg").alias("line"), _ratio(F.col("wp"), F.col("rows")).alias("precision"),
                         _ratio(F.col("wr"), F.col("rows")).alias("recall"), _ratio(F.col("wf"), F.col("rows")).alias("f1"),
                         F.col("rows").alias("support"), F.lit(5).alias("_o")),
            )
        ),
    )
    return class_lines.unionByName(extra).orderBy("model", "_o").drop("_o")


def confusion_counts(pred: DataFrame) -> DataFrame:
    """Nine rows per model, actual by predicted, empty cells 0."""
    stats = pred.groupBy("model").agg(
        *[
            F.count_if((F.col("actual") == a) & (F.col("predicted") == p)).alias(f"n_{a}_{p}")
            for a in config.CLASSES
            for p in config.CLASSES
        ]
    )
    cells = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"n_{a}_{p}").cast("bigint").alias("n"))
        for a in config.CLASSES
        for p in config.CLASSES
    ]
    return stats.select("model", F.inline(F.array(*cells)))


def confusion_rates(pred: DataFrame) -> DataFrame:
    """Confusion matrix normalised by actual class; 0 for an actual class without rows."""
    from pyspark.sql import Window

    counts = confusion_counts(pred)
    row_total = F.sum("n").over(Window.partitionBy("model", "actual"))
    return counts.select("model", "actual", "predicted", _ratio(F.col("n"), row_total).alias("rate"))


def recall_alert(pred: DataFrame, cls: int = config.LONG_CLASS, minimum: float = config.LONG_RECALL_MINIMUM) -> DataFrame:
    """Recall of ``cls`` per model (rounded half-up to 4 decimals) and whether it is below ``minimum``."""
    stats = class_stats(pred)
    recall = F.round(_ratio(F.col(f"tp_{cls}"), F.col(f"act_{cls}")), 4)
    return stats.select(
        "model", F.col(f"act_{cls}").cast("bigint").alias("support"), recall.alias("recall")
    ).withColumn("alert", F.col("recall") < minimum)


COMPARE_METRICS = (
    ("Accuracy", "accuracy"),
    ("Precision (weighted)", "precision_w"),
    ("Recall (weighted)", "recall_w"),
    ("F1-Score (weighted)", "f1_w"),
    ("F1-Score (macro)", "f1_macro"),
)


def compare_models(pred: DataFrame, models: tuple[str, ...] = config.MODEL_PRIORITY, digits: int = 4) -> DataFrame:
    """Five headline metrics as rows, one column per model (null for a model without rows)."""
    ev = evaluate(pred)
    long = ev.select(
        "model",
        F.inline(F.array(*[F.struct(F.lit(label).alias("metric"), F.lit(i).alias("_o"), F.round(col, digits).alias("value"))
                           for i, (label, col) in enumerate(COMPARE_METRICS)])),
    )
    grid = long.sparkSession.createDataFrame([(label, i) for i, (label, _) in enumerate(COMPARE_METRICS)], "metric string, _o int")
    wide = long.groupBy("metric").pivot("model", list(models)).agg(F.first("value"))
    return grid.join(wide, "metric", "left").orderBy("_o").select("metric", *[F.col(m).cast("double").alias(m) for m in models])


def select_best(scores: DataFrame, score_col: str = "f1_macro", priority: tuple[str, ...] = config.MODEL_PRIORITY) -> DataFrame:
    """The model with the highest score; on an exact tie the earlier model in ``priority``, then by name."""
    pos = F.array_position(F.array(*[F.lit(m) for m in priority]), F.col("model"))
    prio = F.when(pos > 0, pos).otherwise(F.lit(len(priority) + 1))
    return scores.orderBy(F.col(score_col).desc(), prio, F.col("model")).limit(1).select("model", score_col)
