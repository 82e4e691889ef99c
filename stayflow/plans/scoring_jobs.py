"""Scoring jobs: bulk scoring of uploaded requests and rescoring of clean visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow import config
from stayflow.functions import parse_age
from stayflow.operators import encoding, reports, scoring, trees
from stayflow.plans.cleaning_jobs import clean_visits
from stayflow.session import work_dir
from stayflow.sources import store
from stayflow.sources.tables import read_table


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_requests")


def fixed_vocabulary(spark: SparkSession, root: str) -> encoding.Vocabulary:
    return encoding.Vocabulary.from_frame(read_table(spark, root, "category_codes"))


def fixed_model(spark: SparkSession, root: str, model: str) -> trees.TreeEnsemble:
    return trees.load_ensemble(read_table(spark, root, "ensemble_nodes"), model)


def scored_requests(spark: SparkSession, root: str, model: str = config.BOOSTING) -> DataFrame:
    """Every request row scored with the fixed model (lazy)."""
    return scoring.score(requests(spark, root), fixed_vocabulary(spark, root), fixed_model(spark, root, model))


def score_records(spark: SparkSession, root: str, model: str = config.BOOSTING) -> DataFrame:
    """Bulk scoring: predicted class, probabilities and flags per request row, published as a table."""
    scored = scored_requests(spark, root, model).select(*scoring.SCORED_COLUMNS)
    path = store.write_version(scored, f"{work_dir(spark)}/scored_requests")
    return spark.read.parquet(path)


def bulk_score_export(spark: SparkSession, root: str, model: str = config.BOOSTING) -> DataFrame:
    """The downloadable bulk result, also written as a header CSV without an index column."""
    view = scoring.export_view(scored_requests(spark, root, model)).cache()
    # keep padding: the CSV writer trims values unless told not to
    csv_options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    store.write_version(view, f"{work_dir(spark)}/bulk_export", fmt="csv", **csv_options)
    # CSV cannot tell a null from an empty text, so the result is the exported view itself
    return view


def prediction_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many request rows fall in each predicted class, empty classes included."""
    return scoring.prediction_distribution(scored_requests(spark, root))


def batch_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per upload batch: rows scored, per predicted class, unseen categories and imputed ages."""
    return scoring.batch_summary(scored_requests(spark, root))


def rescore_clean_visits(spark: SparkSession, root: str, model: str = config.FOREST) -> DataFrame:
    """Every clean visit rescored with a fixed model, beside its actual stay class."""
    clean = clean_visits(spark, root)
    vocab = fixed_vocabulary(spark, root)
    encoded = clean.withColumns({f"_code_{f}": vocab.code_of(f, F.col(f)) for f in config.CATEGORY_FEATURES})
    inputs = ("usia",) + tuple(f"_code_{f}" for f in config.CATEGORY_FEATURES)
    scored = trees.with_probabilities(encoded, fixed_model(spark, root, model), inputs)
    return scored.select(
        "no_registrasi", F.col(config.LABEL).alias("actual"), "predicted", "prob_short", "prob_medium", "prob_long"
    )


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each request's six category texts as the model's integer codes (unseen -1)."""
    enc = encoding.encode(requests(spark, root), fixed_vocabulary(spark, root))
    return enc.select("request_id", *config.CATEGORY_FEATURES)


def decode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Encoded request codes turned back into display text ('-1' for unseen)."""
    vocab = fixed_vocabulary(spark, root)
    enc = encoding.encode(requests(spark, root), vocab).select("request_id", *config.CATEGORY_FEATURES)
    return encoding.decode(enc, vocab)


def unseen_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Request values the model never saw, per feature, with the rows carrying them."""
    return encoding.unseen_counts(requests(spark, root), fixed_vocabulary(spark, root))


def parse_ages_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request age text to years, 0.0 (imputed) when unreadable."""
    ages = requests(spark, root).select("usia").distinct()
    parsed = parse_age("usia")
    return ages.select("usia", F.coalesce(parsed, F.lit(0.0)).alias("age"), parsed.isNull().alias("imputed"))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five uploaded request rows by arrival time, then request id."""
    return reports.preview(requests(spark, root), ("received_at", "request_id"), 5)


def sample_rows(spark: SparkSession, root: str, n: int = 500, seed: int = config.SEED) -> DataFrame:
    """Exact-size seeded sample of distinct requests, for bounding attribution cost."""
    cols = ("request_id", "batch_id") + config.FEATURES
    return reports.sample_rows(requests(spark, root).select(*cols), "request_id", n, seed)
