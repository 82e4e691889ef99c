import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (text, lang, source); ids count from 0."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (t, "en", "web") for t in texts]
        return spark.createDataFrame([(i, *row, None) for i, row in enumerate(rows)], SCHEMA).withColumn(
            "n_chars", F.length("text").cast("long"))

    return make


@pytest.fixture(scope="session")
def words():
    """Distinct invented words."""
    return [a + b + c for a in ("ba", "ko", "li", "mu", "re", "so", "ta", "vi") for b in ("den", "fol", "gar", "hum", "nis") for c in ("", "ka", "lo", "pe")]
