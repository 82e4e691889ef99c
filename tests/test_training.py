import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from stayflow import config
from stayflow.operators.resampled_estimator import ResampledEstimator


@pytest.fixture(scope="module")
def cells():
    """Made-up binned features of which only the first decides the class, with some noise."""
    random = np.random.default_rng(0)
    n_bins = np.array([40, 3, 1, 5])
    bins = np.stack([random.integers(0, n, 1500) for n in n_bins], axis=1)
    return bins, np.clip(bins[:, 0] // 14 + (random.random(1500) < 0.1), 0, 2), n_bins


def test_only_fits_see_synthetic_rows(spark):
    """Made-up visits, of which a tenth are long stays."""
    visits = spark.range(400).selectExpr("id as no_registrasi", "if(id % 10 = 0, 2, int(id % 2)) as los_kategori", "id % 90 + 0.5D as usia",
                                         *[f"int(id % {i + 2}) as {c}" for i, c in enumerate(config.CATEGORY_FEATURES)])
    seen = []

    class Recorder(DecisionTreeClassifier):
        def _fit(self, dataset):
            seen.append(dataset.groupBy(config.LABEL).agg(F.count(F.lit(1)), F.count(config.VISIT_KEY)).collect())
            return super()._fit(dataset)

    ready = VectorAssembler(inputCols=list(config.FEATURES), outputCol="features").transform(visits)
    assembled = [VectorAssembler(inputCols=list(config.FEATURES), outputCol="all"), Recorder(labelCol=config.LABEL, featuresCol="all")]
    model = ResampledEstimator(Pipeline(stages=assembled)).fit(ready)
    assert {r[0]: r[1:] for r in seen[0]}[2] == (100, 40)
    assert model.transform(ready).select(*ready.columns).exceptAll(ready).isEmpty() and model.transform(ready).count() == 400
    few = ready.where("los_kategori < 2 or no_registrasi = 0")
    assert ResampledEstimator(Recorder(labelCol=config.LABEL)).resampled(few).count() == few.count()
