"""Oversampling inside a fit: an estimator that rebalances what it trains on and nothing else."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow import config
from stayflow.operators import resampling
from stayflow.sources.store import stored


class ResampledEstimator(Estimator):
    """Fits any ``estimator`` on its rows plus synthetic rows of the class that is too rare.

    ``fit`` returns the inner estimator's own model. Rows that are scored or validated on, as by a
    ``CrossValidator`` around this estimator, therefore stay as they are. As a stage of a ``Pipeline`` resampling would change them too.

    The dataset needs the key, the label, the numeric ``age`` and the ``categories``; the synthetic rows have these
    columns only, null elsewhere, and a null key. A class with fewer than two rows is left as it is.
    """

    def __init__(self, estimator: Estimator, key: str = config.VISIT_KEY, label: str = config.LABEL, cls: int = config.LONG_CLASS,
                 factor: float = config.OVERSAMPLE_FACTOR, age: str = config.AGE_FEATURE,
                 categories: tuple[str, ...] = config.CATEGORY_FEATURES, seed: int = config.SEED):
        super().__init__()
        self.estimator, self.key, self.label, self.cls = estimator, key, label, cls
        self.factor, self.age, self.categories, self.seed = factor, age, categories, seed

    def resampled(self, dataset: DataFrame) -> DataFrame:
        """The rows that the inner estimator is fitted on."""
        rare = stored(dataset.where(F.col(self.label) == self.cls).select(self.key, self.label, self.age, *self.categories), "rare-class")
        n = rare.count()
        to_add = int(n * self.factor) - n
        if n < 2 or to_add < 1:
            return dataset
        scope = rare.withColumn("_scope", F.lit(0))
        neighbors = stored(resampling.mixed_neighbors(scope, self.key, self.age, self.categories, scope="_scope"), "neighbors")
        synthetic = resampling.smote_nc(scope, neighbors, scope.groupBy("_scope").agg(F.lit(to_add).alias("to_add")), self.key, self.label,
                                        self.cls, self.age, self.categories, seed=self.seed, scope="_scope")
        return dataset.unionByName(synthetic.select(self.label, self.age, *self.categories), allowMissingColumns=True)

    def _fit(self, dataset: DataFrame) -> Model:
        return self.estimator.fit(stored(self.resampled(dataset), "resampled"))
