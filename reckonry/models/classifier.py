"""Logistic regression trained on aggregated feature combinations instead of individual rows.

With bucketed features, identical rows can be grouped and counted first. The optimiser then iterates over a small
weighted table with exactly the same optimum, and the full dataset is scanned only once.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, transform

from reckonry.runtime.scratch import materialize_measured, temporary_folder
from reckonry.sources.store import Draft, Version


@dataclass(frozen=True)
class Classifier:
    """Predicts the ``target`` column as one of ``classes``. The model is saved in a store under ``name``.

    String features are hashed, so there is no vocabulary to collect and unseen categories are handled safely.
    """

    name: str
    target: str
    classes: tuple[str, ...]
    features: tuple[str, ...]
    hash_buckets: int = 4096
    regularisation: float = 0.002
    max_iterations: int = 25

    def train(self, draft: Draft, examples: DataFrame) -> None:
        """Fit and save the model. With no examples, no model is saved and scoring returns uniform probabilities."""
        label = (array_position(lit(list(self.classes)), col(self.target)) - 1).cast(
            "double"
        )
        aggregated = (
            examples.groupBy(*self.features, label.alias("label"))
            .count()
            .filter("label >= 0")
        )
        pipeline = Pipeline(
            stages=[
                FeatureHasher(
                    inputCols=list(self.features),
                    outputCol="features",
                    numFeatures=self.hash_buckets,
                ),
                LogisticRegression(
                    weightCol="count",
                    regParam=self.regularisation,
                    maxIter=self.max_iterations,
                ),
            ]
        )
        draft.withdraw(self.name)
        with temporary_folder(draft.store.spark, "training") as scratch:
            weighted_examples, metrics = materialize_measured(
                aggregated, scratch, cells=count("*")
            )
            if metrics["cells"]:
                pipeline.fit(weighted_examples).save(draft.new_folder(self.name))

    def score(self, version: Version, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` column, ordered like ``classes``, using the model saved in ``version``."""
        if self.name not in version.folders:
            return df.withColumn(
                "probabilities", lit([1 / len(self.classes)] * len(self.classes))
            )
        scored = PipelineModel.load(version.folder(self.name)).transform(df)
        # Round off the floating-point noise caused by nondeterministic summation order during training.
        rounded = transform(
            vector_to_array("probability"), lambda probability: F.round(probability, 6)
        )
        return scored.select(*df.columns, rounded.alias("probabilities"))
