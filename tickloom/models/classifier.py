"""Train a binary classifier on earlier dates, save it, and evaluate it on a held-out date."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.ordered import OrderedGroups, window_sum
from tickloom.runtime.files import HadoopFileSystem
from tickloom.runtime.scratch import checkpoint

log = logging.getLogger(__name__)

_HASH_BUCKETS = 1 << 12
_REGULARIZATION = 1e-3
_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Classifier:
    """A logistic regression of the boolean ``label`` on numeric and text ``features``."""

    label: str
    features: Sequence[str]
    probability: str

    def train(self, examples: DataFrame, model_dir: str) -> None:
        """Fit the model and save it in ``model_dir``, which must not already contain one.

        Identical examples are deduplicated and weighted by their count. With low-cardinality
        features the examples are thus read once, however many iterations the fit takes.
        """
        label = F.col(self.label).cast("long").alias("label")
        # Laplace smoothing: one featureless example per class keeps the fit defined on any input.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).toDF("label")
        training = examples.select(*self.features, label).unionByName(
            prior, allowMissingColumns=True
        )
        weighted = checkpoint(training.groupBy(*training.columns).count())
        stages = [
            FeatureHasher(
                inputCols=list(self.features),
                outputCol="features",
                numFeatures=_HASH_BUCKETS,
            ),
            LogisticRegression(weightCol="count", regParam=_REGULARIZATION, tol=1e-4),
        ]
        Pipeline(stages=stages).fit(weighted).save(f"{model_dir}/model")

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add the positive-class probability predicted by the saved model."""
        scored = PipelineModel.load(f"{model_dir}/model").transform(df)
        positive_probability = vector_to_array("probability")[1]
        return scored.select(*df.columns, positive_probability.alias(self.probability))

    def quality(
        self, scored: DataFrame, baseline_col: str
    ) -> dict[str, dict[str, float | None]]:
        """Compute log loss and exact ROC AUC for the model and for a baseline column."""
        label, p = F.col(self.label), F.col("p")
        scorers = F.create_map(
            F.lit("model"), self.probability, F.lit("baseline"), baseline_col
        )
        stacked = scored.select(label, F.explode(scorers).alias("scorer", "p"))
        counts_by_score = stacked.groupBy("scorer", p).agg(
            F.count_if(label).cast("double").alias("yes"),
            F.count_if(~label).cast("double").alias("no"),
        )
        n_pos, n_neg = F.col("yes"), F.col("no")
        ranked = OrderedGroups.of(
            counts_by_score, ["scorer"], ["p"], sized_like=stacked
        )
        epsilon = F.lit(_MIN_PROBABILITY)
        loss = -n_pos * F.log(F.greatest(p, epsilon)) - n_neg * F.log(
            F.greatest(1 - p, epsilon)
        )
        concordant_pairs = F.sum(n_pos * (F.col("no_so_far") - n_neg / 2))
        metrics = (
            ranked.scan(no_so_far=window_sum(n_neg))
            .rows.groupBy("scorer")
            .agg(
                F.struct(
                    F.sum(n_pos + n_neg).cast("long").alias("n_examples"),
                    F.try_divide(concordant_pairs, F.sum(n_pos) * F.sum(n_neg)).alias(
                        "auc"
                    ),
                    (F.sum(loss) / F.sum(n_pos + n_neg)).alias("log_loss"),
                )
            )
        )
        return {scorer: values.asDict() for scorer, values in metrics.collect()}


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, object]
) -> None:
    """Log a model's held-out figures and keep them beside it as ``quality.json``."""
    log.info("held-out quality of %s: %s", model_dir, metrics)
    HadoopFileSystem(spark, model_dir).write_text(
        f"{model_dir}/quality.json", json.dumps(metrics)
    )
