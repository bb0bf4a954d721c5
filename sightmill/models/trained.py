"""Classifiers trained with MLlib.

The estimator factories apply the project's default hyperparameters. Override them with keyword
arguments, using MLlib's parameter names.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, coalesce, col, lit, when

from sightmill.functions.columns import DEFAULT_SEED
from sightmill.models.classifier import Classifier
from sightmill.storage import require_only_expected_files

VECTOR_COLUMN = "vector"

# Default hyperparameters for each model type.
RANDOM_FOREST_PARAMS = {
    "numTrees": 10,
    "maxDepth": 5,
    "maxBins": 32,
    "impurity": "gini",
}
LOGISTIC_REGRESSION_PARAMS = {"maxIter": 10, "regParam": 0.3, "elasticNetParam": 0.8}
ONE_VS_REST_PARAMS = {"maxIter": 10, "tol": 1e-6, "fitIntercept": True}
GBT_PARAMS = {"maxIter": 10, "maxDepth": 5, "stepSize": 0.1}


def random_forest(seed: int = DEFAULT_SEED, **params) -> RandomForestClassifier:
    """Create a multiclass random forest estimator."""
    return RandomForestClassifier(seed=seed, **RANDOM_FOREST_PARAMS | params)


def logistic_regression(**params) -> LogisticRegression:
    """Create a multinomial elastic-net logistic regression that standardises its features."""
    return LogisticRegression(
        family="multinomial", **LOGISTIC_REGRESSION_PARAMS | params
    )


def boosted_trees(seed: int = DEFAULT_SEED, **params) -> GBTClassifier:
    """Create a binary gradient-boosted tree estimator. For multiclass, use :func:`one_vs_rest`."""
    return GBTClassifier(seed=seed, **GBT_PARAMS | params)


def one_vs_rest(binary: Estimator | None = None) -> OneVsRest:
    """Create a one-vs-rest estimator that predicts the class with the highest margin.

    The ``binary`` base classifier defaults to unregularised logistic regression.
    """
    binary = binary or LogisticRegression(**ONE_VS_REST_PARAMS)
    return OneVsRest(classifier=binary)


def standard_estimators() -> dict[str, Estimator]:
    """Return the three estimators that the comparison jobs train, keyed by name."""
    return {
        "forest": random_forest(),
        "logistic": logistic_regression(),
        "one_vs_rest": one_vs_rest(),
    }


class TrainedClassifier(Classifier):
    """A fitted ``PipelineModel`` with label indexer, classifier and label decoder stages."""

    def __init__(self, stages: PipelineModel):
        self.stages = stages
        self.labels = list(stages.stages[-1].getLabels())

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, labels: Sequence[str]
    ) -> "TrainedClassifier":
        """Fit on ``label`` and ``vector``; ``labels`` may include classes absent from the data."""
        indexer = StringIndexerModel.from_labels(list(labels), "label", "label_index")
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=list(labels)
        )
        classifier = (
            estimator.copy().setFeaturesCol(VECTOR_COLUMN).setLabelCol("label_index")
        )
        pipeline_model = Pipeline(stages=[indexer, classifier, decoder]).fit(train_df)
        # After training, a missing or unseen label must not stop a row from being scored.
        indexer.setHandleInvalid("keep")
        return cls(pipeline_model)

    @classmethod
    def load(cls, path: str) -> "TrainedClassifier":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the whole pipeline as one MLlib model, overwriting any existing model."""
        require_only_expected_files(SparkSession.active(), path, "metadata|stages")
        self.stages.write().overwrite().save(path)

    @property
    def model(self) -> Model:
        """The underlying MLlib classifier."""
        return self.stages.stages[1]

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add probabilities (margins for one-vs-rest), keeping ``vector`` for the next model."""
        if not isinstance(self.model, OneVsRestModel):
            scored_df = _apply_model(self.model, df, probability=output_col)
            scores = vector_to_array(output_col)
        else:
            # Apply each binary model in turn: OneVsRestModel.transform does not support streaming.
            margin_cols = [f"{output_col}_{i}" for i in range(len(self.model.models))]
            scored_df = df
            for binary_model, margin_col in zip(self.model.models, margin_cols):
                scored_df = _apply_model(binary_model, scored_df, margin=margin_col)
            scores = array(
                *(vector_to_array(margin_col)[1] for margin_col in margin_cols)
            )
        if "features" in df.columns:
            scores = when(col("features").isNotNull(), scores)
        return scored_df.select(
            *df.drop(VECTOR_COLUMN).columns, VECTOR_COLUMN, scores.alias(output_col)
        )


def _apply_model(
    model: Model, df: DataFrame, margin: str = "", probability: str = ""
) -> DataFrame:
    """Add only the requested MLlib output columns, plus ``vector`` if it is missing."""
    if VECTOR_COLUMN not in df.columns:
        # MLlib rejects null vectors, so substitute zeros. The caller nulls out those scores.
        zeros = array_repeat(lit(0).cast("float"), model.numFeatures)
        df = df.withColumn(VECTOR_COLUMN, array_to_vector(coalesce("features", zeros)))
    output_params = {
        model.rawPredictionCol: margin,
        model.probabilityCol: probability,
        model.predictionCol: "",
    }
    return model.transform(df, output_params)
