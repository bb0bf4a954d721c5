"""The classifier interface used by scoring jobs, independent of how a model was trained."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get, nullifzero

from sightmill.functions.columns import as_column, nested_literal

MAX_CLASSES = 100_000


class Classifier(ABC):
    """Base class for models with a label mapping: class index ``i`` maps to ``labels[i]``."""

    labels: Sequence[str]

    @abstractmethod
    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of per-class scores computed from ``features``.

        Null features produce null. The transformation is row-wise, so it also supports streaming.
        """

    def confidence(self, best_score: Column) -> Column:
        """Return the predicted class's probability, or its margin for non-probabilistic models."""
        return best_score

    def verdict(self, scores: Column | str) -> list[Column]:
        """Return the ``prediction``, ``predicted_label`` and ``confidence`` columns.

        Ties go to the lowest class index.
        """
        best_score = array_max(scores)
        prediction = (array_position(scores, best_score) - 1).cast("int")
        return [
            prediction.alias("prediction"),
            self.label_name(prediction).alias("predicted_label"),
            self.confidence(best_score).alias("confidence"),
        ]

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns from :meth:`verdict` to a DataFrame with ``features``."""
        return self.with_scores(df, "_scores").select(
            *df.columns, *self.verdict("_scores")
        )

    def label_index(self, label: Column | str = "label") -> Column:
        """Return the class index of a label, or null if the label is unknown."""
        position = array_position(
            nested_literal(self.labels, "array<string>"), as_column(label)
        )
        return (nullifzero(position) - 1).cast("int")

    def label_name(self, index: Column | str) -> Column:
        """Return the label of a class index, or null if the index is out of range."""
        return get(nested_literal(self.labels, "array<string>"), as_column(index))
