"""Pretrained classifiers loaded from tables of tree nodes or linear weights.

Each model is validated, then embedded in a column expression. Scoring needs no join or shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    get,
    lit,
    when,
    zip_with,
)

from sightmill.common.sizing import collect_bounded
from sightmill.functions.arrow import (
    matrix_to_list_array,
    list_array_to_matrix,
    scatter_with_nulls,
)
from sightmill.functions.columns import nested_literal
from sightmill.functions.vectors import rowwise_dot
from sightmill.models.classifier import MAX_CLASSES, Classifier
from sightmill.session import prepare_workers

MAX_FOREST_NODES = 1_000_000
MAX_WEIGHT_ROWS = 20_000

_LEAF = -1


class Forest(Classifier):
    """A decision tree ensemble that scores each class by summing its leaf probabilities.

    Nodes are stored as array literals and traversed by one small expression, so the query plan
    does not grow with the forest as it would with nested ``CASE`` expressions.
    """

    def __init__(self, nodes: Iterable[Row], labels: Sequence[str]):
        nodes = sorted(nodes, key=lambda node: (node.tree_no, node.node_no))
        node_index = {(node.tree_no, node.node_no): i for i, node in enumerate(nodes)}

        def get_child_index(node: Row, child_no: int) -> int:
            """Return the child's index. Leaves point to themselves, so extra steps are no-ops."""
            return node_index[
                node.tree_no, node.node_no if node.left_no == _LEAF else child_no
            ]

        try:
            self.roots = [
                node_index[tree, 0] for tree in sorted({node.tree_no for node in nodes})
            ]
            self.left = [get_child_index(node, node.left_no) for node in nodes]
            self.right = [get_child_index(node, node.right_no) for node in nodes]
        except KeyError as error:
            raise ValueError(f"the forest lacks (tree, node) {error}") from None
        if not nodes or any(len(node.class_shares) != len(labels) for node in nodes):
            raise ValueError("a forest needs nodes, each with one share per label")
        self.labels = list(labels)
        self.tested_feature = [node.feature_no for node in nodes]
        self.threshold = [node.threshold for node in nodes]
        self.shares = [node.class_shares for node in nodes]
        self.depth = self._depth([node.left_no == _LEAF for node in nodes])

    @classmethod
    def from_table(cls, nodes_df: DataFrame, labels: Sequence[str]) -> "Forest":
        """Load a forest from a ``forest_nodes`` table."""
        return cls(collect_bounded(nodes_df, MAX_FOREST_NODES, "forest nodes"), labels)

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        features = col("features")
        roots, left, right, split_features = (
            nested_literal(values, "array<int>")
            for values in (self.roots, self.left, self.right, self.tested_feature)
        )
        thresholds = nested_literal(self.threshold, "array<double>")
        class_probs = nested_literal(self.shares, "array<array<double>>")

        def descend(node: Column, _level: Column) -> Column:
            goes_left = get(features, split_features[node]) <= thresholds[node]
            return when(goes_left, left[node]).otherwise(right[node])

        def add_tree_scores(totals: Column, root: Column) -> Column:
            leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
            return zip_with(totals, class_probs[leaf], lambda total, prob: total + prob)

        zeros = array_repeat(lit(0.0), len(self.labels))
        scores = aggregate(roots, zeros, add_tree_scores)
        return df.withColumn(output_col, when(features.isNotNull(), scores))

    def confidence(self, best_score: Column) -> Column:
        """Return the predicted class's probability, averaged over the trees."""
        return best_score / len(self.roots)

    def _depth(self, is_leaf: Sequence[bool]) -> int:
        level = self.roots
        for depth in range(len(is_leaf)):
            split_nodes = [node for node in level if not is_leaf[node]]
            if not split_nodes:
                return depth
            level = {
                children[node]
                for node in split_nodes
                for children in (self.left, self.right)
            }
        raise ValueError("the nodes of a tree form a cycle")


class LinearModel(Classifier):
    """A multinomial or one-vs-rest model. A class's score is its intercept plus a dot product.

    The dot products run on Arrow batches, several times faster than ``aggregate(zip_with(...))``,
    which Spark interprets element by element.
    """

    def __init__(
        self, weights: np.ndarray, intercepts: np.ndarray, labels: Sequence[str]
    ):
        if weights.ndim != 2 or not len(weights) == len(intercepts) == len(labels):
            raise ValueError(
                "a linear model needs one intercept and one weight row per label"
            )
        self.weights = weights
        self.intercepts = intercepts
        self.labels = list(labels)

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        weights = self.weights
        intercepts = self.intercepts

        def score_batch(vectors: pa.Array) -> pa.Array:
            is_valid = (
                pc.list_value_length(vectors).fill_null(-1).to_numpy()
                == weights.shape[1]
            )
            matrix = list_array_to_matrix(vectors, is_valid).reshape(
                -1, 1, weights.shape[1]
            )
            return scatter_with_nulls(
                matrix_to_list_array(rowwise_dot(matrix, weights[None]) + intercepts),
                is_valid,
            )

        prepare_workers(df.sparkSession)
        return df.withColumn(
            output_col, arrow_udf(score_batch, "array<double>")("features")
        )


def load_label_dictionaries(labels_df: DataFrame) -> dict[str, list[str]]:
    """Load each model's labels from a ``model_labels`` table, ordered by class index."""
    rows = collect_bounded(labels_df, MAX_CLASSES, "model labels")
    return {
        name: [row.label for row in class_rows]
        for name, class_rows in _group_by_model(rows).items()
    }


def load_linear_models(
    weights_df: DataFrame, labels_by_model: Mapping[str, Sequence[str]]
) -> dict[str, LinearModel]:
    """Load every model in a ``linear_weights`` table, keyed by model name."""
    rows = collect_bounded(weights_df, MAX_WEIGHT_ROWS, "rows of weights")
    return {
        name: LinearModel(
            np.array([row.weights for row in class_rows], np.float64),
            np.array([row.intercept for row in class_rows], np.float64),
            labels_by_model[name],
        )
        for name, class_rows in _group_by_model(rows).items()
    }


def _group_by_model(rows: Iterable[Row]) -> dict[str, list[Row]]:
    rows_by_model = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.model, row.class_index)):
        if row.class_index != len(rows_by_model[row.model]):
            raise ValueError(
                f"classes of {row.model!r} must be numbered from 0 without gaps"
            )
        rows_by_model[row.model].append(row)
    return dict(rows_by_model)
