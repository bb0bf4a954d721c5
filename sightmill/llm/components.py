"""Connected components for edge DataFrames and for small in-memory graphs."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from sightmill.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to its component's root, the smallest id in the component.

    ``edges`` links each ``doc_id`` to a smaller ``parent``. In the result, ``parent`` is the root,
    and the roots themselves have no row.

    Each iteration has two steps. First, each document keeps only its smallest parent and links its
    other parents to that one. Then every edge is redirected to its grandparent (pointer jumping).
    The number of iterations is roughly logarithmic in the longest path. Nothing is grouped by
    parent, and adaptive query execution splits the join when a parent key is skewed.
    """
    doc_id = col("doc_id")
    parent = col("parent")
    min_parent = col("least")
    while True:
        is_min_parent = parent == min_parent
        merged = store(
            edges.select(doc_id, parent)
            .distinct()
            .withColumn("least", F.min(parent).over(Window.partitionBy(doc_id)))
            .select(
                when(is_min_parent, doc_id).otherwise(parent), min_parent, is_min_parent
            )
            .toDF("doc_id", "parent", "is_own")
        )
        parents = merged.filter("is_own").select(
            doc_id.alias("parent"), parent.alias("grandparent")
        )
        has_changed = ~col("is_own") | col("grandparent").isNotNull()
        edges = store(
            merged.join(parents.hint("merge"), "parent", "left")
            .select(doc_id, coalesce("grandparent", parent), has_changed)
            .toDF("doc_id", "parent", "has_changed")
        )
        if not edges.filter("has_changed").count():
            return edges.drop("has_changed")


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component.

    ``adjacency`` must be a symmetric boolean matrix.
    """
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        np.minimum.at(min_roots, roots, min_roots)
        roots = min_roots[min_roots]
