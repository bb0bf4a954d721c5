"""Sparse feature matrices and bounded training samples for fitting classifiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from sightmill.common.joins import LookupTable
from sightmill.llm.batches import add_arrow_columns, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, dense: np.ndarray, row_ids: np.ndarray, hashes: np.ndarray, n_buckets: int
    ) -> Self:
        """Build rows of ``dense`` features followed by hashed term features.

        Term features are square-rooted term frequencies, so they have unit L2 norm in each row.
        """
        n_rows, n_dense = dense.shape
        buckets = (hashes % np.uint64(n_buckets)).astype(np.int64)
        flat_indices, counts = np.unique(
            row_ids * np.int64(n_buckets) + buckets, return_counts=True
        )
        rows, buckets = np.divmod(flat_indices, n_buckets)
        sqrt_tf = np.sqrt(counts / np.bincount(row_ids, minlength=n_rows)[rows])
        starts = np.repeat(np.searchsorted(rows, np.arange(n_rows)), n_dense)
        columns = np.insert(
            buckets + n_dense, starts, np.tile(np.arange(n_dense), n_rows)
        )
        return cls(
            lengths_to_offsets(np.bincount(rows, minlength=n_rows) + n_dense),
            columns.astype(np.int32),
            np.insert(sqrt_tf, starts, dense.ravel()).astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row. Its last axis spans all stored entries; no row may be empty."""
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)


def build_label_lookup(labels: DataFrame) -> LookupTable:
    """Build a lookup table of the mean ``label`` per ``doc_id``, ignoring nulls."""
    valid_df = labels.select("doc_id", col("label").cast("double")).dropna()
    return LookupTable(
        valid_df.groupBy("doc_id").agg(avg("label").alias("label")), "doc_id"
    )


def build_sample_filter(keys_df: DataFrame, max_rows: int) -> Column:
    """Build a filter matching the ``max_rows`` smallest distinct sampling keys (``lot``)."""
    smallest_keys_df = keys_df.select("lot").distinct().orderBy("lot").limit(max_rows)
    return col("lot") <= lit(smallest_keys_df.agg(F.max("lot")).first()[0]).cast(
        "bigint"
    )


def collect_features(
    sample_df: DataFrame,
    feature_fn: Callable[[pa.RecordBatch], SparseRows],
    input_cols: Sequence[str],
    *numeric_cols: Column,
) -> tuple[SparseRows, *tuple[np.ndarray, ...]]:
    """Collect the features and ``numeric_cols`` of a sample bounded by :func:`build_sample_filter`.

    Features are computed on the executors from the full texts. Rows are deduplicated and sorted
    by the sampling key ``lot``.
    """

    def compute_feature_arrays(batch: pa.RecordBatch) -> dict:
        features = feature_fn(batch)
        offsets = pa.array(features.offsets, pa.int32())
        return {
            "columns": pa.ListArray.from_arrays(offsets, features.columns),
            "values": pa.ListArray.from_arrays(offsets, features.values),
        }

    schema = "columns array<int>, values array<float>"
    inputs = {name: col(name) for name in input_cols}
    features_df = add_arrow_columns(
        sample_df.dropDuplicates(["lot"]), compute_feature_arrays, schema, **inputs
    )
    table = (
        features_df.select("lot", "columns", "values", *numeric_cols)
        .toArrow()
        .sort_by("lot")
    )
    features = SparseRows(
        lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy()),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")),
    )
    return features, *(column.to_numpy() for column in table.columns[3:])
