"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``n_lists`` slices. Each slice produces one list of partial scores
per query, and a candidate's score is the sum of its partial scores across all lists.

1. Each candidate shard scores the top candidates of its lists. The k-th best of these across all
   shards is a safe cutoff: it is a lower bound on the true k-th best score.
2. The cutoff is sent to every shard. A candidate can reach it only if one of its partial scores
   reaches the uniform threshold ``cutoff / n_lists``, so all other candidates are pruned.
3. The remaining candidates' partial scores are summed, and the exact scores are ranked.

A candidate's partial scores are all in one shard, so the last two phases need no shuffle between
them, and a shard emits at most k rows per query regardless of ties. Queries are cogrouped with
shards in blocks of bounded size; neither side is collected or broadcast in full.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from sightmill.common.ordering import top_n_per_group
from sightmill.common.sizing import get_target_partitions
from sightmill.llm.tables import store
from sightmill.session import prepare_workers

# Target number of vector components per candidate shard or query block.
COMPONENTS_PER_BLOCK = 2**21

_SCORE_BATCH_SIZE = 2**20
_INT64_INFO = np.iinfo(np.int64)
_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if any is null, infinite or NaN."""
    values = vector.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(values, lambda x: floor(scale * x)))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int = 10, n_lists: int = 2
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded, and scores
    are clamped to the bigint range. If either input is empty, the result is empty.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and n_lists must be at least 1")
    spark = queries.sparkSession
    prepare_workers(spark)
    queries, n_blocks = _assign_blocks(queries, at_least=1)
    shards, n_shards = _assign_blocks(
        candidates, at_least=spark.sparkContext.defaultParallelism
    )

    def run_search_pass(
        candidate_filter: Callable[[_PartialScoreLists], np.ndarray],
        queries_df: DataFrame,
    ) -> DataFrame:
        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, candidate_filter, k, n_lists)

        blocks = _group_by_tile(queries_df, "block", "shard", n_shards)
        hits_df = blocks.cogroup(
            _group_by_tile(shards, "shard", "block", n_blocks)
        ).applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
        return top_n_per_group(hits_df, ["query_id"], [desc("score"), "vec_id"], k)

    no_cutoff = {"cutoff": lit(_INT64_INFO.min), "cutoff_id": lit(_INT64_INFO.max)}
    initial_hits_df = run_search_pass(
        lambda lists: lists.heads(k), queries.withColumns(no_cutoff)
    )
    kth_hit_df = initial_hits_df.filter(col("rank") == k).select(
        "query_id", "score", "vec_id"
    )
    cutoffs_df = store(kth_hit_df.toDF("vec_id", "cutoff", "cutoff_id"))
    queries_with_cutoffs_df = queries.join(cutoffs_df, "vec_id", "left").withColumns(
        {name: coalesce(name, default) for name, default in no_cutoff.items()}
    )
    top_k_df = run_search_pass(
        _PartialScoreLists.above_uniform_threshold, queries_with_cutoffs_df
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _PartialScoreLists:
    """One shard's partial scores for a batch of queries, indexed by list, query and candidate."""

    entries: np.ndarray
    candidate_ids: np.ndarray
    query_ids: np.ndarray
    cutoffs: np.ndarray
    cutoff_ids: np.ndarray

    def heads(self, k: int) -> np.ndarray:
        """Return a mask of each list's top ``k + 1`` candidates, as one may be the query itself."""
        n_top = min(k + 1, len(self.candidate_ids))
        mask = np.zeros(self.entries.shape[1:], bool)
        for scores in self.entries:
            np.put_along_axis(
                mask, np.argpartition(scores, -n_top)[:, -n_top:], True, axis=1
            )
        return mask

    def above_uniform_threshold(self) -> np.ndarray:
        """Return a mask of candidates with any partial score of at least ``cutoff // n_lists``."""
        thresholds = self.cutoffs // len(self.entries)
        has_no_cutoff = self.cutoffs == _INT64_INFO.min
        return (self.entries >= thresholds[:, None]).any(axis=0) | has_no_cutoff[
            :, None
        ]

    def resolve(self, mask: np.ndarray, k: int) -> np.ndarray:
        """Score the candidates in ``mask``; return each query's top ``k`` that meet its cutoff."""
        query_idx, candidate_idx = np.nonzero(mask)
        totals = self.entries[:, query_idx, candidate_idx].sum(axis=0)
        scores = totals.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        ids = self.candidate_ids[candidate_idx]
        cutoffs = self.cutoffs[query_idx]
        meets_cutoff = (scores > cutoffs) | (scores == cutoffs) & (
            ids <= self.cutoff_ids[query_idx]
        )
        hits = np.stack([self.query_ids[query_idx], ids, scores])
        hits = hits[:, meets_cutoff & (ids != hits[0])]
        hits = hits[:, np.lexsort([hits[1], ~hits[2], hits[0]])]
        return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]


def _search_tile(
    block: pa.Table,
    shard: pa.Table,
    candidate_filter: Callable[[_PartialScoreLists], np.ndarray],
    k: int,
    n_lists: int,
) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if len(block) and len(shard):
        queries, candidates = _to_aligned_matrices(block["vector"], shard["vector"])
        slices = list(
            zip(*(np.array_split(m, n_lists, axis=1) for m in (queries, candidates)))
        )
        candidate_ids = shard["vec_id"].to_numpy()
        query_columns = [
            block[name].to_numpy() for name in ("vec_id", "cutoff", "cutoff_id")
        ]
        batch_size = max(1, _SCORE_BATCH_SIZE // (len(shard) * n_lists))
        for start in range(0, len(block), batch_size):
            rows = slice(start, start + batch_size)
            partial_scores = np.stack([left[rows] @ right.T for left, right in slices])
            lists = _PartialScoreLists(
                partial_scores,
                candidate_ids,
                *(column[rows] for column in query_columns)
            )
            hits.append(lists.resolve(candidate_filter(lists), k))
    return pa.table(dict(zip(_HIT_COLUMNS, np.hstack(hits))))


def _to_aligned_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices with a dtype that keeps products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, min(int(row_lengths.max()) for row_lengths in lengths))
    matrices = []
    for column, row_lengths in zip(columns, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        values = pc.list_flatten(pc.list_slice(column, 0, width))
        matrix[np.arange(width) < row_lengths[:, None]] = values.to_numpy()
        matrices.append(matrix)
    bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    return [
        matrix.astype(np.float64 if bound < 2**52 else np.longdouble)
        for matrix in matrices
    ]


def _assign_blocks(vectors: DataFrame, at_least: int) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a block id (``part``), and the block count."""
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    valid_df = store(
        vectors.filter(is_valid)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(col("vector").cast("array<bigint>")).alias("vector"))
    )
    padded_size = count("*") * greatest(F.max(size("vector")), lit(1))
    n_blocks = max(
        at_least, math.ceil(valid_df.agg(padded_size).first()[0] / COMPONENTS_PER_BLOCK)
    )
    block_id = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    return valid_df.withColumn("part", block_id), n_blocks


def _group_by_tile(
    vectors: DataFrame, block_col: str, other_block_col: str, n_other_blocks: int
):
    """Replicate each block for every block of the other side, then group by (block, shard) tile."""
    other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    replicated_df = vectors.withColumnRenamed("part", block_col).withColumn(
        other_block_col, other_block_ids
    )
    tile_keys = ["block", "shard"]
    return replicated_df.repartition(
        get_target_partitions(vectors.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
