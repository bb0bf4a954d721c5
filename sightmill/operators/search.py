"""Exact and approximate top-k cosine similarity search between two tables of vectors.

``queries`` have a unique ``query_id`` and ``features``; the ``corpus`` has a unique ``match_id``
and ``features``. Both searches return the non-feature columns of both sides, plus ``cosine`` and
``rank``. The features may be arrays or packed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sightmill.common.joins import LookupTable
from sightmill.common.ordering import top_n_per_group
from sightmill.functions.arrow import coalesce_batches
from sightmill.functions.columns import DEFAULT_SEED, hash_randint
from sightmill.functions.matching import (
    NearestNeighborIndex,
    Matches,
    partition_by_direction,
)
from sightmill.functions.packed import pack_features, unpack
from sightmill.session import prepare_workers
from sightmill.storage import materialize

DEFAULT_RECALL = 0.97
MIN_CELL_SIZE, MAX_CELL_SIZE = 64, 2048
# Average number of child pivots per tree node. The root's children are broadcast.
FAN_OUT = 4096
MAX_SCAN_QUERY_BYTES = 256 * 2**20
# Number of packed corpus vectors and queries that a task holds in memory at a time.
MEMBERS_PER_TILE = 65_536
QUERIES_PER_TILE = 131_072
# Number of vectors per side that a task unpacks and compares at a time.
ROWS_PER_BLOCK = 8192
# Shards shrink if the corpus is too small to fill this many per core, to keep all cores busy.
SHARDS_PER_CORE = 2
CALIBRATION_QUERIES = 1000
INITIAL_BEAM_WIDTH = 8
NEAR_DUPLICATE_COSINE = 1 - 1e-6


def exact_search(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` matches for a small query set, using a brute-force scan.

    The queries are broadcast; exceeding ``MAX_SCAN_QUERY_BYTES`` raises ``ValueError``. The corpus
    is read once and not shuffled: each block emits only ``k`` matches per query.
    """
    prepare_workers(corpus.sparkSession)
    query_lookup = LookupTable(queries, "query_id")
    if query_lookup.n_bytes > MAX_SCAN_QUERY_BYTES:
        raise ValueError(
            f"expected at most {MAX_SCAN_QUERY_BYTES:,} bytes of queries, found more"
        )
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(
        query_lookup.table.toArrow()
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, ROWS_PER_BLOCK):
            yield from _match_blocks(broadcast_queries.value, block, k).to_batches()

    return _keep_top_k(
        corpus.mapInArrow(match_batches, _match_schema(queries, corpus)), k
    )


class CellIndex:
    """An inverted-file (IVF) index for approximate search with any number of queries.

    Pivots are sampled randomly from the corpus, each vector is assigned to the cell of its nearest
    pivot, and a query probes only its nearest cells. The pivots form a tree with fixed fan-out, so
    only its depth grows with the corpus. The beam width and number of probes are calibrated on a
    sample of the queries to reach the target ``recall``.

    Nearby cells are grouped into shards. A query vector is sent once to each shard it probes,
    regardless of the number of cells probed there. Sharding affects the shuffle, not the results.

    The index stores ids rather than a copy of the vectors. The corpus and queries are read several
    times, so pass materialized tables. Deduplicate the corpus first, as pivots cannot separate
    identical vectors.
    """

    def __init__(
        self,
        corpus: DataFrame,
        recall: float = DEFAULT_RECALL,
        seed: int = DEFAULT_SEED,
    ):
        prepare_workers(corpus.sparkSession)
        self.corpus = pack_features(corpus)
        self.recall = recall
        self.seed = seed
        n_vectors, min_id = corpus.agg(count("*"), F.min("match_id")).collect()[0]
        # Each level samples 1/stride of the vectors and is a subset of the level below it.
        strides = [min(max(6 * math.isqrt(n_vectors), MIN_CELL_SIZE), MAX_CELL_SIZE)]
        while strides[0] * FAN_OUT < n_vectors:
            strides.insert(0, strides[0] * FAN_OUT)

        def is_pivot(stride: int) -> Column:
            return (hash_randint(stride, seed, "match_id") == 0) | (
                col("match_id") == min_id
            )

        vectors = self.corpus.select("match_id", "features")
        pivots = materialize(vectors.filter(is_pivot(strides[0])))
        self._top = corpus.sparkSession.sparkContext.broadcast(pivots.toArrow())
        self._levels = []
        for parent_stride, stride in zip(strides, [*strides[1:], 1]):
            level = (
                vectors
                if stride == 1
                else materialize(vectors.filter(is_pivot(stride)))
            )
            routes = self._route(level.toDF("query_id", "features"), beam=1, n_cells=1)
            # Assign each pivot to its own cell so that no cell is empty.
            cell = when(is_pivot(parent_stride), col("match_id")).otherwise(
                col("_cell")
            )
            assigned = routes.withColumnRenamed("query_id", "match_id")
            self._cells = LookupTable(
                assigned.select("match_id", cell.alias("_cell")), "match_id"
            )
            self._shards = _shards(pivots, self._cells)
            if stride > 1:
                pivots = self._cells.attach_unique(level)
                self._levels.append((self._shards.attach(pivots), self._shards))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate top ``k`` matches per query, with exact cosine similarities."""
        routes = self._route(queries, *self._calibrate(queries, k))
        members = self._shards.attach(self._cells.attach_unique(self.corpus))
        return _keep_top_k(
            _match_in_cells(
                _route_to_shards(queries, routes, self._shards), members, k
            ),
            k,
        )

    def _route(self, queries: DataFrame, beam: int, n_cells: int) -> DataFrame:
        """Return the ``n_cells`` nearest cells per ``query_id``, as ``_cell`` and ``rank`` rows.

        Uses beam search down the tree, keeping the ``beam`` nearest pivots at each level.
        """
        top_pivots = self._top
        queries = queries.select("query_id", "features")
        first_width, *widths = [*[beam] * len(self._levels), n_cells]

        def route_top_level(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = _build_matcher(top_pivots.value)
            for batch in batches:
                query_rows, pivot_rows, _ = matcher.best(
                    unpack(batch["features"]), first_width
                )
                ranks = (
                    1
                    + np.arange(len(query_rows))
                    - np.searchsorted(query_rows, query_rows)
                )
                columns = [
                    batch["query_id"].take(query_rows),
                    matcher.ids[pivot_rows],
                    ranks,
                ]
                yield pa.record_batch(columns, names=["query_id", "_cell", "rank"])

        schema = (
            f"{queries.select('query_id').schema.toDDL()}, _cell bigint, rank bigint"
        )
        routes = queries.mapInArrow(route_top_level, schema)
        for (level, shards), width in zip(self._levels, widths):
            routed_queries = _route_to_shards(queries, routes, shards)
            nearest = _keep_top_k(_match_in_cells(routed_queries, level, width), width)
            routes = nearest.select("query_id", col("match_id").alias("_cell"), "rank")
        return routes

    def _calibrate(self, queries: DataFrame, k: int) -> tuple[int, int]:
        """Return the beam width and probe count that reach ``recall`` on sampled queries."""
        cell_sizes = self._cells.table.groupBy("_cell").count()
        n_cells, n_small = cell_sizes.agg(
            count("*"), count_if(col("count") < k)
        ).collect()[0]
        # Probing this many cells guarantees k candidates, if the corpus has at least k vectors.
        min_probes = min(k, n_small + 1)

        sample_stride = max(1, round(queries.count() / CALIBRATION_QUERIES))
        is_sampled = hash_randint(sample_stride, ~self.seed, "query_id") == 0
        sampled = materialize(queries.filter(is_sampled).select("query_id", "features"))
        exact_matches = exact_search(
            sampled, self.corpus.select("match_id", "features"), k
        )
        ground_truth = materialize(
            self._cells.attach_unique(exact_matches.drop("rank"))
        )
        # Near-duplicates of the query may span many cells but are interchangeable, so count them
        # as found in the first probe.
        is_near_duplicate = col("cosine") > NEAR_DUPLICATE_COSINE
        probe_rank = when(is_near_duplicate, 1).otherwise(
            coalesce("rank", lit(math.inf))
        )
        quantile = zeroifnull(percentile_approx(probe_rank, self.recall))
        beam = max(min_probes, INITIAL_BEAM_WIDTH)
        while True:
            ranked = ground_truth.join(
                self._route(sampled, beam, beam), ["query_id", "_cell"], "left"
            )
            (required_probes,) = ranked.agg(quantile).collect()[0]
            if required_probes <= beam or beam >= n_cells:
                return beam, max(min_probes, int(min(required_probes, beam)))
            beam *= 3


def _shards(pivots: DataFrame, cells: LookupTable) -> LookupTable:
    """Map each pivot's ``_cell`` to a ``_shard``. Only sibling pivots can share a shard."""
    n_cores = pivots.sparkSession.sparkContext.defaultParallelism
    capacity = min(MEMBERS_PER_TILE, cells.n_rows // (SHARDS_PER_CORE * n_cores))
    parent = col("_cell") if "_cell" in pivots.columns else lit(0)
    nodes = pivots.select(
        parent.alias("parent"), col("match_id").alias("_cell"), "features"
    )

    def assign_shards(siblings: pa.Table) -> pa.Table:
        cell_ids = siblings["_cell"].to_numpy().astype(np.int64)
        shard_ids = np.empty_like(cell_ids)
        cell_sizes = siblings["count"].to_numpy()
        for rows in partition_by_direction(
            unpack(siblings["features"]), cell_sizes, capacity
        ):
            shard_ids[rows] = cell_ids[rows].min()
        return pa.table({"_cell": cell_ids, "_shard": shard_ids})

    grouped = nodes.join(cells.table.groupBy("_cell").count(), "_cell").groupBy(
        "parent"
    )
    return LookupTable(
        grouped.applyInArrow(assign_shards, "_cell bigint, _shard bigint"), "_cell"
    )


def _route_to_shards(
    queries: DataFrame, routes: DataFrame, shards: LookupTable
) -> DataFrame:
    """Return one row per query and probed ``_shard``, with the ``_cells`` to probe there."""
    probes = collect_list(struct("_shard", "_cell")).alias("_stops")
    probe_lookup = LookupTable(
        shards.attach(routes).groupBy("query_id").agg(probes), "query_id"
    )
    shard_probes = F.filter("_stops", lambda probe: probe["_shard"] == col("_shard"))
    return (
        probe_lookup.attach_unique(pack_features(queries))
        .withColumn("_shard", explode(array_distinct("_stops._shard")))
        .select(*queries.columns, "_shard", shard_probes["_cell"].alias("_cells"))
    )


def _match_in_cells(routed_queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches in its probed cells, per tile.

    Oversized shards are split into multiple tiles.
    """
    shard_rows = routed_queries.select("_shard", lit(True).alias("visits")).union(
        members.select("_shard", lit(False))
    )
    grid_sizes = shard_rows.groupBy("_shard").agg(
        ceil(count_if("visits") / QUERIES_PER_TILE).alias("_n_rows"),
        ceil(count_if(~col("visits")) / MEMBERS_PER_TILE).alias("_n_columns"),
    )
    grid = LookupTable(grid_sizes.filter("_n_rows * _n_columns > 0"), "_shard")
    (n_tiles,) = grid.table.agg(F.sum(col("_n_rows") * col("_n_columns"))).collect()[0]
    tile_key = ["_shard", "_row", "_column"]

    def hash_to_bucket(count_col: str, key: str) -> Column:
        return pmod(F.hash(key), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(
        df: DataFrame, tile_row: Column, tile_column: Column
    ) -> GroupedData:
        tiled = grid.attach(df).select(*df.columns, tile_row, tile_column)
        tiled = tiled.toDF(*df.columns, "_row", "_column")
        # Scale the partition count with the number of tiles so that the sort does not spill.
        return tiled.repartition(n_tiles or 1, *tile_key).groupBy(*tile_key)

    def match_tile(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        return _match_in_shard(
            queries.drop_columns(tile_key), corpus.drop_columns(tile_key), k
        )

    query_tiles = group_by_tile(
        routed_queries,
        hash_to_bucket("_n_rows", "query_id"),
        explode_buckets("_n_columns"),
    )
    corpus_tiles = group_by_tile(
        members, explode_buckets("_n_rows"), hash_to_bucket("_n_columns", "match_id")
    )
    schema = _match_schema(
        routed_queries.drop("_shard", "_cells"), members.drop("_shard", "_cell")
    )
    return query_tiles.cogroup(corpus_tiles).applyInArrow(match_tile, schema)


def _build_matcher(corpus: pa.Table) -> NearestNeighborIndex:
    return NearestNeighborIndex(
        unpack(corpus["features"]), corpus["match_id"].to_numpy()
    )


def _match_blocks(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    return _build_match_table(
        queries, corpus, _build_matcher(corpus).best(unpack(queries["features"]), k)
    )


def _match_in_shard(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches among the corpus vectors in its ``_cells``."""
    probe_query_rows = pc.list_parent_indices(queries["_cells"]).to_numpy()
    probed_cells = pc.list_flatten(queries["_cells"]).to_numpy()
    query_vectors = queries["features"].combine_chunks()
    corpus = corpus.combine_chunks()
    corpus_cells = corpus["_cell"].to_numpy()
    match_ids = corpus["match_id"].to_numpy()

    def iter_blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            rows[i : i + ROWS_PER_BLOCK] for i in range(0, len(rows), ROWS_PER_BLOCK)
        )

    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for cell in np.intersect1d(corpus_cells, probed_cells):
        for corpus_block in iter_blocks(np.flatnonzero(corpus_cells == cell)):
            matcher = _build_matcher(corpus.take(corpus_block))
            for query_block in iter_blocks(probe_query_rows[probed_cells == cell]):
                left, right, cosines = matcher.best(
                    unpack(query_vectors.take(query_block)), k
                )
                candidates.append((query_block[left], corpus_block[right], cosines))
    left, right, cosines = (np.concatenate(column) for column in zip(*candidates))
    order = np.lexsort((match_ids[right], -cosines, left))
    top_k = order[np.arange(len(order)) - np.searchsorted(left[order], left[order]) < k]
    matches = left[top_k], right[top_k], cosines[top_k]
    return _build_match_table(
        queries.drop_columns("_cells"), corpus.drop_columns("_cell"), matches
    )


def _build_match_table(
    queries: pa.Table, corpus: pa.Table, matches: Matches
) -> pa.Table:
    query_rows, corpus_rows, cosines = matches
    left = queries.drop_columns("features").take(query_rows)
    right = corpus.drop_columns("features").take(corpus_rows)
    names = [*left.column_names, *right.column_names, "cosine"]
    return pa.table([*left.columns, *right.columns, cosines], names)


def _match_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    fields = [*queries.drop("features").schema, *corpus.drop("features").schema]
    return StructType(fields).add("cosine", "double")


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [desc("cosine"), "match_id"], k)
