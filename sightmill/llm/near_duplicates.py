"""Near-duplicate detection using a chosen-path set similarity join.

Documents with identical shingle sets are deduplicated first. The rest are recursively partitioned
by several independent trees: each node samples ``1 / threshold`` MinHash functions on average and,
for each function, routes documents to a child keyed by their MinHash value. Similar documents tend
to share nodes, while dissimilar ones separate quickly. Small nodes get an all-pairs comparison,
first on sketches and then on the full sets.

Branching never splits a large cluster of near-duplicates, so large nodes are first compared against
pivots. Documents connected in that step need no further comparison with each other: a node counts
as small once few of its documents are outside its largest known group. Comparisons run in cells of
bounded size, which emit a spanning forest instead of every matching pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    nvl2,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from sightmill.common.joins import LookupTable
from sightmill.functions.columns import (
    DEFAULT_SEED,
    hash_randint,
    hash_uniform,
    sum_where,
)
from sightmill.llm.batches import add_arrow_columns
from sightmill.llm.components import connected_components, label_components
from sightmill.llm.shingles import N_MINHASHES, ShingleSets
from sightmill.llm.tables import store
from sightmill.llm.words import sanitize_text

# Document weight is 1, plus 1 per this many shingles, so cell size is also bounded in bytes.
_SHINGLES_PER_WEIGHT = 2000
# Fraction of the false negative budget allocated to the sketch comparison.
_SKETCH_FALSE_NEGATIVE_RATE = 0.002
_N_PIVOTS = 16
_MEMBER_COLUMNS = ["node", "doc_id", "weight", "group"]


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path similarity join.

    ``recall`` applies to a pair at the threshold that reaches ``max_depth``, where nodes are
    compared regardless of size. Most pairs are compared at the first level and are almost always
    found. Nodes up to ``leaf_size`` become leaves, and each cell contains two chunks of roughly
    ``chunk_size``.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    max_depth: int = 6
    leaf_size: int = 2048
    chunk_size: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"threshold or recall out of range: {self}")

    @property
    def n_trees(self) -> int:
        """Number of independent trees required to reach the target recall."""
        frac_part, int_part = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            child_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**int_part * (
                1 - frac_part + frac_part * child_miss_prob
            )
        max_miss_prob = (1 - self.recall) * (1 - _SKETCH_FALSE_NEGATIVE_RATE)
        return math.ceil(math.log(max_miss_prob, miss_prob)) if miss_prob else 1

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching MinHash values for a pair to plausibly meet the threshold."""
        n, p = N_MINHASHES, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            prob <= (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_RATE for prob in cdf
        )


def find_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents share an edge if the Jaccard similarity of their full shingle sets meets the
    threshold. ``component_id`` is the minimum id in the connected component, and ``kept`` is true
    for that document.

    Text that is null or has no words produces no shingles or edges. Rows with a null id have no
    edges, get a null component and are not kept. Rows that share an id are treated as one document
    that can match on any of its texts, but each still gets an output row. Empty input produces an
    empty result. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sketches = store(_compute_sketches(texts, config))
    valid_docs = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT)
    unique_docs = store(
        valid_docs.groupBy("fingerprint", weight.alias("weight")).agg(
            F.min("doc_id").alias("doc_id"), any_value("minhashes").alias("minhashes")
        )
    )
    canonical_ids = unique_docs.select("fingerprint", col("doc_id").alias("parent"))
    duplicates = valid_docs.join(canonical_ids.hint("merge"), "fingerprint").filter(
        "doc_id > parent"
    )
    edges = (
        _ChosenPathJoin(texts, unique_docs, config)
        .links()
        .unionByName(duplicates.select("doc_id", "parent"))
    )

    component = coalesce("parent", "doc_id")
    return sketches.join(
        connected_components(edges).hint("merge"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).eqNullSafe(True).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return one row per document kept by :func:`find_near_duplicates`, with all input columns.

    If several rows share a kept id, one with the lexicographically greatest text is returned.
    """
    kept_ids = find_near_duplicates(docs, config).filter("kept").select("doc_id")
    unique_rows = docs.groupBy("doc_id").agg(
        max_by(struct(docs["*"]), sanitize_text()).alias("row")
    )
    return unique_rows.join(kept_ids.hint("shuffle_hash"), "doc_id", "semi").select(
        "row.*"
    )


def _compute_sketches(texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = ShingleSets.of(batch["text"], config.shingle_words)
        # Store as byte planes so the first plane can be shuffled on its own as the sketch.
        planes = (
            shingles.minhashes(config.seed)
            .view(np.uint8)
            .reshape(-1, N_MINHASHES, 4)
            .mT
        )
        return {
            "n_shingles": shingles.sizes(),
            "fingerprint": shingles.fingerprints(),
            "minhashes": [row.tobytes() for row in planes],
        }

    schema = "n_shingles bigint, fingerprint binary, minhashes binary"
    return add_arrow_columns(texts, sketch_batch, schema, text=col("text")).drop("text")


@dataclass(frozen=True)
class _ChosenPathJoin:
    """Chosen-path tree traversal over DataFrames with one narrow row per node and document."""

    texts: DataFrame
    originals: DataFrame
    paths: ChosenPathConfig

    def links(self) -> DataFrame:
        """Return verified edges (``doc_id`` to a smaller ``parent``) spanning all similar pairs."""
        roots = explode(sequence(lit(1), lit(self.paths.n_trees)))
        root_members = self.originals.withColumns(
            {"node": roots, "group": col("doc_id")}
        )
        members = self._weigh_nodes(self._branch(root_members))
        is_oversized = col("outside") > self.paths.chunk_size
        leaves = _as_leaves(members.filter(~is_oversized))
        edge_dfs = []
        if (oversized := members.filter(is_oversized)).count():
            edge_dfs.append(components := connected_components(self._probe(oversized)))
            grouped = oversized.join(components.hint("merge"), "doc_id", "left")
            leaf_dfs = self._descend(
                grouped.withColumn("group", coalesce("parent", "doc_id"))
            )
            leaves = leaves.unionByName(
                _merge_leaves(reduce(DataFrame.unionByName, leaf_dfs))
            )
        cells = self._cells(leaves, col("is_outside"), col("outside"))
        return reduce(DataFrame.unionByName, edge_dfs, self._compare(cells))

    def _descend(self, members: DataFrame) -> Iterator[DataFrame]:
        """Yield the leaf nodes at each depth, then all remaining nodes at the maximum depth."""
        is_leaf = col("outside") <= self.paths.leaf_size
        members = self._weigh_nodes(members)
        for _ in range(1, self.paths.max_depth):
            if not (oversized := members.filter(~is_leaf)).count():
                break
            yield members.filter(is_leaf)
            members = self._weigh_nodes(
                self._branch(self._attach(oversized, col("minhashes")))
            )
        yield members

    def _branch(self, members: DataFrame) -> DataFrame:
        """Route members to child nodes by MinHash value, once per function their node samples."""
        seed = self.paths.seed
        fan_out = 1 / self.paths.threshold
        n_hashes = floor(fan_out + hash_uniform(seed, "node"))
        hash_index = hash_randint(N_MINHASHES, seed, "node", "choice").cast("int")
        hash_bytes = (
            substring("minhashes", hash_index + 1 + n * N_MINHASHES, 1)
            for n in range(4)
        )
        exploded = members.withColumn("choice", explode(sequence(lit(1), n_hashes)))
        return exploded.withColumn(
            "node", xxhash64("node", "choice", *hash_bytes)
        ).select(*_MEMBER_COLUMNS)

    def _weigh_nodes(self, members: DataFrame) -> DataFrame:
        """Add each node's ``total`` weight, ``largest`` group and the weight ``outside`` that
        group, dropping nodes that contain only one group."""
        members = members.select(*_MEMBER_COLUMNS)
        group_weights = members.groupBy("node", "group").agg(
            F.sum("weight").alias("weight")
        )
        tie_break = hash_uniform(self.paths.seed, "group")
        node_stats = group_weights.groupBy("node").agg(
            F.sum("weight").alias("total"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
            max_by("group", col("weight") + tie_break).alias("largest"),
        )
        return store(
            members.join(store(node_stats.filter("outside > 0")).hint("merge"), "node")
        )

    def _probe(self, members: DataFrame) -> DataFrame:
        """Find edges within each chunk of a node, and between each chunk and a few pivots.

        Nodes with mostly the same members select the same pivots, so they share verification
        groups.
        """
        scaled_hash = hash_uniform(self.paths.seed, "doc_id") * col("total")
        is_pivot = scaled_hash < _N_PIVOTS * col("weight")
        return self._compare(self._cells(members, is_pivot, active_weight=lit(1)))

    def _cells(
        self, members: DataFrame, is_active: Column, active_weight: Column
    ) -> DataFrame:
        """Replicate members into cells that pair each active member with all others in its node.

        Active and passive members are hashed into separate chunks. Each cell pairs an active
        chunk with a higher-numbered chunk. A node that fits in one cell is not split.
        """

        def count_chunks(weight: Column) -> Column:
            exponent = ceil(log2(greatest(weight / self.paths.chunk_size, lit(1))))
            return F.pow(2.0, exponent).cast("bigint")

        n_active = count_chunks(active_weight)
        n_passive = count_chunks(col("total") - active_weight)
        fits_in_cell = col("total") <= 2 * self.paths.chunk_size
        doc_hash = xxhash64("doc_id")
        passive_chunk = n_active + pmod(doc_hash, n_passive)
        chunk = when(is_active, pmod(doc_hash, n_active)).otherwise(passive_chunk)
        last_partner = n_active - 1 + when(is_active, n_passive).otherwise(0)
        partners = array_remove(sequence(lit(0), last_partner), chunk)
        replicated = members.select(
            "node",
            "doc_id",
            "group",
            when(fits_in_cell, 0).otherwise(chunk).alias("chunk"),
            explode(when(fits_in_cell, array(lit(0))).otherwise(partners)).alias(
                "partner"
            ),
        )
        cell = xxhash64("node", least("chunk", "partner"), greatest("chunk", "partner"))
        return replicated.select(cell.alias("cell"), "doc_id", "group", "chunk")

    def _compare(self, cells: DataFrame) -> DataFrame:
        """Compare sketches pairwise within each cell, then verify candidates on their full text."""
        min_agreement = self.paths.min_agreement
        config = self.paths

        def generate_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, runs in _rebatch_by_key(batches, "cell"):
                yield _find_candidates(batch, runs, min_agreement)

        def verify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, runs in _rebatch_by_key(batches, "trial"):
                yield pa.concat_batches(
                    [_verify_candidates(batch[run], config) for run in runs]
                )

        sketch = substring("minhashes", 1, N_MINHASHES).alias("sketch")
        cell_sketches = _repartition_and_sort(self._attach(cells, sketch), "cell")
        raw_candidates = cell_sketches.mapInArrow(
            generate_candidates, "trial bigint, doc_id bigint"
        )
        candidates = store(raw_candidates.distinct())
        candidate_texts = LookupTable(
            candidates.select("doc_id").distinct(), "doc_id"
        ).attach_unique(self.texts)
        with_texts = candidates.join(candidate_texts.distinct().hint("merge"), "doc_id")
        return _repartition_and_sort(with_texts, "trial").mapInArrow(
            verify_batches, "doc_id bigint, parent bigint"
        )

    def _attach(self, members: DataFrame, column: Column) -> DataFrame:
        return members.join(
            self.originals.select("doc_id", column).hint("merge"), "doc_id"
        )


def _merge_leaves(leaves: DataFrame) -> DataFrame:
    """Merge leaves with the same largest group when doing so reduces the number of comparisons.

    Leaves around a large near-duplicate cluster contain mostly the same documents in every tree.
    """
    merged_stats = (
        leaves.groupBy("largest", "doc_id", "group", "weight")
        .agg(F.sum(col("outside").cast("double")).alias("partners"))
        .groupBy("largest")
        .agg(
            F.sum("weight").alias("pool_total"),
            sum_where(col("group") != col("largest"), "weight").alias("pool_outside"),
            F.sum(col("weight") * col("partners")).alias("cost_apart"),
        )
        .filter(col("pool_outside") < col("cost_apart") / col("pool_total"))
    )
    merged_columns = {
        "node": nvl2("pool_total", xxhash64("largest"), "node"),
        "total": coalesce("pool_total", "total"),
        "outside": coalesce("pool_outside", "outside"),
    }
    members = leaves.join(
        store(merged_stats).hint("merge"), "largest", "left"
    ).withColumns(merged_columns)
    return _as_leaves(members).distinct()


def _as_leaves(members: DataFrame) -> DataFrame:
    is_outside = (col("group") != col("largest")).alias("is_outside")
    return members.select("node", "doc_id", "group", "total", "outside", is_outside)


def _find_candidates(
    batch: pa.RecordBatch, cells: list[slice], min_agreement: int
) -> pa.RecordBatch:
    """Return each cell's documents with matching sketches and their verification group ``trial``.

    The group id is derived from its lowest document ids. Cells that find nearly the same group
    therefore usually produce the same id, so a text is shuffled to it once instead of per tree.
    """
    ids, groups, chunks = (
        batch[name].to_numpy() for name in ("doc_id", "group", "chunk")
    )
    sketches = np.frombuffer(
        b"".join(batch["sketch"].to_numpy(zero_copy_only=False)), np.uint8
    )
    sketches = sketches.reshape(len(batch), N_MINHASHES)
    verification_ids, candidate_ids = [], []
    for cell in cells:
        is_candidate = _count_sketch_matches(sketches[cell]) >= min_agreement
        is_candidate &= groups[cell, None] != groups[cell]
        if not is_candidate.any():
            continue
        roots = label_components(is_candidate)
        for root in np.flatnonzero(np.bincount(roots) > 1):
            members = ids[cell][roots == root].tolist()
            member_chunks = chunks[cell][roots == root]
            first_of_other_chunk = members[np.argmax(member_chunks != member_chunks[0])]
            verification_ids += [hash((members[0], first_of_other_chunk))] * len(
                members
            )
            candidate_ids += members
    columns = [
        pa.array(column, pa.int64()) for column in (verification_ids, candidate_ids)
    ]
    return pa.record_batch(columns, names=["trial", "doc_id"])


def _count_sketch_matches(sketches: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of sketches."""
    transposed = np.ascontiguousarray(sketches.T)
    match_counts = np.zeros((len(sketches), len(sketches)), np.uint8)
    step = max(1, 2**18 // match_counts.size)
    for part in (
        transposed[start : start + step] for start in range(0, len(transposed), step)
    ):
        match_counts += (
            (part[:, :, None] == part[:, None, :]).view(np.uint8).sum(0, dtype=np.uint8)
        )
    return match_counts


def _verify_candidates(
    candidates: pa.RecordBatch, config: ChosenPathConfig
) -> pa.RecordBatch:
    """Cluster by exact Jaccard similarity and link each document to its component's minimum id."""
    shingles = ShingleSets.of(candidates["text"], config.shingle_words)
    intersection = shingles.overlaps()
    sizes = shingles.sizes()
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    union = sizes[:, None] + sizes - intersection
    ids = candidates["doc_id"].to_numpy()
    parents = ids[
        label_components(
            intersection * threshold.denominator >= union * threshold.numerator
        )
    ]
    return pa.record_batch(
        {"doc_id": ids[ids != parents], "parent": parents[ids != parents]}
    )


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, "doc_id")


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by ``key`` so no key spans batches; yield each with its key slices."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = [0, *(np.flatnonzero(np.diff(batch[key].to_numpy())) + 1).tolist()]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], [slice(*run) for run in pairwise(offsets)]
        pending = [batch[offsets[-1] :]]
    if pending and len(pending[0]):
        yield pending[0], [slice(0, len(pending[0]))]
