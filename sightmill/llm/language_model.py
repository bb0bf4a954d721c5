"""Score texts with a hierarchical Pitman-Yor language model trained on the same corpus.

The model uses the Chinese restaurant process (CRP) representation: each context is a restaurant
whose dishes are the words that follow it. Each table adds a customer to the parent restaurant,
which is shared by all contexts with the same suffix. The root backs off to a uniform distribution.

An n-gram seen once always has one customer at one table, so only repeated n-grams are sampled. In
each Gibbs sweep, all blocks resample the n-grams they own in parallel, given the totals from the
previous sweep. The model stays distributed: nothing is pruned, collected or broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from sightmill.functions.columns import DEFAULT_SEED
from sightmill.llm import ngrams
from sightmill.llm.batches import lengths_to_offsets
from sightmill.llm.exchange import (
    PACKET_SCHEMA,
    MessageBatch,
    MessageRouter,
    build_packet_table,
)
from sightmill.llm.ngrams import NgramBlock, GlobalNgramCounts, NgramTree
from sightmill.llm.packing import pack, unpack
from sightmill.llm.seating import sample_table_counts
from sightmill.llm.tables import store, temporary_store
from sightmill.session import prepare_workers

# An n-gram's CRP state has five fields: its own customer and table counts, the customer and table
# totals of its restaurant as a context, and the customers it receives from higher-order n-grams
# for the next sweep. Each is stored as a delta (the n-gram's count minus the value), so n-grams
# seen once need no entry.
_CUSTOMERS, _TABLES, _ALL_CUSTOMERS, _ALL_TABLES, _ARRIVALS = _FIELDS = range(5)

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)
_MIN_WEIGHT = 1e-30


@dataclass(frozen=True)
class PitmanYorConfig:
    """Hyperparameters. Predictions are averaged over ``n_samples`` sweeps after ``burn_in``."""

    order: int = 2
    discount: float = 0.85
    strength: float = 1.0
    burn_in: int = 3
    n_samples: int = 2
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (
            1 <= self.order <= ngrams.MAX_ORDER
            and 0 < self.discount < 1 <= self.n_samples
        ):
            raise ValueError(
                f"order, discount or number of samples out of range: {self}"
            )
        if self.strength <= 0 or self.burn_in < 0:
            raise ValueError(
                f"strength must be positive and burn-in not negative: {self}"
            )


def score_texts(
    docs: DataFrame, is_training: Column, config: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Tokens are words with A-Z lower-cased, followed by one end token. Tokens and n-grams are
    identified by 60-bit hashes. The result contains only these columns:

    - ``doc_id``: the input document id;
    - ``held_out``: whether ``is_training`` is false or null;
    - ``n_tokens``, ``n_known``: the text's token count, and how many were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: the text's log10 probability under a unigram model with add-one smoothing;
    - ``score``, ``perplexity``: its log10 probability and perplexity under the Pitman-Yor model.

    A null text is treated as empty and has only the end token. Duplicate rows are all counted and
    scored, and null ids are preserved. Without training rows, every score is 0. Empty input
    produces an empty result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    blocks = store(ngrams.build_token_blocks(docs, is_training))
    n_blocks, n_tokens = blocks.agg(count("*"), zeroifnull(F.sum("n_tokens"))).first()
    n_shards = math.ceil(n_tokens * config.order / ngrams.TOKENS_PER_SHARD)
    n_shards = max(n_shards, spark.sparkContext.defaultParallelism)
    router = MessageRouter.among(max(n_blocks, n_shards))
    with temporary_store(spark) as store_temp:
        counts = store(
            ngrams.count_global_ngrams(blocks, config.order, n_shards, router)
        )
        sampler = _Franchise(
            config, counts.agg(zeroifnull(F.sum("n_words"))).first()[0], router
        )
        count_packets = router.deliver(counts.drop("n_words"))
        samples = _run_gibbs_sampler(blocks, count_packets, sampler, store_temp)
        states = store(
            _cogroup_with_packets(counts.groupBy("sender"), samples, sampler.look_up)
        )
    packets = _union_with_index([count_packets, router.deliver(states)])
    scores = _cogroup_with_packets(
        blocks.groupBy("block"), packets, sampler.score, _SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _run_gibbs_sampler(
    blocks: DataFrame,
    counts: DataFrame,
    sampler: "_Franchise",
    store_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run the Gibbs sweeps and return the block-to-shard packets of each sweep after burn-in."""
    config, router = sampler.model, sampler.post
    initial = store_temp(
        _cogroup_with_packets(
            blocks.drop("doc_ids").groupBy("block"), counts, sampler.open
        )
    )
    indexes = initial.filter(col("stop").isNull())
    states = [router.deliver(initial.filter(col("stop").isNotNull()))]
    for sweep in range(config.burn_in + config.n_samples):
        by_shard = states[-1].groupBy("stop")
        totals = by_shard.applyInArrow(
            lambda packets: sampler.add_up(packets), PACKET_SCHEMA
        )
        by_block = indexes.withColumn("sweep", lit(sweep)).groupBy("sender")
        resampled = store_temp(
            _cogroup_with_packets(by_block, router.deliver(totals), sampler.reseat)
        )
        states.append(router.deliver(resampled))
    return _union_with_index(states[-config.n_samples :])


def _cogroup_with_packets(
    groups: GroupedData,
    packets: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Cogroup each block or shard with the packets delivered to it, and apply ``func``."""
    cogrouped = groups.cogroup(packets.groupBy("stop"))
    return cogrouped.applyInArrow(lambda group, received: func(group, received), schema)


def _union_with_index(dfs: list[DataFrame]) -> DataFrame:
    indexed_dfs = (df.withColumn("delivery", lit(i)) for i, df in enumerate(dfs))
    return reduce(DataFrame.unionByName, indexed_dfs)


def _unpack_messages(packets: pa.Table, delivery_index: int) -> MessageBatch | None:
    selected = packets.filter(pc.equal(packets["delivery"], delivery_index))
    return MessageBatch.open(selected) if len(selected) else None


@dataclass(frozen=True)
class _BlockNgramIndex:
    """An index of the repeated n-grams that a block owns (``dishes``) and their dependencies."""

    shards: np.ndarray
    slots: np.ndarray
    counts: np.ndarray
    dishes: np.ndarray
    tree: NgramTree

    @classmethod
    def of(cls, tree: NgramTree, stats: GlobalNgramCounts) -> Self:
        needed = stats.owned.copy()
        for _ in range(tree.length.max()):
            needed[np.concatenate([tree.context[needed], tree.shorter[needed]])] = True
        new_indices = np.cumsum(needed) - 1
        length = tree.length[needed]
        return cls(
            *(column[needed] for column in (stats.shards, stats.slots, stats.counts)),
            np.flatnonzero(stats.owned[needed] & (length > 0)),
            NgramTree(
                length,
                new_indices[tree.context[needed]],
                new_indices[tree.shorter[needed]],
            ),
        )

    @classmethod
    def unpack(cls, payload: bytes) -> Self:
        shards, slots, counts, deltas, *tree_arrays = unpack(payload)
        return cls(shards, slots, counts, deltas.cumsum(), NgramTree(*tree_arrays))

    def pack(self) -> bytes:
        tree_arrays = self.tree.length, self.tree.context, self.tree.shorter
        return pack(
            self.shards,
            self.slots,
            self.counts,
            np.diff(self.dishes, prepend=0),
            *tree_arrays,
        )

    def report(
        self, block_id: int, customers: np.ndarray, tables: np.ndarray
    ) -> MessageBatch:
        """Build messages to the shards with this block's contribution to each n-gram's state."""
        owned = self.dishes
        contexts = self.tree.context[self.dishes]
        customer_deltas, table_deltas = self.counts[owned] - [customers, tables]
        updates = {
            _CUSTOMERS: (owned, customer_deltas),
            _TABLES: (owned, table_deltas),
            _ALL_CUSTOMERS: (contexts, customer_deltas),
            _ALL_TABLES: (contexts, table_deltas),
            _ARRIVALS: (self.tree.shorter[owned], table_deltas),
        }
        fields = (_sum_by_index(*updates[field], len(self.slots)) for field in _FIELDS)
        return MessageBatch.about(self.slots, block_id, self.shards, *fields)


@dataclass(frozen=True)
class _Franchise:
    """Per-block and per-shard sampling and scoring steps for the Chinese restaurant franchise."""

    model: PitmanYorConfig
    n_words: int
    post: MessageRouter

    def open(self, blocks: pa.Table, packets: pa.Table) -> pa.Table:
        """Return a block's initial state packets, plus its n-gram index with a null ``stop``."""
        block_id = blocks["block"][0].as_py()
        block = NgramBlock.read(blocks["content"][0].as_py(), self.model.order)
        index = _BlockNgramIndex.of(
            block.tree, GlobalNgramCounts.read(MessageBatch.open(packets))
        )
        customers = index.counts[index.dishes]
        # The table count grows as customers**discount, which makes that a good initial value.
        initial_state = index.report(
            block_id, customers, np.rint(customers**self.model.discount)
        )
        index_packet = build_packet_table([(block_id, None, index.pack())])
        return pa.concat_tables([index_packet, self.post.send(initial_state)])

    def add_up(self, packets: pa.Table) -> pa.Table:
        """Sum a shard's updates across blocks and send each block the totals for its n-grams."""
        updates = MessageBatch.open(packets)
        slots = updates.keys()
        totals = (_sum_by_index(slots, field)[slots] for field in updates.columns[1:])
        return self.post.send(updates.reply(*totals))

    def reseat(self, indexes: pa.Table, packets: pa.Table) -> pa.Table:
        """Run one Gibbs sweep over the n-grams that a block owns."""
        if not len(packets):
            return build_packet_table([])
        (row,), config = indexes.to_pylist(), self.model
        index = _BlockNgramIndex.unpack(row["payload"])
        tree = index.tree
        owned = index.dishes
        state = index.counts - MessageBatch.open(packets).columns
        rng = np.random.default_rng([config.seed, row["sweep"], row["sender"]])

        # Contexts are conditionally independent given a sample of the word's parent probability.
        parents = tree.shorter[owned]
        mean = self.predict(tree, state)[parents]
        concentration = config.strength + state[_ALL_CUSTOMERS, tree.context[parents]]
        draws = rng.beta(
            concentration * mean, np.maximum(concentration * (1 - mean), _MIN_WEIGHT)
        )
        base_prob = np.where(
            tree.length[parents] > 0, np.maximum(draws, _MIN_WEIGHT), mean
        )

        customers = state[_ARRIVALS, owned]
        tables = state[_TABLES, owned]
        other_tables = state[_ALL_TABLES, tree.context[owned]] - tables
        new_table_weight = (
            config.strength + config.discount * other_tables
        ) * base_prob
        weight_step = config.discount * base_prob
        tables = sample_table_counts(
            customers, tables, new_table_weight, weight_step, config.discount, rng
        )
        return self.post.send(index.report(row["sender"], customers, tables))

    def look_up(self, count_packets: pa.Table, sample_packets: pa.Table) -> pa.Table:
        """Send each block the sampled states of its repeated n-grams in this shard."""
        messages = MessageBatch.open(count_packets)
        stats = GlobalNgramCounts.read(messages)
        fields = []
        repeated_slots = stats.slots[stats.counts > 1]
        n_slots = stats.slots.max() + 1
        for sample in range(self.model.n_samples):
            updates = _unpack_messages(sample_packets, sample)
            slots = updates.keys() if updates else repeated_slots[:0]
            deltas = updates.columns[1:][:_ARRIVALS] if updates else [slots] * _ARRIVALS
            fields += [
                _sum_by_index(slots, delta, n_slots)[repeated_slots] for delta in deltas
            ]
        return self.post.send(messages.only(stats.counts > 1).holding(*fields))

    def score(self, blocks: pa.Table, packets: pa.Table) -> pa.Table:
        """Score a block's documents from n-gram counts (delivery 0) and states (delivery 1)."""
        block = NgramBlock.read(blocks["content"][0].as_py(), self.model.order)
        counts = GlobalNgramCounts.read(_unpack_messages(packets, 0)).counts
        tree = block.tree
        repeated = np.flatnonzero(counts > 1)
        probability = np.zeros(len(counts))
        for sample in np.split(
            np.array(_unpack_messages(packets, 1).columns), self.model.n_samples
        ):
            state = np.tile(counts, (len(sample), 1))
            state[:, repeated] -= sample
            probability += self.predict(tree, state) / self.model.n_samples

        unigrams = block.longest
        for _ in range(self.model.order - 1):
            unigrams = np.where(
                tree.length[unigrams] > 1, tree.shorter[unigrams], unigrams
            )
        unigram_probs = (counts[unigrams] + 1) / (counts[0] + self.n_words + 1)
        starts = lengths_to_offsets(block.text_lengths)[:-1]
        return pa.table(
            {
                "doc_id": blocks["doc_ids"][0].values,
                "held_out": ~block.trains,
                "n_tokens": block.text_lengths,
                "n_known": np.add.reduceat(
                    counts[unigrams] > 0, starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), counts[0]),
                "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
                "score": np.add.reduceat(np.log10(probability)[block.longest], starts),
            }
        )

    def predict(self, tree: NgramTree, state: np.ndarray) -> np.ndarray:
        """Return P(last word | context) for each n-gram, given one CRP state."""
        discount = self.model.discount
        strength = self.model.strength
        probability = np.full(len(tree.length), 1 / (self.n_words + 1))
        for length in range(1, self.model.order + 1):
            indices = np.flatnonzero(tree.length == length)
            contexts = tree.context[indices]
            discounted_counts = (
                state[_CUSTOMERS][indices] - discount * state[_TABLES][indices]
            )
            backoff_weight = strength + discount * state[_ALL_TABLES][contexts]
            weight = (
                discounted_counts + backoff_weight * probability[tree.shorter[indices]]
            )
            probability[indices] = weight / (strength + state[_ALL_CUSTOMERS][contexts])
        return probability


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(indices, values, min_length).astype(np.int64)
