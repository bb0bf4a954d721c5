"""Exact distributed n-gram counting over a corpus split into token blocks.

Each block sends local counts of its distinct n-grams to the shards of the n-gram table, which
aggregate them and return global counts. A block sends each n-gram only once, so frequent n-grams
do not cause skew. Blocks and shards grow in number, not size, as the corpus grows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from sightmill.llm.batches import lengths_to_offsets, rebatch
from sightmill.llm.exchange import PACKET_SCHEMA, MessageBatch, MessageRouter
from sightmill.llm.packing import pack, unpack
from sightmill.llm.words import (
    TokenizedBatch,
    extend_hashes,
    hash_strings,
    sanitize_text,
)

BLOCK_BYTES = 6 * 2**20
TOKENS_PER_SHARD = 2**21
MAX_ORDER = 7

# An n-gram key is a 63-bit hash with the n-gram length stored in the lowest bits.
_KEY_BITS = 63


def build_token_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into one row per block, with ``doc_ids`` and packed token ``content``."""
    block_bytes = BLOCK_BYTES

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 24
        for block_id, batch in enumerate(rebatch(batches, block_bytes), first_block_id):
            words = TokenizedBatch.split(pc.ascii_lower(batch["text"]))
            train_mask = batch["trains"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_tokens": [len(words.codes) + len(batch)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "content": [
                        pack(*_encode_tokens(words), words.lengths + 1, train_mask)
                    ],
                }
            )

    texts = docs.select(
        sanitize_text(), docs["doc_id"].cast("bigint"), is_training.eqNullSafe(True)
    )
    schema = "block bigint, n_tokens bigint, doc_ids array<bigint>, content binary"
    return texts.toDF("text", "doc_id", "trains").mapInArrow(tokenize_partition, schema)


@dataclass(frozen=True)
class NgramTree:
    """Each n-gram's length and the indices of its prefix (``context``) and suffix (``shorter``)."""

    length: np.ndarray
    context: np.ndarray
    shorter: np.ndarray


@dataclass(frozen=True)
class NgramBlock:
    """The distinct n-grams of a block, sorted by key with the empty n-gram first."""

    keys: np.ndarray
    tree: NgramTree
    # Index of the longest n-gram ending at each token.
    longest: np.ndarray
    text_lengths: np.ndarray
    trains: np.ndarray

    @classmethod
    def read(cls, content: bytes, order: int) -> Self:
        """Extract n-grams of up to ``order`` tokens without crossing document boundaries."""
        hash_deltas, tokens, text_lengths, train_mask = unpack(content)
        hashes = hash_deltas.view(np.uint64).cumsum()
        position = np.arange(len(tokens)) - np.repeat(
            lengths_to_offsets(text_lengths)[:-1], text_lengths
        )
        keys = np.concatenate([[0], _make_ngram_keys(hashes, 1)])
        links = [np.zeros((2, len(keys)), np.int32)]
        longest = (tokens + 1).astype(np.int32)
        for length in range(2, order + 1):
            ends = np.flatnonzero(position + 2 >= length)
            prefixes = longest[ends - 1]
            ngram_hashes = extend_hashes(
                keys[prefixes].view(np.uint64), hashes[tokens[ends]]
            )
            unique_keys, inverse = np.unique(
                _make_ngram_keys(ngram_hashes, length), return_inverse=True
            )
            links.append(np.empty((2, len(unique_keys)), np.int32))
            links[-1][0, inverse], links[-1][1, inverse] = prefixes, longest[ends]
            longest[ends] = len(keys) + inverse
            keys = np.concatenate([keys, unique_keys])
        sort_order = np.argsort(keys, kind="stable")
        ranks = np.empty(len(keys), np.int32)
        ranks[sort_order] = np.arange(len(keys))
        context, suffix = (ranks[link[sort_order]] for link in np.hstack(links))
        keys = keys[sort_order]
        tree = NgramTree((keys & MAX_ORDER).astype(np.int8), context, suffix)
        return cls(keys, tree, ranks[longest], text_lengths, train_mask.astype(bool))

    def own_counts(self) -> np.ndarray:
        """Count the occurrences of each n-gram in this block's training documents."""
        ngram_indices = self.longest[np.repeat(self.trains, self.text_lengths)]
        counts = np.zeros(len(self.keys), np.int64)
        while len(ngram_indices):
            counts += np.bincount(ngram_indices, minlength=len(counts))
            ngram_indices = self.tree.shorter[ngram_indices[ngram_indices > 0]]
        return counts


@dataclass(frozen=True)
class GlobalNgramCounts:
    """Corpus-wide counts and shard locations for a sequence of n-grams.

    An n-gram that occurs more than once has a unique slot in its shard and is ``owned`` by
    exactly one of the blocks that contain it.
    """

    counts: np.ndarray
    shards: np.ndarray
    slots: np.ndarray
    owned: np.ndarray

    @classmethod
    def read(cls, messages: MessageBatch) -> Self:
        """Decode responses from :func:`count_global_ngrams`, which are in key order per block."""
        _, counts, owned = messages.columns
        return cls(
            counts,
            np.repeat(messages.senders, messages.lengths),
            messages.keys(),
            owned.astype(bool),
        )


def count_global_ngrams(
    blocks: DataFrame, order: int, n_shards: int, router: MessageRouter
) -> DataFrame:
    """Aggregate n-gram counts by shard and return the responses, not yet delivered to the blocks.

    The ``n_words`` column sums to the training vocabulary size.
    """
    keys_per_shard = 2 ** (_KEY_BITS - 1) // n_shards + 1

    def emit_local_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
                block = NgramBlock.read(content.as_py(), order)
                shards = (block.keys >> 1) // keys_per_shard
                messages = MessageBatch.about(
                    block.keys, block_id, shards, block.own_counts()
                )
                yield from router.send(messages).to_batches()

    def aggregate_shard(local_counts: pa.Table) -> pa.Table:
        responses, n_words = _aggregate_shard_counts(MessageBatch.open(local_counts))
        packets = router.send(responses)
        return packets.append_column(
            "n_words", pa.array([n_words] + [0] * (len(packets) - 1))
        )

    local_counts = router.deliver(
        blocks.select("block", "content").mapInArrow(emit_local_counts, PACKET_SCHEMA)
    )
    return local_counts.groupBy("stop").applyInArrow(
        aggregate_shard, f"{PACKET_SCHEMA}, n_words bigint"
    )


def _encode_tokens(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the delta-encoded vocabulary hashes and the texts as vocabulary indices.

    Token 0 terminates each text and is the context for the first word of the next. The remaining
    ids are assigned by descending frequency, then by hash, so both arrays compress better.
    """
    hashes = hash_strings(words.vocabulary)
    sort_order = np.lexsort([hashes, -np.bincount(words.codes)])
    deltas = np.diff(hashes[sort_order], prepend=np.zeros(2, np.uint64))
    return deltas, np.insert(
        np.argsort(sort_order)[words.codes] + 1, words.lengths.cumsum(), 0
    )


def _aggregate_shard_counts(messages: MessageBatch) -> tuple[MessageBatch, int]:
    """Sum a shard's counts and return its responses and number of distinct training unigrams."""
    keys = messages.keys()
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[starts]
    blocks_per_key = np.diff(starts, append=len(sort_order))
    counts = np.add.reduceat(messages.columns[1][sort_order], starts)
    inverse = np.empty(len(sort_order), np.int64)
    inverse[sort_order] = np.repeat(np.arange(len(keys)), blocks_per_key)

    block_ids = np.repeat(messages.senders, messages.lengths)
    owner_hashes = extend_hashes(
        keys[inverse].view(np.uint64), block_ids.view(np.uint64)
    )
    is_owner = (
        owner_hashes == np.minimum.reduceat(owner_hashes[sort_order], starts)[inverse]
    ) & (counts[inverse] > 1)
    slot_deltas = messages.steps_of(np.cumsum(counts > 1)[inverse])
    n_words = int(np.count_nonzero(counts[keys & MAX_ORDER == 1]))
    return messages.reply(slot_deltas, counts[inverse], is_owner), n_words


def _make_ngram_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - _KEY_BITS)).view(np.int64) & ~MAX_ORDER | length
