"""Exchange integer arrays between many groups of a DataFrame, using a few bytes per entry.

Shuffling one row per entry would move several times the size of the corpus, so entries are packed
into binary packets. If every sender wrote directly to every receiver, a large job would produce
only tiny packets. Each sender therefore emits at most about ``FAN_OUT`` packets, and intermediate
hops forward their messages, resolving one digit of the receiver's address per shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightmill.llm.batches import lengths_to_offsets, concat_ranges
from sightmill.llm.packing import pack, unpack
from sightmill.llm.words import extend_hashes

FAN_OUT = 256
PACKET_SCHEMA = "sender bigint, stop bigint, payload binary"


@dataclass(frozen=True)
class MessageBatch:
    """A columnar batch of messages.

    Message ``i`` has a sender, a receiver and ``lengths[i]`` consecutive entries of every column.
    """

    senders: np.ndarray
    receivers: np.ndarray
    lengths: np.ndarray
    columns: Sequence[np.ndarray]

    @classmethod
    def about(
        cls, keys: np.ndarray, sender: int, receivers: np.ndarray, *columns
    ) -> Self:
        """Build one sender's messages from entries sorted by ``receivers``, then by ``keys``."""
        starts = np.flatnonzero(np.diff(receivers, prepend=-1))
        lengths = np.diff(starts, append=len(receivers))
        headers = cls(np.full(len(starts), sender), receivers[starts], lengths, [])
        return headers.holding(headers.steps_of(keys), *columns)

    @classmethod
    def open(cls, packets: pa.Table) -> Self:
        """Deserialize one or more packets into messages sorted by sender and receiver."""
        parts = zip(*map(unpack, packets["payload"].to_pylist()))
        senders, receivers, lengths, *columns = map(np.concatenate, parts)
        return cls(senders, receivers, lengths, columns).take(
            np.lexsort([receivers, senders])
        )

    def steps_of(self, keys: np.ndarray) -> np.ndarray:
        """Delta-encode keys that are sorted within each message, to reduce their packed size."""
        deltas = np.diff(keys, prepend=0)
        starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        deltas[starts] = keys[starts]
        return deltas

    def keys(self) -> np.ndarray:
        """Decode the delta-encoded keys in the first column."""
        prefix_sums = lengths_to_offsets(self.columns[0])
        return prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(self.lengths)[:-1]], self.lengths
        )

    def holding(self, *columns: np.ndarray) -> Self:
        """Return a batch with the same headers and the given payload columns."""
        return MessageBatch(self.senders, self.receivers, self.lengths, columns)

    def reply(self, *columns: np.ndarray) -> Self:
        """Build replies to the senders, with one entry for each entry received."""
        return MessageBatch(self.receivers, self.senders, self.lengths, columns)

    def only(self, mask: np.ndarray) -> Self:
        """Return a header-only batch whose lengths count just the entries selected by ``mask``."""
        lengths = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.lengths)])
        return MessageBatch(self.senders, self.receivers, lengths, [])

    def take(self, indices: np.ndarray) -> Self:
        """Select the messages at the given indices."""
        lengths = self.lengths[indices]
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[indices], lengths
        )
        columns = [column[entry_indices] for column in self.columns]
        return MessageBatch(
            self.senders[indices], self.receivers[indices], lengths, columns
        )


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages between groups, using addresses of ``n_hops`` digits in base ``radix``."""

    n_hops: int
    radix: int

    @classmethod
    def among(cls, n_groups: int) -> Self:
        """Create a router for ``n_groups`` with the fewest hops that ``FAN_OUT`` allows."""
        n_hops = max(1, math.ceil(math.log(n_groups, FAN_OUT)))
        return cls(n_hops, math.ceil(n_groups ** (1 / n_hops)))

    def send(self, batch: MessageBatch, hop: int = 1) -> pa.Table:
        """Pack messages into ``PACKET_SCHEMA`` rows, one per target (``stop``) of this ``hop``."""
        targets = batch.receivers
        if hop < self.n_hops:
            modulus = self.radix ** (self.n_hops - hop)
            dst = self._addresses(batch.receivers)
            src = self._addresses(batch.senders)
            targets = dst - dst % modulus + src % modulus
        sort_order = np.argsort(targets, kind="stable")
        batch, targets = batch.take(sort_order), targets[sort_order]
        offsets = lengths_to_offsets(batch.lengths)
        rows = []
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(targets, prepend=-1)), len(targets)]
        ):
            headers = (
                part[start:end]
                for part in (batch.senders, batch.receivers, batch.lengths)
            )
            columns = (
                column[offsets[start] : offsets[end]] for column in batch.columns
            )
            rows.append(
                (batch.senders[start], targets[start], pack(*headers, *columns))
            )
        return build_packet_table(rows)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Relay first-hop packets until each packet's ``stop`` is the receiver of its messages."""
        for hop in range(2, self.n_hops + 1):
            packets = self._relay(packets, hop)
        return packets

    def _relay(self, packets: DataFrame, hop: int) -> DataFrame:
        return packets.groupBy("stop").applyInArrow(
            lambda received: self.send(MessageBatch.open(received), hop), PACKET_SCHEMA
        )

    def _addresses(self, group_ids: np.ndarray) -> np.ndarray:
        hashes = extend_hashes(group_ids.astype(np.uint64), np.uint64(1))
        return (hashes % np.uint64(self.radix**self.n_hops)).astype(np.int64)


def build_packet_table(rows: Sequence[tuple[int, int | None, bytes]]) -> pa.Table:
    """Build an Arrow table with ``PACKET_SCHEMA`` from (sender, stop, payload) tuples."""
    packet_type = pa.struct(
        {"sender": pa.int64(), "stop": pa.int64(), "payload": pa.binary()}
    )
    return pa.Table.from_struct_array(pa.array(rows, packet_type))
