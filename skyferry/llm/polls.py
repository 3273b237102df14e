"""Multi-stage aggregation by hash key across all blocks of a corpus, with results routed back to each block.

A block reports each of its keys once, packed into one row per receiver. Sending directly to the buckets would defeat
this packing, because a multi-terabyte corpus has as many buckets as a block has keys. Reports are therefore routed in
*hops*, each of which resolves some bits of the bucket id. Each intermediate task partially aggregates its entries by
key before forwarding them, and later propagates the results back to its own senders.

At any corpus size, a task exchanges rows with a bounded number of other tasks and holds about two blocks' worth of
entries. Skew is bounded too: a hot key present in every block adds at most one entry to each of these rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyferry.llm.arrays import pack_by_key, repeat_labels, unpack_column
from skyferry.llm.blocks import Layout, with_sender, map_blocks

Entries = dict[str, np.ndarray]


@dataclass(frozen=True)
class KeyAggregator(ABC):
    """One ``hop`` of a multi-stage aggregation. The blocks are the senders of the first hop.

    An entry has a ``bucket`` and the columns in ``types``: a ``key`` within the bucket, the ``value`` to aggregate,
    and any auxiliary columns needed by ``merge``.
    """

    types: ClassVar[dict[str, type]]

    layout: Layout
    hop: int = 0

    @abstractmethod
    def merge(self, entries: Entries, group_ids: np.ndarray) -> Entries:
        """Aggregate the value and auxiliary columns by key, given each entry's group id. Must be order-independent."""

    @abstractmethod
    def is_news(self, reported: np.ndarray, aggregated: np.ndarray) -> np.ndarray:
        """Return a mask of entries that need a response. For all others, ``aggregated`` must equal ``reported``."""

    @property
    def report_schema(self) -> str:
        return self._schema(self.types)

    def report(self, sender: int, entries: Entries) -> pa.Table:
        """Pack a sender's entries into one row per receiver. Entries must be distinct and sorted by bucket."""
        mask = self.layout.hops[self.hop]
        sender_bits = sender % 2**self.layout.bucket_bits & ~mask
        return self._rows(sender, entries["bucket"] & mask | sender_bits, entries)

    def answers(self, reports: DataFrame) -> DataFrame:
        """Aggregate the reports and return responses addressed to their senders. Decode them with ``read``."""
        schema = self._schema(["key", "value"])
        grouped = reports.groupBy("block")
        if self._is_last:
            return grouped.applyInArrow(
                lambda key, rows: self._answer(key[0].as_py(), rows), schema
            )
        next_hop = replace(self, hop=self.hop + 1)
        partial_aggregates = grouped.applyInArrow(
            lambda key, rows: next_hop.report(key[0].as_py(), self._merged(rows)),
            next_hop.report_schema,
        )
        return map_blocks(
            reports, next_hop.answers(partial_aggregates), self._answer, schema
        )

    @classmethod
    def read(cls, responses: pa.Table) -> Entries:
        """Decode the responses to a sender into entries with aggregated values, in the order they were reported."""
        return cls._entries(responses.sort_by("sender"), bucket_end="sender")

    @property
    def _is_last(self) -> bool:
        return self.hop == len(self.layout.hops) - 1

    def _merged(self, reports: pa.Table) -> Entries:
        entries = self._entries(reports, bucket_end="block")
        group_ids = _dense_rank_keys(entries)
        unique_indices = np.zeros(group_ids.max() + 1, dtype=np.int64)
        unique_indices[group_ids] = np.arange(len(group_ids))
        return {
            name: entries[name][unique_indices] for name in ("bucket", "key")
        } | self.merge(entries, group_ids)

    def _answer(
        self, block_id: int, reports: pa.Table, responses: pa.Table | None = None
    ) -> pa.Table:
        entries = self._entries(reports, bucket_end="block")
        updates = self.read(reports.slice(0, 0) if responses is None else responses)
        group_ids, update_group_ids = np.split(
            _dense_rank_keys(entries, updates), [len(entries["key"])]
        )
        aggregated = self.merge(entries, group_ids)["value"]
        aggregated[update_group_ids] = updates["value"]
        mask = self.is_news(entries["value"], aggregated[group_ids])
        senders = repeat_labels(reports["sender"], reports["key"], self.types["key"])
        reply = {
            "bucket": entries["bucket"][mask],
            "key": entries["key"][mask],
            "value": aggregated[group_ids[mask]],
        }
        return self._rows(block_id, senders[mask], reply)

    def _schema(self, columns: Iterable[str]) -> str:
        packed_columns = [*columns] if self._is_last else [*columns, "bucket"]
        return f"block int, {', '.join(f'{name} binary' for name in packed_columns)}, sender int"

    def _rows(self, sender: int, receivers: np.ndarray, entries: Entries) -> pa.Table:
        types = self.types if self._is_last else self.types | {"bucket": np.uint32}
        columns = {
            name: entries[name].astype(dtype, copy=False)
            for name, dtype in types.items()
            if name in entries
        }
        return with_sender(sender, pack_by_key("block", receivers, **columns))

    @classmethod
    def _entries(cls, rows: pa.Table, bucket_end: str) -> Entries:
        """Unpack rows into entries. Last-hop rows omit the bucket, since it equals their ``bucket_end`` column."""
        entries = {
            name: unpack_column(rows[name], dtype)
            for name, dtype in cls.types.items()
            if name in rows.column_names
        }
        if "bucket" in rows.column_names:
            buckets = unpack_column(rows["bucket"], np.uint32)
        else:
            buckets = repeat_labels(rows[bucket_end], rows["key"], cls.types["key"])
        return entries | {"bucket": buckets.astype(np.int64)}


def _dense_rank_keys(*batches: Entries) -> np.ndarray:
    """Return the zero-based dense rank of each entry by (bucket, key) across all batches."""
    buckets, keys = (
        np.concatenate([batch[name] for batch in batches]) for name in ("bucket", "key")
    )
    ranks = np.unique(keys, return_inverse=True)[1]
    return (
        ranks
        if buckets.min() == buckets.max()
        else np.unique(buckets << 32 | ranks, return_inverse=True)[1]
    )


class _KeyCounter(KeyAggregator):
    """Count occurrences per key, responding only for keys that occur more than once."""

    types = {"key": np.uint32, "value": np.uint32}

    def merge(self, entries: Entries, group_ids: np.ndarray) -> Entries:
        return {
            "value": np.bincount(group_ids, entries["value"])
            .clip(max=2**32 - 1)
            .astype(np.uint32)
        }

    def is_news(self, reported: np.ndarray, aggregated: np.ndarray) -> np.ndarray:
        return aggregated > 1


def count_repeated_keys(
    texts: DataFrame, layout: Layout, extract_keys: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Return the corpus-wide counts of each block's repeated keys, as responses for ``read_corpus_counts``."""
    counter = _KeyCounter(layout)

    def count_block_keys(group_key, rows):
        keys, counts = np.unique(extract_keys(rows), return_counts=True)
        return counter.report(
            group_key[0].as_py(), {"bucket": keys >> 32, "key": keys, "value": counts}
        )

    return counter.answers(
        texts.groupBy("block").applyInArrow(count_block_keys, counter.report_schema)
    )


def read_corpus_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up the corpus-wide count of each of a block's keys, defaulting to 1 for keys with no response."""
    entries = _KeyCounter.read(responses)
    repeated_keys = np.append(
        entries["bucket"] << 32 | entries["key"], np.iinfo(np.int64).max
    )
    positions = np.searchsorted(repeated_keys, keys)
    return np.where(
        repeated_keys[positions] == keys, np.append(entries["value"], 1)[positions], 1
    )
