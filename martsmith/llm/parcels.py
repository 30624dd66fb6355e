"""Shuffle many small fixed-width records by packing them into a few binary rows.

A corpus has about as many shingles as words. Shuffling one row per shingle would move several times the corpus size,
so each text shard packs all of its records for a destination address into one message.

With very many shards, each has only a record or two for any other. Messages are then batched and routed in two hops
over a square grid of the shards: along the sender's row to the destination's column, then along that column. Each shard
then emits two rows per grid column instead of one per shard, and forwards about as much data as it produces.
"""

import functools
import inspect
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps

from martsmith.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    find_run_starts,
)
from martsmith.operators.sizes import get_task_count
from martsmith.storage.scratch import materialize

_MESSAGE_SCHEMA = "address int, sender int, payload binary"
_MESSAGE_BATCH_SCHEMA = "address int, labels binary, payload binary"
# Up to this many shards of a few megabytes, payloads outweigh the per-row overhead, so a second shuffle is not worth it.
_MAX_DIRECT_SHARDS = 1 << 16

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def estimate_shard_count(rows: DataFrame, text_bytes: int, shard_bytes: int) -> int:
    """Return a shard count that keeps each shard near ``shard_bytes`` and all tasks busy."""
    return max(math.ceil(text_bytes / shard_bytes), get_task_count(rows))


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the shuffle files right after the write, without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def as_task_function(method: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap a bound method in a plain function, because Spark would count ``self`` among its arguments."""
    wrappers_by_arity = {
        1: lambda a: method(a),
        2: lambda a, b: method(a, b),
        3: lambda a, b, c: method(a, b, c),
    }
    return wrappers_by_arity[len(inspect.signature(method).parameters)]


def route_messages(
    groups: GroupedData | PandasCogroupedOps,
    method: Callable[..., pa.Table],
    num_shards: int,
) -> DataFrame:
    """Apply ``method`` to each shard's key and tables, and return its messages as rows to be grouped by ``address``.

    ``decode_messages`` returns the same records and senders for both direct and two-hop routing.
    """
    if num_shards <= _MAX_DIRECT_SHARDS:
        return groups.applyInArrow(as_task_function(method), _MESSAGE_SCHEMA)
    grid_width = math.isqrt(num_shards)

    @functools.wraps(method)
    def route_first_hop(
        shard_key: tuple[pa.Scalar, ...], *tables: pa.Table
    ) -> pa.Table:
        messages = method(shard_key, *tables)
        row_start = shard_key[0].as_py() // grid_width * grid_width
        return _batch_messages(
            messages, row_start + messages["address"].to_numpy() % grid_width
        )

    def route_second_hop(batches: pa.Table) -> pa.Table:
        messages = unbatch_messages(batches)
        return _batch_messages(messages, messages["address"].to_numpy())

    return (
        groups.applyInArrow(as_task_function(route_first_hop), _MESSAGE_BATCH_SCHEMA)
        .groupBy("address")
        .applyInArrow(route_second_hop, _MESSAGE_BATCH_SCHEMA)
    )


def encode_messages(
    records: np.ndarray, addresses: np.ndarray, sender: int
) -> pa.Table:
    """Pack the records into one message per destination address."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(addresses[order])
    return pa.table(
        {
            "address": addresses[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "payload": to_binary_array(
                records.take(order, axis=0), np.append(starts, len(order))
            ),
        }
    )


def decode_messages(
    messages: pa.Table, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in all messages and the sender of each record."""
    messages = unbatch_messages(messages)
    data, offsets = flatten_to_bytes(messages["payload"].combine_chunks())
    return data.view(dtype), np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // np.dtype(dtype).itemsize
    )


def unbatch_messages(received: pa.Table) -> pa.Table:
    """Expand batches into individual messages. Unbatched input is returned unchanged."""
    if "labels" not in received.column_names:
        return received
    headers, data = (
        flatten_to_bytes(received[name].combine_chunks())[0]
        for name in ("labels", "payload")
    )
    addresses, senders, sizes = headers.view("<i4").reshape(-1, 3).T
    return pa.table(
        {
            "address": addresses,
            "sender": senders,
            "payload": to_binary_array(data, sizes_to_offsets(sizes)),
        }
    )


def lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    indices = np.searchsorted(sorted_keys, keys) % len(sorted_keys)
    return np.where(sorted_keys[indices] == keys, values[indices], 0)


def _batch_messages(messages: pa.Table, next_hops: np.ndarray) -> pa.Table:
    """Build one batch per next hop, with a header holding the address, sender and size of each message."""
    order = np.argsort(next_hops, kind="stable")
    messages = messages.take(order)
    bounds = np.append(find_run_starts(next_hops[order]), len(order))
    data, offsets = flatten_to_bytes(messages["payload"].combine_chunks())
    headers = np.column_stack(
        [
            messages["address"].to_numpy(),
            messages["sender"].to_numpy(),
            np.diff(offsets),
        ]
    )
    return pa.table(
        {
            "address": next_hops[order[bounds[:-1]]].astype(np.int32),
            "labels": to_binary_array(headers.astype("<i4"), bounds),
            "payload": to_binary_array(data, offsets[bounds]),
        }
    )
