"""Send 64-bit keys with their owners' ids to shards by key, packed: one row per slice and shard, not per key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricevault.llm.arrays import as_blobs, joined

PACKED = "shard int, owners binary, counts binary, keys binary"


def pack(shards: np.ndarray, owners: np.ndarray, keys: np.ndarray) -> list[pa.Array]:
    """Rows of :data:`PACKED` for (owner, key) pairs that go to the given shards."""
    order = np.lexsort((owners, shards))
    shards, owners, keys = shards[order], owners[order], keys[order]
    new_shard = np.flatnonzero(np.diff(shards, prepend=-1))
    new_owner = np.flatnonzero(np.diff(shards, prepend=-1).astype(bool) | (np.diff(owners, prepend=0) != 0) | (np.arange(len(owners)) == 0))
    cuts = np.append(np.searchsorted(new_owner, new_shard), len(new_owner))
    return [
        pa.array(shards[new_shard].astype(np.int32)),
        as_blobs(owners[new_owner], cuts),
        as_blobs(np.diff(np.append(new_owner, len(owners))).astype(np.int32), cuts),
        as_blobs(keys, np.append(new_shard, len(keys))),
    ]


def unpack(table: pa.Table, kind: np.dtype | type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Owners and keys of all packed pairs in a table; ``kind`` is the type that the keys were packed with."""
    owners, _ = joined(table["owners"], np.int64)
    counts, _ = joined(table["counts"], np.int32)
    return np.repeat(owners, counts), joined(table["keys"], kind)[0]


def unpack_once(table: pa.Table, kind: np.dtype | type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`unpack`, but of an owner that several slices sent, only the keys of one slice."""
    owners, _ = joined(table["owners"], np.int64)
    counts, _ = joined(table["counts"], np.int32)
    once = np.zeros(len(owners), bool)
    once[np.unique(owners, return_index=True)[1]] = True
    return np.repeat(owners[once], counts[once]), joined(table["keys"], kind)[0][np.repeat(once, counts)]
