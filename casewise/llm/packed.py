"""Many small items per row: arrays that travel through a shuffle as one value per bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: An owner of items: its id, a number that goes with it, and how many items follow.
SET = np.dtype([("id", "<i8"), ("size", "<i4"), ("count", "<i4")])


def pack(keys: np.ndarray, sets: np.ndarray, items: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket: the sets that have items in it, with their counts, and the items in set order."""
    order = np.argsort(keys, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sets["count"])[order]
    used, begins = np.unique(keys[order], return_index=True)
    rows = []
    for b, first, last in zip(used.tolist(), begins.tolist(), np.append(begins, len(keys))[1:].tolist(), strict=True):
        part = slice(first, last)
        own, counts = np.unique(owner[part], return_counts=True)
        head = sets[own]
        head["count"] = counts
        rows.append([b, head.tobytes(), *(x[order[part]].tobytes() for x in items.values())])
    kinds = [pa.int32(), *[pa.binary()] * (1 + len(items))]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                                      if rows else [pa.array([], k) for k in kinds], ["bucket", "sets", *items])


def unpack(table: pa.Table, **items: str) -> tuple[np.ndarray, ...]:
    """The rows of a bucket as arrays again."""
    return tuple(np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                 for name, kind in {"sets": SET, **items}.items())


def tree_sum(parts: DataFrame, kind: type) -> np.ndarray:
    """The sum of arrays that tasks return as one binary column, added up in the tasks as a tree."""
    return parts.rdd.map(lambda row: np.frombuffer(row[0], kind)).treeReduce(np.add, depth=4)
