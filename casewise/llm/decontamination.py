"""Benchmark items that texts contain, whole and with few edits.

By the q-gram lemma a passage within k edits of an item of m bytes shares at
least m + 1 - q * (k + 1) of its q-grams, all near one diagonal (place in the
text minus place in the item). The shared q-grams are therefore counted in
diagonal bands that overlap, so that no passage falls between two; bands that
reach the bound are joined with their neighbours and verified by an alignment
within them. Only q-grams that an item holds once are counted that way. A
periodic item has too few of those; as its q-grams recur on many diagonals at
once, they are counted in windows of the item's length instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.words import LOWER, SPACE, SpanHasher, byte_values, slices, text_bytes
from casewise.session import stored

Q = 12
EDITS = 0.05  # of an item's length
ITEM_BYTES = 4 << 20  # of benchmark text searched for in one pass
_FOLD = np.where(SPACE, 32, LOWER).astype(np.uint8)
_FILTER_BITS = 22
_SHIFT = 1 << 32  # keeps diagonals positive before the text's start
PIECE = 1 << 16  # diagonals aligned at a time


@dataclass
class ItemIndex:
    """The q-grams of some benchmark items: sorted hashes with item and place, and a filter before them.

    A place is -1 in items that are too periodic to be found by diagonals.
    """

    items: list[np.ndarray]
    sizes: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> ItemIndex:
        items = [_FOLD[np.frombuffer(x.strip().encode(), np.uint8)] for x in texts]
        sizes = np.array([len(x) for x in items], np.int64)
        # As many edits as leave at least one q-gram whole.
        budgets = np.minimum((sizes * EDITS).astype(np.int64), np.maximum(sizes // Q - 1, 0))
        needed = np.maximum(sizes + 1 - Q * (budgets + 1), 1)
        grams, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i, item in enumerate(items):
            hashes, place, times = np.unique(SpanHasher(byte_values()[item]).runs(Q), return_index=True, return_counts=True)
            once = times == 1
            if once.sum() > Q * budgets[i]:
                hashes, place, needed[i] = hashes[once], place[once], once.sum() - Q * budgets[i]
            else:
                place = np.full(len(hashes), -1)
            grams.append(hashes)
            places.append(place)
        owner = np.repeat(np.arange(len(items)), [len(x) for x in grams[1:]])
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        return cls(items, sizes, budgets, needed, hashes[order], owner[order], np.concatenate(places)[order], seen)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(row, item, edits, place in the row's bytes) of every item found."""
        text = _FOLD[data]
        hashes = SpanHasher(byte_values()[text]).runs(Q)
        at = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(self.grams, hashes[at], side=x) for x in ("left", "right"))
        times = high - low
        entry = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
        at = np.repeat(at, times)
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + Q <= offsets[row + 1]
        entry, at, row = entry[inside], at[inside], row[inside]
        owner, place = self.owner[entry], self.place[entry]
        placed = place >= 0
        regions = np.concatenate([self._bands(row[placed], owner[placed], at[placed], place[placed]),
                                  self._windows(row[~placed], owner[~placed], at[~placed])], axis=1)
        found = {}
        for r, i, first, end in _joined(regions):
            for start in range(first, end, PIECE):
                best = found.get((r, i), (self.budgets[i] + 1, 0))
                if best[0] > 0:
                    edits, place = _align(self.items[i], text, start, min(PIECE, end - start), self.budgets[i],
                                          offsets[r], offsets[r + 1])
                    if edits < best[0]:
                        found[r, i] = edits, place
        return [(r, i, edits, int(place - offsets[r])) for (r, i), (edits, place) in sorted(found.items())]

    def _bands(self, row: np.ndarray, owner: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Row, item, first diagonal and end of each band that shares enough q-grams with the item."""
        band = (at - place + _SHIFT) // (self.budgets[owner] + 1)
        key = np.stack([np.tile(row, 2), np.tile(owner, 2), np.concatenate([band, band - 1])])
        place = np.tile(place, 2)
        order = np.lexsort((place, *key[::-1]))
        key, place = key[:, order], place[order]
        new = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))[:key.shape[1]]
        once = new | np.append(True, place[1:] != place[:-1])[:len(new)]  # a q-gram of the item counts once
        counts = np.bincount((np.cumsum(new) - 1)[once], minlength=0)
        row, owner, band = key[:, new][:, counts >= self.needed[key[1, new]]]
        width = self.budgets[owner] + 1
        return np.stack([row, owner, band * width - _SHIFT, (band + 2) * width - _SHIFT])

    def _windows(self, row: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row, item, and range of starts of each passage with enough q-grams of a periodic item."""
        order = np.lexsort((at, owner, row))
        row, owner, at = row[order], owner[order], at[order]
        last = np.arange(len(at)) + self.needed[owner] - 1
        first = np.flatnonzero(last < len(at))
        last = last[first]
        reach = self.sizes[owner[first]] + self.budgets[owner[first]] - Q
        enough = (row[last] == row[first]) & (owner[last] == owner[first]) & (at[last] - at[first] <= reach)
        first, last, reach = first[enough], last[enough], reach[enough]
        return np.stack([row[first], owner[first], at[last] - reach, at[first] + 1])


def _joined(regions: np.ndarray) -> list[list[int]]:
    """Regions of the same row and item that touch, as one; ordered by row, item and start."""
    row, owner, first, end = regions[:, np.lexsort((regions[2], regions[1], regions[0]))]
    if not len(row):
        return []
    group = np.cumsum(np.append(False, (row[1:] != row[:-1]) | (owner[1:] != owner[:-1])))
    apart = group * (_SHIFT * 4)  # no region reaches into the next group's range
    reached = np.maximum.accumulate(end + apart)
    begins = np.flatnonzero(np.append(True, (first + apart)[1:] > reached[:-1]))
    ends = (reached - apart)[np.append(begins[1:], len(row)) - 1]
    return np.stack([row[begins], owner[begins], first[begins], ends], axis=1).tolist()


def _align(item: np.ndarray, text: np.ndarray, diagonal: int, width: int, budget: int, begin: int,
           end: int) -> tuple[int, int]:
    """Fewest edits between the item and any passage in a band of diagonals, and where the passage starts at the latest.

    ``costs[d]`` is the cost of the item's first bytes against text that ends
    on the band's diagonal ``d``.
    """
    diagonals = np.arange(diagonal - budget, diagonal + width + budget)
    far = len(item) + len(diagonals) + 1
    costs = np.where((diagonals >= begin) & (diagonals <= end), 0, far)
    steps = np.arange(len(costs))
    for i, byte in enumerate(item):
        at = diagonals + i
        inside = (at >= begin) & (at < end)
        same = np.where(inside, text[np.clip(at, 0, len(text) - 1)] == byte, False)
        kept = np.where(inside, costs + ~same, far)
        dropped = np.append(costs[1:], far) + 1  # a byte of the item that the text lacks
        best = np.minimum(kept, np.where((at + 1 >= begin) & (at < end), dropped, far))
        costs = np.minimum.accumulate(best - steps) + steps  # bytes of the text that the item lacks
    best = int(costs.argmin())
    return int(costs[best]), int(np.clip(diagonals[best], begin, end))


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items that whole texts contain: one row per text and item.

    Returns the id, ``item``, ``edits`` and ``start_byte``. An item matches with
    edits up to a twentieth of its bytes; letter case A-Z and the kind of white
    space don't count. Items under 12 bytes, null ones and null or empty texts
    match nothing. Repeated rows give repeated results; other columns are not
    read. The items go to all tasks in parts of a fixed size, with one pass
    over the texts for each part; of several parts, each is searched and its
    results stored before the next is sent.
    """
    spark = docs.sparkSession
    items = (benchmark.select(F.col(item_col).alias("item"), F.col(item_text).alias("text"))
             .where(F.octet_length(F.trim("text")) >= Q).distinct())
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (benchmark, item_col)))
    schema = f"`{id_col}` {id_type}, item {item_type}, edits int, start_byte long"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES)
    out = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        names = own.column("item").combine_chunks()
        shared = spark.sparkContext.broadcast((names, ItemIndex.of(own.column("text").to_pylist())))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                for a, b in slices(offsets):
                    found = index.search(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    if found:
                        row, item, edits, place = (pa.array(x, pa.int64()) for x in zip(*found, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).slice(a, b - a).take(row), names.take(item), edits.cast(pa.int32()), place],
                            [id_col, "item", "edits", "start_byte"])

        found = docs.select(id_col, text_col).mapInArrow(run, schema)
        if parts > 1:
            found = stored(found, "benchmark-items")
            shared.destroy()
        out = found if out is None else out.union(found)
    return spark.createDataFrame([], schema) if out is None else out


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` that contain items of ``benchmark``."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
