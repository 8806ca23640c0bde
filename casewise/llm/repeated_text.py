"""Removal of long byte strings that occur more than once in a collection.

Every byte covered by a string of ``length`` bytes (200) that also starts
anywhere else is removed. The whole collection never meets in one index:

1. Each window of 200 bytes has an anchor, the piece of 32 bytes within it with
   the smallest hash. Equal windows have equal anchors, so only stretches of
   text around equal anchors can share one. Neighbouring windows mostly share
   an anchor and form one stretch.
2. Stretches that are equal as a whole are repeated as a whole; this settles
   copies by counting.
3. Stretches around one anchor that differ, as at the edge of an edit, are
   indexed together by a Burrows-Wheeler transform, but for those in which no
   string of 200 bytes has the hash of another. Breadth-first backward
   extension finds the common prefixes of neighbouring suffixes by increasing
   length and stops at 200: what is then still open is repeated.

An anchor with very many different stretches (the end of a common passage) is
settled by counting the hashes of its single windows, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.words import SpanHasher, byte_values, slices, text_bytes, text_slices
from casewise.session import stored

ANCHOR = 32
INDEX_BYTES = 1 << 20  # text in one index
SLICE = 4 << 20  # text of the rows that a task unpacks at once
TASK_INDEXES = 4  # indexes built by one task, about
MANY = 500  # different stretches of an anchor that still share an index


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows, anchor hash and content hash of every stretch."""
    hasher = SpanHasher(byte_values()[data])
    place = np.arange(max(0, len(data) - ANCHOR + 1), dtype=np.uint64)
    least = (hasher.runs(ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | place
    span, reach = 1, length - ANCHOR + 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    inside = np.zeros(len(least), bool)
    for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        inside[a:max(a, b - length + 1)] = True
    starts = np.flatnonzero(inside)
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(rows) != 0)])[:len(starts)])
    windows = np.diff(np.append(first, len(starts)))
    begins, rows, anchors = starts[first], rows[first], anchors[first]
    return (rows, begins - offsets[rows], windows, hasher.spans(anchors, anchors + ANCHOR).view(np.int64),
            hasher.spans(begins, begins + windows + length - 1).view(np.int64))


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions in order of their first ``depth`` bytes at least."""
    n = len(text)
    wide = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | wide[k:k + n]
    done = 8
    while True:
        order = np.argsort(key)
        new = np.concatenate([[0], key[order][1:] != key[order][:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if done >= depth or rank[order[-1]] == n - 1:
            return order
        key = (rank + 1) * (n + 1)
        key[:max(0, n - done)] += rank[done:] + 1
        done *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Marks the places whose next ``length`` bytes occur elsewhere in ``text`` too.

    Suffixes are in the order of their first ``length`` bytes. ``common[i]`` is
    set once the prefix shared by suffixes i - 1 and i is known to be shorter.
    """
    n = len(text)
    order = _sorted_suffixes(text, length)
    before = text[order - 1]  # the transform: the byte in front of each suffix
    by_byte = np.argsort(before, kind="stable")
    to = np.empty(n, np.int64)
    to[by_byte] = np.arange(n)  # where the suffix that starts one byte earlier stands
    same = before[by_byte][1:] == before[by_byte][:-1]
    prior, after = np.full(n, -1), np.full(n, n)
    prior[by_byte[1:][same]] = by_byte[:-1][same]
    after[by_byte[:-1][same]] = by_byte[1:][same]
    common = np.zeros(n + 1, bool)
    common[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        at = np.arange(sizes.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        # One interval per byte in front: from its first to its last place in the old one.
        first, last = prior[at] < np.repeat(low, sizes), after[at] >= np.repeat(high, sizes)
        low, high = np.sort(to[at[first]]), np.sort(to[at[last]]) + 1
        fresh = ~common[high] | ~common[low]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        common[low] = common[high] = True
    repeated = np.zeros(n, bool)
    shared = np.flatnonzero(~common)
    repeated[order[shared]] = repeated[order[shared - 1]] = True
    return repeated


def _ranges(keys: np.ndarray, starts: np.ndarray, length: int) -> pa.Table:
    """Covered ranges (key, from, to) of repeated windows, joined where they touch."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (np.diff(starts) > length)])[:len(keys)])
    last = np.append(new[1:], len(keys))[:len(new)] - 1
    return pa.table([pa.array(keys[new]), pa.array(starts[new].astype(np.int32)),
                     pa.array((starts[last] + length).astype(np.int32))], ["content", "from", "to"])


def _with_twins(texts: list[bytes], length: int) -> np.ndarray:
    """The texts that may hold a repeated string of ``length`` bytes: the hash of one of theirs occurs again."""
    owner = np.repeat(np.arange(len(texts)), [len(x) + 1 for x in texts])
    starts = np.flatnonzero(owner[length:] == owner[:-length])
    hashes = SpanHasher(byte_values()[np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)]).runs(length)[starts]
    order = np.argsort(hashes)
    again = np.flatnonzero(np.diff(hashes[order]) == 0)
    return np.unique(owner[starts[order[np.concatenate([again, again + 1])]]])


def _index(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(_with_twins(table.column("bytes").to_pylist(), length)))
        if not len(table):
            return _ranges(np.zeros(0, np.int64), np.zeros(0, np.int64), length)
        texts = table.column("bytes").to_pylist()
        sizes = np.array([len(x) + 1 for x in texts])
        # The byte 255 isn't in UTF-8 and parts the stretches.
        text = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
        begins = np.cumsum(sizes) - sizes
        found = np.flatnonzero(repeated_starts(text, length))
        owner = np.searchsorted(begins, found, side="right") - 1
        place = found - begins[owner]
        whole = place + length < sizes[owner]
        return _ranges(table.column("content").to_numpy()[owner[whole]], place[whole], length)
    return run


def _count_windows(parts: int):
    """Repeated windows of one group of hashes, packed by the part that their stretch belongs to."""
    def run(table: pa.Table) -> pa.Table:
        hashes, keys, starts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64)
                                for c in ("hashes", "keys", "starts"))
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = np.flatnonzero(counts[which] > 1)
        again = again[np.argsort(keys[again] % parts, kind="stable")]
        to, first = np.unique(keys[again] % parts, return_index=True)
        cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(again)], strict=False))
        packed = [pa.array([x[again[i:j]].tobytes() for i, j in cuts], pa.binary()) for x in (keys, starts)]
        return pa.table([pa.array(to, pa.int64()), *packed], ["part", "keys", "starts"])
    return run


def _join_windows(length: int):
    """The windows of whole stretches, joined where they touch."""
    def run(table: pa.Table) -> pa.Table:
        return _ranges(*(np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("keys", "starts")), length)
    return run


def repeated_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """(key, ranges): for each key of ``docs`` (key, id, text) the repeated byte ranges, possibly overlapping."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                if offsets[b] - offsets[a] >= length:
                    rows, *rest = stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                    start, windows, anchor, content = rest
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[a:b][rows]), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                         pa.array(anchor), pa.array(content)], ["key", "start", "windows", "anchor", "content"])

    found = stored(docs.select("key", "text").mapInArrow(
        find, "key long, start int, windows int, anchor long, content long"), "repeated-stretches")
    distinct = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("one")), "repeated-contents")
    alike = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = stored(distinct.join(alike, "anchor").select("anchor", "content", "kinds", "one.*"), "repeated-open")
    size = open_.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    indexes = max(64, size // INDEX_BYTES)
    wanted = open_.groupBy("key").agg(F.collect_list(F.struct(
        "start", "windows", "content", F.pmod(F.xxhash64("anchor"), F.lit(indexes)).cast("int").alias("index"),
        (F.col("kinds") > MANY).alias("many"))).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["index", "content", "bytes", "hashes", "keys", "starts"]
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE)):
            single, many = [], []
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if wanted else b""
                for x in wanted or ():
                    piece = data[x["start"]:x["start"] + x["windows"] + length - 1]
                    if x["many"]:
                        hashes = SpanHasher(byte_values()[np.frombuffer(piece, np.uint8)]).runs(length)
                        many.append((hashes.view(np.int64), np.full(len(hashes), x["content"]), np.arange(len(hashes))))
                    else:
                        single.append((x["index"], x["content"], piece, None, None, None))
            if many:
                packed = [np.concatenate(x) for x in zip(*many, strict=True)]
                to = packed[0] % indexes
                order = np.argsort(to, kind="stable")
                bounds = np.searchsorted(to[order], np.arange(indexes + 1))
                for i in np.flatnonzero(np.diff(bounds)).tolist():
                    part = order[bounds[i]:bounds[i + 1]]
                    single.append((i, None, None, *(x[part].tobytes() for x in packed)))
            if single:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in
                                                  zip(zip(*single, strict=True), kinds, strict=True)], names)

    pieces = (docs.join(wanted, "key", "left").mapInArrow(
        cut, "index int, content long, bytes binary, hashes binary, keys binary, starts binary"))
    pieces = stored(pieces, "repeated-pieces")
    # Indexing costs about a second a MB: small tasks, however few bytes they read.
    tasks = max(16, indexes // TASK_INDEXES)
    ranges = "content long, from int, to int"
    partly = (pieces.where("bytes IS NOT NULL").select("index", "content", "bytes").repartition(tasks, "index").groupBy("index")
              .applyInArrow(_index(length), ranges)
              .union(pieces.where("hashes IS NOT NULL").select("index", "hashes", "keys", "starts").groupBy("index")
                     .applyInArrow(_count_windows(indexes), "part long, keys binary, starts binary")
                     .groupBy("part").applyInArrow(_join_windows(length), ranges)))
    whole = distinct.where("copies > 1").select("content", F.lit(0), F.col("one.windows") + length - 1)
    return (found.join(whole.union(partly).toDF("content", "from", "to"), "content")
            .groupBy("key").agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"),
                                                        (F.col("start") + F.col("to")).alias("to"))).alias("ranges")))


def remove_repeated(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                    keep_rows: bool = False) -> DataFrame:
    """Remove all bytes covered by strings of ``length`` bytes that start more than once in the collection.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept_sha256``; with ``keep_rows`` also
    ``row``, a struct of the input's columns other than the text, and ``kept``,
    what is left of the text, where half a character at a cut is dropped.
    Copies lose their text in all places, the first one too. Null and empty
    texts have no bytes; texts under ``length`` bytes stay whole. A repeated
    row counts as a copy.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"),
                        *[F.struct(*(c for c in docs.columns if c != text_col)).alias("row")] * keep_rows)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE)):
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, at, removed, spans = [], 0, 0, 0
                for a, b in sorted((x["from"], x["to"]) for x in ranges or ()):
                    if a > at or not spans:
                        kept.append(data[at:a])
                        spans += 1
                        at = a
                    removed += max(0, b - at)
                    at = max(at, b)
                rest = b"".join([*kept, data[at:]])
                rows.append((len(data), removed, spans, hashlib.sha256(rest).hexdigest(),
                             rest.decode(errors="ignore") if keep_rows and text.is_valid else None))
            if not rows:
                continue
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            extra = {"kept": columns[4], "row": batch.column("row")} if keep_rows else {}
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns[:4], *extra.values()], [*names, *extra])

    schema = f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if keep_rows:
        schema += f", kept string, row {texts.schema['row'].dataType.simpleString()}"
    return texts.join(repeated_ranges(texts, length), "key", "left").mapInArrow(remove, schema)


def without_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of all ``documents`` when passages of 200 bytes that repeat are removed."""
    return remove_repeated(spark.read.parquet(f"{sf_dir}/documents.parquet"))
