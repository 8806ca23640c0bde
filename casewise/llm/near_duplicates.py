"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two texts link when their sets of five-word shingles overlap by three quarters
of their union. All texts of one set count as one. The join runs in steps:

1. Every shingle of every set is sent to its hash bucket, packed in arrays.
   There it shows which shingles at least two sets have. A set whose own
   shingles make up more than a quarter has no partner and is done.
2. The others are left with their shared shingles only. Ordered from rare to
   common, linked sets must meet in the first quarter; sets that meet form
   candidate groups, which in practice are the groups of copies.
3. Each group is cut into tiles. Within a tile, sets of similar size are
   compared by bitmap signatures, whose bit counts bound the overlap from
   above, and the rest by exact intersection of sorted arrays. Sets that are
   already connected aren't compared, and all tiles of a large group get its
   most typical set, which connects most of it. The sets that are still apart
   from the main part then meet all others of similar size, two tiles a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.packed import SET, pack, unpack
from casewise.llm.words import mix, shingle_hashes, slices, text_bytes, text_slices, word_hashes
from casewise.operators.graph import connected_components
from casewise.session import stored

TILE = 512  # sets in a tile, about; a task compares one or two tiles
SIGNATURE_BITS = 2048


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        hashes, rows = shingle_hashes(*word_hashes(data[offsets[first]:offsets[last]],
                                                   offsets[first:last + 1] - offsets[first]))
        bounds = np.searchsorted(rows, np.arange(last - first + 1))
        for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            one = np.sort(hashes[a:b])
            yield one[np.concatenate([[True], one[1:] != one[:-1]])] if b > a else one


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal sets share."""
    return int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def candidate_sets(docs: DataFrame, text_col: str, percent: int, buckets: int) -> DataFrame:
    """Sets that may have a partner: ``id``, ``size``, their shared shingles, how common those are, and
    the first of them, in which linked sets must meet."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in (part for whole in batches for part in text_slices(whole, text_col, 4 << 20)):
            found = {i: x for x in shingle_sets(batch.column(0)) if len(x) and (i := set_id(x)) not in sent}
            if found:
                sent.update(found)
                sizes = np.array([len(x) for x in found.values()])
                sets = np.zeros(len(found), SET)
                sets["id"], sets["size"], sets["count"] = list(found), sizes, sizes
                shingles = np.concatenate(list(found.values()))
                yield pack((shingles % np.uint64(buckets)).astype(np.int64), sets, {"items": shingles.astype("<u8")})

    def shared(table: pa.Table) -> pa.Table:
        sets, items = unpack(table, items="<u8")
        owner = np.repeat(np.arange(len(sets)), sets["count"])
        order = np.lexsort((sets["id"][owner], items))
        items, owner = items[order], owner[order]
        ids = sets["id"][owner]
        new = np.concatenate([[True], (items[1:] != items[:-1]) | (ids[1:] != ids[:-1])])
        items, owner = items[new], owner[new]  # one set may come from several tasks
        begins = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
        spread = np.repeat(np.diff(np.append(begins, len(items))), np.diff(np.append(begins, len(items))))
        items, owner, spread = items[spread > 1], owner[spread > 1], spread[spread > 1]
        order = np.argsort(owner, kind="stable")
        own, counts = np.unique(owner, return_counts=True)
        sets = sets[own]
        sets["count"] = counts
        to = np.repeat(sets["id"].view("<u8") % np.uint64(buckets), counts).astype(np.int64)
        return pa.Table.from_batches([pack(to, sets, {"items": items[order], "spread": spread[order].astype("<u4")})])

    def gather(table: pa.Table) -> pa.Table:
        sets, items, spread = unpack(table, items="<u8", spread="<u4")
        owner = np.repeat(sets["id"], sets["count"])
        order = np.lexsort((items, spread, owner))
        items, spread, owner = items[order], spread[order], owner[order]
        ids, begins, counts = np.unique(owner, return_index=True, return_counts=True)
        sizes = sets["size"][np.unique(sets["id"], return_index=True)[1]]
        rows = []
        for i, n, a, k in zip(ids.tolist(), sizes.tolist(), begins.tolist(), counts.tolist(), strict=True):
            if 100 * k >= percent * n:
                ahead = n - -(-percent * n // 100) + 1 - (n - k)  # those without a partner come first
                rows.append((i, n, np.sort(items[a:a + k]).tobytes(), float(spread[a:a + k].sum()) / n,
                             items[a:a + max(ahead, 0)].view("<i8")))
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.float64(), pa.list_(pa.int64())]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        return pa.table([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                        ["id", "size", "items", "weight", "first"])

    return (docs.select(text_col).mapInArrow(scatter, "bucket int, sets binary, items binary")
            .groupBy("bucket").applyInArrow(shared, "bucket int, sets binary, items binary, spread binary")
            .groupBy("bucket").applyInArrow(gather, "id long, size int, items binary, weight double, first array<long>"))


def tile_links(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], labels: np.ndarray,
               sides: np.ndarray, percent: int = 75) -> list[tuple[int, int]]:
    """Links that connect the sets as far as their similarities do; equal labels are connected already.

    Sets of side 0 are all compared; those of other sides only with another side's.
    """
    order = np.argsort(sizes, kind="stable")
    sides = sides[order]
    ids, sizes, labels = ids[order], sizes[order].astype(np.int64), np.unique(labels[order], return_inverse=True)[1]
    sets = [sets[i] for i in order]
    own = sizes - np.array([len(x) for x in sets])
    marks = np.array([np.packbits(np.bincount((mix(x) % np.uint64(SIGNATURE_BITS)).astype(np.int64),
                                              minlength=SIGNATURE_BITS).astype(np.uint8) & 1) for x in sets])
    marks = marks.view(np.uint64)
    links = []
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")  # the band of sizes that can link
        near = i + 1 + np.flatnonzero((labels[i + 1:end] != labels[i]) & ((sides[i + 1:end] != sides[i]) | (sides[i] == 0)))
        if not len(near):
            continue
        apart = np.bitwise_count(marks[near] ^ marks[i]).sum(axis=1, dtype=np.int64) + own[near] + own[i]
        total = sizes[near] + sizes[i]
        # overlap <= (total - apart) / 2, and a link needs overlap * (100 + percent) >= total * percent
        near = near[(total - apart) * (100 + percent) >= 2 * total * percent]
        for j in near.tolist():
            if labels[j] != labels[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((int(ids[i]), int(ids[j])))
                    labels[labels == labels[j]] = labels[i]
    return links


def shared_keys(links: list[tuple[int, int]], centre: int) -> list[tuple[int, int]]:
    """Each linked node with a key, one of the nodes, that all have in common which the links connect.

    It is ``centre`` for those connected with it, so groups of several tiles that have the same centre share the key.
    """
    key = {node: node for link in links for node in link}

    def find(node: int) -> int:
        while key[node] != node:
            key[node] = node = key[key[node]]
        return node

    for a, b in links:
        a, b = find(a), find(b)
        if b == centre:
            a, b = b, a
        key[b] = a
    return [(node, find(node)) for node in key]


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Labels that links connect among the ``members`` of each ``group`` and ``tile``, as far as their ``side`` allows.

    Connected labels share a key.
    """

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, "<u8") for x in table.column("items").to_pylist()]
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        links = tile_links(ids, table.column("size").to_numpy(), sets, labels, table.column("side").to_numpy(), percent)
        label = dict(zip(ids.tolist(), labels.tolist(), strict=True))
        found = shared_keys([(label[a], label[b]) for a, b in links], table.column("centre")[0].as_py())
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["node", "key"])

    return (members.select("group", "tile", "id", "size", "items", "label", "side", "centre").groupBy("group", "tile")
            .applyInArrow(compare, "node long, key long"))


def _pair_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Members of large groups, once for each pair of tiles in which they meet sets that they may still link with.

    Every two sets of a group meet once, unless both have the label ``main`` or their sizes rule a link out.
    """
    # Linked sets lie in the same or in neighbouring bands; the small excess makes up for rounding.
    width = max(math.log(100 / percent), 0.01) * (1 + 1e-9)
    band, apart = F.floor(F.log("size") / width), (F.col("label") != F.col("main")).cast("long")
    members = members.select("group", "id", "size", "items", "label", F.col("main").alias("centre"),
                             (2 * band + apart).alias("block"))
    blocks = members.groupBy("group", "block").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    meets = blocks.join(blocks.toDF("group", "_block", "_tiles"), "group").where(
        "abs(block div 2 - _block div 2) <= 1 AND (block % 2 = 1 OR _block % 2 = 1)")
    own = F.shiftleft("block", 32) + F.pmod(F.xxhash64("id"), F.col("tiles"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_tiles") - 1), lambda t: F.shiftleft("_block", 32) + t)
    met = members.join(meets, ["group", "block"]).select(
        "group", "id", "size", "items", "label", "centre", own.alias("own"), F.explode(others).alias("other"))
    return met.withColumn("tile", F.struct(F.least("own", "other"), F.greatest("own", "other"))).withColumn(
        "side", F.signum(F.col("own") - F.col("other")).cast("int"))


def _connect(links: DataFrame) -> DataFrame:
    """(id, label) of all linked sets; ``links`` has the keys that they share."""
    return connected_components(links).toDF("id", "label")


def link_sets(candidates: DataFrame, percent: int = 75) -> DataFrame:
    """(id, label): the sets that link with others, and the smallest id that their links reach."""
    groups = connected_components(candidates.select(F.col("id").alias("node"), F.explode("first").alias("key")))
    groups = groups.toDF("id", "group")
    counts = groups.groupBy("group").count().where("count > 1")
    typical = (candidates.select("id", "weight").join(groups, "id").groupBy("group")
               .agg(F.max(F.struct("weight", "id")).alias("_best")))
    counts = counts.join(typical, "group").select(
        "group", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"), F.col("_best.id").alias("typical"))
    members = stored(candidates.drop("first", "weight").join(groups, "id").join(counts, "group")
                     .withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")), "near-duplicate-members")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    spread = F.when(F.col("id") == F.col("typical"), every).otherwise(F.array("own"))
    tiles = members.withColumn("label", F.col("id")).withColumn("tile", F.explode(spread)).withColumn("side", F.lit(0))
    tiles = tiles.withColumn("centre", F.col("typical"))
    links = stored(_compare(tiles, percent), "near-duplicate-links")
    labels = _connect(links)
    large = members.where("tiles > 1")
    if large.isEmpty():
        return labels
    large = stored(large.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")),
                   "near-duplicate-tiles")
    main = (large.groupBy("group", "label").count().groupBy("group")
            .agg(F.max(F.struct("count", "label")).alias("_main")).select("group", F.col("_main.label").alias("main")))
    return _connect(links.union(_compare(_pair_tiles(large.join(main, "group"), percent), percent)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id that links reach. Words are parted by ASCII white space and
    A-Z count as a-z; a text with fewer than five words has one shingle. Null
    and empty texts have none and stay alone, as do texts without a partner.
    Repeated rows are kept; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(64, size >> 23)  # 8 MB of text each

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(x), set_id(x) if len(x) else None) for x in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
                                              pa.array([i for _, i in sets], pa.int64())], ["_doc", "n_shingles", "id"])

    texts = stored(docs.select(id_col, text_col).mapInArrow(describe, f"_doc {id_type}, n_shingles long, id long"),
                   "near-duplicate-texts")
    labels = link_sets(stored(candidate_sets(docs, text_col, percent, buckets), "near-duplicate-sets"), percent)
    texts = texts.join(labels, "id", "left").select("_doc", "n_shingles", F.coalesce("label", "id").alias("_label"))
    least = texts.where("_label IS NOT NULL").groupBy("_label").agg(F.min("_doc").alias("_least"))
    return texts.join(least, "_label", "left").select(
        F.col("_doc").alias(id_col), "n_shingles", F.coalesce("_least", "_doc").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
