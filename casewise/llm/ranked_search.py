"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds one signature per document: a Bloom filter of its terms. A term
is entered once for each level that its number of occurrences reaches, so a
signature tells about how often a term occurs. The signatures of documents of
similar size are stored together, turned by a quarter: one row per bit position,
one column per document. The rows of a term's positions, and-ed, show all
documents that may hold it, and a few that don't.

A search never misses a document, because signatures only overestimate:

1. The sum of the weights that a document's signature admits bounds its score
   from above. The 2 k documents with the highest bounds are scored exactly; the
   k-th best of them is a score that the results reach at least. For this choice
   a document's most valuable term counts little: among very many documents,
   the highest bounds would be those of short ones that seem to hold a rare term.
2. All documents whose bound doesn't rule out such a score are scored exactly.

Queries go through in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.llm.packed import tree_sum
from casewise.llm.words import LOWER, byte_values, mix, slices, span_hashes, text_bytes, words
from casewise.session import stored

ITEMS = 512  # queries in a block
PROBES = 4  # bit positions of an entry
BLOCK_BITS = 1 << 25  # bits in a block of signatures, about
ROWS = 2048  # documents scored at once
SMALL = 500_000  # candidate pairs that are sent to all tasks; more are joined by a shuffle

TERM = np.zeros(256, bool)  # digits, a-z, A-Z, and every byte of other characters
TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _levels() -> np.ndarray:
    """Counts at which a term is entered once more: each up to 16, then in steps of an eighth."""
    levels = [*range(1, 17)]
    while levels[-1] < 2**40:
        levels.append(levels[-1] * 9 // 8)
    return np.array(levels, np.int64)


LEVELS = _levels()


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of every distinct term, and how many terms each row has."""
    starts, ends, before = words(data, offsets, TERM)
    hashes = span_hashes(byte_values()[LOWER[data]], starts, ends)
    lengths = np.diff(before)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((hashes, rows))
    hashes = hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[:len(rows)])
    return rows[new], hashes[new], np.diff(np.append(new, len(rows))), lengths


def _places(hashes: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """The bit positions of each entry, one row per probe."""
    x = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    step = (x >> np.uint64(32)) | np.uint64(1)
    return np.array([((x + np.uint64(i) * step) & np.uint64(width - 1)) for i in range(PROBES)]).astype(np.int64)


def build_index(docs: DataFrame) -> DataFrame:
    """Signature blocks of documents (key, id, text): keys, ids, lengths in terms, ``width`` and ``bits``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch.column("text"))
        signatures, lengths = [], []
        for a, b in slices(offsets):
            rows, hashes, counts, terms = term_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            reached = np.searchsorted(LEVELS, counts, side="right")
            bounds = np.searchsorted(rows, np.arange(b - a + 1))
            lengths.append(terms)
            for first, last in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
                times = reached[first:last]
                entries = int(times.sum())
                level = np.arange(entries) - np.repeat(np.cumsum(times) - times, times)
                width = 1 << max(6, (16 * entries - 1).bit_length())  # 16 to 32 bits an entry
                signatures.append((width, _places(np.repeat(hashes[first:last], times), level, width)))
        lengths = np.concatenate(lengths)
        widths = np.array([width for width, _ in signatures])
        for width in np.unique(widths[lengths > 0]).tolist():  # documents without terms are never found
            alike = np.flatnonzero((widths == width) & (lengths > 0))
            for first in range(0, len(alike), most := max(8, BLOCK_BITS // width)):
                chosen = alike[first:first + most]
                bits = np.zeros((width, -(-len(chosen) // 8)), np.uint8)
                for column, row in enumerate(chosen.tolist()):
                    bits[signatures[row][1], column >> 3] |= 128 >> (column & 7)
                picked, ends = pa.array(chosen), np.array([0, len(chosen)], np.int32)
                lists = [pa.ListArray.from_arrays(ends, x) for x in (
                    batch.column("key").take(picked), batch.column("id").take(picked), pa.array(lengths[chosen]))]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([width]), pa.array([bits.tobytes()], pa.binary())],
                                                 ["keys", "ids", "lengths", "width", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield from blocks(batch)

    return docs.mapInArrow(run, f"keys array<long>, ids array<{id_type}>, lengths array<long>, width long, bits binary")


class Queries:
    """A block of queries: their distinct terms with weights, and which queries hold each term."""

    def __init__(self, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        items, hashes, _, _ = term_counts(data, offsets)
        self.size = len(texts)
        self.terms, which = np.unique(hashes, return_inverse=True)
        order = np.argsort(which, kind="stable")
        self.items = items[order]
        self.first = np.searchsorted(which[order], np.arange(len(self.terms) + 1))
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.words = 1

    def weigh(self, frequencies: np.ndarray, documents: int, words: int) -> None:
        self.documents, self.words = documents, max(1, words)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                                 for n in frequencies.tolist()], np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the terms, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def scores(self, terms: np.ndarray, rows: np.ndarray, counts: np.ndarray, lengths: np.ndarray,
               wary: bool = False) -> np.ndarray:
        """Scores (queries x documents) from how often each term occurs in each row.

        ``wary`` counts only a sixteenth of the most valuable term of each.
        """
        norm = 50 + 50 * lengths * self.documents // self.words
        value = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[rows]))
        holders = self.first[terms + 1] - self.first[terms]
        place = np.arange(holders.sum()) + np.repeat(self.first[terms] - np.cumsum(holders) + holders, holders)
        cell = self.items[place] * len(lengths) + np.repeat(rows, holders)
        # Sums of whole numbers far below 2**53: exact in floating point.
        value = np.repeat(value, holders)
        total = np.bincount(cell, value, minlength=self.size * len(lengths)).astype(np.int64)
        if wary:
            most = np.zeros_like(total)
            np.maximum.at(most, cell, value)
            total -= most - (most >> 4)
        return total.reshape(self.size, len(lengths))

    def bounds(self, bits: np.ndarray, lengths: np.ndarray, wary: bool = False) -> np.ndarray:
        """Scores that the documents of a block of signatures don't exceed; ``wary`` as in :meth:`scores`."""
        width, wide = bits.shape
        probes = _places(self.terms, 0, width)
        held = bits[probes[0]]
        for one in probes[1:]:
            held &= bits[one]
        terms, rows = np.divmod(np.flatnonzero(np.unpackbits(held)), 8 * wide)
        level, still = np.zeros(len(terms), np.int64), np.arange(len(terms))
        while len(still):
            places = _places(self.terms[terms[still]], level[still] + 1, width)
            column = rows[still]
            present = np.bitwise_and.reduce(bits[places, column >> 3]) & (128 >> (column & 7))
            still = still[(present > 0) & (level[still] < len(LEVELS) - 2)]
            level[still] += 1
        return self.scores(terms, rows, LEVELS[level + 1] - 1, lengths, wary)


def _signatures(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """Keys, ids, lengths and bits of each block, at most ``ROWS`` documents at a time."""
    for i in range(len(batch)):
        keys, ids, lengths = (batch.column(c)[i].values for c in ("keys", "ids", "lengths"))
        bits = np.frombuffer(batch.column("bits")[i].as_buffer(), np.uint8).reshape(batch.column("width")[i].as_py(), -1)
        for first in range(0, len(keys), ROWS):
            part = slice(first, first + ROWS)
            yield keys.to_numpy()[part], ids[part], lengths.to_numpy()[part], bits[:, first >> 3:(first + ROWS) >> 3]


def _frequencies(docs: DataFrame, queries: Broadcast) -> np.ndarray:
    """In how many documents each query term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        total = np.zeros(len(asked.terms), np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in slices(offsets):
                found = asked.find(term_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[1])
                total += np.bincount(found[found >= 0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sum"])

    return tree_sum(docs.select("text").mapInArrow(count, "sum binary"), np.int64)


def _best_bounds(index: DataFrame, queries: Broadcast, k: int) -> DataFrame:
    """(key, items): the ``k`` documents with the highest wary bounds for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        least = np.ones(asked.size, np.int64)
        best = np.zeros((3, 0), np.int64)  # item, bound, key
        for batch in batches:
            for keys, _, lengths, bits in _signatures(batch):
                bounds = asked.bounds(bits, lengths, wary=True)
                items, rows = np.nonzero(bounds >= least[:, None])
                best = np.hstack([best, [items, bounds[items, rows], keys[rows]]])
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                first = np.searchsorted(best[0], np.arange(asked.size + 1))
                best = best[:, np.arange(best.shape[1]) - first[best[0]] < k]
                first = np.searchsorted(best[0], np.arange(asked.size + 1))
                full = np.flatnonzero(np.diff(first) == k)
                least[full] = best[1, first[full + 1] - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "bound", "key"])

    order = Window.partitionBy("item").orderBy(F.desc("bound"), "key")
    # Rows that are equal as a whole share a key: each is scored once for an item.
    return (index.mapInArrow(run, "item long, bound long, key long").withColumn("_at", F.row_number().over(order))
            .where(F.col("_at") <= k).groupBy("key").agg(F.collect_set("item").alias("items")))


def _open(index: DataFrame, queries: Broadcast, least: np.ndarray, last: np.ndarray) -> DataFrame:
    """(key, items): the documents whose bound reaches the ``least`` score of some queries.

    With just that score, an id after ``last`` is too late.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            for keys, ids, lengths, bits in _signatures(batch):
                bounds = asked.bounds(bits, lengths)
                enough = bounds >= least[:, None]
                if pa.types.is_integer(ids.type) and not ids.null_count:  # copies of one text tie by the thousand
                    enough &= (bounds > least[:, None]) | (ids.to_numpy() <= last[:, None])
                rows, items = np.nonzero(enough.T)
                some, first = np.unique(rows, return_index=True)
                ends = pa.array(np.append(first, len(rows)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.ListArray.from_arrays(ends, pa.array(items))],
                                                 ["key", "items"])

    # Rows that are equal as a whole share a key, and each finds its queries by it.
    return index.mapInArrow(run, "key long, items array<long>").groupBy("key").agg(F.first("items").alias("items"))


def _score(docs: DataFrame, wanted: DataFrame, queries: Broadcast) -> DataFrame:
    """(item, id, score): exact scores above 0 of the documents for the queries named by ``wanted`` (key, items)."""
    wanted = stored(wanted, "search-candidates")
    if (wanted.agg(F.sum(F.size("items"))).first()[0] or 0) <= SMALL:
        wanted = F.broadcast(wanted)
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets):
                for a in range(first, last, ROWS):
                    b = min(a + ROWS, last)
                    rows, hashes, counts, lengths = term_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    found = asked.find(hashes)
                    known = found >= 0
                    scores = asked.scores(found[known], rows[known], counts[known], lengths)
                    items = batch.column("items").slice(a, b - a)
                    row = np.repeat(np.arange(b - a), items.value_lengths().to_numpy())
                    item = items.flatten().to_numpy()
                    score = scores[item, row]
                    row, item, score = row[score > 0], item[score > 0], score[score > 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item), batch.column("id").take(pa.array(a + row)), pa.array(score)], ["item", "id", "score"])

    return docs.join(wanted, "key").select("id", "text", "items").mapInArrow(run, f"item long, id {id_type}, score long")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item, exactly.

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z count as a-z. A score adds up, over the item's distinct terms, a
    weight for rare terms times a share that grows with the term's occurrences and
    falls with the document's length. Returns item_col, rank, id_col and score; ties
    go to the smaller id. Null and empty texts have no terms: such documents are
    never found and such items find nothing. Repeated documents each take a
    rank; an item that is repeated as a whole counts once. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = stored(build_index(docs), "search-index")
    each = F.explode("lengths").alias("n")
    documents, words = index.select(each).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    item_type, id_type = (x.dataType.simpleString() for x in (items.schema[item_col], docs.schema["id"]))
    out = spark.createDataFrame([], f"`{item_col}` {item_type}, rank int, `{id_col}` {id_type}, score long")
    if not documents:
        return out
    asked = items.select(F.col(item_col), F.col(item_text_col)).where(F.length(item_text_col) > 0).distinct()
    block: list = []
    for item in [*asked.toLocalIterator(), None]:
        if item is not None:
            block.append(item)
        if not block or (item is not None and len(block) < ITEMS):
            continue
        queries = Queries([text for _, text in block])
        plain = spark.sparkContext.broadcast(queries)  # the terms of at most ITEMS texts
        queries.weigh(_frequencies(docs, plain), documents, words)
        weighed = spark.sparkContext.broadcast(queries)
        first = _ranked(_score(docs, _best_bounds(index, weighed, 2 * k), weighed), k).where(F.col("rank") == k)
        least, last = np.ones(len(block), np.int64), np.full(len(block), 2**63 - 1)
        for row in first.select("item", "score", "id").collect():  # one row an item
            least[row.item] = row.score
            if isinstance(row.id, int):
                last[row.item] = row.id
        names = spark.createDataFrame([(i, x[0]) for i, x in enumerate(block)], f"item long, _item {item_type}")
        best = _ranked(_score(docs, _open(index, weighed, least, last), weighed), k).join(F.broadcast(names), "item")
        out = out.union(stored(best.select("_item", "rank", "id", "score"), "search-results"))
        plain.destroy()
        weighed.destroy()
        block = []
    return out


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best of all ``documents`` for every ``benchmark`` item."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(documents, benchmark)
