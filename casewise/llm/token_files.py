"""Token-id files: every document compressed by itself with one shared dictionary.

Short documents hold too little to compress well alone. A zstandard dictionary
trained on id arrays of the collection makes up for that, and each document
stays readable without its neighbours. A collection is a folder of three tables:

* ``blocks``: in ascending order of document id, blocks of about 4 MB of text.
  A block holds the hash of its dictionary, the frames of its documents one after
  another, and an index of where each frame starts.
* ``parts``: how many ids lie before each file of blocks.
* ``dictionary``: the dictionary and its hash.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.bpe import byte_letters
from casewise.llm.tokenizers import tokenizer_bytes
from casewise.llm.words import text_slices
from casewise.session import scratch_path

END = 2  # the id that ends each document
BLOCK = 4 << 20
DICTIONARY_BYTES = 64 << 10
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPECIAL = "<|endoftext|>"
_GAP = re.compile(r" (?:\s|\Z)")
_CACHED_WORDS = 300_000


def _ranks(tokenizer: bytes) -> dict[bytes, int]:
    """Each token's bytes and merge rank, from a byte-level tokenizer file whose ids are in merge order."""
    model = json.loads(tokenizer)["model"]
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("this tokenizer file's ids aren't in the order of its merges")
    return {bytes(map(value.__getitem__, token)): i for token, i in model["vocab"].items() if token != _SPECIAL}


class WordCache:
    """Byte-level BPE that encodes each word once.

    Words never share a token across a single space, so a text's ids are those
    of its words in a row. Texts with wider gaps or special tokens are encoded whole.
    """

    def __init__(self, tokenizer: bytes):
        ranks = _ranks(tokenizer)
        self.library = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks,
                                         special_tokens={_SPECIAL: len(ranks)})
        self.begins = np.zeros(len(ranks) + 1, bool)
        self.begins[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.cache: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        ids = self.library.encode_to_numpy("".join(f" {w}" for w in words)).astype("<u4")
        bounds = (4 * np.append(np.flatnonzero(self.begins[ids]), len(ids))).tolist()
        data = ids.tobytes()
        self.cache.update(zip(words, (data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)), strict=True))

    def _whole(self, text: str) -> bytes:
        return self.library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() if text else b""

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        split = [None if not t or _SPECIAL in t or _GAP.search(t) else t.split(" ") for t in texts]
        if len(self.cache) > _CACHED_WORDS:
            self.cache.clear()
        new = set().union(*(x[1:] for x in split if x)) - self.cache.keys()
        if new:
            self._learn(list(new))
        get = self.cache.__getitem__
        return [self._whole(t or "") if x is None else self._whole(x[0]) + b"".join(map(get, x[1:]))
                for t, x in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer: bytes) -> WordCache:
    return WordCache(tokenizer)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def train_dictionary(docs: DataFrame, tokenizer: bytes, text_col: str = "text", samples: int = 2000,
                     piece: int = 8192) -> bytes:
    """A zstandard dictionary for id arrays, trained in one task.

    It learns from a piece of at most ``piece`` characters of each of about
    ``samples`` rows, both chosen by hash. Only the size of the files depends
    on it. Too few texts to train on give an empty dictionary.
    """
    text, chance = F.col(text_col), F.xxhash64(*(c for c, t in docs.dtypes if t != "variant" and not t.startswith("map")))
    place = F.pmod(chance, F.greatest(F.length(text) - piece, F.lit(1))).cast("int")
    chosen = (docs.where(F.pmod(chance, F.lit(max(1, docs.count() // samples))) == 0).where(F.length(text) > 0)
              .select(F.substring(text, place + 1, F.lit(piece)).alias("piece")).limit(2 * samples))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file: its size is fixed

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [x for batch in batches for x in _encoder(shared.value).encode(batch.column(0).to_pylist())]
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
        except zstandard.ZstdError:  # raised for small collections
            data = b""
        yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["dictionary"])

    trained = chosen.mapInArrow(train, "dictionary binary").first()
    return bytes(trained[0]) if trained else b""


def write_tokens(docs: DataFrame, path: str, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``END``, and write the ids to a new folder in order of ``id_col``.

    Null and empty texts hold the end id alone. Rows without id come first;
    rows that repeat an id stay side by side, in an order given by their text.
    Other columns are not read. An empty table gives a collection without blocks.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, text_col)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))  # the dictionary has DICTIONARY_BYTES at most
    id_type = docs.schema[id_col].dataType.simpleString()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = shared.value
        encoder, packer = _encoder(tokenizer), zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        end, part, before = np.array([END], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in text_slices(batch, "text", BLOCK):
                ids = [x + end for x in encoder.encode(piece.column("text").to_pylist())]
                frames = [packer.compress(x) for x in ids]
                counts = np.array([len(x) // 4 for x in ids])
                one = [np.array([0, len(ids)], np.int32)]
                lists = [pa.ListArray.from_arrays(*one, x) for x in (
                    piece.column("id"), pa.array(np.cumsum([0, *map(len, frames[:-1])])), pa.array(counts))]
                first, last = piece.column("id")[0], piece.column("id")[-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([before]), pa.array([first.as_py()], piece.column("id").type),
                     pa.array([last.as_py()], piece.column("id").type), pa.array([name]), *lists,
                     pa.array([b"".join(frames)], pa.binary())],
                    ["part", "before", "first_id", "last_id", "dictionary", "ids", "offsets", "counts", "frames"])
                before += int(counts.sum())

    tie = F.xxhash64("text")
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id", tie)
    (ordered.sortWithinPartitions("id", tie).mapInArrow(
        compress, f"part long, before long, first_id {id_type}, last_id {id_type}, dictionary string, "
                  f"ids array<{id_type}>, offsets array<long>, counts array<long>, frames binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    held = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(held)).sort("part").collect()  # one row a file
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    spark.createDataFrame([(part, at) for (part, _), at in zip(sizes, starts, strict=False)],
                          "part long, start long").coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, only: list | None = None, keep_ids: bool = False) -> DataFrame:
    """Documents of a token collection: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    ``only`` names the documents to read; other blocks are skipped by their
    first and last id, and no other document is decompressed. ``keep_ids`` adds
    ``token_ids``. A block made with another dictionary fails the read.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if only is not None:
        wanted = [F.lit(x).between(F.col("first_id"), F.col("last_id")) for x in only]
        blocks = blocks.where(F.array_contains(F.array(*wanted), True) if wanted else F.lit(False))
    name, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != name:
        raise ValueError("the dictionary differs from its hash")
    shared = spark.sparkContext.broadcast((bytes(dictionary), only and set(only)))
    id_type = blocks.schema["first_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * keep_ids

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, only = shared.value
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for block in range(len(batch)):
                get = {c: batch.column(c)[block] for c in batch.schema.names}
                if get["dictionary"].as_py() != name:
                    raise ValueError("a block needs another dictionary")
                ids, counts = get["ids"].values, get["counts"].values.to_numpy()
                starts = get["start"].as_py() + get["before"].as_py() + np.cumsum(counts) - counts
                frames = memoryview(get["frames"].as_buffer())
                offsets = [*get["offsets"].values.to_pylist(), len(frames)]
                rows = [i for i, x in enumerate(ids.to_pylist()) if only is None or x in only]
                data = [unpacker.decompress(frames[offsets[i]:offsets[i + 1]]) for i in rows]
                out = [ids.take(pa.array(rows, pa.int64())), pa.array(starts[rows]),
                       pa.array([len(x) // 4 for x in data], pa.int64()), pa.array(map(zlib.crc32, data), pa.int64())]
                if keep_ids:
                    ends = pa.array(np.cumsum([0, *(len(x) // 4 for x in data)], dtype=np.int32))
                    out.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(data), "<i4"))))
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"][:len(out)])

    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # one row a file
    return blocks.join(parts, "part").mapInArrow(expand, schema)


def stored_tokens(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All ``documents`` as token ids, written to a collection in the shared folder and read back."""
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                 tokenizer_bytes(tokenizer_file, "byte_bpe_50k.json"))
    return read_tokens(spark, path)
