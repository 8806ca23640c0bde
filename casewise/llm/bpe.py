"""Byte-pair encoding and decoding of whole texts with a pair occurrence index.

All distinct words of a slice of texts are encoded together. Their symbols lie
in one array; an index maps every mergeable pair to all its positions. The
active merge ranks are applied in ascending order, each at all its positions
at once, and only the pairs beside a merge enter the index anew. Texts are then
put together from their words' ids, and decoded from the ids alone.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from casewise.llm.tokenizers import tokenizer_bytes
from casewise.llm.words import text_slices

# White space in Unicode's sense.
_SPACES = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SPLIT = regex.compile(f"[{_SPACES}]+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")  # str.split takes these for white space
_CACHED_WORDS = 150_000
SLICE = 2 << 20  # bytes of text encoded together


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.concatenate([[True], places[1:] != places[:-1]])]


class PairMerger:
    """Merge rules as arrays: sorted pair keys with their rank and merged symbol."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray, size: int):
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys)
        self.size, self.pairs, self.merged = size, pairs, merged
        self.keys, self.ranks = keys[order], order
        rank_of = np.full(size, -1)
        rank_of[merged] = np.arange(len(merged))
        if len(pairs) and (rank_of[pairs].max(axis=1) >= np.arange(len(pairs))).any():
            raise ValueError("merge rules must follow the rules that make their parts")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; -1 where no rule merges it."""
        if not len(self.keys):
            return np.full(len(left), -1)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all rules; -1 separates words and stays. Merged-away places hold -2."""
        sym = np.concatenate([[-1], symbols, [-1]]).astype(np.int64)
        after, prior = np.arange(1, len(sym) + 1), np.arange(-1, len(sym) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self.rank(sym[places], sym[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for r, where in zip(ranks[np.concatenate([[0], cuts])].tolist() if len(ranks) else [],
                                np.split(places, cuts), strict=False):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(where)

        add(np.arange(1, len(sym) - 1))
        while active:
            r = heapq.heappop(active)
            lists = index.pop(r)
            at = lists[0] if len(lists) == 1 else _distinct(np.concatenate(lists))
            left, right = self.pairs[r]
            at = at[(sym[at] == left) & (sym[after[at]] == right)]
            if left == right and len(at) > 1:  # "aaa": take every second place of a run, from its start
                begins = np.concatenate([[True], after[at[:-1]] != at[1:]])
                first = np.flatnonzero(begins)[np.cumsum(begins) - 1]
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            sym[at], sym[gone] = self.merged[r], -2
            after[at] = after[gone]
            prior[after[at]] = at
            add(_distinct(np.concatenate([prior[at], at])))
        return sym[1:-1]


class BpeCodec:
    """Encoder and decoder for a tokenizer file with lower-casing and word ends."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        model = spec["model"]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or spec["decoder"]:
            raise ValueError("this tokenizer file needs steps that the codec doesn't have")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special = {k: np.array([v], "<u4").tobytes() for k, v in special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(split["pattern"]["Regex"].replace("\\s", _SPACES))
        names = self.vocabulary | special
        self.names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = np.array([[self.vocabulary[a], self.vocabulary[b]] for a, b in pairs], np.int64).reshape(-1, 2)
        merged = np.array([self.vocabulary[a + b] for a, b in pairs], np.int64)
        self.merger = PairMerger(ids, merged, len(self.names))
        letters = byte_letters()
        self.inner = np.array([self.vocabulary[x] for x in letters], np.int64)
        self.final = np.array([self.vocabulary[x + self.suffix] for x in letters], np.int64)
        self.cache: dict[str, bytes] = {}

    def _runs(self, text: str) -> list[str]:
        """The normalised text's runs without white space; no word spans two of them."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # sigma keeps one form
        text = text.lower()
        return _SPLIT.split(text) if _SEPARATORS.search(text) else text.split()

    def _learn(self, chunks: Iterable[str]) -> None:
        """Encode new runs of text without white space and keep their ids."""
        chunks = list(chunks)
        parts = [self.words.findall(x) for x in chunks]
        flat = [w.encode() for words in parts for w in words]
        ends = np.cumsum([len(w) + 1 for w in flat], dtype=np.int64)
        data = np.frombuffer(b"\0".join([*flat, b""]), np.uint8)
        symbols = self.inner[data]
        if len(flat):
            symbols[ends - 1] = -1
            symbols[ends - 2] = self.final[data[ends - 2]]
            symbols = self.merger.merge(symbols)
        kept = np.cumsum(np.concatenate([[0], symbols >= 0]))
        ids = symbols[symbols >= 0].astype("<u4").tobytes()
        word_ends = np.concatenate([[0], kept[ends]]) if len(flat) else np.zeros(1, np.int64)
        bounds = (4 * word_ends[np.cumsum([0, *map(len, parts)])]).tolist()
        self.cache.update(zip(chunks, (ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        pieces = []
        for text in texts:
            split = self.specials.split(text) if text and self.specials and "<|" in text else [text or ""]
            pieces.append([x if x in self.special else self._runs(x) for x in split])
        wanted = {w for split in pieces for x in split if isinstance(x, list) for w in x}
        if len(self.cache) > _CACHED_WORDS:
            self.cache.clear()
        self._learn(wanted - self.cache.keys())
        get = self.cache.__getitem__
        return [b"".join(self.special[x] if isinstance(x, str) else b"".join(map(get, x)) for x in split)
                for split in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids: the tokens' names, parted by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(tokenizer: bytes) -> BpeCodec:
    return BpeCodec(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = False, keep_text: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Returns one row per input row: the id, ``n_tokens``, and the SHA-256 of the
    ids (little-endian unsigned 32-bit) and of the decoded text; with
    ``keep_ids`` also ``token_ids``, with ``keep_text`` also ``decoded``. Null
    and empty texts have no tokens. Repeated rows are kept; other columns of
    ``docs`` are not read. The work is one pass without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file: its size is fixed
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>" * keep_ids + ", decoded string" * keep_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE):
                encoded = codec.encode(part.column(text_col).to_pylist())
                decoded = (codec.decode(x) for x in encoded)
                if keep_text:
                    decoded = list(decoded)
                out = [part.column(id_col), pa.array([len(x) // 4 for x in encoded], pa.int64()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in encoded], pa.string()),
                       pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string())]
                names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
                    ids = pa.array(np.frombuffer(b"".join(encoded), "<u4").view(np.int32))
                    out.append(pa.ListArray.from_arrays(pa.array(ends), ids))
                    names.append("token_ids")
                if keep_text:
                    out.append(pa.array(decoded, pa.string()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(out, names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text of all ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_documents(docs, tokenizer_bytes(tokenizer_file, "word_bpe_49k.json"))
