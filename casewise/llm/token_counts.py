"""Exact token counts of every prefix of a text, for a SentencePiece BPE model.

A text is a row of segments, each one or more spaces and the characters up to
the next space; no vocabulary entry spans two. Within a segment the encoding of
each prefix ends in exactly one token: the suffix that the merges leave whole
beside the last token of what stands before it. Storing count and last token of
every prefix therefore extends the encoding by one character at a time, and
answers any truncation or budget question without encoding again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casewise.llm.tokenizers import tokenizer_bytes
from casewise.llm.words import text_slices

_SEGMENT = re.compile("▁+[^▁]*")
_CACHED = 400_000


class PrefixCounter:
    """Counts tokens of texts and of all their prefixes."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        self.score = {pieces.id_to_piece(i): pieces.get_score(i) for i in ids
                      if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))}
        if any(re.search("[^▁]▁", x) for x in self.score):
            raise ValueError("this model joins text across spaces")
        self.pieces = list(self.score)
        self.ending = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            self.ending.add_word(piece, (i, len(piece)))
        self.ending.make_automaton()
        self.parts = {x: self._parts(x) for x in self.pieces}
        self.beside: dict[int, bool] = {}
        self.totals: dict[str, int] = {}

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge completes this one; None if the merges never make it."""
        parts = list(piece)  # best score first, then leftmost
        while len(parts) > 2:
            scores = [self.score.get(a + b, -inf) for a, b in zip(parts, parts[1:], strict=False)]
            i = scores.index(best := max(scores))
            if best == -inf:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[-1]

    def _stay(self, left: int, right: int) -> bool:
        """Whether two pieces stand beside each other in an encoding; -1 stands for nothing before.

        Undoes their merges, latest first, and looks whether the parts at the
        border would have merged with each other before.
        """
        x, y = self.pieces[left] if left >= 0 else "", self.pieces[right]
        if not self.parts[y]:
            return False
        earliest, of_right = -inf, False
        while x:
            across = self.score.get(x + y, -inf)
            if across > earliest or across == earliest > -inf and of_right:
                return False
            if len(x) == 1 and len(y) == 1:
                return True
            of_right = len(x) == 1 or len(y) > 1 and self.score[y] <= self.score[x]
            if of_right:
                earliest, y = self.score[y], self.parts[y][0]
            else:
                earliest, x = self.score[x], self.parts[x][1]
        return True

    def prefixes(self, segment: str) -> list[int]:
        """Token counts of ``segment[:k]`` for k = 0 .. len(segment)."""
        counts, last = [0] * (len(segment) + 1), [-1] * (len(segment) + 1)
        size, beside = len(self.pieces), self.beside
        filled = 0

        def skip(to: int) -> None:  # characters outside the vocabulary: their bytes are tokens that nothing merges
            for k in range(filled, to):
                counts[k + 1] = counts[k] + len(segment[k].encode())

        for end, (piece, length) in self.ending.iter(segment):
            if end < filled:
                continue
            if end > filled:
                skip(end)
                filled = end
            start = end + 1 - length
            key = last[start] * size + piece
            ok = beside.get(key)
            if ok is None:
                ok = beside[key] = self._stay(last[start], piece)
            if ok:
                filled = end + 1
                counts[filled] = counts[start] + 1
                last[filled] = piece
        skip(len(segment))
        return counts

    def _total(self, segment: str) -> int:
        n = self.totals.get(segment)
        if n is None:
            n = self.totals[segment] = self.prefixes(segment)[-1]
        return n

    @staticmethod
    def _segments(text: str) -> list[str]:
        return _SEGMENT.findall("▁" + text.replace(" ", "▁")) if text else []

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; null counts as empty."""
        for cache in (self.totals, self.beside):
            if len(cache) > _CACHED:
                cache.clear()
        segments = self._segments(text or "")
        try:
            return sum(map(self.totals.__getitem__, segments))
        except KeyError:
            return sum(map(self._total, segments))

    def fitting(self, text: str | None, budget: int) -> int:
        """Characters of the longest prefix whose own encoding has at most ``budget`` tokens."""
        segments = self._segments(text or "")
        before = [0, *accumulate(map(self._total, segments))]
        if before[-1] <= budget:
            return len(text or "")
        k = bisect_left(before, budget) - 1  # the last segment with room for its first token
        if k < 0:
            return 0
        counts = self.prefixes(segments[k])
        inside = max(i for i, n in enumerate(counts) if n <= budget - before[k])
        return sum(map(len, segments[:k])) + inside - 1  # the first space is the encoder's own


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Exact token counts of whole texts, and where to cut those over the limit.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` and ``fitting_chars``, the length of the longest prefix with
    at most ``limit`` tokens. Null and empty texts have no tokens. Repeated
    rows are kept; other columns are not read. One pass, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file: its size is fixed
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            for part in text_slices(batch, text_col, 6 << 20):
                texts = part.column(text_col).to_pylist()
                counts = [counter.count(x) for x in texts]
                fits = [len(x or "") if n <= limit else counter.fitting(x, limit)
                        for x, n in zip(texts, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pa.array([len((x or "").encode()) for x in texts], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_()),
                     pa.array(fits, pa.int64())],
                    [id_col, "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def document_token_counts(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` and which exceed 4,096 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_bytes(model_file, "piece_bpe_32k.model"))
