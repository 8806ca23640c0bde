"""Language identification with a string kernel.

Two texts are alike by how many letter sequences of one to four bytes they
share (a blended spectrum of presences, normalised by length). The kernel
against a few hundred landmark texts (Nyström's approximation) feeds one
ridge regression per language. As the presence kernel is linear in hashed
sequences, landmarks and weights fold into one matrix, and a batch of texts is
scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.toxicity import held_out
from casewise.llm.words import LETTER, LOWER, slices, text_bytes

SEQUENCES = 1 << 14
_LETTERS = np.where(LETTER, LOWER, 32).astype(np.uint32)  # all else separates words


def presence(column: pa.Array, rows: int = 256) -> Iterator[np.ndarray]:
    """Which hashed letter sequences each text has, as 0/1 matrices of up to ``rows`` texts."""
    data, offsets = text_bytes(column)
    for begin, stop in slices(offsets):
        start = offsets[begin]
        text = _LETTERS[data[start:offsets[stop]]]
        codes, grams = [], text
        for n in range(1, 5):
            codes.append((((grams + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(18)).astype(np.uint16))
            if n < 4:
                grams = (grams[:-1] << np.uint32(8)) | text[n:]
        for first in range(begin, stop, rows):
            last = min(first + rows, stop)
            out = np.zeros((last - first, SEQUENCES), np.uint8)
            for row, a, b in zip(out, (offsets[first:last] - start).tolist(),
                                 (offsets[first + 1:last + 1] - start).tolist(), strict=True):
                for n, code in enumerate(codes):
                    row[code[a:max(a, b - n)]] = 1
            yield out


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          max_rows: int = 2000, landmarks: int = 256, ridge: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Languages and the folded weight matrix, from about ``max_rows`` labelled texts.

    Each language gets an equal share of the rows, chosen by a hash of their
    ids. Rows without language or text are left out.
    """
    rows = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}  # one row per language
    if not counts:
        return [], np.zeros((SEQUENCES, 0), np.float32)
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(label_col) == name, min(1.0, max_rows / len(counts) / n)).otherwise(share)
    place = F.xxhash64(F.lit("language"), F.col(id_col))
    chosen = rows.where((place / F.lit(2.0**64) + 0.5) < share).select(label_col, text_col, place.alias("_place"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(x).tobytes() for m in presence(batch.column(1)) for x in m]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(bits, pa.binary())],
                                             ["lang", "place", "bits"])

    found = sorted(chosen.mapInArrow(pack, "lang string, place long, bits binary").collect(), key=lambda r: r.place)
    names = sorted({r.lang for r in found})
    matrix = np.unpackbits(np.array([np.frombuffer(r.bits, np.uint8) for r in found]), axis=1)
    size = np.sqrt(np.maximum(matrix.sum(axis=1, dtype=np.float32), 1))
    marks = matrix[:landmarks].astype(np.float32) / size[:landmarks, None]
    kernel = np.concatenate([(x.astype(np.float32) @ marks.T) for x in np.array_split(matrix, 1 + len(matrix) // 200)])
    kernel /= size[:, None]
    value, vector = np.linalg.eigh(kernel[:len(marks)].astype(np.float64))
    root = vector * np.where(value > 1e-6, np.maximum(value, 1e-6) ** -0.5, 0)
    mapped = kernel @ root
    target = np.array([[1.0 if r.lang == x else -1.0 for x in names] for r in found])
    weights = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ target)
    return names, (marks.T @ (root @ weights)).astype(np.float32)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(docs: DataFrame, names: list[str], weights: np.ndarray, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Language of every whole text: one row per input row with the id, ``lang_pred`` and ``score``.

    Texts that are null or have no letter get ``und`` and score 0, as all do
    when no language was learned. Repeated rows are kept; other columns are not
    read. One pass, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast((names, weights))  # a fixed size per language
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = shared.value
        for batch in batches:
            texts = batch.column(1)
            if names and len(batch):
                parts = [(m.astype(np.float32) @ weights) / np.sqrt(np.maximum(m.sum(axis=1, dtype=np.float32), 1))[:, None]
                         for m in presence(texts)]
                values = np.concatenate(parts)
            else:
                values = np.zeros((len(batch), 1))
            best = values.argmax(axis=1)
            known = [bool(names) and _has_letter(x.as_py()) for x in texts]
            score = np.where(known, np.clip((values.max(axis=1, initial=-1) + 1) / 2, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[i] if k else "und" for i, k in zip(best, known, strict=True)], pa.string()),
                 pa.array(score.astype(np.float64))], [id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from the labelled ones among two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    names, weights = learn(docs.where(~held_out("doc_id")))
    found = identify(docs, names, weights)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
