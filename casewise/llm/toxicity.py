"""Toxic passages by maximum-scoring segments of token log-odds.

Every word counts by its first letters, so inflected and compound forms of an
insult share their evidence. A token's score is the log-odds of toxic against
other texts, with a Dirichlet prior that keeps rare tokens near zero; a small charge per token
makes ordinary text score below zero. One linear scan finds all maximal
segments of a text. How high the best segment of a harmless text of the same
length rises by chance follows an extreme-value distribution, fitted on
labelled texts that the log-odds were not learned from; segments beyond it are
significant, and their evidence together gives the text's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.words import (
    LETTER, LOWER, byte_values, shingle_hashes, slices, span_hashes, text_bytes, word_hashes, words,
)
from casewise.session import checkpoint_root

STEM_BYTES = 5
BUCKETS = 1 << 18
PRIOR = 5.0  # occurrences that every token has beforehand, shared out as all texts are
CHARGE = 0.5  # subtracted from each token's log-odds
SURE = 0.7  # the score from which a text counts as toxic


@dataclass
class ToxicityModel:
    """Scores of hashed tokens and the chance distribution of a harmless text's best segment."""

    scores: np.ndarray
    base: float = 0.0
    slope: float = 1.0
    spread: float = 1.0
    cut: float = np.inf

    def surprise(self, segments: np.ndarray, tokens: int) -> np.ndarray:
        """Minus the log of how many segments this good a harmless text of that length has."""
        return (segments - self.base - self.slope * np.log(max(tokens, 1))) / self.spread

    def evidence(self, segments: np.ndarray, tokens: int) -> float:
        """The surprises of all significant segments together, or else that of the best one."""
        each = self.surprise(segments if len(segments) else np.zeros(1), tokens)
        return float(each[each > 0].sum() if each.max() > 0 else each.max())

    def score(self, evidence: float) -> float:
        """0 to 1, and SURE where the evidence reaches the cut."""
        odds = SURE / (1 - SURE) * np.exp(np.clip(evidence - self.cut, -500, 500))
        return float(odds / (1 + odds))


def token_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word's first letters, and the number of words before each row."""
    starts, ends, before = words(data, offsets, LETTER)
    hashes = span_hashes(byte_values()[LOWER[data]], starts, np.minimum(ends, starts + STEM_BYTES))
    return (hashes >> np.uint64(46)).astype(np.int64), before


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score), disjoint, in text order.

    One pass over the positive scores. Each joins earlier segments as long as
    that raises their sum. An entry remembers the sums before it and after it,
    and the nearest earlier entry that starts lower: those in between can't help
    any later segment that the entry itself can't help, so no entry is passed
    over twice and the time is linear.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    places = np.flatnonzero(scores > 0)
    found: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(places.tolist(), sums[places].tolist(), sums[places + 1].tolist(), strict=True):
        first, keep, at = i, len(found), len(found) - 1
        while at >= 0:
            begin, _, before, after, lower = found[at]
            if before < low:
                if after >= high:
                    break
                first, low, keep = begin, before, at
            at = lower
        del found[keep:]
        found.append((first, i + 1, low, high, at))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _segments(column: pa.Array, scores: np.ndarray) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        buckets, before = token_buckets(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        values = scores[buckets]
        for a, b in zip(before.tolist(), before[1:].tolist(), strict=False):
            yield maximal_segments(values[a:b]), b - a


def _with_mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of five words in a row; near copies mostly share it."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        marks = np.zeros(len(batch), np.uint64)
        for first, last in slices(offsets):
            hashes, rows = shingle_hashes(*word_hashes(data[offsets[first]:offsets[last]],
                                                       offsets[first:last + 1] - offsets[first]))
            if len(rows):
                begins = np.flatnonzero(np.diff(rows, prepend=-1))
                marks[first + rows[begins]] = np.minimum.reduceat(hashes, begins)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks.astype(np.int64))],
                                         ["_text", "_label", "_calibrate", "_id", "_mark"])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Fit log-odds and calibration on at most ``max_rows`` labelled texts, chosen by a hash of their id.

    Rows without a label are left out. Two thirds of the chosen texts give the
    token counts, the rest the chance distribution and the cut. Near copies,
    which would make their ordinary words look toxic, are mostly left out: texts
    with the same smallest word-sequence hash count once, as the one with the
    smallest id, so that every run learns the same model. Without both kinds of
    texts the model finds nothing toxic.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(F.col(label_col).cast("int")).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    id_type = labels.schema[id_col].dataType.simpleString()
    part = F.pmod(F.xxhash64(F.lit("part"), "_id"), F.lit(3)) == 0
    # max_rows ids at most, so the broadcast has a fixed bound.
    texts = (docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_text"))
             .join(F.broadcast(chosen), F.col("_key") == F.col("_id"))
             .select("_text", "_label", part.alias("_calibrate"), "_id").repartition(12)
             .mapInArrow(_with_mark, f"_text string, _label int, _calibrate boolean, _id {id_type}, _mark long")
             .groupBy("_mark", "_label").agg(F.min(F.struct("_id", "_text", "_calibrate")).alias("_first"))
             .select("_first._text", "_label", "_first._calibrate").checkpoint())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            toxic = np.array(batch.column(1).to_pylist(), np.int64) > 0
            for first, last in slices(offsets):
                buckets, before = token_buckets(data[offsets[first]:offsets[last]],
                                                offsets[first:last + 1] - offsets[first])
                kind = np.repeat(toxic[first:last], np.diff(before))
                counts[0] += np.bincount(buckets[~kind], minlength=BUCKETS)
                counts[1] += np.bincount(buckets[kind], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    totals = np.zeros((2, BUCKETS))
    for row in texts.where(~F.col("_calibrate")).coalesce(8).mapInArrow(count, "counts binary").collect():
        totals += np.frombuffer(row[0], np.int64).reshape(2, BUCKETS)
    if not totals.sum(axis=1).all():
        return ToxicityModel(np.full(BUCKETS, -CHARGE, np.float32))
    share = totals.sum(axis=1, keepdims=True) / totals.sum()
    clean, toxic = (totals + PRIOR * share) / share
    model = ToxicityModel((np.log(toxic / clean) - CHARGE).astype(np.float32))
    shared = spark.sparkContext.broadcast(model.scores)

    held = texts.where("_calibrate")
    best = _measure(held, model, lambda model, segments, tokens: segments.max(initial=0.0))
    if _fit_chance(model, best):
        _fit_cut(model, _measure(held, model, ToxicityModel.evidence))
    return model


def _measure(texts: DataFrame, model: ToxicityModel,
             value: Callable[[ToxicityModel, np.ndarray, int], float]) -> list[tuple[int, int, float]]:
    """Label, number of tokens and one value from all segments of each text, in a fixed order."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [(n, float(value(model, np.array([s for *_, s in x], np.float64), n)))
                     for x, n in _segments(batch.column(0), model.scores)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in found], pa.int64()), pa.array([v for _, v in found], pa.float64())],
                ["label", "tokens", "value"])

    return sorted(tuple(r) for r in texts.mapInArrow(run, "label int, tokens long, value double").collect())


def _fit_chance(model: ToxicityModel, texts: list[tuple[int, int, float]]) -> bool:
    """Fit the extreme-value distribution to the best segments of harmless texts; False if there are too few."""
    harmless = [(np.log(max(n, 1)), best) for y, n, best in texts if not y]
    if len(harmless) < 10 or len(harmless) == len(texts):
        model.cut = np.log(1000.0)  # the theory's values: one error in a thousand texts
        return False
    length, best = np.array(harmless).T
    model.slope = float(np.polyfit(length, best, 1)[0]) if np.ptp(length) > 0 else 0.0
    rest = best - model.slope * length
    model.spread = max(float(rest.std()) * np.sqrt(6) / np.pi, 0.1)
    model.base = float(rest.mean()) - np.euler_gamma * model.spread
    return True


def _fit_cut(model: ToxicityModel, texts: list[tuple[int, int, float]]) -> None:
    """Put the cut where it errs least on texts with known labels and evidence."""
    evidence = np.array([x for *_, x in texts])
    label = np.array([y > 0 for y, *_ in texts])
    order = np.argsort(evidence)
    # Errors of a cut above each value: toxic texts up to it and harmless ones beyond it.
    errors = np.cumsum(label[order]) + (~label).sum() - np.cumsum(~label[order])
    last = np.append(np.diff(evidence[order]) > 0, False)
    at = np.flatnonzero(last & (errors == errors[last].min(initial=len(texts)))) if last.any() else []
    if len(at):
        i = at[len(at) // 2]
        model.cut = float((evidence[order][i] + evidence[order][i + 1]) / 2)


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: one row per input row with the id, ``score``, ``predicted`` and ``passages``.

    ``predicted`` is 1 from a score of 0.7. ``passages`` counts the segments
    that are toxic on their own. Null texts, empty ones and those without words have no evidence.
    Repeated rows are kept; other columns are not read. One pass, no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of buckets
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, passages = [], []
            for found, n in _segments(batch.column(1), model.scores):
                values = np.array([s for *_, s in found], np.float64)
                scores.append(model.score(model.evidence(values, n)))
                passages.append(int((model.surprise(values, n) > model.cut).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array([int(x >= SURE) for x in scores], pa.int32()), pa.array(passages, pa.int32())],
                [id_col, "score", "predicted", "passages"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, score double, predicted int, passages int")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below 0.7. One pass, no shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            clean = [model.score(model.evidence(np.array([s for *_, s in found], np.float64), n)) < SURE
                     for found, n in _segments(batch.column(text_col), model.scores)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(column: str, folds: int = 3) -> F.Column:
    """Whether a row is kept from learning: a third (or ``1/folds``) by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == 1, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    scored = score_documents(docs, learn(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "passages")
