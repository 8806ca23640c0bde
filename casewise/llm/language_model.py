"""Log-likelihood of texts under a gated recurrent word model.

Each word belongs to an output unit: a frequent word to one of its own, any
other to the unit of its first letters. A small gated recurrent network, trained
on all training texts by truncated backpropagation, predicts the next unit
through a class-factored softmax. The tasks train side by side and their weights
are averaged after each round. Within a unit, words share the probability by their counts in all
training texts. Texts run side by side in lanes and keep their state from
window to window, so every text is scored whole, however long.

The counts are exact. Frequent words are added up in the tasks; all others go,
packed, to their hash bucket and their logarithms come back summed by text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.packed import SET, pack, unpack
from casewise.llm.toxicity import held_out
from casewise.llm.words import LOWER, byte_values, slices, span_hashes, text_bytes, words
from casewise.session import stored

FREQUENT = 511  # words with a unit of their own, beside the end of a text
BEGINNINGS = 512
CLASS = 32  # units in a class
UNITS = FREQUENT + 1 + BEGINNINGS
HIDDEN = 32
WINDOW = 32
LANES = 1024  # texts scored side by side
TRAIN_LANES = 256
BLOCK = 16384  # states whose outputs are computed together
SLICE = 32 << 20  # bytes of text that share the lanes
TRAIN_SLICE = 4 << 20
ROUNDS = 4  # after each, the tasks' weights are averaged
PARTS = 64  # pieces in which weights are averaged


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and beginning of every word, and the number of words before each row."""
    starts, ends, before = words(data, offsets)
    lower = LOWER[data]
    second = np.where(ends - starts > 1, lower[np.minimum(starts + 1, max(len(data) - 1, 0))], 0) if len(starts) else starts
    begin = (lower[starts].astype(np.int64) * 37 + second) % BEGINNINGS
    return span_hashes(byte_values()[lower], starts, ends), begin, before


@dataclass
class Vocabulary:
    """The frequent words' hashes in order, with their units."""

    hashes: np.ndarray
    units: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Units of all tokens with each row's end, first token of each row, and place among the frequent words."""
        found, first = [], [np.zeros(1, np.int64)]
        for a, b in slices(offsets):
            hashes, begin, before = tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            place = self.places(hashes).astype(np.int16)
            unit = (FREQUENT + 1 + begin).astype(np.int16)
            if len(self.hashes):
                unit = np.where(place >= 0, self.units.astype(np.int16)[place], unit)
            found.append((np.insert(unit, before[1:], 0), np.insert(place, before[1:], -2)))
            first.append(first[-1][-1] + before[1:] + np.arange(1, len(before)))
        units, place = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((2, 0), np.int16)
        return units, np.concatenate(first), place


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, computed in the place of ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _by_class(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
    """Places of the units by class without those of -1, their classes, places in these, and where each class lies."""
    group = (units // CLASS).astype(np.uint8)  # -1 comes last
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=UNITS // CLASS)[:UNITS // CLASS]).tolist()
    order = order[:ends[-1]]
    parts = [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends, strict=False)) if a < b]
    return order, group[order], units[order] % CLASS, parts


def _chosen(scores: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's log-probability of its ``member`` and divisor; ``scores`` become their exponentials."""
    if len(scores) and max(scores.max(), -scores.min()) > 80:  # the exponentials may leave the range of floats
        scores -= scores.max(axis=1, keepdims=True)
    own = scores.ravel().take(np.arange(len(scores)) * scores.shape[1] + member)
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)  # faster than a sum over short rows
    return own - np.log(total), total


def _errors(exponentials: np.ndarray, total: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Gradient by the scores, in the place of their exponentials."""
    exponentials *= (1 / total)[:, None]
    exponentials.ravel()[np.arange(len(total)) * exponentials.shape[1] + member] -= 1
    return exponentials


class GatedModel:
    """Gated recurrent network over units; a state of zeros and the end unit start a text."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).standard_normal

        def new(*shape: int) -> np.ndarray:
            return (0.1 * draw(shape)).astype(np.float32)

        self.weights = {"enter": new(UNITS, 3 * HIDDEN), "carry": new(HIDDEN, 3 * HIDDEN),
                        "classes": new(HIDDEN, UNITS // CLASS), "class_bias": new(UNITS // CLASS),
                        "members": new(UNITS // CLASS, HIDDEN, CLASS), "member_bias": new(UNITS // CLASS, CLASS)}

    def gates(self) -> tuple[np.ndarray, np.ndarray]:
        """The weights into the state, one block each for what to keep, what to use and the proposed state."""
        return tuple(np.ascontiguousarray(self.weights[k].reshape(-1, 3, HIDDEN).swapaxes(0, 1)) for k in ("enter", "carry"))

    @staticmethod
    def step(gates: tuple[np.ndarray, np.ndarray], state: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, what was kept and used, the proposed state and what the old one gave to it."""
        enter, carry = gates[0].take(last, axis=1), state @ gates[1]
        enter[:2] += carry[:2]
        keep, use = _sigmoid(enter[:2])
        new = enter[2]
        new += use * carry[2]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, keep, use, new, carry[2]

    def output(self, states: np.ndarray, units: np.ndarray, learn: dict | None = None) -> np.ndarray:
        """Log-probability of each unit after its state, 0 where the unit is -1.

        With ``learn``, gradients go there, those by the states as ``states``.
        """
        w = self.weights
        order, group, member, parts = _by_class(units)
        own = states.take(order, axis=0)
        classes = own @ w["classes"]
        classes += w["class_bias"]
        members = np.empty((len(own), CLASS), np.float32)
        for g, at in parts:
            np.matmul(own[at], w["members"][g], out=members[at])
            members[at] += w["member_bias"][g]
        of_class, class_total = _chosen(classes, group)
        of_member, member_total = _chosen(members, member)
        out = np.zeros(len(units), np.float32)
        out[order] = of_class + of_member
        if learn is not None:
            error, errors = _errors(classes, class_total, group), _errors(members, member_total, member)
            ones = np.ones(len(own), np.float32)
            learn["classes"], learn["class_bias"] = own.T @ error, ones @ error
            learn["members"], learn["member_bias"] = np.zeros_like(w["members"]), np.zeros_like(w["member_bias"])
            back = error @ w["classes"].T
            for g, at in parts:
                learn["members"][g], learn["member_bias"][g] = own[at].T @ errors[at], ones[at] @ errors[at]
                back[at] += errors[at] @ w["members"][g].T
            learn["states"] = np.zeros_like(states)
            learn["states"][order] = back
        return out

    def train(self, units: np.ndarray, moments: dict[str, tuple[np.ndarray, np.ndarray]], count: int = 0,
              rate: float = 0.01) -> int:
        """Truncated backpropagation over texts that each end in unit 0; every token is predicted once.

        The lanes are equal parts of ``units``, so a text may go on in the next
        one from an empty state. ``moments`` carries the step sizes from call to
        call; returned is ``count`` with this call's updates added.
        """
        w = self.weights
        lanes = max(1, min(TRAIN_LANES, len(units) // WINDOW))
        steps = -(-len(units) // lanes)
        stream = np.full(lanes * steps, -1, np.int64)
        stream[:len(units)] = units
        given = np.concatenate([[0], stream[:-1]]).reshape(lanes, steps).T
        stream = stream.reshape(lanes, steps).T
        state = np.zeros((lanes, HIDDEN), np.float32)
        all_entered = np.empty((WINDOW, lanes, 3 * HIDDEN), np.float32)  # large arrays are slow to get anew for each window
        all_sorted, all_chosen = np.empty((WINDOW * lanes, 3 * HIDDEN), np.float32), np.empty((WINDOW * lanes, CLASS), np.float32)
        for first in range(0, steps, WINDOW):
            wanted, lasts, seen, gates = stream[first:first + WINDOW].ravel(), given[first:first + WINDOW], [], self.gates()
            for last in lasts:
                before = state.copy()
                before[last == 0] = 0
                state, *rest = self.step(gates, before, last)
                seen.append((before, state, *rest))
            grads: dict[str, np.ndarray] = {}
            self.output(np.concatenate([x[1] for x in seen]), wanted, grads)
            direct = grads.pop("states").reshape(-1, lanes, HIDDEN)
            carry, back, to_state = np.zeros_like(w["carry"]), np.zeros_like(state), np.ascontiguousarray(w["carry"].T)
            entered = all_entered[:len(lasts)]
            for k in range(len(seen) - 1, -1, -1):
                before, _, keep, use, new, inner = seen[k]
                back += direct[k]
                given_up = back * (1 - keep)
                to_new = given_up * (1 - new * new)
                through = entered[k]
                np.multiply(given_up, (before - new) * keep, out=through[:, :HIDDEN])
                used = to_new * use
                np.multiply(used, inner * (1 - use), out=through[:, HIDDEN:2 * HIDDEN])
                through[:, 2 * HIDDEN:] = used
                carry += before.T @ through
                back *= keep
                back += through @ to_state
                back[lasts[k] == 0] = 0
                through[:, 2 * HIDDEN:] = to_new
            order, _, member, parts = _by_class(lasts.ravel())
            entered = entered.reshape(-1, 3 * HIDDEN).take(order, axis=0, out=all_sorted[:len(order)], mode="clip")
            chosen = all_chosen[:len(order)]  # adds up the rows of each unit as a product
            chosen.fill(0)
            chosen.ravel()[np.arange(len(order)) * CLASS + member] = 1
            grads |= {"enter": np.zeros_like(w["enter"]), "carry": carry}
            for g, at in parts:
                np.matmul(chosen[at].T, entered[at], out=grads["enter"][g * CLASS:(g + 1) * CLASS])
            real = np.count_nonzero(wanted >= 0)  # the last lane may be short
            count += 1
            for k, g in grads.items():
                g = np.clip(g * np.float32(64 / real), -1, 1)
                m, v = moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                w[k] -= (rate * m / (1 - 0.9**count) / (np.sqrt(v / (1 - 0.99**count)) + 1e-6)).astype(np.float32)
        return count

    def score(self, units: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-probability of every token of the texts that begin at ``first``."""
        sizes = np.diff(first)
        lanes = [(0, i) for i in range(min(LANES, len(sizes)))]
        held: list[list[int]] = [[] for _ in lanes]
        for text in np.argsort(-sizes, kind="stable").tolist():
            length, lane = lanes[0]
            held[lane].append(text)
            heapq.heapreplace(lanes, (length + int(sizes[text]), lane))
        held.sort(key=lambda texts: -int(sizes[texts].sum()))  # lanes that are done drop off at the end
        order = np.concatenate([np.arange(first[t], first[t + 1], dtype=np.int32) for texts in held for t in texts])
        lengths = np.array([sizes[texts].sum() for texts in held])
        begins = np.cumsum(lengths) - lengths
        active = len(held) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        given = np.concatenate([units[:1] * 0, units[:-1]])
        given[first[:-1]] = 0
        given = given[order]
        out = np.zeros(len(units), np.float32)
        state, gates = np.zeros((len(held), HIDDEN), np.float32), self.gates()
        states, places, held_back = [], [], 0
        for k, n in enumerate(active, 1):
            at = begins[:n] + (k - 1)
            last = given[at]
            state = self.step(gates, state[:n] * (last != 0).astype(np.float32)[:, None], last)[0]
            states.append(state)
            places.append(at)
            held_back += n
            if held_back >= BLOCK or k == len(active):
                at = order[np.concatenate(places)]
                out[at] = self.output(np.concatenate(states), units[at])
                states, places, held_back = [], [], 0
        return out


def frequent_words(texts: DataFrame, buckets: int) -> Vocabulary:
    """The most frequent words of all ``texts``; of equally frequent ones those with the smaller hash."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in slices(offsets):
                found, times = np.unique(tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[0], return_counts=True)
                sets = np.zeros(1, SET)
                sets["count"] = len(found)
                yield pack(((found >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64), sets,
                           {"words": found, "times": times.astype("<i8")})

    def best(table: pa.Table) -> pa.Table:
        _, items, times = unpack(table, words="<u8", times="<i8")
        known, which = np.unique(items.view("<i8"), return_inverse=True)
        total = np.bincount(which, weights=times).astype(np.int64)
        first = np.argsort(-total, kind="stable")[:FREQUENT]
        return pa.table([known[first], total[first]], ["word", "times"])

    rows = (texts.select("text").mapInArrow(tally, "bucket int, sets binary, words binary, times binary")
            .groupBy("bucket").applyInArrow(best, "word long, times long")
            .orderBy(F.desc("times"), "word").limit(FREQUENT).collect())
    hashes = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order + 1)


def _train_round(texts: DataFrame, vocabulary: Vocabulary, model: GatedModel, rate: float) -> None:
    """Train on all ``texts``: each task goes on from the model's weights, and their mean by tokens replaces these."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        own = GatedModel()
        own.weights = {k: v.copy() for k, v in model.weights.items()}
        moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        updates = seen = 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in slices(offsets, TRAIN_SLICE):
                units = vocabulary.texts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])[0]
                updates = own.train(units, moments, updates, rate)
                seen += len(units)
        if seen:
            parts = np.array_split(np.concatenate([x.ravel() for x in own.weights.values()]), PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary()),
                                              pa.array([seen] * PARTS, pa.int64())], ["part", "weights", "seen"])

    def mean(table: pa.Table) -> pa.Table:
        seen, total = table.column("seen").to_pylist(), 0.0
        for values, n in zip(table.column("weights"), seen, strict=True):
            total = total + np.frombuffer(values.as_py(), "<f4") * np.float64(n)
        return pa.table([table.column("part")[:1], pa.array([(total / sum(seen)).astype("<f4").tobytes()], pa.binary())],
                        ["part", "weights"])

    rows = (texts.select("text").mapInArrow(train, "part int, weights binary, seen long")
            .groupBy("part").applyInArrow(mean, "part int, weights binary").collect())  # one set of weights
    if rows:
        flat = np.frombuffer(b"".join(r.weights for r in sorted(rows, key=lambda r: r.part)), "<f4")
        ends = np.cumsum([x.size for x in model.weights.values()])[:-1]
        model.weights = {k: x.reshape(v.shape) for (k, v), x in zip(model.weights.items(), np.split(flat, ends), strict=True)}


def learn(docs: DataFrame, buckets: int = 64) -> tuple[Vocabulary, GatedModel]:
    """Frequent words and network from all training texts of ``docs`` (key, text, train).

    Each round trains on its own share of the texts, so that the network sees every text once.
    """
    texts = docs.where("train")
    vocabulary, model = frequent_words(texts, buckets), GatedModel()
    for k in range(ROUNDS):
        _train_round(texts.where(F.pmod(F.xxhash64("key"), F.lit(ROUNDS)) == k), vocabulary, model, 0.02 * 0.7**k)
    return vocabulary, model


def _added(df: DataFrame, column: str, total: np.ndarray) -> np.ndarray:
    """Add up the small arrays that tasks left in a column."""
    for row in df.where(F.col(column).isNotNull()).select(column).toLocalIterator():
        total = total + np.frombuffer(row[0], total.dtype).reshape(total.shape)
    return total


def score_texts(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, learning from the rows where the column ``train`` is true.

    Returns one row per input row: the id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the
    log10 probability by smoothed counts alone) and ``score`` (the model's).
    Null and empty texts have only their end. Repeated rows are kept and count
    as often in training; other columns are not read.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.xxhash64(id_col, text_col, train).alias("key"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size >> 26)
    vocabulary, model = learn(docs, buckets)
    shared = spark.sparkContext.broadcast((vocabulary, model))  # sizes are constants of this module

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value[0]
        frequent = np.zeros(FREQUENT + 1, np.int64)  # the last is the ends
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys, train = batch.column("key").to_numpy(), np.array(batch.column("train").to_pylist(), bool)
            for a, b in slices(offsets):
                hashes, begin, before = tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                place = vocabulary.places(hashes)
                row = np.repeat(np.arange(b - a), np.diff(before))
                frequent += np.bincount(place[(place >= 0) & train[a:b][row]], minlength=FREQUENT + 1)
                frequent[-1] += train[a:b].sum()
                rest = place < 0
                # The lowest bits of a word's hash give way to its beginning.
                words_ = (hashes[rest] & ~np.uint64(BEGINNINGS - 1)) | begin[rest].astype(np.uint64)
                bounds = np.searchsorted(row[rest], np.arange(b - a + 1))
                found = [np.unique(words_[x:y], return_counts=True) for x, y in zip(bounds, bounds[1:], strict=False)]
                sets = np.zeros(b - a, SET)
                sets["id"], sets["size"], sets["count"] = keys[a:b], train[a:b], [len(x) for x, _ in found]
                items, times = (np.concatenate(x) for x in zip(*found, strict=True))
                packed = pack(((items >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64), sets,
                              {"words": items, "times": times.astype("<i4")})
                yield packed.append_column("frequent", pa.nulls(len(packed), pa.binary()))
        none = [pa.nulls(1, k) for k in (pa.int32(), *[pa.binary()] * 3)]
        yield pa.RecordBatch.from_arrays([*none, pa.array([frequent.tobytes()])], ["bucket", "sets", "words", "times", "frequent"])

    counted = stored(docs.select("key", "text", "train").mapInArrow(
        count, "bucket int, sets binary, words binary, times binary, frequent binary"), "language-model-counts")

    def weigh(table: pa.Table) -> pa.Table:
        sets, items, times = unpack(table, words="<u8", times="<i4")
        owner = np.repeat(np.arange(len(sets)), sets["count"])
        known, which = np.unique(items, return_inverse=True)
        total = np.bincount(which, weights=times * sets["size"][owner], minlength=len(known))
        keys, group = np.unique(sets["id"], return_inverse=True)
        sums = [np.bincount(group[owner], weights=x, minlength=len(keys)).astype("<f8")
                for x in (times * np.log10(total[which] + 0.5), times * (total[which] > 0))]
        begin = (known & np.uint64(BEGINNINGS - 1)).astype(np.int64)
        mass = np.stack([np.bincount(begin, weights=x, minlength=BEGINNINGS) for x in (total, total > 0)])
        to = (keys.view("<u8") % np.uint64(buckets)).astype(np.int64)
        heads = np.zeros(len(keys), SET)
        heads["id"], heads["count"] = keys, 1
        out = pack(to, heads, {"logs": sums[0], "known": sums[1]})
        out = out.append_column("mass", pa.array([mass.tobytes(), *[None] * (len(out) - 1)], pa.binary()))
        return pa.Table.from_batches([out])

    weighed = stored(counted.where("bucket IS NOT NULL").drop("frequent").groupBy("bucket").applyInArrow(
        weigh, "bucket int, sets binary, logs binary, known binary, mass binary"), "language-model-sums")
    frequent = _added(counted, "frequent", np.zeros(FREQUENT + 1, np.int64))
    total, distinct = _added(weighed, "mass", np.zeros((2, BEGINNINGS)))
    n = int(frequent.sum() + total.sum())
    whole = np.log10(n + 0.5 * ((frequent > 0).sum() + distinct.sum() + 1))
    # A unit's words share its probability; unseen words have a half count in each unit of beginnings.
    mass = np.zeros(UNITS)
    mass[0], mass[vocabulary.units] = frequent[-1] + 0.5, frequent[:len(vocabulary.units)] + 0.5
    mass[FREQUENT + 1:] = total + 0.5 * distinct + 0.5
    logs = spark.sparkContext.broadcast((np.log10(np.maximum(mass, 0.5)), np.log10(frequent + 0.5), frequent > 0))

    def gather(table: pa.Table) -> pa.Table:
        sets, sums, known = unpack(table, logs="<f8", known="<f8")
        keys, group = np.unique(sets["id"], return_inverse=True)
        return pa.table([keys, np.bincount(group, weights=sums), np.bincount(group, weights=known)], ["key", "logs", "known"])

    sums = weighed.drop("mass").groupBy("bucket").applyInArrow(gather, "key long, logs double, known double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        unit_logs, word_logs, seen = logs.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets, SLICE):
                units, first, place = vocabulary.texts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                values = model.score(units, first) / np.log(10) - unit_logs[units]
                own = np.where(place == -2, FREQUENT, place)  # ends are counted last
                base, known = np.where(place == -1, 0, word_logs[own]), np.where(place == -1, False, seen[own])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(a, b - a), batch.column("id").slice(a, b - a), pa.array(np.diff(first)),
                     *(pa.array(np.add.reduceat(x.astype(np.float64), first[:-1])) for x in (values, base, known))],
                    ["key", "id", "n_tokens", "model", "frequent_logs", "frequent_known"])

    scored = docs.select("key", "id", "text").mapInArrow(
        run, f"key long, id {id_type}, n_tokens long, model double, frequent_logs double, frequent_known double")
    scored = stored(scored, "language-model-scores")
    copies = scored.groupBy("key").agg(F.count("*").alias("copies"))  # rows alike were summed together
    logs10 = F.col("frequent_logs") + F.coalesce(F.col("logs") / F.col("copies"), F.lit(0.0))
    known = F.col("frequent_known") + F.coalesce(F.col("known") / F.col("copies"), F.lit(0.0))
    return scored.join(sums.join(copies, "key"), "key", "left").select(
        F.col("id").alias(id_col), "n_tokens", F.round(known).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (logs10 - F.col("n_tokens") * float(whole)).alias("base_score"),
        (logs10 + F.col("model")).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probabilities of all ``documents`` under a model of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("learned", ~held_out("doc_id", 5))
    return score_texts(docs, "learned").select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
