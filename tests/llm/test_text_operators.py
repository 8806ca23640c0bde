"""The text operators against brute force on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from casewise.llm import (
    bpe, decontamination, language, language_model, near_duplicates, nearest, repeated_text, token_counts, toxicity, warc,
)
from casewise.llm.tokenizers import tokenizer_bytes
from casewise.operators import graph

SCHEMA = "doc_id long, text string, lang string, score int, key string"


def _words(n, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = [_words(120, s) for s in range(12)]
    edited = [" ".join("zzz" if i == 60 else w for i, w in enumerate(x.split())) for x in base[:6]]
    texts = [*base, *edited, base[0], base[0].upper(), None, "", "   ", "one two", "one two", "é ß 漢字 <|endoftext|> x",
             "ab " * 400, base[3] + "\n" + base[4], _words(6000, 99)]
    return [(i, t, "en", 1, "k") for i, t in enumerate(texts)] + [(0, base[0], None, None, None), (None, "no id here", "en", 1, "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_every_operator_takes_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    codec, pieces = tokenizer_bytes(None, "word_bpe_49k.json"), tokenizer_bytes(None, "piece_bpe_32k.model")
    model = toxicity.learn(none, none.withColumnRenamed("score", "toxic"))
    for df in (bpe.encode_documents(none, codec), token_counts.count_tokens(none, pieces), near_duplicates.near_duplicates(none),
               repeated_text.remove_repeated(none), toxicity.score_documents(none, model),
               language.identify(none, *language.learn(none)), decontamination.find_items(none, none, item_col="key")):
        assert df.count() == 0


def test_encoding_equals_the_library_and_decodes(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = bpe.encode_documents(docs, tokenizer_bytes(None, "word_bpe_49k.json"), keep_ids=True, keep_text=True).collect()
    expected = collections.Counter()
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert collections.Counter((r.doc_id, tuple(r.token_ids), r.decoded) for r in found) == expected


def test_prefix_counts_equal_the_library():
    import sentencepiece

    model = tokenizer_bytes(None, "piece_bpe_32k.model")
    counter, library = token_counts.PrefixCounter(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ["", " a  b ", "\n\tx", "▁▁x", "aaaaaaaaaaaa", "naïve 漢字 \x00", _words(40, 5, "aeinrst .,")]:
        counts = [len(library.encode(text[:k])) for k in range(len(text) + 1)]
        assert [counter.count(text[:k]) for k in range(len(text) + 1)] == counts
        for budget in (0, 1, 3, 10):
            assert counter.fitting(text, budget) == max(k for k, n in enumerate(counts) if n <= budget)


def _shingles(text):
    found = re.findall(r"[^ \t\n\v\f\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(docs, rows, monkeypatch):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i != j and None not in (i, j)
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0]
    for _ in sets:
        for i, j in links:
            group[i] = min(group[i], group[j])
    for tile in (512, 2):  # the small tile makes groups meet across tiles
        monkeypatch.setattr(near_duplicates, "TILE", tile)
        found = near_duplicates.near_duplicates(docs).collect()
        assert len(found) == len(rows)
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_connected_sets_share_one_key():
    assert sorted(near_duplicates.shared_keys([(1, 2), (4, 5), (2, 3), (9, 8), (3, 5)], 5)) == [
        (1, 5), (2, 5), (3, 5), (4, 5), (5, 5), (8, 9), (9, 9)]
    assert near_duplicates.shared_keys([], 5) == []


def test_copies_in_many_tiles_are_connected_in_few_rounds(spark, monkeypatch):
    # 200 sets that differ in one shingle each, so all of them link.
    sets = [np.array([*range(50), 1000 + i], "<u8") for i in range(200)]
    rows = [(i, 51, bytearray(x.tobytes()), float(i == 120), [1]) for i, x in enumerate(sets)]
    checks, settled = [], graph._settled
    monkeypatch.setattr(near_duplicates, "TILE", 10)
    monkeypatch.setattr(graph, "_settled", lambda links: checks.append(settled(links)) or checks[-1])
    found = near_duplicates.link_sets(spark.createDataFrame(
        rows, "id long, size int, items binary, weight double, first array<long>")).collect()
    assert {r.id: r.label for r in found} == dict.fromkeys(range(200), 0)
    assert checks == [True] * 3  # no round for the candidate groups, the tiles, or the pairs of tiles


def test_sets_that_stay_apart_meet_once_in_small_tasks(spark, monkeypatch):
    # 240 sets of one group that share half of their shingles; only the first two link.
    sets = [np.array([*range(50), *range(1000 * max(i, 1), 1000 * max(i, 1) + 50)], "<u8") for i in range(240)]
    sets[0][-1] += 1
    rows = [(i, 100, bytearray(x.tobytes()), 1.0, [1]) for i, x in enumerate(sets)]
    tasks, compare = [], near_duplicates._compare

    def watched(members, percent):
        tasks.append(members.drop("items").collect())
        return compare(members, percent)

    monkeypatch.setattr(near_duplicates, "TILE", 40)
    monkeypatch.setattr(near_duplicates, "_compare", watched)
    found = near_duplicates.link_sets(spark.createDataFrame(
        rows, "id long, size int, items binary, weight double, first array<long>")).collect()
    assert {r.id: r.label for r in found if r.id < 2} == {0: 0, 1: 0} and all(r.id == r.label for r in found if r.id > 1)
    held = collections.defaultdict(list)
    for r in tasks[1]:
        held[r.tile].append(r)
    assert max(map(len, held.values())) <= 3 * 40  # two tiles, dealt by hash
    met = collections.Counter((a.id, b.id) for x in held.values() for a in x for b in x
                              if a.id < b.id and (a.side != b.side or a.side == 0))
    assert set(met.values()) == {1} and len(met) >= 240 * 239 // 2 - 1


@pytest.mark.parametrize("many", [500, 1])
def test_repeated_bytes_equal_a_count_of_all_windows(docs, rows, many, monkeypatch):
    monkeypatch.setattr(repeated_text, "MANY", many)
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = collections.Counter(b[k:k + 200] for _, b in data for k in range(len(b) - 199))
    expected = set()
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(x for x, g in zip(b, gone, strict=False) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(b) else 0
        expected.add((i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeated_text.remove_repeated(docs).collect()} == expected


def test_only_stretches_that_may_repeat_are_indexed(monkeypatch):
    shared = _words(80, 1).encode()[:210]
    texts = [b"x" * 30 + shared, shared + b"yz" * 20, _words(90, 2).encode()[:300], shared[:199] + b"!" * 50]
    indexed, whole = [], repeated_text.repeated_starts
    monkeypatch.setattr(repeated_text, "repeated_starts", lambda text, n: indexed.append(len(text)) or whole(text, n))
    index = repeated_text._index(200)
    found = index(pa.table({"index": [0] * 4, "content": [10, 11, 12, 13], "bytes": texts}))
    assert sorted(map(tuple, (r.values() for r in found.to_pylist()))) == [(10, 30, 240), (11, 0, 210)]
    assert indexed == [len(texts[0]) + len(texts[1]) + 2]
    assert len(index(pa.table({"index": [0, 0], "content": [12, 13], "bytes": texts[2:]}))) == 0
    assert len(indexed) == 1


def test_decontamination_finds_items_with_few_edits(spark):
    item = "The quick brown fox jumps over the lazy dog and then runs away from the angry farmer into the dark forest."
    texts = [f"before {item} after", item.replace("lazy", "lzy").replace("angry", "angrry"), item[:50], None, "", item.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r["item"], r.edits, r.start_byte) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(0, 7, 0, 7), (1, 7, 2, 0), (5, 7, 0, 0)}


def _fewest_edits(item, text):
    """Edit distance between the item and the passage of the text nearest to it."""
    costs = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        diagonal, costs[0] = costs[0], i
        for j, y in enumerate(text, 1):
            diagonal, costs[j] = costs[j], min(diagonal + (x != y), costs[j] + 1, costs[j - 1] + 1)
    return min(costs)


def test_decontamination_equals_edit_distances():
    draw = random.Random(8)
    items = [_words(12, 1), _words(25, 2), "ab " * 20 + "x", "ab " * 30 + "cab", "a" * 30, _words(4, 3) + " " * 20 + _words(4, 4)]
    texts = ["ab " * 60, "a" * 100, " " * 90, "ab " * 15 + "b " + "ab " * 15, "x" + "ab " * 25 + "x", "ba" * 40, ""]
    for item in items * 6:
        copy = list(item)
        for _ in range(draw.randint(0, len(item) // 14)):
            k = draw.randrange(len(copy))
            copy[k:k + 1] = draw.choice(["", "q", copy[k] + "q"])
        texts.append(_words(3, len(texts)) + " " + "".join(copy) + " " + _words(3, len(texts) + 100))
    index = decontamination.ItemIndex.of(items)
    data = [x.encode() for x in texts]
    found = index.search(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    best = {(r, i): _fewest_edits(item.strip(), text) for r, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {(*pair, edits) for pair, edits in best.items() if edits <= index.budgets[pair[1]]}
    assert {x[:3] for x in found} == expected and len(expected) > 30


@pytest.mark.parametrize("item", ["ab " * 100, "if x:" + " " * 12 + "return", "if x:" + " " * 40 + "return y  # and so on"])
def test_periodic_megabytes_are_searched(item):
    for text in (b"ab " * 350_000, b" " * (1 << 20)):
        found = decontamination.ItemIndex.of([item]).search(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert [x[:3] for x in found] == ([(0, 0, 0)] if item.encode()[:3] == text[:3] else [])


def test_benchmarks_in_several_parts_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, _words(20, i)) for i in range(30)], "item_id long, text string")
    docs = spark.createDataFrame([(i, _words(20, i) + " and more", 5) for i in range(0, 60, 2)], "doc_id long, text string, item long")
    whole = {tuple(r) for r in decontamination.find_items(docs, items).collect()}
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 700)
    assert {tuple(r) for r in decontamination.find_items(docs, items).collect()} == whole == {(i, i, 0, 0) for i in range(0, 30, 2)}


def test_likelihoods_are_probabilities_and_base_scores_exact(docs, rows):
    from pyspark.sql import functions as F

    found = language_model.score_texts(docs.withColumn("learned", F.col("doc_id") % 4 != 1), "learned").collect()
    split = {(i, t): [*re.findall(r"[^ \t\n\v\f\r]+", (t or "").translate({c: c + 32 for c in range(65, 91)})), None]
             for i, t, *_ in rows}
    counts = collections.Counter(w for i, t, *_ in rows if i is not None and i % 4 != 1 for w in split[i, t])
    n, distinct = sum(counts.values()), len(counts)
    expected = {i: (len(w), sum(counts[x] > 0 for x in w),
                    sum(np.log10((counts[x] + 0.5) / (n + 0.5 * (distinct + 1))) for x in w)) for (i, _), w in split.items()}
    for r in found:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*expected[r.doc_id][:2], n)
        assert r.base_score == pytest.approx(expected[r.doc_id][2]) and r.score < 0


def test_language_model_learns_from_every_training_text(spark):
    from pyspark.sql import functions as F

    texts = [f"w{i} " * (2 if i % 5 == 0 else 1) for i in range(2500)]  # the 500 most frequent words lie in a text each
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").withColumn("train", F.lit(True))
    vocabulary, model = language_model.learn(docs.repartition(3))
    data = " ".join(texts[::5]).encode()
    place = vocabulary.places(language_model.tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0])
    assert (place >= 0).all()
    entered = model.weights["enter"] != language_model.GatedModel().weights["enter"]
    assert entered.any(axis=1)[vocabulary.units[place]].all()  # only units met in training change


def _token_logs(model, texts):
    """Log-probability of every token, one at a time in double precision."""
    w = {k: v.astype(float) for k, v in model.weights.items()}
    size, out = language_model.HIDDEN, []
    for text in texts:
        state, last = np.zeros(size), 0
        for unit in text:
            enter, carry = w["enter"][last], state @ w["carry"]
            keep, use = np.split(1 / (1 + np.exp(-(enter + carry)[:2 * size])), 2)
            new = np.tanh(enter[2 * size:] + use * carry[2 * size:])
            state = new + keep * (state - new)
            group, member = divmod(unit, language_model.CLASS)
            classes = state @ w["classes"] + w["class_bias"]
            members = state @ w["members"][group] + w["member_bias"][group]
            out.append(classes[group] - np.logaddexp.reduce(classes) + members[member] - np.logaddexp.reduce(members))
            last = unit
    return np.array(out)


def test_language_model_scores_follow_its_formula_also_for_large_weights():
    draw = np.random.default_rng(3)
    texts = [[*draw.integers(1, language_model.UNITS, n).tolist(), 0] for n in (0, 70, 3, 0, 35, 1)]
    units, first = np.concatenate(texts).astype(np.int16), np.cumsum([0, *map(len, texts)])
    for scale in (1, 400):  # the exponentials of the larger scores exceed a float
        model = language_model.GatedModel(1)
        model.weights["members"] *= scale
        assert model.score(units, first) == pytest.approx(_token_logs(model, texts), rel=1e-3, abs=1e-3)


def test_language_model_learns_along_its_gradient():
    texts = [[5, 700, 5, 0], [40, 5, 0], [0]] * 4
    units, flat = np.concatenate(texts), language_model.GatedModel(2)
    loss = -_token_logs(flat, texts).mean()
    moments: dict = {}
    flat.train(units, moments, rate=0.0)  # one update from which only the first moments, a tenth of the gradients, are of use
    for name, place in (("enter", (5, 3)), ("enter", (700, 40)), ("enter", (5, 70)), ("carry", (2, 5)), ("carry", (2, 40)),
                        ("carry", (2, 70)), ("classes", (1, 0)), ("members", (0, 4, 5)), ("member_bias", (1, 8))):
        moved = language_model.GatedModel(2)
        moved.weights[name] = moved.weights[name].astype(float)
        moved.weights[name][place] += 1e-4
        slope = (-_token_logs(moved, texts).mean() - loss) / 1e-4
        assert moments[name][0][place] == pytest.approx(0.1 * np.clip(64 * slope, -1, 1), rel=0.02, abs=1e-4)


def test_scoring_a_long_text_needs_no_room_for_every_lane():
    long = 50_000
    units = np.ones(long + 2 * language_model.LANES, np.int16)
    first = np.concatenate([[0], long + np.arange(0, 2 * language_model.LANES + 1, 2)])
    units[first[1:] - 1] = 0
    tracemalloc.start()
    language_model.GatedModel().score(units, first)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 400 * len(units)


def test_highest_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).round(1)
    vectors[10:40] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (350, [1.0, None] + [0.0] * 6), (400, [float("nan")] * 8), (450, [1.0, 2.0])]
    found = nearest.highest_products(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"))
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_archives_give_back_all_pages(spark, tmp_path):
    large = "<p>é漢\r\n\r\nWARC/1.1\r\n</p>" * 9000
    pages = [(1, "http://a.example/", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", ""), (5, "u", large), (6, "u", "short"),
             (7, "u", "short"), (8, "u", large)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    first = {2: 1, 8: 5}
    expected = {(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                 "revisit" if i in first else "response", first.get(i)) for i, _, h in pages}
    assert {tuple(r) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()} == expected


def test_maximal_segments_equal_their_definition():
    def defined(x, shift=0):
        if not any(v > 0 for v in x):
            return []
        a, b = max(((i, j) for i in range(len(x)) for j in range(i + 1, len(x) + 1)),
                   key=lambda s: (sum(x[s[0]:s[1]]), s[0] - s[1]))
        return [*defined(x[:a], shift), (shift + a, shift + b, sum(x[a:b])), *defined(x[b:], shift + b)]

    draw = random.Random(3)
    for _ in range(200):
        x = [draw.choice([-5, -3, -2, -1, 1, 2, 4, 7]) + draw.random() / 8 for _ in range(draw.randint(0, 14))]
        found = toxicity.maximal_segments(np.array(x))
        assert [s[:2] for s in found] == [s[:2] for s in defined(x)]


def test_maximal_segments_of_a_million_alternating_scores():
    assert len(toxicity.maximal_segments(np.tile([1.0, -2.0], 500_000))) == 500_000
    assert toxicity.maximal_segments(np.tile([2.0, -1.0], 500_000)) == [(0, 999_999, 500_001.0)]


def test_held_out_accuracy(spark, sf_small):
    root = os.path.join(os.path.dirname(sf_small), "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    languages = language.document_languages(spark, root).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert languages.where("lang = lang_pred").count() > 0.98 * languages.count()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = toxicity.toxic_documents(spark, root).where("held_out").join(labels, "doc_id")
    right = found.where("toxic = 1 AND predicted = 1").count()
    assert right > 0.8 * found.where("toxic = 1").count() and right > 0.8 * found.where("predicted = 1").count()


def test_toxicity_learns_the_same_from_rows_in_any_order(spark):
    near = [(i, f"{_words(40, i % 30)} {'vile' * (i % 3 == 0)} {i}", int(i % 3 == 0)) for i in range(300)]
    models = []
    for part in (near, near[::-1]):
        table = spark.createDataFrame(part, "doc_id long, text string, toxic int")
        models.append(toxicity.learn(table.repartition(len(models) + 2), table.drop("text")))
    assert (models[0].scores == models[1].scores).all() and models[0].cut == models[1].cut
