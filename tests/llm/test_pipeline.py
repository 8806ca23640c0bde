"""The corpus pipeline from end to end, on a small collection made up for the test."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from casewise.llm.tokenizers import tokenizer_bytes

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=90):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(n))


def _store(spark, folder, texts, labels, items):
    docs = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts]
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    passage, item = _prose("passage", 60), _prose("item", 20)
    texts = {i: _prose(i) for i in range(400)}
    toxic = [i for i in texts if i % 4 == 0]
    for i in toxic:
        texts[i] += " wretchedfool" * 12  # stands for an insult
    kept = {i: t for i, t in texts.items() if i % 4}
    copy = texts[1].replace(texts[1].split()[40], "changed")
    texts |= {1000: texts[1], 1001: copy, 1002: _prose(1002) + " " + item, 1003: None, 1004: "", 1005: ""}
    texts |= {i: f"{_prose(i)} {passage} {_prose(i + 10)}" for i in (1010, 1011)}
    kept |= {i: f"{_prose(i)} {_prose(i + 10)}" for i in (1010, 1011)} | {1003: "", 1004: "", 1005: ""}
    rows = [*texts.items(), (None, _prose("no id")), (2, texts[2] + " twice")]
    labels = [(i, 1, int(i in toxic)) for i in range(300)] + [(7, None, None)]
    folder = _store(spark, tmp_path_factory.mktemp("corpus") / "tables", rows, labels, [(1, item), (2, None)])
    return corpus_pipeline.run(spark, folder).collect(), kept


def test_unwanted_documents_go_and_clean_ones_stay(result):
    found, kept = result
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted([*kept, 2])
    assert sum(r.doc_id is None for r in found) == 1


def test_kept_texts_are_encoded_without_the_repeated_passage(result):
    found, kept = result
    library = Tokenizer.from_str(tokenizer_bytes(None, "word_bpe_49k.json").decode())
    ids = {r.doc_id: list(r.token_ids) for r in found}
    for i in (3, 5, 1003, 1004):
        assert ids[i] == library.encode(kept[i], add_special_tokens=False).ids
    for i in (1010, 1011):  # a space on one side belongs to the passage
        assert abs(len(ids[i]) - len(library.encode(kept[i], add_special_tokens=False).ids)) <= 2


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, _store(spark, tmp_path / "none", [], [], [])).count() == 0
