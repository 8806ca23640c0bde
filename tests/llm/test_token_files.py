"""Token-id files against the tokenizers library, on rows made up for the tests."""

import os
import zlib

import numpy as np
import pytest

from casewise.llm import token_files
from casewise.llm.tokenizers import tokenizer_bytes

TEXTS = ["plain words in a row", None, "", " ", "  two  gaps\n\n and  \tmore ", "it's 12x34 – naïve Größe 漢字 😀", "ends with <|endoftext|> inside",
         " starts with a space", "a  b \x1c c", "plain words in a row", "long " * 250_000, *(f"text number {i} of many" for i in range(40))]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _expected(library, rows):
    out, at = [], 0
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END]
        out.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        at += len(ids)
    return out


def test_files_give_back_the_ids_of_the_library_in_order(spark, library, tmp_path):
    rows = [(3 * i % 101, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, id int, part string, key string")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs.repartition(5), path, tokenizer_bytes(None, "byte_bpe_50k.json"))
    found = sorted(map(tuple, token_files.read_tokens(spark, path, keep_ids=True).collect()))
    expected = _expected(library, rows)
    assert found == expected
    some = token_files.read_tokens(spark, path, only=[3, 30, 99_999], keep_ids=True).collect()
    assert sorted(map(tuple, some)) == [x for x in expected if x[0] in (3, 30)]
    assert token_files.read_tokens(spark, path, only=[]).count() == 0


def test_repeated_and_missing_ids_and_empty_tables(spark, tmp_path):
    tokenizer = tokenizer_bytes(None, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(None, "no id"), (1, "b"), (1, "a"), (1, "a")], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "odd"), tokenizer)
    found = token_files.read_tokens(spark, str(tmp_path / "odd")).collect()
    assert sorted((r.start, r.doc_id) for r in found) == [(0, None), (3, 1), (5, 1), (7, 1)]
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizer)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_a_block_made_with_another_dictionary_fails(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS[-40:])], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, tokenizer_bytes(None, "byte_bpe_50k.json"))
    import hashlib

    other = b"another dictionary"
    (spark.createDataFrame([(hashlib.sha256(other).hexdigest(), other)], "sha256 string, dictionary binary")
     .write.mode("overwrite").parquet(f"{path}/dictionary"))
    with pytest.raises(Exception, match="another dictionary"):
        token_files.read_tokens(spark, path).collect()
