"""Written ids against direct encoding, look-ups against the rows, and the hash function alone."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from assayqc.llm.token_files import PerfectHash, read_token_ids, stored_documents, write_token_ids
from assayqc.session import fresh_work_dir
from tests.conftest import folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_the_hash_function_is_minimal_and_perfect():
    for n in (0, 1, 2, 3, 1000, 50_000):
        keys = np.arange(n, dtype=np.uint64) * np.uint64(7919)
        assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.zeros(2, np.uint64))


# made-up texts: missing, empty, blanks, special-token strings and a very long one
def test_keyed_reads(spark, encode):
    texts = [None, "", "  two  blanks ", "The end<|endoftext|>\n\n x", "é 汉字 🙂", "word " * 60_000, "same", "same"]
    docs = spark.createDataFrame([(9 - i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, hash string")
    store = write_token_ids(docs.repartition(3), fresh_work_dir(spark, "ids"), VOCABULARY)
    wanted = spark.createDataFrame([(9,), (5,), (4,), (777,), (2,), (None,)], "doc_id long")
    got = {r.doc_id: (r.start, list(memoryview(r.ids).cast("I"))) for r in read_token_ids(store, wanted).collect()}
    expected, start = {}, 0
    for i, text in sorted(((9 - i, t) for i, t in enumerate(texts))):
        expected[i] = (start, encode(text))
        start += len(expected[i][1])
    assert got == {k: expected[k] for k in (9, 5, 4, 2)}


def test_repeated_and_missing_keys_and_an_empty_table(spark, encode):
    docs = spark.createDataFrame([(None, "no key"), ("b", "one"), ("b", "one"), ("a", "two")], "doc_id string, text string")
    store = write_token_ids(docs, fresh_work_dir(spark, "ids"), VOCABULARY)
    got = {r.doc_id: list(memoryview(r.ids).cast("I")) for r in read_token_ids(store, docs).collect()}
    assert got == {"a": encode("two"), "b": encode("one")}
    assert sum(os.path.getsize(path.removeprefix("file:")) for path, _ in store.files) == 2 * sum(
        len(encode(r.text)) for r in docs.collect())
    empty = write_token_ids(docs.limit(0), fresh_work_dir(spark, "ids"), VOCABULARY)
    assert not read_token_ids(empty, docs).collect()


def test_documents(spark, encode):
    docs = spark.read.parquet(folder("sf0.001") + "/documents.parquet").orderBy("doc_id").collect()
    got, start = {r.doc_id: tuple(r)[1:] for r in stored_documents(spark, folder("sf0.001")).collect()}, 0
    for row in docs:
        ids = encode(row.text)
        assert got.pop(row.doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got
