"""The transducer against tiktoken, and exact round trips."""

import os
import random
import tracemalloc

import pytest
import tiktoken

from assayqc.llm.bpe import SPLIT_PATTERN, MergeTransducer, StreamingDecoder, TextEncoder, encode_and_decode, read_ranks

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(RANKS_FILE)


# made-up texts with runs of blanks, odd white space, other scripts, emoji and special-token strings
def odd_texts():
    rng = random.Random(1)
    bits = ["a", "aa", "the", "Ing", " ", "  ", "\n", "\t", " ", " ", "\x1c", "'s", "'ll", "é", "ß", "汉字", "🙂", "12",
            "!!", "%%%", ".", "<|endoftext|>", "́", "ion", "er", "\r\n", "x" * 70, "0" * 9]
    return ["", " ", "\n\n", *("".join(rng.choice(bits) for _ in range(rng.randrange(1, 60))) for _ in range(1500))]


def test_same_ids_as_tiktoken(ranks):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = TextEncoder(ranks)
    for text in odd_texts():
        assert list(memoryview(encoder.encode(text)).cast("I")) == plain.encode_ordinary(text), text


def test_a_small_state_table_gives_the_same_ids(ranks):
    words = [bytes(random.Random(i).choices(b"aeinorst ", k=30)) for i in range(200)]
    assert [MergeTransducer(ranks, 10).encode(w) for w in words] == [MergeTransducer(ranks).encode(w) for w in words]


def test_little_is_kept_of_words_that_do_not_come_again(ranks):
    encoder, rng = TextEncoder(ranks), random.Random(2)
    tracemalloc.start()
    # made-up words, most of them different, and long ones as in encoded files
    for _ in range(10_000):
        encoder.encode("".join(rng.choices("aeinorst", k=10)))
    for _ in range(100):
        encoder.encode("".join(rng.choices("aeinorst", k=10_000)))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 20_000_000


def test_decoding_in_single_ids(ranks):
    encoder = TextEncoder(ranks)
    for text in odd_texts()[:300]:
        stream = StreamingDecoder(encoder.transducer.tokens)
        parts = [stream.feed([i]) for i in memoryview(encoder.encode(text)).cast("I")]
        assert "".join(parts) + stream.feed((), final=True) == text


def test_table(spark):
    texts = [None, "", *odd_texts()[:50], "long text. " * 30_000]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    got = encode_and_decode(docs, RANKS_FILE).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in enumerate(texts)}
    assert not encode_and_decode(docs.limit(0), RANKS_FILE).collect()
