import os
import random

import pytest
import tiktoken

from sparkab.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.Codec(byte_bpe.serialised(ranks))


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("expected", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_every_token_and_character_encodes_as_expected(codec, expected, ranks):
    rng = random.Random(5)
    texts = ["a" + chr(c) + "1" + chr(c) + "." + chr(c) + " " for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts += ["".join(rng.choices("aeinst' \n\t\0.,19éñ中🙂", k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [t.decode() for t in ranks if t.isascii()]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == expected.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_a_whole_token_needs_no_merges():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256}
    assert byte_bpe.Codec(byte_bpe.serialised(ranks)).encode(["abc abc"])[0].tolist() == [256, 32, 97, 98, 99]


def test_gaps_in_the_ranks_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.serialised({b"a": 0, b"b": 2})


def test_round_trip_of_odd_rows(spark, ranks, expected):
    texts = [None, "", " ", "\0", "x" * 300_000, " " * 300_000 + "a", "Ñandú  y 中文\r\n", "twice", "twice"]
    docs = spark.createDataFrame([(i if i else None, t, "7") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert [r.decoded for r in byte_bpe.encode(docs, ranks).collect()] == [r.decoded for r in rows]
    assert [(r.doc_id or 0, bytes(r.decoded)) for r in rows] == [(i, (t or "").encode()) for i, t in enumerate(texts)]
    assert rows[6].ids == expected.encode_ordinary(texts[6])
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), ranks), ranks).count() == 0
