import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sparkab.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def pieces_by_document(rows):
    by = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        by[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    return {k: np.concatenate(v).tolist() for k, v in by.items()}


def test_round_trip_and_padding(spark):
    texts = [None, "", "a", "Grüße an alle\n\n<|endoftext|> now", *("word %d " % i * (1 + i * 37 % 900) for i in range(60))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").coalesce(2)
    rows = packing.pack(docs, FOLDER).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert pieces_by_document(rows) == {
        i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    sizes = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        sizes.append(end)
    assert max(sizes) <= 1024 and sum(s < 1024 for s in sizes) <= 2


def test_all_limits_hold(spark):
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=40, pool=16)
    rows = [(i, "answer " * (i % 50), "question " * (i * 7 % 90)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string")
    out = packing.pack(docs, FOLDER, limits, "prompt").collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = lambda t: tokenizer.encode(t, add_special_tokens=False).ids
    assert pieces_by_document(out) == {i: encode(p) + encode(t) + [0] for i, t, p in rows}
    totals = defaultdict(lambda: [0, 0, 0])
    for r in out:
        for k, n in enumerate((r.length, 1, r.loss_tokens)):
            totals[r.sequence_id][k] += n
    assert all(t <= 64 and s <= 3 and l <= 40 for t, s, l in totals.values())
    assert sum(t[2] for t in totals.values()) == sum(len(encode(t)) + 1 for _, t, _ in rows)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x")], "doc_id long, text string")
    assert packing.pack(docs.limit(0), FOLDER).count() == 0
    assert [r.doc_id for r in packing.pack(docs, FOLDER).collect()] == [None, None]


def test_very_long_white_space_and_one_token_documents(spark):
    texts = ["a" + " " * 1_000_000 + "b<|endoftext|>c"] + [""] * 3000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = packing.pack(docs, FOLDER, packing.Limits(segments=1024)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert pieces_by_document(rows)[0] == tokenizer.encode(texts[0], add_special_tokens=False).ids + [0]
    tokens = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) <= -(-tokens // 1024) + 1
