"""Encoding, packing and language-model scores: exact round trips and brute force."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nacelle.llm.backoff_lm import score_texts
from nacelle.llm.bpe import decoded, encode_texts
from nacelle.llm.packing import RoomTree, pack_sequences
from nacelle.llm.queries import vocabulary


def test_chunked_encoding_equals_whole_encoding(spark):
    rng = random.Random(4)
    parts = ["a", "it's", "word", " ", "  ", "\n\n", "\t", "'re", "12", "é", "ß,", "!?", "日本", "x" * 90, " ", "'", "🙂", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 700))) for _ in range(120)] + [None, "", " " * 900, "y" * 900, "ab " * 3_000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id int, text string, ids int")
    bpe = vocabulary()
    encoded = encode_texts(docs, bpe, chunk_chars=150, overlap=60).withColumn("back", decoded("ids", bpe)).collect()
    assert len(encoded) == len(texts) + 1
    for row in encoded:
        assert bytes(row["ids"]) == bpe.encode(texts[row["doc_id"]]) and 4 * row["n_tokens"] == len(row["ids"])
        assert bytes(row["back"]).decode() == (texts[row["doc_id"]] or "")
    assert encode_texts(docs.limit(0), bpe).count() == 0


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(1)
    streams = {k: np.array(rng.choices(range(50_000), k=rng.choice([0, 1, 3, 40, 64, 65, 500])), "<u4") for k in range(300)}
    docs = spark.createDataFrame([(k, bytearray(s.tobytes())) for k, s in streams.items()] + [(999, None)], "doc_id int, ids binary")
    rows = pack_sequences(docs, capacity=64, pad_id=7, block_tokens=5_000).collect()
    back = {k: {} for k in streams}
    for row in rows:
        ids, places, ends = np.frombuffer(row["input_ids"], "<u4"), np.frombuffer(row["position_ids"], "<u4"), row["cu_seqlens"]
        assert len(ids) == len(places) == 64 and ends[0] == 0 and (ids[ends[-1]:] == 7).all()
        for doc, offset, start, stop in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:]):
            back[doc][offset] = ids[start:stop]
            assert places[start:stop].tolist() == list(range(stop - start))
    for k, stream in streams.items():
        assert np.array_equal(np.concatenate([np.array([], "<u4"), *(back[k][at] for at in sorted(back[k]))]), stream)
    assert len(rows) <= 1.03 * sum(map(len, streams.values())) / 64 + 10
    assert pack_sequences(docs.limit(0)).count() == 0


def test_room_tree_finds_the_tightest_fit():
    rng, tree, rooms = random.Random(0), RoomTree(37), Counter()
    for _ in range(2_000):
        room = rng.randint(0, 37)
        by = -1 if rooms[room] and rng.random() < 0.5 else 1
        tree.add(room, by)
        rooms[room] += by
        ask = rng.randint(0, 37)
        assert tree.least_from(ask) == min((r for r, n in rooms.items() if n and r >= ask), default=None)


def slow_scores(texts, order):
    docs = [(t or "").lower().encode().split() for t in texts]
    count = Counter(tuple(d[k:k + n]) for d in docs for n in range(1, order + 1) for k in range(len(d) - n + 1))
    total = sum(map(len, docs))

    def score(words):
        if len(words) == 1:
            return math.log(count[words] / total)
        return math.log(count[words] / count[words[:-1]]) if count[words] >= 2 else math.log(0.4) + score(words[1:])
    return [sum(score(tuple(d[max(0, k - order + 1):k + 1])) for k in range(len(d))) for d in docs]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_equal_brute_force(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("a b c d e f g hh II".split(), weights=range(1, 10), k=rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " ", "once", texts[3], "a " * 5_000]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, n_words int").repartition(3)
    got = score_texts(docs, order=order, block_words=1_500, bucket_ngrams=500).collect()
    expected = slow_scores(texts, order)
    assert len(got) == len(texts)
    for row in got:
        assert row["log_score"] == pytest.approx(expected[row["doc_id"]])
        assert (row["mean_log_score"] is None) == (row["n_words"] == 0)
    assert score_texts(docs.limit(0)).count() == 0


def test_scores_take_two_words_of_context(spark):
    texts = ["a b c", "a b c", "x b d", "x b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["log_score"] for r in score_texts(docs).collect()}
    assert [got[k] for k in range(4)] == pytest.approx(slow_scores(texts, 3)) and slow_scores(texts, 3) != slow_scores(texts, 2)
