"""Alignment of two tokenizers against a plain count over whole texts, and the laws of fragments."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from nacelle.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def pair():
    return ta.TokenizerPair(f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")


def random_texts(count):
    rng = random.Random(5)
    words = ["the", "turbine's", "windmill", "don't", "Straße", "ветер", "風力発電機", "12345", "<|endoftext|>", "a", "\n", "\t", " ", "...", "🙂", "nacelle"]
    return [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 60, 700]))) for _ in range(count)]


def plain(texts, pair):
    """By definition, with the tokenizer file's own library for A."""
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    found, counts = [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        a, b = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, pair.pieces.encode(text or "")
        ends = []
        for ids, token_bytes in zip((a, b), pair.token_bytes):
            at, seen = 0, {}
            for k, token in enumerate(ids):
                at += len(token_bytes[token])
                seen[at] = k
            ends.append(seen)
        if not text or any(b"".join(t[i] for i in ids) != data for ids, t in zip((a, b), pair.token_bytes)):
            found.append((0, 0, [], []))
            continue
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("chunk_chars", [40, 300, 32_768])
def test_alignment_equals_a_plain_count(spark, pair, chunk_chars):
    texts = random_texts(60) + [None, "", " ", "  two  ", "x" * 500, "one ▁ mark", "long " * 100 + "▁", "long " * 100, "long " * 100]
    docs = spark.createDataFrame([(k % 67, t, 1, "r", 2) for k, t in enumerate(texts)], "doc_id int, text string, part int, row string, n_a int")
    got = ta.align_tokens(docs, pair, chunk_chars=chunk_chars, reach=30).collect()
    assert sorted(map(tuple, got)) == sorted((k % 67, *row) for k, row in enumerate(plain(texts, pair)))
    assert ta.align_tokens(docs.limit(0), pair).count() == 0


def test_fragments_compose_in_any_order(pair):
    text = " " + " ".join(random_texts(12))
    a, b = pair.encode(text)
    ends_a, ends_b = (np.cumsum(n[x]) for n, x in zip(pair.token_lengths, (a, b)))
    whole = ta.align(a, b, ends_a, ends_b)[0]
    rng = random.Random(2)
    for _ in range(30):
        cuts = [0, *sorted(rng.randrange(ends_a[-1]) for _ in range(9)), int(ends_a[-1])]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            in_a, in_b = (ends_a > low) & (ends_a <= high), (ends_b > low) & (ends_b <= high)
            parts.append(ta.align(a[in_a], b[in_b], ends_a[in_a], ends_b[in_b])[0])
        split = rng.randrange(11)
        nested = ta.compose([ta.compose(parts[:split]), ta.EMPTY, ta.compose(parts[split:])])
        assert nested == ta.compose(parts) == whole
    assert any(not part.closed or part.back_a for part in parts)
