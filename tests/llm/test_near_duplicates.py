"""SimHash groups against brute force, crowded keys included."""

import random
import re
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import functions as F

from nacelle.llm import simhash
from nacelle.llm.backoff_lm import score_texts
from nacelle.llm.components import connected_components
from nacelle.llm.minhash import minhash_groups, shingle_set, similar
from nacelle.session import checkpoint_root


def groups(nodes, linked):
    """Smallest member reachable from each node, by plain search."""
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += [n for n in nodes if n not in found and linked(node, n)]
    return found


def test_close_fingerprints_share_a_golay_key():
    rng = np.random.default_rng(3)
    left = rng.integers(0, 2**64, 4_000, np.uint64)
    right = left.copy()
    for _ in range(2):
        right ^= np.uint64(1) << rng.integers(0, 64, len(left)).astype(np.uint64)
    first, keys = simhash.golay_keys(left)[:, :, 0], simhash.golay_keys(right)
    assert (first[:, :, None] == keys).any(axis=(1, 2)).all()


def test_groups_equal_brute_force_with_crowded_keys(spark):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 1, 7}
    for _ in range(3):  # clusters that crowd their keys, and chains that leave them
        centre = rng.getrandbits(64)
        prints |= {centre ^ (1 << rng.randrange(12)) ^ (1 << rng.randrange(12)) ^ (1 << rng.randrange(64)) for _ in range(150)}
        step = centre
        for _ in range(12):
            step ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(step)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print bigint")
    for distance in (1, 2):
        links = simhash.fingerprint_links(table, distance)
        found = {r["node"]: r["component"] for r in connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).collect()}
        expected = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
        assert {p: found.get(p, p) for p in signed} == expected
    assert simhash.fingerprint_links(table, 0).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1300)] + [(5, 5), (None, 3), (7, 6), (7, 6)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()}
    assert got == {k: 0 for k in range(301)} | {k: 1000 for k in range(1000, 1300)}
    assert connected_components(spark.createDataFrame([], "src int, dst int")).count() == 0


def test_documents_with_odd_rows(spark):
    base = " ".join(f"word{k}" for k in range(400))
    texts = {5: base, 3: base, 9: base.upper(), 4: base + " end", 20: None, 21: "", 22: " ", 30: "one two", 31: "ONE\ttwo", 40: base * 50}
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in texts.items()] + [(5, base, 1, 2)], "doc_id int, text string, print int, component_id int")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == 11
    got = {r["doc_id"]: r["component_id"] for r in rows}
    assert got == groups(texts, lambda a, b: (simhash.fingerprint(texts[a]) ^ simhash.fingerprint(texts[b])).bit_count() <= 2)
    assert got[9] == got[5] == 3 and got[22] == 20 and got[31] == 30
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_only_the_result_stays_in_the_work_folder(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    docs = spark.createDataFrame([(k, f"a b c d e {k // 2} f g h") for k in range(20)], "doc_id int, text string")
    for operator in (simhash.near_duplicates, minhash_groups, score_texts):
        got = operator(docs)
        new = set(root.iterdir()) - before
        assert len(new) == 1 and got.count() == 20
        before |= new


def slow_simhash(text, width):
    """The fingerprint by its definition, one bit after the other."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_their_definition(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(["a", "B", "Ä", "ß", "word", "中文", "x\u00a0y", "\t", "\n"], k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " \n", "one", "Two words", "same " * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in simhash.near_duplicates(docs).collect():
        assert row["simhash"] % (1 << 64) == slow_simhash(texts[row["doc_id"]], 3)


def test_no_similar_pair_of_a_crowded_key_is_lost(spark, monkeypatch):
    from nacelle.llm import minhash

    monkeypatch.setattr(minhash, "CROWDED", 1)  # every key counts as crowded
    rng = random.Random(21)
    page = [f"w{k}" for k in range(130)]
    texts = []
    for _ in range(60):  # made-up pages that share most of their text, some of them in pairs that share more
        own = page + [f"x{rng.random()}" for _ in range(30)]
        texts.append(" ".join(own))
        if rng.random() < 0.5:
            texts.append(" ".join(own[:rng.randint(139, 157)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    sets = [shingle_set(t, 3) for t in texts]
    expected = groups(range(len(texts)), lambda a, b: similar(sets[a], sets[b], 85))
    assert 40 < len(set(expected.values())) < 70
    assert {r["doc_id"]: r["component_id"] for r in minhash_groups(docs, words=3, percent=85).collect()} == expected


def test_pages_that_share_a_frame_but_differ_in_a_word_are_not_all_compared(spark):
    from nacelle.llm import minhash

    frame = [f"w{k}" for k in range(22)]
    texts = [" ".join([*frame[:11], f"own{k}", *frame[11:]]) for k in range(60)]  # 18 of 24 shingles in common
    texts += ["start " + texts[7]]
    n = [len(shingle_set(t, 3)) for t in texts]
    sets = spark.createDataFrame([(k, k, n[k], t) for k, t in enumerate(texts)], "node bigint, component bigint, n bigint, text string")
    assert [tuple(r) for r in minhash._sharing_rare_shingles(sets, 3, 85).collect()] == [(7, 60)]


def test_near_duplicates_are_joined_without_broadcasts(spark, monkeypatch):
    from nacelle.llm import minhash

    seen, limit = [], "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    components = minhash.connected_components
    monkeypatch.setattr(minhash, "connected_components", lambda edges: seen.append(spark.conf.get(limit)) or components(edges))
    minhash_groups(spark.createDataFrame([(1, "a b c d"), (2, "a b c d e")], "doc_id int, text string"))
    assert set(seen) == {"-1"} and spark.conf.get(limit) == before
