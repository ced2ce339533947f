"""MinHash groups against all pairs compared by definition."""

import random

from pyspark.sql import functions as F

from nacelle.llm import minhash


def shingles(text, words):
    found = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\r\v\f", " " * 5)).split(" ") if w]
    return {" ".join(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = [shingles(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min((d for d in (doc, least.get(g)) if d is not None), default=None)
    return [(doc, len(s), least[g] if s else doc, doc == (least[g] if s else doc)) for (doc, _), s, g in zip(rows, sets, group)]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_groups_equal_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(3_000)]
    rows = []
    passage = [rng.choice(vocabulary) for _ in range(150)]
    for _ in range(6):  # near copies of near copies, and unrelated texts around one long passage
        base = [rng.choice(vocabulary) for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(25):
            base = list(base)
            for _ in range(rng.choice([0, 1, len(base) // 60])):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            rows.append(" ".join(base))
        rows += [" ".join(passage + [rng.choice(vocabulary) for _ in range(60)]) for _ in range(20)]
    rows += [None, "", " \n", "one", "ONE", "one two", "One\ttwo", "Ünder Ü", "ünder Ü", "a b a b a b a b", "x " * 5_000]
    rng.shuffle(rows)
    rows = list(enumerate(rows)) + [(None, rows[0]), (None, "a null id of its own"), (3, rows[5]), (3, "another text with the same id")] + list(enumerate(rows[:3]))
    docs = spark.createDataFrame([(*r, 1, 2, "k") for r in rows], "doc_id int, text string, node int, n int, key string")
    for words, percent in ((3, 85), (5, 80)):
        assert ordered(minhash.minhash_groups(docs, words=words, percent=percent).collect()) == ordered(brute_force(rows, words, percent))
    assert minhash.minhash_groups(docs.limit(0)).count() == 0


def test_sets_meet_where_both_collections_agree(spark):
    rows = spark.createDataFrame([([1, 2, 3], [4, 5]), ([9, 2, 9], [9, 5]), ([1, 2, 3], [8, 8])], "first array<bigint>, second array<bigint>")
    a, b, c = (set(r[0]) for r in rows.select(minhash.table_keys("first", "second")).collect())
    assert len(a) == len(b) == len(c) == 6 and len(a & b) == 1 and not a & c
    assert rows.select(F.size(minhash.table_keys("first", "second"))).first()[0] == 6


def test_texts_with_a_common_frame_are_mostly_told_apart_unread(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(3_000)]
    frame, *sentences = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (425, *[25] * 12)]
    texts = [" ".join([frame, *rng.sample(sentences, 3)]) for _ in range(60)]
    sets = [shingles(text, 3) for text in texts]
    alike = {(a, b) for b in range(60) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    rows = spark.createDataFrame([(k, k, len(sets[k]), text) for k, text in enumerate(texts)], "node bigint, component bigint, n bigint, text string")
    met = {tuple(r) for r in minhash._sharing_rare_shingles(rows, 3, 85).collect()}
    assert 0 < len(alike) and alike <= met
    assert len(met - alike) < 60 * 59 / 2 / 6
