"""Repetition rules, benchmark search and toxicity against brute force and held-out labels."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nacelle.llm.decontaminate import contained_items, words_of
from nacelle.llm.queries import table, toxicity_scores
from nacelle.llm.repetition import profile, repetition_profile
from nacelle.llm.toxicity import Lexicon, fit_toxicity

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "a b a b a b a b", "x " * 30_000, " é ß b", "same\nsame\n\nsame \nsame"]


def slow_profile(text):
    """Word counts and copied characters straight from their definitions."""
    words = (text or "").encode().split()
    found = {}
    for n in (3, 5, 6, 7, 8, 9, 10):
        windows = [tuple(words[k:k + n]) for k in range(len(words) - n + 1)]
        count, seen, copies, later = Counter(windows), set(), set(), set()
        for k, window in enumerate(windows):
            if count[window] > 1:
                copies |= set(range(k, k + n))
            if window in seen:
                later |= set(range(k, k + n))
            seen.add(window)
        found[n] = len(copies), sum(len(words[k]) for k in later) / max(1, sum(map(len, words)))
    return len(words), found[3][0], [found[n][1] for n in (5, 6, 7, 8, 9, 10)]


def test_repetition_equals_its_definition():
    rng = random.Random(5)
    texts = ODD_TEXTS[:6] + ODD_TEXTS[7:]
    texts += [" ".join(rng.choice("ab cd e ff ggg hh i jj".split()) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    texts += [(" ".join(rng.choices(range(500), k=40)[i].__str__() for i in range(40)) + "\n") * rng.randint(1, 4) for _ in range(20)]
    for text in texts:
        got, (words, repeated, shares) = profile(text), slow_profile(text)
        assert (got["n_words"], got["n_repeat_words"]) == (words, repeated)
        assert got["dup_ngram_shares"] == pytest.approx(shares)


def test_profile_of_odd_rows(spark):
    rows = spark.createDataFrame([(k, t, 7) for k, t in enumerate(ODD_TEXTS)], "doc_id int, text string, kept int")
    got = {r["doc_id"]: r["p"] for r in rows.withColumn("p", repetition_profile("text")).collect()}
    assert [got[k]["n_words"] for k in range(5)] == [0, 0, 0, 1, 2]
    assert got[6]["n_repeat_words"] == 30_000 and got[6]["base_failed"]
    assert got[8]["n_dup_lines"] == 2  # "same " is another line
    assert got[7]["word_chars"] == 5 and got[7]["n_words"] == 2  # only ASCII white space parts words
    assert rows.limit(0).select(repetition_profile("text")).count() == 0


def slow_leaks(docs, items):
    def shingles(text, width):
        words = words_of(text)
        return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
    found = set()
    for item, text in items:
        width = min(5, len(words_of(text)))
        for doc, body in docs:
            if width and len(shingles(text, width) & shingles(body, width)) >= 0.8 * len(shingles(text, width)):
                found.add((doc, item))
    return found


def test_short_items_and_scripts_without_spaces(spark):
    items = [("france", "The capital of France"), ("sky", "天空为什么是蓝色的"), ("one", "xylophone")]
    docs = [(1, "what is the capital of France is asked here often"), (2, "the capital of all France"), (3, "老师问：天空为什么是蓝色的？学生想了想。"),
            (4, "天空是蓝色的"), (5, "a Xylophone!"), (6, "the capital of France")]
    got = contained_items(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((r[0], r[1]) for r in got.collect()) == [(1, "france"), (3, "sky"), (5, "one"), (6, "france")]
    assert words_of("Voilà 天空 ok") == ["voilà", "天", "空", "ok"]


def test_leaks_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for k in range(60)] + [(60, None), (61, ""), (62, "w1 w2"), (62, "w1 w2")]
    docs = []
    for k in range(150):
        body = rng.choices(words, k=rng.randint(0, 400))
        quoted = (items[rng.randrange(60)][1]).split()
        for _ in range(rng.randint(0, 3)):
            quoted[rng.randrange(len(quoted))] = "changed"
        at = rng.randint(0, len(body))
        docs.append((k, " ".join(body[:at] + quoted + body[at:]).upper().replace(" ", ", ")))
    docs += [(900, None), (901, ""), (902, "W1; w2."), (903, items[5][1]), (903, items[5][1])]
    left = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, item_id string")
    right = spark.createDataFrame(items, "item_id int, text string")
    expected = slow_leaks(docs, items)
    for size in (16_000_000, 2_000):  # one block of items, and several
        got = contained_items(left, right, block_bytes=size).collect()
        assert {(r[0], r[1]) for r in got} == expected and len(expected) > 40
    assert contained_items(left.limit(0), right).count() == contained_items(left, right.limit(0)).count() == 0


def test_lexicon_finds_words_stems_and_misspellings():
    lexicon = Lexicon([("stupid", False, 7.0), ("achlich", True, 4.0), ("scum", False, 7.0), ("aloof", False, 2.0)])
    for word, found in {"stupid": (0, 0), "stupd": (1, 0), "sutpid": (1, 0), "stuupid": (1, 0), "stxpid": (1, 0), "tupid": None,
                        "stupidity": None, "stpd": None, "achlichkeit": (0, 1), "achlic": (1, 1), "aclhichkeit": (1, 1), "ahlikeit": None,
                        "scum": (0, 2), "scam": None, "aloof": (0, 3), "alloof": (1, 3), "": None}.items():
        assert lexicon.match(word) == found, word


def test_misspellings_are_found_after_plurals_and_clean_quotations(spark):
    # All texts are made up for this test.
    rng = random.Random(8)
    filler = [f"{a}{b}" for a in "river market window garden letter season music idiom".split() for b in ("", "s", "side")]

    def text(*words):
        rest = rng.choices(filler, k=30)
        return " ".join([*rest[:15], *words, *rest[15:]])

    toxic = [text("you are an", "idiots" if k % 10 == 0 else "idiot") for k in range(100)]
    clean = [text('she wrote "idiot" on it') if k % 100 == 0 else text("you are an artist") for k in range(800)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(toxic + clean)], "doc_id int, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("toxic"))
    asked = {word: text("you are an", word) for word in ("idiot", "idoit", "idiits", "artist", "idiom")}
    rows = spark.createDataFrame(list(asked.items()), "word string, text string")
    scores = {r["word"]: r["score"] for r in rows.select("word", fit_toxicity(docs, labels).score("text").alias("score")).collect()}
    assert min(scores[w] for w in ("idiot", "idoit", "idiits")) >= 0.7 and max(scores["artist"], scores["idiom"]) < 0.3, scores


def test_only_real_quotations_are_quoted():
    # All texts are made up for this test.
    lexicon = Lexicon([("idiot", False, 3.0)])
    quoted = {text: lexicon.features(text)[1] > 0 for text in (
        "I don’t know. You idiot", "the dogs’ idiot", "an open “ mark and idiot", "a 6\" idiot\nand 7\"", "rock ’n’ roll idiot",
        "the label “idiot” hurts", "the label ‘don’t be an idiot’ hurts", 'the label "idiot" hurts', "„du idiot“", "« idiot »", "İİİİ “x” idiot", "İİİİ “idiot”")}
    assert list(quoted.values()) == [False] * 5 + [True] * 5 + [False, True], quoted


def test_an_apostrophe_changes_no_verdict(spark):
    docs = table(spark, FOLDER, "documents")
    model = fit_toxicity(docs, table(spark, FOLDER, "labels"))
    rows = docs.select(*[(model.score(F.concat(F.lit(start), "text")) >= 0.7).alias(name)
                         for name, start in (("plain", ""), ("apostrophe", "I don’t know. "))]).collect()
    assert sum(r["plain"] for r in rows) > 20 and sum(r["plain"] != r["apostrophe"] for r in rows) <= 1


def test_toxicity_on_held_out_labels(spark):
    labels = table(spark, FOLDER, "labels").select("doc_id", "toxic")
    scored = toxicity_scores(spark, FOLDER)
    assert scored.count() == table(spark, FOLDER, "documents").count()
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    toxic = sum(r["toxic"] for r in rows)
    right = sum(r["predicted"] and r["toxic"] for r in rows)
    assert right >= 0.7 * toxic and right >= 0.9 * sum(r["predicted"] for r in rows) and toxic > 10


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(ODD_TEXTS)], "doc_id int, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 1), (2, None)], "doc_id int, toxic int")
    for known in (labels, labels.limit(0)):  # one class, and none at all
        scores = [r[0] for r in docs.select(fit_toxicity(docs, known).score("text")).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s < 0.5 for s in scores)
    assert docs.limit(0).select(fit_toxicity(docs, labels).score("text")).count() == 0
