"""Toxicity scores from a learned lexicon, misspellings and the words around each hit.

Labelled texts teach which words and word stems mark abuse. The lexicon is a
trie; a text's words run through the automaton of everything within one edit
of a term, so ``idoit``-like misspellings are caught in one pass; how much one
of them says is learned from the labelled texts too. Each hit is
then read in its context: a hit inside quotation marks or near a reporting
word weighs differently from one next to a form of address. A logistic
regression over these few features gives the score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from nacelle.llm.work import python_ready, written

WORD = re.compile(r"\w+")
# Quotations that close on their line. An apostrophe between letters closes none.
QUOTATION = re.compile(r'''"[^"\n]*"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|(?<!\w)‘(?:[^‘’\n]|(?<=\w)’(?=\w))*’''')
# Words that report speech, and words that address somebody, in English, German, French and Spanish.
REPORTING = frozenset("""said says saying wrote writes called calls quote quoted quoting term word words slur
    sagte sagt schrieb nannte wort zitat dit écrit appelé mot citation dijo dice escribió llamó palabra cita""".split())
ADDRESS = frozenset("you your yours youre du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split())
CONTEXT_WORDS = 6
# Results are kept for so many different words at a time.
MEMO_WORDS = 300_000
FEATURES = 6
# Terms of this many letters are also looked for in other spellings.
MISSPELT_LETTERS = 5
# A misspelling weighs as much as its term until texts show otherwise; this many texts would count as much.
PRIOR_TEXTS = 4.0


class Lexicon:
    """Terms in a trie, matched with up to one edit by an automaton built as words need it.

    A term is a whole word, or a stem that any word may continue. Terms of
    five letters or more also match with one letter after the first changed,
    missing, added, or swapped with its neighbour. ``misspelt`` has the weight
    of such a match for each term, by default that of the term itself, and
    ``spellings`` that of single words; without weight there is no match.
    """

    def __init__(self, terms: list[tuple[str, bool, float]], misspelt: tuple[float, ...] | None = None, spellings: dict[str, float] | None = None):
        self.terms = terms
        self.misspelt = [lift for _, _, lift in terms] if misspelt is None else misspelt
        self.spellings = spellings or {}
        self.next: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        for number, (term, _, _) in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                node = self.next[node][letter]
            self.term_at[node] = number
        self.state_of: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.ends: list[tuple[int, int] | None] = []
        self.stems: list[tuple[int, int] | None] = []
        self.start = self._state({(0, 0, "")})
        self.memo: dict[str, tuple[int, int] | None] = {}

    def _state(self, places: set[tuple[int, int, str]]) -> int:
        """Number of a set of (trie node, edits, letter owed by a swap), closed over letters missing from the word."""
        places = set(places)
        places |= {(child, 1, "") for node, edits, owed in places if node and not edits and not owed for child in self.next[node].values()}
        key = frozenset(places)
        if key not in self.state_of:
            self.state_of[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            ends = [(edits, self.term_at[node]) for node, edits, owed in key if node in self.term_at and not owed]
            ends = [x for x in ends if not x[0] or len(self.terms[x[1]][0]) >= MISSPELT_LETTERS and self.misspelt[x[1]] > 0]
            self.ends.append(min(ends, default=None))
            self.stems.append(min((x for x in ends if self.terms[x[1]][1]), default=None))
        return self.state_of[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits, owed in self.states[state]:
            children = self.next[node]
            if owed:
                if letter == owed:
                    reached.add((node, 1, ""))
                continue
            if letter in children:
                reached.add((children[letter], edits, ""))
            if node and not edits:
                reached.add((node, 1, ""))
                for first, child in children.items():
                    reached.add((child, 1, ""))
                    if letter in self.next[child]:
                        reached.add((self.next[child][letter], 1, first))
        to = self.moves[state][letter] = self._state(reached)
        return to

    def match(self, word: str) -> tuple[int, int] | None:
        """``(edits, term number)`` of the best term for a word in lower case."""
        state, stem = self.start, None
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if not self.states[state]:
                break
            found = self.stems[state]
            if found and (stem is None or found[0] <= stem[0]):
                stem = found
        end = self.ends[state] if self.states[state] else None
        if stem and (end is None or stem[0] < end[0]):
            end = stem
        return None if end and end[0] and self.spellings.get(word, 1.0) <= 0 else end

    def weight(self, word: str, edits: int, term: int) -> float:
        """What a match says: the log of how much more often toxic texts have it."""
        return self.spellings.get(word, self.misspelt[term]) if edits else self.terms[term][2]

    def features(self, text: str | None) -> list[float]:
        """How much abuse a text holds: by weight, context, density and variety of its hits.

        A misspelt term counts by its weight as a share of the term's. Quoted
        hits count among all hits and again on their own, so that quoting lowers
        a score only as far as the labelled texts show it.
        """
        words, memo = WORD.findall((text or "").lower()), self.memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        for word in set(words):
            if word not in memo:
                memo[word] = self.match(word)
        hits = [(at, memo[word]) for at, word in enumerate(words) if memo[word]]
        if not hits:
            return [0.0] * FEATURES
        lower = text.lower()
        spans, quotations = list(WORD.finditer(lower)), [m.span() for m in QUOTATION.finditer(lower)]
        total = quoted = addressed = count = 0.0
        for at, (edits, term) in hits:
            start = spans[at].start()
            before = bisect_right(quotations, (start, len(lower))) - 1
            window = words[max(0, at - CONTEXT_WORDS):at + CONTEXT_WORDS + 1]
            weight = self.weight(words[at], edits, term)
            count += min(1.0, weight / self.terms[term][2])
            total += weight
            if before >= 0 and start < quotations[before][1] or not REPORTING.isdisjoint(window):
                quoted += weight
            addressed += not ADDRESS.isdisjoint(window)
        return [math.log1p(total), math.log1p(quoted), math.log1p(addressed), math.log1p(100.0 * count / len(words)),
                math.log1p(count), float(len({term for _, (_, term) in hits}) > 1)]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with the weights of misspellings, and the weights of its features; the last one is the intercept."""

    terms: tuple[tuple[str, bool, float], ...]
    weights: tuple[float, ...]
    misspelt: tuple[float, ...] = ()
    spellings: tuple[tuple[str, float], ...] = ()

    def score(self, text: str | Column) -> Column:
        """0 to 1, higher for abuse. Null, empty and wordless texts get the score of a text without hits."""
        python_ready()
        terms, weights, misspelt, spellings = list(self.terms), np.array(self.weights), self.misspelt, dict(self.spellings)
        held: list[Lexicon] = []  # filled once in each task

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            if not held:
                held.append(Lexicon(terms, misspelt, spellings))
            lexicon = held[0]
            found = [lexicon.features(x.as_py()) for x in texts]
            return pa.array(_probability(np.array(found).reshape(-1, FEATURES), weights))

        return of(text)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def _stems(sample: DataFrame, n_toxic: int, n_clean: int, most: int) -> DataFrame:
    """Words and stems that occur far more in toxic than in clean texts of the sample, the most telling first."""
    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([WORD.findall((x.as_py() or "").lower()) for x in texts], pa.list_(pa.string()))

    # Each document counts a word once, so that one long or repetitive text cannot make a term.
    counts = (sample.select("toxic", F.explode(F.array_distinct(words("text"))).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    prefixes = F.transform(F.sequence(F.lit(4), F.least(F.char_length("word"), F.lit(12))),
                           lambda n: F.struct(F.substring("word", F.lit(1), n).alias("term"), F.lit(True).alias("stem")))
    terms = F.array_append(F.when(F.char_length("word") >= 4, prefixes).otherwise(F.array().cast("array<struct<term:string,stem:boolean>>")),
                           F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")))
    found = (counts.select("t", "c", F.inline(terms)).groupBy("term", "stem")
             .agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    lift = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))
    doubt = 1.64 * F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    # Of forms found in the same texts, the longest one says most exactly what they share.
    return (found.withColumn("lift", lift).filter((F.col("t") >= 5) & (F.col("lift") - doubt > 1.5))
            .orderBy(F.desc(F.col("t") * F.col("lift")), F.desc(F.char_length("term")), "stem", "term").limit(most))


def choose_terms(ranked: list[tuple[str, bool, float]], most: int) -> list[tuple[str, bool, float]]:
    """The best terms without any that another one already covers."""
    chosen: list[tuple[str, bool, float]] = []
    for term, stem, lift in ranked:
        if len(chosen) == most:
            break
        if not any(term.startswith(t) if s else t == term or stem and t.startswith(term) for t, s, _ in chosen):
            if not (stem and any(t.startswith(term) for t, _, _ in chosen)):
                chosen.append((term, stem, lift))
    return chosen


def weigh_misspellings(terms: list[tuple[str, bool, float]], words: list[tuple[str, int, int]], n_toxic: int,
                       n_clean: int) -> tuple[tuple[float, ...], dict[str, float]]:
    """Weights of misspelt matches for each term, and for the words that several texts use.

    ``words`` has the sample's words that are one edit from a term, with the
    toxic and the clean texts that use them. Words of a single text show what
    a spelling not seen before says. A word that clean texts use, such as
    ``idiom`` beside ``idiot``, is a word of its own and gets little weight.
    """
    def lift(t: float, c: float, before: float) -> float:
        odds = math.exp(before) * (n_toxic + 1) / (n_clean + 1)
        toxic = PRIOR_TEXTS * odds / (1 + odds)
        return max(0.0, math.log((t + toxic) / (n_toxic + 1)) - math.log((c + PRIOR_TEXTS - toxic) / (n_clean + 1)))

    lexicon = Lexicon(terms)
    term_of = {word: lexicon.match(word)[1] for word, _, _ in words}
    single = np.zeros((len(terms), 2))
    for word, t, c in words:
        if t + c == 1:
            single[term_of[word]] += t, c
    misspelt = tuple(lift(t, c, term[2]) for (t, c), term in zip(single.tolist(), terms))
    return misspelt, {word: lift(t, c, misspelt[term_of[word]]) for word, t, c in words if t + c > 1}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_per_class: int = 4_000, max_terms: int = 200) -> ToxicityModel:
    """Learn lexicon and weights from at most ``max_per_class`` labelled texts of each class.

    The sample is chosen by a hash of the id, so it is the same on every run.
    Rows with a null label, id or text teach nothing; repeated rows teach as
    often as they occur; other columns are ignored. Without texts of both
    classes there is nothing to learn, and every score is the same.
    """
    python_ready()
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter("id is not null and toxic in (0, 1)")
    per_class = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    picked = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(max_per_class) for kind in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    sample = written(texts.join(F.broadcast(picked[0].union(picked[1])), "id").select("text", "toxic"), "toxicity-sample")
    seen = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(seen) < 2:
        return ToxicityModel((), (0.0,) * FEATURES + (20.0 if seen.get(1) else -20.0,))
    ranked = [(r["term"], r["stem"], r["lift"]) for r in _stems(sample, seen[1], seen[0], 20 * max_terms).collect()]
    terms = choose_terms(ranked, max_terms)

    @F.arrow_udf("array<string>")
    def near_terms(texts: pa.Array) -> pa.Array:
        lexicon = Lexicon(terms)
        found = ({w for w in set(WORD.findall(x.as_py().lower())) if (lexicon.match(w) or (0,))[0]} for x in texts)
        return pa.array([sorted(words) for words in found], pa.list_(pa.string()))

    near = (sample.select("toxic", F.explode(near_terms("text")).alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).collect())
    misspelt, spellings = weigh_misspellings(terms, [tuple(r) for r in near], seen[1], seen[0])

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        lexicon = Lexicon(terms, misspelt, spellings)
        return pa.array([lexicon.features(x.as_py()) for x in texts], pa.list_(pa.float64()))

    rows = sample.select("toxic", features("text").alias("x")).collect()
    x, y = np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], float)
    # The sample may hold more of one class than the labels do; these weights restore the balance.
    share = {kind: per_class[kind] / seen[kind] for kind in (0, 1)}
    weights = fit_logistic(x, y, np.where(y == 1, share[1], share[0]))
    return ToxicityModel(tuple(terms), tuple(weights.tolist()), misspelt, tuple(sorted(spellings.items())))


def fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights and intercept of a ridge-penalised logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    rows = rows / rows.mean()
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (rows * (y - p)) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights
