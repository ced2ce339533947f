"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Each text is judged on its own, in one pass and without a shuffle. Word
positions get a rolling hash per n-gram length; a longer n-gram can only repeat
where the shorter one does, so each length looks at fewer positions than the
one before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from nacelle.llm.work import python_ready


BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
PROFILE = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
           "base_failed:boolean,dup_line_share:double,dup_ngram_shares:array<double>,kept:boolean>")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits on the share of a text's characters that repeat something earlier in it."""

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_dup_line_share: float = 0.30
    # n-gram length -> largest share of characters inside later copies of n-grams that long
    max_dup_ngram_share: tuple[tuple[int, float], ...] = ((5, 0.15), (6, 0.14), (7, 0.13), (8, 0.12), (9, 0.11), (10, 0.10))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags: keys that occur twice or more, and those of them that are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    any_copy, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_copy[order[1:][same]] = any_copy[order[:-1][same]] = later[order[1:][same]] = True
    return any_copy, later


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Positions inside any window of ``width`` that begins at ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return np.cumsum(edge[:-1]) > 0


def _triples(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """One exact integer for each window of three words."""
    pairs = ids[:-1] * vocabulary + ids[1:]
    if vocabulary >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs[:-1] * vocabulary + ids[2:]


def profile(text: str | None, rules: RepetitionRules = RepetitionRules()) -> dict:
    """Counts, repetition shares and verdict of one text; a null text has no words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    seen_lines: set[bytes] = set()
    dup_lines = dup_line_bytes = 0
    for line in raw.split(b"\n"):
        if not line or line.isspace():
            continue
        if line in seen_lines:
            dup_lines += 1
            dup_line_bytes += len(line)
        seen_lines.add(line)
    shares = [0.0] * len(rules.max_dup_ngram_share)
    repeat_words = 0
    if n >= 3:
        known: dict[bytes, int] = {}
        ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
        size = np.fromiter(map(len, words), np.int64, n)
        copies, _ = _repeated(_triples(ids, len(known)))
        at = np.flatnonzero(copies)
        repeat_words = int(_covered(at, 3, n).sum()) if len(at) else 0
        if len(at):
            # Odd multipliers spread the word numbers over 64 bits; the hash rolls on by one word a step.
            mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            key, length, total = np.zeros(len(at), np.uint64), 0, float(size.sum())
            for k, (width, _) in enumerate(rules.max_dup_ngram_share):
                fits = at + width <= n
                at, key = at[fits], key[fits]
                while length < width:
                    key = key * np.uint64(0xD6E8FEB86659FD93) + mixed[at + length]
                    length += 1
                if not len(at):
                    break
                copies, later = _repeated(key)
                if later.any():
                    shares[k] = float(size[_covered(at[later], width, n)].sum()) / total
                at, key = at[copies], key[copies]
    base_failed = n < rules.min_words or 100 * repeat_words > rules.max_repeat_words_percent * n
    line_share = dup_line_bytes / max(1, len(raw))
    repetitive = line_share > rules.max_dup_line_share or any(
        share > most for share, (_, most) in zip(shares, rules.max_dup_ngram_share))
    return {"n_words": n, "word_chars": len(text) - sum(map(text.count, BLANKS)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": dup_lines, "n_repeat_words": repeat_words,
            "base_failed": base_failed, "dup_line_share": line_share, "dup_ngram_shares": shares,
            "kept": not (base_failed or repetitive)}


def repetition_profile(text: str | Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """Struct of a text's counts, repetition shares and verdict ``kept``.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words inside three-word windows that occur twice or more, the first
    occurrence included; the shares count characters in later copies only.
    Null and empty texts have zero counts and fail the base rules.
    """
    python_ready()

    @F.arrow_udf(PROFILE)
    def of(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                          ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                          ("dup_line_share", pa.float64()), ("dup_ngram_shares", pa.list_(pa.float64())),
                          ("kept", pa.bool_())])
        return pa.array([profile(x.as_py(), rules) for x in texts], kind)

    return of(text)
