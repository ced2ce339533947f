"""Benchmark items inside documents: MinHash containment search, verified exactly.

A benchmark item is a small set of word shingles; a document is a large one,
so their resemblance is tiny even when the item lies wholly inside. What tells
is containment: the chance that the item's smallest shingle under a random
order is in the document equals the share of the item that is in it. Items are
partitioned by size, and each partition takes as many of the smallest shingles
as its largest item may miss, plus one. An item that reaches the threshold then
has at least one of them in the document, so none is overlooked.

Documents are read once per block of items and never moved.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from nacelle.llm.work import python_ready


# Scripts that are written without spaces: Thai to Khmer, kana, and Chinese characters. Each of their signs is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
ROLL = np.uint64(0xD6E8FEB86659FD93)


def words_of(text: str | None) -> list[str]:
    """Words in lower case, without punctuation."""
    return WORD.findall((text or "").lower())


def _mix(keys: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random order of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def _windows(ids: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit key for each window of ``width`` word numbers that begins at ``at``."""
    keys = np.zeros(len(at), np.uint64)
    for step in range(width):
        keys = keys * ROLL + ids[at + step].astype(np.uint64)
    return keys


def _shingles(ids: np.ndarray, width: int) -> set[tuple]:
    return {tuple(x) for x in np.lib.stride_tricks.sliding_window_view(ids, width).tolist()}


class ItemIndex:
    """The shingles of one block of items, and the few of each that find it.

    An item with fewer words than a shingle is one shingle of its own width.
    """

    def __init__(self, items: list[tuple], shingle_words: int, threshold: float):
        self.threshold = threshold
        self.vocabulary: dict[str, int] = {}
        self.items, self.ids = [], []
        self.by_key: dict[int, dict[int, list[int]]] = {}  # of each width
        for item, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int64)
            if not len(ids):
                continue
            width = min(shingle_words, len(ids))
            keys = np.unique(_windows(ids, np.arange(len(ids) - width + 1), width))
            largest = 1 << (len(keys) - 1).bit_length()
            needed = int((1 - threshold) * largest + 1e-9) + 1
            found_by = self.by_key.setdefault(width, {})
            for key in keys[np.argsort(_mix(keys), kind="stable")[:needed]].tolist():
                found_by.setdefault(key, []).append(len(self.items))
            self.items.append(item)
            self.ids.append(ids)
        self.filter = np.zeros(1 << 22, bool)
        for found_by in self.by_key.values():
            self.filter[(_mix(np.array(list(found_by), np.uint64)) >> np.uint64(42)).astype(np.int64)] = True

    def matches(self, text: str | None) -> list[tuple]:
        """``(item, containment)`` of every item that the text holds."""
        words = words_of(text) if self.items else []
        known = self.vocabulary.get
        ids = np.array([known(w, 0) for w in words], np.int64)
        gaps = np.concatenate([[0], np.cumsum(ids == 0)])
        found = []
        for width, found_by in self.by_key.items():
            if width > len(ids):
                continue
            # Only windows of words that occur in items can be one of their shingles.
            at = np.flatnonzero(gaps[width:] == gaps[:-width])
            keys = _windows(ids, at, width)
            hits = keys[self.filter[(_mix(keys) >> np.uint64(42)).astype(np.int64)]]
            candidates = {n for key in set(hits.tolist()) for n in found_by.get(key, ())}
            if not candidates:
                continue
            windows = {tuple(ids[p:p + width].tolist()) for p in at.tolist()}
            for n in sorted(candidates):
                shingles = _shingles(self.ids[n], width)
                share = len(shingles & windows) / len(shingles)
                if share >= self.threshold:
                    found.append((self.items[n], share))
        return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int):
    """The items, in blocks whose texts together stay near ``block_bytes``."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // block_bytes + 1
    for block in range(n):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).collect()]


def contained_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                    threshold: float = 0.8, block_bytes: int = 16_000_000) -> DataFrame:
    """``id_col, item_col, containment`` for each document and each item it holds.

    An item is held if at least ``threshold`` of its distinct shingles are in
    the document, wherever they stand. Letter case and punctuation do not
    count. An item with fewer words than a shingle is held if its words stand in
    the document in a row. In scripts without spaces each sign is a word. Texts
    without words, null ones included, match nothing; empty tables give an empty result; repeated rows repeat theirs.
    The benchmark is the query set: it is sent to the tasks in blocks of
    ``block_bytes``, each of which scans the documents.
    """
    python_ready()
    item_type, id_type = benchmark.schema[item_col].dataType, docs.schema[id_col].dataType
    kind = to_arrow_type(item_type)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = None
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        def search(batches, block=block):
            index = ItemIndex(block, shingle_words, threshold)
            for batch in batches:
                ids, texts_ = batch.column(0), batch.column(1)
                found = [(row, item, share) for row, text in enumerate(texts_) for item, share in index.matches(text.as_py())]
                rows, items, shares = zip(*found) if found else ((), (), ())
                yield pa.record_batch([ids.take(pa.array(rows, pa.int64())), pa.array(items, kind), pa.array(shares, pa.float64())],
                                      ["id", "item", "containment"])

        part = texts.mapInArrow(search, f"id {id_type.simpleString()}, item {item_type.simpleString()}, containment double")
        result = part if result is None else result.union(part)
    return result.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment")
