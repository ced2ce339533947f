"""Stupid-backoff language-model scores, computed where the documents' n-grams meet their counts.

Documents are gathered into blocks of bounded size, written once. Each block
sends its distinct n-grams, as hashes with local counts, to buckets that split
the hash range evenly; a bucket adds up the counts and returns every block the
totals of what it sent. The block then scores its documents. A very common
n-gram costs one entry per block, however often it occurs, and no table is
broadcast or held by the driver. Hashes are as long as the corpus needs, and
the blocks are stored in buckets, so that only hashes and totals are shuffled.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from nacelle.llm.work import leaves_only_its_result, python_ready, written_in_buckets

ROLL = np.uint64(0xD6E8FEB86659FD93)
# Bits of a hash beyond those that number the corpus's words: one n-gram in a million or fewer shares another's hash.
SPARE_BITS = 20
MAX_TABLE_BUCKETS = 10_000
REQUEST = pa.schema([("block", pa.int64()), ("n", pa.int32()), ("bucket", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second bytes, and so on, as far as any number needs them."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    used = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([used]) + planes[:used].tobytes()


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(memoryview(data)[0], -1)
    values = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    for place, plane in enumerate(planes):
        values[:, place] = plane
    return values.reshape(-1).view(kind)


def _spread(keys: np.ndarray) -> np.ndarray:
    """Keys spread evenly over all 64-bit numbers, in place."""
    keys ^= keys >> np.uint64(31)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    return keys


def pack_block(lengths: array, known: dict[bytes, int], words: array) -> dict:
    """A block's columns: document lengths, the words' hashes by falling use, and each word's place among them."""
    places = np.frombuffer(words, np.uint32) if words else np.zeros(0, np.uint32)
    by_use = np.argsort(-np.bincount(places, minlength=len(known)), kind="stable").astype(np.uint32)
    rank = np.empty(len(known), np.uint32)
    rank[by_use] = np.arange(len(known), dtype=np.uint32)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    return {"lengths": np.frombuffer(lengths, np.uint32).tobytes(), "n_words": len(words), "hashes": hashes[by_use].tobytes(),
            "words": _planes(rank[places])}


def _blocks(texts: DataFrame, block_words: int) -> DataFrame:
    """The texts as rows of about ``block_words`` words, numbered and written once."""
    id_type = texts.schema["id"].dataType
    kind = to_arrow_type(id_type)

    def batch_of(ids, *packed):
        block = pack_block(*packed)
        return pa.record_batch([pa.array([ids], pa.list_(kind)), *(pa.array([x]) for x in block.values())], ["ids", *block])

    def gather(batches):
        ids, lengths, known, words = [], array("I"), {}, array("I")
        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = len(words)
                words.extend(known.setdefault(w, len(known)) for w in (text.as_py() or "").lower().encode().split())
                ids.append(owner)
                lengths.append(len(words) - before)
                if len(words) + 100 * len(ids) >= block_words:
                    yield batch_of(ids, lengths, known, words)
                    ids, lengths, known, words = [], array("I"), {}, array("I")
        if ids:
            yield batch_of(ids, lengths, known, words)

    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Words take about six bytes, so this is two buckets for a block; the blocks of one bucket are scored one after the other.
    buckets = min(MAX_TABLE_BUCKETS, 1 + text_bytes // (3 * block_words))
    rows = texts.mapInArrow(gather, f"ids array<{id_type.simpleString()}>, lengths binary, n_words bigint, hashes binary, words binary")
    return written_in_buckets(rows.withColumn("block", F.monotonically_increasing_id()), "lm-blocks", "block", buckets)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' hashes, each word's place among them and in its document, and the documents' lengths."""
    lengths, words = np.frombuffer(row["lengths"], np.uint32), _unplaned(row["words"], np.uint32)
    offsets = np.arange(len(words), dtype=np.uint32)
    offsets -= np.repeat(np.cumsum(lengths, dtype=np.uint32) - lengths, lengths)
    return np.frombuffer(row["hashes"], np.uint64), words, offsets, lengths


def ngram_keys(hashes: np.ndarray, words: np.ndarray, ends: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Keys of ``bits`` bits of the n-grams that end at the marked positions."""
    keys = np.full(max(0, len(words) - n + 1), n, np.uint64)
    for first in range(n):
        keys *= ROLL
        for at in range(0, len(keys), 1 << 18):
            part = keys[at:at + (1 << 18)]
            part += hashes[words[first + at:first + at + len(part)]]
    keys = _spread(keys[ends[n - 1:]])
    keys >>= np.uint64(64 - bits)
    return keys


def ranks(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the sorted distinct keys, with less scratch space than ``np.unique`` takes."""
    order = np.argsort(keys)
    steps = np.zeros(len(keys), bool)
    ascending = keys[order]
    del keys
    steps[1:] = ascending[1:] != ascending[:-1]
    del ascending
    place = np.empty(len(order), np.uint32)
    place[order] = np.cumsum(steps, dtype=np.uint32)
    return place


def requests(row: dict, order: int, bits: int, edges: np.ndarray) -> Iterator[dict[str, list]]:
    """A block's distinct n-grams with their counts in it: a table for each length, with a row for each bucket."""
    hashes, words, offsets, _ = _unpacked(row)
    for n in range(1, order + 1):
        out: dict[str, list] = {"block": [], "n": [], "bucket": [], "keys": [], "counts": []}
        keys, counts = np.unique(ngram_keys(hashes, words, offsets >= n - 1, n, bits), return_counts=True)
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                values = (row["block"], n, bucket, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b].astype(np.uint32)))
                for column, value in zip(out.values(), values):
                    column.append(value)
        del keys, counts
        yield out


def add_up(table: pa.Table, min_count: int) -> pa.Table:
    """One bucket's counts over all blocks, returned to each block in the order of its request.

    Counts of longer n-grams below ``min_count`` affect no score and are
    returned as 0, which takes less space.
    """
    keys = [np.cumsum(_unplaned(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
    counts = np.concatenate([_unplaned(x.as_py(), np.uint32) for x in table.column("counts")])
    place = ranks(np.concatenate(keys))
    totals = np.bincount(place, counts).astype(np.uint64)
    if table.column("n")[0].as_py() > 1:
        totals[totals < min_count] = 0
    ends = np.cumsum([0, *map(len, keys)]).tolist()
    answers = [_planes(totals[place[a:b]]) for a, b in zip(ends, ends[1:])]
    return pa.table({"block": table.column("block"), "n": table.column("n"), "bucket": table.column("bucket"),
                     "totals": pa.array(answers, pa.binary())})


def score_block(row: dict, answers: dict[int, list[bytes]], order: int, bits: int, n_corpus: int, min_count: int,
                backoff: float) -> np.ndarray:
    """The summed log score of each document; ``answers`` has the packed totals by n-gram length, in the order of the buckets.

    The buckets split the hash range in order, so their totals in a row are
    those of the block's sorted distinct keys.
    """
    hashes, words, offsets, lengths = _unpacked(row)
    score, shorter = np.zeros(len(words)), np.zeros(0)
    for n in range(1, order + 1):
        ends = offsets >= n - 1
        if not ends.any():
            break
        place = ranks(ngram_keys(hashes, words, ends, n, bits))
        counts = np.zeros(len(words))
        totals, filled = np.empty(int(place.max()) + 1), 0
        for packed in answers.pop(n):
            part = _unplaned(packed, np.uint64)
            totals[filled:filled + len(part)] = part
            filled += len(part)
        counts[ends] = totals[place]
        del place, totals
        if n == 1:
            score = np.log(counts / n_corpus)
        else:
            score[ends] += math.log(backoff)
            known = np.flatnonzero(ends & (counts >= min_count))
            score[known] = np.log(counts[known] / shorter[known - 1])
        shorter = counts
    del words, offsets
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), score, minlength=len(lengths))


@leaves_only_its_result
def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3, min_count: int = 2,
                backoff: float = 0.4, block_words: int = 4_000_000, bucket_ngrams: int = 2_000_000) -> DataFrame:
    """``id_col, n_words, log_score, mean_log_score`` of each text under the n-gram counts of all texts.

    A word's score is the share of its context's occurrences that it follows,
    for the longest context of up to ``order - 1`` words with which it occurs
    at least ``min_count`` times; each shortening multiplies by ``backoff``,
    and without context the score is the word's share of the corpus. Words are
    runs without white space, in lower case. Texts without words, null ones
    included, have a sum of 0 and a null mean; repeated rows stay repeated and
    count as often as they occur.
    """
    python_ready()
    blocks = _blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), block_words)
    n_corpus = blocks.agg(F.sum("n_words")).first()[0] or 1
    n_buckets = max(1, -(-n_corpus // bucket_ngrams))
    bits = min(64, n_corpus.bit_length() + SPARE_BITS)
    edges = np.array([-(-(k << bits) // n_buckets) for k in range(1, n_buckets)], np.uint64)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for part in requests(row, order, bits, edges):
                    yield pa.RecordBatch.from_pydict(part, schema=REQUEST)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0].as_buffer() for name in ("lengths", "hashes", "words")}
        answers: dict[int, list] = {}
        for n, _, totals in sorted(zip(found.column("n").to_pylist(), found.column("bucket").to_pylist(), found.column("totals")), key=lambda x: x[:2]):
            answers.setdefault(n, []).append(totals.as_buffer())
        sums = score_block(row, answers, order, bits, n_corpus, min_count, backoff)
        return pa.table({"id": block.column("ids").combine_chunks().flatten(), "n_words": pa.array(np.frombuffer(row["lengths"], np.uint32), pa.int64()),
                         "log_score": pa.array(sums, pa.float64())})

    asked = blocks.select("block", "lengths", "hashes", "words").mapInArrow(ask, "block bigint, n int, bucket bigint, keys binary, counts binary")
    answers = asked.groupBy("n", "bucket").applyInArrow(lambda bucket: add_up(bucket, min_count), "block bigint, n int, bucket bigint, totals binary")
    scored = (blocks.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(score, f"id {docs.schema[id_col].dataType.simpleString()}, n_words bigint, log_score double"))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
