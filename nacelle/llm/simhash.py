"""Near-duplicate groups by SimHash, with candidates found through a Golay code.

A 64-bit fingerprint is cut into three segments. When two fingerprints differ
in at most two bits, one segment is equal and the next one (in a fixed circle)
differs in at most one bit, for at least one of the three choices. The equal
segment is used as it is; the other is decoded with the perfect binary Golay
code to the codewords near it, which gives one to six keys. Fingerprints that
share a key are joined and verified bit by bit.

Only distinct fingerprints take part, and none of the joins has an unbounded
group: fingerprints under a crowded key are linked through the points one bit
away from them instead, of which each has at most 65 neighbours.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from nacelle.llm.components import connected_components
from nacelle.llm.work import leaves_only_its_result, python_ready, written

# Generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash: a bit is set if it is set in over half the shingles' hashes.

    Shingles are runs of ``shingle_words`` words of the text with A-Z in lower
    case, repeats included; a shorter text is one shingle, and a text without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, hash_of = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return hash_of(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    hashes = np.array([hash_of(joined[a:b], 42) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text as a long with the same 64 bits."""
    python_ready()

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(x.as_py(), shingle_words) for x in texts], np.uint64).view(np.int64))

    return of(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


def _errors() -> np.ndarray:
    """By syndrome: the bits to flip to reach the nearest codeword and those at distance 4; 0 pads.

    A word at distance 3 from its codeword has five more at distance 4. No
    other word has one there, since two codewords differ in seven bits or more.
    """
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, syndrome in zip(patterns.tolist(), _syndrome(patterns).tolist()):
            found[syndrome].append(pattern)
    return np.array([x + [-1] * (6 - len(x)) for x in found], np.int64)


ERRORS = _errors()


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Six candidate keys for each fingerprint and choice of segments, shape (n, 3, 6); -1 pads.

    The first key is that of the nearest codeword. If two fingerprints differ
    in at most two bits, the first key of one is among the keys of the other.
    """
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = np.full((len(fingerprints), 3, 6), -1, np.int64)
    for k in range(3):
        equal, near = parts[k], parts[(k + 1) % 3]
        flips = ERRORS[_syndrome(near)]
        codeword = (near[:, None] ^ np.maximum(flips, 0)) >> 11
        keys[:, k] = np.where(flips < 0, -1, ((k << 22 | equal)[:, None] << 12) | codeword)
    return keys


def _keyed(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints with their keys; ``nearest`` marks the first key of each choice."""
    python_ready()

    def keys(batches):
        for batch in batches:
            value = batch.column(0).to_numpy()
            found = golay_keys(value.view(np.uint64))
            row, _, rank = np.nonzero(found >= 0)
            yield pa.record_batch([pa.array(found[found >= 0]), pa.array(value[row]), pa.array(rank == 0)],
                                  ["key", "print", "nearest"])

    return prints.select("print").mapInArrow(keys, "key bigint, print bigint, nearest boolean")


def _around(value: Column, max_distance: int) -> Column:
    """Keys shared only by fingerprints within ``max_distance`` (1 or 2) of each other, and by all of those.

    Within two bits lies a common point at most one bit from both; within one
    bit, the fingerprints agree once that bit is masked.
    """
    bits = [F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(64)]
    if max_distance == 2:
        return F.array(F.struct(F.lit(0).alias("bit"), value.alias("point")),
                       *[F.struct(F.lit(0).alias("bit"), value.bitwiseXOR(b).alias("point")) for b in bits])
    return F.array(*[F.struct(F.lit(k + 1).alias("bit"), value.bitwiseAND(F.bitwise_not(b)).alias("point"))
                     for k, b in enumerate(bits)])


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints of column ``print``.

    Each link joins two fingerprints within ``max_distance`` bits of each
    other or of one common point midway; following links reaches exactly the
    fingerprints that steps of ``max_distance`` bits reach.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("the three segments find up to two differing bits")
    if max_distance == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    keyed = written(_keyed(prints), "simhash-keys")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    crowded = sizes.filter(F.col("n") > CROWDED).select("key")
    shared = keyed.join(sizes.filter(F.col("n") <= CROWDED).select("key"), "key", "left_semi")
    pairs = (shared.filter("nearest").select("key", F.col("print").alias("a"))
             .join(shared.select("key", F.col("print").alias("b")), "key")
             .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    points = (keyed.join(crowded, "key", "left_semi").select("print").distinct()
              .select("print", F.inline(_around(F.col("print"), max_distance))))
    least = points.groupBy("bit", "point").agg(F.min("print").alias("a"), F.max("print").alias("last")).filter("a < last")
    stars = points.join(least.drop("last"), ["bit", "point"]).filter("print != a").select("a", F.col("print").alias("b"))
    return pairs.union(stars).distinct()


@leaves_only_its_result
def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Each document's fingerprint and group: ``id_col, simhash, component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``max_distance`` bits. Null, empty and blank texts have
    fingerprint 0 and are linked like any other; repeated rows stay repeated.
    An empty table gives an empty result. Other columns are not returned.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("print")), "simhash")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    links = fingerprint_links(distinct, max_distance)
    named = (links.join(distinct.select(F.col("print").alias("a"), F.col("first_id").alias("src")), "a")
             .join(distinct.select(F.col("print").alias("b"), F.col("first_id").alias("dst")), "b").select("src", "dst"))
    groups = connected_components(named).withColumnRenamed("node", "first_id")
    labels = distinct.join(groups, "first_id", "left").select("print", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(labels, "print").select(F.col("id").alias(id_col), F.col("print").alias("simhash"), "component_id")
