"""Near-duplicate groups by the Jaccard similarity of shingle sets, with candidates from tensored MinHash tables.

A hash table of the usual kind needs hash functions of its own. Here two
collections of m short keys each (two MinHash values per key) are combined
pair by pair into the keys of m x m tables: 28 MinHash values fill 49 tables
that would otherwise take 196. Two sets meet in some table exactly if they
agree on a key of the first collection and on one of the second; at a
similarity of 0.85 all but one pair in 4,000 do.

Only distinct sets take part. Sets that share a key are never paired with each
other all at once: they are compared with a leader of their key, and where that
leaves several components, with sets that agree on more and more values. Sets of
crowded keys that are still apart then meet wherever they share one of their
rarest shingles, which no two similar sets can avoid. Every comparison ends with
the full shingle sets of both texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from nacelle.llm.components import connected_components
from nacelle.llm.work import joins_by_shuffle, leaves_only_its_result, python_ready, written

SHORT_KEYS = 7      # per collection
VALUES_PER_KEY = 2
# Odd multipliers, one for each MinHash function.
FACTORS = np.random.default_rng(13).integers(0, 1 << 63, 2 * SHORT_KEYS * VALUES_PER_KEY).astype(np.uint64) * np.uint64(2) + np.uint64(1)
# Sketches hold two bits of each MinHash value. Sets with a similarity of 0.8 differ in more than this many about once in 30,000 times, at 0.85 once in 300,000.
SKETCH_DIFFERENCES = 12
# Groups up to this size are compared in full.
CROWDED = 16
LEADER_PARTS = 256
PART_HOLDERS = 1000
# Taken off a quotient before it is rounded up, so that a whole number stays itself.
ROUNDING = 1e-6


def shingle_set(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words, A-Z in lower case.

    A shorter text is one run; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    joined, hash_of = b" ".join(found), xxhash.xxh64_intdigest
    if len(found) <= words:
        return np.array([hash_of(joined, 42)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = [0, *ends[:-words].tolist()]
    return np.unique(np.array([hash_of(joined[a:b], 42) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())], np.uint64))


def minhashes(hashes: np.ndarray) -> np.ndarray:
    """The least product of the set's hashes with each factor, modulo 2^64."""
    return np.array([(hashes * factor).min() for factor in FACTORS], np.uint64)


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether the sets' common part is at least ``percent`` of their union, in whole numbers."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(left) + len(right) - common)


PROFILE = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("first", pa.list_(pa.int64())), ("second", pa.list_(pa.int64())), ("sketch", pa.int64())])


def profile(text: Column, words: int) -> Column:
    """Size and digest of a text's shingle set, its short keys of both collections, and its sketch."""
    @F.arrow_udf("struct<n:bigint,digest:binary,first:array<bigint>,second:array<bigint>,sketch:bigint>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            hashes = shingle_set(text.as_py(), words)
            if not len(hashes):
                out.append({"n": 0})
                continue
            values = minhashes(hashes)
            short = [int.from_bytes(xxhash.xxh64_digest(pair.tobytes()), "little", signed=True) for pair in values.reshape(-1, VALUES_PER_KEY)]
            sketch = sum(int(v >> np.uint64(32) & np.uint64(3)) << 2 * k for k, v in enumerate(values))
            out.append({"n": len(hashes), "digest": xxhash.xxh3_128_digest(hashes.tobytes()),
                        "first": short[:SHORT_KEYS], "second": short[SHORT_KEYS:], "sketch": sketch})
        return pa.array(out, PROFILE)

    return of(text)


def table_keys(first: str, second: str) -> Column:
    """One key per table: each short key of one collection combined with each of the other."""
    return F.flatten(F.transform(first, lambda u, i: F.transform(second, lambda v, j: F.xxhash64(i, j, u, v))))


def _deeper_keys(table: Column) -> Column:
    """The key of a table, and that key combined with one, two ... six further short keys of the set."""
    i, j = F.floor(table / SHORT_KEYS).cast("int"), table % SHORT_KEYS
    keys = [F.col("key")]
    for depth in range(1, SHORT_KEYS // 2 + 1):
        keys.append(F.xxhash64(keys[-1], F.get("first", (i + depth) % SHORT_KEYS)))
        keys.append(F.xxhash64(keys[-1], F.get("second", (j + depth) % SHORT_KEYS)))
    return F.array(*keys)


def _could_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of sets ``a`` and ``b`` leave room for the similarity."""
    differing = F.col("a.sketch").bitwiseXOR(F.col("b.sketch"))
    either = differing.bitwiseOR(F.shiftright(differing, 1)).bitwiseAND(F.lit(0x5555555555555555))
    small, large = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    return (small * 100 >= large * percent) & (F.bit_count(either) <= SKETCH_DIFFERENCES)


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def check(leader: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, mine = [], None, None
        for node, a, b in zip(leader.to_pylist(), left, right):
            if node != last:  # rows come sorted by leader
                last, mine = node, shingle_set(a.as_py(), words)
            out.append(similar(mine, shingle_set(b.as_py(), words), percent))
        return pa.array(out, pa.bool_())

    # A leader of many sets gets its text into several parts, so that no task has all its pairs.
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(LEADER_PARTS)))
    leaders = pairs.select("a", "part").distinct().join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(leaders, ["a", "part"])
    return both.filter(check("a", "text_a", "text_b")).select("a", "b")


def _may_start_here(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar if the shingle at hand is the first that they share.

    All before it then differs. Of what follows, the sets differ in at least as many
    shingles as one has more than the other, and as their parities have different bits.
    """
    bits = sum((F.bit_count(F.get("a.parity", F.lit(k)).bitwiseXOR(F.get("b.parity", F.lit(k)))) for k in range(4)), F.lit(0))
    more = F.abs((F.col("a.n") - F.col("a.rank")) - (F.col("b.n") - F.col("b.rank")))
    differing = F.col("a.rank") + F.col("b.rank") - 2 + F.greatest(more, bits)
    return differing * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)


def _ranked(held: DataFrame) -> DataFrame:
    """``held(node, n, shingle, holders)`` with each shingle's ``rank`` in its set, the rarest first, and a ``parity`` of it and all after it.

    Shingles of one set only are left out of ``held``; they come first. The parity's 256 bits
    tell for each of 256 classes whether the number of shingles is odd.
    """
    onwards = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned("shingle", 56).bitwiseAND(63).cast("int"))
    in_class = [F.when(F.shiftrightunsigned("shingle", 62) == k, bit).otherwise(F.lit(0).cast("bigint")) for k in range(4)]
    parity = F.array(*[F.bit_xor(b).over(onwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for b in in_class])
    return held.withColumn("rank", F.col("n") + 1 - F.row_number().over(onwards)).withColumn("parity", parity)


def _sharing_rare_shingles(sets: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs ``a, b`` of ``sets(node, component, n, text)`` from different components that may be similar.

    All sets rank their shingles alike, the rarest first. The first shingle that two
    similar sets share then has a low rank in both: at least ``percent`` of the larger
    set is common to them, and of the smaller one 2 * percent / (100 + percent). So the
    larger set is looked up by few of its shingles, the smaller one by fewer still. Where
    they meet, the two ranks and what follows tell most pairs apart that are not similar.
    """
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    marked = written(sets.select("node", "component", "n", shingles("text").alias("shingles")), "minhash-marks")
    held = marked.select("node", "component", "n", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    # A shingle with many holders is dealt out to several parts, so that no task has all its pairs.
    rare = written(_ranked(held.join(common, "shingle")).filter(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100 - ROUNDING) + 1)
                   .withColumn("parts", F.ceil(F.col("holders") / PART_HOLDERS)), "minhash-rare")
    smaller = (rare.filter(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent) - ROUNDING) + 1)
               .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))))
    larger = rare.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    possible = (F.col("a.n") <= F.col("b.n")) & (F.col("a.n") * 100 >= F.col("b.n") * percent) & _may_start_here(percent)
    together = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.component") != F.col("b.component"))
    return (smaller.alias("a").join(larger.alias("b"), together & possible)
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def similar_sets(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, component)`` of the sets that have a similar one.

    First each set is compared with one leader, which joins most groups of
    near copies. Keys whose sets still belong to different components are then
    told apart by further short keys: similar sets keep agreeing on these,
    others soon don't. Small groups are compared in full at every depth, crowded
    ones with their leader, so comparisons grow with the sets and not with the
    square of a group. What a crowded key still holds apart is compared wherever
    two sets share a rare shingle, so that no similar pair of it is lost.
    """
    keyed = sets.select("node", F.posexplode(table_keys("first", "second")).alias("table", "key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last").select("key", "leader")
    members = written(keyed.join(shared, "key"), "minhash-members")
    about = sets.select("node", "n", "sketch")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = sets.join(nodes, "node", "left_semi").select("node", "least_id", "text_hash")
        same = F.col("id").eqNullSafe(F.col("least_id")) & (F.xxhash64("text") == F.col("text_hash"))
        return docs.join(wanted, same).groupBy("node").agg(F.first("text").alias("text"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "minhash-pairs")
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        return written(_verified(pairs, texts_of(ends), words, percent), "minhash-links")

    def grouped(links: DataFrame) -> DataFrame:
        return written(connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "minhash-groups")

    stars = members.filter("node != leader").select("leader", "node").distinct()
    near = (stars.join(about.alias("a"), F.col("leader") == F.col("a.node")).join(about.alias("b"), stars["node"] == F.col("b.node"))
            .filter(_could_be_similar(percent)).groupBy(F.col("b.node").alias("b")).agg(F.min("leader").alias("a")))
    links = linked(near.select("a", "b"))

    labelled = (members.select("key", "table", "node").join(grouped(links), "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    rows = (labelled.join(split, "key", "left_semi").join(sets.select("node", "n", "sketch", "first", "second"), "node")
            .select("node", "component", "n", "sketch", F.posexplode(_deeper_keys(F.col("table"))).alias("depth", "key")))
    rows = written(rows, "minhash-deeper")
    sizes = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("key", "size", "leader"))
    leaders = rows.join(sizes, "key").filter((F.col("size") <= CROWDED) | (F.col("node") == F.col("leader")))
    differ = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & _could_be_similar(percent)
    met = leaders.alias("a").join(rows.alias("b"), differ).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    links = links.union(linked(met.distinct()))
    groups = grouped(links)

    crowds = (rows.filter("depth = 0").select("key", "node").join(sizes.filter(F.col("size") > CROWDED).select("key"), "key")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    apart = crowds.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    left = written(crowds.join(apart, "key", "left_semi").select("node", "component").distinct(), "minhash-crowds")
    if left.isEmpty():
        return groups
    texts = written(left.join(sets.select("node", "n"), "node").join(texts_of(left), "node"), "minhash-crowd-texts")
    return grouped(links.union(linked(_sharing_rare_shingles(texts, words, percent))))


@joins_by_shuffle
@leaves_only_its_result
def minhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` of every row: near-duplicate groups of texts.

    Two texts are linked if the common part of their sets of ``words``-word
    shingles is at least ``percent`` of the union; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row or rows with
    that id. Texts that are null or without words have no shingles and are
    linked with nothing. Repeated rows stay repeated. A null id takes part,
    but names a group only if the group has no other; an empty table gives an
    empty result. Other columns are not returned.
    """
    python_ready()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = written(docs.select("id", F.xxhash64("text").alias("text_hash"), profile(F.col("text"), words).alias("p"))
                       .select("id", "text_hash", "p.*"), "minhash-profiles")
    first = F.min_by(F.struct("id", "text_hash", "n", "first", "second", "sketch"), F.struct(F.col("id").isNull(), "id", "text_hash"))
    sets = written(profiles.filter("n > 0").groupBy("digest").agg(first.alias("f"))
                   .select("digest", F.monotonically_increasing_id().alias("node"), F.col("f.id").alias("least_id"),
                           "f.text_hash", "f.n", "f.first", "f.second", "f.sketch"), "minhash-sets")
    groups = similar_sets(docs, sets, words, percent)
    named = sets.select("digest", "node", "least_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = named.join(names, "component").select("digest", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (profiles.select("id", "n", "digest").join(labels, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
