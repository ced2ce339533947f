"""Alignment of two tokenizers' tokens over the same texts.

Each text is encoded with a byte-level BPE (A) and a sentence-piece model (B).
Byte offsets where tokens of both end cut the tokens into groups; the last A
and the last B token of a group are linked.

Short texts are aligned in one go. Long ones are cut into byte ranges that are
encoded in parallel. A range yields a fragment: tokens up to its first common
end (open in front, since their group may begin in an earlier range), closed
groups, and tokens after its last common end (open behind). Fragments compose
associatively, so Spark composes neighbours in a tree of bounded fan-in.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F

from nacelle.llm.bpe import SPLIT_PATTERN
from nacelle.llm.work import python_ready, written

# A space after another sign: tokens of neither kind reach across it.
SAFE_CUT = re.compile(r"(?<=\S) ")
SPACE = "▁"
FAN_IN = 16


def byte_of_sign() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """The two vocabularies, read on the driver and rebuilt once in each task that uses them."""

    def __init__(self, byte_bpe_json: str, piece_model: str):
        with open(byte_bpe_json, encoding="utf-8") as file:
            self.spec = file.read()
        with open(piece_model, "rb") as file:
            self.model = file.read()
        if any(SPACE in piece.lstrip(SPACE) for piece in map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))):
            raise ValueError("long texts can't be cut at spaces: some pieces hold one after another sign")

    def __getstate__(self) -> dict:
        return {"spec": self.spec, "model": self.model}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        spec = json.loads(self.spec)
        special = {token["id"] for token in spec["added_tokens"]}
        byte_of = byte_of_sign()
        return {bytes(map(byte_of.get, token)): rank for token, rank in spec["model"]["vocab"].items() if rank not in special}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """Bytes of every token of A and of B, by id."""
        a = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            a[rank] = token
        b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace(SPACE, " ").encode()
             for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        return a, b

    @cached_property
    def token_lengths(self) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.token_bytes
        return np.array([*map(len, a)]), np.array([*map(len, b)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both for a text that starts with a space; None unless both give back its bytes."""
        a, b = self.encoding.encode_ordinary(text), self.pieces.encode(text[1:])
        data = text.encode()
        if self.encoding.decode_bytes(a) != data or b"".join(map(self.token_bytes[1].__getitem__, b)) != data:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


class Fragment(NamedTuple):
    """Aligned tokens of a byte range; ids are written in decimal, separated by commas.

    ``front`` holds the A and B tokens up to the first common end, ``groups``
    the closed groups after it, ``back`` the tokens after the last common end.
    Without a common end all tokens are in ``front``.
    """
    closed: bool
    front_a: str
    front_b: str
    groups: str
    back_a: str
    back_b: str


EMPTY = Fragment(False, "", "", "", "", "")


def _joined(mark: str, *parts: str) -> str:
    return mark.join(filter(None, parts))


def compose(parts: list[Fragment]) -> Fragment:
    """Neighbouring fragments as one. Associative; ``EMPTY`` changes nothing."""
    closed, front_a, front_b, groups, back_a, back_b = False, [], [], [], [], []
    for part in parts:
        open_a, open_b = (back_a, back_b) if closed else (front_a, front_b)
        open_a.append(part.front_a)
        open_b.append(part.front_b)
        if part.closed:
            if closed:
                groups.append(_joined(",", *back_a) + "|" + _joined(",", *back_b))
            groups.append(part.groups)
            closed, back_a, back_b = True, [part.back_a], [part.back_b]
    return Fragment(closed, _joined(",", *front_a), _joined(",", *front_b), _joined(";", *groups),
                    _joined(",", *back_a), _joined(",", *back_b))


def whole_text(fragment: Fragment) -> str:
    """All groups of a composed text: nothing lies before its first group, and its end is a common end."""
    return _joined(";", f"{fragment.front_a}|{fragment.front_b}" if fragment.closed else "", fragment.groups)


def align(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[Fragment, np.ndarray, np.ndarray]:
    """The fragment of a range's tokens, and the ids of its linked A and B tokens."""
    common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    text_a, text_b = [*map(str, a.tolist())], [*map(str, b.tolist())]
    if not len(common):
        return Fragment(False, ",".join(text_a), ",".join(text_b), "", "", ""), a[:0], b[:0]
    cut_a, cut_b = (last_a + 1).tolist(), (last_b + 1).tolist()
    groups = ";".join([",".join(text_a[i:j]) + "|" + ",".join(text_b[k:m])
                       for i, j, k, m in zip(cut_a, cut_a[1:], cut_b, cut_b[1:])])
    return (Fragment(True, ",".join(text_a[:cut_a[0]]), ",".join(text_b[:cut_b[0]]), groups,
                     ",".join(text_a[cut_a[-1]:]), ",".join(text_b[cut_b[-1]:])), a[last_a], b[last_b])


def ranges(text: str, chunk_chars: int, reach: int) -> list[tuple[str, int, int]]:
    """``(piece, skip, take)`` of consecutive byte ranges of a text.

    A range is the ``take`` bytes after the first ``skip`` of its piece. The
    piece extends to the next safe cuts, so its tokens are those of the whole
    text. A border without a safe cut within ``reach`` on both sides is left
    out: very long runs without spaces stay in one range.
    """
    borders = [(0, 0, 0)]
    for at in range(chunk_chars, len(text), chunk_chars):
        before = [m.start() for m in SAFE_CUT.finditer(text, at - reach, at + 1)]
        after = SAFE_CUT.search(text, at, at + reach)
        if before and after:
            borders.append((before[-1], at, after.start()))
    borders.append((len(text),) * 3)
    return [(text[start:stop], len(text[start:low].encode()), len(text[low:high].encode()))
            for (start, low, _), (_, high, stop) in zip(borders, borders[1:])]


ALIGNED = pa.struct([("whole", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("fragment", pa.struct([(name, pa.bool_() if name == "closed" else pa.string()) for name in Fragment._fields])),
                     ("digest", pa.string()), ("links", pa.binary()), ("times", pa.binary())])
ALIGNED_DDL = ("struct<whole:boolean,n_a:bigint,n_b:bigint,n_groups:bigint,fragment:struct<closed:boolean,front_a:string,front_b:string,"
               "groups:string,back_a:string,back_b:string>,digest:string,links:binary,times:binary>")


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def _aligned(pair: TokenizerPair, keep_fragment: bool) -> Callable[..., Column]:
    """Function of columns piece, skip and take: counts, the fragment or its digest, and distinct links with their counts."""
    @F.arrow_udf(ALIGNED_DDL)
    def of(piece: pa.Array, skip: pa.Array, take: pa.Array) -> pa.Array:
        out = []
        width = len(pair.token_bytes[1])
        for text, low, size in zip(piece, skip.to_pylist(), take.to_pylist()):
            ids = pair.encode(text.as_py())
            if ids is None:
                out.append({"whole": False, "n_a": 0, "n_b": 0, "n_groups": 0, "digest": ""})
                continue
            kept = []
            for tokens, lengths in zip(ids, pair.token_lengths):
                ends = np.cumsum(lengths[tokens])
                inside = slice(*np.searchsorted(ends, [low, low + size], side="right").tolist())
                kept.append((tokens[inside], ends[inside]))
            (a, ends_a), (b, ends_b) = kept
            fragment, link_a, link_b = align(a, b, ends_a, ends_b)
            links, times = np.unique(link_a * width + link_b, return_counts=True)
            out.append({"whole": True, "n_a": len(a), "n_b": len(b), "n_groups": len(link_a),
                        "fragment": fragment._asdict() if keep_fragment else None,
                        "digest": None if keep_fragment else _digest(whole_text(fragment)),
                        "links": links.astype("<u4").tobytes(), "times": times.astype("<u4").tobytes()})
        return pa.array(out, ALIGNED)

    return of


def _composed(parts: DataFrame) -> DataFrame:
    """``row, digest`` from fragments ``row, part, fragment``, composed in a tree over Spark tasks."""
    fragment_type = parts.schema["fragment"].dataType.simpleString()

    @F.arrow_udf(fragment_type)
    def joined(lists: pa.Array) -> pa.Array:
        found = [compose([Fragment(**x["fragment"]) for x in sorted(parts.as_py(), key=lambda x: x["part"])]) for parts in lists]
        return pa.array([f._asdict() for f in found], ALIGNED.field("fragment").type)

    @F.arrow_udf("string")
    def digest(fragments: pa.Array) -> pa.Array:
        return pa.array([_digest(whole_text(Fragment(**f.as_py()))) for f in fragments], pa.string())

    left = parts.agg(F.max("part")).first()[0] or 0
    while left > 0:
        left //= FAN_IN
        parts = (parts.groupBy("row", F.floor(F.col("part") / FAN_IN).cast("int").alias("part"))
                 .agg(F.collect_list(F.struct("part", "fragment")).alias("parts"))
                 .select("row", "part", joined("parts").alias("fragment")))
    return parts.select("row", digest("fragment").alias("digest"))


def link_counts(links: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs in order, how often each is linked, and the highest count of each pair's B id.

    The tokens of a pair end together, so one's bytes end with the other's.
    Each token has at most as many such partners as it has bytes; this bounds
    the pairs by the vocabularies, whatever the corpus.
    """
    def add(batches):
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = [np.frombuffer(b"".join(filter(None, batch.column(name).to_pylist())), "<u4").astype(np.int64) for name in ("links", "times")]
            keys, at = np.unique(np.concatenate([pairs, new[0]]), return_inverse=True)
            pairs, counts = keys, np.bincount(at, np.concatenate([counts, new[1]]), len(keys)).astype(np.int64)
        yield pa.record_batch([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    table = (links.select("links", "times").mapInArrow(add, "pair bigint, n bigint")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair"))
    pairs, counts = table["pair"].to_numpy(), table["n"].to_numpy()
    best = np.zeros(width, np.int64)
    np.maximum.at(best, pairs % width, counts)
    return pairs, counts, best[pairs % width]


def _scored(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Callable[..., Column]:
    """Function of columns links and times: how many links have their B id's highest count, and the sum of counts."""
    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def of(links: pa.Array, times: pa.Array) -> pa.Array:
        n_best, count_sum = [], []
        for link, n in zip(links.to_pylist(), times.to_pylist()):
            at, n = np.searchsorted(pairs, np.frombuffer(link or b"", "<u4")), np.frombuffer(n or b"", "<u4").astype(np.int64)
            n_best.append(int(n[counts[at] == best[at]].sum()))
            count_sum.append(int((n * counts[at]).sum()))
        return pa.StructArray.from_arrays([pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], ["n_best", "count_sum"])

    return of


def align_tokens(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 32_768, reach: int = 1_024) -> DataFrame:
    """How the two tokenizers' tokens of each text fit together.

    Returns ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``: tokens of both, groups, links, links whose id pair is the
    most frequent of its B id in the corpus, the sum of the links' pair
    counts, and the digest of all groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one of the tokenizers does not give
    back byte for byte, have no tokens: zeros and an empty digest. Every row
    gives one row, repeated rows included. Other columns are not returned. An
    empty table gives an empty result.
    """
    python_ready()
    if max(pair.ranks.values()) * pair.pieces.get_piece_size() >= 1 << 32:
        raise ValueError("the vocabularies have too many id pairs for 32 bits")
    texts = docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), F.coalesce(text_col, F.lit(""))).alias("text"))
    long = F.char_length("text") > chunk_chars
    short = written(
        texts.filter(~long).select("id", _aligned(pair, False)(F.when(F.col("text") != " ", F.col("text")).otherwise(""), F.lit(0), F.octet_length("text")).alias("x"))
        .select("id", "x.*").drop("fragment"), "aligned")
    rows = written(texts.filter(long).withColumn("row", F.monotonically_increasing_id()), "aligned-long")

    def cut(batches):
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                pieces, skips, takes = zip(*ranges(text.as_py(), chunk_chars, reach))
                yield pa.record_batch([pa.array([row] * len(pieces)), pa.array(range(len(pieces)), pa.int32()), pa.array(pieces),
                                       pa.array(skips, pa.int64()), pa.array(takes, pa.int64())], ["row", "part", "piece", "skip", "take"])

    parts = rows.select("row", "text").mapInArrow(cut, "row bigint, part int, piece string, skip bigint, take bigint")
    parts = written(parts.repartition("row", "part").select("row", "part", _aligned(pair, True)("piece", "skip", "take").alias("x"))
                    .select("row", "part", "x.*").drop("digest"), "aligned-parts")
    # One range that doesn't come back byte for byte leaves its whole text without tokens, and without links that count.
    sound = parts.join(parts.filter(~F.col("whole")).select("row").distinct(), "row", "left_anti")
    score = _scored(*link_counts(short.select("links", "times").union(sound.select("links", "times")), pair.pieces.get_piece_size()))
    sums = [F.sum(name).alias(name) for name in ("n_a", "n_b", "n_groups")] + [F.sum(f"s.{name}").alias(name) for name in ("n_best", "count_sum")]
    long_rows = (sound.withColumn("s", score("links", "times")).groupBy("row").agg(*sums)
                 .join(_composed(sound.select("row", "part", "fragment")), "row"))
    names = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]
    found = (short.withColumn("s", score("links", "times")).select("id", *names[:3], "s.*", "digest")
             .union(rows.select("row", "id").join(long_rows, "row", "left")
                    .select("id", *[F.coalesce(name, F.lit(0)).alias(name) for name in names], F.coalesce("digest", F.lit("")).alias("digest"))))
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                        F.col("digest").alias("groups_sha256"))
