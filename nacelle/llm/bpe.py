"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

Texts up to a chunk's length are encoded where they lie. Longer ones are cut
into overlapping chunks that are pre-tokenised in parallel. Two scans that
start at different places soon agree on a boundary inside the overlap; from
there on they are the same scan, so the text is cut at that boundary and the
pieces are encoded independently. Token ids travel as packed little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from array import array
from functools import cached_property

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window, functions as F

from nacelle.llm.work import python_ready, written

# How byte-level vocabularies split a text before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A contraction can still change the boundaries this close to the end of a chunk.
UNSETTLED = 4


class ByteBpe:
    """A rank file's vocabulary, read on the driver and sent to the tasks that use it."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            self.ranks = lines.read()
        self.pattern = pattern

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """Built once in each task that encodes or decodes."""
        pairs = (line.split() for line in self.ranks.splitlines() if line)
        return tiktoken.Encoding("ranks", pat_str=self.pattern, special_tokens={},
                                 mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str | None) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(text or ""))
        return ids.tobytes()

    def decode(self, ids: bytes | None) -> bytes:
        return self.encoding.decode_bytes(array("I", ids or b"").tolist())


def _encoded(text: Column, bpe: ByteBpe) -> Column:
    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([bpe.encode(x.as_py()) for x in texts], pa.binary())

    return of(text)


def decoded(ids: str | Column, bpe: ByteBpe) -> Column:
    """The bytes that packed token ids stand for; null gives no bytes."""
    python_ready()

    @F.arrow_udf("binary")
    def of(packed: pa.Array) -> pa.Array:
        return pa.array([bpe.decode(x.as_py()) for x in packed], pa.binary())

    return of(ids)


def boundaries(text: str, first: int, last: int, pattern: str = SPLIT_PATTERN) -> list[int]:
    """Starts of pre-tokens in ``[first, last)`` that follow a sign other than white space.

    Only there do both sides split as they do in the whole text: white space
    at the end of a piece would be grouped differently.
    """
    found = []
    for match in regex.finditer(pattern, text):
        at = match.start()
        if at >= last:
            break
        if at >= first and at and not text[at - 1].isspace():
            found.append(at)
    return found


def _chunks(long_texts: DataFrame, chunk_chars: int, overlap: int, pattern: str) -> DataFrame:
    """Rows ``row, part, last, text, head, tail``: overlapping chunks with the boundaries in both overlaps.

    Positions count from the start of the chunk whose head the overlap is.
    """
    def cut(batches):
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                starts = range(0, len(text), chunk_chars)
                yield pa.record_batch([pa.array([row] * len(starts)), pa.array(range(len(starts)), pa.int32()),
                                       pa.array([at + chunk_chars >= len(text) for at in starts]),
                                       pa.array([text[at:at + chunk_chars + overlap] for at in starts])],
                                      ["row", "part", "last", "text"])

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py()
            found = boundaries(text, 0, len(text) - UNSETTLED + 1, pattern)
            out.append({"head": [at for at in found if at < overlap],
                        "tail": [at - chunk_chars for at in found if at >= chunk_chars]})
        return pa.array(out, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    chunks = long_texts.mapInArrow(cut, "row bigint, part int, last boolean, text string")
    return written(chunks.repartition("row", "part").withColumn("at", scan("text")), "bpe-chunks")


def _encode_long(texts: DataFrame, bpe: ByteBpe, chunk_chars: int, overlap: int) -> DataFrame:
    """``id, ids`` of texts longer than a chunk."""
    rows = written(texts.withColumn("row", F.monotonically_increasing_id()), "bpe-long")
    chunks = _chunks(rows.select("row", "text"), chunk_chars, overlap, bpe.pattern)
    by_row = Window.partitionBy("row").orderBy("part")
    meet = F.array_min(F.array_intersect(F.lag("at.tail").over(by_row), "at.head"))
    cuts = (chunks.select("row", "part", "last", meet.alias("start"))
            .withColumn("stop", F.lead("start").over(by_row) + chunk_chars))
    # A run without any boundary in an overlap (one very long word) leaves its text whole.
    whole = cuts.groupBy("row").agg(F.bool_or((F.col("part") > 0) & F.col("start").isNull()).alias("whole"))
    pieces = (chunks.select("row", "part", "text").join(cuts, ["row", "part"])
              .join(whole.filter(~F.col("whole")), "row", "left_semi")
              .withColumn("start", F.coalesce("start", F.lit(0)))
              .withColumn("piece", F.when(F.col("last"), F.expr("substring(text, start + 1)"))
                          .otherwise(F.expr("substring(text, start + 1, stop - start)"))))

    @F.arrow_udf("binary")
    def joined(parts: pa.Array) -> pa.Array:
        return pa.array([b"".join(p["ids"] for p in sorted(x.as_py(), key=lambda p: p["part"])) for x in parts], pa.binary())

    stitched = (pieces.select("row", "part", _encoded(F.col("piece"), bpe).alias("ids"))
                .groupBy("row").agg(F.collect_list(F.struct("part", "ids")).alias("parts"))
                .select("row", joined("parts").alias("ids")))
    unsplit = (rows.join(whole.filter("whole"), "row", "left_semi")
               .select("row", _encoded(F.col("text"), bpe).alias("ids")))
    return rows.select("row", "id").join(stitched.union(unsplit), "row").select("id", "ids")


def encode_texts(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """``id_col, n_tokens, ids`` with the packed token ids of each whole text.

    The ids are those of encoding every match of the split pattern on its own,
    without special tokens. Null and empty texts give no tokens; every input
    row gives one output row, repeated rows included. Other columns are not
    returned.
    """
    python_ready()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = F.char_length("text") > chunk_chars
    encoded = texts.filter(~long).select("id", _encoded(F.col("text"), bpe).alias("ids")).union(
        _encode_long(texts.filter(long), bpe, chunk_chars, overlap))
    return encoded.select(F.col("id").alias(id_col), F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")
