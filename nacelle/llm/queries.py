"""Named queries over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from nacelle.llm.backoff_lm import score_texts
from nacelle.llm.bpe import ByteBpe, decoded, encode_texts
from nacelle.llm.decontaminate import contained_items
from nacelle.llm.minhash import minhash_groups
from nacelle.llm.packing import pack_sequences
from nacelle.llm.repetition import repetition_profile
from nacelle.llm.simhash import near_duplicates
from nacelle.llm.token_alignment import TokenizerPair, align_tokens
from nacelle.llm.toxicity import fit_toxicity
from nacelle.llm.whitening import whiten
from nacelle.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def vocabulary(folder: str | None = None) -> ByteBpe:
    """The multilingual byte-level vocabulary in a tokenizer folder, by default that of ``TOKENIZER_DIR``."""
    return ByteBpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles, and its group at two differing bits or fewer."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", repetition_profile("text").alias("profile")).select("doc_id", "profile.*")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes they decode to."""
    bpe = vocabulary()
    encoded = encode_texts(table(spark, data_dir, "documents"), bpe)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decoded("ids", bpe), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in rows of 2,048, ready for training."""
    return pack_sequences(encode_texts(table(spark, data_dir, "documents"), vocabulary()), capacity=2_048)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under the corpus's own n-gram counts."""
    return score_texts(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain: at least 0.8 of an item's five-word shingles."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def is_held_out(doc_id: Column) -> Column:
    """A third of the ids, by checksum, whose labels no model sees."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from the labels outside the held-out third."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), fit_toxicity(docs, labels).score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions of greatest variance, scaled to unit variance.

    A ``deviation`` beyond 64 bits, which takes many millions of vectors, is null here.
    """
    return whiten(table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def tokenizer_agreement(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentence-piece model line up in every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return align_tokens(table(spark, data_dir, "documents"), pair)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and the one to keep of each."""
    return minhash_groups(table(spark, data_dir, "documents"), words=3, percent=85)
