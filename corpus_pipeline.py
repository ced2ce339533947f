"""From raw documents to token ids: filters, one document per near-duplicate group, decontamination, encoding.

    run(spark, data_dir)   # data_dir holds documents, labels and benchmark

Every stage takes rows with nulls in any column, repeated rows and empty tables.
The filters judge each row by its text alone, a null text like an empty one, and
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nacelle.llm.bpe import encode_texts
from nacelle.llm.decontaminate import contained_items
from nacelle.llm.queries import is_held_out, table, vocabulary
from nacelle.llm.repetition import repetition_profile
from nacelle.llm.simhash import near_duplicates
from nacelle.llm.toxicity import fit_toxicity
from nacelle.llm.work import written

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return docs.filter(fit_toxicity(docs, labels).score("text") < TOXIC)


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules on length and repetition."""
    return docs.filter(repetition_profile("text")["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate group, whatever the ids: null and repeated ones stand for documents of their own."""
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, id_col="__row", shingle_words=3, max_distance=2)
    return rows.join(groups.filter("__row = component_id").select("__row"), "__row", "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = docs.withColumn("__text", F.xxhash64("text"))
    leaks = contained_items(rows, table(spark, data_dir, "benchmark"), id_col="__text").select("__text").distinct()
    return rows.join(leaks, "__text", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_texts(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the folder's documents, each written before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
