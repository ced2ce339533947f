"""Which members the messages of each topic really have, with nothing declared beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from nacelle.sources.json_decode import END, STRICT_JSON_OPTIONS


def _members(messages: DataFrame) -> DataFrame:
    """``topic, members`` of the messages that are exactly one JSON object: name and variant value of each top-level member.

    A marker behind the value shows that nothing follows it, as in decoding
    with a schema. Of a repeated name the first value counts. Each step hands on
    its result through an exploded array of one, or Spark would parse a message
    again wherever the result is used, even once per member.
    """
    text = F.concat(F.lit("["), F.col("value"), F.lit(f',{{"{END}":true}}]'))
    parsed = messages.select("topic", F.explode(F.array(F.from_json(text, "array<map<string,variant>>", STRICT_JSON_OPTIONS))).alias("parsed"))
    first, last = F.get("parsed", F.lit(0)), F.get("parsed", F.lit(1))
    single = parsed.filter((F.size("parsed") == 2) & first.isNotNull() & F.array_contains(F.map_keys(last), END))
    named = single.select("topic", F.explode(F.array(F.struct(F.map_keys(first).alias("names"), F.map_entries(first).alias("entries")))).alias("m"))
    return named.select("topic", F.filter("m.entries", lambda member, at: F.array_position("m.names", member["key"]) == at + 1).alias("members"))


def _json_type(kind: Column) -> Column:
    """array, boolean, number, object or string for the outer type of a variant; NULL for null."""
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind.isin("ARRAY", "OBJECT", "BOOLEAN", "STRING"), F.lower(kind)).otherwise("number"))


def topic_members(messages: DataFrame) -> DataFrame:
    """Per topic and member name: messages that have it, their share, null values, and the types of all others.

    Messages that are no JSON object are left out. Counts are combined before
    the shuffle, which carries one row per topic, name and type.
    """
    # The object itself counts under a NULL name, so that totals come from the same pass.
    kind = lambda value: F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)
    names = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("kind"))),
                     F.transform("members", lambda m: F.struct(m["key"].alias("member"), kind(m["value"]).alias("kind"))))
    kinds = (_members(messages).select("topic", F.inline(names)).groupBy("topic", "member", "kind").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("type", _json_type(F.col("kind"))))
    counts = (kinds.groupBy("topic", "member")
              .agg(F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(F.col("type").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                   F.sort_array(F.collect_set("type")).alias("types")))
    totals = counts.filter("member is null").select("topic", F.col("messages").alias("total"))
    return (counts.filter("member is not null").join(totals, "topic")
            .select("topic", "member", "messages", (F.col("messages") / F.col("total")).alias("share"), "nulls", "types"))
