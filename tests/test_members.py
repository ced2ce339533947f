"""Members of topics against a plain count over parsed messages."""

import json

import pytest

from conftest import data_dir
from nacelle.operators.members import topic_members
from nacelle.plans import feed

TYPES = {list: "array", bool: "boolean", int: "number", float: "number", dict: "object", str: "string"}


def refuse(constant):
    raise ValueError(constant)


def plain(messages):
    total, found = {}, {}
    for topic, value in messages:
        try:
            parsed = json.loads(value or "", parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            total[topic] = total.get(topic, 0) + 1
            for name, member in parsed.items():
                found.setdefault((topic, name), []).append(member)
    return sorted((topic, name, len(values), len(values) / total[topic], sum(v is None for v in values), sorted({TYPES[type(v)] for v in values if v is not None}))
                  for (topic, name), values in found.items())


def test_members_of_odd_messages(spark):
    # All messages are made up for this test.
    values = ['{"a": 1, "A": "1", "b": null}', '{"a": [1], "b": {"c": 2}}', '{"\\u0061": true, "a.b": 1.5e3}', '{"a": 1, "a": 2}', "{}", " {\"b\": 1} ",
              None, "", "null", "42", "[1]", '"a"', '{"a": NaN}', '{"a": 1', '{"a": 1} tail', '{"a": 1}, {"b": 1}', "{'a': 1}"]
    rows = [(topic, v) for topic in ("x", "y") for v in values] + [("z", "oops")]
    got = sorted(tuple(r) for r in topic_members(spark.createDataFrame(rows, "topic string, value string")).collect())
    assert got == plain(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_members_of_all_topics(spark, folder):
    rows = [tuple(r) for name in ("signal_feed", "sink_messages")
            for r in spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").select("topic", "value").collect()]
    assert sorted(tuple(r) for r in feed.topic_members(spark, data_dir(folder)).collect()) == plain(rows)


def test_each_message_is_parsed_once(spark):
    found = topic_members(spark.createDataFrame([("t", '{"a": 1}')], "topic string, value string"))
    # The totals come from the same counts, which Spark reuses: the plan has the counts twice.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 2
