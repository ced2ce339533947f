"""Lenient decoding of JSON message values into a declared schema.

A message is kept when its value is valid JSON with an object at top level;
NULL, empty, truncated, NaN-bearing, scalar, array and ``null`` values are
dropped, and no bad message ever stops the job. A field missing from the
object, set to null, or of the wrong JSON type is NULL. A string field also
takes a number or boolean member as text; a double field takes only a JSON
number. Nothing is inferred: the schema is always declared.

Spark's parser stops at the end of the first JSON value and would take
``{"a":1} tail`` for an object. Each value is therefore parsed as the first
element of an array whose second element is a marker: text that holds anything
but one value breaks the array or moves the marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

END = "__end"

# Strict JSON: no NaN/Infinity tokens, no single quotes.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
}


def parse_objects(value: Column, schema: T.StructType) -> Column:
    """An array with the parsed struct if ``value`` is one JSON object, else an empty array."""
    element = T.StructType([*schema.fields, T.StructField(END, T.BooleanType(), True)])
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{END}":true}}]')), T.ArrayType(element), STRICT_JSON_OPTIONS)
    first = lambda p: F.get(p, F.lit(0))
    whole = F.filter(F.array(parsed), lambda p: F.coalesce(
        (F.size(p) == 2) & first(p).isNotNull() & F.get(p, F.lit(1))[END], F.lit(False)))
    return F.transform(whole, first)


def parse_value(value: Column, schema: T.StructType) -> Column:
    """The parsed struct, NULL unless ``value`` is valid JSON with an object at top level."""
    return F.get(parse_objects(value, schema), F.lit(0))


def is_json(value: Column) -> Column:
    """True when ``value`` is exactly one JSON value of any kind."""
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(",true]")))
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "boolean") & F.variant_get(parsed, "$[2]", "variant").isNull(), F.lit(False))


def _member(value: Column, parsed: Column, field: T.StructField) -> Column:
    """One decoded field. A string field holding a JSON object or array is NULL.

    Spark renders such a member as JSON text; only text that starts like an
    object or array is parsed again to look up the member's JSON type. The test
    is a branch of its own: Spark evaluates both sides of an AND beforehand if
    one of them occurs several times.
    """
    raw = parsed[field.name]
    if not isinstance(field.dataType, T.StringType):
        return raw
    plain = raw.isNull() | ~(raw.startswith("{") | raw.startswith("["))
    member = F.variant_get(F.try_parse_json(value), f"$['{field.name}']", "variant")
    nested = F.schema_of_variant(member).rlike("^(OBJECT|ARRAY)")
    return F.when(plain, raw).when(nested, F.lit(None).cast("string")).otherwise(raw)


def decode(df: DataFrame, schema: T.StructType, value_col: str = "value",
           keep: list[str] | tuple[str, ...] = (), drop_invalid: bool = True,
           flag_col: str | None = None) -> DataFrame:
    """Decode ``value_col`` into the fields of ``schema``.

    ``keep`` lists envelope columns to carry in front of the fields. With
    ``drop_invalid`` the messages that are not JSON objects are removed;
    otherwise they stay with NULL fields and, if ``flag_col`` is given, a
    boolean column that marks them.
    """
    value = F.col(value_col)
    if drop_invalid:
        # Exploding drops what is no object; a Filter would be pushed below
        # this projection and parse every message a second time.
        staged = df.select(*[F.col(c) for c in keep], value.alias("__value"), F.explode(parse_objects(value, schema)).alias("__j"))
        fields = [_member(F.col("__value"), F.col("__j"), f).alias(f.name) for f in schema.fields]
        return staged.select(*[F.col(c) for c in keep], *fields)
    staged = df.select(*[F.col(c) for c in keep], value.alias("__value"), parse_value(value, schema).alias("__j"))
    ok = F.col("__j").isNotNull()
    fields = [F.when(ok, _member(F.col("__value"), F.col("__j"), f)).alias(f.name) for f in schema.fields]
    extra = [(~ok).alias(flag_col)] if flag_col else []
    return staged.select(*[F.col(c) for c in keep], *fields, *extra)


def reject_reason(value: Column, parsed: Column, field_names: list[str],
                  decoded_fields: list[Column], event_time: Column) -> Column:
    """Why lenient decoding would drop or degrade a message, or 'ok'.

    The first that applies: null_value, not_json, not_object,
    no_reading_fields (an object with none of ``field_names``),
    no_event_time, ok.
    """
    obj = parsed.isNotNull()
    all_null = F.lit(True)
    for c in decoded_fields:
        all_null = all_null & c.isNull()
    names = F.array(*[F.lit(n) for n in field_names])
    no_fields = F.when(all_null, ~F.arrays_overlap(F.json_object_keys(value), names)).otherwise(F.lit(False))
    return (F.when(value.isNull(), "null_value")
             .when(~obj & ~is_json(value), "not_json")
             .when(~obj, "not_object")
             .when(no_fields, "no_reading_fields")
             .when(event_time.isNull(), "no_event_time")
             .otherwise("ok"))
