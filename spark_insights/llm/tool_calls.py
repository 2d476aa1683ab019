"""Tool calls and their results, linked, ordered, validated and written as canonical JSON.

Everything is joins and built-in functions. Calls and results meet on the call's id within
their conversation. A call may name the call whose result it builds on; doubling these links
finds each call's place in its chain in a logarithmic number of passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.llm.storage import materialise

#: JSON types and the beginnings of Spark's names for the values that they cover.
TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DECIMAL", "DOUBLE"],
         "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"]}


def _with_faults(rows: DataFrame, *order: str) -> DataFrame:
    """Numbered ``rows`` with their ``key`` and ``fault``, null for the first row of each id."""
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
    key = F.struct("conv_id", "call_id").alias("key")
    ranks = [x for c in order for x in (F.col(c).isNull(), F.col(c))]
    first = rows.where("call_id is not null").groupBy(key).agg(F.min(F.struct(*(x.alias(f"_{i}") for i, x in enumerate(ranks)), "row"))["row"].alias("row")) \
        .select("row", F.lit(True).alias("first"))
    fault = F.when(F.col("call_id").isNull(), "no id").when(F.col("first").isNull(), "repeated id")
    return materialise(rows.join(first, "row", "left").select(*rows.columns, key, fault.alias("fault")), "with-faults")


def _steps(calls: DataFrame) -> DataFrame:
    """``(row, place)`` of calls that build on a known one: how many come before; null within a circle."""
    known = calls.where("fault is null").select("key", F.col("row").alias("after"))
    state = calls.where("after_id is not null").select("row", F.struct("conv_id", F.col("after_id").alias("call_id")).alias("key")) \
        .join(known, "key").select("row", "after", F.lit(1).alias("step"))
    state, before = materialise(state, "chains"), None
    while (waiting := state.where("after is not null").count()) and waiting != before:
        further = state.select(F.col("row").alias("after"), F.col("after").alias("next"), F.col("step").alias("more"))
        moved = state.where("after is not null").join(further, "after", "left").select(
            "row", F.col("next").alias("after"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"))
        state = materialise(state.where("after is null").unionByName(moved), "chains")
        before = waiting
    return state.select("row", F.struct(F.when(F.col("after").isNull(), F.col("step")).alias("step")).alias("place"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and per result without a call, with its canonical JSON ``record``.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``after_id``, ``name``, ``arguments``
    (JSON text); ``results``: ``conv_id``, ``call_id``, ``content``; ``tools``: ``name`` and
    ``fields``, an array of ``(field, type, required)`` with JSON type names. Ids need to be
    unique within a conversation only; rows without ``conv_id`` count as one conversation.

    Returns ``conv_id, turn, call_id, step, record, errors``. Within a conversation,
    ascending ``(step, turn, call_id)`` puts each call after the one it builds on. The
    record has sorted keys and no white space.

    ``errors`` lists ``circle``, ``no call``, ``no result``, ``no id``, ``repeated id``,
    ``unknown tool``, ``not an object``, and ``missing``, ``unexpected`` or ``wrong type`` with
    the field's name. Of calls that share an id, the earliest is linked, and of results the
    smallest; the others, and calls and results without an id, are rows of their own. Other
    columns are ignored.
    """
    calls = _with_faults(calls.select("conv_id", "turn", "call_id", "after_id", "name", "arguments"), "turn", "after_id", "name", "arguments")
    results = _with_faults(results.select("conv_id", "call_id", "content"), "content").select("key", "content", "fault", F.lit(True).alias("answered"))
    step = F.when(F.col("place").isNull(), 0).otherwise(F.col("place.step"))
    calls = calls.join(_steps(calls), "row", "left").select("key", "turn", "name", "arguments", "fault", step.alias("step"), F.lit(True).alias("called"))
    tools = tools.groupBy("name").agg(F.min("fields").alias("fields"))
    rows = calls.where("fault is null").drop("fault").join(results.where("fault is null").drop("fault"), "key", "full")
    for apart in (calls, results):
        rows = rows.unionByName(apart.where("fault is not null"), allowMissingColumns=True)
    rows = rows.select("*", "key.*").join(tools, "name", "left")

    given = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(given).startswith("OBJECT"), F.lit(False))
    rows = rows.withColumn("given", given).withColumn("is_object", is_object).withColumn(
        "values", F.when(F.col("is_object"), F.col("given")).cast("map<string,variant>"))
    types = F.create_map(*(F.lit(x) for name, kinds in TYPES.items() for x in (name, "|".join(kinds))))

    def problem(f: F.Column) -> F.Column:
        value = F.element_at("values", f["field"])
        fits = F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), F.element_at(types, f["type"]), F.lit(")")))
        return F.when(~F.map_contains_key("values", f["field"]), F.when(f["required"], F.concat(F.lit("missing "), f["field"]))) \
            .when(~F.coalesce(fits, F.lit(False)), F.concat(F.lit("wrong type "), f["field"]))

    extra = F.array_except(F.map_keys("values"), F.transform("fields", lambda f: f["field"]))
    flags = [("circle", "called and step is null"), ("no call", "called is null and fault is null"), ("no result", "answered is null and fault is null"),
             ("no id", "fault = 'no id'"), ("repeated id", "fault = 'repeated id'"), ("unknown tool", "called and fields is null"), ("not an object", "called and not is_object")]
    errors = F.concat(F.array_compact(F.array(*(F.when(F.expr(test), name) for name, test in flags))),
                      F.coalesce(F.when(F.col("is_object"), F.array_compact(F.transform("fields", problem))), F.array()),
                      F.coalesce(F.transform(F.array_sort(extra), lambda x: F.concat(F.lit("unexpected "), x)), F.array()))
    record = F.to_json(F.struct(F.coalesce(F.to_json("given"), "arguments").alias("arguments"),
                                F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return rows.select("conv_id", "turn", "call_id", "step", record.alias("record"), errors.alias("errors"))
