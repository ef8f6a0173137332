"""Tool calls of conversations linked to their results, with DataFrame functions only.

Calls and results meet in a hash join on their identifier.  A call may use
results of other calls, so calls are layered in topological order: a layer
holds the calls whose needs are all met by earlier layers.  Arguments are
checked against the tool's schema, and each linked call is written as canonical
JSON (sorted keys, no spaces).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

_KEYS = ["conv_id", "call_id"]


def _layers(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, layer``, with a null layer for calls that need an absent call or, in the end, themselves.

    A call's layer is the length of the longest path of needs from it.  In every round, a path to
    a call that waits for only one other is led on to that one, so paths double their length and a
    chain of n calls takes log(n) rounds.
    """
    longest = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    first = F.transform(F.array_distinct("needs"), lambda need: F.struct(need.alias("need"), F.lit(1).alias("steps")))
    nodes = cut_lineage(calls.select(*_KEYS, F.lit(0).alias("layer"), first.alias("waits"), F.lit(True).alias("moved")), "call_layers")
    while True:
        waiting = F.size("waits") > 0
        n_waiting, moved = nodes.agg(F.count_if(waiting), F.bool_or("moved")).first()
        if not n_waiting or not moved:
            return nodes.select(*_KEYS, F.when(~waiting, F.col("layer")).alias("layer"))
        needed = nodes.select("conv_id", F.col("call_id").alias("need"), F.col("layer").alias("below"), F.col("waits").alias("next"))
        paths = nodes.where(waiting).select(*_KEYS, "layer", F.inline("waits")).join(needed, ["conv_id", "need"], "left")
        onward = F.get("next", F.lit(0))
        path = (F.when(F.size("next") == 1, F.struct(onward["need"].alias("need"), (F.col("steps") + onward["steps"]).alias("steps")))
                .when(F.size("next") > 1, F.struct("need", "steps")))
        # A path with as many steps as the conversation has calls runs in a circle.
        paths = paths.select(*_KEYS, "layer", (F.col("below") + F.col("steps")).alias("reached"), path.alias("path"),
                             (F.size("next") <= 1).alias("moved")).withColumn(
            "lost", F.col("reached").isNull() | F.coalesce(F.col("path.steps") >= longest, F.lit(False)))
        ahead = paths.groupBy(*_KEYS).agg(
            F.greatest(F.max("layer"), F.max("reached")).alias("layer"), F.sort_array(F.collect_list("path"), asc=False).alias("paths"),
            F.bool_or("lost").alias("lost"), F.bool_or(F.col("moved") | F.col("lost")).alias("moved"))
        longest_each = F.filter("paths", lambda x, i: (i == 0) | (F.get("paths", i - 1)["need"] != x["need"]))
        ahead = ahead.select(*_KEYS, F.when(~F.col("lost"), F.col("layer")).alias("layer"),
                             F.when(F.col("lost"), F.array().cast(nodes.schema["waits"].dataType)).otherwise(longest_each).alias("waits"), "moved")
        nodes = cut_lineage(nodes.where(~waiting).withColumn("moved", F.lit(False)).unionByName(ahead), "call_layers")


def _valid(arguments: Column) -> Column:
    """Whether all required arguments are there and every argument has the type that the schema gives it."""
    kinds = F.transform_values(arguments, lambda _, v: F.regexp_extract(F.schema_of_variant(v), "^([A-Z]+)", 1))
    typed = F.forall(F.map_keys(kinds), lambda name: F.coalesce(
        F.when(F.element_at("types", name) == "number", F.element_at(kinds, name).isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"))
        .when(F.element_at("types", name) == "string", F.element_at(kinds, name) == "STRING")
        .when(F.element_at("types", name) == "boolean", F.element_at(kinds, name) == "BOOLEAN"), F.lit(False)))
    return typed & F.forall("required", lambda name: F.map_contains_key(arguments, name))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Link calls with results, order and validate them.

    ``calls``: ``conv_id``, ``call_id``, ``tool``, ``arguments`` (a JSON object as text) and ``needs``
    (ids of calls in the conversation whose results it uses).  ``results``: ``conv_id``,
    ``call_id``, ``content``.  ``schemas``: ``tool``, ``types`` (argument name to number,
    string or boolean) and ``required`` (argument names).

    Returns one row per call, and one with status ``no call`` per distinct result without one:
    ``conv_id``, ``call_id``, ``layer`` (its place in topological order, null if it needs an absent
    call or itself), ``status`` and ``record`` (canonical JSON).
    Status is the first that holds of ``unknown tool``, ``invalid arguments``, ``unordered``,
    ``no result`` and ``ok``.  Arguments that are null or no JSON object are invalid.

    Rows that are equal in every column count once.  Different calls that share an identifier are all
    returned; they share a layer, after all that any of them needs, and a result.  Of different results
    for one identifier the smallest is linked, and the others are returned with status ``other result``.
    Calls without an identifier have no result, and no call can need them.
    """
    needs = F.coalesce("needs", F.array().cast("array<string>"))
    calls = calls.select(*_KEYS, "tool", "arguments", needs.alias("needs")).distinct()
    # Calls without an identifier are told apart by their content.
    own = F.concat(F.lit("call "), F.sha2(F.to_json(F.struct("tool", "arguments", "needs")), 256))
    calls = cut_lineage(calls.withColumn("node", F.coalesce(F.concat(F.lit("id "), "call_id"), own)), "tool_calls")
    # A struct equals itself also where the conversation in it is null.
    conversation = F.struct("conv_id")
    nodes = calls.select(conversation.alias("conv_id"), F.col("node").alias("call_id"), F.explode_outer("needs").alias("need"))
    nodes = nodes.groupBy(*_KEYS).agg(F.collect_set(F.concat(F.lit("id "), "need")).alias("needs"))
    layers = _layers(cut_lineage(nodes, "call_needs")).toDF("conversation", "node", "layer")
    answers = results.groupBy(*_KEYS).agg(F.min("content").alias("content"))
    schemas = schemas.select("tool", "types", "required").dropDuplicates(["tool"]).withColumn("known", F.lit(True))
    linked = calls.withColumn("conversation", conversation).join(answers, _KEYS, "left").join(layers, ["conversation", "node"], "left")
    linked = linked.join(schemas, "tool", "left")
    parsed = F.try_parse_json("arguments")
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    linked = linked.withColumn("given", F.when(is_object, F.try_variant_get(parsed, "$", "map<string,variant>")))
    status = (F.when(F.col("known").isNull(), "unknown tool").when(~F.coalesce(_valid(F.col("given")), F.lit(False)), "invalid arguments")
              .when(F.col("layer").isNull(), "unordered").when(F.col("content").isNull(), "no result").otherwise("ok"))
    record = F.to_json(F.struct(F.when(is_object, parsed).alias("arguments"), F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    linked = linked.select(*_KEYS, "layer", status.alias("status"), record.alias("record"))
    called = calls.select(*_KEYS).distinct().join(answers, _KEYS).select(*_KEYS, F.struct("content").alias("linked"))
    others = results.select(*_KEYS, "content").distinct().join(called, _KEYS, "left").where("linked is null or not linked.content <=> content")
    return linked.unionByName(others.select(
        *_KEYS, F.lit(None).cast("int").alias("layer"), F.when(F.col("linked").isNull(), "no call").otherwise("other result").alias("status"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))).alias("record")))
