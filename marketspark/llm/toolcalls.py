"""Linking the tool calls of conversations with their results.

Calls and results are joined by identifier, arguments are checked against the
tools' parameters, and each call becomes one line of canonical JSON.  Only
built-in column expressions are used, and no step gathers a conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.staging import staged

KEY = ("conv_id", "call_id")


def canonical(json):
    """JSON text with sorted keys and no spaces; null if it does not parse."""
    return F.to_json(F.try_parse_json(json))


def waves(calls: DataFrame) -> DataFrame:
    """Add ``wave``: how many rounds a call waits for others of its own message.

    A call waits for those that its arguments name ("$" and an id) but that are
    listed after it.  Calls that wait for each other in a circle get null.
    """
    waiting = calls.select("conv_id", "turn", "call_id", "place", F.explode("uses").alias("used"))
    listed = calls.select("conv_id", "turn", F.col("call_id").alias("used"), F.col("place").alias("used_place"))
    edges = waiting.join(listed, ["conv_id", "turn", "used"]).select("conv_id", "turn", "call_id", "used").distinct()
    backward = waiting.join(listed, ["conv_id", "turn", "used"]).where("used_place >= place").select("conv_id", "turn").distinct()
    edges = staged(edges.join(backward, ["conv_id", "turn"]), "call-edges")
    wave, placed = 0, None
    while not edges.isEmpty():
        blocked = edges.select("conv_id", "turn", "call_id").distinct()
        free = edges.select("conv_id", "turn", F.col("used").alias("call_id")).distinct().join(blocked, ["conv_id", "turn", "call_id"], "left_anti")
        free = staged(free, "free-calls")
        if free.isEmpty():
            break
        left = edges.join(free.withColumnRenamed("call_id", "used"), ["conv_id", "turn", "used"], "left_anti")
        # Whoever waited only for calls placed by now comes in the next round.
        done = edges.select("conv_id", "turn", "call_id").distinct().join(left.select("conv_id", "turn", "call_id"), ["conv_id", "turn", "call_id"], "left_anti")
        wave += 1
        done = staged(done.withColumn("wave", F.lit(wave)), "call-waves")
        placed = done if placed is None else placed.union(done)
        edges = staged(left.select("conv_id", "turn", "call_id", "used"), "call-edges")
    circular = edges.select("conv_id", "turn", "call_id", F.lit(-1).alias("wave")).distinct()
    placed = circular if placed is None else placed.union(circular)
    found = calls.join(placed, ["conv_id", "turn", "call_id"], "left")
    return found.withColumn("wave", F.when(F.col("wave") == -1, None).otherwise(F.coalesce("wave", F.lit(0))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each tool call, with its result and what is wrong with it.

    ``messages``: conv_id, turn, role, text, tool_calls (array of id, name,
    arguments as JSON text) and tool_call_id (on messages of role "tool", whose
    text is the result).  ``tools``: name and parameters (array of name, type
    and required; types are string, integer, number, boolean, object, array).

    Rows are in order by (conv_id, turn, wave, place): a call comes after those
    of its message whose results it uses.  ``problem`` is null or the first of:
    no_id, repeated_id, bad_json, unknown_tool, bad_arguments, circular,
    no_result.  A repeated key in the arguments is bad_json.  Of several results for one id the first counts; results without
    a call are left out.  ``record`` is the call and its result as canonical JSON.
    """
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments")
    )
    values = F.from_json("arguments", "map<string,string>")
    uses = F.transform(F.filter(F.map_values(values), lambda v: v.startswith("$")), lambda v: F.substring(v, 2, F.length(v)))
    given = F.map_entries(F.from_json("arguments", "map<string,variant>"))
    calls = calls.withColumns({
        "uses": F.coalesce(uses, F.array().cast("array<string>")),
        "given": F.transform(given, lambda e: F.struct(e.key.alias("name"), F.schema_of_variant(e.value).alias("type"))),
        "json": canonical(F.col("arguments")),
    })
    calls = staged(calls, "tool-calls")
    first = calls.where("call_id is not null").groupBy(*KEY).agg(F.min(F.struct("turn", "place")).alias("first"))
    results = messages.where("role = 'tool' and tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("call_id")).agg(
        F.min(F.struct("turn", "text")).getField("text").alias("result"), F.count("*").alias("n_results")
    )
    linked = waves(calls).join(first, list(KEY), "left").join(results, list(KEY), "left")
    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    linked = linked.join(known, "name", "left")

    kinds = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE)", "boolean": "^BOOLEAN", "object": "^OBJECT", "array": "^ARRAY"}
    pattern = F.create_map(*(F.lit(x) for kind in kinds.items() for x in kind))

    def fits(g, p):
        return (g["name"] == p["name"]) & F.coalesce(F.regexp_like(g["type"], F.try_element_at(pattern, p["type"])), F.lit(False))

    all_known = F.forall("given", lambda g: F.exists("parameters", lambda p: fits(g, p)))
    all_there = F.forall("parameters", lambda p: ~p["required"] | F.exists("given", lambda g: g["name"] == p["name"]))
    problem = (
        F.when(F.col("call_id").isNull(), "no_id")
        .when(F.struct("turn", "place") != F.col("first"), "repeated_id")
        .when(F.col("given").isNull() | F.col("json").isNull(), "bad_json")  # a repeated key parses as a map, but not as JSON
        .when(F.col("parameters").isNull(), "unknown_tool")
        .when(~F.coalesce(all_known & all_there, F.lit(False)), "bad_arguments")
        .when(F.col("wave").isNull(), "circular")
        .when(F.col("n_results").isNull(), "no_result")
    )
    record = F.to_json(F.struct(
        F.coalesce(F.try_parse_json("json"), F.try_parse_json(F.lit("null"))).alias("arguments"),
        F.col("call_id").alias("id"), "name", F.when(F.col("problem").isNull(), F.col("result")).alias("result"),
    ))
    return linked.withColumn("problem", problem).select("conv_id", "turn", "wave", "place", "call_id", "name", "problem", record.alias("record"))
