"""Formatting chats that use tools: linked, ordered, validated and written as canonical JSON.

A message is a row (conv_id, turn, role, text).  An assistant's text may be a JSON object
with ``tool_calls``, each with ``id``, ``name`` and ``arguments``, and with ``content``, what it
says besides; the text of a ``tool`` message is an object with ``tool_call_id`` and ``content``.  An argument may use an earlier
result by writing ``${id}``.  Calls and results are joined by identifier, never gathered by
conversation, so a very long conversation is no bottleneck.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.session import new_run_dir

KINDS = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL.*)", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID"}
CALLS = "struct<content:string,tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
KEY = ["conv_id", "call_id"]


def obeys(arguments: Column, schema: dict) -> Column:
    """Does a variant column obey a JSON schema of typed properties?

    Understands ``properties`` with a ``type`` each, ``required`` and
    ``additionalProperties: false``.
    """
    tests = [F.schema_of_variant(arguments).startswith("OBJECT")]
    for name, about in schema.get("properties", {}).items():
        kind = F.schema_of_variant(F.try_variant_get(arguments, f"$['{name}']", "variant"))
        tests.append(F.coalesce(kind.rlike(f"^{KINDS[about['type']]}$"), F.lit(name not in schema.get("required", []))))
    if schema.get("additionalProperties") is False:
        known = F.array(*[F.lit(n) for n in schema.get("properties", {})]).cast("array<string>")
        tests.append(F.size(F.array_except(F.json_object_keys(F.to_json(arguments)), known)) == 0)
    return F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def call_levels(calls: DataFrame, run_dir: str) -> DataFrame:
    """Topological order of calls: conv_id, call_id and level, 0 for calls that use no result.

    One pass per level settles the calls whose sources are all settled.  Calls in a cycle,
    or behind one, get no row.  References to unknown calls are no sources.
    """
    named = calls.where("call_id is not null").select(*KEY).distinct()
    uses = calls.select(*KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r"\$\{([^}]+)\}"), 1))).alias("source"))
    uses = write_parquet(uses.join(named.withColumnRenamed("call_id", "source"), ["conv_id", "source"]).distinct(), f"{run_dir}/uses_0")
    settled = write_parquet(named.join(uses, KEY, "left_anti").withColumn("level", F.lit(0)), f"{run_dir}/level_0")
    level, newest = 0, settled
    while not uses.isEmpty():
        level += 1
        done = newest.select("conv_id", F.col("call_id").alias("source"))
        left = write_parquet(uses.join(done, ["conv_id", "source"], "left_anti"), f"{run_dir}/uses_{level}")
        newest = write_parquet(uses.select(*KEY).distinct().join(left, KEY, "left_anti").withColumn("level", F.lit(level)), f"{run_dir}/level_{level}")
        if newest.isEmpty():
            break
        uses, settled = left, settled.union(newest)
    return settled


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message, tool call and unused result: conv_id, turn, level, position, call_id, status, json.

    Sorting by (turn, level, position) gives a conversation in an order where every call
    follows the results it uses.  ``json`` has sorted keys and no spaces, and a call's holds
    its result.  ``status`` is ``message`` for plain messages, else the first that holds of:
    ``no_id``, ``repeated_id`` (another call has the id first), ``unknown_tool``,
    ``bad_arguments``, ``cycle``, ``no_result``, ``ok``; and ``no_call`` for results that
    answer no call.  Of several results with one id, the earliest goes to the first call with
    it, and each other one is a row with the status ``repeated_result``.  What an assistant
    says beside its calls is a message at position -1, before them.  Null texts are empty
    messages; texts that aren't such JSON objects, or list no calls, are plain messages.
    """
    run_dir = new_run_dir(messages.sparkSession, "format_chats")
    rows = messages.select("conv_id", "turn", "role", "text", F.when(F.col("role") == "assistant", F.from_json("text", CALLS)).alias("said"),
                           F.when(F.col("role") == "tool", F.from_json("text", RESULT)).alias("result"))
    # Numbered, so that of calls repeated word for word only one is the first.
    calls = write_parquet(
        rows.select("conv_id", "turn", F.posexplode("said.tool_calls").alias("position", "call"))
        .select("conv_id", "turn", "position", F.col("call.id").alias("call_id"), "call.name", "call.arguments", F.monotonically_increasing_id().alias("number")),
        f"{run_dir}/calls")
    results = rows.where("result.tool_call_id is not null").select("conv_id", F.col("result.tool_call_id").alias("call_id"), "turn", "result.content")

    owners = calls.groupBy(*KEY).agg(F.min(F.struct("turn", "position", "name", "arguments", "number")).alias("first"))
    answers = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    repeated = F.col("number") != F.col("first.number")
    linked = (calls.join(owners, KEY, "left").join(answers, KEY, "left").join(call_levels(calls, run_dir), KEY, "left")
              .withColumn("values", F.try_parse_json("arguments")))
    valid = reduce(lambda rest, tool: F.when(F.col("name") == tool[0], obeys(F.col("values"), tool[1])).otherwise(rest), schemas.items(), F.lit(None).cast("boolean"))
    status = (F.when(F.col("call_id").isNull(), "no_id").when(repeated, "repeated_id")
              .when(valid.isNull(), "unknown_tool").when(~valid, "bad_arguments").when(F.col("level").isNull(), "cycle")
              .when(F.col("answer").isNull(), "no_result").otherwise("ok"))
    # Keys in alphabetical order; a variant writes its own keys sorted.
    whole = F.to_json(F.struct(F.coalesce(F.to_json("values"), F.col("arguments")).alias("arguments"), F.col("call_id").alias("id"), "name",
                               F.when(repeated, None).otherwise(F.col("answer.content")).alias("result")))
    done = linked.select("conv_id", "turn", F.coalesce("level", F.lit(0)).alias("level"), "position", "call_id", status.alias("status"), whole.alias("json"))

    def unused(found: DataFrame, status: str) -> DataFrame:
        return found.select("conv_id", "turn", F.lit(0), F.lit(0), "call_id", F.lit(status),
                            F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))))

    called = calls.select(*KEY).distinct()
    # Equal results are counted, and all but the one that is the answer are written out again.
    further = (results.join(called, KEY, "left_semi").groupBy(*KEY, "turn", "content").agg(F.count("*").alias("n")).join(answers, KEY)
               .withColumn("n", F.col("n") - F.struct("turn", "content").eqNullSafe(F.col("answer")).cast("int"))
               .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))))
    listed = F.coalesce(F.size("said.tool_calls"), F.lit(-1))
    plain = rows.where("result.tool_call_id is null").where((listed <= 0) | F.col("said.content").isNotNull()).select(
        "conv_id", "turn", F.lit(0), F.when(listed > 0, -1).otherwise(0), F.lit(None).cast("string"), F.lit("message"),
        F.to_json(F.struct(F.coalesce(F.when(listed >= 0, F.col("said.content")), "text", F.lit("")).alias("content"), "role")))
    return done.union(unused(results.join(called, KEY, "left_anti"), "no_call")).union(unused(further, "repeated_result")).union(plain)
