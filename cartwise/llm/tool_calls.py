"""Link tool calls of conversations with their results, in an order that can be replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import ensure_checkpoint_dir

KEY = ["conv_id", "call_id"]


def _named(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Different rows with their call identifier; one without an identifier is named by its turn."""
    named = F.coalesce(F.col("call_id").cast("string"), F.concat(F.lit("turn "), F.col("turn").cast("string")), F.lit("none"))
    return rows.select("conv_id", named.alias("call_id"), F.col("turn").cast("long").alias("turn"), *columns).distinct()


def _paired(calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row for every call with its result, and for every result that has no call.

    An identifier may be used again. A result belongs to the last turn before it
    that calls its identifier; several calls of one turn take results in order.
    Adds ``at``, the turn of the call, and ``key``, which is unique in a conversation.
    """
    first, last = F.lit(-(1 << 63)).cast("long"), F.lit((1 << 63) - 1).cast("long")
    calls = _named(calls, ["name", "arguments", "needs"]).withColumns({"called": F.lit(True), "at": F.coalesce("turn", first)})
    results = _named(results, ["content"]).withColumns({"called": F.lit(False), "at": F.coalesce("turn", last)})
    rows = calls.unionByName(results, allowMissingColumns=True)
    order = ["at", F.desc("called"), "name", "arguments", "needs", "content"]
    since = F.last(F.when(F.col("called"), F.col("at")), ignorenulls=True).over(Window.partitionBy(*KEY).orderBy(*order))
    rows = rows.withColumn("since", since)
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy(*KEY, "since", "called").orderBy(*order)))
    pairs = rows.groupBy(*KEY, "since", "place").agg(
        F.max(F.when(F.col("called"), F.struct("called", "turn", "name", "arguments", "needs"))).alias("call"),
        F.max(F.when(~F.col("called"), F.struct(F.lit(True).alias("answered"), F.col("turn").alias("result_turn"), "content"))).alias("result"),
    )
    key = F.concat_ws(" ", F.coalesce("since", first), "place", "call_id")
    return pairs.select(*KEY, F.col("since").alias("at"), key.alias("key"), "call.*", "result.*")


def _links(calls: DataFrame) -> DataFrame:
    """Keys of the calls that each call needs: the last one of that identifier so far, or else the first to come."""
    columns = ["conv_id", "named", "at", "rank", "target", "asker"]
    nothing = F.lit(None).cast("string")
    targets = calls.select("conv_id", "call_id", "at", F.lit(1), "key", nothing).toDF(*columns)
    asked = calls.select("*", F.explode(F.array_distinct("needs")).alias("needed"))
    own = F.when(F.col("needed") == F.col("call_id"), 0).otherwise(2)
    asked = asked.select("conv_id", "needed", "at", own, nothing, "key").toDF(*columns)
    order = Window.partitionBy("conv_id", "named").orderBy("at", "rank", "target", "asker")
    before = F.last("target", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("target", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    links = targets.union(asked).withColumn("needed", F.coalesce(before, after))
    return links.where("asker is not null and needed is not null").select("conv_id", F.col("asker").alias("call_id"), "needed").distinct()


def _same_call(names: list[str]) -> Column:
    return F.col("conv_id").eqNullSafe(F.col(names[0])) & (F.col("call_id") == F.col(names[1]))


def call_steps(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Topological step of every call: 0 for those that need no other, else one after the last they need.

    ``calls`` has conv_id and call_id, ``links`` also needed, the call_id of a call
    that must come first. Calls that wait for each other in a circle, or for such
    calls, get no row.
    There are as many rounds as steps, and each only handles what is still open.
    """
    links = links.checkpoint()
    waiting = links.select(F.col("conv_id").alias("c"), F.col("call_id").alias("n")).distinct()
    done = calls.select(*KEY).join(waiting, _same_call(["c", "n"]), "left_anti").withColumn("step", F.lit(0))
    rounds = [done]
    while not links.isEmpty():
        steps = done.toDF("c", "n", "step")
        open_ = links.join(steps, links.conv_id.eqNullSafe(steps.c) & (links.needed == steps.n), "left")
        state = open_.groupBy(*KEY).agg(F.count("*").alias("all"), F.count("step").alias("met"), F.max("step").alias("last"))
        new = state.where("all = met").select(*KEY, (F.col("last") + 1).alias("step")).checkpoint()
        if new.isEmpty():
            break
        rounds.append(new)
        done = done.union(new).checkpoint()
        links = links.join(new.toDF("c", "n", "step"), _same_call(["c", "n"]), "left_anti").checkpoint()
    return done


def _problems(arguments: Column) -> Column:
    """What is wrong with parsed arguments under the list ``specs`` of a tool's parameters."""
    values = F.try_variant_get(arguments, "$", "map<string,variant>")

    def wrong(spec: Column) -> Column:
        value = F.try_element_at(values, spec["argument"])
        kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        fits = (
            F.when(spec["type"] == "string", kind == "STRING")
            .when(spec["type"] == "integer", kind == "BIGINT")
            .when(spec["type"] == "number", kind.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"))
            .when(spec["type"] == "boolean", kind == "BOOLEAN")
            .when(spec["type"] == "object", kind == "OBJECT")
            .when(spec["type"] == "array", kind == "ARRAY")
            .otherwise(False)
        )
        missing = F.when(spec["required"], F.concat(F.lit("missing "), spec["argument"]))
        return F.when(value.isNull(), missing).when(~fits, F.concat(F.lit("wrong type of "), spec["argument"]))

    return F.array_sort(F.array_compact(F.transform("specs", wrong)))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One canonical JSON line for every call with its result, and for every result without a call.

    ``calls`` needs conv_id, turn, call_id, name, arguments (JSON text) and needs
    (identifiers of calls whose results it uses); ``results`` conv_id, turn,
    call_id and content; ``schemas`` name, argument, type and required, one row
    for each parameter. Other columns are ignored.

    Returns conv_id, step, turn, call_id, problems and line. Lines sorted by
    step within a conversation can be replayed: each call stands after those it
    needs. JSON keys are sorted, white space is left out. problems lists what
    does not fit: an unknown tool, arguments that are no JSON object, a missing
    or wrongly typed argument, no result, no call, or calls needing each other
    (these have no step).

    Equal rows count once. An identifier may be used again in a later turn: each
    call gets the next result, and what needs the identifier the last call so
    far. A further result of one call is returned as having no call. A NULL identifier
    is replaced by the turn, NULL content stays out of the line, and NULL
    conversations form one. Empty tables give an empty result.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    pairs = _paired(calls, results).checkpoint()
    specs = schemas.groupBy(F.col("name").alias("tool")).agg(F.collect_list(F.struct("argument", "type", "required")).alias("specs"))
    made = pairs.where("called")
    steps = call_steps(made.select("conv_id", F.col("key").alias("call_id")), _links(made)).toDF("step_conv", "step_call", "step")
    linked = (
        pairs
        .join(specs, F.col("name") == F.col("tool"), "left")
        .join(steps, F.col("conv_id").eqNullSafe(F.col("step_conv")) & (F.col("key") == F.col("step_call")), "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    note = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    called, answered = F.col("called").isNotNull(), F.col("answered").isNotNull()
    problems = F.concat(
        note(~called, "no call"),
        note(called & ~answered, "no result"),
        note(called & F.col("step").isNull(), "circular"),
        note(called & F.col("tool").isNull(), "unknown tool"),
        note(called & ~is_object, "arguments are no object"),
        F.when(called & is_object & F.col("tool").isNotNull(), _problems(F.col("parsed"))).otherwise(F.array().cast("array<string>")),
    )
    line = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("content"), F.col("call_id").alias("id"), F.col("name"))
    )
    return linked.select(
        "conv_id",
        "step",
        F.coalesce("turn", "result_turn").alias("turn"),
        "call_id",
        problems.alias("problems"),
        line.alias("line"),
    )
