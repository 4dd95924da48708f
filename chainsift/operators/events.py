"""Event extraction from program logs.

Programs emit events as ``Program data: <base64>`` log lines.  A line belongs
to the program on top of the invocation stack, which is rebuilt by folding
over the transaction's log lines in order:

* ``Program X invoke [n]`` pushes X,
* ``Program X success`` and lines starting ``Program X failed`` pop,
* ``Program data: B`` is a candidate when the top of the stack is an indexed
  program.

The fold (``aggregate``) runs per transaction inside one row, so there is no
shuffle; candidates whose first 8 decoded bytes match an event discriminator
of that program become events, numbered by their order in the transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.operators.transactions import routing_map
from chainsift.plans.program import Programs

_INVOKE = r"\AProgram (\S+) invoke \[[0-9]+\]\z"
_SUCCESS = r"\AProgram (\S+) success\z"
_FAILED = r"\AProgram (\S+) failed"
_DATA_PREFIX = "Program data: "
_STRICT_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

_CANDIDATE = "struct<line:int,program:string,data:string>"
_STATE = f"struct<stack:array<string>,out:array<{_CANDIDATE}>>"


def _fold_logs(logs: Column, program_ids: list) -> Column:
    """Array of (line position, program, base64 text) for data lines inside
    an indexed program's own frame."""
    wanted = F.array(*[F.lit(p) for p in program_ids])
    lines = F.transform(logs, lambda line, i: F.struct(i.alias("line"), line.alias("text")))
    init = F.struct(
        F.array().cast("array<string>").alias("stack"),
        F.array().cast(f"array<{_CANDIDATE}>").alias("out"),
    ).cast(_STATE)

    def step(acc: Column, x: Column) -> Column:
        text = F.coalesce(x["text"], F.lit(""))
        stack = acc["stack"]
        size = F.size(stack)
        top = F.get(stack, size - 1)
        invoked = F.regexp_extract(text, _INVOKE, 1)
        # Most lines are neither; a plain search spares them the patterns.
        is_invoke = text.contains(" invoke [") & (invoked != "")
        is_pop = (text.endswith(" success") & text.rlike(_SUCCESS)) | (text.contains(" failed") & text.rlike(_FAILED))
        is_data = text.startswith(_DATA_PREFIX) & F.array_contains(wanted, F.coalesce(top, F.lit("")))
        new_stack = (
            F.when(is_invoke, F.concat(stack, F.array(invoked)))
            .when(is_pop & (size > 0), F.slice(stack, 1, size - 1))
            .otherwise(stack)
        )
        candidate = F.struct(
            x["line"].alias("line"), top.alias("program"),
            F.substring(text, len(_DATA_PREFIX) + 1, 1 << 30).alias("data"),
        )
        new_out = F.when(is_data, F.concat(acc["out"], F.array(candidate))).otherwise(acc["out"])
        return F.struct(new_stack.alias("stack"), new_out.alias("out"))

    return F.aggregate(F.coalesce(lines, F.array()), init, step)["out"]


def base64_bytes(text: Column) -> Column:
    """Strict base64 decoding: null for text outside the alphabet or padding rules."""
    return F.when(text.rlike(_STRICT_BASE64), F.unbase64(text))


def event_candidates(raw: DataFrame, programs: Programs) -> DataFrame:
    """Every data line inside an indexed program's frame, per distinct
    transaction with logs: (signature, slot, blockTime, line, program_id,
    bytes, discriminator, event, reason)."""
    rmap = routing_map(programs, "event")
    base = raw.select("signature", "slot", "blockTime", "meta").where(F.col("meta.logMessages").isNotNull())
    cands = base.select(
        "signature", "slot", "blockTime",
        F.explode(_fold_logs(F.col("meta.logMessages"), programs.ids)).alias("c"),
    )
    blob = base64_bytes(F.col("c.data"))
    disc = F.when(F.length(blob) >= 8, F.lower(F.hex(F.substring(blob, 1, 8))))
    name = F.try_element_at(rmap, F.concat(F.col("c.program"), F.lit(":"), disc))
    return cands.select(
        "signature", "slot", "blockTime",
        F.col("c.line").alias("line"), F.col("c.program").alias("program_id"),
        blob.alias("_bytes"), disc.alias("discriminator"), name.alias("event"),
    ).distinct().withColumn(
        "reason",
        F.when(F.col("_bytes").isNull(), F.lit("bad_encoding"))
        .when(F.length("_bytes") < 8, F.lit("short_payload"))
        .when(F.col("event").isNull(), F.lit("unknown_discriminator")),
    )


def extract_events(raw: DataFrame, programs: Programs) -> DataFrame:
    """Events of the indexed programs, numbered per transaction.

    Routing happens inside each transaction's candidate array before it is
    exploded, so ``event_index`` (0-based order of the kept events) needs no
    window and no shuffle.  Columns: signature, slot, blockTime, event_index,
    program_id, event, payload (bytes after the discriminator), line.
    """
    base = raw.select("signature", "slot", "blockTime", "meta").where(F.col("meta.logMessages").isNotNull())
    return explode_events(base.select("signature", "slot", "blockTime", events_col(programs).alias("events"))).distinct()


def events_col(programs: Programs) -> Column:
    """Array of the events of one transaction, in log order."""
    rmap = routing_map(programs, "event")

    def routed(c: Column) -> Column:
        blob = base64_bytes(c["data"])
        disc = F.when(F.length(blob) >= 8, F.lower(F.hex(F.substring(blob, 1, 8))))
        return F.struct(
            c["line"].alias("line"), c["program"].alias("program_id"),
            F.try_element_at(rmap, F.concat(c["program"], F.lit(":"), disc)).alias("event"),
            blob.alias("blob"),
        )

    return F.filter(F.transform(_fold_logs(F.col("meta.logMessages"), programs.ids), routed), lambda e: e["event"].isNotNull())


def explode_events(transactions: DataFrame) -> DataFrame:
    """One row per event of the column ``events``."""
    return transactions.select("signature", "slot", "blockTime", F.posexplode("events").alias("event_index", "e")).select(
        "signature", "slot", "blockTime",
        F.col("event_index").cast("int").alias("event_index"),
        F.col("e.program_id").alias("program_id"), F.col("e.event").alias("event"),
        F.expr("substring(e.blob, 9)").alias("payload"),
        F.col("e.line").alias("line"),
    )
