"""Typed rows per instruction, event and account type.

Routed rows of one object are decoded with the expression compiler in
:mod:`chainsift.functions.borsh`; the result is one flat table per object
with the layout of its generated table.  Rows whose fields do not decode
fully are dropped here and reported by the reject jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.borsh import finalize
from chainsift.functions.borsh_sql import struct_sql
from chainsift.functions.names import clean_name
from chainsift.operators.transactions import block_time_col
from chainsift.plans.program import ObjectSpec, Programs


def field_columns(struct_col: str, obj: ObjectSpec, programs: Programs) -> list:
    """Final field columns (keys as base58, wide integers as text), named as
    in the object's generated table."""
    def build() -> list:
        types = programs.by_id[obj.program_id].types
        return [finalize(typ, F.col(struct_col)[clean_name(name)], types).alias(out)
                for (name, typ), out in zip(obj.fields, obj.field_columns)]

    return _memo(programs, _key(obj, "fields", struct_col), build)


def _memo(programs: Programs, key: tuple, build):
    """Column expressions are immutable descriptions; a decoder built once
    for an object is reused as long as its ``programs`` live."""
    if key not in programs.built:
        programs.built[key] = build()
    return programs.built[key]


def _key(obj: ObjectSpec, *parts) -> tuple:
    return (obj.program_id, obj.kind, obj.name, *parts)


def packed_column(column: str, obj: ObjectSpec, programs: Programs) -> Column:
    """struct<v: decoded fields, n: end offset, ok> decoded from the binary
    column ``column``; the decoder is compiled once per object to one SQL
    expression and reused by every job of the session."""
    types = programs.by_id[obj.program_id].types
    return _memo(programs, _key(obj, "packed", column), lambda: F.expr(struct_sql(obj.fields, types, column)))


def with_decoded(df: DataFrame, payload: str, obj: ObjectSpec, programs: Programs) -> DataFrame:
    """Adds ``_dec`` (decoded struct) and ``_ok``, decoding the payload once."""
    packed = packed_column(payload, obj, programs)
    return (
        df.withColumn("_res", packed)
        .withColumn("_dec", F.col("_res.v"))
        .withColumn("_ok", F.col(payload).isNotNull() & F.coalesce(F.col("_res.ok"), F.lit(False)))
        .drop("_res")
    )


def instruction_table(routed: DataFrame, obj: ObjectSpec, programs: Programs, keep_failed: bool = False,
                      keep: tuple = ()) -> DataFrame:
    """Decoded rows of one instruction: signature, instruction_index, slot,
    block_time, ``acc_*`` (definition account names zipped with the call's
    accounts by position), then the typed arguments and the columns ``keep``."""
    rows = routed.where((F.col("program_id") == obj.program_id) & (F.col("instruction") == obj.name))
    rows = with_decoded(rows, "payload", obj, programs)
    if not keep_failed:
        rows = rows.where(F.col("_ok"))
    accounts = [F.get(F.col("accounts"), i).alias(c) for i, c in enumerate(obj.account_columns)]
    out = rows.select(
        "signature", "instruction_index", "slot", block_time_col(F.col("blockTime")).alias("block_time"),
        *accounts, *field_columns("_dec", obj, programs), *(["_ok"] if keep_failed else []), *keep,
    )
    return out


def event_table(events: DataFrame, obj: ObjectSpec, programs: Programs, keep_failed: bool = False) -> DataFrame:
    """Decoded rows of one event: signature, event_index, slot, block_time, fields."""
    rows = events.where((F.col("program_id") == obj.program_id) & (F.col("event") == obj.name))
    rows = with_decoded(rows, "payload", obj, programs)
    if not keep_failed:
        rows = rows.where(F.col("_ok"))
    return rows.select(
        "signature", "event_index", "slot", block_time_col(F.col("blockTime")).alias("block_time"),
        *field_columns("_dec", obj, programs), *(["_ok"] if keep_failed else []),
    )


def account_payload_col() -> Column:
    return F.when(F.length("data") >= 8, F.expr("substring(data, 9)"))


def account_rows(observations: DataFrame, obj: ObjectSpec, programs: Programs) -> DataFrame:
    """Observations decoded as account type ``obj`` (discriminator must match,
    fields must decode fully).  Input: raw account observations."""
    rows = observations.where(
        (F.col("owner") == obj.program_id)
        & ~F.col("executable")
        & (F.lower(F.hex(F.substring("data", 1, 8))) == obj.discriminator)
    ).withColumn("_payload", account_payload_col())
    rows = with_decoded(rows, "_payload", obj, programs).where(F.col("_ok"))
    return rows.select(
        "pubkey", "slot", "source_kind", "signature", "lamports", "owner",
        *field_columns("_dec", obj, programs),
    )


def classify_accounts(observations: DataFrame, programs: Programs) -> DataFrame:
    """Adds ``account_type``: the first account type of the owning program, in
    definition order, whose discriminator matches and whose fields decode
    fully; null for executable rows and rows no type decodes.  Also adds
    ``reason`` (``short_payload`` / ``unknown_discriminator``) for rows
    without a type, and ``_acc<i>`` (the decoded struct of type i, null
    unless its discriminator matches) so later steps do not decode again."""
    disc = F.lower(F.hex(F.substring("data", 1, 8)))
    payload = account_payload_col()
    objs = programs.objects("account")
    matches = [(F.col("owner") == o.program_id) & (disc == o.discriminator) & ~F.col("executable") for o in objs]
    staged = observations.select(
        "*", *[F.when(m, payload).alias(f"_pl{i}") for i, m in enumerate(matches)]
    )
    decoded = staged.select(
        "*", *[packed_column(f"_pl{i}", o, programs).alias(f"_acc{i}") for i, o in enumerate(objs)]
    ).drop(*[f"_pl{i}" for i in range(len(objs))])
    choice = None
    for i, o in enumerate(objs):
        cond = F.coalesce(F.col(f"_acc{i}.ok"), F.lit(False)) & F.col(f"_acc{i}").isNotNull()
        choice = F.when(cond, F.lit(o.name)) if choice is None else choice.when(cond, F.lit(o.name))
    account_type = (choice.otherwise(F.lit(None).cast("string")) if choice is not None
                    else F.lit(None).cast("string"))
    matched_any = F.lit(False)
    for m in matches:
        matched_any = matched_any | F.coalesce(m, F.lit(False))
    typed = decoded.select("*", account_type.alias("account_type"))
    return typed.select(
        "*",
        F.when(F.col("account_type").isNotNull() | F.col("executable"), F.lit(None).cast("string"))
        .when(F.length("data") < 8, F.lit("short_payload"))
        .when(matched_any, F.lit("short_payload"))
        .otherwise(F.lit("unknown_discriminator")).alias("reason"),
    )


def render_accounts(classified: DataFrame, programs: Programs) -> DataFrame:
    """Adds ``fields_json`` to the output of :func:`classify_accounts` (keys
    rendered in base58 only for the rows of their own type) and drops the
    per-type decode columns."""
    objs = programs.objects("account")

    def build_finals() -> list:
        finals = []
        for i, o in enumerate(objs):
            mine = F.col("account_type") == o.name
            types = programs.by_id[o.program_id].types
            parts = [finalize(t, F.when(mine, F.col(f"_acc{i}.v")[clean_name(n)]), types).alias(clean_name(n))
                     for n, t in o.fields]
            finals.append(F.struct(*parts).alias(f"_fin{i}") if parts else F.lit(None).alias(f"_fin{i}"))
        return finals

    def build_json():
        expr = None
        for i, o in enumerate(objs):
            js = fields_json(o, programs, f"_fin{i}")
            cond = F.col("account_type") == o.name
            expr = F.when(cond, js) if expr is None else expr.when(cond, js)
        return expr

    finals = _memo(programs, ("render-finals",), build_finals)
    staged = classified.select("*", *finals)
    expr = _memo(programs, ("render-json",), build_json)
    drop = [f"_acc{i}" for i in range(len(objs))] + [f"_fin{i}" for i in range(len(objs))]
    out = staged.select("*", (expr if expr is not None else F.lit(None).cast("string")).alias("fields_json"))
    return out.drop(*drop)


def table_fields_json(obj: ObjectSpec, programs: Programs) -> Column:
    """Compact JSON object text of the fields of a row of the object's table."""
    from chainsift.functions.jsonview import json_object

    fields = [(name, kind, F.col(column)) for (name, kind), column in zip(obj.fields, obj.field_columns)]
    return json_object(fields, programs.by_id[obj.program_id].types)


def fields_json(obj: ObjectSpec, programs: Programs, struct_col: str = "_fin") -> Column:
    """Compact JSON object text of the decoded fields, in definition order,
    with the field names as written (see :mod:`chainsift.functions.jsonview`)."""
    from chainsift.functions.jsonview import json_object

    types = programs.by_id[obj.program_id].types
    return json_object([(name, typ, F.col(struct_col)[clean_name(name)]) for name, typ in obj.fields], types)
