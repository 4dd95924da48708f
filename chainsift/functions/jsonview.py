"""Render decoded values as JSON text, the way the indexer shows them.

Integers below 2^53 in magnitude are JSON numbers and larger ones decimal
strings (so no consumer loses precision), keys are base58 strings, enums
their variant name, options null or the value, vectors and arrays JSON
arrays, bytes the string ``\\x`` + lowercase hex, strings JSON-escaped with
non-ASCII characters kept as they are.  Built from column expressions only.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainsift.functions.borsh import TypeDefs, defined_name, normalize_type
from chainsift.functions.names import clean_name

TWO_POW_53 = "9007199254740992"


def json_string(c: Column) -> Column:
    """JSON string literal of a text column (escaped, non-ASCII kept)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


def _integer_text(text: Column) -> Column:
    """Decimal text as a JSON number below 2^53 in magnitude, else a string."""
    digits = F.regexp_replace(text, r"^-", "")
    small = (F.length(digits) < F.lit(len(TWO_POW_53))) | (
        (F.length(digits) == F.lit(len(TWO_POW_53))) & (digits < F.lit(TWO_POW_53))
    )
    return F.when(small, text).otherwise(F.concat(F.lit('"'), text, F.lit('"')))


def _float_text(c: Column) -> Column:
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return (
        F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit("null"))
        .when(whole, c.cast("bigint").cast("string"))
        .otherwise(c.cast("string"))
    )


def render(t: Any, c: Column, types: TypeDefs) -> Column:
    """JSON text of one value (null stays SQL null; callers write ``null``)."""
    t = normalize_type(t)
    if isinstance(t, str):
        if t == "bool":
            return F.when(c, F.lit("true")).when(~c, F.lit("false"))
        if t in ("u8", "i8", "u16", "i16", "u32", "i32"):
            return c.cast("string")
        if t in ("u64", "i64", "u128", "i128", "u256", "i256"):
            return _integer_text(c.cast("string"))
        if t in ("f32", "f64"):
            return _float_text(c)
        if t == "bytes":
            return F.concat(F.lit('"\\\\x'), F.lower(F.hex(c)), F.lit('"'))
        return json_string(c.cast("string"))
    if isinstance(t, dict):
        if "option" in t:
            return render(t["option"], c, types)
        if "coption" in t:
            return render(t["coption"], c, types)
        elem = t.get("vec") if "vec" in t else (t["array"][0] if "array" in t and isinstance(t["array"], list) else None)
        if elem is not None:
            inner = F.transform(c, lambda x: F.coalesce(render(elem, x, types), F.lit("null")))
            return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(inner, ","), F.lit("]")))
        name = defined_name(t)
        if name is not None:
            entry = types.resolve(name)
            if entry is not None and entry.get("kind") == "enum":
                return F.when(c.startswith("{"), c).otherwise(json_string(c))
            fields = types.struct_fields(name)
            if fields is not None:
                parts = [(f.get("name"), f.get("type"), c[clean_name(str(f.get("name")))]) for f in fields]
                return F.when(c.isNotNull(), json_object(parts, types))
    return json_string(c.cast("string"))


def json_object(parts: list, types: TypeDefs) -> Column:
    """``{"name":value,...}`` from (name as written, type, column) triples."""
    pieces = []
    for i, (name, typ, col) in enumerate(parts):
        key = json.dumps(str(name), ensure_ascii=False)
        prefix = ("," if i else "") + key + ":"
        pieces.append(F.lit(prefix))
        pieces.append(F.coalesce(render(typ, col, types), F.lit("null")))
    if not pieces:
        return F.lit("{}")
    return F.concat(F.lit("{"), *pieces, F.lit("}"))
