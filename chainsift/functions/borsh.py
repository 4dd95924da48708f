"""Borsh layouts: type rules, widths, column types and final conversions.

A definition's instruction arguments, event fields and account fields are
laid out back to back in little-endian Borsh encoding:

* fixed-width integers, ``bool`` (one byte, 0 or 1), 32-byte public keys
* ``string`` / ``bytes``: u32 byte length, then the bytes (UTF-8 for strings)
* ``option<T>``: one tag byte (0 none, 1 some) then T; ``coption<T>``: u32 tag
* ``vec<T>``: u32 count then the elements; ``array [T, N]``: N elements, no prefix
* ``defined`` struct: its fields in order; ``defined`` enum: u8 variant index,
  then the variant's fields

This module holds the driver-side type rules (dialect merge, widths, column
types) and :func:`finalize`, which turns raw key bytes and wide-integer hex
into base58 / decimal text at every level of a value.  The decoder itself is
compiled to Spark SQL by :mod:`chainsift.functions.borsh_sql`.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chainsift.functions.base58 import b58encode, b58encode_batch, b58encode_bytes

FIXED_WIDTH = {
    "bool": 1, "u8": 1, "i8": 1, "u16": 2, "i16": 2, "u32": 4, "i32": 4,
    "u64": 8, "i64": 8, "u128": 16, "i128": 16, "u256": 32, "i256": 32,
    "f32": 4, "f64": 8, "publicKey": 32,
}
WIDE_INTS = ("u128", "i128", "u256", "i256")


# --------------------------------------------------------------------------
# type helpers (driver side, on the collected catalogue)
# --------------------------------------------------------------------------

def normalize_type(t: Any) -> Any:
    """Merge the two definition dialects: ``pubkey`` -> ``publicKey``,
    ``{"defined": {"name": X}}`` -> ``{"defined": X}``, recursively."""
    if isinstance(t, str):
        return "publicKey" if t == "pubkey" else t
    if isinstance(t, dict):
        if "vec" in t:
            return {"vec": normalize_type(t["vec"])}
        if "option" in t:
            return {"option": normalize_type(t["option"])}
        if "coption" in t:
            return {"coption": normalize_type(t["coption"])}
        if "array" in t and isinstance(t["array"], list) and len(t["array"]) == 2:
            return {"array": [normalize_type(t["array"][0]), t["array"][1]]}
        if "defined" in t:
            d = t["defined"]
            if isinstance(d, dict) and isinstance(d.get("name"), str):
                return {"defined": d["name"]}
            return {"defined": d}
    return t


def defined_name(t: Any) -> str | None:
    if isinstance(t, dict) and "defined" in t:
        d = t["defined"]
        if isinstance(d, str):
            return d
        if isinstance(d, dict) and isinstance(d.get("name"), str):
            return d["name"]
    return None


@dataclass
class TypeDefs:
    """Named ``types`` of one definition: name -> {"kind": ..., ...}."""

    defs: dict

    def resolve(self, name: str) -> dict | None:
        entry = self.defs.get(name)
        return entry if isinstance(entry, dict) else None

    def enum_variants(self, name: str) -> list | None:
        entry = self.resolve(name)
        if entry and entry.get("kind") == "enum":
            return [v.get("name") for v in entry.get("variants", []) or []]
        return None

    def struct_fields(self, name: str) -> list | None:
        entry = self.resolve(name)
        if entry and entry.get("kind") == "struct" and isinstance(entry.get("fields"), list):
            return entry["fields"]
        return None


def spark_type_text(t: Any, types: TypeDefs) -> str:
    """Column type of a field in its generated table."""
    from chainsift.functions.names import clean_name

    t = normalize_type(t)
    if isinstance(t, str):
        return {
            "bool": "boolean", "u8": "smallint", "i8": "smallint", "i16": "smallint",
            "u16": "int", "i32": "int", "u32": "bigint", "u64": "decimal(20,0)", "i64": "decimal(20,0)",
            "u128": "string", "i128": "string", "u256": "string", "i256": "string",
            "f32": "double", "f64": "double", "string": "string", "bytes": "binary", "publicKey": "string",
        }.get(t, "string")
    if isinstance(t, dict):
        if "option" in t:
            return spark_type_text(t["option"], types)
        if "coption" in t:
            return spark_type_text(t["coption"], types)
        if "vec" in t:
            return f"array<{spark_type_text(t['vec'], types)}>"
        if "array" in t and isinstance(t["array"], list) and len(t["array"]) == 2:
            return f"array<{spark_type_text(t['array'][0], types)}>"
        name = defined_name(t)
        if name is not None:
            entry = types.resolve(name)
            if entry is None:
                return "string"
            if entry.get("kind") == "enum":
                return "string"
            if entry.get("kind") == "struct":
                parts = [
                    f"{clean_name(str(f.get('name')))}:{spark_type_text(f.get('type'), types)}"
                    for f in entry.get("fields", []) or []
                ]
                return f"struct<{','.join(parts)}>"
            return "string"
    return "string"


def _inner_type_text(t: Any, types: TypeDefs) -> str:
    """Type of the value inside the decode tree (before :func:`finalize`)."""
    from chainsift.functions.names import clean_name

    t = normalize_type(t)
    if isinstance(t, str):
        if t == "publicKey":
            return "binary"
        return spark_type_text(t, types)
    if isinstance(t, dict):
        if "option" in t:
            return _inner_type_text(t["option"], types)
        if "coption" in t:
            return _inner_type_text(t["coption"], types)
        if "vec" in t:
            return f"array<{_inner_type_text(t['vec'], types)}>"
        if "array" in t and isinstance(t["array"], list):
            return f"array<{_inner_type_text(t['array'][0], types)}>"
        name = defined_name(t)
        if name is not None:
            def struct_of(fields: list) -> str:
                parts = [f"`{clean_name(str(n))}`:{_inner_type_text(kind, types)}" for n, kind in fields]
                return f"struct<{','.join(parts)}>"

            fields = types.struct_fields(name)
            if fields is not None:
                return struct_of([(f.get("name"), f.get("type")) for f in fields])
            data = data_variants(name, types)
            if data:
                return f"struct<variant:string,{','.join(f'data{i}:{struct_of(pairs)}' for i, (_, pairs) in data.items())}>"
    return "string"


def variant_fields(variant: dict) -> list:
    """(name, type) of the fields of an enum's variant; unnamed ones are
    named by their position."""
    fields = variant.get("fields") or []
    return [(f["name"], f["type"]) if isinstance(f, dict) and "name" in f else (str(k), f) for k, f in enumerate(fields)]


def data_variants(name: str, types: TypeDefs) -> dict:
    """Variants of an enum that carry data: position -> (name, fields)."""
    entry = types.resolve(name)
    variants = (entry.get("variants") or []) if entry and entry.get("kind") == "enum" else []
    return {i: (v.get("name"), variant_fields(v)) for i, v in enumerate(variants) if v.get("fields")}


def static_width(t: Any, types: TypeDefs) -> int | None:
    """Byte width when it does not depend on the data, else None."""
    t = normalize_type(t)
    if isinstance(t, str):
        return FIXED_WIDTH.get(t)
    if isinstance(t, dict):
        if "array" in t and isinstance(t["array"], list) and len(t["array"]) == 2:
            w = static_width(t["array"][0], types)
            n = t["array"][1]
            return w * n if (w is not None and isinstance(n, int)) else None
        name = defined_name(t)
        if name is not None:
            entry = types.resolve(name)
            if entry is None:
                return None
            if entry.get("kind") == "enum":
                variants = entry.get("variants", []) or []
                return 1 if all(not v.get("fields") for v in variants) else None
            fields = types.struct_fields(name)
            if fields is None:
                return None
            total = 0
            for f in fields:
                w = static_width(f.get("type"), types)
                if w is None:
                    return None
                total += w
            return total
    return None


def min_width(t: Any, types: TypeDefs) -> int:
    """Smallest possible encoded width (at least 1 for bounds checks)."""
    t = normalize_type(t)
    w = static_width(t, types)
    if w is not None:
        return max(w, 1) if w else 0
    if isinstance(t, str):
        return 4 if t in ("string", "bytes") else 1
    if isinstance(t, dict):
        if "vec" in t:
            return 4
        if "option" in t:
            return 1
        if "coption" in t:
            return 4
        if "array" in t and isinstance(t["array"], list) and len(t["array"]) == 2:
            return min_width(t["array"][0], types) * int(t["array"][1])
        name = defined_name(t)
        fields = types.struct_fields(name) if name else None
        if fields is not None:
            return sum(min_width(f.get("type"), types) for f in fields)
    return 1


# --------------------------------------------------------------------------
# post-processing outside lambdas: keys to base58, wide integers to decimal
# --------------------------------------------------------------------------

def text_rule(t: Any, types: TypeDefs) -> Any:
    """What :func:`finalize` has to convert in a value of type ``t``: ``key``,
    ``signed`` or ``unsigned``, ``[rule]`` for the elements of a list,
    ``{field: rule}`` for those of a struct, :class:`VariantText` for an enum
    with data, or None for nothing."""
    from chainsift.functions.names import clean_name

    t = normalize_type(t)
    if t == "publicKey":
        return "key"
    if isinstance(t, str):
        return ("signed" if t.startswith("i") else "unsigned") if t in WIDE_INTS else None
    if not isinstance(t, dict):
        return None
    for tagged in ("option", "coption"):
        if tagged in t:
            return text_rule(t[tagged], types)
    if "vec" in t or isinstance(t.get("array"), list):
        rule = text_rule(t["vec"] if "vec" in t else t["array"][0], types)
        return [rule] if rule else None
    name = defined_name(t)
    if name and data_variants(name, types):
        return VariantText(name, types)
    fields = (types.struct_fields(name) if name else None) or []
    rules = {clean_name(str(f.get("name"))): text_rule(f.get("type"), types) for f in fields}
    return {field: rule for field, rule in rules.items() if rule} or None


def _wide_text(hex_digits: str | None, signed: bool) -> str | None:
    if hex_digits is None:
        return None
    value = int(hex_digits, 16)
    bits = len(hex_digits) * 4
    if signed and value >= 1 << (bits - 1):
        value -= 1 << bits
    return str(value)


def plain_value(t: Any, value: Any, types: TypeDefs) -> Any:
    """A decoded value as what its JSON text holds: the same rules as in
    :mod:`chainsift.functions.jsonview`, for values inside enums."""
    from chainsift.functions.names import clean_name

    t = normalize_type(t)
    if value is None or t in ("bool", "string"):
        return value
    if t == "publicKey":
        return b58encode_bytes(value)
    if t == "bytes":
        return "\\x" + value.hex()
    if t in ("f32", "f64"):
        return None if not math.isfinite(value) else int(value) if value == int(value) and abs(value) < 1e15 else value
    if isinstance(t, str):
        number = int(_wide_text(value, t.startswith("i")) if t in WIDE_INTS else value)
        return number if abs(number) < 1 << 53 else str(number)
    for tagged in ("option", "coption"):
        if tagged in t:
            return plain_value(t[tagged], value, types)
    if "vec" in t or "array" in t:
        return [plain_value(t["vec"] if "vec" in t else t["array"][0], x, types) for x in value]

    def members(fields: list, row: dict) -> dict:
        return {str(name): plain_value(kind, row[clean_name(str(name))], types) for name, kind in fields}

    name = defined_name(t)
    fields = types.struct_fields(name)
    if fields is not None:
        return members([(f.get("name"), f.get("type")) for f in fields], value)
    for i, (variant, pairs) in data_variants(name, types).items():
        if value["variant"] == variant:
            return {variant: members(pairs, value[f"data{i}"])}
    return value["variant"] if isinstance(value, dict) else value


@dataclass
class VariantText:
    """Text of an enum with data: the variant's name, or a JSON object of it
    and its fields, named as written."""

    name: str
    types: TypeDefs

    def __call__(self, value: dict | None) -> str | None:
        plain = plain_value({"defined": self.name}, value, self.types)
        return json.dumps(plain, ensure_ascii=False, separators=(",", ":")) if isinstance(plain, dict) else plain


def as_text(values: pa.Array, rule: Any) -> pa.Array:
    """Apply a rule of :func:`text_rule` to a column of values."""
    if rule is None:
        return values
    if isinstance(rule, VariantText):
        return pa.array(map(rule, values.to_pylist()), pa.string())
    if rule == "key":
        return pa.array(b58encode_batch(values.to_pylist()), pa.string())
    if isinstance(rule, str):
        return pa.array([_wide_text(x, rule == "signed") for x in values.to_pylist()], pa.string())
    if isinstance(rule, list):
        offsets = pa.array(values.offsets.to_numpy())
        return pa.ListArray.from_arrays(offsets, as_text(values.values, rule[0]), mask=values.is_null())
    names = [field.name for field in values.type]
    columns = [as_text(values.field(k), rule.get(name)) for k, name in enumerate(names)]
    return pa.StructArray.from_arrays(columns, names, mask=values.is_null())


def finalize(t: Any, col: Column, types: TypeDefs) -> Column:
    """Turn the decode tree's raw key bytes and wide-integer hex into text."""
    rule = text_rule(t, types)
    if rule is None:
        return col
    if rule == "key":
        return b58encode(col)

    def convert(values: pa.Array) -> pa.Array:
        return as_text(values, rule)

    return arrow_udf(convert, spark_type_text(t, types))(col)
