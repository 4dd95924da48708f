"""Borsh layouts compiled to one Spark SQL expression per object.

The same layout rules as :mod:`chainsift.functions.borsh`, written out as SQL
text and parsed once with ``expr``: building a decoder then costs one call
into the JVM instead of one per expression node.  The result of
:func:`struct_sql` is ``named_struct('v', <fields>, 'n', <end offset>,
'ok', <decoded fully>)``.

Offsets are ``base + constant``; every field whose width depends on the
data is bound once with a one-element ``transform`` (``let``), so the text
grows linearly with the number of fields.  Public keys stay 32 raw bytes and
wide integers little-endian hex; :func:`chainsift.functions.borsh.finalize`
converts them afterwards.
"""

from __future__ import annotations

import itertools
from typing import Any

from chainsift.functions.borsh import (
    FIXED_WIDTH,
    WIDE_INTS,
    TypeDefs,
    _inner_type_text,
    defined_name,
    min_width,
    normalize_type,
    static_width,
    variant_fields,
)
from chainsift.functions.names import clean_name


def _lit(text: str) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


class _Off:
    def __init__(self, base: str | None = None, const: int = 0):
        self.base, self.const = base, const

    def sql(self) -> str:
        if self.base is None:
            return f"CAST({self.const} AS BIGINT)"
        return f"({self.base} + {self.const})" if self.const else self.base

    def plus(self, k: int) -> "_Off":
        return _Off(self.base, self.const + k)


class _Dec:
    """value / next offset / ok, or one packed struct expression."""

    def __init__(self, value: str, nxt: _Off, ok: str, packed: str | None = None):
        self.value, self.next, self.ok, self.packed = value, nxt, ok, packed

    @property
    def simple(self) -> bool:
        return self.packed is None

    def pack(self) -> str:
        if self.packed is not None:
            return self.packed
        return f"named_struct('v', {self.value}, 'n', {self.next.sql()}, 'ok', {self.ok})"


def _packed(expr: str) -> _Dec:
    return _Dec(f"{expr}.v", _Off(f"{expr}.n"), f"coalesce({expr}.ok, false)", packed=expr)


class SqlLayoutCompiler:
    def __init__(self, types: TypeDefs, payload: str):
        self.types = types
        self.b = payload
        self.L = f"CAST(length({payload}) AS BIGINT)"
        self._names = itertools.count()

    def var(self) -> str:
        return f"_bv{next(self._names)}"

    def let(self, value: str, body) -> str:
        x = self.var()
        return f"transform(array({value}), {x} -> {body(x)})[0]"

    # -- primitives ---------------------------------------------------------
    def avail(self, off: _Off, width: int | str) -> str:
        return f"({off.sql()} + {width} <= {self.L})"

    def hex_le(self, off: _Off, width: int) -> str:
        h = f"hex(substring({self.b}, CAST({off.sql()} + 1 AS INT), {width}))"
        if width == 1:
            return h
        return self.let(h, lambda x: "concat(" + ", ".join(
            f"substring({x}, {2 * (width - 1 - i) + 1}, 2)" for i in range(width)) + ")")

    def uint(self, off: _Off, width: int) -> str:
        typ = "DECIMAL(20,0)" if width == 8 else "BIGINT"
        return f"CASE WHEN {self.avail(off, width)} THEN CAST(conv({self.hex_le(off, width)}, 16, 10) AS {typ}) END"

    def sint(self, off: _Off, width: int) -> str:
        if width == 8:
            return (f"CASE WHEN {self.avail(off, 8)} THEN "
                    f"CAST(conv({self.hex_le(off, 8)}, 16, -10) AS DECIMAL(20,0)) END")
        half = 1 << (8 * width - 1)
        u = f"CAST(conv({self.hex_le(off, width)}, 16, 10) AS BIGINT)"
        return (f"CASE WHEN {self.avail(off, width)} THEN "
                + self.let(u, lambda x: f"CASE WHEN {x} >= {half} THEN {x} - {2 * half} ELSE {x} END") + " END")

    def floating(self, off: _Off, width: int) -> str:
        exp_bits, man_bits = (8, 23) if width == 4 else (11, 52)
        bias = (1 << (exp_bits - 1)) - 1
        bits = f"CAST(conv({self.hex_le(off, width)}, 16, {-10 if width == 8 else 10}) AS BIGINT)"

        def build(x: str) -> str:
            sign = f"(shiftrightunsigned({x}, {width * 8 - 1}) & 1)"
            expo = f"CAST(shiftright({x}, {man_bits}) & {(1 << exp_bits) - 1} AS INT)"
            mant = f"CAST({x} & {(1 << man_bits) - 1} AS DOUBLE)"
            frac = f"({mant} / {float(2 ** man_bits)!r})"
            mag = (f"CASE WHEN {expo} = 0 THEN {frac} * pow(2.0, {1 - bias}) "
                   f"WHEN {expo} = {(1 << exp_bits) - 1} THEN CASE WHEN {mant} = 0 THEN double('inf') "
                   f"ELSE double('NaN') END "
                   f"ELSE (1.0 + {frac}) * pow(2.0, CAST({expo} - {bias} AS DOUBLE)) END")
            return f"CASE WHEN {sign} = 1 THEN -({mag}) ELSE {mag} END"

        return f"CASE WHEN {self.avail(off, width)} THEN {self.let(bits, build)} END"

    def primitive(self, t: str, off: _Off) -> _Dec:
        if t == "bool":
            byte = self.uint(off, 1)
            return _Dec(f"({byte} = 1)", off.plus(1), f"coalesce({byte} IN (0, 1), false)")
        if t in ("u8", "u16", "u32", "u64"):
            w = FIXED_WIDTH[t]
            typ = {1: "SMALLINT", 2: "INT", 4: "BIGINT", 8: "DECIMAL(20,0)"}[w]
            return _Dec(f"CAST({self.uint(off, w)} AS {typ})", off.plus(w), self.avail(off, w))
        if t in ("i8", "i16", "i32", "i64"):
            w = FIXED_WIDTH[t]
            typ = {1: "SMALLINT", 2: "SMALLINT", 4: "INT", 8: "DECIMAL(20,0)"}[w]
            return _Dec(f"CAST({self.sint(off, w)} AS {typ})", off.plus(w), self.avail(off, w))
        if t in WIDE_INTS:
            w = FIXED_WIDTH[t]
            return _Dec(f"CASE WHEN {self.avail(off, w)} THEN lower({self.hex_le(off, w)}) END", off.plus(w),
                        self.avail(off, w))
        if t in ("f32", "f64"):
            w = FIXED_WIDTH[t]
            return _Dec(self.floating(off, w), off.plus(w), self.avail(off, w))
        if t == "publicKey":
            ok = self.avail(off, 32)
            return _Dec(f"CASE WHEN {ok} THEN substring({self.b}, CAST({off.sql()} + 1 AS INT), 32) END",
                        off.plus(32), ok)
        if t in ("string", "bytes"):
            n = f"coalesce({self.uint(off, 4)}, CAST(0 AS BIGINT))"

            def body(x: str) -> str:
                fits = f"({self.avail(off, 4)} AND {off.sql()} + 4 + {x} <= {self.L})"
                raw = f"CASE WHEN {fits} THEN substring({self.b}, CAST({off.sql()} + 5 AS INT), CAST({x} AS INT)) END"
                if t == "string":
                    ok = f"coalesce({fits} AND is_valid_utf8(CAST({raw} AS STRING)), false)"
                    value = f"CASE WHEN {ok} THEN CAST({raw} AS STRING) END"
                else:
                    ok = f"coalesce({fits}, false)"
                    value = raw
                nxt = f"CASE WHEN {ok} THEN {off.sql()} + 4 + {x} ELSE {self.L} + 1 END"
                return f"named_struct('v', {value}, 'n', {nxt}, 'ok', {ok})"

            return _packed(self.let(n, body))
        return _Dec("CAST(NULL AS STRING)", off, "false")

    # -- composites ---------------------------------------------------------
    def decode(self, t: Any, off: _Off) -> _Dec:
        t = normalize_type(t)
        if isinstance(t, str):
            return self.primitive(t, off)
        if isinstance(t, dict):
            if "option" in t:
                return self.option(t["option"], off, 1)
            if "coption" in t:
                return self.option(t["coption"], off, 4)
            if "vec" in t:
                return self.vec(t["vec"], off)
            if "array" in t and isinstance(t["array"], list) and len(t["array"]) == 2:
                return self.array(t["array"][0], int(t["array"][1]), off)
            name = defined_name(t)
            if name is not None:
                entry = self.types.resolve(name)
                if entry is not None and entry.get("kind") == "enum":
                    return self.enum(entry.get("variants", []) or [], off)
                fields = self.types.struct_fields(name)
                if fields is not None:
                    return self.fields([(f.get("name"), f.get("type")) for f in fields], off)
        return _Dec("CAST(NULL AS STRING)", off, "false")

    def option(self, inner: Any, off: _Off, tag_width: int) -> _Dec:
        tag = self.uint(off, tag_width)
        some = self.decode(inner, off.plus(tag_width))

        def body(s: str) -> str:
            ok = f"coalesce(coalesce({tag} IN (0, 1), false) AND ({tag} = 0 OR {s}.ok), false)"
            nxt = (f"CASE WHEN NOT {ok} THEN {self.L} + 1 WHEN {tag} = 1 THEN {s}.n "
                   f"ELSE {off.sql()} + {tag_width} END")
            return f"named_struct('v', CASE WHEN {tag} = 1 THEN {s}.v END, 'n', {nxt}, 'ok', {ok})"

        return _packed(self.let(some.pack(), body))

    def elements(self, elem: Any, count: str, start: _Off) -> str:
        """struct<v, n, ok> of ``count`` consecutive elements."""
        w = static_width(elem, self.types)
        empty = "CAST(array() AS ARRAY<BIGINT>)"
        seq = f"CASE WHEN {count} > 0 THEN sequence(CAST(0 AS BIGINT), {count} - 1) ELSE {empty} END"
        if w is not None:
            fits = f"({start.sql()} + {count} * {w} <= {self.L})"
            i = self.var()
            d = self.decode(elem, _Off(f"({start.sql()} + {i} * {w})"))
            per = f"transform(CASE WHEN {fits} THEN {seq} ELSE {empty} END, {i} -> named_struct('v', {d.value}, " \
                  f"'ok', {d.ok}))"

            def finish(arr: str) -> str:
                e1, e2 = self.var(), self.var()
                ok = f"coalesce({fits} AND forall({arr}, {e1} -> {e1}.ok), false)"
                return (f"named_struct('v', CASE WHEN {ok} THEN transform({arr}, {e2} -> {e2}.v) END, "
                        f"'n', CASE WHEN {ok} THEN {start.sql()} + {count} * {w} ELSE {self.L} + 1 END, 'ok', {ok})")

            return self.let(per, finish)
        inner_type = _inner_type_text(elem, self.types)
        smallest = max(min_width(elem, self.types), 1)
        plausible = f"({start.sql()} + {count} * {smallest} <= {self.L})"
        init = (f"CAST(named_struct('n', {start.sql()}, 'ok', true, 'vals', array()) AS "
                f"STRUCT<n: BIGINT, ok: BOOLEAN, vals: ARRAY<{inner_type}>>)")
        acc, idx = self.var(), self.var()
        d = self.decode(elem, _Off(f"{acc}.n"))

        def body(r: str) -> str:
            good = f"coalesce({acc}.ok AND {r}.ok, false)"
            return (f"named_struct('n', CASE WHEN {good} THEN {r}.n ELSE {self.L} + 1 END, 'ok', {good}, "
                    f"'vals', concat({acc}.vals, array(CAST({r}.v AS {inner_type}))))")

        step = self.let(d.pack(), body)
        folded = f"aggregate(CASE WHEN {plausible} THEN {seq} ELSE {empty} END, {init}, ({acc}, {idx}) -> {step})"

        def finish_var(f: str) -> str:
            ok = f"coalesce({plausible} AND {f}.ok, false)"
            return (f"named_struct('v', CASE WHEN {ok} THEN {f}.vals END, "
                    f"'n', CASE WHEN {ok} THEN {f}.n ELSE {self.L} + 1 END, 'ok', {ok})")

        return self.let(folded, finish_var)

    def vec(self, elem: Any, off: _Off) -> _Dec:
        count = f"coalesce({self.uint(off, 4)}, CAST(0 AS BIGINT))"

        def body(c: str) -> str:
            res = self.elements(elem, c, off.plus(4))

            def fin(r: str) -> str:
                ok = f"coalesce({self.avail(off, 4)} AND {r}.ok, false)"
                return (f"named_struct('v', CASE WHEN {ok} THEN {r}.v END, "
                        f"'n', CASE WHEN {ok} THEN {r}.n ELSE {self.L} + 1 END, 'ok', {ok})")

            return self.let(res, fin)

        return _packed(self.let(count, body))

    def array(self, elem: Any, n: int, off: _Off) -> _Dec:
        res = self.elements(elem, f"CAST({n} AS BIGINT)", off)
        w = static_width(elem, self.types)
        if w is not None:
            return _Dec(f"{res}.v", off.plus(w * n), f"coalesce({res}.ok, false)")
        return _packed(res)

    def enum(self, variants: list, off: _Off) -> _Dec:
        tag = self.uint(off, 1)
        names = [v.get("name") for v in variants]
        in_range = f"coalesce({tag} < {len(names)}, false)"
        if all(not v.get("fields") for v in variants):
            arr = "array(" + ", ".join(_lit(n) for n in names) + ")" if names else "CAST(array() AS ARRAY<STRING>)"
            return _Dec(f"CASE WHEN {in_range} THEN element_at({arr}, CAST({tag} + 1 AS INT)) END", off.plus(1),
                        in_range)
        data, nexts, oks = [], [], []
        for i, v in enumerate(variants):
            pairs = variant_fields(v)
            if not pairs:
                nexts.append((i, f"{off.sql()} + 1"))
                oks.append((i, "true"))
                continue
            packed = self.fields(pairs, off.plus(1)).pack()
            data.append(f"{_lit(f'data{i}')}, CASE WHEN {tag} = {i} THEN {packed}.v END")
            nexts.append((i, f"{packed}.n"))
            oks.append((i, f"{packed}.ok"))

        def case(pairs: list, default: str) -> str:
            return "CASE " + " ".join(f"WHEN {tag} = {i} THEN {c}" for i, c in pairs) + f" ELSE {default} END"

        ok = f"coalesce({in_range} AND {case(oks, 'false')}, false)"
        chosen = case([(i, _lit(n)) for i, n in enumerate(names)], "CAST(NULL AS STRING)")
        value = f"named_struct('variant', {chosen}, {', '.join(data)})"
        body = (f"named_struct('v', CASE WHEN {ok} THEN {value} END, "
                f"'n', CASE WHEN {ok} THEN {case(nexts, self.L + ' + 1')} ELSE {self.L} + 1 END, 'ok', {ok})")
        return _packed(body)

    def fields(self, fields: list, off: _Off) -> _Dec:
        def go(rest: list, cur: _Off, done: list, ok: str) -> str:
            if not rest:
                parts = ", ".join(f"{_lit(n)}, {v}" for n, v in done) if done else "'_', CAST(NULL AS STRING)"
                return f"named_struct('v', named_struct({parts}), 'n', {cur.sql()}, 'ok', {ok})"
            (name, typ), tail = rest[0], rest[1:]
            d = self.decode(typ, cur)
            col = clean_name(str(name))
            if d.simple:
                return go(tail, d.next, done + [(col, d.value)], f"({ok} AND {d.ok})")
            return self.let(d.pack(), lambda x: go(tail, _Off(f"{x}.n"), done + [(col, f"{x}.v")],
                                                   f"({ok} AND coalesce({x}.ok, false))"))

        res = go(list(fields), off, [], "true")
        widths = [static_width(t, self.types) for _, t in fields]
        if all(w is not None for w in widths):
            return _Dec(f"{res}.v", off.plus(sum(widths)), f"coalesce({res}.ok, false)")
        return _packed(res)


def struct_sql(fields: list, types: TypeDefs, payload_column: str) -> str:
    """SQL text of ``named_struct('v', ..., 'n', ..., 'ok', ...)`` decoding
    ``fields`` from the binary column ``payload_column``."""
    comp = SqlLayoutCompiler(types, f"`{payload_column}`")
    return comp.fields(list(fields), _Off()).pack()
