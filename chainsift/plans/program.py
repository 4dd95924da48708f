"""Driver-side description of the indexed programs.

The chosen definition of each program (a handful of rows, bounded by the
definitions table, which does not grow with the data) is collected once and
turned into plain Python objects: ordered accounts and typed fields per
instruction, event and account type, discriminators and named types.  These
objects build column expressions (decoders, routing maps, table layouts);
no data rows ever pass through the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.borsh import TypeDefs, normalize_type
from chainsift.functions.names import account_field_column, clean_name, table_name
from chainsift.plans.catalogue import Catalogue, _json_type, _types_lookup, object_discriminators


@dataclass
class ObjectSpec:
    program_id: str
    program_name: str
    kind: str  # instruction | event | account
    name: str
    position: int
    discriminator: str
    explicit: bool
    accounts: list = field(default_factory=list)  # instruction account names, in order
    fields: list = field(default_factory=list)  # (name as written, python type)

    @property
    def table(self) -> str:
        return table_name(self.program_name, self.kind, self.name)

    @property
    def account_columns(self) -> list:
        return [clean_name(f"acc_{clean_name(a)}") for a in self.accounts]

    @property
    def field_columns(self) -> list:
        """Column names of the fields in the object's generated table."""
        if self.kind == "account":
            return [account_field_column(clean_name(n)) for n, _ in self.fields]
        return [clean_name(n) for n, _ in self.fields]


@dataclass
class ProgramSpec:
    program_id: str
    name: str
    version: str | None
    def_id: int
    types: TypeDefs
    objects: list = field(default_factory=list)

    def of_kind(self, kind: str) -> list:
        return sorted((o for o in self.objects if o.kind == kind), key=lambda o: o.position)

    def find(self, kind: str, name: str) -> ObjectSpec:
        for o in self.objects:
            if o.kind == kind and o.name == name:
                return o
        raise KeyError(f"{self.name} has no {kind} named {name!r}")


@dataclass
class Programs:
    """The indexed programs by program id, with the decoders built for them."""

    by_id: dict
    built: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def ids(self) -> list:
        return sorted(self.by_id)

    def by_name(self, name: str) -> ProgramSpec:
        for p in self.by_id.values():
            if p.name == name:
                return p
        raise KeyError(f"no indexed program named {name!r}")

    def objects(self, kind: str) -> list:
        out = []
        for pid in self.ids:
            out.extend(self.by_id[pid].of_kind(kind))
        return out

    def restrict(self, names: list) -> "Programs":
        return Programs({pid: p for pid, p in self.by_id.items() if p.name in names})


def _loads(text: str | None) -> Any:
    if text is None:
        return None
    try:
        return normalize_type(json.loads(text))
    except ValueError:
        return None


def collect_specs(cat: Catalogue, landings: DataFrame) -> dict:
    """Collect the given valid landings (rows of ``cat.valid``) into
    :class:`ProgramSpec` objects keyed by ``def_id``."""
    from chainsift.plans.catalogue import catalogue_from

    frame = landings.select("def_id", "program_id", "program_name", "version", "d")
    heads = frame.select("def_id", "program_id", "program_name", "version").collect()
    if landings is cat.chosen:
        # The chosen landings' catalogue and discriminators are already
        # computed (and checkpointed) by the catalogue itself.
        catalogue = cat.catalogue.collect()
        discs = cat.discriminators().withColumn(
            "_d", F.col("program_id")).collect()
        by_program = {h.program_id: h.def_id for h in heads}
        discs = [d.asDict() | {"_d": by_program[d.program_id]} for d in discs]
    else:
        catalogue = catalogue_from(frame).collect()
        discs = [d.asDict() for d in object_discriminators(frame.withColumn("_d", F.col("def_id"))).collect()]
    types = _types_lookup(frame.select("def_id", "d")).select(
        "def_id", "type_name", "type_kind",
        F.transform(
            "type_fields", lambda f: F.struct(f["name"].alias("name"), _json_type(f["type"]).alias("type"))
        ).alias("type_fields"),
        "type_variants",
    ).collect()

    specs: dict = {}
    for h in heads:
        specs[h.def_id] = ProgramSpec(h.program_id, h.program_name, h.version, h.def_id, TypeDefs({}))
    for t in types:
        spec = specs.get(t.def_id)
        if spec is None or t.type_name in spec.types.defs:
            continue
        entry: dict = {"kind": t.type_kind}
        if t.type_fields is not None:
            entry["fields"] = [{"name": f.name, "type": _loads(f.type)} for f in t.type_fields]
        if t.type_variants is not None:
            entry["variants"] = [
                {"name": v.name, "fields": (json.loads(v.fields) if v.fields else None)} for v in t.type_variants
            ]
        spec.types.defs[t.type_name] = entry
    objs: dict = {}
    for d in discs:
        spec = specs[d["_d"]]
        objs[(d["_d"], d["kind"], d["object"])] = ObjectSpec(
            spec.program_id, spec.name, d["kind"], d["object"], d["position"], d["discriminator"], d["explicit"]
        )
    kinds = {"instruction_account": "instruction", "instruction_arg": "instruction",
             "account_field": "account", "event_field": "event"}
    for r in sorted(catalogue, key=lambda r: (r.def_id, r.kind, r.object, r.ordinal)):
        kind = kinds.get(r.kind)
        o = objs.get((r.def_id, kind, r.object)) if kind else None
        if o is None:
            continue
        if r.kind == "instruction_account":
            o.accounts.append(r.field)
        else:
            o.fields.append((r.field, _loads(r.field_type)))
    for (def_id, _k, _n), o in objs.items():
        specs[def_id].objects.append(o)
    return specs


def collect_programs(source: DataFrame | Catalogue) -> Programs:
    """Collect the chosen definition of every program into :class:`Programs`."""
    cat = source if isinstance(source, Catalogue) else Catalogue(source)
    specs = collect_specs(cat, cat.chosen)
    return Programs({spec.program_id: spec for spec in specs.values()})
