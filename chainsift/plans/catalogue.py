"""Program catalogue: interface definitions parsed into DataFrames.

A landed definition is JSON text in one of two dialects:

* legacy: ``name``/``version`` at the top, accounts with ``isMut``/``isSigner``,
  key type ``publicKey``, ``{"defined": "X"}``, event/account fields inline;
* newer: ``metadata.name``/``metadata.version``, accounts with
  ``writable``/``signer``, key type ``pubkey``, ``{"defined": {"name": "X"}}``,
  fields looked up in ``types`` by name, explicit 8-byte discriminators.

Everything here is a DataFrame job over the definitions table: the text is
parsed with ``from_json`` (field types kept as compact JSON text), exploded to
one row per program object field and validated with group-bys.  The result
drives table layouts and decoding.  The definitions table is a small, fixed
set; only the chosen definition of each program is ever collected, to build
decode expressions (see :mod:`chainsift.plans.program`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from chainsift.functions.names import (
    RESERVED_ACCOUNT,
    RESERVED_CALL,
    _let,
    account_field_column_col,
    clean_name_col,
)
from chainsift.session import cut_lineage

_FIELD = "array<struct<name:string,type:string>>"
DEFINITION_SCHEMA = (
    "name string, version string, address string, "
    "metadata struct<name:string,version:string>, "
    "instructions array<struct<name:string,discriminator:array<int>,"
    "accounts:array<struct<name:string,isMut:boolean,isSigner:boolean,writable:boolean,signer:boolean>>,"
    f"args:{_FIELD}>>, "
    f"accounts array<struct<name:string,discriminator:array<int>,type:struct<kind:string,fields:{_FIELD}>>>, "
    f"events array<struct<name:string,discriminator:array<int>,fields:{_FIELD}>>, "
    f"types array<struct<name:string,type:struct<kind:string,fields:{_FIELD},"
    "variants:array<struct<name:string,fields:string>>>>>"
)

KINDS = ("instruction_account", "instruction_arg", "account_field", "event_field", "type_field")


def _json_type(raw: Column) -> Column:
    """Compact JSON text of a field type after the dialect merge.

    ``from_json`` hands nested objects back as compact JSON text and bare
    strings without quotes; a bare string is re-quoted so the column always
    holds JSON.  ``pubkey`` becomes ``publicKey`` and ``{"defined":{"name":X}}``
    becomes ``{"defined":X}``.
    """
    def merge(r: Column) -> Column:
        is_nested = r.startswith("{") | r.startswith("[")
        quoted = F.regexp_extract(F.to_json(F.array(r)), r"^\[(.*)\]$", 1)
        text = F.when(is_nested, r).otherwise(quoted)
        text = F.regexp_replace(text, r'"pubkey"', '"publicKey"')
        text = F.regexp_replace(text, r'\{"defined":\{"name":("(?:[^"\\]|\\.)*")\}\}', r'{"defined":$1}')
        return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(text)

    return _let(raw, merge)


def parse_definitions(defs: DataFrame) -> DataFrame:
    """One row per landing with the parsed struct and validity flags."""
    keys = F.json_object_keys("idl_json")
    parsed = F.from_json("idl_json", DEFINITION_SCHEMA)
    return defs.select(
        "def_id", "file_name", "program_id", "idl_json", "landed_at",
        (keys.isNotNull()).alias("is_object"),
        F.when(keys.isNotNull(), parsed).alias("d"),
    ).select(
        "*",
        F.coalesce(F.col("d.name"), F.col("d.metadata.name")).alias("program_name"),
        F.coalesce(F.col("d.version"), F.col("d.metadata.version")).alias("version"),
    )


def _types_lookup(parsed: DataFrame) -> DataFrame:
    """(def_id, type_name, kind, fields) of each named type."""
    return parsed.select("def_id", F.explode_outer("d.types").alias("t")).where(F.col("t").isNotNull()).select(
        "def_id",
        F.col("t.name").alias("type_name"),
        F.col("t.type.kind").alias("type_kind"),
        F.col("t.type.fields").alias("type_fields"),
        F.col("t.type.variants").alias("type_variants"),
    )


def _objects(parsed: DataFrame) -> DataFrame:
    """One row per instruction / account / event / type, with its ordered
    fields (account and event fields resolved through ``types``)."""
    ix = parsed.select("def_id", F.posexplode_outer("d.instructions").alias("pos", "o")).where(F.col("o").isNotNull())
    ix = ix.select(
        "def_id", F.lit("instruction").alias("kind"), "pos", F.col("o.name").alias("object"),
        F.col("o.discriminator").alias("discriminator"), F.col("o.accounts").alias("ix_accounts"),
        F.col("o.args").alias("fields"), F.lit(True).alias("has_fields"),
    )
    types = _types_lookup(parsed)
    struct_types = types.where(F.col("type_kind") == "struct").select(
        "def_id", F.col("type_name").alias("object"), F.col("type_fields")
    )
    # The first types entry of a name wins, as a name lookup would.
    struct_types = struct_types.dropDuplicates(["def_id", "object"])

    def with_lookup(kind: str, array_col: str, inline: Column) -> DataFrame:
        rows = parsed.select("def_id", F.posexplode_outer(array_col).alias("pos", "o")).where(F.col("o").isNotNull())
        rows = rows.select(
            "def_id", "pos", F.col("o.name").alias("object"), F.col("o.discriminator").alias("discriminator"),
            inline.alias("inline"),
        )
        joined = rows.join(F.broadcast(struct_types), ["def_id", "object"], "left")
        return joined.select(
            "def_id", F.lit(kind).alias("kind"), "pos", "object", "discriminator",
            F.lit(None).cast(ix.schema["ix_accounts"].dataType).alias("ix_accounts"),
            F.coalesce("inline", "type_fields").alias("fields"),
            (F.col("inline").isNotNull() | F.col("type_fields").isNotNull()).alias("has_fields"),
        )

    acc = with_lookup("account", "d.accounts", F.when(F.col("o.type.kind") == "struct", F.col("o.type.fields")))
    evt = with_lookup("event", "d.events", F.col("o.fields"))
    typ = parsed.select("def_id", F.posexplode_outer("d.types").alias("pos", "t")).where(
        F.col("t").isNotNull() & (F.col("t.type.kind") == "struct")
    ).select(
        "def_id", F.lit("type").alias("kind"), "pos", F.col("t.name").alias("object"),
        F.lit(None).cast("array<int>").alias("discriminator"),
        F.lit(None).cast(ix.schema["ix_accounts"].dataType).alias("ix_accounts"),
        F.col("t.type.fields").alias("fields"), F.lit(True).alias("has_fields"),
    )
    return ix.unionByName(acc).unionByName(evt).unionByName(typ)


def definition_violations(defs: DataFrame) -> DataFrame:
    """Every reason a landing cannot be used: (def_id, rule, scope, name).

    Rules: invalid_json, missing_name, missing_instructions,
    unresolved_account, name_collision, reserved_name, recursive_type.  Scopes
    are the generated table names (column rules), ``<program>:<kind>_tables``
    (table-name rule) or ``types`` (types that contain themselves, for which no
    column type exists).
    """
    return _violations_of(parse_definitions(defs))


def _bound_length(name: Column) -> Column:
    """Length rule of identifier cleaning for text made of cleaned parts."""
    return F.when(
        F.length(name) > 63,
        F.concat(F.substring(name, 1, 54), F.lit("_"), F.substring(F.sha1(name), 1, 8)),
    ).otherwise(name)


@F.udf(ArrayType(StringType()))
def _recursive_types(parts):
    """Names of the types that contain themselves, given what each refers to."""
    found = []
    for name in parts or {}:
        seen: set[str] = set()
        ahead = list(parts[name])
        while ahead:
            part = ahead.pop()
            if part not in seen:
                seen.add(part)
                ahead += parts.get(part) or []
        if name in seen:
            found.append(name)
    return found


def _recursion_rows(parsed: DataFrame) -> DataFrame:
    """Violations of types that contain themselves; one row per definition is
    looked at, and definitions are few."""
    # the types of fields are JSON texts inside JSON, so their quotes are escaped
    refers = r'\\*"defined\\*":\s*(?:\{\s*\\*"name\\*":\s*)?\\*"([^"\\]+)'
    parts = _types_lookup(parsed).where("type_name is not null").select(
        "def_id", "type_name", F.regexp_extract_all(F.to_json(F.struct("type_fields", "type_variants")), F.lit(refers), F.lit(1)).alias("parts")
    ).dropDuplicates(["def_id", "type_name"])
    by_name = parts.groupBy("def_id").agg(F.map_from_entries(F.collect_list(F.struct("type_name", "parts"))).alias("parts"))
    return by_name.select("def_id", F.explode(_recursive_types("parts")).alias("name")).select(
        "def_id", F.lit("recursive_type").alias("rule"), F.lit("types").alias("scope"), "name"
    )


def _violations_of(parsed: DataFrame) -> DataFrame:
    basics = parsed.select(
        "def_id",
        F.when(~F.col("is_object"), F.lit("invalid_json")).alias("r1"),
        F.when(F.col("is_object") & F.col("program_name").isNull(), F.lit("missing_name")).alias("r2"),
        F.when(F.col("is_object") & F.col("d.instructions").isNull(), F.lit("missing_instructions")).alias("r3"),
    )
    basic_rows = basics.select("def_id", F.explode(F.array("r1", "r2", "r3")).alias("rule")).where(
        F.col("rule").isNotNull()
    ).select("def_id", "rule", F.lit(None).cast("string").alias("scope"), F.lit(None).cast("string").alias("name"))

    ok = parsed.where(F.col("is_object")).select(
        "def_id", F.coalesce("program_name", F.lit("")).alias("program_name"), "d"
    )
    objects = _objects(ok).join(ok.select("def_id", "program_name"), "def_id")
    infix = (
        F.when(F.col("kind") == "instruction", F.lit("_ix_"))
        .when(F.col("kind") == "account", F.lit("_acc_"))
        .when(F.col("kind") == "event", F.lit("_evt_"))
    )
    # Every identifier candidate, uncleaned: (def_id, kind, program, object,
    # item kind, written name).  item: table | account | field.
    tables = objects.where(F.col("kind") != "type").select(
        "def_id", "kind", "program_name", "object", "has_fields",
        F.lit("table").alias("item"), F.col("object").alias("raw"),
    )
    ix_accounts = objects.where(F.col("kind") == "instruction").select(
        "def_id", "kind", "program_name", "object", "has_fields", F.explode("ix_accounts").alias("a")
    ).select("def_id", "kind", "program_name", "object", "has_fields", F.lit("account").alias("item"),
             F.col("a.name").alias("raw"))
    fields = objects.where(F.col("kind") != "type").select(
        "def_id", "kind", "program_name", "object", "has_fields", F.explode("fields").alias("f")
    ).select("def_id", "kind", "program_name", "object", "has_fields", F.lit("field").alias("item"),
             F.col("f.name").alias("raw"))
    items = cut_lineage(tables.unionByName(ix_accounts).unionByName(fields))

    # Clean each distinct written text once, then join the cleaned parts back.
    texts = items.select(F.col("program_name").alias("t")).unionByName(items.select(F.col("object").alias("t"))).unionByName(
        items.select(F.col("raw").alias("t"))).where(F.col("t").isNotNull()).distinct()
    cleaned = cut_lineage(texts.select("t", clean_name_col(F.col("t")).alias("c")))

    def cleaned_as(src: str, dst: str) -> DataFrame:
        return cleaned.select(F.col("t").alias(src), F.col("c").alias(dst))

    named = (
        items.join(cleaned_as("program_name", "c_prog"), "program_name", "left")
        .join(cleaned_as("object", "c_obj"), "object", "left")
        .join(cleaned_as("raw", "c_raw"), "raw", "left")
    )
    table = _bound_length(F.concat(F.col("c_prog"), infix, F.col("c_obj")))
    column = (
        F.when(F.col("item") == "account", _bound_length(F.concat(F.lit("acc_"), F.col("c_raw"))))
        .when(F.col("kind") == "account", account_field_column_col(F.col("c_raw")))
        .otherwise(F.col("c_raw"))
    )
    plain = F.when(F.col("kind") == "account", account_field_column_col(F.col("c_raw"))).otherwise(F.col("c_raw"))
    reserved = F.when(F.col("kind") == "account", F.array(*map(F.lit, RESERVED_ACCOUNT))).otherwise(
        F.array(*map(F.lit, RESERVED_CALL)))
    ids = named.select(
        "def_id", "item", "kind", "has_fields", "c_obj",
        F.when(F.col("item") == "table", F.concat(F.col("c_prog"), F.lit(":"), F.col("kind"), F.lit("_tables")))
        .otherwise(table).alias("scope"),
        F.when(F.col("item") == "table", table).otherwise(column).alias("cleaned"),
        plain.alias("plain"), reserved.alias("reserved"), table.alias("table"),
    )
    unresolved = ids.where((F.col("item") == "table") & (F.col("kind") == "account") & ~F.col("has_fields")).select(
        "def_id", F.lit("unresolved_account").alias("rule"), F.col("table").alias("scope"), F.col("c_obj").alias("name")
    )
    collisions = ids.groupBy("def_id", "scope", "cleaned").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 1
    ).select("def_id", F.lit("name_collision").alias("rule"), "scope", F.col("cleaned").alias("name"))
    reserved_rows = ids.where((F.col("item") != "table") & F.array_contains("reserved", F.col("plain"))).select(
        "def_id", F.lit("reserved_name").alias("rule"), "scope", F.col("plain").alias("name")
    )
    return reduce(DataFrame.unionByName, [basic_rows, unresolved, collisions, reserved_rows, _recursion_rows(parsed)]).dropDuplicates(
        ["def_id", "rule", "scope", "name"]
    )


def valid_landings(defs: DataFrame) -> DataFrame:
    """Parsed landings with no violation."""
    parsed = parse_definitions(defs)
    bad = definition_violations(defs).select("def_id").distinct()
    return parsed.join(bad, "def_id", "left_anti")


def chosen_definitions(defs: DataFrame) -> DataFrame:
    """Per program id, the valid landing with the latest ``landed_at`` (ties:
    larger ``def_id``)."""
    valid = valid_landings(defs).where(F.col("program_id").isNotNull())
    best = valid.groupBy("program_id").agg(
        F.max_by("def_id", F.struct("landed_at", "def_id")).alias("def_id")
    )
    return valid.join(best, ["program_id", "def_id"], "left_semi")


def catalogue_from(chosen: DataFrame) -> DataFrame:
    """Catalogue rows of already chosen, valid definitions."""
    objects = _objects(chosen.select("def_id", "d")).join(
        chosen.select("def_id", "program_id", "program_name", "version"), "def_id"
    )
    accounts = objects.where(F.col("kind") == "instruction").select(
        "program_id", "program_name", "version", "def_id", "object",
        F.posexplode("ix_accounts").alias("ordinal", "a"),
    ).select(
        "program_id", "program_name", "version", F.lit("instruction_account").alias("kind"), "object",
        F.col("ordinal").cast("int").alias("ordinal"), F.col("a.name").alias("field"),
        F.lit(None).cast("string").alias("field_type"),
        F.coalesce("a.isMut", "a.writable", F.lit(False)).alias("is_mut"),
        F.coalesce("a.isSigner", "a.signer", F.lit(False)).alias("is_signer"),
        "def_id",
    )
    kind_map = (
        F.when(F.col("kind") == "instruction", F.lit("instruction_arg"))
        .when(F.col("kind") == "account", F.lit("account_field"))
        .when(F.col("kind") == "event", F.lit("event_field"))
        .otherwise(F.lit("type_field"))
    )
    fields = objects.select(
        "program_id", "program_name", "version", "def_id", "object", kind_map.alias("kind"),
        F.posexplode("fields").alias("ordinal", "f"),
    ).select(
        "program_id", "program_name", "version", "kind", "object",
        F.col("ordinal").cast("int").alias("ordinal"), F.col("f.name").alias("field"),
        _json_type(F.col("f.type")).alias("field_type"),
        F.lit(None).cast("boolean").alias("is_mut"), F.lit(None).cast("boolean").alias("is_signer"),
        "def_id",
    )
    return accounts.unionByName(fields)


def load_catalogue(defs: DataFrame) -> DataFrame:
    """Catalogue of the programs in use: one row per (program_id, kind,
    object, ordinal); kinds instruction_account, instruction_arg,
    account_field, event_field, type_field."""
    return catalogue_from(chosen_definitions(defs))


def rejected_landings(defs: DataFrame) -> DataFrame:
    """Landings that cannot be used, with every reason joined into one text."""
    return definition_violations(defs).groupBy("def_id").agg(
        F.concat_ws("; ", F.sort_array(F.collect_set(
            F.concat_ws(":", "rule", F.coalesce("scope", F.lit("")), F.coalesce("name", F.lit("")))
        ))).alias("reason")
    ).join(defs.select("def_id", "file_name", "program_id", "landed_at"), "def_id")


def object_discriminators(chosen: DataFrame) -> DataFrame:
    """(program_id, kind, object, discriminator hex, explicit) of the chosen
    definitions: the explicit byte list when given, else the first 8 bytes of
    SHA-256 of ``global:``/``account:``/``event:`` + the name as written."""
    extra = [c for c in chosen.columns if c.startswith("_")]
    objects = _objects(chosen.select("def_id", "d")).where(F.col("kind") != "type").join(
        chosen.select("def_id", "program_id", *extra), "def_id"
    )
    ns = (
        F.when(F.col("kind") == "instruction", F.lit("global:"))
        .when(F.col("kind") == "account", F.lit("account:"))
        .otherwise(F.lit("event:"))
    )
    explicit_hex = F.array_join(
        F.transform("discriminator", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), ""
    )
    explicit = F.col("discriminator").isNotNull() & (F.size("discriminator") == 8)
    return objects.select(
        "program_id", "kind", "object",
        F.when(explicit, explicit_hex).otherwise(F.substring(F.sha2(F.concat(ns, F.col("object")), 256), 1, 16)).alias(
            "discriminator"
        ),
        explicit.alias("explicit"),
        F.col("pos").cast("int").alias("position"),
        *extra,
    )


def schema_revisions(defs: DataFrame) -> DataFrame:
    """Revisions per program: each distinct definition text once, in landing
    order, skipping a landing equal to the latest revision and never
    re-inserting a text the program already had.

    A text is inserted at its first landing; because a returning text is
    never re-inserted, "skip when equal to the latest" adds nothing beyond
    first-landing order, so the revisions are the first landing of each
    distinct hash, numbered per program.
    """
    return _revisions_of(valid_landings(defs))


def _revisions_of(valid_landings_df: DataFrame) -> DataFrame:
    valid = valid_landings_df.where(F.col("program_id").isNotNull()).select(
        "program_id", "program_name", "idl_json", "landed_at", "def_id",
        F.sha2("idl_json", 256).alias("idl_hash"),
    )
    first = valid.groupBy("program_id", "idl_hash").agg(
        F.min_by(F.struct("program_name", "idl_json", "landed_at", "def_id"), F.struct("landed_at", "def_id")).alias("r")
    )
    w = Window.partitionBy("program_id").orderBy(F.col("r.landed_at"), F.col("r.def_id"))
    return first.select(
        "program_id", F.col("r.program_name").alias("program_name"), "idl_hash",
        F.col("r.idl_json").alias("idl_json"), F.col("r.landed_at").alias("applied_at"),
        F.row_number().over(w).cast("int").alias("revision"),
    )


class Catalogue:
    """The catalogue jobs over one definitions table, parsed once.

    Definitions are a small, fixed set read at start-up.  The parsed
    landings, their violations, the valid and the chosen landings and the
    catalogue rows are checkpointed to the shared checkpoint folder: that cuts
    their lineage (later plans stay small and quick to optimise) and keeps
    them safe from executor loss.  Data tables are never held here.
    """

    def __init__(self, defs: DataFrame):
        self.defs = defs
        self.parsed = cut_lineage(parse_definitions(defs))
        self.violations = cut_lineage(_violations_of(self.parsed))
        bad = self.violations.select("def_id").distinct()
        self.valid = cut_lineage(self.parsed.join(bad, "def_id", "left_anti"))
        valid = self.valid.where(F.col("program_id").isNotNull())
        best = valid.groupBy("program_id").agg(F.max_by("def_id", F.struct("landed_at", "def_id")).alias("def_id"))
        self.chosen = cut_lineage(valid.join(best, ["program_id", "def_id"], "left_semi"))
        self._catalogue = None
        self._discriminators = None

    @property
    def catalogue(self) -> DataFrame:
        if self._catalogue is None:
            self._catalogue = cut_lineage(catalogue_from(self.chosen))
        return self._catalogue

    def discriminators(self) -> DataFrame:
        if self._discriminators is None:
            self._discriminators = cut_lineage(object_discriminators(
                self.chosen.select("def_id", "program_id", "d")))
        return self._discriminators

    def revisions(self) -> DataFrame:
        return _revisions_of(self.valid)
