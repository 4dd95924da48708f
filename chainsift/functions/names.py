"""Identifier cleaning: definition names to column and table names.

Rules: put ``_`` between a lowercase letter or digit and a following
uppercase letter, lowercase, turn every character outside ``a-z0-9_`` into
``_``, collapse runs of ``_``, trim ``_`` at both ends, use ``unnamed`` for an
empty result, and bound the length to 63 characters by keeping 54 and
appending ``_`` plus the first 8 hex digits of the SHA-1 of the full cleaned
name.  Cleaning a cleaned name returns it unchanged.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_IDENTIFIER = 63
HASH_DIGITS = 8
KEEP = MAX_IDENTIFIER - HASH_DIGITS - 1

# Fixed column names of generated tables; a definition name that cleans to
# one of them would shadow a base column.
RESERVED_CALL = ("id", "signature", "slot", "block_time", "instruction_index", "event_index", "indexed_at")
RESERVED_ACCOUNT = (
    "id", "pubkey", "slot", "lamports", "last_updated", "source_kind", "source_ref", "signature", "captured_at",
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (one-element transform),
    so nested cleaning does not copy its input expression."""
    return F.get(F.transform(F.array(value), body), 0)


def clean_name_col(name: Column) -> Column:
    """Column expression for the cleaned identifier of ``name``."""
    camel = F.regexp_replace(name, r"([a-z0-9])([A-Z])", "$1_$2")
    lowered = F.lower(camel)
    replaced = F.regexp_replace(lowered, r"[^a-z0-9_]", "_")
    collapsed = F.regexp_replace(replaced, r"_+", "_")
    trimmed = F.regexp_replace(collapsed, r"^_+|_+$", "")

    def bound(base: Column) -> Column:
        return F.when(
            F.length(base) > MAX_IDENTIFIER,
            F.concat(F.substring(base, 1, KEEP), F.lit("_"), F.substring(F.sha1(base), 1, HASH_DIGITS)),
        ).otherwise(base)

    cleaned = _let(trimmed, lambda t: bound(F.when(F.length(t) == 0, F.lit("unnamed")).otherwise(t)))
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(cleaned)


def clean_name(name: str) -> str:
    """Driver-side twin of :func:`clean_name_col` for names taken from the
    collected catalogue (building StructTypes and column lists)."""
    camel = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    lowered = camel.lower()
    replaced = re.sub(r"[^a-z0-9_]", "_", lowered)
    collapsed = re.sub(r"_+", "_", replaced)
    trimmed = collapsed.strip("_")
    base = trimmed or "unnamed"
    if len(base) > MAX_IDENTIFIER:
        digest = hashlib.sha1(base.encode("utf-8")).hexdigest()[:HASH_DIGITS]
        base = f"{base[:KEEP]}_{digest}"
    return base


# Account-type fields whose cleaned name equals a base column that the
# account tables fill from the observation itself get a suffixed column.
ACCOUNT_FIELD_RENAMES = {"owner": "owner_key"}


def account_field_column(cleaned: str) -> str:
    return ACCOUNT_FIELD_RENAMES.get(cleaned, cleaned)


def account_field_column_col(cleaned: Column) -> Column:
    expr = cleaned
    for old, new in ACCOUNT_FIELD_RENAMES.items():
        expr = F.when(cleaned == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def table_name(program: str, kind: str, obj: str) -> str:
    """Generated table name: ``<program>_ix_<obj>``, ``_evt_``, ``_acc_``."""
    infix = {"instruction": "ix", "event": "evt", "account": "acc"}[kind]
    return clean_name(f"{program}_{infix}_{obj}")
