"""Column layouts of the generated tables.

For every indexed program: one table per instruction (``<p>_ix_<name>``),
event (``<p>_evt_<name>``) and account type (``<p>_acc_<name>`` for the latest
state and ``<p>_acc_<name>_history``), plus the shared ``transactions``,
``indexer_state`` and ``schema_revisions`` tables.  Layouts are built from
the collected program description; :func:`store_layouts` gives those that a
table store declares before the first row arrives.
"""

from __future__ import annotations

from chainsift.functions.borsh import spark_type_text
from chainsift.functions.names import clean_name
from chainsift.plans.program import ProgramSpec
from chainsift.plans.store import Layout

TRANSACTIONS = [("signature", "string"), ("slot", "bigint"), ("block_time", "timestamp"),
                ("success", "boolean"), ("err", "string"), ("indexed_at", "timestamp")]
INDEXER_STATE = [("key", "string"), ("value", "string"), ("updated_at", "timestamp")]
SCHEMA_REVISIONS = [("program_name", "string"), ("program_id", "string"), ("idl_hash", "string"),
                    ("idl_json", "string"), ("applied_at", "timestamp"), ("revision", "int")]

IX_HEAD = [("signature", "string"), ("slot", "bigint"), ("block_time", "timestamp"), ("instruction_index", "int")]
EVT_HEAD = [("signature", "string"), ("slot", "bigint"), ("block_time", "timestamp"), ("event_index", "int")]
ACC_HEAD = [("pubkey", "string"), ("slot", "bigint"), ("owner", "string"), ("lamports", "bigint")]
HIST_HEAD = ACC_HEAD + [("source_kind", "string"), ("source_ref", "string"), ("signature", "string")]


def program_tables(spec: ProgramSpec) -> list:
    """``[(table_name, [(column, type, is_base), ...]), ...]`` for one program."""
    out = []
    for o in spec.of_kind("instruction"):
        cols = [(n, t, True) for n, t in IX_HEAD]
        cols += [(c, "string", False) for c in o.account_columns]
        cols += [(c, spark_type_text(t, spec.types), False) for c, (_n, t) in zip(o.field_columns, o.fields)]
        cols += [("indexed_at", "timestamp", True)]
        out.append((o.table, cols))
    for o in spec.of_kind("event"):
        cols = [(n, t, True) for n, t in EVT_HEAD]
        cols += [(c, spark_type_text(t, spec.types), False) for c, (_n, t) in zip(o.field_columns, o.fields)]
        cols += [("indexed_at", "timestamp", True)]
        out.append((o.table, cols))
    for o in spec.of_kind("account"):
        fields = [(c, spark_type_text(t, spec.types), False) for c, (_n, t) in zip(o.field_columns, o.fields)]
        out.append((o.table, [(n, t, True) for n, t in ACC_HEAD] + fields + [("last_updated", "timestamp", True)]))
        out.append((clean_name(o.table + "_history"),
                    [(n, t, True) for n, t in HIST_HEAD] + fields + [("captured_at", "timestamp", True)]))
    return out


def shared_tables() -> list:
    return [
        ("transactions", [(n, t, True) for n, t in TRANSACTIONS]),
        ("indexer_state", [(n, t, True) for n, t in INDEXER_STATE]),
        ("schema_revisions", [(n, t, True) for n, t in SCHEMA_REVISIONS]),
    ]


def layout_rows(specs: list) -> list:
    """(table_name, position, column_name, spark_type, is_base) rows."""
    rows = []
    seen = set()
    for spec in specs:
        for name, cols in program_tables(spec):
            for i, (c, t, base) in enumerate(cols):
                rows.append((name, i, c, t, base))
    for name, cols in shared_tables():
        if name in seen:
            continue
        seen.add(name)
        for i, (c, t, base) in enumerate(cols):
            rows.append((name, i, c, t, base))
    return rows


def store_layouts(specs: list) -> dict[str, Layout]:
    """Layouts to declare for the programs' tables and the transactions.

    An account table shows the latest state of each account: the row with the
    greatest slot, then the greatest source, which is stored for this alone."""
    tables = [t for spec in specs for t in program_tables(spec)] + [t for t in shared_tables() if t[0] == "transactions"]
    latest = {o.table for spec in specs for o in spec.of_kind("account")}
    return {name: Layout(tuple(cols), ("slot", "source_ref") if name in latest else ()) for name, cols in tables}
