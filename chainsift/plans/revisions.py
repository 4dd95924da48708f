"""Append-only schema revisions table.

Each distinct definition text of a program is recorded once, with the
revision number continuing from the stored ones.  New revisions are found
with an anti-join on (program_id, idl_hash), so running the job again, or
landing an older text again, inserts nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.plans.catalogue import Catalogue
from chainsift.plans.store import TableStore
from chainsift.session import cut_lineage

REVISIONS = "schema_revisions"
SCHEMA = ("program_id string, program_name string, idl_hash string, idl_json string, applied_at timestamp, "
          "revision int")


def record_revisions(cat: Catalogue, store: TableStore) -> DataFrame:
    """Append the revisions not yet stored; returns the rows appended."""
    stored = store.read_or_empty(REVISIONS, SCHEMA)
    candidates = cat.revisions()
    fresh = candidates.join(stored.select("program_id", "idl_hash"), ["program_id", "idl_hash"], "left_anti")
    base = stored.groupBy("program_id").agg(F.max("revision").alias("_base"))
    w = Window.partitionBy("program_id").orderBy("applied_at", "idl_hash")
    numbered = cut_lineage(fresh.join(base, "program_id", "left").select(
        "program_id", "program_name", "idl_hash", "idl_json", "applied_at",
        (F.coalesce("_base", F.lit(0)) + F.row_number().over(w)).cast("int").alias("revision"),
    ))
    store.write(f"revisions-{uuid.uuid4().hex}", {REVISIONS: numbered})
    return numbered
