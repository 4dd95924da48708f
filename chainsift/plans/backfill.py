"""Batch indexing: claim, decode and commit a batch of signatures.

A batch is a set of (signature, order) entries: the chronological listing,
a slot range of it, an explicit list, all landed transactions, or a
micro-batch of live notifications.  One run:

1. creates the tables of the indexed programs that the store lacks;
2. keeps each signature once (its first entry), and in stop mode cuts the
   batch at the first entry with no landed transaction (that entry and all
   later ones are not processed; the run reports it);
3. claims the processed signatures not yet in ``transactions`` (anti-join),
   so a rerun or an overlapping batch never writes a row twice;
4. reads the claimed transactions once, keeping only the indexed programs'
   instructions and events and the touched keys (checkpointed), and decodes
   every table from that;
5. appends account history from the successful claimed transactions (and a
   snapshot when asked), from which latest states follow, and records progress;
6. writes every table under one batch id and commits it with one marker.

Everything is DataFrame work; the only values brought to the driver are the
one-row cut and outcome of the run.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.names import clean_name
from chainsift.operators import accounts as acc
from chainsift.operators import decode as dec
from chainsift.operators import events as ev
from chainsift.operators import transactions as tx
from chainsift.operators.ordering import sequence_number
from chainsift.plans.layout import store_layouts
from chainsift.plans.program import ObjectSpec, Programs
from chainsift.plans.store import TableStore, parallel
from chainsift.session import cut_lineage

TX_TABLE = "transactions"
STATE_TABLE = "indexer_state"
DEAD_LETTER = "dead_letter"
OUTCOME_TABLE = "batch_outcomes"
#: Which programs the transactions of each batch were decoded for.
COVERAGE_TABLE = "program_coverage"
COVERAGE_SCHEMA = "covered_batch string, program_id string"
DEAD_LETTER_SCHEMA = "signature string, order double, noted_at timestamp"
TX_SCHEMA = "signature string, slot bigint, block_time timestamp, success boolean, err string, indexed_at timestamp"
STATE_SCHEMA = "key string, value string, deleted boolean, version double, updated_at timestamp"
OUTCOME_SCHEMA = ("batch_id string, processed bigint, decoded bigint, errors bigint, aborted boolean, "
                  "failed_signature string")


@dataclass
class RunResult:
    batch_id: str
    processed: int
    decoded: int
    aborted: bool
    failed_signature: str | None
    last_signature: str | None


def history_table(obj: ObjectSpec) -> str:
    return clean_name(f"{obj.table}_history")


def transaction_parts(raw: DataFrame, programs: Programs) -> DataFrame:
    """One narrow row per signature, with all that the programs' tables need:
    record columns, own instructions (``calls``), ``events`` and ``touched`` keys."""
    staged = tx.with_instruction_parts(raw, "signature", "slot", "blockTime", "meta")
    return staged.select(
        "signature", "slot", "blockTime", tx.success_col().alias("success"), F.col("meta.err").alias("err"),
        tx.instructions_col(programs.ids).alias("calls"),
        F.coalesce(ev.events_col(programs), F.array()).alias("events"),
        tx.touched_col(F.col("_keys"), programs.ids)["pubkey"].alias("touched"),
    ).dropDuplicates(["signature"])


def fingerprint(kind: str, program_id: str, start_slot, end_slot, signatures_hash: str) -> str:
    """Batch context: SHA-256 of a fixed-order JSON payload."""
    payload = '{"kind":%s,"programId":%s,"batchStartSlot":%s,"batchEndSlot":%s,"signaturesHash":%s}' % (
        json.dumps(kind), json.dumps(program_id), json.dumps(start_slot), json.dumps(end_slot),
        json.dumps(signatures_hash),
    )
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()


def distributed_signatures_hash(entries: DataFrame) -> str:
    """Order-sensitive fingerprint of a large batch without gathering it in
    one task: count and a 64-bit sum of per-entry hashes of (order, signature)."""
    row = entries.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("order", "signature").cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    return f"{row.n}:{int(row.h or 0) % (1 << 64):016x}"


class BatchIndexer:
    """Runs batches against one :class:`TableStore`."""

    def __init__(self, src, store: TableStore, programs: Programs | None = None):
        self.src = src
        self.spark = src.spark
        self.store = store
        self.programs = programs or src.programs
        self._started = False

    # -- stored state -------------------------------------------------------
    def transactions(self, exclude_batch: str | None = None) -> DataFrame:
        return self.store.read_or_empty(TX_TABLE, TX_SCHEMA, exclude_batch)

    def state(self, exclude_batch: str | None = None) -> DataFrame:
        """Key/value progress: last value per key, deleted keys removed."""
        log = self.store.read_or_empty(STATE_TABLE, STATE_SCHEMA, exclude_batch)
        last = log.groupBy("key").agg(F.max_by(F.struct("value", "deleted", "updated_at"), "version").alias("s"))
        return last.where(~F.col("s.deleted")).select("key", F.col("s.value").alias("value"),
                                                      F.col("s.updated_at").alias("updated_at"))

    def start(self) -> dict[str, list[str] | None]:
        """Make the store ready for the programs: create missing tables, add
        new columns, and seed histories that are still empty while their
        latest states are not.  Starting again changes nothing.

        Returns the columns added to each table, None for a new one."""
        gained = self.store.declare(store_layouts([self.programs.by_id[pid] for pid in self.programs.ids]))
        seeds = {}
        for obj in self.programs.objects("account"):
            if gained[obj.table] is not None and self.store.read(history_table(obj)).isEmpty():
                latest = self.store.read(obj.table)
                seeds[history_table(obj)] = latest.withColumns({
                    "source_kind": F.lit("bootstrap"),
                    "source_ref": F.concat(F.lit("bootstrap:"), F.col("slot").cast("string")),
                    "captured_at": F.col("last_updated"),
                })
        if seeds:
            self.store.write(f"bootstrap-{uuid.uuid4().hex}", seeds)
        self._started = True
        return gained

    def _with_json(self, rows: DataFrame, obj: ObjectSpec) -> DataFrame:
        return rows.withColumns({
            "account_type": F.lit(obj.name), "fields_json": dec.table_fields_json(obj, self.programs),
        })

    def history(self, exclude_batch: str | None = None) -> DataFrame:
        """Rows of all history tables, their fields as JSON text."""
        self._ready()
        return acc.unions([
            self._with_json(self.store.read(history_table(o), exclude_batch), o).select(*acc.HISTORY_COLUMNS)
            for o in self.programs.objects("account")
        ])

    def latest(self) -> DataFrame:
        """Rows of all latest-state tables, their fields as JSON text."""
        self._ready()
        columns = ["pubkey", "slot", "account_type", "owner", "lamports", "fields_json"]
        return acc.unions([
            self._with_json(self.store.read(o.table), o).select(*columns) for o in self.programs.objects("account")
        ])

    def dead_letters(self) -> DataFrame:
        """Notified signatures that still have no stored transaction."""
        noted = self.store.read_or_empty(DEAD_LETTER, DEAD_LETTER_SCHEMA)
        noted = noted.groupBy("signature").agg(F.min("order").alias("order"), F.min("noted_at").alias("noted_at"))
        return noted.join(self.transactions().select("signature"), "signature", "left_anti")

    def _ready(self) -> None:
        if not self._started:
            self.start()

    def table(self, name: str) -> DataFrame | None:
        return self.store.read(name)

    # -- one run ------------------------------------------------------------
    def run(self, entries: DataFrame, *, context: str | None = None, stop_on_missing: bool = True,
            stop_after: int | None = None, snapshot: str | None = None, batch_id: str | None = None,
            dead_letter: bool = False, progress: bool = True) -> RunResult:
        """Index ``entries`` (signature, order).  ``stop_after`` processes only
        the first n signatures and leaves the batch checkpoint stored (a
        stopped run); ``snapshot`` ('always' or 'if_any') appends a program
        account snapshot after a complete run; without ``progress`` the stored
        progress stays where it is."""
        self._ready()
        batch_id = batch_id or uuid.uuid4().hex
        firsts = entries.groupBy("signature").agg(F.min("order").alias("order"))
        # A signature has one slot; copies of a transaction are equal, and are
        # removed where the join has brought them together.
        landed = self.src.raw_tx.select("signature", "slot")
        found = cut_lineage(firsts.join(landed, "signature", "left").distinct())
        missing = found.where(F.col("slot").isNull())
        cut_row = missing.agg(
            F.min_by("signature", "order").alias("failed_signature"), F.min("order").alias("cut")
        ).collect()[0]
        failed = cut_row.failed_signature if stop_on_missing else None
        processed = found.where(F.col("slot").isNotNull())
        if failed is not None:
            processed = processed.where(F.col("order") < F.lit(cut_row.cut))
        stopped = False
        if stop_after is not None:
            ranked = sequence_number(processed, [F.col("order").asc(), F.col("signature").asc()], "_seq")
            stopped = stop_after < processed.count()
            processed = ranked.where(F.col("_seq") <= F.lit(stop_after)).drop("_seq")

        # Only committed rows inside the batch's slot range can collide with
        # it: the bounds become a range filter that reaches the Parquet scan.
        totals = processed.agg(
            F.count(F.lit(1)).alias("n"), F.min("slot").alias("lo"), F.max("slot").alias("hi"),
            F.max_by("signature", "order").alias("last_sig"), F.max_by("slot", "order").alias("last_slot"),
        ).collect()[0]
        raw, committed = self.src.raw_tx, self.transactions(exclude_batch=batch_id)
        if totals.n:
            in_range = F.col("slot").between(totals.lo, totals.hi)
            raw, committed = raw.where(in_range), committed.where(in_range)
        claimed = processed.select("signature").join(committed.select("signature"), "signature", "left_anti")
        parts = cut_lineage(transaction_parts(raw.join(claimed, "signature", "left_semi"), self.programs))

        complete = failed is None and not stopped
        snapshots = complete and (snapshot == "always" or (snapshot == "if_any" and totals.n > 0))
        frames = self._call_frames(parts, self.programs) | self._account_frames(
            self._touched(parts), self.programs, snapshots, batch_id)
        # Sorted by slot inside each file, so row-group statistics prune the
        # slot-range reads of later claims.
        frames[TX_TABLE] = parts.select(
            "signature", "slot", tx.block_time_col(F.col("blockTime")).alias("block_time"), "success", "err",
            F.current_timestamp().alias("indexed_at"),
        ).sortWithinPartitions("slot")
        frames[COVERAGE_TABLE] = self.spark.createDataFrame([(batch_id, pid) for pid in self.programs.ids], COVERAGE_SCHEMA)
        if totals.n and progress:
            frames[STATE_TABLE] = self._progress(totals, context, complete, batch_id)
        if dead_letter:
            frames[DEAD_LETTER] = missing.select(
                "signature", F.col("order").cast("double").alias("order"), F.current_timestamp().alias("noted_at"))
        decoded = self._commit(batch_id, frames, lambda n: self.spark.createDataFrame(
            [(batch_id, totals.n, n, 1 if failed else 0, failed is not None, failed)], OUTCOME_SCHEMA))
        return RunResult(batch_id, totals.n, decoded, failed is not None, failed, totals.last_sig)

    def _call_frames(self, parts: DataFrame, programs: Programs) -> dict:
        """Rows of the instruction and event tables."""
        now = F.current_timestamp()
        calls = parts.select("signature", "slot", "blockTime", F.explode("calls").alias("e")).select(
            "signature", "slot", "blockTime", "e.*")
        # Every instruction table reads these rows; their bytes are decoded once.
        routed = cut_lineage(tx.route_instructions(calls, programs).where(F.col("reason").isNull()).select(
            "signature", "slot", "blockTime", "instruction_index", "program_id", "instruction", "accounts", "payload"))
        events = ev.explode_events(parts)
        return {
            o.table: dec.instruction_table(routed, o, programs).withColumn("indexed_at", now)
            for o in programs.objects("instruction")
        } | {o.table: dec.event_table(events, o, programs).withColumn("indexed_at", now) for o in programs.objects("event")}

    @staticmethod
    def _touched(parts: DataFrame) -> DataFrame:
        """Accounts touched by successful transactions."""
        return parts.where("success").select("signature", F.col("slot").alias("tx_slot"), F.explode("touched").alias("pubkey"))

    def _account_frames(self, touched: DataFrame, programs: Programs, snapshots: bool, batch_id: str) -> dict:
        """New rows of the history tables, and the latest states they bring."""
        eligible = acc.eligible_observations(touched, self.src.raw_accounts, programs, snapshots)
        standing = acc.standing_observations(eligible)
        stored = [self.store.read(history_table(o), batch_id) for o in programs.objects("account")]
        keys = acc.unions([rows.select(*acc.HISTORY_KEY) for rows in stored])
        fresh = cut_lineage(standing.join(keys, acc.HISTORY_KEY, "left_anti"))
        frames, now = {}, F.current_timestamp()
        for obj in programs.objects("account"):
            rows = acc.typed_history(fresh, obj, programs)
            frames[history_table(obj)] = rows.withColumn("captured_at", now)
            hidden = [c for c in rows.columns if c != "pubkey"]
            last = rows.groupBy("pubkey").agg(F.max_by(F.struct(*hidden), F.struct("slot", "source_ref")).alias("r"))
            frames[obj.table] = last.select("pubkey", "r.*").withColumn("last_updated", now)
        return frames

    def _progress(self, totals, context: str | None, complete: bool, batch_id: str) -> DataFrame:
        """Last processed signature (in processing order) and slots; while a
        batch is incomplete also its context, to resume it."""
        before = self.state(exclude_batch=batch_id).where(F.col("key") == "max_processed_slot").collect()
        greatest = max([totals.hi, *(int(row.value) for row in before)])
        rows = [
            ("last_processed_signature", totals.last_sig, False), ("last_processed_slot", str(totals.last_slot), False),
            ("max_processed_slot", str(greatest), False),
        ]
        if context is not None or complete:
            rows += [("batch_context", context, complete), ("batch_signature", totals.last_sig, complete)]
        version = float(uuid.uuid1().time)
        return self.spark.createDataFrame([(*row, version) for row in rows], "key string, value string, deleted boolean, version double") \
            .withColumn("updated_at", F.current_timestamp())

    def _commit(self, batch_id: str, frames: dict, outcome=None) -> int:
        """Write all tables of a batch, then make them visible together;
        returns the number of decoded calls and events."""
        self.store.begin(batch_id)
        self.store.write_tables(batch_id, frames)
        decoded = [o.table for o in self.programs.objects("instruction") + self.programs.objects("event") if o.table in frames]
        total = sum(parallel(lambda name: self.store.read_batch(name, batch_id).count(), decoded))
        if outcome is not None:
            self.store.write_tables(batch_id, {OUTCOME_TABLE: outcome(total)})
        self.store.commit(batch_id)
        return total

    # -- late data and further programs ----------------------------------------
    def catch_up(self, batch_id: str | None = None) -> RunResult:
        """Index what landed late: transactions of dead letters, and account
        observations of transactions stored before."""
        batch_id = batch_id or f"catch-up-{uuid.uuid4().hex}"
        result = self.run(self.dead_letters().select("signature", "order"), batch_id=batch_id, stop_on_missing=False,
                          progress=False)
        raw, programs = self.src.raw_accounts, self.programs
        keys = self.history().where(F.col("source_kind") == "transaction").select("signature", "pubkey")
        late = raw.where(
            (F.col("source_kind") == "transaction") & F.col("owner").isin(programs.ids) & (F.length("data") > 0)
        ).select("signature", "pubkey").join(keys, ["signature", "pubkey"], "left_anti")
        stored = self.transactions().where("success").select("signature")
        signatures = late.select("signature").distinct().join(stored, "signature", "left_semi")
        parts = transaction_parts(self.src.raw_tx.join(signatures, "signature", "left_semi"), programs)
        late_batch = f"{batch_id}-observations"
        self._commit(late_batch, self._account_frames(self._touched(parts), programs, False, late_batch))
        return result

    def add_programs(self, added: Programs) -> None:
        """Create the tables of further programs and fill them from the
        transactions stored before and from the account snapshot.

        The batches a program was not decoded for are looked up, so adding it
        again, or after runs that knew it, repeats and leaves out nothing."""
        self.store.declare(store_layouts([added.by_id[pid] for pid in added.ids]))
        self._ready()
        self.programs = Programs(self.programs.by_id | added.by_id)
        for pid in added.ids:
            program = Programs({pid: added.by_id[pid]})
            stored = self.store.read_with_batch(TX_TABLE)
            covered = self.store.read_or_empty(COVERAGE_TABLE, COVERAGE_SCHEMA).where(F.col("program_id") == pid)
            uncovered = cut_lineage(stored.select("batch").distinct().join(
                covered, F.col("batch") == F.col("covered_batch"), "left_anti"))
            signatures = stored.join(uncovered, "batch", "left_semi").select("signature")
            parts = cut_lineage(transaction_parts(self.src.raw_tx.join(signatures, "signature", "left_semi"), program))
            batch_id = f"program-{uuid.uuid4().hex}"
            frames = self._call_frames(parts, program) | self._account_frames(self._touched(parts), program, True, batch_id)
            coverage = uncovered.select(F.col("batch").alias("covered_batch"), F.lit(pid).alias("program_id"))
            self._commit(batch_id, frames | {COVERAGE_TABLE: coverage})

    # -- resume ---------------------------------------------------------------
    def resume_entries(self, entries: DataFrame, context: str) -> DataFrame:
        """Entries still to process: after the stored batch signature when the
        stored context equals ``context``; else all of them."""
        state = self.state()
        stored = state.groupBy().agg(
            F.max(F.when(F.col("key") == "batch_context", F.col("value"))).alias("ctx"),
            F.max(F.when(F.col("key") == "batch_signature", F.col("value"))).alias("sig"),
        )
        anchor = entries.join(stored.where(F.col("ctx") == F.lit(context)), entries["signature"] == stored["sig"]).agg(
            F.min("order").alias("_after")
        )
        return entries.withColumn("_k", F.lit(1)).join(F.broadcast(anchor.withColumn("_k", F.lit(1))), "_k").where(
            F.col("_after").isNull() | (F.col("order") > F.col("_after"))
        ).drop("_k", "_after")
