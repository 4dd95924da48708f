"""Jobs over the stored tables of a full index, and over account histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.functions.jsonview import render
from chainsift.operators import accounts as acc
from chainsift.operators.asof import with_state_before
from chainsift.operators.ordering import sequence_number
from chainsift.plans.backfill import BatchIndexer
from chainsift.plans.layout import store_layouts
from chainsift.plans.program import ObjectSpec
from chainsift.queries.context import TIDEPOOL, Source, source
from chainsift.queries.decode import ix_table_unstake
from chainsift.queries.indexing import indexer


def index_everything(idx: BatchIndexer) -> None:
    """Index every landed transaction, listed or not, and the account snapshot."""
    landed = idx.src.raw_tx.select("signature", F.col("slot").alias("order"))
    idx.run(landed, stop_on_missing=False, snapshot="always")


def stored_tables(idx: BatchIndexer) -> DataFrame:
    """Row count and columns of each table of the indexed programs, as stored."""
    layouts = store_layouts([idx.programs.by_id[pid] for pid in idx.programs.ids])
    return acc.unions([
        idx.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*(F.lit(f"{column} {kind}") for column, kind, _ in idx.store.layouts[name].columns)).alias("columns"),
        )
        for name in layouts
    ])


def store_full_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index everything into an empty store and read each table back."""
    idx = indexer(spark, folder, "full-index")
    index_everything(idx)
    return stored_tables(idx)


def standing_history(src: Source) -> DataFrame:
    """The observation that stands for each (pubkey, source_ref), undecoded."""
    parts = src.raw_tx
    ok = acc.transaction_records(parts).where("success").select("signature", F.col("slot").alias("tx_slot"))
    touched = acc.touched_accounts(parts, src.programs.ids).select("signature", "pubkey").join(ok, "signature")
    return acc.standing_observations(acc.eligible_observations(touched, src.raw_accounts, src.programs, True))


def account_decode_receipt_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of the stake receipts, one typed column per field."""
    src = source(spark, folder)
    receipt = src.obj(TIDEPOOL, "account", "StakeReceipt")
    return acc.typed_history(standing_history(src), receipt, src.programs).select(
        "pubkey", "source_ref", "slot", "owner", "lamports", "source_kind", "signature", *receipt.field_columns,
        F.current_timestamp().alias("captured_at"),
    )


def account_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that changed between one observation of an account and the
    next.  Observations are numbered per account and joined with their
    predecessor by number, so an account with very many is spread over tasks."""
    src = source(spark, folder)
    standing = standing_history(src)

    def versions(obj: ObjectSpec) -> DataFrame:
        types = src.programs.by_id[obj.program_id].types
        values = F.array(*(
            F.struct(F.lit(name).alias("field"), F.coalesce(render(kind, F.col(column), types), F.lit("null")).alias("value"))
            for (name, kind), column in zip(obj.fields, obj.field_columns)
        ))
        return acc.typed_history(standing, obj, src.programs).select(
            "pubkey", F.lit(obj.name).alias("account_type"), F.col("owner").alias("_program"), "source_ref", "slot",
            values.alias("values"))

    account = ["pubkey", "account_type", "_program"]
    every = acc.unions([versions(o) for o in src.programs.objects("account") if o.fields])
    numbered = sequence_number(every, [F.col("slot"), F.col("source_ref")], "place", group=account)
    earlier = numbered.select(*account, (F.col("place") + 1).alias("place"), F.col("source_ref").alias("previous_ref"),
                              F.col("values").alias("old"))
    pairs = F.zip_with("old", "values", lambda a, b: F.struct(
        b["field"].alias("field"), a["value"].alias("old_value"), b["value"].alias("new_value")))
    changed = F.filter(pairs, lambda p: p["old_value"] != p["new_value"])
    return numbered.join(earlier, [*account, "place"]).select(
        "pubkey", "account_type", "source_ref", "slot", "previous_ref", F.explode(changed).alias("c")
    ).select("pubkey", "account_type", "source_ref", "c.field", "slot", "previous_ref", "c.old_value", "c.new_value")


def unstake_prior_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Every unstake call with its stake receipt as last observed before it."""
    calls = ix_table_unstake(spark, folder).select("signature", "instruction_index", "slot", "acc_receipt", "amount")
    receipts = account_decode_receipt_history(spark, folder).select(
        F.col("pubkey").alias("acc_receipt"), "slot", "source_ref", "amount", "locked_until")
    return with_state_before(calls, receipts, "acc_receipt", "slot", "source_ref").select(
        *calls.columns, F.col("state.slot").alias("prior_slot"), F.col("state.source_ref").alias("prior_source_ref"),
        F.col("state.amount").alias("prior_amount"), F.col("state.locked_until").alias("prior_locked_until"),
    )
