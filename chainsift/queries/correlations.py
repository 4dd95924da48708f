"""Jobs that put the landed sources side by side: documents per transaction,
programs called together, reasons of failures, gaps between the sources, and
calls against the account states they should have led to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators import accounts as acc
from chainsift.operators import decode as dec
from chainsift.operators import events as ev
from chainsift.operators import transactions as tx
from chainsift.plans.backfill import transaction_parts
from chainsift.queries.context import TIDEPOOL, Source, source
from chainsift.queries.decode import ix_table_stake, ix_table_unstake
from chainsift.queries.store import standing_history
from chainsift.session import cut_lineage


def transaction_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per transaction with its decoded calls, events and the
    account states observed with it.  The three kinds meet in one aggregation."""
    src = source(spark, folder)
    progs = src.programs
    parts = cut_lineage(transaction_parts(src.raw_tx, progs))
    calls = tx.route_instructions(
        parts.select("signature", "slot", "blockTime", F.explode("calls").alias("e")).select("signature", "slot", "blockTime", "e.*"), progs
    ).where("reason IS NULL")
    events = ev.explode_events(parts)

    def item(kind: str, *columns: Column):
        return F.struct(*columns).alias(kind)

    def call(o) -> DataFrame:
        return dec.instruction_table(calls, o, progs, keep=("inner_group",)).select("signature", item(
            "call", F.col("instruction_index"), F.col("inner_group"), F.lit(o.program_id).alias("program_id"),
            F.lit(o.name).alias("instruction"), dec.table_fields_json(o, progs).alias("args_json")))

    def event(o) -> DataFrame:
        return dec.event_table(events, o, progs).select("signature", item(
            "event", F.col("event_index"), F.lit(o.program_id).alias("program_id"), F.lit(o.name).alias("event"),
            dec.table_fields_json(o, progs).alias("data_json")))

    touched = parts.where("success").select("signature", F.col("slot").alias("tx_slot"), F.explode("touched").alias("pubkey"))
    standing = acc.standing_observations(acc.eligible_observations(touched, src.raw_accounts, progs, False))

    def state(o) -> DataFrame:
        return acc.typed_history(standing, o, progs).select("signature", item(
            "account", F.col("pubkey"), F.lit(o.name).alias("account_type"), dec.table_fields_json(o, progs).alias("fields_json")))

    record = parts.select("signature", F.struct(
        "slot", tx.block_time_col(F.col("blockTime")).alias("block_time"), "success").alias("record"))
    items = record
    for kind, build in (("instruction", call), ("event", event), ("account", state)):
        for obj in progs.objects(kind):
            items = items.unionByName(build(obj), allowMissingColumns=True)

    def gathered(kind: str) -> Column:
        return F.sort_array(F.collect_list(kind))

    documents = items.groupBy("signature").agg(
        F.max("record").alias("record"), gathered("call").alias("calls"), gathered("event").alias("events"), gathered("account").alias("accounts"))
    return documents.select(
        "signature", "record.*", F.transform("calls", lambda c: c.dropFields("inner_group")).alias("instructions"), "events", "accounts")


def cross_program_calls(spark: SparkSession, folder: str) -> DataFrame:
    """How often each two programs are called in one transaction.  Pairs are
    made inside a transaction, whose programs are few, and combined before
    they are shuffled."""
    called = F.sort_array(F.array_distinct(F.filter(tx.instructions_col(None)["program_id"], lambda p: p.isNotNull())))
    landed = tx.with_instruction_parts(source(spark, folder).raw_tx, "signature", F.col("meta.err").isNotNull().alias("is_failed"))
    programs = landed.select("signature", "is_failed", called.alias("p")).where(F.size("p") > 1).distinct()
    pairs = F.flatten(F.transform("p", lambda a, i: F.transform(
        F.filter("p", lambda b: b > a), lambda b: F.struct(a.alias("program_a"), b.alias("program_b")))))
    return programs.select("is_failed", F.explode(pairs).alias("pair")).groupBy("pair.program_a", "pair.program_b").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("is_failed").alias("failed"))


ERROR_LINE = r"\AProgram (\S+) failed: custom program error: 0x([0-9a-fA-F]{1,8})\z"
ERRORS = "array<struct<code:bigint,name:string,msg:string>>"


def failed_transaction_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed transactions by the program that raised the error, with the
    error's name and message in the program's definition."""
    src = source(spark, folder)
    lines = F.filter("meta.logMessages", lambda line: line.rlike(ERROR_LINE))
    failed = src.raw_tx.where(F.col("meta.err").isNotNull()).select("signature", F.get(lines, 0).alias("line")).distinct()
    counted = failed.groupBy(
        F.regexp_extract("line", ERROR_LINE, 1).alias("program_id"),
        F.conv(F.regexp_extract("line", ERROR_LINE, 2), 16, 10).cast("bigint").alias("code"),
    ).agg(F.count(F.lit(1)).alias("transactions"))
    listed = src.catalogue.chosen.select("program_id", F.posexplode(
        F.from_json(F.get_json_object("idl_json", "$.errors"), ERRORS)).alias("place", "e"))
    errors = listed.groupBy("program_id", "e.code").agg(F.min_by(F.struct("e.name", "e.msg"), "place").alias("e"))
    return counted.join(errors, ["program_id", "code"], "left").select(
        "program_id", "code", F.col("e.name").alias("error_name"), F.col("e.msg").alias("error_message"), "transactions")


def source_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Signatures that the listing, the live notifications or the landed
    transactions lack.  Live delivery counts as lacking within its span only."""
    src = source(spark, folder)
    names = ("listed", "notified", "landed")
    tables = (src.raw_signatures, src.notifications, src.raw_tx)
    seen = acc.unions([
        table.select("signature", "slot", *(F.lit(name == own).alias(name) for name in names)) for own, table in zip(names, tables)
    ]).groupBy("signature").agg(F.min("slot").alias("slot"), *(F.max(name).alias(name) for name in names))
    live = src.notifications.agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    silent = ~F.col("notified") & F.coalesce(F.col("slot").between(F.col("first"), F.col("last")), F.lit(False))
    return seen.crossJoin(F.broadcast(live)).where(~F.col("listed") | ~F.col("landed") | silent).select("signature", "slot", *names)


def latest_observations(src: Source) -> DataFrame:
    """The latest standing observation of each account, undecoded."""
    columns = ["source_ref", *acc.OBSERVED]
    best = F.max_by(F.struct(*columns), F.struct("slot", "source_ref")).alias("r")
    return standing_history(src).groupBy("pubkey").agg(best).select("pubkey", "r.*")


def pool_flow_vs_state(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts staked into and unstaked from each pool by successful calls,
    against the total that its latest state reports."""
    src = source(spark, folder)
    flows = acc.unions([
        table(spark, folder).select("signature", F.col("acc_pool").alias("pool"), F.col("amount").alias(name), F.lit(None).cast("decimal(20,0)").alias(other))
        for table, name, other in ((ix_table_stake, "staked", "unstaked"), (ix_table_unstake, "unstaked", "staked"))
    ])
    ok = tx.transaction_records(src.raw_tx).where("success").select("signature")
    flows = flows.where("pool IS NOT NULL").join(ok, "signature", "left_semi").groupBy("pool").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,0)").alias(name) for name in ("staked", "unstaked")))
    states = acc.typed_history(latest_observations(src), src.obj(TIDEPOOL, "account", "Pool"), src.programs).select(
        F.col("pubkey").alias("pool"), F.col("total_staked").alias("reported"))
    none = F.lit(0).cast("decimal(38,0)")
    joined = flows.join(states, "pool", "full").select(
        "pool", F.coalesce("staked", none).alias("staked"), F.coalesce("unstaked", none).alias("unstaked"), "reported")
    return joined.withColumn("difference", (F.col("reported") - (F.col("staked") - F.col("unstaked"))).cast("decimal(38,0)"))


def closed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose latest decoded state is older than their closure."""
    src = source(spark, folder)
    latest = latest_observations(src).select("pubkey", "account_type", F.col("slot").alias("state_slot"), "source_ref")
    empty = src.raw_accounts.where("source_kind = 'transaction' AND lamports = 0 AND length(data) = 0").select("signature", "pubkey").distinct()
    ok = tx.transaction_records(src.raw_tx).where("success").select("signature", F.col("slot").alias("closed_slot"))
    touched = tx.touched_accounts(src.raw_tx, src.programs.ids).select("signature", "pubkey")
    closures = empty.join(touched, ["signature", "pubkey"], "left_semi").join(ok, "signature").withColumn(
        "ref", F.concat(F.lit("transaction:"), "signature"))
    later = F.struct("closed_slot", "ref") > F.struct(F.col("state_slot").alias("closed_slot"), F.col("source_ref").alias("ref"))
    return latest.join(closures, "pubkey").where(later).groupBy("pubkey", "account_type", "state_slot").agg(
        F.min(F.struct("closed_slot", "signature")).alias("c")).select("pubkey", "account_type", "state_slot", "c.*")
